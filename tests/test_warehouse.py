import logging
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import explode, lit

from tallyhouse.operators.checks import ConstraintViolation
from tallyhouse.plans import loads
from tallyhouse.plans.combined import OBSERVATIONS, store_observations
from tallyhouse.sinks.loading import MATCHED, Target, load_tables
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.storage import shared_root, unique_name
from tests.helpers import assert_rows, failing_rows, frame, write_inputs

TABLE = "external_data.numbers"


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.replace(TABLE, spark.range(3))
    with pytest.raises(Exception, match="on purpose"):
        warehouse.replace(TABLE, failing_rows(spark.range(100)))
    assert (
        warehouse.read(TABLE).count()
        == spark.table(warehouse.register(TABLE)).count()
        == 3
    )
    assert len(warehouse.unused_folders()) == 1


def test_rebuilding_table_from_itself_updates_dependent_views(spark, warehouse):
    warehouse.replace(TABLE, spark.range(3))
    warehouse.create_view(
        "external_data.total", "SELECT sum(id) AS total FROM {numbers}", [TABLE]
    )
    warehouse.replace(
        TABLE, warehouse.read(TABLE).selectExpr("'x' AS code", "id * 10 AS id")
    )
    assert_rows(warehouse.read("external_data.total"), [(30,)])

    empty_catalog_warehouse = Warehouse(
        spark, warehouse.root, f"other_{unique_name()}_"
    )
    assert_rows(empty_catalog_warehouse.read("external_data.total"), [(30,)])
    warehouse.drop_view("external_data.total")
    assert warehouse.names() == [TABLE]
    with pytest.raises(LookupError):
        warehouse.read("external_data.total")


def test_overwriting_one_source_leaves_other_partitions_untouched(spark, warehouse):
    def make_observations(source, *years):
        return spark.range(1).select(
            lit(source).alias("source"), explode(lit(list(years))).alias("date")
        )

    store_observations(
        warehouse,
        make_observations("a/b=c", "2019", "2020").union(
            make_observations("x", "2020")
        ),
    )
    files_before = warehouse.read(OBSERVATIONS, ["x"]).inputFiles()
    store_observations(warehouse, make_observations("a/b=c", "2021"))
    assert_rows(
        spark.table(warehouse.register(OBSERVATIONS)),
        [("a/b=c", "2021"), ("x", "2020")],
    )
    assert warehouse.read(OBSERVATIONS, ["x"]).inputFiles() == files_before
    assert "/source=x/year=2020/" in files_before[0]


@pytest.mark.parametrize("ids", [[1, 2, 2], [1, None], [-5, 0, -5]])
def test_load_fails_on_duplicate_or_null_key(spark, warehouse, ids):
    with pytest.raises(ConstraintViolation):
        load_tables(
            warehouse, Target("numbers"), frame(spark, "id bigint", zip(ids)), key="id"
        )
    assert warehouse.names() == []


def test_load_reports_matched_rows_and_empty_tables(spark, warehouse, caplog):
    rows = [("a", -1, True), ("a", 1, False), ("a", 2**40, True), ("New kind", 1, True)]
    target = Target("facts", split_by="kind", expected=("a", "b"))
    with caplog.at_level(logging.ERROR):
        facts_df = frame(spark, f"kind string, id bigint, {MATCHED} boolean", rows)
        versions = load_tables(warehouse, target, facts_df, key="id")
    assert versions["facts_a"].notes == {
        "row_count": 3,
        "status": "ok",
        "matched_rows": 2,
    }
    assert "facts_b: load failed" in caplog.text
    assert len(versions) == 3
    assert warehouse.read("external_data.facts_b").columns == ["kind", "id"]


def test_invalid_dimension_is_not_published(spark, tmp_path, warehouse):
    countries = [(1, "TOO LONG", "A", "A", None, None, 1)]
    data_dir = write_inputs(tmp_path, countries=countries, country_aliases=[])
    with pytest.raises(ConstraintViolation, match="max_length on iso"):
        loads.seed_countries(spark, data_dir, warehouse)
    assert warehouse.names() == []


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(mock_spark)
