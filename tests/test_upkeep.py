"""Tests for running individual jobs against an already populated warehouse."""

from datetime import datetime

import pytest

from tallyhouse.plans import enrichment, loads, metrics, revisions, series
from tallyhouse.plans.manifest import standard_manifest
from tallyhouse.plans.storing import add_surrogate_keys
from tallyhouse.sinks.warehouse import Warehouse
from tests.helpers import assert_rows, countries, write_inputs

MANIFEST = standard_manifest()
VIEWS = [view.full_name for view in MANIFEST.views]


def get_table_fingerprint(warehouse: Warehouse, table_name: str) -> tuple:
    """Return a table's column types, row count and row checksum. The checksum excludes `id`."""
    df = warehouse.read(table_name)
    columns = ", ".join(sorted(set(df.columns) - {"id"}))
    return (
        sorted(df.dtypes),
        *df.selectExpr("count(*)", f"sum(hash({columns}))").first(),
    )


def labels(warehouse: Warehouse) -> dict[str, str]:
    versions = {name: warehouse.current(name) for name in warehouse.names("*_data.*")}
    return {name: version.label for name, version in versions.items() if version}


def test_country_codes_and_surrogate_keys_are_added_to_every_table(
    spark, tmp_path, warehouse
):
    blocks = [
        (
            n,
            dataset,
            datetime(2023, 1, 1),
            ["country"],
            [["Oman"]] * 2,
            ["2020-01-01"],
            [[1.0] * 2],
        )
        for n, dataset in enumerate(["burglary", "fraud"])
    ]
    data_dir = write_inputs(
        tmp_path,
        cube_blocks=blocks,
        countries=countries(OMAN="OMN"),
        country_aliases=[],
    )
    tables = ["external_data.cube_burglary", "external_data.cube_fraud"]
    loads.load_series_cube(spark, data_dir, warehouse)
    warehouse.replace("external_data.cube_history", spark.range(1))
    enriched_df = enrichment.enrich_cubes(spark, data_dir, warehouse)
    assert_rows(enriched_df.select("country_code"), [["OMN"]] * 4)

    dfs_without_keys = [warehouse.read(table) for table in tables]
    add_surrogate_keys(warehouse, MANIFEST)
    for table, before_df in zip(tables, dfs_without_keys):
        assert warehouse.read(table).dtypes == [*before_df.dtypes, ("id", "bigint")]
        assert_rows(
            warehouse.read(table).dropDuplicates(["id"]).drop("id"), before_df.collect()
        )
    labels_before_rerun = labels(warehouse)
    add_surrogate_keys(warehouse, MANIFEST)
    assert labels(warehouse) == labels_before_rerun


@pytest.mark.parametrize(
    "keeper, job",
    [
        (revisions.cube_current_readings, series.series_outliers),
        (revisions.feed_revision_merge, metrics.metric_world_ranks),
    ],
)
def test_analyses_read_materialized_current_tables(
    spark, small_data_dir, warehouse, keeper, job
):
    expected = job(spark, small_data_dir, warehouse=warehouse).collect()
    keeper(spark, small_data_dir, warehouse)
    actual_df = job(spark, small_data_dir, warehouse=warehouse)
    assert_rows(actual_df, expected)
    assert not any(
        "cube_blocks" in f or "feed_responses" in f for f in actual_df.inputFiles()
    )
