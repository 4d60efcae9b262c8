"""Loads sort within each task, so rows per task must stay bounded as the input grows."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tallyhouse.operators.cubes import CELLS_PER_TASK_SETTING
from tallyhouse.plans import datasets
from tallyhouse.plans.enrichment import (
    enrich_cubes,
    enrich_feed_by_name,
    enrich_incidents,
)
from tallyhouse.plans.loads import (
    load_incidents,
    load_indicator_feed,
    load_series_cube,
    load_yearly_stats,
)
from tallyhouse.plans.manifest import Dataset, Manifest
from tallyhouse.plans.storing import add_surrogate_keys
from tallyhouse.sinks.loading import (
    BYTES_PER_TASK_SETTING,
    Target,
    in_small_tasks,
    load_tables,
)
from tests.files import build_workbook
from tests.helpers import assert_rows, countries, explain_plan, write_inputs

CUBE = "external_data.cube_crime"


@pytest.fixture
def blocks_dir(tmp_path, settings) -> str:
    """Write 40,000 cells in 400 blocks and set a target of 2,500 cells per task."""
    settings(CELLS_PER_TASK_SETTING, "2500")
    headers = [["Oman", f"indicator {n}", "A"] for n in range(10)]
    dates = [f"{2000 + n}-01-01" for n in range(10)]
    cells = [[1.0] * 10] * 10
    block = (
        datetime(2020, 1, 1),
        ["country", "indicator", "frequency"],
        headers,
        dates,
        cells,
    )
    return write_inputs(
        tmp_path,
        cube_blocks=[(n, "crime", *block) for n in range(400)],
        countries=countries(Oman="OMN"),
        country_aliases=[],
    )


def get_row_counts_per_file(warehouse, table: str) -> list[int]:
    return [
        row[1]
        for row in warehouse.read(table).groupBy(input_file_name()).count().collect()
    ]


def assert_loaded_in_small_tasks(warehouse) -> None:
    row_counts = get_row_counts_per_file(warehouse, CUBE)
    assert sum(row_counts) == 40_000 and max(row_counts) <= 5_000


def test_cube_load_scales_tasks_with_cell_count(spark, warehouse, blocks_dir):
    load_series_cube(spark, blocks_dir, warehouse)
    assert_loaded_in_small_tasks(warehouse)


def test_cube_enrichment_partitions_by_cell_count(spark, warehouse, blocks_dir):
    enriched_df = enrich_cubes(spark, blocks_dir, warehouse)
    assert enriched_df.filter("country_code = 'OMN'").count() == 40_000
    assert_loaded_in_small_tasks(warehouse)


def test_add_surrogate_keys_does_not_pack_many_files_into_one_task(spark, warehouse):
    target = Target("readings", cluster_by="country")
    df = spark.range(40_000, numPartitions=40).selectExpr("string(id % 7) AS country")
    load_tables(warehouse, target, df)
    add_surrogate_keys(warehouse, Manifest([], [Dataset(target, [], keyed=True)], []))
    row_counts = get_row_counts_per_file(warehouse, target.full_name)
    assert sum(row_counts) == 40_000 and max(row_counts) <= 4_000


@pytest.mark.parametrize("job", [load_incidents, enrich_incidents])
def test_large_incident_row_group_is_split_across_tasks(
    spark, warehouse, tmp_path, settings, job
):
    settings(BYTES_PER_TASK_SETTING, "1000000")
    columns = ["eventid", *datasets.DATE_PARTS, "approxdate", "extended", "resolution"]
    columns = dict.fromkeys(
        [*columns, *datasets.INCIDENT_COLUMNS, *datasets.UNUSED_CODES]
    )
    row = {**dict.fromkeys(columns, 1), "iyear": 2020}
    row |= dict.fromkeys(
        {*datasets.INCIDENT_COLUMNS} - {*datasets.INCIDENT_NUMBERS}, "Oman"
    )
    source_table = pa.Table.from_pylist(
        [{**row, "eventid": n, "nkill": n} for n in range(4_000)]
    )
    pq.write_table(source_table, tmp_path / "incidents.parquet")
    lookups = {"countries": countries(Oman="OMN"), "country_aliases": []}

    job(spark, write_inputs(tmp_path, workbooks=[], **lookups), warehouse)
    table = datasets.INCIDENTS.full_name
    assert_rows(warehouse.read(table).select("nkill"), [(n,) for n in range(4_000)])
    assert max(get_row_counts_per_file(warehouse, table)) <= 1_800


@pytest.mark.parametrize("job", [load_indicator_feed, enrich_feed_by_name])
def test_large_response_row_group_is_split_across_tasks(
    spark, warehouse, tmp_path, settings, job
):
    settings(BYTES_PER_TASK_SETTING, "100000")
    body = json.dumps(
        [{}, [{"country": {"value": "Oman"}, "date": "2020", "value": 1}] * 10]
    )
    responses = [(n, 1, "A", datetime(2020, 1, 1), body) for n in range(400)]
    lookups = {"countries": countries(Oman="OMN"), "country_aliases": []}

    job(spark, write_inputs(tmp_path, feed_responses=responses, **lookups), warehouse)
    row_counts = get_row_counts_per_file(warehouse, datasets.FEED.full_name)
    assert sum(row_counts) == 4_000 and max(row_counts) <= 1_600


def test_workbooks_are_partitioned_by_uncompressed_size(
    spark, warehouse, tmp_path, settings
):
    record = ["OMN", "Oman", "Victims", "Total", "Total", "Total", 2020, "Count", 1]
    content = build_workbook([datasets.STATISTICS_COLUMNS, record])
    settings(BYTES_PER_TASK_SETTING, str(200 * len(content)))
    workbooks = [(n, f"{n}.xlsx", "homicide", content) for n in range(200)]

    load_yearly_stats(spark, write_inputs(tmp_path, workbooks=workbooks), warehouse)
    row_counts = get_row_counts_per_file(warehouse, "external_data.stats_homicide")
    assert sum(row_counts) == 200 and max(row_counts) <= 20


@pytest.mark.parametrize(
    "row_count, different, shuffled",
    [
        (0, 1, False),
        (100, 100, False),
        (3_000, 999, False),
        (3_000, 1, False),
        (9_999, 999, True),
    ],
)
def test_in_small_tasks_preserves_rows_and_shuffles_only_when_needed(
    spark, warehouse, settings, row_count, different, shuffled
):
    settings(BYTES_PER_TASK_SETTING, "32000")
    df = spark.range(row_count, numPartitions=1).selectExpr(
        f"nullif(id % {different}, 0) AS `a.b`",
        "string(NULL) AS text",
        "map(1, 2) AS extra",
    )
    stored_df = warehouse.replace("external_data.packed", df)
    result_df = in_small_tasks(stored_df)

    assert (
        result_df.schema == stored_df.schema
        and ("Exchange" in explain_plan(result_df)) == shuffled
    )
    assert_rows(result_df.drop("extra"), df.drop("extra").collect())
    partition_sizes = result_df.groupBy(spark_partition_id()).count().collect()
    assert all(size <= 1_000 for _, size in partition_sizes)
