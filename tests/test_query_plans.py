"""Tests for the query plan properties that the jobs rely on at scale."""

import re

import pytest

from tallyhouse.plans import combined, datasets, marts, metrics, revisions, series
from tallyhouse.plans.current import current_incidents
from tallyhouse.sources.tables import Inputs
from tests.helpers import explain_plan


def test_region_filter_is_pushed_down_and_codes_are_broadcast(spark, small_data_dir):
    plan = explain_plan(marts.incident_mart(spark, small_data_dir))
    assert re.search(r"PushedFilters: .*In\(country_txt", plan)
    assert "BroadcastHashJoin" in plan and "claimmode" not in plan


def test_indicator_latest_scans_cube_blocks_once(spark, small_data_dir):
    assert (
        explain_plan(marts.indicator_latest(spark, small_data_dir)).count(
            "cube_blocks.parquet"
        )
        == 1
    )


def test_outdated_incident_rows_are_dropped_before_shuffle(spark, small_data_dir):
    plan = explain_plan(
        current_incidents(Inputs(spark, small_data_dir)).select("gname")
    )
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "struct<eventid:bigint,gname:string,received_at:timestamp_ntz>" in plan


@pytest.mark.parametrize(
    "clean, table",
    [
        (datasets.checked_incidents, "incidents"),
        (datasets.checked_cubes, "cube_blocks"),
        (datasets.checked_feed, "feed_responses"),
        (datasets.checked_packed_quakes, "quake_files"),
    ],
)
def test_cleaning_avoids_shuffles_and_python_udfs(spark, small_data_dir, clean, table):
    assert not re.search(
        "Exchange|Python|Arrow",
        explain_plan(clean(Inputs(spark, small_data_dir)[table])),
    )


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (revisions.stats_refresh_diff, 1),
        (series.series_outliers, 2),
        (series.indicator_forecast, 2),
    ],
)
def test_windows_and_aggregates_share_shuffles(spark, small_data_dir, job, shuffles):
    assert (
        explain_plan(job(spark, small_data_dir)).count("ENSURE_REQUIREMENTS")
        == shuffles
    )


@pytest.mark.parametrize(
    "job", [combined.country_year_panel, metrics.metric_world_ranks]
)
def test_each_response_is_parsed_once(spark, small_data_dir, job):
    assert explain_plan(job(spark, small_data_dir)).count("parseJson") == 1


@pytest.mark.parametrize("job", [marts.metric_mart, marts.metric_latest_year])
def test_feed_marts_read_stored_feed_and_filter_before_parsing(
    spark, small_data_dir, job
):
    view_df = job(spark, small_data_dir)
    assert all(small_data_dir in path for path in view_df.inputFiles())
    plan = explain_plan(view_df)
    assert re.search(r"Contains\(body#\d+, Oman\)", plan).start() < plan.index(
        "parseJson"
    )


def test_input_with_a_partition_per_core_is_not_shuffled(
    spark, small_data_dir, settings
):
    assert "Exchange" in explain_plan(Inputs(spark, small_data_dir).files("workbooks"))
    settings("spark.sql.files.maxPartitionBytes", "1k")
    assert "Exchange" not in explain_plan(
        Inputs(spark, small_data_dir).files("workbooks")
    )
