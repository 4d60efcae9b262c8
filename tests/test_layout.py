"""Tests for data skipping on large tables with sorted and clustered files."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, input_file_name, lit, pmod, when

from tallyhouse.plans.clustering import cluster_by_country
from tallyhouse.plans.datasets import STATISTICS, STATISTICS_COLUMNS
from tallyhouse.plans.views import GULF_STATES, statistics_view
from tallyhouse.sinks.layout import build_range_filter
from tallyhouse.sinks.loading import load_tables
from tests.helpers import assert_rows, frame, rows_scanned

ROWS = 3_000_000
TABLE = "external_data.stats_homicide"


@pytest.fixture
def figures(spark):
    """Return unsorted rows for 214 countries, plus a hot key with a third of all rows."""
    names = [
        *GULF_STATES,
        *(chr(ord("A") + n % 26) + "aeiouyzx"[n // 26] for n in range(208)),
    ]
    other_country = get(lit(names), pmod(F.hash("id"), len(names)))
    return spark.range(ROWS, numPartitions=4).withColumns(
        {
            **{name: lit("") for name in STATISTICS_COLUMNS},
            "dataset": lit("homicide"),
            "country": when(col("id") % 3 == 0, "Hot").otherwise(other_country),
            "value": col("id").cast("double"),
        }
    )


def test_gulf_view_scans_small_fraction_of_clustered_table(warehouse, figures):
    results = []
    for target in (replace(STATISTICS, cluster_by=None), STATISTICS):
        load_tables(warehouse, target, figures)
        view_df = statistics_view().publish(warehouse)
        results.append(
            (rows_scanned(view_df), view_df.agg(count("*"), F.sum("value")).first())
        )
    (unsorted_scanned, expected), (clustered_scanned, totals) = results
    assert totals == expected
    assert unsorted_scanned == ROWS and totals[0] <= clustered_scanned < 0.06 * ROWS


def test_clustering_colocates_region_and_preserves_rows(
    spark, warehouse, figures, settings
):
    def compute_checksum() -> tuple:
        return warehouse.read(TABLE).selectExpr("count(*)", "sum(hash(*))").first()

    load_tables(warehouse, STATISTICS, figures.filter("id < 300000"))
    view_count = statistics_view().publish(warehouse).count()
    before = compute_checksum()
    settings("spark.sql.shuffle.partitions", "60")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    report = {
        row[0]: row for row in cluster_by_country(spark, "unused", warehouse).collect()
    }

    assert report["stats_homicide"][1:4] == (300_000, view_count, 60)
    assert report["stats_homicide"].region_files <= 12
    assert report["stats_corruption"][1:] == (0, 0, 0, 0)
    assert (
        compute_checksum() == before
        and warehouse.read(statistics_view().full_name).count() == view_count
    )
    row_counts_df = warehouse.read(TABLE).groupBy(input_file_name()).count()
    assert row_counts_df.agg(F.max("count")).first()[0] < 10_000


def test_clustering_splits_large_table_into_evenly_sized_files(
    spark, warehouse, figures, monkeypatch
):
    def compute_checksum() -> tuple:
        return warehouse.read(TABLE).selectExpr("count(*)", "sum(hash(*))").first()

    country_with_nulls = when(col("id") % 10 != 1, col("country"))
    df = figures.filter("id < 60000").withColumn("country", country_with_nulls)
    load_tables(warehouse, STATISTICS, df)
    before = compute_checksum()
    columns = warehouse.read(TABLE).columns
    monkeypatch.setattr(
        "tallyhouse.plans.clustering.VALUES_PER_FILE", 3_000 * len(columns)
    )
    cluster_by_country(spark, "unused", warehouse)

    assert compute_checksum() == before and warehouse.read(TABLE).columns == columns
    by_file = warehouse.read(TABLE).fillna("", "country").groupBy(input_file_name())
    file_stats = sorted(
        by_file.agg(F.min("country"), F.max("country"), count("*")).collect()
    )
    assert len(file_stats) == 20 and all(
        2_700 < stats[3] < 3_300 for stats in file_stats
    )
    bounds = [country for stats in file_stats for country in stats[1:3]]
    assert bounds == sorted(bounds)


@pytest.mark.parametrize(
    "keys",
    [[], [None], [7, None], [-(2**63), 0, 2**63 - 1], [n**3 for n in range(-500, 500)]],
)
def test_range_filter_matches_all_non_null_keys(spark, keys):
    df = frame(spark, "id bigint", [(key,) for key in keys])
    assert_rows(df.filter(build_range_filter(df, "id")), df.dropna().collect())
