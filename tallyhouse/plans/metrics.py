"""Jobs that compare countries by feed metric and between two editions of a ranking.

Jobs that accept a warehouse read the current feed from it if `feed_revision_merge` maintains it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    percentile,
    rank,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.plans.current import get_current_observations, ranking_entries
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.tables import Inputs
from tallyhouse.storage import materialize

# Scores are reported to three decimal places, so a reported change may be off by 0.001.
REPORTED_CHANGE_TOLERANCE = 0.0015


def get_country_metrics(
    inputs: Inputs, metric: str | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one row per (metric, year, country_code), with the maximum value across aliases."""
    matched = inputs.codes.keep_coded(
        get_current_observations(inputs, metric, warehouse), "country"
    )
    return matched.groupBy("metric", "year", "country_code").agg(
        F.max("value").alias("value")
    )


def metric_world_ranks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank all countries for each feed metric and year.

    The highest value ranks first and ties share a rank. `percentile` is the percentage of other
    countries with a lower value.
    """
    # Each window partition has at most one row per country code.
    asc_window = Window.partitionBy("metric", "year").orderBy("value")
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value = col("value").cast("double")
    country_count = count("*").over(full_window)
    return get_country_metrics(Inputs(spark, data_dir), warehouse=warehouse).select(
        "metric",
        "year",
        "country_code",
        value,
        country_count.alias("countries"),
        (country_count - count("*").over(asc_window) + 1).alias("world_rank"),
        try_divide(100.0 * (rank().over(asc_window) - 1), country_count - 1).alias(
            "percentile"
        ),
        percentile(value, 0.5).over(full_window).alias("world_median"),
    )


def metric_correlations(
    spark: SparkSession,
    data_dir: str,
    min_points: int = 10,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Correlate each selected feed metric with every other metric, across countries and years.

    Each row joins to at most one row per selected metric, so cost scales linearly with feed size.
    """
    inputs = Inputs(spark, data_dir)
    metrics = get_country_metrics(inputs, warehouse=warehouse)
    metrics = materialize(
        metrics.withColumn("value", col("value").cast("double")), "metrics"
    )
    feed_indicators = (
        inputs["mart_indicators"]
        .filter("dataset = 'feed'")
        .selectExpr("indicator AS metric")
    )
    selected_metrics = broadcast_if_small(
        metrics.join(feed_indicators, "metric", "left_semi")
    )
    other_metrics = metrics.withColumnsRenamed(
        {"metric": "other_metric", "value": "other"}
    )
    both_have_variance = (F.min("value") < F.max("value")) & (
        F.min("other") < F.max("other")
    )
    stddev_product = stddev_pop("value") * stddev_pop("other")
    correlation = when(
        both_have_variance, try_divide(covar_pop("value", "other"), stddev_product)
    )
    return (
        other_metrics.join(selected_metrics, ["country_code", "year"])
        .filter("metric != other_metric")
        .groupBy("metric", "other_metric")
        .agg(count("*").alias("points"), correlation.alias("correlation"))
        .filter(col("points") >= min_points)
    )


def ranking_movers(
    spark: SparkSession, data_dir: str, old_edition: int = 2022, new_edition: int = 2023
) -> DataFrame:
    """Compare two editions of each index and validate the score change reported in the newer one.

    Countries are matched by code, since spellings vary between editions. A country that appears in
    only one edition is retained with null comparison columns.
    """
    inputs = Inputs(spark, data_dir)
    entries = ranking_entries(inputs).filter(
        col("edition").isin(old_edition, new_edition)
    )
    entry = struct(
        "report_id", "page_no", "line_no", "gti_rank", "gti_score", "changeinscore_yoy"
    )
    old, new = col("old"), col("new")
    score_change = new["gti_score"] - old["gti_score"]
    abs_error = F.round(F.abs(new["changeinscore_yoy"] - score_change), 9)
    return (
        inputs.codes.keep_coded(entries, "country")
        .groupBy("index_name", "country_code")
        .agg(
            F.min(when(col("edition") == old_edition, entry)).alias("old"),
            F.min(when(col("edition") == new_edition, entry)).alias("new"),
        )
        .select(
            "index_name",
            "country_code",
            old["gti_rank"].alias(f"rank_{old_edition}"),
            old["gti_score"].alias(f"score_{old_edition}"),
            new["gti_rank"].alias(f"rank_{new_edition}"),
            new["gti_score"].alias(f"score_{new_edition}"),
            (old["gti_rank"] - new["gti_rank"]).alias("places_up"),
            score_change.alias("score_change"),
            (abs_error <= REPORTED_CHANGE_TOLERANCE).alias("printed_change_ok"),
        )
    )
