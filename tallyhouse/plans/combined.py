"""Jobs that combine data from multiple providers using standard country codes.

The sources are unioned and aggregated once instead of being joined to each other.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    size,
    struct,
    substring_index,
    xxhash64,
    year,
)

from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.agreement import find_agreeing_series
from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import median_per_key
from tallyhouse.operators.rejects import accepted
from tallyhouse.plans import current, datasets
from tallyhouse.sinks.warehouse import EXTERNAL, Warehouse
from tallyhouse.sources.tables import Inputs
from tallyhouse.storage import materialize

OBSERVATIONS = f"{EXTERNAL}.observations"

# How each provider labels the national homicide rate.
FEED_HOMICIDE_RATE = "Intentional homicides (per 100,000 people)"
CUBE_HOMICIDE_RATE = (
    "dataset = 'crime' AND indicator = 'Homicide rate' AND measure = 'Value'"
)
STATS_HOMICIDE_RATE = """
    dataset = 'homicide' AND indicator = 'Homicide victims' AND measurement = 'Rate per 100,000'
"""
CUBE_RULE_OF_LAW = "dataset = 'homicide' AND indicator = 'Rule of Law'"
NATIONAL_TOTAL_FILTER = "dimension = 'Total' AND category = 'Total' AND sex = 'Total'"


def union_observations(inputs: Inputs) -> DataFrame:
    """Union the dated, finite values from the cubes, feed and statistics, and add country codes."""
    cubes = accepted(datasets.checked_cubes(inputs.files("cube_blocks"))).selectExpr(
        "concat('cube_', dataset) AS source",
        "country",
        "indicator",
        "measure",
        "frequency",
        *[f"string(NULL) AS {name}" for name in ("dimension", "category", "sex")],
        "date",
        "double(value) AS value",
    )
    feed = accepted(datasets.checked_feed(inputs.files("feed_responses"))).selectExpr(
        "'feed' AS source",
        "country",
        "metric AS indicator",
        "year",
        "double(value) AS value",
    )
    statistics = datasets.dated_statistics(inputs["crime_stats"]).selectExpr(
        "concat('stats_', dataset) AS source", "measurement AS measure", "*"
    )
    annual_df = union_by_name([feed, statistics]).selectExpr(
        "*", "'A' AS frequency", "year AS date"
    )
    combined_df = cubes.unionByName(annual_df.select(*cubes.columns))
    valid_df = combined_df.filter(
        col("date").isNotNull() & finite_or_null(col("value")).isNotNull()
    )
    enriched_df = inputs.codes.attach(valid_df, "country")
    return enriched_df.select("source", "country_code", *cubes.columns[1:])


def store_observations(warehouse: Warehouse, observations: DataFrame) -> None:
    """Write `observations` partitioned by source and year, overwriting only the sources present."""
    partition_columns = ["source", "year"]
    rebalanced_df = observations.withColumn("year", year("date")).hint(
        "rebalance", *map(col, partition_columns)
    )
    warehouse.replace_partitions(
        OBSERVATIONS, rebalanced_df, partition_columns, hidden=["year"]
    )


def unified_observations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the cubes, feed and yearly statistics as one long-format table with country codes.

    Only dated, finite values are kept, including revisions. The table is partitioned by source and
    year, and `store_observations` can overwrite a single source.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    store_observations(warehouse, union_observations(Inputs(spark, data_dir)))
    return warehouse.read(OBSERVATIONS)


def _get_feed_values(inputs: Inputs, metric: str, output_column: str) -> DataFrame:
    observations = current.get_current_observations(inputs, metric)
    return observations.selectExpr(
        "country", "year(year) AS year", f"double(value) AS {output_column}"
    )


def _get_annual_cube_values(
    inputs: Inputs, condition: str, output_column: str
) -> DataFrame:
    readings = current.current_readings(inputs).filter(
        f"frequency = 'A' AND {condition}"
    )
    return readings.selectExpr(
        "country", "year(date) AS year", f"double(value) AS {output_column}"
    )


def country_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per country and year from the incidents, feed, cubes and rankings.

    Each row has incident and death totals and the means of the current homicide rate, rule-of-law
    score and risk scores. A country-year is included if it appears in any source.
    """
    inputs = Inputs(spark, data_dir)
    sources = [
        current.current_incidents(inputs).selectExpr(
            "country_txt AS country", "iyear AS year", "killed"
        ),
        _get_feed_values(inputs, FEED_HOMICIDE_RATE, "homicide_rate"),
        _get_annual_cube_values(inputs, CUBE_RULE_OF_LAW, "rule_of_law"),
        current.ranking_entries(inputs).selectExpr(
            "country", "edition AS year", "gti_score AS risk_score"
        ),
    ]
    return (
        inputs.codes.keep_coded(
            union_by_name(sources).filter("year IS NOT NULL"), "country"
        )
        .groupBy("country_code", "year")
        .agg(
            count("killed").alias("incidents"),
            coalesce(F.sum("killed"), lit(0.0)).alias("killed"),
            *[
                avg(name).alias(name)
                for name in ("homicide_rate", "rule_of_law", "risk_score")
            ],
        )
    )


def homicide_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare homicide rates reported by two or three providers for the same country and year.

    Uses each provider's current value. `spread` is the maximum rate minus the minimum.
    """
    inputs = Inputs(spark, data_dir)
    statistics = inputs["crime_stats"].filter(
        f"{STATS_HOMICIDE_RATE} AND {NATIONAL_TOTAL_FILTER}"
    )
    sources = [
        statistics.select("country", "year", "received_at", "value"),
        _get_feed_values(inputs, FEED_HOMICIDE_RATE, "feed_rate"),
        _get_annual_cube_values(inputs, CUBE_HOMICIDE_RATE, "cube_rate"),
    ]
    latest_record = current.latest_statistic(
        among=finite_or_null(col("value")).isNotNull()
    )
    rates = array_compact(array("feed_rate", "cube_rate", "stats_rate"))
    spread = F.round(array_max(rates) - array_min(rates), 8)
    return (
        inputs.codes.keep_coded(
            union_by_name(sources).filter("year IS NOT NULL"), "country"
        )
        .groupBy("country_code", "year")
        .agg(
            avg("feed_rate").alias("feed_rate"),
            avg("cube_rate").alias("cube_rate"),
            latest_record["value"].alias("stats_rate"),
        )
        .withColumns({"sources": size(rates), "spread": spread})
        .filter("sources >= 2")
    )


def indicator_label_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest pairs of equivalent indicators that providers label differently.

    Matching uses non-zero national annual values. A pair must agree within 1% on at least four,
    and at least 60%, of its shared country-years. The optional `provider_series` input is included
    when available.
    """
    inputs = Inputs(spark, data_dir)
    labels = ("source", "indicator", "measure")
    national_df = (
        union_observations(inputs)
        .filter("frequency = 'A'")
        .withColumn("year", year("date"))
    )
    national_df = national_df.filter(
        f"NOT startswith(source, 'stats_') OR {NATIONAL_TOTAL_FILTER}"
    )
    if "provider_series" in inputs:
        national_df = union_by_name(
            [national_df, inputs.codes.attach(inputs["provider_series"], "country")]
        )
    valid_df = (
        national_df.withColumnsRenamed({"country_code": "place", "year": "period"})
        .dropna(subset=["indicator", "place", "period"])
        .filter(finite_or_null(col("value")) != 0)
    )
    # The median of each year's revisions is robust to isolated outliers.
    annual_medians = materialize(
        median_per_key(valid_df, [*labels, "place", "period"], "value")
        .withColumn("series", xxhash64(*labels))
        .withColumn("provider", substring_index("source", "_", 1)),
        "yearly",
    )
    pairs = materialize(find_agreeing_series(annual_medians), "agreeing")
    series_labels = materialize(
        annual_medians.select("series", *labels).distinct(), "series_names"
    )
    series_labels = series_labels.select("series", struct(*labels))
    for side in "ab":
        pairs = lookup_join(pairs, series_labels.toDF(side, f"name_{side}"), [side])
    ordered_pair = {"a": least("name_a", "name_b"), "b": greatest("name_a", "name_b")}
    return pairs.filter("name_a.indicator != name_b.indicator").select(
        *[
            ordered_pair[side][label].alias(f"{label}_{side}")
            for side in ordered_pair
            for label in labels
        ],
        col("shared").alias("shared_points"),
        col("agreeing").alias("agreeing_points"),
    )
