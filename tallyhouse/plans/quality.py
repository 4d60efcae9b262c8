"""Data quality checks on the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.operators.checks import (
    MaxLength,
    NotNull,
    find_key_violations,
    count_rule_violations,
)
from tallyhouse.operators.columns import alias_columns, union_with_source
from tallyhouse.operators.profiling import profile_columns
from tallyhouse.plans.current import latest_statistic
from tallyhouse.plans.datasets import COUNTRY_RULES, STATISTICS_KEY
from tallyhouse.sources.feed import paging_audit
from tallyhouse.sources.tables import Inputs

COLUMN_RULES = {
    "countries": COUNTRY_RULES,
    "crime_stats": (
        NotNull("country"),
        NotNull("year"),
        MaxLength("iso3_code", 3),
        MaxLength("country", 80),
    ),
    "incidents": (NotNull("country_txt"), MaxLength("country_txt", 80)),
}


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the natural keys of the yearly statistics that are duplicated or contain a null.

    The result is empty if and only if the natural key is a valid primary key.
    """
    return find_key_violations(Inputs(spark, data_dir)["crime_stats"], STATISTICS_KEY)


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each not-null and length rule, with one scan per table."""
    inputs = Inputs(spark, data_dir)
    violations = {
        table: count_rule_violations(inputs[table], rules)
        for table, rules in COLUMN_RULES.items()
    }
    return union_with_source(violations, "table_name")


def incident_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw incident column to identify useful columns and missing-value markers."""
    return profile_columns(Inputs(spark, data_dir)["incidents"])


def feed_paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every fetch of an indicator received all expected pages.

    Unusable responses count as failed; duplicate or unexpected pages count as surplus.
    """
    return paging_audit(Inputs(spark, data_dir).files("feed_responses"))


def stats_totals_check(
    spark: SparkSession, data_dir: str, tolerance: float = 0.5
) -> DataFrame:
    """Find the yearly counts whose latest male and female values do not sum to the total."""
    sexes = ("Total", "Male", "Female")
    counts = Inputs(spark, data_dir)["crime_stats"].filter(
        "measurement = 'Count' AND country IS NOT NULL AND year IS NOT NULL"
    )
    latest_by_sex = {
        sex.lower(): latest_statistic(col("sex") == sex)["value"] for sex in sexes
    }
    return (
        counts.filter(col("sex").isin(*sexes))
        .groupBy("dataset", "country", "indicator", "dimension", "category", "year")
        .agg(*alias_columns(latest_by_sex))
        .withColumn("difference", col("total") - col("male") - col("female"))
        .filter(F.abs(nan_to_null(col("difference"))) > tolerance)
    )
