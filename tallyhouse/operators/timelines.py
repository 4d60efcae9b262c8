"""Value history and sessionization for time-ordered rows within a key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tallyhouse.storage import materialize


def build_value_history(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return one SCD Type 2 row (keys, version, value, valid_from, valid_to) per run of equal values.

    `df` must have one non-null `value` per key and time. Each key is sorted by a single task; use
    `build_value_history_bucketed` for keys with very many timestamps.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    changes = df.withColumn("_before", lag("value").over(window)).filter(
        ~col("value").eqNullSafe(col("_before"))
    )
    return changes.select(
        *keys,
        row_number().over(window).alias("version"),
        "value",
        col(time_col).alias("valid_from"),
        lead(time_col).over(window).alias("valid_to"),
    )


def build_value_history_bucketed(
    df: DataFrame, keys: Sequence[str], time_col: str, bucket: Column
) -> DataFrame:
    """Return the same result as `build_value_history`, parallelizing each key across time buckets.

    `bucket` must be a number that increases with time. Versions are computed within each bucket.
    Only one summary row per bucket is then sorted per key, to merge versions across boundaries.
    """
    partition_keys = ["_key", "_stretch"]
    bucketed = df.select(
        struct(*keys).alias("_key"), bucket.alias("_stretch"), time_col, "value"
    )
    bucket_versions = materialize(
        build_value_history(bucketed, partition_keys, time_col), "versions"
    )
    summaries = bucket_versions.groupBy(*partition_keys).agg(
        min_by(struct("value", "valid_from", "valid_to"), "version").alias("first"),
        max_by("value", "version").alias("last_value"),
        F.max("version").alias("versions"),
    )
    window = Window.partitionBy("_key").orderBy("_stretch")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = preceding.orderBy(desc("_stretch"))
    continues = col("continues")
    first_change = when(continues == 1, col("first.valid_to")).otherwise(
        col("first.valid_from")
    )
    versions_before = coalesce(
        F.sum(col("versions") - continues).over(preceding), lit(0)
    )
    boundaries = summaries.withColumn(
        "continues",
        lag("last_value").over(window).eqNullSafe(col("first.value")).cast("int"),
    ).select(
        *partition_keys,
        continues,
        (versions_before - continues).alias("shift"),
        F.min(first_change).over(following).alias("next_start"),
    )
    return (
        bucket_versions.join(boundaries, partition_keys)
        .filter(col("version") > continues)
        .select(
            "_key.*",
            (col("version") + col("shift")).cast("int").alias("version"),
            "value",
            "valid_from",
            coalesce("valid_to", "next_start").alias("valid_to"),
        )
    )


def sessionize_dates(
    df: DataFrame, key: str, member_col: str, gap_days: int
) -> DataFrame:
    """Return (key, first_date, last_date, members) per session of dates at most `gap_days` apart.

    `members` is an exact distinct count: a member is counted only if it has no previous date in the
    session. Rows can therefore be pre-aggregated by date and previous date before a single task
    sorts each key, so the date range bounds that task's input.
    """
    date = col("date")
    member_window = Window.partitionBy(key, member_col).orderBy(date)
    key_window = Window.partitionBy(key).orderBy(date)
    gap = datediff(date, lag(date).over(key_window))
    new_members = when(col("previous") >= col("first_date"), 0).otherwise(col("count"))
    return (
        df.select(key, member_col, date)
        .distinct()
        .withColumn("previous", lag(date).over(member_window))
        .groupBy(key, date, "previous")
        .count()
        .withColumn("first_date", when(gap.isNull() | (gap > gap_days), date))
        .withColumn("first_date", F.max("first_date").over(key_window))
        .groupBy(key, "first_date")
        .agg(F.max(date).alias("last_date"), F.sum(new_members).alias("members"))
    )
