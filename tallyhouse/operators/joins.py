"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from tallyhouse.functions.sql import quoted
from tallyhouse.storage import materialize

BROADCAST_LIMIT_SETTING = "spark.tallyhouse.broadcastLimitBytes"
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT_SETTING = "spark.tallyhouse.rowsPerShare"
ROWS_PER_SALT = 100_000
SALT_BUCKETS = 1024

_FIXED_WIDTH = NumericType | BooleanType | DateType | TimestampNTZType


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` to estimate its in-memory size and check it against the broadcast limit."""
    variable_width = [
        quoted(f.name) for f in df.schema if not isinstance(f.dataType, _FIXED_WIDTH)
    ]
    widths = [f"coalesce(octet_length(string({name})), 0)" for name in variable_width]
    row_bytes = " + ".join([f"{8 * len(df.columns) + 8}L", *widths])
    (total_bytes,) = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES)
    )
    return total_bytes <= int(limit)


def broadcast_if_small(df: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if `df` fits the limit; otherwise leave it for a shuffle join.

    If given, `bound` is measured instead. It should be at least as large and cheaper to compute.
    """
    return broadcast(df) if fits_broadcast(df if bound is None else bound) else df


def crowded_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the skewed keys (those with more than `threshold` rows) and their `row_count`."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("row_count"))
    return key_counts.filter(col("row_count") > threshold)


def get_rows_per_salt(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(ROWS_PER_SALT)))


def _salt_skewed_keys(
    left: DataFrame, right: DataFrame, keys: list[str], rows_per_share: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides and the join keys, adding the salt column `_share` if any key is skewed."""
    skewed_keys = materialize(crowded_keys(left, keys, rows_per_share), "crowded_keys")
    if skewed_keys.isEmpty():
        return left, right, keys
    skewed_keys = broadcast_if_small(
        skewed_keys.withColumnRenamed("row_count", "_crowd")
    )
    salt_count = ceil(coalesce("_crowd", lit(1)) / rows_per_share)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_keys, keys, "left").withColumn("_share", salt).drop("_crowd")
        )

    row_hash = xxhash64(*map(quoted, left.columns), spark_partition_id())
    salted_left = with_salt(left, pmod(row_hash, salt_count))
    replicated_right = with_salt(right, explode(sequence(lit(0), salt_count - 1)))
    return salted_left.hint("merge"), replicated_right, [*keys, "_share"]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    rows_per_share: int,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join with at most about `rows_per_share` left rows per key and task.

    Left rows of a skewed key are hashed into salt buckets, and its right rows are replicated to
    every bucket. Adaptive query execution is not enough: it detects skew by size in bytes, which
    says little about a key that is frequent on both sides, and it skips joins whose partitioning
    the next step relies on. `left` is read twice.
    """
    left, right, keys = _salt_skewed_keys(left, right, keys, rows_per_share)
    return left.join(right, keys, how).drop("_share")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with unique keys, broadcasting it if it fits and salting otherwise.

    Both sides may be read twice, so materialize inputs that are expensive to compute.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, get_rows_per_salt(df.sparkSession), how)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, tuple[Callable[[Column], Column], Column]],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a whole group to one task.

    `aggregates` maps each new column to (function, input); the function must be able to merge its
    own partial results, as sum, min and max do. Groups are split into salt buckets by the hash of
    `salt_columns`. Only the partial aggregates are merged in one task, and the result is joined
    back on group and salt. Null keys are grouped like any other value. `df` is read twice.
    """
    salted = df.withColumns(
        {"_group": struct(*keys), "_salt": pmod(xxhash64(*salt_columns), SALT_BUCKETS)}
    )
    partials = salted.groupBy("_group", "_salt").agg(
        *[agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items()]
    )
    window = Window.partitionBy("_group")
    merged = partials.withColumns(
        {
            name: agg_func(col(name)).over(window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(merged, ["_group", "_salt"]).drop("_group", "_salt")


def join_as_of(
    facts: DataFrame, history: DataFrame, key: str, at: str, start: str
) -> DataFrame:
    """Join each fact to the history row for its key with the latest `start` not after `at`.

    `history` has one row per key and start. It is converted to non-overlapping validity periods,
    so facts are neither sorted by time nor duplicated; unmatched facts get nulls. If the periods
    are too large to broadcast, the join is salted and `facts` is read twice.
    """
    columns = [quoted(name) for name in (*facts.columns, *history.drop(key).columns)]
    end = lead(start).over(Window.partitionBy(key).orderBy(start))
    periods, keys = history.withColumn("_end", end), [key]
    if fits_broadcast(periods):
        periods = broadcast(periods)
    else:
        rows_per_salt = get_rows_per_salt(facts.sparkSession)
        facts, periods, keys = _salt_skewed_keys(facts, periods, keys, rows_per_salt)
    key_aliases = {name: f"_period_{name}" for name in keys}
    conditions = [
        *(col(name) == col(alias) for name, alias in key_aliases.items()),
        col(at) >= col(start),
        col("_end").isNull() | (col(at) < col("_end")),
    ]
    return facts.join(
        periods.withColumnsRenamed(key_aliases), conditions, "left"
    ).select(*columns)
