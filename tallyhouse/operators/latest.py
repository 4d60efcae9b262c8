"""Top-N, first, max and median per key. Null keys are grouped like any other value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, numbered from 1 in `rank_column`.

    Spark applies the limit in every map task before the shuffle (a partial WindowGroupLimit), so
    even a heavily skewed key shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. `order_by` must break ties for a deterministic result."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def max_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum tuple of `columns` per key, compared left to right with nulls lowest.

    This is a plain aggregate, and cheaper than `first_per_key` when ordering by the whole row.
    """
    max_rows = df.groupBy(*keys).agg(F.max(struct(*columns)).alias("_winner"))
    return max_rows.select(*keys, "_winner.*")


def median_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the exact median of a non-null column per key (the lower median for even counts).

    Values are counted before the shuffle, so only each key's distinct values are sorted.
    """
    window = Window.partitionBy(*keys)
    count = col("count")
    midpoint_offset = 2 * F.sum(count).over(window.orderBy(column)) - F.sum(count).over(
        window
    )
    value_counts = (
        df.groupBy(*keys, column).count().withColumn("_surplus", midpoint_offset)
    )
    return value_counts.filter(col("_surplus").between(0, 2 * count - 1)).select(
        *keys, column
    )
