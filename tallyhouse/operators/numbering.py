"""Row ids and global ordering without an unpartitioned window over all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    struct,
)

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.storage import materialize

# Spark pads part numbers to five digits, so beyond this limit file names sort out of order.
_MAX_SORTED_FILES = 100_000


def with_unique_id(df: DataFrame, id_column: str = "id") -> DataFrame:
    """Add a unique, non-consecutive id without a shuffle. The id is stable once written."""
    return df.withColumn(id_column, monotonically_increasing_id() + 1)


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort globally, appending the input partition id to the range key to split skewed values."""
    exceeds_limit = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_SORTED_FILES
    )
    partition_limit = [_MAX_SORTED_FILES] if exceeds_limit else []
    return (
        df.withColumn("_input", spark_partition_id())
        .repartitionByRange(*partition_limit, *order_by, "_input")
        .drop("_input")
        .sortWithinPartitions(*order_by)
    )


def write_sorted(df: DataFrame, order_by: Sequence[Column], path: str) -> DataFrame:
    """Write sorted Parquet files whose name order follows `order_by`, and read them back."""
    _range_partition_and_sort(df, order_by).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_sorted_files(
    df: DataFrame, id_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number the output of `write_sorted` from 1, restarting for each `within` group.

    A row's number is its index in its file plus the row count of the preceding files, so only
    per-file counts are shuffled, not the rows themselves.
    """
    indexed = df.select(
        "*",
        struct(col("_metadata.file_name").alias("_file"), *within).alias("_run"),
        col("_metadata.row_index").alias("_index"),
    )
    runs = indexed.groupBy("_run").agg(
        count("*").alias("size"), F.min("_index").alias("first")
    )
    partition_id = regexp_extract("_run._file", r"^part-(\d+)", 1).cast("int")
    group_key = col("_run").withField("_file", lit(""))
    window = Window.partitionBy(group_key).orderBy(partition_id, "_run._file")
    offset = F.sum("size").over(window) - col("size") - col("first") + 1
    offsets = broadcast_if_small(
        runs.select("_run", offset.alias("_shift")), bound=runs
    )
    row_number = (col("_index") + col("_shift")).alias(id_column)
    return indexed.join(offsets, "_run").select(*df.columns, row_number)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    id_column: str = "id",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive bigint row numbers by `order_by`, starting at 1 for each `within` group.

    The sorted rows are materialized first, so the numbers are stable even if executors are lost.
    If `order_by` covers all columns, the result does not depend on the input partitioning.
    """
    full_order = [*map(asc_nulls_last, within), *order_by]
    sorted_df = materialize(_range_partition_and_sort(df, full_order), "sorted")
    return number_sorted_files(sorted_df, id_column, within)
