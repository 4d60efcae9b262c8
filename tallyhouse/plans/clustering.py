"""Cluster stored tables by country so that regional views read only a few files.

Loads sort each file by country, which lets a view skip most of the data in every file. This job
adds one shuffle to also limit each file to a narrow range of countries.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    input_file_name,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.functions.sql import quoted
from tallyhouse.operators.columns import union_with_source
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.manifest import SURROGATE_KEY_COLUMN, standard_manifest
from tallyhouse.plans.storing import reload_dataset
from tallyhouse.plans.views import GULF_STATES
from tallyhouse.sinks.loading import Target, load_tables, read_dataset, stored_tables
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.tables import Inputs
from tallyhouse.storage import materialize

# Target file size, measured as rows times columns.
VALUES_PER_FILE = 16_000_000


def _repartition_by_key_counts(
    df: DataFrame, keys: Sequence[str], salt: Column, row_count: int, num_files: int
) -> DataFrame:
    """Repartition into equal-sized ranges of low-cardinality `keys`, such as country names.

    Range bounds come from per-key counts because Spark's sampling would decode every column.
    """
    keyed_df = df.withColumn("_group", struct(*keys))
    group_size = col("_size")
    key_ranges = keyed_df.groupBy("_group").agg(count("*").alias("_size"))
    key_ranges = key_ranges.withColumn(
        "_start", F.sum(group_size).over(Window.orderBy("_group")) - group_size
    )
    position = col("_start") + pmod(salt, group_size)
    return (
        lookup_join(keyed_df, materialize(key_ranges, "country_spans"), ["_group"])
        .select(
            *map(quoted, df.columns),
            (position * num_files / row_count).cast("int").alias("_file"),
        )
        .repartitionById(num_files, "_file")
        .drop("_file")
    )


def cluster_dataset(warehouse: Warehouse, target: Target) -> None:
    """Rewrite a dataset's tables range-partitioned by `cluster_by`, preserving all rows and ids.

    The range key is salted with a row hash so that skewed countries span multiple files.
    """
    df = read_dataset(warehouse, target)
    if df is None:
        return
    salt = xxhash64(
        *map(
            quoted,
            (
                [SURROGATE_KEY_COLUMN]
                if SURROGATE_KEY_COLUMN in df.columns
                else df.columns
            ),
        )
    )
    keys = [*filter(None, [target.split_by]), target.cluster_by]
    row_count = df.count()
    estimated_files = row_count * len(df.columns) / VALUES_PER_FILE
    if estimated_files <= 1:
        # Spark coalesces small partitions when it chooses the ranges itself.
        df = df.repartitionByRange(*keys, salt)
    else:
        cores = warehouse.spark.sparkContext.defaultParallelism
        df = _repartition_by_key_counts(
            df, keys, salt, row_count, cores * math.ceil(estimated_files / cores)
        )
    load_tables(warehouse, target, df)


def get_region_file_stats(
    warehouse: Warehouse, target: Target, states: Sequence[str]
) -> dict[str, DataFrame]:
    """Return each table's row and file counts, both in total and for the given `states`."""
    stats_by_table = {}
    for table, version in stored_tables(warehouse, target).items():
        country = col(
            target.renames.get(table, {}).get(target.cluster_by, target.cluster_by)
        )
        counts_per_file = (
            warehouse.scan(version)
            .groupBy(input_file_name())
            .agg(
                count("*").alias("rows"),
                count_if(country.isin(*states)).alias("wanted"),
            )
        )
        stats_by_table[table] = counts_per_file.selectExpr(
            "coalesce(sum(rows), 0) AS row_count",
            "coalesce(sum(wanted), 0) AS region_rows",
            "count(*) AS files",
            "count_if(wanted > 0) AS region_files",
        )
    return stats_by_table


def cluster_by_country(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    states: Sequence[str] = GULF_STATES,
) -> DataFrame:
    """Cluster the fact tables by country and report how many files of each contain a region's rows.

    Run this after large loads. Without a `warehouse`, the tables are built from the inputs first.
    """
    inputs = None if warehouse else Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    stats_by_table = {}
    for dataset in standard_manifest().datasets:
        if dataset.target.cluster_by:
            if inputs:
                # Skip sorting during the load, since clustering sorts the rows anyway.
                unsorted_target = replace(dataset.target, cluster_by=None)
                reload_dataset(
                    warehouse, inputs, replace(dataset, target=unsorted_target)
                )
            cluster_dataset(warehouse, dataset.target)
            stats_by_table |= get_region_file_stats(warehouse, dataset.target, states)
    return union_with_source(stats_by_table, "table_name")
