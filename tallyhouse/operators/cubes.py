"""Unpivot wide blocks (dates as rows, series as columns) to long format without a shuffle."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    get,
    lower,
    posexplode,
    spark_partition_id,
    transform,
    when,
)

from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.numbers import storable_or_null
from tallyhouse.operators.rejects import to_json_record, rejection

Dimensions = Mapping[str, Sequence[str]]

# Maps each stored dimension to the names it can have in exports.
DIMENSIONS = {
    "country": ("country", "location"),
    "indicator": ("indicator", "variable"),
    "measure": ("measure",),
    "frequency": ("frequency",),
}

CELLS_PER_TASK_SETTING = "spark.tallyhouse.cellsPerTask"
CELLS_PER_TASK = 750_000


def _level(names: Sequence[str]) -> Column:
    """Return the zero-based header level of the first dimension matching `names`, or -1."""
    is_match = transform("dims", lambda dim: lower(dim).isin(*names))
    return (array_position(is_match, True) - 1).cast("int")


def _get_cell_value(date_no: Column, series_no: Column) -> Column:
    return storable_or_null(get(get("cells", date_no), series_no))


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition blocks by cell count, for steps that buffer a partition's unpivoted rows.

    Spark splits a scan by stored bytes, but an unpivoted row is about 100 times the size of its
    cell. Only the packed blocks are shuffled, and only if a partition exceeds the cell limit.
    `blocks` is read twice.
    """
    spark = blocks.sparkSession
    limit = int(spark.conf.get(CELLS_PER_TASK_SETTING, str(CELLS_PER_TASK)))
    cell_count = array_size("headers").cast("long") * array_size("date_labels")
    partition_sizes = blocks.groupBy(spark_partition_id()).agg(
        F.sum(cell_count).alias("cells")
    )
    total_cells, max_cells = partition_sizes.agg(F.sum("cells"), F.max("cells")).first()
    if (max_cells or 0) <= limit:
        return blocks
    cores = spark.sparkContext.defaultParallelism
    return blocks.repartition(
        cores * math.ceil(total_cells / limit / cores), "block_id", "headers"
    )


def explode_series(blocks: DataFrame, dimensions: Dimensions = DIMENSIONS) -> DataFrame:
    """Return one row per series, with its `series_no` in the block and a column per dimension."""
    levels = {f"_{name}_level": _level(aliases) for name, aliases in dimensions.items()}
    return (
        blocks.withColumns(levels)
        .select("*", posexplode("headers").alias("series_no", "_labels"))
        .withColumns(
            {name: get("_labels", col(f"_{name}_level")) for name in dimensions}
        )
        .drop("dims", "headers", "_labels", *levels)
    )


def transpose_blocks(
    blocks: DataFrame, dimensions: Dimensions = DIMENSIONS
) -> DataFrame:
    """Like `explode_series`, but replace `cells` with the series' `values`, one per date label."""

    def get_values(_: Column, series_no: Column) -> Column:
        return transform(
            "date_labels", lambda _, date_no: _get_cell_value(date_no, series_no)
        )

    series = explode_series(
        blocks.withColumn("cells", transform("headers", get_values)), dimensions
    )
    return series.withColumn("values", get("cells", "series_no")).drop("cells")


def unpivot_blocks(blocks: DataFrame, dimensions: Dimensions = DIMENSIONS) -> DataFrame:
    """Unpivot to one row per series and date; keep missing cells and flag bad dates as rejects.

    `value` remains a double, which is cheaper to compare and shuffle than the stored decimal.
    Date labels are parsed once per block. Series are exploded before dates, so a filter on
    country or indicator prunes a series before any of its cells is read.
    """
    with_dates = blocks.withColumn("dates", transform("date_labels", parse_iso_date))
    date_label = get("date_labels", "date_no")
    is_malformed = col("date").isNull() & date_label.isNotNull()
    return (
        explode_series(with_dates, dimensions)
        .select("*", posexplode("dates").alias("date_no", "date"))
        .withColumn("value", _get_cell_value(col("date_no"), col("series_no")))
        .select(
            "block_id",
            "dataset",
            *dimensions,
            "date",
            "value",
            "exported_at",
            rejection(
                when(is_malformed, "malformed date"),
                col("block_id"),
                to_json_record(*dimensions, date_label.alias("date"), "value"),
            ),
        )
    )
