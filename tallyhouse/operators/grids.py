"""Reshape ragged spreadsheet grids. Spark rows are unordered, so `row_no` tracks position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)


def get_grid_shape(grid: Column) -> dict[str, Column]:
    """Return the row count, maximum width and number of shorter rows for an array of rows."""
    lengths = transform(grid, lambda cells: coalesce(array_size(cells), lit(0)))
    width = array_max(concat(lengths, array(lit(0))))
    return {
        "row_count": array_size(grid),
        "width": width,
        "short_rows": array_size(array_remove(lengths, width)),
    }


def explode_grid_rows(grids: DataFrame, grid_column: str = "grid") -> DataFrame:
    """Explode each grid into one (row_no, cells) row per sheet row, numbered from 1."""
    df = grids.select("*", posexplode(grid_column).alias("row_no", "cells")).drop(
        grid_column
    )
    return df.withColumn("row_no", col("row_no") + 1)


def skip_banner(df: DataFrame, banner_rows: int, margin_columns: int) -> DataFrame:
    """Drop the rows above the table and the columns to its left."""
    table_cells = F.slice("cells", margin_columns + 1, array_size("cells"))
    return df.filter(col("row_no") > banner_rows).withColumn("cells", table_cells)


def cells_to_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand `cells` into named columns, padding short rows with nulls and dropping extra cells."""
    return df.withColumns(
        {name: get("cells", index) for index, name in enumerate(names)}
    ).drop("cells")


def explode_padded_cells(grids: DataFrame, grid_column: str = "grid") -> DataFrame:
    """Return one (row_no, column_name, cell) row per position, padding short rows with nulls."""
    with_width = grids.withColumn("_width", get_grid_shape(col(grid_column))["width"])
    positions = explode(when(col("_width") > 0, sequence(lit(1), "_width")))
    return (
        explode_grid_rows(with_width, grid_column)
        .withColumn("_column", positions)
        .withColumns(
            {
                "column_name": concat(lit("Column "), col("_column").cast("string")),
                "cell": get("cells", col("_column") - 1),
            }
        )
        .drop("cells", "_width", "_column")
    )
