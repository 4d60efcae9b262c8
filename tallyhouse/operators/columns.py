"""DataFrame-level projections used to build load jobs. None of them triggers a shuffle."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from tallyhouse.functions.sql import format_in_list, quoted

Transform = Callable[[DataFrame], DataFrame]

# Missing-value markers in spreadsheet and data frame exports. "NA" is omitted: it is a country code.
MISSING_MARKERS = ("", "NaN")


def drop_by_position(rows: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Drop columns by zero-based position, raising if any position is out of range."""
    out_of_range = [
        position for position in positions if not 0 <= position < len(rows.columns)
    ]
    if out_of_range:
        raise ValueError(f"no columns to drop at positions {out_of_range}")
    return rows.drop(*[rows.columns[position] for position in positions])


def drop_by_name(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns by name, raising if any are missing, since that indicates schema drift."""
    missing_cols = [name for name in names if name not in rows.columns]
    if missing_cols:
        raise ValueError(f"no columns to drop named {missing_cols}")
    return rows.drop(*names)


def missing_to_null(
    rows: DataFrame, texts: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace NaN and the missing-value markers in `texts` with null in every column."""

    def nullify_missing(field: StructField) -> str:
        name = quoted(field.name)
        if isinstance(field.dataType, DoubleType | FloatType):
            return f"if(isnan({name}), NULL, {name}) AS {name}"
        if isinstance(field.dataType, StringType) and texts:
            return f"if({name} IN {format_in_list(texts)}, NULL, {name}) AS {name}"
        return name

    return rows.selectExpr(*map(nullify_missing, rows.schema))


def conform_to_schema(
    rows: DataFrame, schema: StructType, *, by_position: bool = False
) -> DataFrame:
    """Select and cast columns to match the target schema.

    Matching by name is case-insensitive, drops extra columns and fills missing ones with null.
    Matching by position requires the same number of columns as the schema.
    """
    if by_position:
        if len(rows.columns) != len(schema):
            raise ValueError(
                f"expected {len(schema)} columns, found {len(rows.columns)}"
            )
        rows = rows.toDF(*schema.names)
    source_cols = {name.lower(): col(quoted(name)) for name in rows.columns}
    cast_cols = [
        source_cols.get(field.name.lower(), lit(None)).cast(field.dataType)
        for field in schema
    ]
    return rows.select(*cast_cols).toDF(*schema.names)


def apply_steps(rows: DataFrame, steps: Iterable[Transform]) -> DataFrame:
    """Apply dataset-specific cleaning steps in order; Spark fuses them into a single pass."""
    return reduce(lambda df, step: df.transform(step), steps, rows)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union like `union_by_name`, prepending a `source_col` column that names each row's source."""
    return union_by_name(
        df.select(lit(source).alias(source_col), "*") for source, df in dfs.items()
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expensive expression so that predicate pushdown cannot cause it to be recomputed.

    Spark inlines a projected expression into every filter that it pushes down, but it does not
    push filters through a generator. A generator also starts a new codegen method, which keeps
    the generated code for very wide rows small enough for the JVM to compile.
    """
    return explode(array(expression))
