"""Small DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    to_json,
    xxhash64,
)

from tallyhouse.functions.sql import quoted
from tallyhouse.operators.joins import broadcast_if_small, crowded_keys
from tallyhouse.storage import materialize


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for the operators: replace invalid UTF-8 and convert null to an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def with_pushdown_barrier(df: DataFrame, expr: Column) -> tuple[DataFrame, Column]:
    """Add `expr` under an unused column name and return the DataFrame and the new column.

    Predicate pushdown would inline an expensive expression into every filter that uses it. Spark
    cannot push such a filter through a generator, so the expression is evaluated only once.
    """
    name = "_value"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return df.withColumn(name, explode_outer(array(expr))), col(name)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten an expensive struct into columns, replacing any columns with the same names."""
    extended_df, struct_col = with_pushdown_barrier(df, struct)
    fields = extended_df.schema[-1].dataType.names
    return extended_df.withColumns({name: struct_col[name] for name in fields}).drop(
        struct_col
    )


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoting their names to handle special characters."""
    return [col(quoted(name)) for name in df.columns]


def lot(key: Column | str, seed: int) -> Column:
    """Hash `key` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(key, lit(seed)), 11) / lit(float(2**53))


def bounded_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Return up to `size` rows with the smallest key hashes. `df` is scanned twice.

    Rows are prefiltered so that each task does not return `size` rows of its own.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(lot(key, seed) < fraction).orderBy(lot(key, seed), key).limit(size)


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per id, chosen deterministically. Rows with a null id are all kept.

    Only the id column and the rows with duplicate ids are shuffled.
    """
    duplicate_ids_df = materialize(
        crowded_keys(df.select(key).dropna(), [key], 1), "repeated_ids"
    )
    if duplicate_ids_df.isEmpty():
        return df
    duplicate_ids_df = broadcast_if_small(duplicate_ids_df.select(key))
    columns = quoted_columns(df)
    window = Window.partitionBy(col("row")[key]).orderBy(to_json("row"))
    deduplicated_df = (
        df.join(duplicate_ids_df, key, "left_semi")
        .select(F.struct(*columns).alias("row"))
        .withColumn("place", row_number().over(window))
        .filter("place = 1")
        .select("row.*")
    )
    return (
        df.join(duplicate_ids_df, key, "left_anti")
        .select(*columns)
        .union(deduplicated_df)
    )
