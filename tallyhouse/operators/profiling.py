"""Type inference for string data, and column profiling such as null and distinct counts.

Untyped records are rows with two arrays of equal length: the column `names` and their `texts`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count_if,
    get,
    length,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tallyhouse.functions.numbers import TYPE_PATTERNS, parse_as
from tallyhouse.functions.sql import quoted
from tallyhouse.functions.text import matches
from tallyhouse.operators.columns import MISSING_MARKERS
from tallyhouse.operators.joins import lookup_join, with_group_aggregates
from tallyhouse.storage import materialize

# One bit per candidate type, narrowest first.
_TYPE_BITS = {
    name: 1 << index
    for index, name in enumerate([*TYPE_PATTERNS, "date", "timestamp_ntz"])
}
INFERRED_TYPES = (*_TYPE_BITS, "string")
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r" \d\d:\d\d:\d\d(?:\.\d{1,6})?"


def explode_fields(records: DataFrame) -> DataFrame:
    """Explode untyped records into one row per field, with `position`, `column_name` and `text`."""
    fields = records.select("*", posexplode("names").alias("position", "column_name"))
    return fields.withColumn("text", get("texts", "position"))


def compatible_type_mask(
    infer_dates: bool = False, missing_markers: Sequence[str] = ()
) -> Column:
    """Aggregate `explode_fields` output into a bitmask of types that fit all non-empty values.

    Values in `missing_markers` are compatible with every type.
    """
    text = col("text")
    mask = (
        when(
            parse_as(text, "bigint").isNotNull(),
            _TYPE_BITS["bigint"] | _TYPE_BITS["double"],
        )
        .when(parse_as(text, "double").isNotNull(), _TYPE_BITS["double"])
        .when(parse_as(text, "boolean").isNotNull(), _TYPE_BITS["boolean"])
    )
    if infer_dates:
        is_valid = text.try_cast("timestamp_ntz").isNotNull()
        mask = mask.when(
            matches(text, _DATE_PATTERN) & is_valid,
            _TYPE_BITS["date"] | _TYPE_BITS["timestamp_ntz"],
        )
        mask = mask.when(
            matches(text, _DATE_PATTERN + _TIME_PATTERN) & is_valid,
            _TYPE_BITS["timestamp_ntz"],
        )
    return bit_and(when(~text.isin("", *missing_markers), mask.otherwise(0)))


def narrowest_type(type_mask: Column) -> Column:
    candidates = [
        when(type_mask.bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return coalesce(*candidates, lit("string"))


def infer_column_types(records: DataFrame, file_column: str) -> DataFrame:
    """Infer the column types of untyped records, per file and across all files.

    `data_type` is the narrowest of bigint, double, boolean and string that fits all `value_count`
    non-empty values in the file; `merged_type` is the same across all files.
    """
    keys = [file_column, "position", "column_name"]
    column_stats = (
        explode_fields(records)
        .groupBy(*keys)
        .agg(
            count_if(col("text") != "").alias("value_count"),
            compatible_type_mask().alias("own"),
        )
    )
    aggregates = {"overall": (bit_and, col("own"))}
    return with_group_aggregates(
        materialize(column_stats, "types"), ["column_name"], aggregates, keys
    ).select(
        *keys,
        "value_count",
        narrowest_type(col("own")).alias("data_type"),
        narrowest_type(col("overall")).alias("merged_type"),
    )


def find_type_mismatches(
    records: DataFrame, group_key: str, source_columns: Sequence[str]
) -> DataFrame:
    """Find mismatched values in mostly numeric or mostly boolean columns, per `group_key`.

    Each row has the column's majority type (`usual_kind`) and its count (`usual_values`), one
    mismatched `text`, its `occurrences`, and their minimum `source_columns` tuple. `records` is
    read twice: columns are classified first so that free-text values are never shuffled.
    """
    text = col("text")
    kind = (
        when(parse_as(text, "double").isNotNull(), "number")
        .when(parse_as(text, "boolean").isNotNull(), "boolean")
        .otherwise("text")
    )
    column = struct(group_key, "column_name")
    fields = (
        explode_fields(records)
        .filter(text != "")
        .withColumns({"column": column, "kind": kind})
    )
    mixed_columns = (
        fields.groupBy("column", "kind")
        .count()
        .groupBy("column")
        .agg(
            max_by("kind", "count").alias("usual_kind"),
            F.max("count").alias("usual_values"),
            (F.sum("count") - F.max("count")).alias("strays"),
        )
        .filter("usual_kind != 'text' AND strays > 0 AND strays < usual_values")
    )
    return (
        lookup_join(
            fields.drop("names", "texts"),
            materialize(mixed_columns, "mixed_columns"),
            ["column"],
        )
        .filter("kind != usual_kind")
        .groupBy("column", "usual_kind", "usual_values", "text")
        .agg(
            F.count("*").alias("occurrences"),
            F.min(struct(*source_columns)).alias("first"),
        )
        .select(
            "column.*", "usual_kind", "usual_values", "text", "occurrences", "first.*"
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, missing-marker and exact distinct counts and max string length per column.

    The table is read once and unpivoted into (column, text) pairs, which are counted before the
    shuffle, so a constant column shuffles only one row per task.
    """

    def cast_to_string(field: StructField) -> str:
        # Adding zero normalizes -0.0 to 0.0, so equal numbers produce the same string.
        is_float = isinstance(field.dataType, DoubleType | FloatType)
        return f"string({quoted(field.name)}{' + 0' if is_float else ''})"

    cast_exprs = ", ".join(map(cast_to_string, df.schema))
    values = df.selectExpr(f"posexplode(array({cast_exprs})) AS (index, text)")
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS index", "NULL AS text", "0 AS count"
    )
    is_string = lit([isinstance(field.dataType, StringType) for field in df.schema])
    text, count = col("text"), col("count")
    return (
        values.groupBy("index", "text")
        .count()
        .unionByName(zero_counts)
        .groupBy("index")
        .agg(
            get(lit(df.columns), "index").alias("column_name"),
            F.sum(count).alias("row_count"),
            F.sum(when(text.isNull(), count).otherwise(0)).alias("null_rows"),
            F.sum(when(text.isin(*MISSING_MARKERS), count).otherwise(0)).alias(
                "marker_rows"
            ),
            count_if(~text.isin(*MISSING_MARKERS)).alias("distinct_values"),
            when(get(is_string, "index"), F.max(length(text))).alias("max_length"),
        )
        .drop("index")
    )
