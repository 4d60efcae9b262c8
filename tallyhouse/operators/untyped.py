"""Schema inference and casting for untyped records: rows with arrays of column `names` and `texts`.

A table may have any number of columns, and each gets the type that fits all its values. Parquet and
Spark's planner only scale to a few thousand columns, so only the most frequent are stored at the
top level. The rest go in the overflow map `other_columns`, as variants of their inferred types.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_except,
    array_position,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.numbers import TYPE_PATTERNS
from tallyhouse.functions.sql import literal, format_in_list, quoted
from tallyhouse.functions.text import matches
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import top_n_per_key
from tallyhouse.operators.numbering import with_unique_id
from tallyhouse.operators.profiling import (
    INFERRED_TYPES,
    explode_fields,
    compatible_type_mask,
    narrowest_type,
)
from tallyhouse.operators.rejects import REJECTION, accepted
from tallyhouse.storage import materialize

MAX_TOP_LEVEL_COLUMNS = 2_000
OVERFLOW_COLUMN = "other_columns"

_COLUMN = ["table_name", "column_name"]
_HEADER = ["table_name", "names"]
# Matches cells that look like data. Years are excluded because they are plausible column names.
_VALUE_PATTERN = (
    rf"(?!\d{{4}}\z)(?:{TYPE_PATTERNS['double']})|{TYPE_PATTERNS['boolean']}"
)


def lacks_header(names: Column) -> Column:
    """Check whether a file's first row is blank or over a third of its non-empty cells look like data."""
    non_empty = F.filter(names, lambda name: name != "")
    values = F.filter(names, lambda name: matches(name, _VALUE_PATTERN))
    return (size(non_empty) == 0) | (3 * size(values) > size(non_empty))


def make_unique_names(names: Column, reserved: Sequence[str]) -> Column:
    """Lowercase names, replace blanks with 'unnamed' and add a number to duplicate or reserved ones."""
    blocked = lit([*reserved, OVERFLOW_COLUMN])
    cleaned = transform(
        names, lambda name: when(name != "", lower(name)).otherwise("unnamed")
    )

    def append_unique(acc: Column, name: Column) -> Column:
        suffixes = sequence(lit(2), size(acc) + 1)
        available = array_except(
            transform(suffixes, lambda n: concat_ws("_", name, n)), acc
        )
        is_taken = array_contains(acc, name)
        return array_append(acc, when(is_taken, available[0]).otherwise(name))

    suffixed = F.slice(
        aggregate(cleaned, blocked, append_unique), len(reserved) + 2, size(names)
    )
    return when(size(array_except(cleaned, blocked)) == size(names), cleaned).otherwise(
        suffixed
    )


def infer_columns(
    checked: DataFrame,
    table: Column,
    dates: bool,
    max_top_level: int = MAX_TOP_LEVEL_COLUMNS,
    missing: Sequence[str] = (),
) -> DataFrame:
    """Infer the schema of each `table` from its accepted records, returning one row per column.

    Each row has `table_name`, `column_name`, minimum `position`, `data_type`, `value_count` and
    `is_plain`, which flags the `max_top_level` most frequent columns. The `missing` markers are
    ignored for type inference, and count as values only in string columns.
    """
    text = col("text")
    data_type = narrowest_type(compatible_type_mask(dates, missing))
    value_count = count_if(~text.isin("", *missing))
    value_count = when(data_type == "string", count_if(text != "")).otherwise(
        value_count
    )
    columns = materialize(
        explode_fields(accepted(checked))
        .groupBy(table.alias("table_name"), "column_name")
        .agg(
            F.min("position").alias("position"),
            data_type.alias("data_type"),
            value_count.alias("value_count"),
            count("*").alias("uses"),
        ),
        "columns",
    )
    frequency_order = [desc("uses"), col("position"), col("column_name")]
    top_level = top_n_per_key(
        columns, ["table_name"], frequency_order, max_top_level, "place"
    )
    ranked = columns.join(top_level.select(*_COLUMN, "place"), _COLUMN, "left")
    return ranked.withColumn("is_plain", col("place").isNotNull()).drop("uses", "place")


def _collect_stored_columns(columns: DataFrame) -> dict[tuple[str, str], list[str]]:
    """Map each stored column's (name, type) to the tables that have it, in column order."""
    stored = columns.selectExpr(
        "NOT is_plain",
        "if(is_plain, position, 0)",
        f"if(is_plain, column_name, '{OVERFLOW_COLUMN}')",
        "if(is_plain, data_type, 'map')",
        "table_name",
    )
    tables_by_column = defaultdict(list)
    for *_, name, data_type, table in sorted(stored.distinct().collect()):
        tables_by_column[name, data_type].append(table)
    return tables_by_column


def _with_overflow_columns(headers: DataFrame, columns: DataFrame) -> DataFrame:
    """Add `_others`: the index, name and type of each header's overflow columns."""
    headers = materialize(with_unique_id(headers, "header"), "headers")
    exploded = headers.selectExpr(
        "table_name", "header", "posexplode(names) AS (at, column_name)"
    )
    typed = lookup_join(exploded, columns.filter("NOT is_plain"), _COLUMN)
    fields = sort_array(collect_list(struct("at", "column_name", "data_type")))
    overflow = typed.groupBy("header").agg(fields.alias("_others"))
    return headers.join(overflow, "header", "left").drop("header")


def _top_level_value_sql(index: int, data_type: str, missing: Sequence[str]) -> str:
    """Build SQL that casts the value at position `_places[index]` of `texts` to `data_type`."""
    text = f"get(texts, _places[{index}])"
    for marker in ["", *(() if data_type == "string" else missing)]:
        text = f"nullif({text}, {literal(marker)})"
    return f"CAST({text} AS {data_type})"


def _overflow_map_sql(missing: Sequence[str]) -> str:
    """Build SQL for the map of a record's populated overflow columns (`_others`)."""
    text = "texts[field.at]"
    cases = [f"WHEN '{name}' THEN {text}::{name}::variant" for name in INFERRED_TYPES]
    entry = f"struct(field.column_name, CASE field.data_type {' '.join(cases)} END)"
    null_markers = format_in_list(["", *missing])
    has_value = (
        f"if(field.data_type = 'string', {text} != '', {text} NOT IN {null_markers})"
    )
    populated = f"filter(coalesce(_others, array()), field -> {has_value})"
    return f"map_from_entries(transform({populated}, field -> {entry}))"


def with_typed_columns(
    checked: DataFrame, table: Column, columns: DataFrame, missing: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, dict[str, str]]]:
    """Replace the `names` and `texts` arrays with the typed `columns` from `infer_columns`.

    Also returns a mapping per table from result column names to the table's own names. These differ
    when tables use the same name with different types. Empty strings and absent columns become
    null, as do `missing` markers in non-string columns. Names must be unique within a record; they
    are resolved once per distinct header. Both DataFrames are read more than once.
    """
    tables_by_column = _collect_stored_columns(columns)
    type_counts = Counter(name for name, _ in tables_by_column)
    mappings = defaultdict(dict)
    exprs = []
    for index, ((name, data_type), tables) in enumerate(tables_by_column.items()):
        stored_name = name if type_counts[name] == 1 else f"{name} as {data_type}"
        is_top_level = name != OVERFLOW_COLUMN
        value = (
            _top_level_value_sql(index, data_type, missing)
            if is_top_level
            else _overflow_map_sql(missing)
        )
        exprs.append(
            f"if(table_name IN {format_in_list(tables)}, {value}, NULL) AS {quoted(stored_name)}"
        )
        for table_name in tables:
            mappings[table_name][stored_name] = name

    routed = checked.withColumn("table_name", when(col(REJECTION).isNull(), table))
    headers = routed.select(*_HEADER).dropna().distinct()
    if (OVERFLOW_COLUMN, "map") in tables_by_column:
        headers = _with_overflow_columns(headers, columns)
    col_names = expr(
        f"CAST(array{format_in_list(name for name, _ in tables_by_column)} AS array<string>)"
    )
    positions = transform(
        col_names, lambda name: array_position("names", name).cast("int") - 1
    )
    headers = materialize(headers.withColumn("_places", positions), "headers")
    joined = lookup_join(routed, headers, _HEADER, "left")
    return joined.selectExpr(*checked.drop("names", "texts").columns, *exprs), dict(
        mappings
    )


def select_columns(
    table: DataFrame, columns: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Select typed columns from the top level or overflow map; `columns` is this table's schema."""
    overflow = [name for name in names if name not in table.columns]
    metadata = columns.filter(col("column_name").isin(overflow)).select(
        "column_name", "data_type"
    )
    types = dict(metadata.collect())
    if unknown := [name for name in overflow if name not in types]:
        raise LookupError(f"the table has no columns named {unknown}")
    map_exprs = {
        name: f"CAST({OVERFLOW_COLUMN}[{literal(name)}] AS {types[name]})"
        for name in overflow
    }
    return table.selectExpr(
        *[f"{map_exprs.get(n, quoted(n))} AS {quoted(n)}" for n in names]
    )
