"""Readers for CSV with a header, stored as individual files or as one file per table row.

Records are single-line, except in `quoted_records`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    from_csv,
    from_json,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.dates import parse_utc_time
from tallyhouse.functions.encodings import UNDECODABLE_CHAR
from tallyhouse.functions.numbers import parse_as
from tallyhouse.functions.sql import quoted
from tallyhouse.operators.columns import Transform, apply_steps, with_pushdown_barrier
from tallyhouse.operators.rejects import rejection

_CORRUPT_RECORD_COLUMN = "_misfit"
_FIELD_COUNT_ERROR = "wrong number of fields"
_OPTIONS = {
    "escape": '"',
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    # The parser cannot validate the field count when column pruning is enabled.
    "columnPruning": "false",
}
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
# An opening quote only counts at the start of a field. An unclosed quote runs to the end of the file.
_FIELD = rf"(?:{_QUOTED_FIELD}?)?+[^,\r\n]*+"
_UNCLOSED_QUOTE_PATTERN = rf"\A(?:{_FIELD},)*+{_QUOTED_FIELD[:-1]}\z"


def _text_schema(header: Sequence[str]) -> str:
    return ", ".join(
        f"{quoted(name)} string" for name in (*header, _CORRUPT_RECORD_COLUMN)
    )


def _fields(record: Column, header: Sequence[str]) -> Column:
    return when(
        record[_CORRUPT_RECORD_COLUMN].isNull(),
        array(*[record[name] for name in header]),
    )


def read_csv_files(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    """Read the CSV files at `path` into one (file_id, file_path, line, fields) row per record.

    Large files are split across tasks. A record whose field count differs from the header's
    has null `fields` and keeps its raw `line`.
    """
    records = spark.read.options(header=True, **_OPTIONS).csv(
        path, _text_schema(header)
    )
    return records.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        "_metadata.file_path",
        col(_CORRUPT_RECORD_COLUMN).alias("line"),
        _fields(struct(*map(quoted, records.columns)), header).alias("fields"),
    )


def _split_off_header(files: DataFrame) -> DataFrame:
    """Replace `csv_text` with its `header_line` and the remaining non-empty `lines`."""
    lines = with_pushdown_barrier(array_remove(split("csv_text", r"\r?\n"), ""))
    data_lines = F.slice("lines", 2, array_size("lines"))
    split_df = files.withColumn("lines", lines).drop("csv_text")
    return split_df.withColumns({"header_line": get("lines", 0), "lines": data_lines})


def read_packed_csv(files: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse whole files stored in `csv_text` like `read_csv_files`, adding a `record_no`."""
    record = with_pushdown_barrier(from_csv("line", _text_schema(header), _OPTIONS))
    return (
        _split_off_header(files)
        .select("*", posexplode("lines").alias("record_no", "line"))
        .withColumn("_record", record)
        .withColumn("fields", _fields(col("_record"), header))
        .drop("header_line", "lines", "_record")
    )


def rejected_fields(record: Column, header: Sequence[str]) -> Column:
    """Recover the `fields` of a record rejected by `typed_records` from its CSV line or JSON."""
    json_fields = from_json(record, "array<string>")
    csv_fields = _fields(from_csv(record, _text_schema(header), _OPTIONS), header)
    return when(size(json_fields) == len(header), json_fields).otherwise(csv_fields)


def split_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields; Spark's parser needs the count in advance.

    Text after a closing quote is part of the same field: `"a,b"c` parses as `a,bc`.
    """

    def unquote(field: Column) -> Column:
        quoted_prefix = rf'\A"({_QUOTED_FIELD[1:-1]})"'
        unescaped = replace(
            regexp_extract(field, quoted_prefix, 1), lit('""'), lit('"')
        )
        unquoted = concat(unescaped, regexp_replace(field, quoted_prefix, ""))
        return when(field.startswith('"'), unquoted).otherwise(field)

    field_pattern = lit(f"((?:{_QUOTED_FIELD})?+[^,]*+),")
    raw_fields = regexp_extract_all(concat(line, lit(",")), field_pattern, 1)
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def untyped_records(files: DataFrame, blank_record: bool = False) -> DataFrame:
    """Explode `csv_text` into one row per record, with column `names` and field values in `texts`.

    Names are lowercased, and empty names become 'unnamed'. `texts` is null if a record's field
    count differs from the header's. `blank_record` appends an all-empty record to each file,
    so that header-only files still report their columns.
    """
    names = transform(
        split_fields(col("header_line")),
        lambda name: when(name == "", "unnamed").otherwise(lower(name)),
    )
    lines = col("lines")
    if blank_record:
        lines = array_append(lines, repeat(lit(","), size("names") - 1))
    return (
        _split_off_header(files)
        .withColumn("names", names)
        .withColumn("line", explode(lines))
        .drop("header_line", "lines")
        .withColumn("texts", with_pushdown_barrier(split_fields(col("line"))))
        .withColumn("texts", when(size("texts") == size("names"), col("texts")))
    )


def is_csv_name(path: Column) -> Column:
    return lower(path).endswith(".csv")


def strip_bom(text: Column) -> Column:
    return regexp_replace(text, r"\A\uFEFF", "")


def record_lines(text: Column) -> Column:
    """Split CSV text into raw, non-empty records.

    A record ends at LF, CRLF or a lone CR, except inside a quoted field.
    """
    return array_remove(
        regexp_extract_all(text, lit(f"{_FIELD}(?:,{_FIELD})*+"), 0), ""
    )


def header_columns(line: Column) -> dict[str, Column]:
    """Return a header's `names` and a `garbled` flag for bad encoding. NUL bytes indicate UTF-16."""
    return {
        "names": split_fields(line),
        "garbled": line.contains(UNDECODABLE_CHAR) | line.contains("\0"),
    }


def with_texts(lines: DataFrame) -> DataFrame:
    """Split `line` into `texts` and validate against `header_columns`, setting `problem` on failure."""
    line = col("line")
    reject_reason = (
        when(line.isNull(), "unsupported file type")
        .when(col("garbled") | line.contains(UNDECODABLE_CHAR), "unknown encoding")
        .when(
            line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN),
            "cut off inside quotes",
        )
        .when(size("texts") != size("names"), _FIELD_COUNT_ERROR)
    )
    split_df = lines.withColumn("texts", with_pushdown_barrier(split_fields(line)))
    return split_df.withColumn("problem", reject_reason).drop("line", "garbled")


def pad_short_records(records: DataFrame) -> DataFrame:
    """Pad short `quoted_records` rows with empty strings and clear their field count error."""
    missing_count = size("names") - size("texts")
    is_short = (col("problem") == _FIELD_COUNT_ERROR) & (missing_count > 0)
    padded = when(is_short, concat("texts", array_repeat(lit(""), missing_count)))
    return records.withColumns(
        {"texts": coalesce(padded, "texts"), "problem": when(~is_short, col("problem"))}
    )


def quoted_records(
    files: DataFrame, header_steps: Sequence[Transform] = ()
) -> DataFrame:
    """Explode `csv_text` into untyped records, supporting multiline quoted fields.

    Each row has the file's column `names`, its `texts` and its `row_no` among the non-empty records
    (the header is row 1). Invalid records have a `problem`. A file without a .csv extension yields
    one invalid record. `header_steps` transform `names` once per file, before the explode.
    """
    is_csv = is_csv_name(col("file_path"))
    lines = record_lines(strip_bom(col("csv_text")))
    data_lines = when(is_csv, F.slice("lines", 2, size("lines"))).otherwise(
        array(lit(None))
    )
    return (
        files.withColumn("lines", with_pushdown_barrier(when(is_csv, lines)))
        .withColumns(header_columns(get("lines", 0)))
        .transform(apply_steps, header_steps)
        .select("*", posexplode(data_lines).alias("row_no", "line"))
        .withColumn("row_no", col("row_no").cast("bigint") + 2)
        .drop("csv_text", "lines")
        .transform(with_texts)
    )


def _parse_field(text: Column, field: StructField) -> Column:
    data_type = field.dataType.simpleString()
    if data_type == "string":
        return nullif(text, lit(""))
    return (
        parse_utc_time(text)
        if data_type == "timestamp_ntz"
        else parse_as(text, data_type)
    )


def typed_records(
    records: DataFrame, schema: StructType, skipped_fields: int = 0
) -> DataFrame:
    """Parse `fields` into `schema` by position, ignoring the first `skipped_fields`.

    Empty fields become null and values are not trimmed. A record is marked as rejected if it has
    the wrong number of fields or a value that cannot be parsed as its column's type.
    """
    raw_values = {
        f.name: get("fields", index) for index, f in enumerate(schema, skipped_fields)
    }
    values = struct(
        *[
            _parse_field(raw_values[field.name], field).alias(field.name)
            for field in schema
        ]
    )
    reject_reason = when(col("fields").isNull(), _FIELD_COUNT_ERROR)
    for name, text in raw_values.items():
        reject_reason = reject_reason.when(
            (text != "") & col("_values")[name].isNull(), f"invalid {name}"
        )
    return records.withColumn("_values", with_pushdown_barrier(values)).select(
        *[
            name
            for name in records.columns
            if name not in ("fields", "line", "file_path")
        ],
        "_values.*",
        rejection(reject_reason, col("file_path"), coalesce("line", to_json("fields"))),
    )
