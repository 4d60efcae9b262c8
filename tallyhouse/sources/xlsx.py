"""Read the first worksheet of each XLSX workbook.

Each task unzips its own files and emits raw sheet rows. Column mapping, type casting and
validation are done with Spark expressions.

A text cell usually holds only an index into the workbook's shared string table. Small workbooks
are resolved within a task. Large ones are streamed to an intermediate table, where cells are
joined to their strings, so no task holds a full string table or worksheet in memory.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    substr,
    when,
    zip_with,
)
from pyspark.sql.types import LongType, StructType

from tallyhouse.functions.sql import literal, format_in_list, quoted
from tallyhouse.operators.columns import with_pushdown_barrier, union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.workbook import (
    BOOLEAN,
    DATE_1900,
    DATE_1904,
    DECODING_ERRORS,
    NUMBER,
    SHARED,
    TEXT,
    Workbook,
    uncompressed_bytes,
)
from tallyhouse.storage import materialize

# Workbooks whose uncompressed size exceeds this threshold are treated as large.
LARGE_BYTES_SETTING = "spark.tallyhouse.largeWorkbookBytes"
LARGE_BYTES = 64 * 1024 * 1024
# Upper bound on the Deflate compression ratio.
_MAX_COMPRESSION_RATIO = 1032

_NUMERIC = (NUMBER, DATE_1900, DATE_1904)
_UNSUPPORTED = "unsupported file type"
_UNREADABLE = "unreadable workbook: {}"

_CELLS = "row_no int, texts array<string>, kinds string"
_NO_CELLS = [(None, None, None)]
_TEXTS = pa.list_(pa.string())
_ROWS_PER_BATCH = 5_000


def _build_record_batch(
    rows: Sequence[tuple], constants: Mapping[str, pa.Scalar]
) -> pa.RecordBatch:
    """Build a record batch from sheet rows, prepending the constant columns."""
    cells = [
        pa.array(*column)
        for column in zip(zip(*rows), (pa.int32(), _TEXTS, pa.string()))
    ]
    constant_arrays = [
        pa.repeat(constant, len(rows)) for constant in constants.values()
    ]
    return pa.record_batch(
        constant_arrays + cells, [*constants, "row_no", "texts", "kinds"]
    )


def _iter_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict[str, pa.Scalar], bytes]]:
    for batch in batches:
        for index in range(len(batch)):
            record = {name: batch[name][index] for name in batch.column_names}
            yield record, record.pop("content").as_py()


def _decode_small_workbook(
    carried: dict[str, pa.Scalar], content: bytes
) -> list[pa.RecordBatch]:
    """Decode a small workbook in memory. On failure, return only an error row, no partial data."""

    def metadata(
        headers: list | None, problem: str | None = None
    ) -> dict[str, pa.Scalar]:
        fields = {
            "headers": pa.scalar(headers, _TEXTS),
            "problem": pa.scalar(problem, pa.string()),
        }
        return carried | fields

    if not carried["file_path"].as_py().endswith(".xlsx"):
        return [_build_record_batch(_NO_CELLS, metadata(None, _UNSUPPORTED))]
    headers, batches = [], []
    try:
        workbook = Workbook(content)
        for rows in batched(
            workbook.rows([*workbook.shared_strings()]), _ROWS_PER_BATCH
        ):
            if not batches and rows[0][0] == 1:
                headers = [text.lower() if text else None for text in rows[0][1]]
            batches.append(_build_record_batch(rows, metadata(headers)))
    except DECODING_ERRORS as error:
        return [
            _build_record_batch(_NO_CELLS, metadata(None, _UNREADABLE.format(error)))
        ]
    return batches or [_build_record_batch(_NO_CELLS, metadata(headers))]


def streamed_parts(
    carried: dict[str, pa.Scalar], content: bytes
) -> Iterator[pa.RecordBatch]:
    """Stream a large workbook as batches of records, tagged by `part` and indexed by `place`.

    Emits a 'string' record per shared string, a 'row' record per sheet row, and a final 'file'
    record with the row count in `place` and any error in `problem`.
    """

    def to_batch(
        part: str, start: int, rows: Sequence, problem: str | None = None
    ) -> pa.RecordBatch:
        metadata = {"part": pa.scalar(part), "problem": pa.scalar(problem, pa.string())}
        positions = pa.array(range(start, start + len(rows)), pa.int64())
        return _build_record_batch(rows, carried | metadata).append_column(
            "place", positions
        )

    string_count = row_count = 0
    try:
        workbook = Workbook(content)
        for strings in batched(workbook.shared_strings(), _ROWS_PER_BATCH):
            yield to_batch(
                "string", string_count, [(None, [text], None) for text in strings]
            )
            string_count += len(strings)
        for rows in batched(workbook.rows(range(string_count)), _ROWS_PER_BATCH):
            yield to_batch("row", row_count, rows)
            row_count += len(rows)
        yield to_batch("file", row_count, _NO_CELLS)
    except DECODING_ERRORS as error:
        yield to_batch("file", 0, _NO_CELLS, _UNREADABLE.format(error))


def _map_workbooks(workbooks: DataFrame, decode: Callable, extra_ddl: str) -> DataFrame:
    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _iter_files(batches):
            yield from decode(*file)

    fields = [*workbooks.drop("content").schema, *StructType.fromDDL(extra_ddl)]
    return workbooks.mapInArrow(decode_partition, StructType(fields))


def _with_shared_strings(parts: DataFrame) -> DataFrame:
    """Resolve shared strings in the streamed sheet rows. Skewed join keys are salted."""
    strings = parts.filter("part = 'string'").selectExpr(
        "_book", "place AS number", "texts[0] text"
    )
    cells = (
        parts.filter("part = 'row'")
        .selectExpr(
            "_book", "place", "row_no", "kinds", "posexplode(texts) AS (index, text)"
        )
        .withColumn("kinds", expr("substr(kinds, index + 1, 1)"))
    )
    is_shared = col("kinds") == SHARED
    string_refs = cells.filter(is_shared).withColumn(
        "number", col("text").try_cast("bigint")
    )
    resolved = lookup_join(string_refs.drop("text"), strings, ["_book", "number"]).drop(
        "number"
    )
    return (
        union_by_name(
            [cells.filter(~is_shared), resolved.withColumn("kinds", lit(TEXT))]
        )
        .groupBy("_book", "place", "row_no")
        .agg(sort_array(collect_list(struct("index", "text", "kinds"))).alias("cells"))
        .selectExpr(
            "* EXCEPT (cells)", "cells.text texts", "array_join(cells.kinds, '') kinds"
        )
    )


def _read_large_workbooks(workbooks: DataFrame) -> DataFrame:
    with_ids = workbooks.withColumn("_book", monotonically_increasing_id())
    extra_ddl = f"part string, problem string, {_CELLS}, place bigint"
    parts = materialize(
        _map_workbooks(with_ids, streamed_parts, extra_ddl), "workbook_parts"
    )
    rows = materialize(_with_shared_strings(parts), "sheet_rows")
    headers = rows.filter("place = 0 AND row_no = 1").selectExpr(
        "_book", "transform(texts, text -> lower(nullif(text, ''))) AS headers"
    )
    files = (
        parts.filter("part = 'file'")
        .drop("part", "row_no", "texts", "kinds")
        .join(headers, "_book", "left")
        .withColumn(
            "headers", expr("if(problem IS NULL, coalesce(headers, array()), NULL)")
        )
    )
    enriched_rows = lookup_join(
        rows.drop("place"), files.filter("place > 0"), ["_book"]
    )
    return union_by_name([enriched_rows, files.filter("place = 0")]).drop(
        "_book", "place"
    )


def _is_large(threshold: int) -> Column:
    def get_uncompressed_sizes(contents: pa.Array) -> pa.Array:
        return pa.array(
            [uncompressed_bytes(content.as_py()) for content in contents], pa.int64()
        )

    return (
        col("file_path").endswith(".xlsx")
        & (length("content") >= threshold // _MAX_COMPRESSION_RATIO)
        & (arrow_udf(get_uncompressed_sizes, LongType())("content") > threshold)
    )


def sheet_rows(workbooks: DataFrame) -> DataFrame:
    """Expand `content` into one row per non-empty sheet row, including the header row.

    Each row has the file's lowercased `headers`, its `row_no`, and its cells' `texts` and `kinds`.
    A file with no rows produces one row with a null `row_no`, with `problem` set if the file is
    unreadable or not a workbook. The input is scanned eagerly to detect large workbooks.
    """
    threshold = int(
        workbooks.sparkSession.conf.get(LARGE_BYTES_SETTING, str(LARGE_BYTES))
    )
    extra_ddl = f"headers array<string>, problem string, {_CELLS}"
    is_large = _is_large(threshold)
    if not workbooks.filter(is_large).count():
        return _map_workbooks(workbooks, _decode_small_workbook, extra_ddl)
    small_file_rows = _map_workbooks(
        workbooks.filter(~is_large), _decode_small_workbook, extra_ddl
    )
    return union_by_name(
        [small_file_rows, _read_large_workbooks(workbooks.filter(is_large))]
    )


def _cell_sql(position: str, data_type: str) -> str:
    """Build SQL that extracts the cell at a one-based position in a sheet row."""
    kind = f"substr(kinds, {position}, 1)"
    text = f"get(texts, {position} - 1)"
    if data_type == "double":
        return f"if({kind} IN {format_in_list(_NUMERIC)}, try_cast({text} AS double), NULL)"
    return (
        f"if({kind} = '{BOOLEAN}', upper(string(try_cast({text} AS boolean))), {text})"
    )


def _below_header(df: DataFrame) -> DataFrame:
    return df.filter((col("row_no") > 1) | col("problem").isNotNull())


def bind_columns(
    df: DataFrame, text_cols: Sequence[str], numeric_cols: Mapping[str, str]
) -> DataFrame:
    """Map `sheet_rows` output to named columns, keeping data rows and one row per failed file.

    Each header in `text_cols` becomes a string column holding the cell's display text.
    `numeric_cols` maps additional column names to headers; values are null unless the cell is
    stored as a number. Source column order is irrelevant. For duplicate headers, the first is used.
    """
    specs = [(name, name, "string") for name in text_cols]
    specs += [(name, header, "double") for name, header in numeric_cols.items()]
    positions = ", ".join(
        f"int(array_position(headers, {literal(h)}))" for _, h, _ in specs
    )
    cell_exprs = [
        f"{_cell_sql(f'_positions[{index}]', data_type)} AS {quoted(name)}"
        for index, (name, _, data_type) in enumerate(specs)
    ]
    return (
        _below_header(df)
        .withColumn("_positions", with_pushdown_barrier(expr(f"array({positions})")))
        .selectExpr("* EXCEPT (headers, texts, kinds, _positions)", *cell_exprs)
    )


def _date_text_sql(position: str) -> str:
    """Build SQL that formats a date cell as ISO text (no time at midnight); null for non-dates."""
    kind = f"substr(kinds, {position}, 1)"
    days = _cell_sql(position, "double")
    # Excel's 1900 date system incorrectly treats 1900 as a leap year.
    offset = f"CASE {kind} WHEN '{DATE_1904}' THEN 1462 WHEN '{DATE_1900}' THEN int({days} < 61) END"
    millis = f"bigint(round(if({days} BETWEEN 0 AND 2950000, {days} + {offset}, NULL) * 86400000))"
    timestamp = (
        f"timestampadd(MILLISECOND, {millis}, TIMESTAMP_NTZ '1899-12-30 00:00:00')"
    )
    return f"regexp_replace(string({timestamp}), ' 00:00:00$', '')"


def untyped_records(df: DataFrame) -> DataFrame:
    """Like `bind_columns`, but for unknown headers: return `names` and `texts` arrays per row.

    Cells beyond the last header have null names, and dates are formatted as ISO text.
    """
    is_date = f"substr(kinds, index + 1, 1) IN {format_in_list([DATE_1900, DATE_1904])}"
    text = f"if({is_date}, {_date_text_sql('index + 1')}, {_cell_sql('index + 1', 'string')})"
    return (
        _below_header(df)
        .withColumn("names", zip_with("headers", "texts", lambda header, _: header))
        .withColumn("texts", expr(f"transform(names, (name, index) -> {text})"))
        .drop("headers", "kinds")
    )


def typed_cells(df: DataFrame) -> DataFrame:
    """Explode `sheet_rows` output into one row per non-null data cell, with typed value columns."""
    text = col("text")
    kind = substr("kinds", col("index") + 1, lit(1))
    type_name = (
        when(kind == TEXT, "text").when(kind == BOOLEAN, "boolean").otherwise("number")
    )
    cell_columns = {
        "col_no": col("index") + 1,
        "header": get("headers", "index"),
        "cell_type": type_name,
        "text_value": when(kind == TEXT, text),
        "number_value": when(kind.isin(*_NUMERIC), text.try_cast("double")),
        "bool_value": when(kind == BOOLEAN, text.try_cast("boolean")),
    }
    return (
        df.filter(col("row_no") > 1)
        .select("*", posexplode("texts").alias("index", "text"))
        .filter(text.isNotNull())
        .withColumns(cell_columns)
        .drop("problem", "headers", "texts", "kinds", "index", "text")
    )
