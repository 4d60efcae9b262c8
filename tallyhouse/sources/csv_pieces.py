"""Read large CSV files in parallel, even when quoted fields contain line breaks.

Files are split into chunks after line feeds, so a chunk starts either at a record boundary or
inside quotes. A task cannot tell which, so it parses its chunk both ways, recording the final quote
state and the number of records that start in it. Prefix sums over these summaries, one row per
chunk, then give each chunk's actual initial quote state and first row number. Only records that
span a chunk boundary need a shuffle to be reassembled.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.encodings import decode_line, decode_text
from tallyhouse.operators.columns import (
    Transform,
    apply_steps,
    with_pushdown_barrier,
    union_by_name,
)
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.sources.delimited import (
    header_columns,
    is_csv_name,
    quoted_records,
    record_lines,
    with_texts,
    strip_bom,
)
from tallyhouse.sources.landing import read_landing_files
from tallyhouse.sources.tables import Inputs
from tallyhouse.storage import materialize

# Files over this many bytes are read in chunks, which exceed this size by at most one line.
CHUNK_BYTES_SETTING = "spark.tallyhouse.csvPieceBytes"
DEFAULT_CHUNK_BYTES = 8 * 1024 * 1024

# Spark reads thousands of rows per batch, but a batch never spans row groups.
_SINGLE_ROW_PER_GROUP_OPTIONS = {"parquet.block.row.count.limit": "1"}
_FILE_COLUMNS = ["file_id", "file_path", "dataset"]
_CHUNK_KEY = ["file_id", "split", "line_no"]


def _slice_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Slice batches at split boundaries and every `size` bytes, yielding (group key, slice)."""
    offset = 0
    for batch in batches:
        end_offsets = offset + np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        group_keys = np.array([batch["file_id"], batch["split"], end_offsets // size])
        boundaries = np.flatnonzero(np.diff(group_keys).any(axis=0)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield tuple(group_keys[:, start]), batch[start:end]
        offset = end_offsets[-1]


def _concat_lines(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into chunks of about `size` bytes, keeping each first line's metadata."""
    for _, slices in groupby(_slice_batches(batches, size), itemgetter(0)):
        lines = pa.concat_batches(map(itemgetter(1), slices))
        text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(lines)], lines["text"]), ""
        )
        yield lines[:1].drop_columns("text").append_column("text", text)


def read_chunks(
    spark: SparkSession, folder: str, size: int, code_page: str | None = None
) -> DataFrame:
    """Read a landing folder's CSV files over `size` bytes as chunks of whole lines in `text`.

    Within a file, chunks are ordered by `split` and `line_no`.
    """
    lines_df = spark.read.schema("value string, dataset string").text(
        folder, lineSep="\n"
    )
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    is_large_csv = (col("_metadata.file_size") > size) & is_csv_name(
        col("_metadata.file_name")
    )
    lines_df = lines_df.filter(is_large_csv).select(
        xxhash64(path).alias("file_id"),
        path.alias("file_path"),
        "dataset",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_no"),
        concat(decode_line(col("value"), code_page), lit("\n")).alias("text"),
    )
    return lines_df.mapInArrow(partial(_concat_lines, size=size), lines_df.schema)


def split_into_chunks(files_df: DataFrame, size: int) -> DataFrame:
    """Like `read_chunks`, but for rows that hold a whole file in `csv_text`."""
    text = concat(strip_bom(col("csv_text")), lit("\n"))
    chunks = regexp_extract_all(text, lit(rf"(?s).{{0,{size}}}[^\n]*+\n"), 0)
    return (
        files_df.select(*_FILE_COLUMNS, posexplode(chunks).alias("line_no", "text"))
        .withColumn("split", lit(0))
        .repartition(files_df.sparkSession.sparkContext.defaultParallelism, *_CHUNK_KEY)
    )


def _split_chunk_records(starts_in_quotes: Column) -> Column:
    """Split a chunk into records. If `starts_in_quotes`, the first continues an earlier record."""
    return record_lines(concat(when(starts_in_quotes, '"').otherwise(""), "text"))


def _parse_both_quote_states(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's parse results for starting outside (index 0) and inside (index 1) quotes."""
    parses = array(_split_chunk_records(lit(False)), _split_chunk_records(lit(True)))
    # A record includes the chunk's trailing line feed only if a quote is still open.
    ends_in_quotes = r"size(way) > 0 AND endswith(element_at(way, -1), '\n')"
    return chunks_df.withColumn("ways", with_pushdown_barrier(parses)).selectExpr(
        *chunks_df.columns,
        f"transform(ways, way -> int({ends_in_quotes})) AS ends",
        "transform(ways, (way, inside) -> size(way) - inside) AS starts",
        "length(ways[1][0]) - 1 AS rest_length",
    )


def _resolve_chunk_starts(chunks_df: DataFrame) -> DataFrame:
    """Determine whether each chunk starts `inside` quotes and how many records start `before` it.

    A chunk either preserves or flips the quote parity. A chunk that ends in the same state from
    both initial states, as can happen with a stray quote mid-field, resets the parity. `endless`
    flags the chunks within a final record that has an unterminated quote.
    """
    ordered_window = Window.partitionBy("file_id").orderBy("split", "line_no")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    end_if_outside = col("ends")[0]
    end_if_inside = col("ends")[1]
    correction = when(end_if_outside == end_if_inside, end_if_outside - col("flips"))
    parity = col("flips") + coalesce(
        last(correction, True).over(running_window), lit(0)
    )
    records_started = get("starts", "inside")
    in_last_record = col("before") == F.sum(records_started).over(file_window)
    return (
        chunks_df.withColumn(
            "flips", count_if(end_if_outside > end_if_inside).over(running_window)
        )
        .withColumn("ends_inside", pmod(parity, 2).cast("int"))
        .withColumn("inside", lag("ends_inside", 1, 0).over(ordered_window))
        .withColumn(
            "before", F.sum(records_started).over(running_window) - records_started
        )
        .withColumn(
            "endless", in_last_record & (last("ends_inside").over(file_window) == 1)
        )
        .select(*_CHUNK_KEY, "inside", "before", "endless")
    )


def parse_chunk_records(
    chunks_df: DataFrame, header_steps: Sequence[Transform] = ()
) -> DataFrame:
    """Materialize and parse chunks, giving the same result as `quoted_records` on whole files.

    Each record must fit in one row. Only an unterminated record may be arbitrarily long; it is
    rejected with just the text from its first chunk.
    """
    chunks_df = materialize(
        _parse_both_quote_states(chunks_df), "csv_pieces", _SINGLE_ROW_PER_GROUP_OPTIONS
    )
    starts_df = materialize(_resolve_chunk_starts(chunks_df), "csv_starts")
    resolved_df = chunks_df.join(broadcast_if_small(starts_df), _CHUNK_KEY)
    continuation = expr(
        "listagg(left(text, rest_length)) WITHIN GROUP (ORDER BY split, line_no) AS rest"
    )
    spanning_df = resolved_df.filter("inside = 1 AND NOT endless").withColumnRenamed(
        "before", "row_no"
    )
    continuations_df = materialize(
        spanning_df.groupBy("file_id", "row_no").agg(continuation), "csv_rests"
    )
    lines_df = (
        resolved_df.select(
            "*",
            posexplode(_split_chunk_records(col("inside") == 1)).alias("place", "line"),
        )
        .filter("place >= inside")
        .withColumn("row_no", expr("before + place - inside + 1"))
        .select(*_FILE_COLUMNS, "before", "row_no", "line")
        .join(broadcast_if_small(continuations_df), ["file_id", "row_no"], "left")
        .withColumn("line", concat_ws("", "line", "rest"))
    )
    headers_df = lines_df.filter("before = 0 AND row_no = 1")
    headers_df = headers_df.select("file_id", "line").withColumns(
        header_columns(col("line"))
    )
    headers_df = materialize(
        apply_steps(headers_df.drop("line"), header_steps), "csv_headers"
    )
    body_df = lines_df.filter("row_no > 1").drop("before", "rest")
    return with_texts(lookup_join(body_df, headers_df, ["file_id"]))


def csv_records(
    inputs: Inputs,
    name: str,
    header_steps: Sequence[Transform] = (),
    code_page: str | None = None,
) -> DataFrame:
    """Parse an input like `quoted_records`, splitting large files across tasks.

    Lines that are not valid UTF-8 are decoded with `code_page`; if none is given, their records
    are flagged as malformed.
    """
    spark = inputs.spark
    folder = inputs.loose_folder(name)
    size = int(spark.conf.get(CHUNK_BYTES_SETTING, str(DEFAULT_CHUNK_BYTES)))
    if folder:
        files_df = read_landing_files(spark, folder, "dataset string")
        raw_content = col("content")
    else:
        files_df = inputs.files(name).withColumn(
            "length", zeroifnull(octet_length("csv_text"))
        )
        raw_content = col("csv_text")
    files_df = files_df.withColumn("csv_text", decode_text(raw_content, code_page))
    small_df = files_df.filter(col("length") <= size).select(*_FILE_COLUMNS, "csv_text")
    large_df = files_df.filter(col("length") > size)
    is_csv = is_csv_name(col("file_path"))
    # Large non-CSV files are rejected by file name, without being read.
    unchunked_df = quoted_records(
        union_by_name([small_df, large_df.filter(~is_csv).select(*_FILE_COLUMNS)]),
        header_steps,
    )
    if large_df.filter(is_csv).isEmpty():
        return unchunked_df
    if folder:
        chunks_df = read_chunks(spark, folder, size, code_page)
    else:
        chunks_df = split_into_chunks(large_df.filter(is_csv), size)
    return union_by_name([unchunked_df, parse_chunk_records(chunks_df, header_steps)])
