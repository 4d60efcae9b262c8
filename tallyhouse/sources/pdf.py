"""Text extraction from PDF pages.

Each task decodes its files into text fragments with coordinates, which Spark sorts into reading
order. The built-in decoder supports simple fonts in uncompressed or Flate streams, and reports
other pages as unreadable. Pass a custom `decoder` to use a full PDF library.
"""

import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    get,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

Fragment = tuple[float, float, str]
Pages = dict[int, list[Fragment] | None]
# Takes file content and zero-based page numbers (None for all). Returns the requested pages that
# exist, with unreadable pages mapped to None.
Decoder = Callable[[bytes, Sequence[int] | None], Pages]

_PAGE_FIELDS = (
    "page_no int, status string, problem string,"
    " fragments array<struct<x:double, y:double, text:string>>"
)
_FRAGMENT = pa.struct([("x", pa.float64()), ("y", pa.float64()), ("text", pa.string())])
_PAGE_TYPES = (pa.int32(), pa.string(), pa.string(), pa.list_(_FRAGMENT))

_OBJECT = re.compile(
    rb"(\d+)\s+\d+\s+obj\b(.*?)(?:endobj|(?<=>>)\s*(stream)\r?\n)", re.S
)
_TOKEN = re.compile(
    rb"\((?:[^\\()]|\\.|\((?:[^\\()]|\\.)*\))*\)|<[\da-fA-F\s]*>|%[^\r\n]*|/?[^\s()<>\[\]/%]+",
    re.S,
)
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}


def _parse_objects(content: bytes) -> dict[int, tuple[bytes, bytes]]:
    """Map each object ID to its (dictionary, raw stream). Later definitions override earlier ones."""
    objects, position = {}, 0
    while match := _OBJECT.search(content, position):
        position = start = match.end()
        if match[3]:
            length = re.search(rb"/Length\s+(\d+)\s*[/>]", match[2])
            position = (
                start + int(length[1]) if length else content.index(b"endstream", start)
            )
        objects[int(match[1])] = (match[2], content[start:position])
        if b"/ObjStm" in match[2]:
            object_stream = _inflate(*objects[int(match[1])])
            first_offset = int(re.findall(rb"/First\s+(\d+)", match[2])[0])
            index = [int(token) for token in object_stream[:first_offset].split()]
            bounds = [first_offset + offset for offset in index[1::2]] + [
                len(object_stream)
            ]
            for object_id, begin, end in zip(index[::2], bounds, bounds[1:]):
                objects[object_id] = (object_stream[begin:end], b"")
    return objects


def _inflate(dictionary: bytes, stream: bytes) -> bytes:
    filters = re.findall(rb"/(\w+)Decode\b", dictionary)
    if filters not in ([], [b"Flate"]):
        raise ValueError("unsupported stream filter")
    return zlib.decompress(stream) if filters else stream


def _referenced_object_ids(dictionary: bytes, key: bytes) -> list[int]:
    """Return the IDs of the objects referenced by a dictionary entry."""
    entries = re.findall(rb"/%b\s*(\[[^\]]*\]|\d+\s+\d+\s+R)" % key, dictionary)
    return [
        int(object_id)
        for object_id in re.findall(rb"(\d+)\s+\d+\s+R", b"".join(entries[-1:]))
    ]


def _decode_string(token: bytes) -> str:
    def unescape(match: re.Match) -> bytes:
        if match[1]:
            return bytes([int(match[1], 8) % 256])
        return _ESCAPES.get(match[2], match[2] or b"")

    if token.startswith(b"<"):
        digits = b"".join(token[1:-1].split()).decode()
        raw = bytes.fromhex(digits + "0" * (len(digits) % 2))
    else:
        raw = re.sub(rb"\\(?:([0-7]{1,3})|\r\n?|\n|(.))", unescape, token[1:-1])
    return raw.decode("cp1252", "replace")


def _matrix(a: float, b: float, c: float, d: float, x: float, y: float) -> np.ndarray:
    return np.array([[a, b, 0], [c, d, 0], [x, y, 1]])


def _extract_fragments(stream: bytes) -> Iterator[Fragment]:
    """Yield a content stream's text fragments, each positioned at the start of its text line."""
    page_matrix = line_matrix = np.eye(3)
    leading = 0.0
    matrix_stack = []
    numbers = []
    strings = []
    for token in _TOKEN.findall(stream):
        if token[0] in b"(<":
            strings.append(_decode_string(token))
        elif token[0] in b"+-.0123456789":
            numbers.append(float(token))
        elif token[0] not in b"/%":
            if token == b"q":
                matrix_stack.append(page_matrix)
            elif token == b"Q":
                page_matrix = matrix_stack.pop()
            elif token == b"cm":
                page_matrix = _matrix(*numbers) @ page_matrix
            elif token in (b"BT", b"Tm"):
                line_matrix = _matrix(*numbers) if numbers else np.eye(3)
            elif token == b"TL":
                leading = numbers[0]
            elif token in (b"Td", b"TD"):
                line_matrix = _matrix(1, 0, 0, 1, *numbers) @ line_matrix
                leading = -numbers[1] if token == b"TD" else leading
            elif token in (b"T*", b"'", b'"'):
                line_matrix = _matrix(1, 0, 0, 1, 0, -leading) @ line_matrix
            if token in (b"Tj", b"TJ", b"'", b'"'):
                x, y, _ = line_matrix[2] @ page_matrix
                yield x, y, "".join(strings)
            numbers, strings = [], []


def _extract_page_text(
    objects: dict[int, tuple[bytes, bytes]], node: bytes
) -> list[Fragment] | None:
    """Return a page's fragments, or None if it uses a composite font.

    `node` must include the entries inherited from its ancestors in the page tree.
    """
    stream = b"\n".join(
        _inflate(*objects[ref]) for ref in _referenced_object_ids(node, b"Contents")
    )

    def resolve_refs(key: bytes) -> bytes:
        return b"".join(
            objects[ref][0]
            for ref in _referenced_object_ids(node, key)
            if ref in objects
        )

    node += resolve_refs(b"Resources")
    node += resolve_refs(b"Font")
    fonts = set(re.findall(rb"/([^\s/]+)\s+[\d.]+\s+Tf\b", stream))
    has_composite_font = any(
        b"/Type0" in resolve_refs(re.escape(font)) for font in fonts
    )
    return None if has_composite_font else list(_extract_fragments(stream))


def decode_pages(content: bytes, wanted: Sequence[int] | None) -> Pages:
    """Decode the requested pages (the default `Decoder`).

    Pages are numbered in document order, not storage order.
    """
    if not (
        content.startswith(b"%PDF-") and content.rstrip(b" \t\r\n\0").endswith(b"%%EOF")
    ):
        raise ValueError("not a complete PDF file")
    if _referenced_object_ids(content, b"Encrypt"):
        raise ValueError("encryption needs another decoder")
    objects = _parse_objects(content)
    catalog, _ = objects[_referenced_object_ids(content, b"Root")[0]]
    pages = []
    stack = [(root, b"") for root in _referenced_object_ids(catalog, b"Pages")]
    visited = set()
    while stack:
        object_id, inherited = stack.pop()
        node, _ = objects[object_id]
        merged_node = node if b"/Resources" in node else inherited + node
        if b"/Kids" not in node:
            pages.append(merged_node)
        elif object_id not in visited:
            visited.add(object_id)
            inheritable = re.sub(rb"/Kids\s*\[[^\]]*\]", b"", merged_node)
            stack += [
                (child, inheritable)
                for child in reversed(_referenced_object_ids(node, b"Kids"))
            ]
    return {
        page_no: _extract_page_text(objects, node)
        for page_no, node in enumerate(pages)
        if wanted is None or page_no in wanted
    }


def _page_rows(
    content: bytes, wanted: list[int] | None, decoder: Decoder
) -> list[tuple]:
    try:
        pages = decoder(content, wanted)
    except (ValueError, LookupError, TypeError, zlib.error) as error:
        message = f"unreadable report: {error}"
        return [(page_no, "unreadable", message, None) for page_no in wanted or [None]]
    missing_rows = [
        (n, "no_page", f"absent page: {n}", None)
        for n in wanted or ()
        if n not in pages
    ]
    unreadable_status = ("unreadable", "unreadable page: it needs another decoder")
    return missing_rows + [
        (
            page_no,
            *(unreadable_status if fragments is None else ("ok", None)),
            fragments,
        )
        for page_no, fragments in pages.items()
    ]


def _decode_batches(
    batches: Iterator[pa.RecordBatch], decoder: Decoder
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns(["content", "table_pages"])
        names = [*passthrough.schema.names, "page_no", "status", "problem", "fragments"]
        for index, (content, page_numbers) in enumerate(
            zip(batch["content"], batch["table_pages"])
        ):
            if rows := _page_rows(content.as_py(), page_numbers.as_py(), decoder):
                page_columns = [
                    pa.array(*column) for column in zip(zip(*rows), _PAGE_TYPES)
                ]
                passthrough_columns = passthrough.take([index] * len(rows)).columns
                yield pa.RecordBatch.from_arrays(
                    passthrough_columns + page_columns, names
                )


def report_pages(reports: DataFrame, decoder: Decoder = decode_pages) -> DataFrame:
    """Decode `content` into one row per distinct page in `table_pages`, dropping both columns.

    A null list selects every page. Each row has a `page_no`, a `status` ('ok', 'no_page' or
    'unreadable'), a `problem` unless the status is 'ok', and `page_text`: the lines from top to
    bottom, with a space between separately positioned fragments. An unreadable file with no pages
    listed yields one row with a null `page_no`.
    """

    def to_sort_key(fragment: Column, draw_order: Column) -> Column:
        line = (-F.round(fragment["y"])).alias("line")
        return struct(
            line, fragment["x"].alias("x"), draw_order, fragment["text"].alias("text")
        )

    def prepend_separator(fragment: Column, index: Column) -> Column:
        previous = get("fragments", index - 1)
        separator = when(previous["line"] != fragment["line"], "\n").when(
            previous["x"] != fragment["x"], " "
        )
        return concat_ws("", separator, fragment["text"])

    normalized_df = reports.withColumn(
        "table_pages", array_distinct(array_compact("table_pages"))
    )
    fields = [
        *reports.drop("content", "table_pages").schema,
        *StructType.fromDDL(_PAGE_FIELDS),
    ]
    return (
        normalized_df.mapInArrow(
            partial(_decode_batches, decoder=decoder), StructType(fields)
        )
        .withColumn("fragments", sort_array(transform("fragments", to_sort_key)))
        .withColumn(
            "page_text", array_join(transform("fragments", prepend_separator), "")
        )
        .drop("fragments")
    )
