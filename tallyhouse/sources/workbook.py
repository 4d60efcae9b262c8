"""Streaming reader for the cells and shared strings of an XLSX file."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

# `kinds` has one character per column: the cell's type code, or a space for an empty cell.
TEXT, NUMBER, BOOLEAN = "t", "n", "b"
_KIND_OF_TYPE = {None: NUMBER, "n": NUMBER, "b": BOOLEAN}
# Dates are serial day numbers (1900 or 1904 date system) with a date format applied.
DATE_1900, DATE_1904 = "d", "m"
# A cell whose text is an unresolved index into the shared string table.
SHARED = "s"
# Built-in date format IDs, and the tokens to ignore when detecting dates in a custom format.
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile("_x00([0-9A-F]{2})_")
# Parts up to this size are parsed fully in memory, which is faster than streaming.
_SMALL_PART_BYTES = 256 * 1024

DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
)

SheetRow = tuple[int, list[str | None], str]


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of `part`, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[rel.attrib["Type"].rpartition("/")[2]] = (
            target
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield elements matching `tag`. In large parts, each is released after use to limit memory."""
    with archive.open(part) as stream:
        if archive.getinfo(part).file_size <= _SMALL_PART_BYTES:
            root = ElementTree.parse(stream).getroot()
            yield from root.iter(root.tag[: root.tag.find("}") + 1] + tag)
            return
        ancestors, suffix = [], "}" + tag
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                ancestors.append(element)
            elif ancestors.pop().tag.endswith(suffix):
                yield element
                ancestors[-1].remove(element)


def _rich_text(item: ElementTree.Element) -> str:
    is_plain = len(item) == 1 and item[0].tag.endswith("}t")
    text_nodes = (
        item if is_plain else [*item.findall("{*}t"), *item.findall("{*}r/{*}t")]
    )
    text = "".join(node.text or "" for node in text_nodes)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _date_styles(archive: zipfile.ZipFile, part: str) -> set[str]:
    """Return the indexes of the cell styles that use a date format."""
    styles = ElementTree.fromstring(archive.read(part))
    format_ids = _DATE_FORMAT_IDS | {
        num_fmt.get("numFmtId")
        for num_fmt in styles.findall("{*}numFmts/{*}numFmt")
        if {"d", "y"}
        & set(_FORMAT_LITERAL.sub("", num_fmt.get("formatCode", "")).lower())
    }
    cell_styles = enumerate(styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in format_ids
    }


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789")[:3]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def uncompressed_bytes(content: bytes) -> int:
    """Return the total uncompressed size from the ZIP directory, or 0 if it is unreadable."""
    try:
        return sum(
            part.file_size for part in zipfile.ZipFile(io.BytesIO(content)).infolist()
        )
    except DECODING_ERRORS:
        return 0


class Workbook:
    """XLSX workbook reader. A malformed file raises one of `DECODING_ERRORS`."""

    def __init__(self, content: bytes):
        self._book = archive = zipfile.ZipFile(io.BytesIO(content))
        main = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, main)
        root = ElementTree.fromstring(archive.read(main))
        sheet = root.findall("{*}sheets/{*}sheet")[0]
        rel_id = [
            value for name, value in sheet.attrib.items() if name.endswith("}id")
        ][0]
        self._sheet = parts[rel_id]
        self._pool = parts.get("sharedStrings")
        uses_1904 = any(
            p.get("date1904") in ("1", "true") for p in root.findall("{*}workbookPr")
        )
        self._date_kind = DATE_1904 if uses_1904 else DATE_1900
        self._date_styles = (
            _date_styles(archive, parts["styles"]) if "styles" in parts else set()
        )

    def shared_strings(self) -> Iterator[str]:
        return map(
            _rich_text,
            _iter_elements(self._book, self._pool, "si") if self._pool else (),
        )

    def rows(self, shared_strings: Sequence[str] | range) -> Iterator[SheetRow]:
        """Yield the first sheet's non-empty rows, with one text and one type code per column.

        If `shared_strings` is a range of indexes, shared string cells are left unresolved.
        """
        kind_by_type = _KIND_OF_TYPE | {
            "s": SHARED if isinstance(shared_strings, range) else TEXT
        }
        row_no = 0
        for row in _iter_elements(self._book, self._sheet, "row"):
            row_no = int(row.get("r", row_no + 1))
            namespace = row.tag.removesuffix("row")
            texts, kinds = [], ""
            for cell in row.iter(namespace + "c"):
                cell_type = cell.get("t")
                text = cell.findtext(namespace + "v") or None
                if cell_type == "s" and text:
                    if not 0 <= (index := int(text)) < len(shared_strings):
                        raise LookupError(f"there is no shared string {index}")
                    text = str(shared_strings[index])
                elif (inline := cell.find(namespace + "is")) is not None:
                    text, cell_type = _rich_text(inline), "inlineStr"
                padding = max(_column_number(cell.get("r", "")) - len(texts) - 1, 0)
                texts += [None] * padding + [text]
                kind = " " if text is None else kind_by_type.get(cell_type, TEXT)
                if kind == NUMBER and cell.get("s") in self._date_styles:
                    kind = self._date_kind
                kinds += " " * padding + kind
            if kinds.strip():
                yield row_no, texts, kinds
