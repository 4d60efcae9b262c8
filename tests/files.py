"""Minimal XLSX and PDF writers, and single-file reference readers to validate the library."""

import codecs
import io
import re
import zipfile
import zlib
from collections.abc import Sequence
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape

_SHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Cell styles by index: 0 = number with a unit, 1 = date, 2 = datetime.
_STYLES = """
    <numFmts>
        <numFmt numFmtId="164" formatCode="[Red]0 &quot;days&quot;"/>
        <numFmt numFmtId="165" formatCode="yyyy-mm-dd hh:mm"/>
    </numFmts>
    <cellXfs><xf numFmtId="164"/><xf numFmtId="14"/><xf numFmtId="165"/></cellXfs>
"""


def column_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return (column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


_COLUMN_NUMBERS = {column_letters(number): number for number in range(1, 200)}


def _relationships_xml(**targets: str) -> str:
    relationships = (
        f'<Relationship Id="{name}" Type="{_RELATIONSHIPS_NS}/{name.rstrip("12")}" Target="{target}"/>'
        for name, target in targets.items()
    )
    return f"<Relationships>{''.join(relationships)}</Relationships>"


def build_workbook(
    rows: Sequence[Sequence], string_mode: str = "shared", from_1904: bool = False
) -> bytes:
    """Build an XLSX workbook whose first sheet is stored as sheet2.xml.

    `string_mode` is "shared", "inline" or "formatted".
    """
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, datetime):
            days = (
                value - datetime(*(1904, 1, 1) if from_1904 else (1899, 12, 30))
            ) / timedelta(1)
            return f'<c r="{address}" s="{2 if days % 1 else 1}"><v>{days}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}" s="0"><v>{value}</v></c>'
        text = f"<t>{escape(value)}</t>"
        if string_mode == "inline":
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        rich_text = "".join(
            f"<r><rPr><b/></rPr><t>{escape(run)}</t></r>"
            for run in (value[:2], value[2:])
        )
        shared_strings.append(
            f"<si>{rich_text if string_mode == 'formatted' else text}</si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no: int, row: Sequence) -> str:
        non_null = [(n, value) for n, value in enumerate(row, 1) if value is not None]
        cells = "".join(
            render_cell(f"{column_letters(n)}{row_no}", value) for n, value in non_null
        )
        return f'<row r="{row_no}">{cells}</row>'

    data = f"<sheetData>{''.join(render_row(*item) for item in enumerate(rows, 1))}</sheetData>"
    sheets = '<sheets><sheet r:id="worksheet2"/><sheet r:id="worksheet1"/></sheets>'
    sheets = f'<workbookPr date1904="{int(from_1904)}"/>{sheets}'
    parts = {
        "_rels/.rels": _relationships_xml(officeDocument="xl/workbook.xml"),
        "xl/workbook.xml": f'<workbook {_SHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{sheets}</workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            worksheet1="worksheets/sheet1.xml",
            worksheet2="/xl/worksheets/sheet2.xml",
            sharedStrings="sharedStrings.xml",
            styles="styles.xml",
        ),
        "xl/styles.xml": f"<styleSheet {_SHEET_XMLNS}>{_STYLES}</styleSheet>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_SHEET_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SHEET_XMLNS}>{data}</worksheet>",
        "xl/sharedStrings.xml": f"<sst {_SHEET_XMLNS}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def read_workbook(
    file_path: str, content: bytes
) -> dict[int, dict[int, object]] | None:
    """Return the first sheet's values by row and column number, or None for an invalid file."""
    if not (file_path.endswith(".xlsx") and zipfile.is_zipfile(io.BytesIO(content))):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        exists = part in archive.namelist()
        return (
            minidom.parse(archive.open(part)).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for match in element.getElementsByTagName(tag)
            for node in match.childNodes
        )

    first_sheet_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (target,) = [
        rel.getAttribute("Target")
        for rel in rels
        if rel.getAttribute("Id") == first_sheet_id
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    parsers = {
        "s": lambda cell: shared_strings[int(get_text(cell, "v"))],
        "inlineStr": lambda cell: get_text(cell, "t"),
        "b": lambda cell: get_text(cell, "v") == "1",
        "": lambda cell: float(get_text(cell, "v")),
    }
    rows = {}
    for cell in find_elements("xl/" + target.removeprefix("/xl/"), "c"):
        if cell.hasChildNodes():
            letters, row_no = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            value = parsers[cell.getAttribute("t")](cell)
            rows.setdefault(int(row_no), {})[_COLUMN_NUMBERS[letters]] = value
    return rows


def page_stream(*lines: str) -> bytes:
    escaped = (re.sub(rb"([()\\])", rb"\\\1", line.encode("cp1252")) for line in lines)
    return (
        b"BT 12 TL 50 800 Td\n"
        + b"".join(b"(%b) Tj T*\n" % line for line in escaped)
        + b"ET"
    )


def build_pdf(*streams: bytes, deflate: bool = False) -> bytes:
    """Build a PDF with one page per content stream, storing the objects in reverse page order."""
    page_refs = b" ".join(b"%d 0 R" % (3 + 2 * page) for page in range(len(streams)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%b] >>" % page_refs,
    ]
    for stream in streams:
        data, filter_entry = (
            (zlib.compress(stream), b"/Filter /FlateDecode")
            if deflate
            else (
                stream,
                b"",
            )
        )
        objects.append(b"<< /Type /Page /Contents %d 0 R >>" % (len(objects) + 2))
        objects.append(
            b"<< /Length %d %b >>\nstream\n%b\nendstream"
            % (len(data), filter_entry, data)
        )
    serialized = [b"%d 0 obj\n%b\nendobj\n" % item for item in enumerate(objects, 1)]
    return (
        b"%PDF-1.4\n"
        + b"".join(reversed(serialized))
        + b"trailer << /Root 1 0 R >>\n%%EOF\n"
    )


def read_pdf(content: bytes) -> list[list[str]] | None:
    """Return the text lines of each page, or None if the file is truncated.

    Assumes the PDF draws one line of text at a time.
    """
    if not content.rstrip().endswith(b"%%EOF"):
        return None

    def read_from_object(object_id: bytes) -> bytes:
        return content.partition(b"\n%b 0 obj" % object_id)[2]

    pages = []
    for page_id in re.findall(
        rb"(\d+) 0 R", re.search(rb"/Kids ?\[(.*?)\]", content)[1]
    ):
        header, _, rest = read_from_object(
            re.search(rb"/Contents (\d+)", read_from_object(page_id))[1]
        ).partition(b"stream\n")
        stream = rest[: int(re.search(rb"/Length (\d+)", header)[1])]
        decoded_stream = zlib.decompress(stream) if b"Flate" in header else stream
        text_ops = [
            line for line in decoded_stream.split(b"\n") if re.search(rb" T[jJ]", line)
        ]
        raw = [
            b"".join(re.findall(rb"\(((?:[^\\)]|\\.)*)\)", line)) for line in text_ops
        ]
        unescaped = [re.sub(rb"\\([()])|(\\\\)", rb"\1\2", text) for text in raw]
        pages.append(
            [codecs.escape_decode(text)[0].decode("cp1252") for text in unescaped]
        )
    return pages
