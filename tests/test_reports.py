import re
from itertools import batched

import pytest

from tallyhouse.operators.layouts import extract_ranking_tables
from tallyhouse.plans import loads, scans
from tests.files import page_stream, read_pdf, build_pdf
from tests.helpers import assert_rows, frame, stored_rows, write_inputs

NUMBER_PATTERN = r"([+-]?\d+(?:\.\d+)?)"


@pytest.fixture(scope="module")
def listed_pages(data_dir):
    """Return (file, page_no, status, lines) for each listed page of the sample reports."""
    results = []
    for file in stored_rows(data_dir, "report_files"):
        pages = read_pdf(file["content"])
        for page_no in set(file["table_pages"]) - {None}:
            if pages is not None and 0 <= page_no < len(pages):
                results.append((file, page_no, "ok", pages[page_no]))
            else:
                results.append(
                    (file, page_no, "unreadable" if pages is None else "no_page", None)
                )
    return results


def parse_ranking_rows(listed_pages, country_pattern: str) -> list[tuple]:
    rows = []
    for file, page_no, _, lines in listed_pages:
        for line_no, line in enumerate((lines or [])[3:], start=4):
            cleaned = " ".join(line.split()).replace("GTI", "")
            if match := re.fullmatch(
                rf"(\d+) ({country_pattern}) {NUMBER_PATTERN} {NUMBER_PATTERN}", cleaned
            ):
                values = (int(match[1]), match[2], float(match[3]), float(match[4]))
                rows.append(
                    (file["file_id"], file["edition"], page_no, line_no, *values)
                )
    return rows


def test_scan_extracts_text_from_listed_pages(spark, data_dir, listed_pages):
    expected = [
        (file["file_id"], page_no, status, None if lines is None else "\n".join(lines))
        for file, page_no, status, lines in listed_pages
    ]
    assert_rows(scans.pdf_page_scan(spark, data_dir), expected)


def test_load_parses_four_token_lines(spark, data_dir, listed_pages):
    assert_rows(
        loads.load_ranking_report(spark, data_dir),
        parse_ranking_rows(listed_pages, r"\S+"),
    )


def parse_space_padded_ranking(pages: list[list[str]]) -> list[tuple]:
    """Parse ranking rows from a report whose cells are separated by two or more spaces."""
    aliases = {
        "position": "rank",
        "state": "country",
        "points": "score",
        "score change": "change",
    }
    header, raw_entries = None, []
    for page_no, lines in enumerate(pages):
        for line_no, line in enumerate(() if "Annex" in lines else lines, start=1):
            cells = re.split(" {2,}", line.replace("\xa0", " ").strip())
            names = [aliases.get(cell.lower(), cell.lower()) for cell in cells]
            if "rank" in names:
                header = list(dict.fromkeys(names))
            elif len(cells) >= 3:
                has_change = (
                    len(cells) == 4 or len(cells) > 4 and not cells[4][0].isalpha()
                )
                columns = (
                    header or ["rank", "country", "score", "change"][: 3 + has_change]
                )
                entries = batched(cells, len(columns))
                raw_entries += [
                    (page_no, line_no, dict(zip(columns, entry))) for entry in entries
                ]

    def parse_number(text: str) -> float | None:
        cleaned = re.sub(r",(?=\d{3})|%", "", text).replace(",", ".")
        return float(cleaned) if cleaned[-1].isdigit() else None

    return [
        (*location, int(e["rank"].lstrip("=")), e["country"])
        + (parse_number(e["score"]), parse_number(e.get("change", "-")))
        for *location, e in raw_entries
    ]


def test_layout_extraction_finds_all_rankings_and_flags_example_tables(
    spark, data_dir, listed_pages
):
    extracted = (
        scans.report_layout_extract(spark, data_dir).filter("NOT doubtful").collect()
    )
    entries = {
        (*row[1:5], row.rank, row.country, row.score, row.change) for row in extracted
    }
    assert set(parse_ranking_rows(listed_pages, ".+")) <= entries
    files = stored_rows(data_dir, "report_files")
    pages_by_file = {file["file_id"]: read_pdf(file["content"]) for file in files}
    assert all(
        pages_by_file[row[0]][row[2]][0].endswith("Index")
        for row in entries
        if row[0] in pages_by_file
    )
    expected = [
        (file["file_id"], file["edition"], *entry)
        for file in stored_rows(data_dir, "layout_reports")
        for entry in parse_space_padded_ranking(read_pdf(file["content"]) or [])
    ]
    assert_rows([row for row in entries if row[0] not in pages_by_file], expected)


def test_unsupported_font_fails_only_pages_using_it_and_custom_decoder_reads_them(
    spark, tmp_path
):
    fonts = b"/Resources << /Font 90 0 R >> /Kids"
    objects = (
        b"90 0 obj << /F1 91 0 R /F10 92 0 R >> endobj 91 0 obj << /Subtype /Type1 >> endobj"
        b" 92 0 obj << /Subtype /Type0 >> endobj\ntrailer"
    )
    base_pdf = build_pdf(b"BT /F1 9 Tf (simple) Tj ET", b"BT /F10 9 Tf <0001> Tj ET")
    content = base_pdf.replace(b"/Kids", fonts).replace(b"trailer", objects)
    data_dir = write_inputs(
        tmp_path, report_files=[(1, "a.pdf", 2022, [0, 1], content)]
    )
    expected = [(1, 0, "ok", "simple"), (1, 1, "unreadable", None)]
    assert_rows(scans.pdf_page_scan(spark, data_dir), expected)

    def stub_decoder(content, page_numbers):
        return {1: [(0.0, -float(n), f"{n} Oman 2.0 0.1") for n in range(4)]}

    decoded_df = scans.pdf_page_scan(spark, data_dir, decoder=stub_decoder)
    assert_rows(decoded_df.select("page_no", "status"), [(0, "no_page"), (1, "ok")])
    assert loads.load_ranking_report(spark, data_dir, decoder=stub_decoder).count() == 1
    assert (
        scans.report_layout_extract(spark, data_dir, decoder=stub_decoder).count() == 4
    )


def test_scan_handles_drawing_order_escapes_and_compression(spark, tmp_path, warehouse):
    content_stream = (
        rb"BT 1 0 0 1 90 700 Tm (right) Tj 1 0 0 1 50 700 Tm [(C\364) -20 (te \(a\)\\)] TJ"
        rb" 0 40 Td <546F70> Tj ET"
    )
    uncompressed, deflated = (
        build_pdf(b"", content_stream, deflate=flag) for flag in (False, True)
    )
    # The truncated file is synthetic.
    files = [
        (1, "plain.pdf", 2022, [1, 1, 0, None, -1], uncompressed),
        (2, "deflated.pdf", 2022, [1], deflated),
        (3, "cut.pdf", 2022, [1], uncompressed[:-20]),
        (4, "unlisted.pdf", 2022, [], b""),
    ]
    pages_df = scans.pdf_page_scan(
        spark, write_inputs(tmp_path, report_files=files), warehouse
    )
    text = "Top\nCôte (a)\\ right"
    expected = [
        (1, 1, "ok", text),
        (1, 0, "ok", ""),
        (1, -1, "no_page", None),
        (2, 1, "ok", text),
    ]
    assert_rows(pages_df, [*expected, (3, 1, "unreadable", None)])
    quarantined_df = warehouse.read("quarantine.report_files").select("origin")
    assert_rows(quarantined_df, [("cut.pdf",), ("unlisted.pdf",)])


def test_load_quarantines_invalid_lines_and_missing_pages(spark, tmp_path, warehouse):
    page = page_stream(
        "a", "b", "1 Banner 2 3", "2 Saudi Arabia 6.5 0.2", "3 Qatar 5.0 0.0GTI", "p 1"
    )
    data_dir = write_inputs(
        tmp_path, report_files=[(1, "a.pdf", 2023, [0, 9], build_pdf(page))]
    )
    loaded_df = loads.load_ranking_report(spark, data_dir, warehouse)
    assert_rows(loaded_df, [(1, 2023, 0, 5, 3, "Qatar", 5.0, 0.0)])
    reasons = [("line is multi_word",), ("line is short",), ("absent page: 9",)]
    assert_rows(warehouse.read("quarantine.ranking").select("reason"), reasons)
    assert warehouse.current("external_data.ranking_2022").notes["status"] == "failed"


def tables_in(spark, *files, **options):
    pages = [
        (file_id, *page)
        for file_id, texts in enumerate(files)
        for page in enumerate(texts)
    ]
    pages_df = frame(spark, "file int, page_no int, page_text string", pages)
    return extract_ranking_tables(pages_df, "file", **options)


def test_layout_extraction_handles_headers_and_side_by_side_tables(spark):
    pages = [
        "T\nCountry | Score | Rank\nCôte d'Or | 7,5 | 1\nOman | 7,25 | =2\nIn 2020 we saw 3",
        "T\n\n\n\n\nRank Country Score Change\n1. Oman 9.0 −0.5   3 New Land 2.0\n2 Qatar 8 n/a",
        "1 Oman 3.0 0.1\n2 Qatar 2.0 0.1\n3 Kuwait 1.0 0.1",
        "Contents\n1 Methods 4\n2 Results 9",
        None,
    ]
    expected = [
        (0, 1, False, "Côte d'Or", 7.5, None, False),
        (0, 2, True, "Oman", 7.25, None, False),
        (1, 1, False, "Oman", 9.0, -0.5, False),
        (1, 3, False, "New Land", 2.0, None, False),
        (1, 2, False, "Qatar", 8.0, None, False),
        (2, 1, False, "Oman", 3.0, 0.1, False),
        (2, 2, False, "Qatar", 2.0, 0.1, False),
        (2, 3, False, "Kuwait", 1.0, 0.1, False),
        (3, 1, False, "Methods", 4.0, None, True),
        (3, 2, False, "Results", 9.0, None, True),
    ]
    extracted_df = tables_in(spark, *zip(pages))
    result_df = extracted_df.select(
        "file", "rank", "tied", "country", "score", "change", "doubtful"
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize("gap", [" ", "   "])
def test_layout_extraction_preserves_unknown_columns_and_infers_number_format(
    spark, gap
):
    tables = [
        "Rank;Country;Score;Deaths;Change\n1;New Land;7.5;1,200;+1%",
        "Rank;Country;Region;Score\n1;New Land;Asia;7.5",
        "RANK;SCORE CHANGE;POINTS;STATE\n1;new;1,234;Oman\n2;-3;900;Qatar",
        "Rank;Country;Score\n1;Oman;1,234\n2;Qatar;0,900",
    ]
    files = [[table.replace(";", gap)] for table in tables]
    rows = sorted(tables_in(spark, *files, settle_commas=True).collect())
    assert [
        (r.country, r.score, r.change, r.change_in_percent, r.other_cells) for r in rows
    ] == [
        ("New Land", 7.5, 1.0, True, {"deaths": "1,200"}),
        ("New Land", 7.5, None, False, {"region": "Asia"}),
        ("Oman", 1234.0, None, False, {}),
        ("Qatar", 900.0, -3.0, False, {}),
        ("Oman", 1.234, None, False, {}),
        ("Qatar", 0.9, None, False, {}),
    ]
    assert not any(row.doubtful for row in rows)


def test_header_applies_to_later_pages_and_unparsed_lines_are_reported(spark):
    pages = [
        "Score  Country  Rank\n9  Oman  1\n8  Qatar  ?\npage 1",
        "7  Kuwait  3\n6  Bahrain  4",
        "Annex\nYear  Region  Incidents\n2022  Coast  43",
    ]
    expected = [
        (0, 1, "Oman", False, None),
        (0, None, None, True, "line does not fit its table"),
        (1, 3, "Kuwait", False, None),
        (1, 4, "Bahrain", False, None),
        (2, None, None, True, "table is no ranking"),
    ]
    extracted_df = tables_in(spark, pages)
    result_df = extracted_df.selectExpr(
        "page_no", "rank", "country", "table_no IS NULL", "problem"
    )
    assert_rows(result_df, expected)


def test_layout_extraction_separates_sources_and_parses_numbers_independently(
    spark, tmp_path
):
    lines = [
        "9  Top  1",
        "Score  State  Rank  Change",
        "0,900  Oman  =1  1,5%",
        "NaN  Qatar  2  x",
    ]
    data_dir = write_inputs(
        tmp_path,
        layout_reports=[(1, "a.pdf", 2022, build_pdf(page_stream(*lines)))],
        report_files=[
            (
                1,
                "b.pdf",
                2023,
                [],
                build_pdf(b"", page_stream("3  Oman  7  4  Qatar  6")),
            )
        ],
    )
    expected = [
        ("layout_reports", 1, 2022, 0, 3, 1, 1, "Oman", 900.0, 1.5, True),
        ("layout_reports", 1, 2022, 0, 4, 1, 2, "Qatar", None, None, False),
        ("report_files", 1, 2023, 1, 1, 1, 3, "Oman", 7.0, None, False),
        ("report_files", 1, 2023, 1, 1, 2, 4, "Qatar", 6.0, None, False),
    ]
    assert_rows(scans.report_layout_extract(spark, data_dir).drop("doubtful"), expected)
