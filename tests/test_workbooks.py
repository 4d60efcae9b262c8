import io
import re
import tracemalloc
import zipfile
from datetime import date, datetime

import pytest
from pyspark.sql.functions import struct, to_json

from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from tallyhouse.plans import datasets, loads, scans, undeclared
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.xlsx import LARGE_BYTES_SETTING, sheet_rows, streamed_parts
from tests.files import read_workbook, build_workbook
from tests.helpers import assert_rows, frame, stored_rows, write_inputs

STATISTICS = ("homicide", "violent_crime", "corruption")
DECLARED_COLUMNS = (
    "iso3_code country indicator dimension category sex year measurement value".split()
)


@pytest.fixture(scope="module")
def sheets(data_dir):
    """Return (file, headers by column, cells by row and column) per readable sample workbook."""
    parsed = []
    for file in stored_rows(data_dir, "workbooks"):
        if (rows := read_workbook(file["file_path"], file["content"])) is not None:
            parsed.append(
                (file, {n: text.lower() for n, text in rows.pop(1, {}).items()}, rows)
            )
    return parsed


def records(sheets, dataset_names):
    for file, headers, rows in sheets:
        for row_no, cells in rows.items() if file["dataset"] in dataset_names else ():
            yield file, row_no, {
                name: cells.get(n) for n, name in reversed(headers.items())
            }


def test_scan_returns_every_cell_with_its_type(spark, data_dir, sheets):
    type_names = {str: "text", float: "number", bool: "boolean"}
    expected = [
        (file["file_id"], row_no, n, headers.get(n), type_names[type(value)])
        + tuple(value if type(value) is cell_type else None for cell_type in type_names)
        for file, headers, rows in sheets
        for row_no, cells in rows.items()
        for n, value in cells.items()
    ]
    assert_rows(scans.xlsx_scan(spark, data_dir), expected)


def test_statistics_load_returns_valid_rows(spark, data_dir, sheets):
    expected = []
    for file, row_no, cells in records(sheets, STATISTICS):
        year, value = (cells.get(name) for name in ("year", "value"))
        if year not in (None, "") and not re.fullmatch(r"\d{4}(\.0)?", str(year)):
            continue
        if isinstance(value, str) and not re.fullmatch(r"([+-]?\d+(\.\d+)?)?", value):
            continue
        cells["year"] = date(int(year), 1, 1) if year else None
        cells["value"] = None if value in (None, "") else float(value)
        expected.append(
            (
                file["file_id"],
                row_no,
                file["dataset"],
                *map(cells.get, DECLARED_COLUMNS),
            )
        )
    assert_rows(loads.load_yearly_stats(spark, data_dir), expected)


def test_incident_load_returns_valid_rows(spark, data_dir, sheets):
    expected = []
    for file, row_no, cells in records(sheets, ["incidents"]):
        for name, value in cells.items():
            is_type_mismatch = (
                name in datasets.INCIDENT_NUMBERS and type(value) is not float
            )
            if is_type_mismatch or value in ("", "NaN"):
                cells[name] = None
        year, month, day = parts = [
            cells.get(name) for name in ("iyear", "imonth", "iday")
        ]
        try:
            eventdate = (
                None
                if None in parts
                else date(int(year), int(month or 1), int(day or 1))
            )
        except ValueError:
            continue
        column_values = map(cells.get, datasets.INCIDENT_COLUMNS)
        expected.append((file["file_id"], row_no, *column_values, eventdate))
    assert_rows(loads.load_incident_workbooks(spark, data_dir), expected)


def test_headers_are_compared_with_declared_schema(spark, data_dir, sheets):
    declared = {name: position for position, name in enumerate(DECLARED_COLUMNS, 1)}
    expected = []
    for file, headers, _ in sheets:
        actual = {name: position for position, name in reversed(headers.items())}
        for name in declared | actual if file["dataset"] in STATISTICS else ():
            declared_pos = declared.get(name)
            actual_pos = actual.get(name)
            if declared_pos and actual_pos:
                status = "ok" if declared_pos == actual_pos else "moved"
            else:
                status = "missing" if declared_pos else "extra"
            expected.append((file["file_id"], name, declared_pos, actual_pos, status))
    assert_rows(scans.schema_conform(spark, data_dir), expected)


def test_ignores_string_storage_and_column_order_and_quarantines_rejects(
    spark, tmp_path, warehouse
):
    rows = [
        ["VALUE", *[None] * 25, "Year", "country", "Country"],
        ["1.50", *[None] * 25, "2015", " A & B ", "second"],
        [],
        [2, *[None] * 25, "2015/16"],
        ["..", *[None] * 25, 2016],
        [True, *[None] * 25, 2016],
    ]
    good = [
        build_workbook(rows, string_mode)
        for string_mode in ("shared", "inline", "formatted")
    ]
    # The truncated file is synthetic.
    files = [
        *zip("abc", [".xlsx"] * 3, good),
        ("d", ".txt", good[0]),
        ("e", ".xlsx", good[0][:99]),
    ]
    inputs = [
        (n, name + ext, "homicide", data) for n, (name, ext, data) in enumerate(files)
    ]
    loaded_df = loads.load_yearly_stats(
        spark, write_inputs(tmp_path, workbooks=inputs), warehouse
    )
    expected = [(n, 2, " A & B ", None, date(2015, 1, 1), 1.5) for n in range(3)]
    assert_rows(
        loaded_df.select("file_id", "row_no", "country", "sex", "year", "value"),
        expected,
    )
    rejected_rows = [
        (f"{name}.xlsx", f"invalid {c}")
        for name in "abc"
        for c in ("year", "value", "value")
    ]
    assert_rows(
        warehouse.read("quarantine.stats").selectExpr(
            "origin", "split_part(reason, ':', 1)"
        ),
        [
            *rejected_rows,
            ("d.txt", "unsupported file type"),
            ("e.xlsx", "unreadable workbook"),
        ],
    )


def test_untyped_workbooks_infer_schema_across_all_files(spark, tmp_path, warehouse):
    files = [
        (
            1,
            "a.xlsx",
            "one",
            build_workbook([["N", "Mixed", "Flag"], [1, 2, True], [None, 2.5, False]]),
        ),
        (2, "b.xlsx", "one", build_workbook([["Mixed", "N"], [3, 4]])),
        (3, "c.xlsx", "two", build_workbook([["Place, or town"], ["NA"], [7]])),
    ]
    undeclared.load_untyped_workbooks(
        spark, write_inputs(tmp_path, workbooks=files), warehouse
    )
    df1, df2 = (
        warehouse.read(f"external_data.sheet_{name}") for name in ("one", "two")
    )
    assert df1.dtypes[3:] == [("mixed", "double"), ("n", "bigint"), ("flag", "boolean")]
    assert_rows(
        df1.select(df1.columns[3:]),
        [(2.0, 1, True), (2.5, None, False), (3.0, 4, None)],
    )
    assert_rows(df2, [(3, 2, "two", "NA"), (3, 3, "two", "7")])


@pytest.mark.parametrize("from_1904", [False, True])
def test_untyped_workbooks_keep_dates_and_unnamed_columns(
    spark, tmp_path, warehouse, from_1904
):
    day = datetime(2020, 2, 29)
    timestamp = datetime(2022, 3, 13, 2, 30, 1)
    rows = [[None, "On", "ON"], [1, day, timestamp, None, "stray"], [2, None, day]]
    files = [(1, "a.xlsx", "one", build_workbook(rows, from_1904=from_1904))]
    files += [(2, "b.xlsx", "one", build_workbook([[], ["x"]]))]
    data_dir = write_inputs(tmp_path, workbooks=files)
    df = undeclared.load_untyped_workbooks(
        spark, data_dir, warehouse, guess_header=True
    )
    df = df.drop("file_id", "dataset")
    assert df.columns == ["row_no", "unnamed", "on", "on_2", "unnamed_2", "unnamed_3"]
    assert_rows(
        df,
        [(2, 1, day.date(), timestamp, None, "stray"), (3, 2, None, day, None, None)],
    )
    assert_rows(
        warehouse.read("quarantine.sheet").drop("record"), [("b.xlsx", "no header row")]
    )
    cell_types_df = (
        scans.xlsx_scan(spark, data_dir).filter("header = 'on'").select("cell_type")
    )
    assert_rows(cell_types_df, [("number",)] * 3)


def test_scan_preserves_sparse_cell_positions_and_numeric_strings(spark, tmp_path):
    workbook = build_workbook(
        [["A", None, "C"], [], [None, "007", False, *[None] * 23, 2.5], [""]]
    )
    files = [(1, "a.xlsx", "any", workbook), (2, "b.xlsx", "any", b"")]
    expected = [
        (1, 3, 2, None, "text", "007", None, None),
        (1, 3, 3, "c", "boolean", None, None, False),
        (1, 3, 27, None, "number", None, 2.5, None),
        (1, 4, 1, "a", "text", "", None, None),
    ]
    assert_rows(
        scans.xlsx_scan(spark, write_inputs(tmp_path, workbooks=files)), expected
    )


def test_schema_conform_handles_duplicate_untrimmed_and_missing_headers(
    spark, tmp_path
):
    sheets = [
        [["ISO3_code", None, "Country", "country", "Sex "]],
        [[], ["no header"]],
        [],
    ]
    files = [
        (n, "a.xlsx", "homicide", build_workbook(rows)) for n, rows in enumerate(sheets)
    ]
    actual = scans.schema_conform(
        spark, write_inputs(tmp_path, workbooks=files)
    ).collect()
    expected_present = [
        (0, "iso3_code", 1, 1, "ok"),
        (0, "country", 2, 3, "moved"),
        (0, "sex ", None, 5, "extra"),
    ]
    assert_rows([row for row in actual if row.status != "missing"], expected_present)
    assert len(actual) == 3 * len(DECLARED_COLUMNS) + 1


def test_incident_cells_are_cleaned_and_invalid_dates_rejected(
    spark, tmp_path, warehouse
):
    rows = [
        ["IYEAR", "imonth", "iday", "city", "nkill", "unlisted"],
        [1970, 7, 0, "NaN", "many", "x"],
        [1970, None, 40, "NA", 2, None],
        [2021, 2, 30],
        [2021, 2.5, 1],
    ]
    data_dir = write_inputs(
        tmp_path, workbooks=[(1, "a.xlsx", "incidents", build_workbook(rows))]
    )
    loaded_df = loads.load_incident_workbooks(spark, data_dir, warehouse)
    expected = [(2, None, None, None, date(1970, 7, 1)), (3, "NA", 2.0, None, None)]
    assert_rows(
        loaded_df.select("row_no", "city", "nkill", "summary", "eventdate"), expected
    )
    assert warehouse.read("quarantine.incidents").count() == 2


def replace_in_workbook_part(
    content: bytes, part: str, old: bytes, new: bytes
) -> bytes:
    original = zipfile.ZipFile(io.BytesIO(content))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name in original.namelist():
            archive.writestr(
                name, original.read(name).replace(old, new if part in name else old)
            )
    return buffer.getvalue()


def test_shared_string_join_matches_in_memory_lookup(spark, small_data_dir, settings):
    content = build_workbook(
        [["É", None, ""], *[["Total", n, f"text {n}"] for n in range(6_000)]]
    )
    # The last two are deliberately corrupt: a missing shared string and a truncated sheet.
    generated = [build_workbook([]), build_workbook([[], ["no header"]]), content]
    generated.append(
        replace_in_workbook_part(content, "sheet2", b"<v>12001</v>", b"<v>99999</v>")
    )
    generated.append(replace_in_workbook_part(content, "sheet2", b"</sheetData>", b""))
    files = [tuple(row.values()) for row in stored_rows(small_data_dir, "workbooks")]
    files += [
        (-n, "a.xlsx", "any", workbook) for n, workbook in enumerate(generated, 1)
    ]

    def collect_rows() -> list:
        df = sheet_rows(frame(spark, SCHEMAS["workbooks"], files))
        return df.select("problem", to_json(struct("*"))).collect()

    in_memory_rows = collect_rows()
    assert sum(bool(row.problem) for row in in_memory_rows) >= 2
    settings(LARGE_BYTES_SETTING, "0")
    settings(BROADCAST_LIMIT_SETTING, "0")
    settings(ROWS_PER_SALT_SETTING, "20")
    assert_rows(collect_rows(), in_memory_rows)


def test_task_memory_does_not_grow_with_shared_string_table():
    def measure_peak(num_strings: int) -> int:
        xml = b"".join(b"<si><t>%0200d</t></si>" % n for n in range(num_strings))
        content = replace_in_workbook_part(
            build_workbook([["a"]]), "shared", b"</sst>", xml + b"</sst>"
        )
        tracemalloc.start()
        try:
            assert sum(map(len, streamed_parts({}, content))) == num_strings + 3
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 1.2 * min(measure_peak(15_000), measure_peak(15_000)) > measure_peak(120_000)
