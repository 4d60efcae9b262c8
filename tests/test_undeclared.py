"""Tests for loading files without a declared schema, with any header, column count or size."""

import csv
import io
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id, to_json, when

from tallyhouse.plans.undeclared import (
    csv_stray_values,
    load_untyped_csv,
    load_untyped_workbooks,
    read_columns,
)
from tallyhouse.sources.csv_pieces import CHUNK_BYTES_SETTING, csv_records
from tallyhouse.sources.tables import Inputs
from tests.files import build_workbook
from tests.helpers import assert_rows, write_inputs


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "csv_files" / "dataset=one"
    landing_dir.mkdir(parents=True)
    return landing_dir


@pytest.mark.parametrize("load", [load_untyped_csv, load_untyped_workbooks])
def test_first_row_is_used_as_header_even_when_numeric(
    spark, tmp_path, warehouse, load
):
    sheets = {
        "ages": [["country", 0, 1, 2], ["Oman", 5, 6.5, "x"]],
        "months": [["country", 202001, 202002], ["Qatar", 7, 8.5]],
    }
    texts = {
        name: "\n".join(",".join(map(str, row)) for row in sheets[name])
        for name in sheets
    }
    data_dir = write_inputs(
        tmp_path,
        csv_files=[(n, "a.csv", name, texts[name]) for n, name in enumerate(sheets)],
        workbooks=[
            (n, "a.xlsx", name, build_workbook(sheets[name]))
            for n, name in enumerate(sheets)
        ],
    )
    load(spark, data_dir, warehouse, "wide")
    for name, (header, row) in sheets.items():
        df = warehouse.read(f"external_data.wide_{name}").drop(
            "file_id", "row_no", "dataset"
        )
        assert df.dtypes == [
            *zip(map(str, header), ["string", "bigint", "double", "string"])
        ]
        assert_rows(df, [row])


def test_large_multiline_csv_is_split_across_partitions(
    spark, tmp_path, landing, warehouse, settings
):
    rng = random.Random(1)
    notes = ["plain", 'a "b",\n\nc', "1,2,3\n" * 40, "é\r\n", "\n7,8\n"]
    rows = [(n, rng.choice(notes), n / 4) for n in range(20_000)]
    rows[9_000] = (9_000, "a,line,of\n" * 20_000, 0.5)
    with open(landing / "large.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([("N", "Long\nnote", "Share"), *rows])
    settings(CHUNK_BYTES_SETTING, "30000")
    settings("spark.sql.files.maxPartitionBytes", "64k")

    records_df = csv_records(Inputs(spark, str(tmp_path)), "csv_files")
    row_counts = [
        row[1] for row in records_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(row_counts) < len(rows) / 10
    loaded_df = load_untyped_csv(spark, str(tmp_path), warehouse).drop(
        "file_id", "dataset"
    )
    assert loaded_df.dtypes[1:] == [
        ("n", "bigint"),
        ("long\nnote", "string"),
        ("share", "double"),
    ]
    assert_rows(loaded_df, [(row_no, *row) for row_no, row in enumerate(rows, 2)])


@pytest.mark.parametrize("piece_bytes, packed", [(1, False), (25, False), (10, True)])
def test_chunked_read_matches_whole_file_read(
    spark, tmp_path, landing, settings, piece_bytes, packed
):
    # Generate files from random tokens to put stray and unclosed quotes at every chunk boundary.
    rng = random.Random(2)
    tokens = [*'""",,,aé\n\n\n', "\r\n", "\r", '5"']
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 150))) for _ in range(60)]
    files = {
        f"a {n}+.csv": f"{'\ufeff' * (n % 2)}{text}\n" for n, text in enumerate(texts)
    }
    files["other.txt"] = "a,b\n" * 20
    for name, text in files.items():
        (landing / name).write_bytes(text.encode())
    if packed:
        write_inputs(
            tmp_path, csv_files=[(n, f, "one", files[f]) for n, f in enumerate(files)]
        )

    def collect_records() -> list:
        records_df = csv_records(Inputs(spark, str(tmp_path)), "csv_files")
        is_complete = ~col("problem").eqNullSafe("cut off inside quotes")
        json_cols = {
            "names": to_json("names"),
            "texts": when(is_complete, to_json("texts")),
        }
        return records_df.withColumns(json_cols).collect()

    whole_file_records = collect_records()
    assert len({row.problem for row in whole_file_records}) == 4
    settings(CHUNK_BYTES_SETTING, str(piece_bytes))
    assert_rows(collect_records(), whole_file_records)


def test_records_match_stdlib_csv_reader(spark, tmp_path):
    # Generate files from random tokens to mix all line endings with stray and misplaced quotes.
    rng = random.Random(3)
    tokens = [*'""",,,abé \n', "\r\n", "\r"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 80))) for _ in range(500)]
    write_inputs(
        tmp_path, csv_files=[(n, "a.csv", "one", text) for n, text in enumerate(texts)]
    )
    expected = {}
    for file_id, text in enumerate(texts):
        parsed = [*filter(None, csv.reader(io.StringIO(text, newline="")))]
        expected |= {
            (file_id, n): (parsed[0], record) for n, record in enumerate(parsed[1:], 2)
        }

    actual = csv_records(Inputs(spark, str(tmp_path)), "csv_files").collect()
    assert sorted((row.file_id, row.row_no) for row in actual) == sorted(expected)
    for row in actual:
        if row.problem != "cut off inside quotes":
            assert (row.names, row.texts) == expected[row.file_id, row.row_no]


@pytest.mark.parametrize("piece_bytes", [5, 1000])
def test_non_utf8_records_are_rejected_unless_code_page_decodes_them(
    spark, tmp_path, landing, settings, piece_bytes
):
    # Synthetic files: one mixes UTF-8 and cp1256 lines, and two are UTF-16.
    mixed = "n,name\n1,قطر\ufffd\n".encode() + '2,"a\nعمان"\n'.encode("cp1256")
    (landing / "mixed.csv").write_bytes(mixed)
    for encoding in ("utf-16", "utf-16-le"):
        (landing / f"{encoding}.csv").write_text("n,name\n3,x", encoding)
    settings(CHUNK_BYTES_SETTING, str(piece_bytes))

    def read(code_page: str | None):
        records_df = csv_records(
            Inputs(spark, str(tmp_path)), "csv_files", code_page=code_page
        )
        return records_df.selectExpr("coalesce(problem, texts[1])")

    assert_rows(read(None), [("قطر\ufffd",), *[("unknown encoding",)] * 3])
    assert_rows(
        read("cp1256"), [("قطر\ufffd",), ("a\nعمان",), *[("unknown encoding",)] * 2]
    )
    with pytest.raises(ValueError, match="extends ASCII"):
        read("utf-16")


def test_pad_short_still_rejects_long_and_truncated_records(
    spark, tmp_path, landing, warehouse
):
    # The malformed records are synthetic.
    (landing / "a.csv").write_bytes(
        'a,b,c\r1,Côte\r2,x,3\r4,x,5,6\r7,"cut'.encode("cp1252")
    )
    df = load_untyped_csv(
        spark, str(tmp_path), warehouse, code_page="cp1252", pad_short=True
    )
    assert_rows(df.select(*"abc"), [(1, "Côte", None), (2, "x", 3)])
    reasons_df = warehouse.read("quarantine.export").select("reason")
    assert_rows(reasons_df, [("wrong number of fields",), ("cut off inside quotes",)])


@pytest.mark.parametrize(
    "load, plain", [(load_untyped_csv, 9), (load_untyped_workbooks, 1)]
)
def test_missing_markers_are_null_except_in_string_columns(
    spark, tmp_path, warehouse, load, plain
):
    text = "n,share,flag,iso,only\n1,NA,true,NA,NA\n-999,2.5,NA,OM,NA"
    header, *rows = (line.split(",") for line in text.splitlines())
    data_dir = write_inputs(
        tmp_path,
        csv_files=[(1, "a.csv", "one", text)],
        workbooks=[(1, "a.xlsx", "one", build_workbook([header, *rows]))],
    )
    load(
        spark,
        data_dir,
        warehouse,
        "marked",
        plain_columns=plain,
        missing=["NA", "-999"],
    )
    actual_df = read_columns(warehouse, "external_data.marked_one", header)
    assert actual_df.dtypes == [
        *zip(header, ["bigint", "double", "boolean", "string", "string"])
    ]
    assert_rows(actual_df, [(1, None, True, "NA", "NA"), (None, 2.5, None, "OM", "NA")])
    counts_df = warehouse.read("settings.marked_columns").select(
        "column_name", "value_count"
    )
    assert_rows(counts_df, zip(header, [1, 1, 1, 2, 2]))


def test_reports_type_mismatches_in_mostly_numeric_or_boolean_columns(spark, tmp_path):
    files = [
        (
            5,
            "a.csv",
            "one",
            "n,flag,tied,name,clean\n1,true,1,a,1\nNA,1,x,2,2\n2.5,FALSE,,b,",
        ),
        (4, "b.csv", "one", "N\n3\n4\nNA\ntrue\nx,rejected"),
        (6, "c.csv", "two", "n\nNA"),
    ]
    expected = [
        ("one", "n", "number", 4, "NA", 2, 4, 4),
        ("one", "n", "number", 4, "true", 1, 4, 5),
        ("one", "flag", "boolean", 2, "1", 1, 5, 3),
    ]
    assert_rows(
        csv_stray_values(spark, write_inputs(tmp_path, csv_files=files)), expected
    )


def test_columns_beyond_2000_round_trip_with_their_types(spark, tmp_path, warehouse):
    rows = [
        [f"c{n}" for n in range(1, 2004)],
        ["1"] * 2000 + ["9007199254740993", "2.5", "true"],
    ]
    text = "\n".join(map(",".join, rows))
    data_dir = write_inputs(tmp_path, csv_files=[(1, "a.csv", "one", text)])
    load_untyped_csv(spark, data_dir, warehouse)
    actual_df = read_columns(warehouse, "external_data.export_one", rows[0][1999:])
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "boolean",
    ]
    assert_rows(actual_df, [(1, 9007199254740993, 2.5, True)])


def test_top_level_and_variant_columns_read_back_identically(
    spark, tmp_path, warehouse
):
    noon = datetime(2022, 3, 13, 12)
    sheets = [
        ("one", [["a", "b.'c", "day", "time"], [1, "x", datetime(2020, 2, 29), noon]]),
        ("one", [["n", "a", "flag", "void"], [3, 2, True], [4.5, None, False]]),
        ("two", [["n"], ["text"]]),
    ]
    files = [
        (n, "a.xlsx", name, build_workbook(rows))
        for n, (name, rows) in enumerate(sheets)
    ]
    data_dir = write_inputs(tmp_path, workbooks=files)
    dtypes = {"a": "bigint", "b.'c": "string", "day": "date", "time": "timestamp_ntz"}
    dtypes |= {"n": "double", "flag": "boolean", "void": "string"}
    expected = [
        (1, "x", date(2020, 2, 29), noon, None, None, None),
        (2, None, None, None, 3.0, True, None),
        (None, None, None, None, 4.5, False, None),
    ]
    for plain_columns in (7, 1):
        load_untyped_workbooks(spark, data_dir, warehouse, plain_columns=plain_columns)
        actual_df = read_columns(warehouse, "external_data.sheet_one", list(dtypes))
        assert actual_df.dtypes == [*dtypes.items()]
        assert_rows(actual_df, expected)

    one_df, two_df = (
        warehouse.read(f"external_data.sheet_{name}") for name in ("one", "two")
    )
    assert (one_df.columns[3:], two_df.columns[3:]) == (["a", "other_columns"], ["n"])
    variant_types_df = one_df.selectExpr("schema_of_variant(other_columns['n'])")
    assert_rows(variant_types_df, [(None,), ("DOUBLE",), ("DOUBLE",)])
    with pytest.raises(LookupError, match="flag"):
        read_columns(warehouse, "external_data.sheet_two", ["flag"])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert load_untyped_csv(spark, write_inputs(tmp_path, csv_files=[])).collect() == []
    assert csv_stray_values(spark, str(tmp_path)).collect() == []
