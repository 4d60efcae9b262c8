import csv
import io
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.plans import loads, scans, undeclared
from tallyhouse.sources.delimited import split_fields
from tests.helpers import assert_rows, evaluate, stored_rows, write_inputs

LANDED_AT = datetime(2023, 1, 1)
# The malformed records are synthetic test data.
EXPORT = [
    ",datetime,event_code,latitude,longitude,Depth_km,magnitude,stations,reviewed,place",
    '0,2022-03-01 10:00:00+03:00,q1,1.5,-2,3,4e0,5,TRUE,"a ""b"", c\\"',
    "",
    "#1,,,,,,,,, NA ",
    "2,2022-03-01 10:00:00,q3,1,2,3,n/a,5,true,x",
    "3,2022-03-01 10:00:00,q4,1,2,3,4,5.0,true,x",
    "4,2022-03-01 10:00:00,q5,1,2,3,4,5,true",
    "5,2022-03-01 10:00:00,q6,1,2,3,4,5,true,x,",
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("loose", [False, True])
def test_event_csv_loads_identically_from_table_and_raw_files(
    spark, tmp_path, warehouse, line_end, loose
):
    text = line_end.join(EXPORT) + line_end
    if loose:
        (tmp_path / "quake_files").mkdir()
        (tmp_path / "quake_files" / "a.csv").write_bytes(text.encode())
    else:
        write_inputs(
            tmp_path,
            quake_files=[(1, "a.csv", LANDED_AT, text), (2, "b.csv", LANDED_AT, "")],
        )
    expected = [
        (datetime(2022, 3, 1, 7), "q1", 1.5, -2.0, 3.0, 4.0, 5, True, 'a "b", c\\'),
        (*[None] * 8, " NA "),
    ]
    assert_rows(
        loads.load_event_csv(spark, str(tmp_path), warehouse).drop("file_id"), expected
    )
    reasons = ["invalid magnitude", "invalid stations", *["wrong number of fields"] * 2]
    rejected_df = warehouse.read("quarantine.earthquakes").selectExpr(
        "right(origin, 5)", "reason"
    )
    assert_rows(rejected_df, [("a.csv", reason) for reason in reasons])


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é', max_size=5), min_size=1, max_size=5), min_size=30
    )
)
def test_split_fields_round_trips_csv_records(spark, records):
    def quote_field(field: str) -> str:
        return '"' + field.replace('"', '""') + '"' if set(field) & set(',"') else field

    lines = [",".join(map(quote_field, record)) for record in records]
    assert evaluate(spark, split_fields(col("x")), "string", lines) == records


def test_types_are_inferred_per_file_and_across_files(spark, tmp_path):
    csv_texts = ["N,Flag,\n1,true,\n,FALSE,\nx", "n,flag\n9223372036854775808,1", "N"]
    data_dir = write_inputs(
        tmp_path, quake_files=[(n, "f", LANDED_AT, t) for n, t in enumerate(csv_texts)]
    )
    expected = [
        (0, 0, "n", 1, "bigint", "double"),
        (0, 1, "flag", 2, "boolean", "string"),
        (0, 2, "unnamed", 0, "string", "string"),
        (1, 0, "n", 1, "double", "double"),
        (1, 1, "flag", 1, "bigint", "string"),
        (2, 0, "n", 0, "string", "double"),
    ]
    assert_rows(scans.schema_infer(spark, data_dir), expected)


def test_untyped_load_preserves_all_fields_of_complete_records(
    spark, data_dir, warehouse
):
    records_by_dataset = defaultdict(list)
    for file in stored_rows(data_dir, "csv_files"):
        buffer, parsed_rows = (
            io.StringIO(file["csv_text"].removeprefix("\ufeff"), newline=""),
            [],
        )
        with suppress(csv.Error):
            parsed_rows.extend(filter(None, csv.reader(buffer, strict=True)))
        name_counts = Counter()
        names = []
        for name in (
            name.lower() or "unnamed" for header in parsed_rows[:1] for name in header
        ):
            name_counts[name] += 1
            names.append(f"{name}_{name_counts[name]}".removesuffix("_1"))
        for row_no, record in enumerate(
            parsed_rows[1:] if file["file_path"].endswith(".csv") else (), 2
        ):
            if len(record) == len(names):
                records_by_dataset[file["dataset"]].append(
                    (file["file_id"], row_no, dict(zip(names, record)))
                )

    loaded_df = undeclared.load_untyped_csv(spark, data_dir, warehouse)
    assert loaded_df.count() == sum(map(len, records_by_dataset.values()))
    parsers = {
        "bigint": int,
        "double": float,
        "string": str,
        "boolean": lambda t: t[0] in "tT",
    }
    for dataset, records in records_by_dataset.items():
        table_df = warehouse.read(f"external_data.export_{dataset}").drop("dataset")
        assert set(table_df.columns[2:]) == {
            name for *_, fields in records for name in fields
        }
        assert {"bigint", "boolean", "string"} <= set(
            dict(table_df.dtypes[2:]).values()
        )
        expected = [
            (
                *row_key,
                *(
                    parsers[t](fields[c]) if fields.get(c) else None
                    for c, t in table_df.dtypes[2:]
                ),
            )
            for *row_key, fields in records
        ]
        assert_rows(table_df, expected)


def test_untyped_load_preserves_columns_and_records_rejection_reasons(
    spark, tmp_path, warehouse
):
    # The malformed files are synthetic test data.
    files = [
        (
            "a.csv",
            "one",
            '\ufeff,a,A,\r\n0,1,"x\r\n\n""y"",",true\r\n1,2\r\n2,3,4,"cut\n',
        ),
        ("b.csv", "two", 'A,File_Id,a_2,a,Void\n1.5,i,j,5",\n'),
        ("c.csv", "one", "7,Oman,2.5,true\n8,Qatar,1,false"),
        ("d.csv.bak", "one", "a\n1"),
        ("e.csv", "one", ""),
    ]
    data_dir = write_inputs(
        tmp_path, csv_files=[(n, *file) for n, file in enumerate(files)]
    )
    assert (
        undeclared.load_untyped_csv(
            spark, data_dir, warehouse, guess_header=True
        ).count()
        == 2
    )
    row_one, row_two = (
        warehouse.read(f"external_data.export_{n}").first() for n in ("one", "two")
    )
    assert list(row_one.asDict().items())[3:] == [
        ("unnamed", 0),
        ("a", 1),
        ("a_2", 'x\r\n\n"y",'),
        ("unnamed_2", True),
    ]
    assert list(row_two.asDict().items())[3:] == [
        ("a", 1.5),
        ("file_id_2", "i"),
        ("a_2", "j"),
        ("a_3", '5"'),
        ("void", None),
    ]
    expected_rejects = [
        ("a.csv", "wrong number of fields"),
        ("a.csv", "cut off inside quotes"),
        ("c.csv", "no header row"),
        ("d.csv.bak", "unsupported file type"),
    ]
    assert_rows(warehouse.read("quarantine.export").drop("record"), expected_rejects)
