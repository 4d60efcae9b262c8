import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.functions import dates, documents, numbers, sql, text
from tests.helpers import evaluate

NAN, INF = float("nan"), float("inf")

CASES = {
    "title case": (
        text.title_case,
        "string",
        {
            "GUINEA-BISSAU": "Guinea-Bissau",
            "PEOPLE'S": "People'S",
            "U.R.  (ISLE)": "U.R.  (Isle)",
            "ÉTÉ 2ND_A": "Été 2nd_A",
            "": "",
            None: None,
        },
    ),
    "tokens": (text.tokenize, "string", {"\t1  Oman x ": ["1", "Oman", "x"], " ": []}),
    "folding": (
        text.fold,
        "string",
        {" CÔTE  d'Ｉvoire ": "cote d'ivoire", "": "", None: None},
    ),
    "strict whole numbers": (
        lambda x: numbers.parse_as(x, "bigint"),
        "string",
        {"+7": 7, " 7": None, "7\n": None, "7.0": None, "9223372036854775808": None},
    ),
    "strict doubles": (
        lambda x: numbers.parse_as(x, "double"),
        "string",
        {"-1.5e3": -1500.0, ".5": 0.5, "NaN": None, "1d": None, "0x1p3": None},
    ),
    "strict booleans": (
        lambda x: numbers.parse_as(x, "boolean"),
        "string",
        {"TRUE": True, "fAlse": False, "yes": None, "1": None},
    ),
    "readings": (
        numbers.to_reading,
        "double",
        {
            1.005: Decimal("1.005"),
            5e-11: Decimal("1e-10"),
            1e28: None,
            NAN: None,
            -INF: None,
        },
    ),
    "storable doubles": (
        numbers.storable_or_null,
        "double",
        {9.9e27: 9.9e27, 1e28: None, NAN: None},
    ),
    "missing as zero": (
        numbers.missing_to_zero,
        "double",
        {NAN: 0.0, None: 0.0, -2.0: -2.0},
    ),
    "ISO dates": (
        dates.parse_iso_date,
        "string",
        {
            "2020-02-29": date(2020, 2, 29),
            "2021-02-29": None,
            "2020-1-1": None,
            "2020-01-01 ": None,
        },
    ),
    "years": (
        dates.parse_year,
        "string",
        {"2020": date(2020, 1, 1), "2020Q3": None, "0000": None},
    ),
    "partial dates": (
        lambda x: dates.date_from_parts(x[0], x[1], x[2]),
        "array<bigint>",
        {
            (1970, 0, 0): date(1970, 1, 1),
            (1970, 7, 0): date(1970, 7, 1),
            (1582, 10, 10): date(1582, 10, 10),
            (1970, None, 1): None,
            (2021, 2, 30): None,
            (10_000, 1, 1): None,
            (2020, 2**40, 1): None,
        },
    ),
    "UTC times": (
        dates.parse_utc_time,
        "string",
        {
            "2023-02-21 10:00:00+03:00": datetime(2023, 2, 21, 7),
            "2023-02-21 23:00:00-03:30": datetime(2023, 2, 22, 2, 30),
            "2022-03-01T07:00:00.120Z": datetime(2022, 3, 1, 7, 0, 0, 120_000),
            "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
            "2022-02-30 10:00:00": None,
            "2022-03-01 25:00:00": None,
            "2022-03-01": None,
        },
    ),
    "instants": (
        dates.utc_of_instant,
        "timestamp",
        {datetime(2022, 11, 6, 6, 30, tzinfo=UTC): datetime(2022, 11, 6, 6, 30)},
    ),
    "epoch": (
        dates.epoch_micros,
        "timestamp_ntz",
        {datetime(1969, 12, 31, 23, 59, 59, 5): -999_995},
    ),
    "whole documents": (
        lambda x: documents.document_field(documents.parse_document(x), ".a", "int"),
        "string",
        {
            ' {"a": 1} ': 1,
            '{"a": 1} x': None,
            '{"a": 1},2': None,
            '{"a": 1': None,
            "{'a': 1}": None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_expression_returns_expected_values(spark, name):
    function, data_type, expected = CASES[name]
    assert evaluate(spark, function(col("x")), data_type, expected) == list(
        expected.values()
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(st.characters(max_codepoint=0x24F)), min_size=30))
@example(["ßA", "AİB", "ƛA"])
def test_title_case_is_idempotent(spark, names):
    title_cased = text.title_case(col("x"))
    assert all(
        evaluate(spark, title_cased == text.title_case(title_cased), "string", names)
    )


def test_prefilter_matches_text_regardless_of_json_escaping(spark):
    label = 'Stabilité/No "Violence" (estimate)'
    encodings = [
        json.dumps(label),
        json.dumps(label, ensure_ascii=False).replace("/", "\\/"),
        '"' + "".join(f"\\u{ord(char):04X}" for char in label) + '"',
    ]
    unrelated = json.dumps("Café visits")
    actual = evaluate(
        spark,
        documents.may_contain_any(col("x"), [label]),
        "string",
        [*encodings, unrelated],
    )
    assert actual == [True, True, True, False]


def test_as_identifier_returns_unique_safe_identifiers(spark):
    names = ["a_b", "a b", "A_B", "../a_b", "", "x" * 300]
    identifiers = evaluate(spark, text.as_identifier(col("x")), "string", names)
    assert len(set(identifiers)) == len(names)
    assert all(
        name.replace("_", "").isalnum() and len(name) < 64 for name in identifiers
    )


def test_sql_quoting_escapes_special_characters(spark):
    raw_text = "d'Ivoire \\ `x`; --"
    row = spark.sql(f"SELECT {sql.literal(raw_text)} AS {sql.quoted(raw_text)}").first()
    assert row.asDict() == {raw_text: raw_text}
