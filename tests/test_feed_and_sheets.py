import io
import json
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest

from tallyhouse.plans import downloads, loads, marts, quality, scans
from tallyhouse.sources.feed import parse_responses
from tallyhouse.sources.service import Service, fetch_page
from tests.helpers import assert_rows, frame, write_inputs

FETCHED_AT = datetime(2023, 1, 1)


def body(*observations, page=1, pages=1) -> str:
    items = [
        {
            "indicator": {"value": "M"},
            "country": {"value": country},
            "date": label,
            "value": value,
        }
        for country, label, value in observations
    ]
    return json.dumps([{"page": page, "pages": pages}, items])


def responses(*bodies) -> list[tuple]:
    return [
        (response_id, 1, "I", FETCHED_AT, text)
        for response_id, text in enumerate(bodies)
    ]


def test_feed_load_keeps_nulls_and_quarantines_invalid_records(
    spark, tmp_path, warehouse
):
    valid_body = body(
        ("Côte", "2020", 1.005),
        (None, None, "7"),
        ("A", "2020", 1e30),
        ("A", "2020Q3", 1),
    )
    # The malformed bodies are synthetic test data.
    malformed_bodies = [
        None,
        "<html>",
        valid_body[:-1],
        valid_body + "x",
        '[{"message": "no"}]',
        "[{}, null]",
        "[{}, {}]",
    ]
    response_rows = responses(
        valid_body, "[null, [null, 5]]", body(), *malformed_bodies
    )
    loaded_df = loads.load_indicator_feed(
        spark, write_inputs(tmp_path, feed_responses=response_rows), warehouse
    )
    expected = [
        (0, "M", "Côte", date(2020, 1, 1), Decimal("1.005")),
        (0, "M", None, None, None),
        (0, "M", "A", date(2020, 1, 1), None),
        *[(1, None, None, None, None)] * 2,
    ]
    assert_rows(loaded_df, expected)
    reason_counts_df = (
        warehouse.read("quarantine.indicator_feed").groupBy("reason").count()
    )
    assert_rows(
        reason_counts_df,
        [("date is not a year", 1), ("unusable response", len(malformed_bodies))],
    )


# Each fragment produces valid JSON that cannot be stored as a Spark VARIANT.
EDGE_CASE_FIELDS = {
    "repeated key": '"x": 1, "x": 2',
    "long text": f'"x": "{"y" * 21_000_000}"',
}


@pytest.mark.parametrize("awkward", EDGE_CASE_FIELDS)
def test_loads_valid_json_with_oversized_values_or_duplicate_keys(
    spark, tmp_path, awkward
):
    def inject_fields(text: str) -> str:
        return text.replace("{", f"{{{EDGE_CASE_FIELDS[awkward]}, ", 1)

    feed = inject_fields(
        body(("A", "2020", 1.005), ("B", None, "7"), page=2, pages=2)[:-2] + ", 5]]"
    )
    grid = inject_fields('{"values": [["a", "b"], []]}')
    data_dir = write_inputs(
        tmp_path,
        feed_responses=responses(feed, f"{feed}]", inject_fields('[{"a": 1}, {}]')),
        sheet_payloads=[
            (n, "s", "r", FETCHED_AT, t) for n, t in enumerate([grid, f"[{grid}]"])
        ],
    )
    expected = [
        ("M", "A", date(2020, 1, 1), Decimal("1.005")),
        ("M", "B", None, None),
        [None] * 4,
    ]
    assert_rows(
        loads.load_indicator_feed(spark, data_dir).drop("response_id"), expected
    )
    assert_rows(
        quality.feed_paging_audit(spark, data_dir), [(1, "I", 3, 2, 2, 1, 0, False)]
    )
    extents_df = scans.grid_extent(spark, data_dir).drop("range_name")
    assert_rows(extents_df, [(0, "ok", 2, 2, 1), (1, "invalid", None, None, None)])


def number_literals() -> list[str]:
    rng = random.Random(5)

    def generate_literal() -> str:
        integer_part = rng.randrange(
            -(10 ** rng.randint(1, 30)), 10 ** rng.randint(1, 30)
        )
        fraction = "".join(rng.choices("0123456789", k=rng.randint(1, 45)))
        return f"{integer_part}.{fraction}{rng.choice(['', '', 'e3', 'E-7', 'e+12'])}"

    precision_cases = [
        "1234567890.1234567891",
        "12345678.0049999999",
        "12345678901234567891",
        "2e23",
        "-0",
    ]
    boundary_cases = [
        "1e28",
        "1e400",
        "1e-999999999",
        "0.00000000005",
        f"0.{'3' * 2000}",
    ]
    return [
        *precision_cases,
        *boundary_cases,
        *(generate_literal() for _ in range(300)),
    ]


@pytest.mark.parametrize("awkward", [None, *EDGE_CASE_FIELDS])
def test_feed_load_preserves_decimal_precision_across_payloads(
    spark, tmp_path, warehouse, awkward
):
    def round_decimal(text: str) -> Decimal | None:
        if Decimal(text).copy_abs() >= 10**28:
            return None
        return Context(38, ROUND_HALF_UP).quantize(Decimal(text), Decimal("1e-10"))

    literals = number_literals()
    long_literal = "1234567890.1234567891"
    items = [
        f'{{"country": {{"value": {text}}}, "value" :\n{text}}}' for text in literals
    ]
    items += [
        f'{{{EDGE_CASE_FIELDS.get(awkward, '"x": 0')}, "va\\u006Cue": {long_literal}}}',
        json.dumps({"country": {"value": 'says "value": 5'}, "value": long_literal}),
        f'{{"date": "2020Q3", "value": {long_literal}}}',
    ]
    # The second body is deliberately invalid: JSON numbers cannot have leading zeros.
    response_rows = responses(f"[{{}}, [{', '.join(items)}]]", '[{}, [{"value": 01}]]')
    data_dir = write_inputs(tmp_path, feed_responses=response_rows)
    loaded_df = loads.load_indicator_feed(spark, data_dir, warehouse).select(
        "country", "value"
    )
    expected = [(text, round_decimal(text)) for text in literals]
    assert_rows(
        loaded_df, [*expected, (None, Decimal(long_literal)), ('says "value": 5', None)]
    )
    expected_rejects = [
        (f'{{"date":"2020Q3","value":{long_literal}}}',),
        (response_rows[1][-1],),
    ]
    assert_rows(
        warehouse.read("quarantine.indicator_feed").select("record"), expected_rejects
    )


@pytest.mark.parametrize(
    "fields",
    [
        ["2020", '"2020"', "null", "[1,2]", '{"value":"a\\"{"}'],
        pytest.param(
            ["2020.0", "4.5", "true", "[1, 2]"],
            marks=pytest.mark.xfail(
                reason="only a variant converts and respaces", strict=True
            ),
        ),
    ],
)
def test_unrelated_duplicate_key_does_not_affect_parsing_of_malformed_responses(
    spark, fields
):
    # Synthetic elements: every JSON value type, raw and string-encoded, where an object is expected.
    objects = [
        f'{{"{key}": {f}}}'
        for key in ("date", "value", "country", "pages")
        for f in fields
    ]
    elements = [*fields, *objects, *map(json.dumps, objects), f"[{objects[0]}]"]
    prefixes = [f"[{element}, [{element}]" for element in elements]
    prefixes += [f"[{{}}, {json.dumps(f'[{objects[0]}]')}", "[{}, null", "[{}, []"]

    def parse_with_suffix(suffix: str) -> list:
        bodies_df = frame(
            spark,
            "n int, body string",
            enumerate(prefix + suffix for prefix in prefixes),
        )
        return sorted(parse_responses(bodies_df).drop("body").collect())

    assert parse_with_suffix(', {"x": 1, "x": 2}]') == parse_with_suffix("]")


def test_duplicate_json_key_uses_last_value(spark, tmp_path):
    items = (
        '{"value": 1.5, "value": null}, {"value": "x", "value": 12345678.0049999999}'
    )
    data_dir = write_inputs(tmp_path, feed_responses=responses(f"[{{}}, [{items}]]"))
    values_df = loads.load_indicator_feed(spark, data_dir).select("value")
    assert_rows(values_df, [(None,), (Decimal("12345678.0049999999"),)])


def test_metric_marts_handle_missing_values_differently(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        feed_responses=responses(
            body(
                ("Oman", "2020", 1.005),
                ("Oman", "2021", None),
                ("Qatar", "2020", 0.004),
            )
        ),
        countries=[(1, "OM", "OMAN", "Oman", "OMN", 1, 1)],
        country_aliases=[],
        mart_indicators=[("feed", "M")],
    )
    assert_rows(
        marts.metric_mart(spark, data_dir),
        [("OMN", "Oman", "M", date(2020, 1, 1), 1.01)],
    )
    latest_df = marts.metric_latest_year(spark, data_dir)
    assert_rows(latest_df, [("Oman", "OMN", date(2021, 1, 1), "M", 0.0)])
    assert spark.table("metric_mart").count() == 1


def test_scan_indicators_paginates_and_reports_incomplete_downloads(
    spark, tmp_path, warehouse
):
    pages = {
        "A%2F1_1": body(("a", "2020", 1), ("b", None, None), pages=2),
        "A%2F1_2": body(("c", "2020Q3", 3), page=2, pages=3),
        "A%2F1_3": body(("d", "2020", 4), page=3, pages=3),
        "lost_1": body(("x", "2020", 1), pages=2),
        "refused_1": '[{"message": "no"}]',
    }
    for name, text in pages.items():
        (tmp_path / f"{name}.json").write_text(text)
    ids_df = frame(
        spark,
        "indicator_id string",
        [("A/1",), ("A/1",), ("lost",), ("refused",), ("none",)],
    )
    service = Service(f"file://{tmp_path}/{{indicator_id}}_{{page}}.json")
    expected = [
        ("A/1", 1, 1, "M", "a", "2020", 1.0),
        ("A/1", 1, 2, "M", "b", None, None),
        ("A/1", 2, 1, "M", "c", "2020Q3", 3.0),
        ("A/1", 3, 1, "M", "d", "2020", 4.0),
    ]
    assert_rows(downloads.scan_indicators(warehouse, ids_df, service), expected)
    failures_df = warehouse.read(downloads.INCOMPLETE_DOWNLOADS).select(
        "indicator_id", "page"
    )
    assert_rows(failures_df, [("lost", 2), ("refused", 1), ("none", 1)])


@pytest.mark.parametrize(
    "refusals, answer", [([429, 503], "[]"), ([404], None), ([500, 500, 500], None)]
)
def test_fetch_page_retries_only_transient_http_errors(monkeypatch, refusals, answer):
    http_errors = [HTTPError("", code, "refused", None, None) for code in refusals]
    mock_urlopen = Mock(side_effect=[*http_errors, io.BytesIO(b"[]")])
    monkeypatch.setattr("tallyhouse.sources.service.urlopen", mock_urlopen)
    monkeypatch.setattr("tallyhouse.sources.service.time", Mock())
    text, error = fetch_page(
        Service("https://example.org/{indicator_id}?page={page}"), "a b", 2
    )
    assert (text, error is None) == (answer, answer is not None)
    assert mock_urlopen.call_args.args == ("https://example.org/a%20b?page=2",)


def test_ragged_sheets_keep_blanks_and_pad_with_null(spark, tmp_path, warehouse):
    grid = [
        ["", "Asset"],
        ["", "Gate", "", "TRUE"],
        [],
        ["", " NaN\n", "a", "b", "c", "stray"],
    ]
    bodies = [
        json.dumps({"values": grid}),
        '{"range": "x"}',
        '{"values": [["a"',
        "[]",
        None,
    ]
    payload_rows = [
        (n, "s", "Project Assets!A1:ZZ", FETCHED_AT, text)
        for n, text in enumerate(bodies)
    ]
    data_dir = write_inputs(tmp_path, sheet_payloads=payload_rows)
    expected = [
        (0, 2, "Gate", "", "TRUE", None),
        (0, 3, *[None] * 4),
        (0, 4, " NaN\n", *"abc"),
    ]
    assert_rows(loads.load_asset_sheets(spark, data_dir, warehouse), expected)
    assert warehouse.read("internal_data.project_assets").count() == 3
    assert_rows(
        warehouse.read("quarantine.project_assets").select("origin"), ["2", "3", "4"]
    )
    extents = [
        ("ok", 4, 6, 3),
        ("empty", 0, 0, 0),
        *[("invalid", None, None, None)] * 3,
    ]
    assert_rows(
        scans.grid_extent(spark, data_dir).drop("payload_id", "range_name"), extents
    )
