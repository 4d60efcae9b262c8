"""Tests for the indicator service data source, using local files to stub the service."""

import json

import pytest

from tallyhouse.sources.service import Service, explode_observations
from tallyhouse.sources.service_source import (
    parse_page_count,
    read_service,
    register_service_source,
)
from tests.helpers import assert_rows, rows_scanned

PAGE_COUNTS = {"A.1": 3, "A.2": 1, "B.1": 2}
IDS = [*PAGE_COUNTS, "lost"]


@pytest.fixture
def service(tmp_path):
    for indicator, page_count in PAGE_COUNTS.items():
        for page in range(1, page_count + 1):
            body = [
                {"page": page, "pages": page_count},
                [{"date": "2020", "value": page}],
            ]
            (tmp_path / f"{indicator}_{page}").write_text(json.dumps(body))
    return Service(f"{tmp_path}/{{indicator_id}}_{{page}}", connections=2)


def load(spark, service: Service, **options):
    register_service_source(spark)
    options |= {"template": service.template, "ids": json.dumps(IDS), "connections": 2}
    return spark.read.format("indicator_service").load(**options)


@pytest.mark.parametrize(
    "condition, ids",
    [
        ("indicator_id = 'B.1'", ["B.1"]),
        ("indicator_id IN ('A.1', 'other', NULL) AND value > 0", ["A.1"]),
        ("indicator_id LIKE 'A%' AND indicator_id != 'A.1'", ["A.2"]),
        ("indicator_id > 'x'", []),
    ],
)
def test_id_filter_pushdown_skips_requests_for_other_ids(
    spark, service, condition, ids
):
    result_df = explode_observations(load(spark, service, single_scan=True)).filter(
        condition
    )
    expected = [
        (indicator, page, page)
        for indicator in ids
        for page in range(1, PAGE_COUNTS[indicator] + 1)
    ]
    assert_rows(result_df.select("indicator_id", "page", "value"), expected)
    # The scan emits one row per request, including failed requests.
    assert rows_scanned(result_df) == len(expected)


def test_dataframe_can_be_reused_with_different_filters(spark, service):
    pages_df = load(spark, service).select("indicator_id", "page")
    a2_df = pages_df.filter("indicator_id = 'A.2'")
    b1_df = pages_df.filter("indicator_id = 'B.1'")
    assert [
        a2_df.count(),
        b1_df.count(),
        pages_df.count(),
        a2_df.union(b1_df).count(),
    ] == [1, 2, 7, 3]


def test_sql_view_exposes_failed_requests(spark, service, tmp_path):
    (tmp_path / "B.1_2").write_text("<html>")
    register_service_source(spark)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW served USING indicator_service
        OPTIONS (template '{service.template}', ids '{json.dumps(IDS)}')
    """)
    failed_df = spark.sql(
        "SELECT indicator_id, page FROM served WHERE error IS NOT NULL"
    )
    assert_rows(failed_df, [("B.1", 2), ("lost", 1)])


def test_fetches_only_required_pages_and_does_not_refetch(spark, service, tmp_path):
    assert rows_scanned(
        load(spark, service, single_scan=True).filter("page = 1")
    ) == len(IDS)
    pages_df = read_service(spark, service, IDS, "indicator_id = 'A.1' AND page > 1")
    (tmp_path / "A.1_2").write_text("<html>")
    assert_rows(pages_df.select("page", "error"), [(2, None), (3, None)])


@pytest.mark.parametrize(
    "body, pages",
    [
        ('[{"pages": "4"}, []]', 4),
        ("[null, []]", 1),
        ("[{}, [NaN]]", None),
        ('[{"a": 1}]', None),
    ],
)
def test_parse_page_count(body, pages):
    assert parse_page_count(body) == pages
