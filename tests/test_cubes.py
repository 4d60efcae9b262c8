from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.plans import enrichment, loads, marts, scans
from tests.helpers import assert_rows, write_inputs

NAN = float("nan")
LABELS = ["2019-01-01", "2020-01-01", "2020-13-01"]


@pytest.fixture
def blocks_dir(tmp_path):
    headers = [["A", "Theft", "Oman"], ["A", "Theft", "Qatar"], ["A"]]
    cells = [[-2.5, 4.0, 1e30], [NAN, 0.4]]
    dims = ["Frequency", "VARIABLE", "location"]
    return write_inputs(
        tmp_path,
        cube_blocks=[
            (1, "burglary", datetime(2023, 1, 1), dims, headers, LABELS, cells)
        ],
        countries=[(1, "OM", "OMAN", "Oman", "OMN", 1, 1)],
        country_aliases=[],
        mart_indicators=[("burglary", "Theft")],
    )


def test_every_cell_is_loaded_or_rejected(spark, blocks_dir, warehouse):
    loaded_df = loads.load_series_cube(spark, blocks_dir, warehouse)
    expected = [
        ("Oman", 2019, Decimal("-2.5")),
        ("Oman", 2020, None),
        ("Qatar", 2019, 4),
        ("Qatar", 2020, Decimal("0.4")),
        (None, 2019, None),
        (None, 2020, None),
    ]
    assert_rows(loaded_df.selectExpr("country", "year(date)", "value"), expected)
    assert warehouse.read("quarantine.cube").count() == 3
    dataset_columns = warehouse.read("external_data.cube_burglary").columns
    assert dataset_columns[2:] == ["location", "variable", "frequency", "date", "value"]


def test_enrich_cubes_adds_country_codes_without_source_blocks(
    spark, blocks_dir, tmp_path, warehouse
):
    loads.load_series_cube(spark, blocks_dir, warehouse)
    write_inputs(tmp_path, cube_blocks=[])
    enriched_df = enrichment.enrich_cubes(spark, blocks_dir, warehouse).select(
        "country", "country_code"
    )
    assert_rows(enriched_df, [("Oman", "OMN"), ("Qatar", None), (None, None)] * 2)
    assert warehouse.current("external_data.cube_burglary").notes["matched_rows"] == 2
    assert warehouse.read("quarantine.cube").count() == 3


def test_indicator_latest_skips_newer_missing_values(spark, blocks_dir):
    expected = [
        ("burglary", "OMN", "Oman", "Theft", date(2019, 1, 1), -3.0),
        ("burglary", None, "Qatar", "Theft", date(2020, 1, 1), 0.0),
    ]
    assert_rows(marts.indicator_latest(spark, blocks_dir), expected)


def test_cube_scan_returns_one_series_per_block_column(spark, blocks_dir):
    series = scans.series_cube_scan(spark, blocks_dir).orderBy("series_no").collect()
    assert [(row.country, row.date_labels, row["values"]) for row in series] == [
        ("Oman", LABELS, [-2.5, None, None]),
        ("Qatar", LABELS, [4.0, 0.4, None]),
        (None, LABELS, [None] * 3),
    ]
