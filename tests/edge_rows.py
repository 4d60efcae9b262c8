"""Edge-case rows to append to the sample tables.

All rows, including the malformed ones, are synthetic test data.
"""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
LATE = datetime(2023, 3, 12, 2, 30, 0, 1)
EDGE_TIMESTAMP = 10**12

_INCIDENT = {
    **{
        "iyear": 2020,
        "imonth": 2,
        "iday": 29,
        "latitude": 0.0,
        "longitude": 0.0,
        "nkill": 0.1,
    },
    **{
        "country_txt": "Oman",
        "region_txt": "",
        "gname": "",
        "attacktype1_txt": "Arson",
    },
    "received_at": LATE,
}
_INCIDENT_OVERRIDES = [
    {"longitude": 180.0, "related_id": EDGE_TIMESTAMP + 1, "gname": "\U0001d49c"},
    {"longitude": -179.999, "related_id": EDGE_TIMESTAMP, "gname": "Ａ"},
    {"longitude": 179.999, "related_id": -1, "nwound": NAN},
    {"latitude": 90.0, "longitude": 10.0, "related_id": -1, "city": ""},
    {"latitude": 90.0, "longitude": -120.0, "iyear": 2021, "iday": 28},
    {"latitude": -0.0, "iyear": 2019, "iday": 28, "nkill": INF, "eventid": -(2**63)},
    {"iyear": 0, "eventid": 2**63 - 1, "related_id": -(2**63)},
    {"iyear": 10_000, "country_txt": "NaN"},
    {"iyear": 9999, "imonth": 12, "iday": 31, "nkill": -3.0},
    {"iyear": 1, "imonth": 1, "iday": 1, "country_txt": "Old Twinland"},
    {"iyear": 2**40, "imonth": -1, "iday": 2**40, "country_txt": ""},
]

_CRIME_STAT = {
    **{
        "dataset": "homicide",
        "country": "Qatar",
        "indicator": "Homicide victims",
        "year": 2020,
    },
    **{"dimension": "Total", "category": "Total", "sex": "Total", "received_at": LATE},
    "measurement": "Rate per 100,000",
}
_CRIME_STAT_OVERRIDES = [
    *({"value": value} for value in (INF, -INF, NAN, -2.5, 2.5, 0.49999999999999994)),
    *({"year": year, "value": 1e300} for year in (0, 1, 9999, 10_000, 2**40)),
    {"dataset": "Other kind/1", "value": 1.0, "country": "é ", "iso3_code": ""},
    {"dataset": "", "value": 1.0},
]

_DATES = [
    "2016-02-29",
    "2017-02-28",
    "2016-02-28",
    "2020-01-01",
    "2020-01-01",
    "0001-01-01",
]
_BLOCKS = [
    {
        "dataset": "homicide",
        "dims": ["LOCATION", "Variable", None, "Measure", "frequency"],
        "headers": [None, [], *[["Oman", "Rule of Law", "x", "Score", "A"]] * 2],
        "date_labels": [*_DATES, None, "", "2020-1-1", " 2020-01-01", "2020-01-01\n"],
        "cells": [[1.0, 1.0, value, -0.5] for value in (INF, 1e28, -0.0, 5e-11, 1e20)]
        + [None, []],
    },
    {
        "dataset": "Other kind",
        "dims": ["country", "indicator"],
        "headers": [["Oman", "Rule of Law"], ["", ""]],
        "date_labels": ["9999-12-31", "1582-10-10"],
        "cells": [[0.0, 1.0, 7.0], [2.0], [3.0]],
    },
]


def _response(pagination, *items) -> dict:
    return {
        "fetch_id": EDGE_TIMESTAMP,
        "indicator_id": "A b/%ü",
        "body": json.dumps([pagination, list(items)]),
    }


def _observation(date, value) -> dict:
    indicator = {"value": "Safety and Rule of Law"}
    return {
        "indicator": indicator,
        "country": {"value": "Oman"},
        "date": date,
        "value": value,
    }


_RESPONSES = [
    _response(
        {"page": 1, "pages": 1},
        *(_observation("2030", v) for v in (-0.005, 1e-12, 3, 1e22)),
    ),
    _response(
        {"page": 2, "pages": 2},
        *(_observation("0001", v) for v in ("7", True, [1], {})),
    ),
    _response({"page": 0}, None, 5, {"country": "Oman"}, _observation("20200", 1)),
    _response(None, _observation("２０２０", 1), _observation("", 1)),
    {"fetch_id": EDGE_TIMESTAMP + 1, "indicator_id": "", "body": '{"1": []}'},
    {
        "fetch_id": EDGE_TIMESTAMP + 2,
        "indicator_id": "",
        "body": ' [{"pages": 0, "page": 1}, [], 3]\n',
    },
]

_PAGE = (
    "\n\n\n1 Oman 1. 2\n1234567890 Oman 1 2\n \n٣ Oman 1 2\n007 Oman +1 GTI-2GTI.5\r\n"
)
_GRIDS = [
    '{"values": [[], null, ["a"], [], ["", null, "NaN"]]}',
    '{"values": null}',
    '"x"',
    "",
]
_EXPORT = """,datetime,event_code,latitude,longitude,Depth_km,magnitude,stations,reviewed,place
,2022-03-13 02:30:00,east,12,179.95,1e1,-0.0,+5,FALSE," "
,2022-03-15T05:30:00+03:00,west,12,-179.95,.5,0,-0,tRUE,""
,2022-03-17 02:30:00.000001Z,later,12,180,,,,,
,2022-03-13 02:30:00,spaced, 12,179.95,,,,,
,2022-03-13 02:30:00,nan,NaN,Infinity,,,,,
 """


def _with_sequential_ids(id_column: str, rows, **defaults) -> list[dict]:
    return [
        {id_column: EDGE_TIMESTAMP + i, **defaults, **row} for i, row in enumerate(rows)
    ]


EDGE_ROWS = {
    "incidents": _with_sequential_ids("eventid", _INCIDENT_OVERRIDES, **_INCIDENT),
    "crime_stats": [_CRIME_STAT | overrides for overrides in _CRIME_STAT_OVERRIDES],
    "cube_blocks": _with_sequential_ids("block_id", _BLOCKS, exported_at=LATE),
    "feed_responses": _with_sequential_ids("response_id", _RESPONSES, fetched_at=LATE),
    "report_pages": _with_sequential_ids(
        "report_id",
        [{"edition": 2021}, {"edition": 2023}],
        index_name="",
        page_no=0,
        page_text=_PAGE,
    ),
    "sheet_payloads": _with_sequential_ids(
        "payload_id",
        [{"body": body} for body in _GRIDS],
        spreadsheet="",
        range_name="Acronyms!A1:ZZ",
        fetched_at=LATE,
    ),
    "quake_files": _with_sequential_ids(
        "file_id", [{"csv_text": _EXPORT}], file_path="", landed_at=LATE
    ),
    "countries": _with_sequential_ids(
        "id",
        [{"name": "TWINLAND", "iso3": "ZZZ"}, {"name": "twinland", "iso3": "ZZA"}],
        iso="",
        nicename="",
        phonecode=0,
    ),
    "country_aliases": [{"canonical_name": "Twinland", "alias_name": "Old Twinland"}],
}


def with_edge_rows(data_dir: Path, output_dir: Path) -> str:
    """Copy the input tables to `output_dir`, appending the edge-case rows."""
    for name in (path.stem for path in data_dir.glob("*.parquet")):
        table = pq.read_table(data_dir / f"{name}.parquet")
        table = table.cast(
            pa.schema(field.with_nullable(True) for field in table.schema)
        )
        edge_table = pa.Table.from_pylist(EDGE_ROWS.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
