"""Tests for replaying quarantined rows. The invalid records are synthetic."""

import re
from collections import Counter
from dataclasses import replace
from itertools import batched, count

import pytest

from tallyhouse.plans.loads import surrogate_key
from tallyhouse.plans.loads_sql import LOAD_EVENT_CSV
from tallyhouse.plans.quarantine import quarantine_replay
from tests.files import page_stream, read_pdf, read_workbook, build_workbook
from tests.helpers import stored_rows

EARTHQUAKES_CSV = """header
0,2022-03-01 10:00:00,good,1,2,3,4,5,true,x
1,2022-03-01 10:00:00,gap,1,2,..,n/a,5,true,"n/a"
1,2022-03-01 10:00:00,gap,1,2,..,n/a,5,true,"n/a"
2,2022-03-01 10:00:00,other fault,1,2,3,n/a,5.5,true,x
3,2022-03-01 10:00:00,no number,1,2,3,4,5,n/a,x
4,2022-03-01 10:00:00,other marker,1,2,3,N/A,5,true,x
5,2022-03-01 10:00:00,short,1,2,3,n/a
"""
STATISTICS_WORKBOOK = build_workbook(
    [["Year", "Value"], [2020, 1], [2020, ".."], ["2015/16", ".."], [2020, "-"]]
)
RANKING_PAGE_STREAM = page_stream(
    *"abc", "1 Oman 7.5 +1", "2 Saudi Arabia 7 -0.5GTI", "3 No Land 1 0", "4 x"
)


def test_replay_recovers_only_sample_rows_valid_under_relaxed_rules(
    spark, data_dir, duck
):
    expected_counts = Counter()
    for file in stored_rows(data_dir, "report_files"):
        pages = dict(enumerate(read_pdf(file["content"]) or []))
        lines = [
            line
            for page in set(file["table_pages"])
            for line in pages.get(page, [])[3:]
        ]
        cleaned_lines = (" ".join(line.replace("GTI", "").split()) for line in lines)
        match_multi_word = re.compile(r"\d+( \S+){2,}( [+-]?\d+(\.\d+)?){2}").fullmatch
        expected_counts[f"ranking_{file['edition']}"] += len(
            [*filter(match_multi_word, cleaned_lines)]
        )
    for file in stored_rows(data_dir, "workbooks"):
        rows = read_workbook(file["file_path"], file["content"]) or {}
        column_index = {
            name.lower(): index for index, name in reversed(rows.pop(1, {}).items())
        }
        for cells in rows.values():
            year, value = (
                cells.get(column_index.get(name), "") for name in ("year", "value")
            )
            year_match = re.fullmatch(r"(\d{4}(\.0)?)?", str(year))
            expected_counts[f"stats_{file['dataset']}"] += bool(
                year_match and value in ("n/a", "..")
            )
    replace_expr = "replace(csv_text, ',n/a,', ',,')"
    cleaned_sql = f"SELECT * REPLACE ({replace_expr} AS csv_text) FROM main.quake_files"
    relaxed_result = duck.sql(
        f"WITH quake_files AS ({cleaned_sql}) FROM ({LOAD_EVENT_CSV})"
    )
    expected_counts["earthquakes"] = len(relaxed_result) - len(duck.sql(LOAD_EVENT_CSV))

    before, after, after_rerun = batched(
        sorted(quarantine_replay(spark, data_dir).collect()), 6
    )
    assert [row[1:] for row in after] == [row[1:] for row in after_rerun]
    for old, new in zip(before, after):
        recovered = new.row_count - old.row_count
        assert (
            recovered
            == old.quarantined - new.quarantined
            == expected_counts[new.table_name]
        )
        assert new.distinct_ids == (
            None if new.table_name == "earthquakes" else new.row_count
        )
    assert len(+expected_counts) >= 4
