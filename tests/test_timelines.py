import random
import statistics
from datetime import date
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql.functions import expr

from tallyhouse.operators import series, timelines
from tallyhouse.plans import current_sql, revisions_sql
from tallyhouse.plans.revisions import build_reading_history
from tallyhouse.plans.series import indicator_forecast
from tallyhouse.sources.tables import Inputs
from tests.helpers import assert_matches_sql, assert_rows, frame


def yearly(spark, **values_by_key: list):
    """Build one annual series per key, starting in 2000. None marks a year with no reading."""
    rows = [
        (key, date(2000 + offset, 1, 1), Decimal(str(value)))
        for key, readings in values_by_key.items()
        for offset, value in enumerate(readings)
        if value is not None
    ]
    return frame(spark, "key string, date date, value decimal(38,10)", rows)


@pytest.mark.parametrize("stretch", [None, 1, 7])
def test_value_history_is_independent_of_bucket_size(spark, stretch):
    rng, rows, expected = random.Random(3), [], []
    for key in ("a", None):
        timeline = [(key, time, rng.choice([1] * 9 + [2])) for time in range(200)]
        starts = [next(run) for _, run in groupby(timeline, lambda row: row[2])]
        ends = [time for _, time, _ in starts[1:]] + [None]
        expected += [
            (key, n + 1, value, time, ends[n])
            for n, (_, time, value) in enumerate(starts)
        ]
        rows += timeline
    rows = frame(spark, "key string, time int, value int", rows)
    if stretch:
        history_df = timelines.build_value_history_bucketed(
            rows, ["key"], "time", expr(f"time div {stretch}")
        )
    else:
        history_df = timelines.build_value_history(rows, ["key"], "time")
    assert_rows(history_df, expected)


def test_reading_history_matches_sql_when_series_are_treated_as_skewed(
    spark, data_dir, duck
):
    history_df = build_reading_history(Inputs(spark, data_dir), exports_per_task=2)
    assert_matches_sql(history_df, duck, revisions_sql.CUBE_REVISION_HISTORY)


def test_yoy_change_is_null_after_missing_year(spark):
    changes_df = series.with_yoy_change(yearly(spark, a=[0.1, 0.3, None, 5]), ["key"])
    assert [row.change for row in changes_df.orderBy("date").collect()] == [
        None,
        0.2,
        None,
    ]


def test_missing_years_are_filled_only_between_first_and_last_reading(spark):
    filled_df = series.fill_missing_years(
        yearly(spark, a=[None, 0, None, None, 1, None]), ["key"]
    )
    expected = [
        ("a", 2001, True, 0.0, 0.0),
        ("a", 2002, False, 0.0, 0.33333333),
        ("a", 2003, False, 0.0, 0.66666667),
        ("a", 2004, True, 1.0, 1.0),
    ]
    assert_rows(filled_df, expected)


def test_outlier_detection_uses_exact_arithmetic(spark):
    baseline = [0.1, 0.2, 0.2, 0.3, 0.3, 0.4, 0.4]
    readings_df = yearly(
        spark,
        on_the_line=[*baseline, 0.9],
        just_over=[*baseline, "0.9000000001"],
        short=[*baseline[1:], 99],
        flat=[1] * 7 + [99],
        huge=[f"{n}e26" for n in (1, 2, 2, 3, 3, 4, 4, -99)],
        tiny_beside_huge=[*(f"1.00000{n}" for n in range(9)), "1e22"],
        last_digit=[f"-{'9' * 28}.00000000{n:02}" for n in (1, 2, 2, 3, 3, 4, 4, 10)],
        last_digit_on_the_line=[
            f"-{'9' * 28}.00000000{n:02}" for n in (1, 2, 2, 3, 3, 4, 4, 9)
        ],
    )
    outliers_df = series.find_outliers(
        readings_df, ["key"], factor=6, min_readings=8
    ).drop("date")
    expected = [
        ("just_over", 0.9000000001, 0.3, 0.1),
        ("huge", -99e26, 2.5e26, 1e26),
        ("tiny_beside_huge", 1e22, 1.0000045, 0.0000025),
        ("last_digit", -1e28, -1e28, 1e-10),
    ]
    assert_rows(outliers_df, expected)


def test_forecast_ignores_outliers_and_does_not_leak_held_out_reading(spark):
    trend = [10, 12, None, 16, 180, 20, 22, 24, 26, 28, 30]
    readings_df = yearly(
        spark, true=[*trend, 32], false=[*trend, -999], short=trend[:7]
    )
    forecast_df = series.forecast_trend(readings_df, ["key"], min_readings=8)
    last = date(2011, 1, 1)
    assert_rows(
        forecast_df,
        [("true", 10, last, 32.0, 32.0, 34.0), ("false", 10, last, -999.0, 32.0, 34.0)],
    )


def test_forecast_beats_series_mean_on_held_out_readings(spark, data_dir, duck):
    baseline = duck.sql(f"""
        SELECT dataset, country, indicator, measure, count(*) - 1 AS others, max(date),
               arg_max(value, date)::DOUBLE AS last, (sum(value)::DOUBLE - last) / others
        FROM ({current_sql.CURRENT_READINGS}) WHERE frequency = 'A'
        GROUP BY dataset, country, indicator, measure HAVING count(*) >= 8
    """).fetchall()
    forecasts = indicator_forecast(spark, data_dir).collect()
    assert_rows([row[:7] for row in forecasts], [row[:7] for row in baseline])
    assert all(abs(row.predicted_next) < float("inf") for row in forecasts)
    median_error = statistics.median(
        abs(row.predicted_last - row.last_value) for row in forecasts
    )
    assert median_error <= 0.8 * statistics.median(
        abs(last - mean) for *_, last, mean in baseline
    )
