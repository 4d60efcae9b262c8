"""Time series statistics.

All operators expect one decimal `value` per series and `date`. The date range therefore bounds a
series' length, however often it was exported, so it is safe to sort each series in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    day,
    desc,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    median,
    month,
    months_between,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.numbers import reading_difference

# Number of most recent readings used to estimate a trend's level.
LEVEL_READINGS = 7

# A reading has ten decimal places.
_FRACTION_SCALE = 10**10


def with_yoy_change(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `previous_value` from the same day a year earlier, and the year-over-year `change`."""
    same_day_window = Window.partitionBy(*keys, month("date"), day("date")).orderBy(
        "date"
    )
    has_previous_year = F.year(lag("date").over(same_day_window)) == F.year("date") - 1
    previous = when(has_previous_year, lag("value").over(same_day_window))
    change = reading_difference(col("value"), col("previous_value"))
    return readings.withColumn("previous_value", previous).withColumn("change", change)


def fill_missing_years(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill gaps in annual series by forward fill (`carried`) and linear interpolation.

    Returns one (keys, year, observed, carried, interpolated) row per year in each series' range.
    """
    window = Window.partitionBy(*keys).orderBy("date")
    year = F.year("date")
    value = col("value").cast("double")
    intervals = readings.select(
        *keys,
        year.alias("start"),
        coalesce(lead(year).over(window) - year, lit(1)).alias("years"),
        value.alias("carried"),
        coalesce(lead(value).over(window) - value, lit(0.0)).alias("rise"),
    )
    step = col("step")
    forward_filled = col("carried")
    interpolated = F.round(forward_filled + col("rise") * step / col("years"), 8)
    return intervals.withColumn(
        "step", explode(sequence(lit(0), col("years") - 1))
    ).select(
        *keys,
        (col("start") + step).alias("year"),
        (step == 0).alias("observed"),
        forward_filled,
        when(step == 0, forward_filled).otherwise(interpolated).alias("interpolated"),
    )


def _split_decimal(reading: Column) -> Column:
    """Split a decimal into its floor (`whole`) and scaled remainder (`fraction`), keeping sort order.

    A reading may use the full decimal precision, so splitting it allows exact sums without overflow.
    """
    fraction = pmod(reading, lit(1)).cast("decimal(10,10)") * _FRACTION_SCALE
    return struct(
        floor(reading).alias("whole"), fraction.cast("bigint").alias("fraction")
    )


def _sum_split_decimals(*terms: tuple[int, Column]) -> Column:
    """Return the weighted sum of (multiplier, split decimal) terms as a split decimal."""
    whole, fraction = (
        sum(n * parts[name] for n, parts in terms) for name in ("whole", "fraction")
    )
    with_carry = (whole + floor(fraction / _FRACTION_SCALE)).cast("decimal(38,0)")
    return struct(
        with_carry.alias("whole"),
        pmod(fraction, lit(_FRACTION_SCALE)).alias("fraction"),
    )


def _size(parts: Column) -> Column:
    return when(parts["whole"] < 0, _sum_split_decimals((-1, parts))).otherwise(parts)


def _split_decimal_to_double(parts: Column) -> Column:
    abs_value = (
        _size(parts)["whole"].cast("double")
        + _size(parts)["fraction"] / _FRACTION_SCALE
    )
    return when(parts["whole"] < 0, -abs_value).otherwise(abs_value)


def _with_doubled_median(
    df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Add the sum of each series' two middle values; unlike their mean, it needs no extra scale."""
    window = Window.partitionBy(*keys).orderBy(input_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    centre_offset = row_number().over(window) * 2 - F.count("*").over(full_window) - 1
    lower = F.max(when(col("_off_centre").isin(-1, 0), col(input_col))).over(
        full_window
    )
    upper = F.max(when(col("_off_centre").isin(0, 1), col(input_col))).over(full_window)
    ranked = df.withColumn("_off_centre", centre_offset)
    with_middle_values = ranked.withColumns({"_lower": lower, "_upper": upper})
    doubled_median = _sum_split_decimals((1, col("_lower")), (1, col("_upper")))
    return with_middle_values.withColumn(output_col, doubled_median).drop(
        "_off_centre", "_lower", "_upper"
    )


def find_outliers(
    readings: DataFrame, keys: Sequence[str], factor: int, min_readings: int
) -> DataFrame:
    """Return readings more than `factor` times `series_mad` from their `series_median`.

    Series that are too short, or whose median absolute deviation (MAD) is zero, have no outliers.
    To avoid rounding, the test uses decimal arithmetic on twice the deviations and four times the MAD.
    """
    count = F.count("*").over(Window.partitionBy(*keys))
    parts = _split_decimal(col("value"))
    with_counts = readings.withColumns({"readings": count, "parts": parts})
    with_counts = with_counts.filter(col("readings") >= min_readings)
    median_x2, deviation_x2, mad_x4 = map(col, ("median_2", "deviation_2", "mad_4"))
    deviations = (
        _with_doubled_median(with_counts, keys, "parts", "median_2")
        .withColumn(
            "deviation_2", _sum_split_decimals((2, col("parts")), (-1, median_x2))
        )
        .withColumn("deviation_2", _size(deviation_x2))
    )
    has_nonzero_mad = (mad_x4["whole"] > 0) | (mad_x4["fraction"] > 0)
    exceeds_threshold = (
        _sum_split_decimals((factor, mad_x4), (-2, deviation_x2))["whole"] < 0
    )
    return (
        _with_doubled_median(deviations, keys, "deviation_2", "mad_4")
        .filter(has_nonzero_mad & exceeds_threshold)
        .select(
            *keys,
            "date",
            col("value").cast("double"),
            (_split_decimal_to_double(median_x2) / 2).alias("series_median"),
            (_split_decimal_to_double(mad_x4) / 4).alias("series_mad"),
        )
    )


def _with_trend_estimate(
    df: DataFrame, keys: Sequence[str], holdout: int, output_col: str
) -> DataFrame:
    """Extrapolate each recent reading to the first year after the training data.

    The slope is the median over pairs of readings half the series apart (Theil's abbreviated method).
    """
    value = col("value")
    years = col("years")
    age = col("age") - holdout
    half_length = ceil((col("readings") - holdout) / 2)
    pair_window = Window.partitionBy(*keys, when(age >= 0, age % half_length)).orderBy(
        "age"
    )
    slope = try_divide(
        lag(value).over(pair_window) - value, lag(years).over(pair_window) - years
    )
    estimate = value + median("_slope").over(Window.partitionBy(*keys)) * (
        1 - holdout - years
    )
    is_recent = age.between(0, LEVEL_READINGS - 1)
    return df.withColumn("_slope", slope).withColumn(
        output_col, when(is_recent, estimate)
    )


def forecast_trend(
    readings: DataFrame, keys: Sequence[str], min_readings: int
) -> DataFrame:
    """Forecast `predicted_next` per series, and backtest `predicted_last` on its held-out last reading.

    Both use a median-based linear fit, which is robust to data entry errors and spurious zeros.
    """
    series_window = Window.partitionBy(*keys)
    df = readings.select(
        *keys,
        "date",
        col("value").cast("double"),
        (row_number().over(series_window.orderBy(desc("date"))) - 1).alias("age"),
        F.count("*").over(series_window).alias("readings"),
        (months_between("date", F.max("date").over(series_window)) / 12).alias("years"),
    ).filter(col("readings") >= min_readings)
    df = _with_trend_estimate(
        _with_trend_estimate(df, keys, 1, "for_last"), keys, 0, "for_next"
    )
    return df.groupBy(*keys).agg(
        (F.count("*") - 1).alias("train_readings"),
        F.max("date").alias("last_date"),
        max_by("value", "date").alias("last_value"),
        median("for_last").alias("predicted_last"),
        median("for_next").alias("predicted_next"),
    )
