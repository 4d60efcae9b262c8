"""Time series jobs over the cubes, for all countries and indicators.

Jobs that accept a warehouse read the current readings from it if `cube_current_readings` has
persisted them there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.numbers import to_reading
from tallyhouse.operators.cubes import unpivot_blocks
from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.operators.rejects import accepted
from tallyhouse.operators.series import (
    fill_missing_years,
    find_outliers,
    forecast_trend,
    with_yoy_change,
)
from tallyhouse.plans.current import (
    ANNUAL_SERIES_KEY,
    READING_KEY,
    SERIES_KEY,
    current_readings,
    get_exported_readings,
)
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.tables import Inputs
from tallyhouse.storage import materialize

# Approximate quantiles have a relative rank error of up to 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def series_year_change(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each current reading's change from the same date a year earlier, where available."""
    yoy_df = with_yoy_change(
        current_readings(Inputs(spark, data_dir), warehouse), SERIES_KEY
    )
    previous_value = col("previous_value").cast("double")
    change = col("change")
    return yoy_df.select(
        *READING_KEY,
        col("value").cast("double"),
        previous_value,
        change,
        try_divide(100 * change, F.abs(previous_value)).alias("change_pct"),
    )


def series_gap_fill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fill missing years in annual series with forward-filled and interpolated values."""
    readings_df = current_readings(Inputs(spark, data_dir), warehouse)
    annual_df = readings_df.filter("frequency = 'A' AND dayofyear(date) = 1")
    return fill_missing_years(annual_df, ANNUAL_SERIES_KEY)


def series_outliers(
    spark: SparkSession,
    data_dir: str,
    factor: int = 6,
    min_readings: int = 8,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Find outliers in each series, such as data entry errors and spurious zeros.

    An outlier differs from the series median by more than `factor` times the median absolute
    deviation (MAD), which is robust to the outliers themselves.
    """
    readings_df = current_readings(Inputs(spark, data_dir), warehouse)
    return find_outliers(readings_df, SERIES_KEY, factor, min_readings)


def indicator_forecast(
    spark: SparkSession,
    data_dir: str,
    min_readings: int = 8,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Forecast each annual series' next value and backtest the method on its latest value."""
    annual_df = current_readings(Inputs(spark, data_dir), warehouse).filter(
        "frequency = 'A'"
    )
    return forecast_trend(annual_df, ANNUAL_SERIES_KEY, min_readings)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' date range, completeness, last value and lag behind other countries.

    `days_behind` is measured against the country with the most recent value for the same
    indicator.
    """
    candidate = when(
        col("value").isNotNull(), struct("exported_at", "block_id", "value")
    )
    filled_date = when(col("value").isNotNull(), col("date"))
    coverage_df = (
        get_exported_readings(Inputs(spark, data_dir))
        .groupBy(*READING_KEY)
        .agg(F.max(candidate)["value"].alias("value"))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("dates_listed"),
            count("value").alias("dates_filled"),
            F.min(filled_date).alias("first_date"),
            F.max(filled_date).alias("last_date"),
            to_reading(max_by("value", filled_date)).cast("double").alias("last_value"),
        )
    )
    indicator_key = [name for name in SERIES_KEY if name != "country"]
    aggs = {"freshest": (F.max, col("last_date"))}
    joined_df = with_group_aggregates(
        materialize(coverage_df, "spans"), indicator_key, aggs, ["country"]
    )
    return joined_df.withColumn("days_behind", datediff("freshest", "last_date")).drop(
        "freshest"
    )


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate worldwide quantiles per indicator, for map and scorecard bands."""
    readings_df = accepted(unpivot_blocks(Inputs(spark, data_dir).files("cube_blocks")))
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    aggs = {
        "min_value": F.min("value"),
        **{name: quantiles[i] for i, name in enumerate(QUANTILES)},
        "max_value": F.max("value"),
    }
    return (
        readings_df.filter("value IS NOT NULL")
        .groupBy("dataset", "indicator", "measure")
        .agg(
            count("*").alias("readings"),
            *[
                to_reading(expr).cast("double").alias(name)
                for name, expr in aggs.items()
            ],
        )
    )
