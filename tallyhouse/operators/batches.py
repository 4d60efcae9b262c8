"""Split historical data into batches by arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from tallyhouse.functions.dates import utc_literal


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split all rows into up to `num_batches` disjoint DataFrames of similar size, oldest first."""
    arrival_time = col(arrival_col)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    (cutoffs,) = df.agg(
        percentile_approx(arrival_time, quantiles, 100).cast("array<string>")
    ).first()
    batches, remaining_df = [], df
    for cutoff in map(utc_literal, (cutoffs or [])[:-1]):
        batches.append(remaining_df.filter(arrival_time <= cutoff))
        remaining_df = df.filter(arrival_time.isNull() | (arrival_time > cutoff))
    return [*batches, remaining_df]
