"""Sorting and bucketing of output files to enable data skipping on read."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright

from tallyhouse.functions.sql import quoted

# Parquet stores min/max statistics per row group and page. These sizes are well below the
# defaults so that filters on sorted data can skip most non-matching rows.
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": 32 * 1024 * 1024,
    "parquet.page.row.count.limit": 4096,
}

# For `build_range_filter`: target number of equal-width bins, and maximum ranges pushed to Parquet.
_ZONES, _RANGES = 4096, 64


@dataclass(frozen=True)
class Layout:
    """A write layout that sorts each file by `keys` without a shuffle.

    If `buckets` is set, the output is also bucketed by `keys`, so rows with the same key from
    different writes can be combined without a shuffle.
    """

    keys: Sequence[str] = ()
    buckets: int = 0

    def writer(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
        if not self.keys:
            return df.write.partitionBy(*partition_by)
        if self.buckets:
            writer = df.write.bucketBy(self.buckets, *self.keys).sortBy(*self.keys)
        else:
            writer = df.sortWithinPartitions(
                *map(quoted, [*partition_by, *self.keys])
            ).write
        return writer.partitionBy(*partition_by).options(**_DATA_SKIPPING_OPTIONS)


def build_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges covering all values of the integer column `key` in `df`.

    Unlike a join, the predicate is pushed down to the scan of a table sorted by that key. The
    largest gaps between keys are excluded. `df` is scanned twice.
    """
    key_col = col(quoted(key))
    min_key, max_key = df.agg(F.min(key_col), F.max(key_col)).first()
    if min_key is None:
        return lit(False)
    bin_id = shiftright(key_col, ((max_key - min_key) // _ZONES).bit_length())
    bounds_df = (
        df.filter(key_col.isNotNull())
        .groupBy(bin_id)
        .agg(F.min(key_col), F.max(key_col))
    )
    _, lows, highs = zip(*sorted(bounds_df.collect()))
    indices_by_gap = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
    splits = [0, *sorted(indices_by_gap[: _RANGES - 1]), len(lows)]
    ranges = (
        f"{quoted(key)} BETWEEN {lows[a]}L AND {highs[b - 1]}L"
        for a, b in pairwise(splits)
    )
    return expr(" OR ".join(ranges))
