"""Find series that report matching values, without an all-pairs comparison.

The input has one `value` per `series`, `place` and `period`, plus each series' `provider`.

Coincidental matches grow quadratically with the number of series, so they are never shuffled.
Complete series are packed into blocks, and one task evaluates all series pairs between two blocks.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import number_rows
from tallyhouse.storage import materialize

# Two values agree if they differ by at most 1 / PARTS of the larger, to allow for rounding.
PARTS = 100
# Minimum count and fraction of shared points that must agree for two series to agree.
MIN_AGREEING = 4
MIN_AGREEMENT = Fraction(3, 5)

POINTS_PER_BLOCK = 2**20

# Exclusive lower bound on the ratio of the smaller to the larger of two agreeing values.
_MIN_NEAR_RATIO = 1 - 1.001 / PARTS
_COMPARISONS_AT_ONCE = 2**18
_LOW_32_MASK = 2**32 - 1
# One uncompressed block per file, so scans load one block at a time and file size reflects memory.
_BLOCK_WRITE_OPTIONS = {"maxRecordsPerFile": "1", "compression": "none"}


class _Block(NamedTuple):
    """A group of complete series, indexed from 0. A cell is the ID of a (place, period) pair."""

    # Points sorted by cell, sign and magnitude, plus their indices grouped by series.
    cells: np.ndarray
    values: np.ndarray
    owners: np.ndarray
    by_series: np.ndarray
    # Sparse cell coverage: one bitmap per series and non-empty 64-cell word.
    words: np.ndarray
    bitmaps: np.ndarray


_BLOCK_DTYPES = _Block(np.int32, np.float64, np.int32, np.int32, np.int64, np.uint64)


def _keys(cells: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Build sort keys from the cell and the value's high bits, which sort by sign and magnitude."""
    return cells.astype(np.uint64) << 32 | values.view(np.uint64) >> 32


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _serialize_block(points: pa.Table) -> pa.Table:
    series = points["series"].combine_chunks().dictionary_encode()
    cells = points["cell"].to_numpy()
    values = points["value"].to_numpy()
    order = np.argsort(_keys(cells, values))
    cells = cells[order]
    values = values[order]
    series_ids = series.indices.to_numpy()[order]
    by_series = np.argsort(series_ids, kind="stable")
    word_keys = (series_ids.astype(np.int64) << 32 | cells // 64)[by_series]
    word_starts = np.flatnonzero(np.diff(word_keys, prepend=-1))
    bitmaps = np.bitwise_or.reduceat(
        1 << (cells[by_series] % 64).astype(np.uint64), word_starts
    )
    block = _Block(
        cells, values, series_ids, by_series, word_keys[word_starts], bitmaps
    )
    return pa.table(
        {
            "provider": points["provider"][:1],
            "series": pa.ListArray.from_arrays(
                [0, len(series.dictionary)], series.dictionary
            ),
            "block": [
                [
                    array.astype(dtype).tobytes()
                    for array, dtype in zip(block, _BLOCK_DTYPES)
                ]
            ],
        }
    )


def _deserialize_block(buffers: pa.ListScalar) -> _Block:
    return _Block(
        *(
            np.frombuffer(buffer.as_py(), dtype)
            for buffer, dtype in zip(buffers, _BLOCK_DTYPES)
        )
    )


def _count_agreeing_points(
    left: _Block, right: _Block
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (a, b, agreeing) for pairs that reach `MIN_AGREEING`, in chunks of `left` series."""
    right_keys = _keys(right.cells, right.values)
    with np.errstate(over="ignore"):
        starts = np.searchsorted(
            right_keys, _keys(left.cells, left.values * _MIN_NEAR_RATIO)
        )
        candidate_counts = (
            np.searchsorted(
                right_keys, _keys(left.cells, left.values / _MIN_NEAR_RATIO), "right"
            )
            - starts
        )
    probes = left.by_series[candidate_counts[left.by_series] > 0]
    series_ids = left.owners[probes].astype(np.int64)
    chunk_ids = (
        np.cumsum(np.bincount(left.owners, candidate_counts)) // _COMPARISONS_AT_ONCE
    )[series_ids]
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(probes)]
    ):
        left_idx = probes[start:end]
        right_idx = _concat_ranges(
            starts[left_idx], lengths := candidate_counts[left_idx]
        )
        left_abs = np.repeat(np.abs(left.values[left_idx]), lengths)
        right_abs = np.abs(right.values[right_idx])
        within_tolerance = PARTS * np.abs(left_abs - right_abs) <= np.maximum(
            left_abs, right_abs
        )
        pairs = (
            np.repeat(series_ids[start:end] << 32, lengths) | right.owners[right_idx]
        )
        pairs, agreeing = np.unique(pairs[within_tolerance], return_counts=True)
        qualifying_idx = np.flatnonzero(agreeing >= MIN_AGREEING)
        yield pairs[qualifying_idx] >> 32, pairs[
            qualifying_idx
        ] & _LOW_32_MASK, agreeing[qualifying_idx]


def _count_shared_points(
    left: _Block, a: np.ndarray, right: _Block, b: np.ndarray, max_shared: np.ndarray
) -> np.ndarray:
    """Count the cells shared by each series pair (a, b), stopping early above `max_shared`."""
    starts, ends = np.searchsorted(left.words, [a << 32, (a + 1) << 32])
    shared = np.zeros(len(a), np.int64)
    pending = np.arange(len(a))
    step = 1
    while len(pending):
        step = min(2 * step, 1 + _COMPARISONS_AT_ONCE // len(pending))
        lengths = np.minimum(ends[pending] - starts[pending], step)
        left_idx = _concat_ranges(starts[pending], lengths)
        lookup_keys = (
            np.repeat(b[pending] << 32, lengths) | left.words[left_idx] & _LOW_32_MASK
        )
        right_idx = np.searchsorted(right.words[:-1], lookup_keys)
        overlap = np.bitwise_count(left.bitmaps[left_idx] & right.bitmaps[right_idx])
        overlap *= right.words[right_idx] == lookup_keys
        shared[pending] += np.add.reduceat(
            overlap, np.cumsum(lengths) - lengths, dtype=np.int64
        )
        starts[pending] += lengths
        pending = pending[((starts < ends) & (shared <= max_shared))[pending]]
    return shared


def _compare_block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for series_a, block_a, series_b, block_b in zip(*batch.columns):
            left = _deserialize_block(block_a)
            right = _deserialize_block(block_b)
            for a, b, agreeing in _count_agreeing_points(left, right):
                max_shared = (
                    agreeing * MIN_AGREEMENT.denominator // MIN_AGREEMENT.numerator
                )
                shared = _count_shared_points(left, a, right, b, max_shared)
                if len(match_idx := np.flatnonzero(shared <= max_shared)):
                    yield pa.record_batch(
                        {
                            "a": series_a.values.take(a[match_idx]),
                            "b": series_b.values.take(b[match_idx]),
                            "shared": shared[match_idx],
                            "agreeing": agreeing[match_idx],
                        }
                    )


def find_agreeing_series(
    df: DataFrame, points_per_block: int = POINTS_PER_BLOCK
) -> DataFrame:
    """Return (a, b, shared, agreeing) for series from different providers whose values agree.

    `shared` counts the (place, period) pairs where both series have a finite, non-zero value, and
    `agreeing` counts those where the values agree. Candidate pairs come only from points with
    nearly equal values, but every pair that meets `MIN_AGREEING` and `MIN_AGREEMENT` is found.

    Each point is shuffled and written once, in a block of about `points_per_block` points. Each
    block is then read once per block from another provider. `df` is scanned several times.
    """
    df = df.filter(finite_or_null(col("value")) != 0)
    cell_keys = ["place", "period"]
    series_type = df.schema["series"].dataType.simpleString()
    cells = number_rows(
        df.select(*cell_keys).distinct(), [*map(col, cell_keys)], "cell"
    )
    block_counts = df.groupBy("provider").agg(
        ceil(count("*") / points_per_block).alias("blocks")
    )
    points = lookup_join(df, materialize(cells, "cells"), cell_keys)
    points = lookup_join(
        points, materialize(block_counts, "block_counts"), ["provider"]
    )
    bucket = pmod(xxhash64("series"), col("blocks")).alias("lot")
    packed_df = (
        points.select("provider", bucket, "series", "cell", col("value").cast("double"))
        .groupBy("provider", "lot")
        .applyInArrow(
            _serialize_block,
            f"provider string, series array<{series_type}>, block array<binary>",
        )
    )
    blocks = materialize(packed_df, "series_blocks", _BLOCK_WRITE_OPTIONS)
    left_df, right_df = (
        blocks.toDF(*(f"{name}_{side}" for name in blocks.columns)) for side in "ab"
    )
    return (
        left_df.hint("shuffle_replicate_nl")
        .join(right_df, col("provider_a") < col("provider_b"))
        .select("series_a", "block_a", "series_b", "block_b")
        .mapInArrow(
            _compare_block_pairs,
            f"a {series_type}, b {series_type}, shared long, agreeing long",
        )
    )
