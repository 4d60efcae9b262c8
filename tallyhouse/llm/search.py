"""Exact top-k inner product search over a pivot distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot. In key order, adjacent
rows form an annulus around their pivot, and the triangle inequality gives an upper bound on the
score of any vector in it. A query scans annuli in descending order of their bounds and stops when
the bound falls below its k-th best score.

The sorted index is split into equal-sized shards, so a skewed pivot spans several. Each query first
searches the shard containing its own key to get a pruning threshold. Queries are then broadcast to
the stored index in bounded blocks, so neither side is replicated for each partition of the other.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    floor,
    forall,
    lit,
    size,
    transform,
    when,
)

from tallyhouse.llm.arrays import slice_batches
from tallyhouse.llm.frames import bounded_sample, deduplicate_by_id, with_struct_fields
from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.joins import BROADCAST_LIMIT_BYTES
from tallyhouse.operators.latest import top_n_per_key
from tallyhouse.operators.numbering import number_rows
from tallyhouse.storage import materialize

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_ROWS_AT_ONCE = 1024
_SAMPLE_PER_PIVOT = 16
_ANNULUS_ROWS = 128
# Bounds are widened by this fraction of the squared norms to allow for floating-point error.
_SLACK = 1e-6

_KEYED = ["id", "vector", "pivot", "distance", "length"]
_MATCHES = "query_id long, id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to `width` components."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(1)


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        _squared_norms(vectors)[:, None]
        - 2 * (vectors @ pivots.T)
        + _squared_norms(pivots)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) // _ROWS_AT_ONCE + 1)
    return np.concatenate(
        [_pivot_distances(chunk, pivots).argmin(1) for chunk in chunks]
    )


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clamped to the bigint range."""
    if _squared_norms(queries).max() * _squared_norms(vectors).max() < 2.0**104:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            np.int64
        )
    exact_scores = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact_scores, _LOWEST, _HIGHEST).astype(np.int64)


class Annuli(NamedTuple):
    """Groups of vectors at distance `inner` to `outer` from `pivot`, with norm at most `length`."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    length: np.ndarray

    def bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each (query, annulus) pair."""
        centres = pivots[self.pivot]
        query_sq_norms = _squared_norms(queries)[:, None]
        distances = _pivot_distances(queries, centres)
        min_distance = np.maximum(
            np.maximum(self.inner - distances, distances - self.outer), 0
        )
        distance_bound = (query_sq_norms + self.length**2 - min_distance**2) / 2
        centre_bound = queries @ centres.T + np.sqrt(query_sq_norms) * self.outer
        tolerance = _SLACK * (query_sq_norms + self.length**2 + _squared_norms(centres))
        return np.maximum(np.minimum(distance_bound, centre_bound) + tolerance, _LOWEST)


@dataclass(frozen=True)
class PivotIndex:
    """A sharded vector index keyed by nearest pivot and distance.

    `rows` holds (id, vector, pivot, distance, length, place, shard), stored in key order. For each
    pivot, `cells` holds the annulus covering all its vectors, and `first_place` and `last_place`
    give their range of row positions.
    """

    rows: DataFrame
    pivots: np.ndarray
    cells: Annuli
    first_place: np.ndarray
    last_place: np.ndarray
    shard_rows: int


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(id) AS id", "CAST(vector AS array<bigint>) AS vector"
    )
    return deduplicate_by_id(
        typed_df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"), "id"
    )


def _choose_pivots(sample: np.ndarray, count: int, iterations: int = 5) -> np.ndarray:
    """Choose pivots with k-means. Pivot quality affects performance but not results."""
    pivots = np.unique(sample[:count], axis=0).astype(np.float64)
    for _ in range(iterations if len(pivots) else 0):
        nearest = _nearest_pivots(sample, pivots)
        sums = np.zeros_like(pivots)
        sizes = np.bincount(nearest, minlength=len(pivots))
        np.add.at(sums, nearest, sample)
        pivots = sums[sizes > 0] / sizes[sizes > 0, None]
    return pivots


def build_index(
    vectors: DataFrame, max_pivots: int = 1024, max_shard_rows: int = 65_536
) -> PivotIndex:
    """Build an index over (id, vector) rows, where each vector is an array of integers.

    Pivots are fitted on a sample of 16 rows per pivot. Rows with a null id, vector or component
    are dropped, the rest are deduplicated by id, and short vectors are zero-padded.
    """
    sc = vectors.sparkSession.sparkContext
    valid_df = _clean_vectors(vectors)
    num_rows, width = valid_df.agg(
        F.count("*"), coalesce(F.max(size("vector")), lit(0))
    ).first()
    num_pivots = min(max_pivots, isqrt(num_rows) // 2 + 1)
    sample = bounded_sample(valid_df, "id", _SAMPLE_PER_PIVOT * num_pivots).toArrow()
    pivots = _choose_pivots(_to_matrix(sample["vector"], max(width, 1)), num_pivots)
    pivots_bc = sc.broadcast(pivots)

    @arrow_udf("pivot long, distance double, length double")
    def compute_index_key(column: pa.Array) -> pa.Array:
        matrix = _to_matrix(column, pivots_bc.value.shape[1])
        nearest = _nearest_pivots(matrix, pivots_bc.value)
        norms = [
            np.sqrt(_squared_norms(x))
            for x in (matrix - pivots_bc.value[nearest], matrix)
        ]
        return pa.StructArray.from_arrays(
            [nearest, *norms], ["pivot", "distance", "length"]
        )

    shard_rows = min(max_shard_rows, num_rows // sc.defaultParallelism + 1)
    order = [col("pivot"), col("distance"), col("id")]
    index_df = number_rows(
        with_struct_fields(valid_df, compute_index_key("vector")), order, "place"
    ).withColumns(
        {"place": col("place") - 1, "shard": expr(f"(place - 1) div {shard_rows}")}
    )
    cells = index_df.groupBy("pivot").agg(
        F.min("distance"),
        F.max("distance"),
        F.max("length"),
        F.min("place"),
        F.max("place"),
    )
    *annuli, first_pos, last_pos = (
        column.to_numpy() for column in cells.toArrow().sort_by("pivot").columns
    )
    return PivotIndex(
        index_df, pivots, Annuli(*annuli), first_pos, last_pos, shard_rows
    )


class _TopKState:
    """Running top-k (score, id) pairs per query. `floors` holds the minimum qualifying scores."""

    def __init__(self, query_ids: np.ndarray, thresholds: np.ndarray, k: int):
        self.own_ids = query_ids
        self.floors = thresholds.copy()
        self.scores, self.ids = np.zeros((2, len(query_ids), k), np.int64)
        self.filled = np.zeros((len(query_ids), k), bool)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        eligible = (scores >= self.floors[queries, None]) & (
            ids != self.own_ids[queries, None]
        )
        has_candidates = eligible.any(1)
        queries = queries[has_candidates]
        scores = scores[has_candidates]
        eligible = eligible[has_candidates]
        ids = np.hstack([self.ids[queries], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[queries], scores])
        filled = np.hstack([self.filled[queries], eligible])
        order = np.lexsort((ids, ~scores, ~filled))[:, : self.ids.shape[1]]
        for target, merged in (
            (self.ids, ids),
            (self.scores, scores),
            (self.filled, filled),
        ):
            target[queries] = np.take_along_axis(merged, order, 1)
        full_queries = queries[self.filled[queries, -1]]
        self.floors[full_queries] = self.scores[full_queries, -1]

    def table(self) -> pa.Table:
        query_ids = np.broadcast_to(self.own_ids[:, None], self.ids.shape)
        columns = [values[self.filled] for values in (query_ids, self.ids, self.scores)]
        return pa.table(columns, ["query_id", "id", "score"])


def _scan_annuli(
    blocks: list[tuple[np.ndarray, _TopKState]], shard: pa.Table, pivots: np.ndarray
) -> None:
    """Update each query's top k from a shard, pruning annuli that cannot improve the result."""
    shard = shard.sort_by([("pivot", "ascending"), ("distance", "ascending")])
    ids, pivot, distance, norms = (
        shard[name].to_numpy() for name in ("id", "pivot", "distance", "length")
    )
    vectors = _to_matrix(shard["vector"], pivots.shape[1])
    offset_in_cell = np.arange(len(ids)) - np.searchsorted(pivot, pivot)
    starts = np.flatnonzero(offset_in_cell % _ANNULUS_ROWS == 0)
    ends = np.append(starts[1:], len(ids))
    annuli = Annuli(
        pivot[starts],
        distance[starts],
        distance[ends - 1],
        np.maximum.reduceat(norms, starts),
    )

    for query_vectors, state in blocks:
        bounds = annuli.bounds(query_vectors, pivots)
        ranks = np.argsort(np.argsort(-bounds, axis=1), axis=1)
        next_rank = 0
        while ((ranks >= next_rank) & (bounds >= state.floors[:, None])).any():
            to_scan = (ranks >= next_rank) & (ranks <= 4 * next_rank)
            for annulus in np.flatnonzero(to_scan.any(0)):
                active = np.flatnonzero(
                    to_scan[:, annulus] & (bounds[:, annulus] >= state.floors)
                )
                if len(active):
                    rows = slice(starts[annulus], ends[annulus])
                    state.offer(
                        active, _scores(query_vectors[active], vectors[rows]), ids[rows]
                    )
            next_rank = 4 * next_rank + 1


def search_shards(
    queries: pa.Table, shards: Iterable[pa.Table], pivots: np.ndarray, k: int
) -> pa.Table:
    """Return each (id, vector, floor) query's top k across shards, scoring at least `floor`."""
    blocks = []
    for block in queries.to_batches(_ROWS_AT_ONCE):
        state = _TopKState(block["id"].to_numpy(), block["floor"].to_numpy(), k)
        blocks.append((_to_matrix(block["vector"], pivots.shape[1]), state))
    for shard in shards:
        _scan_annuli(blocks, shard, pivots)
    return pa.concat_tables(state.table() for _, state in blocks)


def _route_to_shards(queries: DataFrame, index: PivotIndex) -> DataFrame:
    """Add a `shard` column with the shard estimated to contain each query's index key."""
    pivots_bc = queries.sparkSession.sparkContext.broadcast(index.pivots)
    cells = index.cells
    first_pos = index.first_place
    last_pos = index.last_place
    shard_rows = index.shard_rows

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches(batches, _ROWS_AT_ONCE):
            query_vectors = _to_matrix(block["vector"], pivots_bc.value.shape[1])
            distances = _pivot_distances(query_vectors, pivots_bc.value[cells.pivot])
            cell = distances.argmin(1)
            fraction = (distances.min(1) - cells.inner[cell]) / (
                cells.outer - cells.inner + 1e-9
            )[cell]
            position = (
                first_pos[cell] + np.clip(fraction, 0, 1) * (last_pos - first_pos)[cell]
            )
            yield block.append_column(
                "shard", pa.array(position.astype(np.int64) // shard_rows)
            )

    return queries.mapInArrow(route, "id long, vector array<long>, shard long")


def _compute_score_thresholds(
    routed_df: DataFrame, index: PivotIndex, k: int, block_queries: int
) -> DataFrame:
    """Return each query's k-th best score within its assigned shard.

    Queries routed to a hot shard are split into blocks.
    """
    block_counts = routed_df.groupBy("shard").agg(
        ceil(F.count("*") / block_queries).alias("blocks")
    )
    blocks = routed_df.join(block_counts, "shard").selectExpr(
        "struct(shard, pmod(xxhash64(id), blocks) AS block) AS visit", "id", "vector"
    )
    salted_keys = "transform(sequence(0, blocks - 1), block -> struct(shard, block))"
    shards = index.rows.join(block_counts, "shard").selectExpr(
        f"explode({salted_keys}) AS visit", *_KEYED
    )
    pivots_bc = routed_df.sparkSession.sparkContext.broadcast(index.pivots)

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        unbounded_queries = queries.append_column(
            "floor", pa.repeat(_LOWEST, len(queries))
        )
        return search_shards(unbounded_queries, [shard], pivots_bc.value, k)

    local_matches = (
        blocks.groupBy("visit")
        .cogroup(shards.groupBy("visit"))
        .applyInArrow(search, _MATCHES)
    )
    threshold = when(F.count("*") == k, F.min("score")).alias("floor")
    return local_matches.groupBy(col("query_id").alias("id")).agg(threshold)


def _search_query_block(queries: pa.Table, index: PivotIndex, k: int) -> DataFrame:
    """Search the cells whose bound meets any query's threshold. Each task keeps a running top k."""
    candidate_pivots = set()
    for block in queries.to_batches(_ROWS_AT_ONCE):
        bounds = index.cells.bounds(
            _to_matrix(block["vector"], index.pivots.shape[1]), index.pivots
        )
        candidate_pivots.update(
            index.cells.pivot[(bounds.T >= block["floor"].to_numpy()).any(1)].tolist()
        )
    inputs_bc = index.rows.sparkSession.sparkContext.broadcast((queries, index.pivots))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_block, pivots = inputs_bc.value
        yield from search_shards(
            query_block, map(pa.table, batches), pivots, k
        ).to_batches()

    candidates = index.rows.filter(col("pivot").isin(candidate_pivots)).select(*_KEYED)
    order = [desc("score"), col("id")]
    ranked_df = top_n_per_key(
        candidates.mapInArrow(search, _MATCHES), ["query_id"], order, k, "rank"
    )
    matches = materialize(
        ranked_df.select("query_id", "rank", "id", "score"), "matches"
    )
    inputs_bc.destroy()
    return matches


def top_k(
    index: PivotIndex, queries: DataFrame, k: int, block_queries: int = 32_768
) -> DataFrame:
    """Return the top k inner products for each (id, vector) query as (query_id, rank, id, score).

    Ties are broken by ascending id, and a query never matches the row with its own id. Queries are
    cleaned like the indexed rows, and the result is empty if either input is. Scores are clamped to
    the bigint range.

    Nearby queries are broadcast one block at a time, capped by both `block_queries` and the
    broadcast size limit. The index is scanned once per block but shuffled only once.
    """
    if k < 1:
        raise ValueError("k must be positive")
    empty_df = queries.sparkSession.createDataFrame(
        [], "query_id long, rank int, id long, score long"
    )
    if not len(index.pivots):
        return empty_df
    width = index.pivots.shape[1]
    block_size = max(min(block_queries, BROADCAST_LIMIT_BYTES // (8 * width + 24)), 1)
    valid_df = _clean_vectors(queries).withColumn("vector", F.slice("vector", 1, width))
    routed_df = materialize(_route_to_shards(valid_df, index), "queries")
    bounded_df = materialize(
        routed_df.join(
            _compute_score_thresholds(routed_df, index, k, block_size), "id", "left"
        ),
        "queries",
    )
    numbered_df = number_rows(bounded_df, [col("shard"), col("id")], "place")
    numbered_df = numbered_df.withColumn("floor", coalesce("floor", lit(_LOWEST)))
    results = []
    for offset in range(0, bounded_df.count(), block_size):
        block = numbered_df.filter(
            col("place").between(offset + 1, offset + block_size)
        )
        results.append(
            _search_query_block(
                block.select("id", "vector", "floor").toArrow(), index, k
            )
        )
    return union_by_name(results or [empty_df])
