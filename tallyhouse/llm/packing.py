"""Pack documents into training windows that all contain the same mixture of sources.

Each source has a token queue, and the queues are scheduled by deficit round-robin: in each round a
queue is credited with its share of a window, emits as many tokens as its credit covers, and carries
the remainder over as its deficit. A queue's cumulative output depends only on the number of rounds,
so a task can resume the schedule at any window with exactly the deficits left by earlier windows.

There can be millions of sources with less than one token per window, too many for a task to hold in
a table. These are pooled using a second round-robin, which Spark computes by sorting their packets,
and whose output is a single queue in the main schedule. Each source thus has its own deficit.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    substr,
    when,
)

from tallyhouse.llm.arrays import (
    to_list_array,
    unflatten_bytes,
    flatten_bytes,
    slice_batches,
    sizes_to_offsets,
    sizes_to_segment_ids,
    chunk_by_bytes,
)
from tallyhouse.llm.frames import lot, sanitize_text
from tallyhouse.llm.tokens import CHUNK_BYTES, Encoder, broadcast_vocabulary
from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage import materialize

SEQUENCE_SCHEMA = """
    sequence_id long, input_ids array<int>,
    pieces array<struct<
        doc_id: long, source: string, doc_tokens: long, start: long, length: long, offset: long
    >>
"""

# Minimum share, so that a queue is still drained when the targets allocate nothing to it.
_MIN_SHARE = 1e-6
# Size limit for the documents-by-queues matrix used to compute output positions.
_SCHEDULE_CELLS = 1_000_000
# Packets from small sources are sorted in range buckets of about this many tokens.
_SORTED_TOKENS = 2**22


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Deficit round-robin schedule for draining queues of `sizes` tokens.

    Each round, a queue is credited with its entry in `quanta` and emits packets of `grain` tokens.
    """

    sizes: np.ndarray
    quanta: np.ndarray
    grain: int

    def taken(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of tokens consumed from each queue before each output position."""
        rounds = self._last_round(
            lambda r: self._served(r).sum(1) <= positions, len(positions)
        )
        consumed = self._served(rounds)
        round_tokens = self._served(rounds + 1) - consumed
        round_offsets = positions - consumed.sum(1)
        return consumed + np.clip(
            round_offsets[:, None] - (round_tokens.cumsum(1) - round_tokens),
            0,
            round_tokens,
        )

    def position(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map token offsets within the given queues to output positions."""
        quanta = self.quanta[queues]
        rounds = self._last_round(
            lambda r: self._paid_for(r * quanta) <= offsets, len(offsets)
        )
        order = np.arange(len(self.sizes)) - queues[:, None]
        other_tokens = self._served(rounds + 1) * (order < 0) + self._served(rounds) * (
            order > 0
        )
        return other_tokens.sum(1) + offsets

    def _paid_for(self, credit: np.ndarray) -> np.ndarray:
        return np.floor(credit / self.grain) * self.grain

    def _served(self, rounds: np.ndarray) -> np.ndarray:
        allowance = self._paid_for(rounds[:, None] * self.quanta)
        return np.minimum(allowance, self.sizes).astype(np.int64)

    def _last_round(
        self, predicate: Callable[[np.ndarray], np.ndarray], count: int
    ) -> np.ndarray:
        """Binary search for the largest round count satisfying each of `count` conditions."""
        max_rounds = int(((self.sizes + self.grain) / self.quanta).max()) + 1
        rounds = np.zeros(count, np.int64)
        for bit in reversed(range(max_rounds.bit_length())):
            rounds += predicate(rounds + (1 << bit)) * (1 << bit)
        return rounds


def _tokenize_documents(
    docs: DataFrame, vocabulary: Broadcast, end_id: int
) -> DataFrame:
    """Tokenize each document and record its offset in its run (one source in one partition)."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(vocabulary)
        run_sizes = Counter()
        for batch in batches:
            for texts in chunk_by_bytes(batch["text"], CHUNK_BYTES):
                rows = batch[: len(texts)]
                batch = batch[len(texts) :]
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id)
                sizes = np.diff(offsets) + 1
                offsets_in_run = []
                for source, size in zip(rows["source"].to_pylist(), sizes.tolist()):
                    offsets_in_run.append(run_sizes[source])
                    run_sizes[source] += size
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "source": rows["source"],
                        "doc_tokens": sizes,
                        "part": np.full(len(rows), TaskContext.get().partitionId()),
                        "place": offsets_in_run,
                        "ids": unflatten_bytes(
                            ids, sizes_to_offsets(sizes) * ids.itemsize
                        ).cast(pa.binary()),
                    }
                )

    return docs.select(
        col("doc_id").cast("long"),
        sanitize_text("source").alias("source"),
        sanitize_text("text").alias("text"),
    ).mapInArrow(
        tokenize,
        "doc_id long, source string, doc_tokens long, part long, place long, ids binary",
    )


def _queue_sizes(
    runs: DataFrame, target_sources: list[str], window: int
) -> dict[str | None, int]:
    """Count tokens per queue. Untargeted sources below one token per window share queue None."""
    sources = runs.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total_tokens = runs.agg(F.sum("tokens")).first()[0] or 0
    dedicated = sources.filter(
        col("source").isin(target_sources) | (col("tokens") >= total_tokens / window)
    )
    sizes = dict(sorted(dedicated.collect()))
    pooled_tokens = total_tokens - sum(sizes.values())
    return sizes | ({None: pooled_tokens} if pooled_tokens else {})


def _queue_shares(
    sizes: Mapping[str | None, int], targets: Mapping[str, float]
) -> np.ndarray:
    untargeted_tokens = sum(
        size for source, size in sizes.items() if source not in targets
    )
    share_per_token = max(0.0, 1 - sum(targets.values())) / max(untargeted_tokens, 1)
    shares = [
        targets.get(source, size * share_per_token) for source, size in sizes.items()
    ]
    shares = np.maximum(shares, _MIN_SHARE * (sum(shares) or 1))
    return shares / shares.sum()


def _compute_run_offsets(runs: DataFrame, queues: list[str | None]) -> DataFrame:
    """Return each run's `queue`, `run_start` offset within its source, and `source_tokens`."""
    queue_position = array_position(lit(queues).cast("array<string>"), col("source"))
    by_source = Window.partitionBy("source")
    return runs.select(
        "part",
        "source",
        when(queue_position > 0, queue_position - 1)
        .otherwise(len(queues) - 1)
        .alias("queue"),
        (F.sum("tokens").over(by_source.orderBy("part")) - col("tokens")).alias(
            "run_start"
        ),
        F.sum("tokens").over(by_source).alias("source_tokens"),
    )


def _interleave_small_sources(
    pooled: DataFrame, total_tokens: int, grain: int
) -> DataFrame:
    """Split small sources into packets and assign each an offset (`place`) in the pooled queue.

    A source's credit is proportional to its size, so its packets' scheduled times (`due`) are
    evenly spaced between the first round (0) and the last (1). Each source has its own initial
    deficit, so sources of equal size are not all scheduled at the same time.
    """
    packet_count = ceil(col("source_tokens") / grain)
    start = greatest(col("packet") * grain - col("place"), lit(0))
    end = least((col("packet") + 1) * grain - col("place"), col("doc_tokens"))
    packet_expr = (
        f"explode(sequence(place div {grain}, (place + doc_tokens - 1) div {grain}))"
    )
    bytes_per_id = expr("octet_length(ids) div doc_tokens")
    packets = (
        pooled.withColumn("packet", expr(packet_expr))
        .withColumns({"start": start, "length": end - start})
        .withColumn(
            "ids", substr("ids", start * bytes_per_id + 1, col("length") * bytes_per_id)
        )
        .withColumn("due", (col("packet") + lot("source", 0)) / packet_count)
        .withColumn("stretch", floor(col("due") * (total_tokens // _SORTED_TOKENS + 1)))
    )
    bucket_sizes = packets.groupBy("stretch").agg(F.sum("length").alias("size"))
    bucket_start = F.sum("size").over(Window.orderBy("stretch")) - col("size")
    bucket_offsets = materialize(
        bucket_sizes.select("stretch", bucket_start.alias("before")), "stretches"
    )
    schedule_order = Window.partitionBy("stretch").orderBy("due", "source", "place")
    queue_offset = col("before") + F.sum("length").over(schedule_order) - col("length")
    return (
        lookup_join(packets, bucket_offsets, ["stretch"])
        .withColumn("place", queue_offset)
        .select(*pooled.columns)
    )


def _assign_queue_positions(
    tokenized: DataFrame, runs: DataFrame, sizes: Mapping[str | None, int], grain: int
) -> DataFrame:
    """Assign each document segment (`start`, `length`) a `queue` and an offset (`place`) in it."""
    full_span = {"start": lit(0).cast("long"), "length": col("doc_tokens")}
    queued = lookup_join(
        tokenized, _compute_run_offsets(runs, list(sizes)), ["part", "source"]
    ).withColumns({"place": col("run_start") + col("place"), **full_span})
    if None in sizes:
        is_pooled = col("queue") == len(sizes) - 1
        interleaved = _interleave_small_sources(
            queued.filter(is_pooled), sizes[None], grain
        )
        queued = queued.filter(~is_pooled).unionByName(interleaved)
    return queued.drop("part", "run_start", "source_tokens")


def _split_at_block_boundaries(
    queued: DataFrame, schedule: DeficitRoundRobin, block_tokens: int
) -> DataFrame:
    """Split documents into one row per segment, so that each lies in a single block of windows."""

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SCHEDULE_CELLS // len(schedule.sizes) + 1):
            queues, queue_offsets, sizes = (
                batch[n].to_numpy() for n in ("queue", "place", "length")
            )
            first_block = schedule.position(queues, queue_offsets) // block_tokens
            block_counts = (
                schedule.position(queues, queue_offsets + sizes - 1) // block_tokens
                - first_block
                + 1
            )
            doc_idx = sizes_to_segment_ids(block_counts)
            block_ids = (
                first_block[doc_idx]
                + np.arange(len(doc_idx))
                - sizes_to_offsets(block_counts)[doc_idx]
            )
            unique_blocks, block_idx = np.unique(block_ids, return_inverse=True)
            block_start = schedule.taken(unique_blocks * block_tokens)[
                block_idx, queues[doc_idx]
            ]
            start = np.maximum(block_start - queue_offsets[doc_idx], 0)
            data, _ = flatten_bytes(batch["ids"])
            bytes_per_id = len(data) // sizes.sum()
            byte_offsets = np.append(
                (sizes_to_offsets(sizes)[doc_idx] + start) * bytes_per_id, len(data)
            )
            rows = batch.select(
                ["doc_id", "source", "doc_tokens", "queue", "place"]
            ).take(doc_idx)
            start += batch["start"].to_numpy()[doc_idx]
            segment_columns = [
                block_ids,
                start,
                unflatten_bytes(data, byte_offsets).cast(pa.binary()),
            ]
            yield pa.record_batch(
                [*rows.columns, *segment_columns],
                [*rows.column_names, "block", "start", "ids"],
            )

    return queued.mapInArrow(
        split_documents,
        "doc_id long, source string, doc_tokens long, queue long, place long, block long,"
        " start long, ids binary",
    )


def _pack_block(
    segments: pa.Table,
    schedule: DeficitRoundRobin,
    window: int,
    block_windows: int,
    pad_id: int,
    raw: bool,
) -> pa.Table:
    """Pack one block into windows. Within a window, each queue's tokens are contiguous."""
    (rows,) = segments.sort_by(
        [("queue", "ascending"), ("place", "ascending")]
    ).to_batches()
    first_window = rows["block"][0].as_py() * block_windows
    quotas = np.diff(
        schedule.taken((first_window + np.arange(block_windows + 1)) * window), axis=0
    )
    data, byte_offsets = flatten_bytes(rows["ids"])
    ids = data.view(f"<u{len(data) // quotas.sum()}")
    segment_starts = byte_offsets // ids.itemsize

    # Reorder the token ids from queue order to window order. A piece ends at the end of its
    # document segment or of its queue's quota for the window.
    quota_starts = sizes_to_offsets(quotas.T.ravel())
    quota_dest_offsets = (
        sizes_to_offsets(quotas.ravel())[:-1].reshape(quotas.shape).T.ravel()
    )
    split_points = np.union1d(quota_starts, segment_starts)
    starts = split_points[:-1]
    lengths = np.diff(split_points)
    quota_idx = np.searchsorted(quota_starts, starts, "right") - 1
    dest_offsets = quota_dest_offsets[quota_idx] + starts - quota_starts[quota_idx]
    order = np.argsort(dest_offsets)
    starts = starts[order]
    lengths = lengths[order]
    dest_offsets = dest_offsets[order]

    boundaries = np.arange(-(-len(ids) // window) + 1) * window
    packed = np.full(boundaries[-1], pad_id, "<i4")
    packed[: len(ids)] = ids[
        np.repeat(starts - dest_offsets, lengths) + np.arange(len(ids))
    ]
    segment_idx = np.searchsorted(segment_starts, starts, "right") - 1
    pieces = {
        name: rows[name].take(segment_idx)
        for name in ("doc_id", "source", "doc_tokens")
    }
    pieces["start"] = (
        rows["start"].to_numpy()[segment_idx] + starts - segment_starts[segment_idx]
    )
    pieces |= {"length": lengths, "offset": dest_offsets % window}
    windows = (
        unflatten_bytes(packed, 4 * boundaries).cast(pa.binary())
        if raw
        else to_list_array(packed, boundaries)
    )
    return pa.table(
        {
            "sequence_id": first_window + np.arange(len(boundaries) - 1),
            "input_ids": windows,
            "pieces": to_list_array(
                pa.record_batch(pieces).to_struct_array(),
                np.searchsorted(dest_offsets, boundaries),
            ),
        }
    )


def pack_sequences(
    docs: DataFrame,
    targets: Mapping[str, float] | None = None,
    *,
    window: int = 1024,
    grain: int = 64,
    vocabulary_file: str | None = None,
    end_id: int = 0,
    pad_id: int = 0,
    block_windows: int = 256,
    raw: bool = False,
) -> DataFrame:
    """Pack (doc_id, source, text) rows into sequences of `window` tokens; see `SEQUENCE_SCHEMA`.

    Each document is tokenized and terminated with `end_id`. Every token belongs to exactly one
    piece, which maps `length` tokens from `start` in the document to `offset` in the sequence.
    Sequences are numbered from 0, and only the last one is padded. With `raw`, `input_ids` is
    binary: 32-bit little-endian ids that a trainer can memory-map directly.

    `targets` maps sources to their share of each window. Other sources split the remainder in
    proportion to their size, so without targets every window matches the corpus distribution. When
    a source is exhausted, its share is redistributed proportionally. Each source emits `grain`
    tokens at a time, regardless of the number of sources; a window can deviate from a target by up
    to that many tokens, and later windows compensate.

    Null texts and sources are treated as "". A special token's string is encoded as that token's
    id. Every row is packed, including duplicates and rows with a null id, and each queue preserves
    the order in which its rows were read. Empty input returns no sequences. A very long text takes
    about ten times its size in memory.
    """
    spark, targets = docs.sparkSession, targets or {}
    if min(window, grain, block_windows) < 1 or any(
        share < 0 for share in targets.values()
    ):
        raise ValueError("sizes must be positive, and targets must not be negative")
    vocabulary = broadcast_vocabulary(spark, vocabulary_file)
    tokenized = materialize(_tokenize_documents(docs, vocabulary, end_id), "token_ids")
    runs = materialize(
        tokenized.groupBy("part", "source").agg(F.sum("doc_tokens").alias("tokens")),
        "token_runs",
    )
    sizes = _queue_sizes(runs, list(targets), window)
    schema = SEQUENCE_SCHEMA.replace("array<int>", "binary") if raw else SEQUENCE_SCHEMA
    if not sizes:
        return spark.createDataFrame([], schema)
    schedule = DeficitRoundRobin(
        np.array(list(sizes.values())), window * _queue_shares(sizes, targets), grain
    )
    queued = _assign_queue_positions(tokenized, runs, sizes, grain)

    def pack_segments(segments: pa.Table) -> pa.Table:
        return _pack_block(
            segments.combine_chunks(), schedule, window, block_windows, pad_id, raw
        )

    segments = _split_at_block_boundaries(queued, schedule, window * block_windows)
    return segments.groupBy("block").applyInArrow(pack_segments, schema)
