"""Helpers for processing Arrow text batches as flat NumPy arrays in Python workers."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# At this chunk size or above, release Arrow's unused memory per chunk, as NumPy cannot reuse it.
_LARGE_CHUNK_BYTES = 1024 * 1024


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Rebuild a binary array from the output of `flatten_bytes` without copying."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Group whole texts into chunks of up to `max_bytes`. An oversized text gets its own chunk."""
    _, offsets = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:end]
        start = end
        if max_bytes >= _LARGE_CHUNK_BYTES:
            pa.default_memory_pool().release_unused()


def split_at_spaces(texts: pa.Array, max_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Return word-aligned segments of about `max_bytes` and each text's first segment index."""
    data, offsets = flatten_bytes(texts)
    splits = [np.empty(0, np.int64)]
    for text_idx in np.flatnonzero(np.diff(offsets) > max_bytes):
        spaces = np.flatnonzero(
            data[offsets[text_idx] : offsets[text_idx + 1]] <= ord(" ")
        )
        splits.append(
            offsets[text_idx] + spaces[np.diff(spaces // max_bytes, prepend=0) > 0]
        )
    splits = np.concatenate(splits)
    segments = unflatten_bytes(data, np.sort(np.append(offsets, splits))).view(
        pa.large_string()
    )
    return segments, np.arange(len(texts)) + np.searchsorted(splits, offsets[:-1])


def sum_over_words(
    texts: pa.Array, metric: Callable[[pa.Array], np.ndarray], max_bytes: int
) -> np.ndarray:
    """Compute `metric` in chunks and sum it to one row per text. It must be additive over words."""
    segments, starts = split_at_spaces(texts, max_bytes)
    return np.add.reduceat(
        np.vstack([*map(metric, chunk_by_bytes(segments, max_bytes))]), starts
    )


def encode_characters(
    texts: pa.Array, encode: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Apply `encode` to every character and return the codes and the text offsets.

    Each text is prefixed with a line feed that counts as part of it; another follows the last text.
    `encode` is called once per distinct character.
    """
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        "\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    alphabet = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    lookup = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup[alphabet] = [encode(chr(code_point)) for code_point in alphabet]
    return lookup.take(code_points), sizes_to_offsets(
        [len(string) + 1 for string in strings]
    )


class IncrementalIndexer:
    """Assigns zero-based ids to values in order of first appearance across batches."""

    def __init__(self, data_type: pa.DataType):
        self.values = pa.array([], data_type)

    def __len__(self) -> int:
        return len(self.values)

    def numbers_of(self, values: pa.Array) -> np.ndarray:
        encoded = values.cast(self.values.type).dictionary_encode()
        positions = pc.index_in(self.values, encoded.dictionary)
        ids = np.full(len(encoded.dictionary), -1)
        ids[positions.drop_null().to_numpy()] = np.flatnonzero(positions.is_valid())
        unseen = np.flatnonzero(ids < 0)
        ids[unseen] = len(self) + np.arange(len(unseen))
        self.values = pa.concat_arrays([self.values, encoded.dictionary.take(unseen)])
        return ids[encoded.indices.to_numpy()]
