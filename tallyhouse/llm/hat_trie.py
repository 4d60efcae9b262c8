"""A HAT-trie for batch phrase counting: hash containers under a shallow trie of word ids.

Each phrase is packed into one integer key, with its first word id in the most significant bits and
zero padding after its last word. Phrases that share a prefix therefore form a contiguous key range.
"""

import numpy as np

Entries = tuple[np.ndarray, np.ndarray]

COUNT_TYPE = np.dtype("<u4")

_EMPTY_SLOT = -1
# Fibonacci hashing: the odd number nearest to 2**64 / golden ratio spreads adjacent keys evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def concat_entries(parts: list[Entries]) -> Entries:
    keys, counts = zip(*parts)
    return np.concatenate(keys), np.concatenate(counts)


class Container:
    """A linear-probing hash table from keys to counts, with a maximum load factor of 0.5."""

    def __init__(self):
        self.size = self.occurrences = 0
        self._keys = np.empty(0, np.int64)
        self._counts = np.empty(0, COUNT_TYPE)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add `counts` to the totals for `keys`, which must be distinct."""
        self.occurrences += int(counts.sum())
        min_capacity = 2 * (self.size + len(keys))
        if min_capacity > len(self._keys):
            old_entries = self.entries()
            capacity = 1 << (min_capacity - 1).bit_length()
            self._keys, self._counts = np.full(capacity, _EMPTY_SLOT), np.zeros(
                capacity, COUNT_TYPE
            )
            self.size = 0
            self._place(*old_entries)
        self._place(keys, counts)

    def entries(self) -> Entries:
        occupied = np.flatnonzero(self._keys != _EMPTY_SLOT)
        return self._keys[occupied], self._counts[occupied]

    def _place(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Upsert counts with vectorised probing. If keys collide on a free slot, one claims it."""
        slot_mask = len(self._keys) - 1
        slots = (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> (64 - slot_mask.bit_length())
        ).view(np.int64)
        while len(keys):
            is_free = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_free]] = keys[is_free]
            is_match = self._keys[slots] == keys
            self._counts[slots[is_match]] += counts[is_match]
            self.size += int(np.count_nonzero(is_free & is_match))
            pending = np.flatnonzero(~is_match)
            keys = keys[pending]
            counts = counts[pending]
            slots = (slots[pending] + 1) & slot_mask


class Trie:
    """A trie node for phrases of up to `words` word ids, each `bits` bits wide.

    Each child covers a range of next-word ids and stores its keys as offsets from the range start.
    A container that would exceed `max_container_keys` bursts: its range is split at the median, or,
    if a single word dominates it, that word gets its own trie node.
    """

    def __init__(self, words: int, bits: int, max_container_keys: int):
        self._words = words
        self._bits = bits
        self._container_keys = max_container_keys
        self.children: dict[int, Container | Trie] = {0: Container()}

    @property
    def size(self) -> int:
        return sum(child.size for child in self.children.values())

    @property
    def occurrences(self) -> int:
        return sum(child.occurrences for child in self.children.values())

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add `counts` to the totals for `keys`, which must be distinct and sorted ascending."""
        starts = sorted(self.children)
        bounds = np.append(np.searchsorted(keys, starts), len(keys))
        for index in np.flatnonzero(np.diff(bounds)):
            start = starts[index]
            span = slice(bounds[index], bounds[index + 1])
            child = self.children[start]
            if (
                isinstance(child, Trie)
                or child.size + len(keys[span]) <= self._container_keys
            ):
                child.add(keys[span] - start, counts[span])
            else:
                self._burst(start, keys[span], counts[span])

    def entries(self) -> Entries:
        return concat_entries([self._entries_under(start) for start in self.children])

    def spill(self, max_keys: int) -> Entries:
        """Evict whole subtrees until at most `max_keys` keys remain, and return their entries.

        Subtrees with the fewest occurrences per key go first, since keeping them saves the least.
        """
        mean_counts = {
            start: c.occurrences / c.size
            for start, c in self.children.items()
            if c.size
        }
        remaining = self.size
        spilled = [Container().entries()]
        for start in sorted(mean_counts, key=mean_counts.get):
            if remaining > max_keys:
                remaining -= self.children[start].size
                spilled.append(self._take(start))
        return concat_entries(spilled)

    def _entries_under(self, start: int) -> Entries:
        keys, counts = self.children[start].entries()
        return keys + start, counts

    def _take(self, start: int) -> Entries:
        entries = self._entries_under(start)
        self.children[start] = Container()
        return entries

    def _burst(self, start: int, keys: np.ndarray, counts: np.ndarray) -> None:
        old_keys, old_counts = self._take(start)
        shift = self._bits * (self._words - 1)
        next_words = np.concatenate([old_keys, keys]) >> shift
        median = int(
            np.partition(next_words, len(next_words) // 2)[len(next_words) // 2]
        )
        if (
            self._words > 1
            and 2 * np.count_nonzero(next_words == median) > self._container_keys
        ):
            self.children[median << shift] = Trie(
                self._words - 1, self._bits, self._container_keys
            )
            self.children.setdefault((median + 1) << shift, Container())
        else:
            self.children[median << shift] = Container()
        order = np.argsort(old_keys)
        self.add(old_keys[order], old_counts[order])
        self.add(keys, counts)
