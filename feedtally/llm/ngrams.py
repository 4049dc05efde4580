"""N-gram hashing and counting for a single sequence of characters or words."""

from collections.abc import Iterable, Iterator

import numpy as np

# 2**64 divided by the golden ratio: the odd multiplier used in Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Process long sequences in blocks of this many positions to bound memory usage.
BLOCK = 1 << 18


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def ngram_hashes(
    symbols: np.ndarray, sizes: range, bits: int = 32
) -> Iterator[np.ndarray]:
    """Yield blocks of `bits`-bit hashes for all n-grams of the given sizes."""
    for start in range(0, len(symbols), BLOCK):
        block = symbols[start : start + BLOCK + sizes[-1] - 1].astype(np.uint64)
        hashes = np.ones(len(block) + 1, np.uint64)
        hash_arrays = []
        for size in range(1, sizes.stop):
            hashes = (hashes[:-1] + block[size - 1 :]) * HASH_MULTIPLIER
            if size in sizes:
                hash_arrays.append(
                    (hashes[:BLOCK] >> np.uint64(64 - bits)).astype(np.uint32)
                )
        yield np.concatenate(hash_arrays)


class ValueCounter:
    """Buffered counter for 32-bit values whose memory usage scales with the distinct count."""

    def __init__(self, blocks: Iterable[np.ndarray] = ()):
        self._values = np.empty(0, np.uint32)
        self._counts = np.empty(0, np.int64)
        self._waiting, self._waiting_size = [], 0
        self.add(blocks)

    def add(self, blocks: Iterable[np.ndarray]) -> None:
        for block in blocks:
            self._waiting.append(block)
            self._waiting_size += len(block)
            if self._waiting_size > max(8 * BLOCK, len(self._values)):
                self._absorb()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct values in ascending order and their counts."""
        if self._waiting:
            self._absorb()
        return self._values, self._counts

    def _absorb(self) -> None:
        values, counts = np.unique(np.concatenate(self._waiting), return_counts=True)
        if len(self._values):
            values, counts = sum_by_key([self._values, values], [self._counts, counts])
        self._values, self._counts, self._waiting, self._waiting_size = (
            values,
            counts,
            [],
            0,
        )


def sum_by_key(
    keys: list[np.ndarray], values: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Sum values by key across arrays, returning the sorted distinct keys and their sums."""
    all_keys = np.concatenate(keys)
    order = np.argsort(all_keys, kind="stable")
    sorted_keys = all_keys[order]
    group_starts = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))
    return sorted_keys[group_starts], np.add.reduceat(
        np.concatenate(values)[order], group_starts, dtype=np.int64
    )
