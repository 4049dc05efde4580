"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A rolling hash is computed for every k-gram of characters, and the minimum of each `window`
consecutive hashes is selected, taking the rightmost on ties. Two texts that share a substring of
`k + window - 1` characters therefore share a hash whose positions fall in that substring in both.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    lit,
    size,
    try_divide,
)
from pyspark.sql.pandas.types import from_arrow_type

from feedtally.llm.columns import limit_arrow_batch_size, apply_text_udf
from feedtally.llm.ngrams import BLOCK, HASH_MULTIPLIER, code_points

GRAM_CHARS = 16
WINDOW_GRAMS = 16

_MATCHES_TYPE = pa.list_(
    pa.struct({"position": pa.int32(), "other_position": pa.int32()})
)


def winnow(
    text: Column | str, k: int = GRAM_CHARS, window: int = WINDOW_GRAMS
) -> Column:
    """Fingerprint each text as its selected `hashes` and their zero-based code point `positions`.

    A text with fewer than `window` k-grams is one window, and one shorter than `k` is one k-gram.
    A null or empty text has no hashes. Nothing is normalised, so pass `lower(text)` to ignore case.
    """
    if min(k, window) < 1:
        raise ValueError("k and window must be positive")
    return_type = "struct<hashes: array<bigint>, positions: array<int>>"
    return apply_text_udf(_Winnower(k, window).fingerprint, text, return_type)


def fingerprint_documents(
    docs: DataFrame, k: int = GRAM_CHARS, window: int = WINDOW_GRAMS
) -> DataFrame:
    """Add a `fingerprint` column by applying `winnow` to `text`. Requires no shuffle."""
    return docs.withColumn("fingerprint", winnow("text", k, window))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def find_matching_positions(left: Column, right: Column) -> Column:
    """Return the `position` of each hash in `left` that also occurs in `right`.

    `other_position` is the first occurrence of that hash in `right`, so repetitive texts produce no
    more matches than `left` has hashes. A null or empty fingerprint matches nothing.
    """
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def match_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch, right_batch)
        return pa.array(
            [_match_fingerprints(a.as_py(), b.as_py()) for a, b in pairs], _MATCHES_TYPE
        )

    return match_batch(left, right)


def rightmost_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the minimum in each full sliding window, taking the rightmost on ties.

    Each pass merges the current minima into those of windows up to twice as wide.
    """
    indices = np.arange(len(values), dtype=np.int32)
    width = 1
    while width < window:
        step = min(width, window - width)
        left, right = values[:-step], values[step:]
        indices = indices[:-step] + (right <= left) * (indices[step:] - indices[:-step])
        values = np.minimum(left, right)
        width = width + step
    return indices


def _match_fingerprints(left: dict | None, right: dict | None) -> list[tuple[int, int]]:
    if left is None or right is None:
        return []
    first_positions = dict(zip(reversed(right["hashes"]), reversed(right["positions"])))
    entries = zip(left["hashes"], left["positions"])
    return [
        (pos, first_positions[value])
        for value, pos in entries
        if value in first_positions
    ]


class _Winnower:
    def __init__(self, k: int, window: int):
        self._k, self._window = k, window
        self._block_chars = BLOCK + k + window - 2

    def fingerprint(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        hashes = [np.empty(0, np.int64)]
        positions = [np.empty(0, np.int32)]
        last_position = -1
        k = min(self._k, len(text))
        window = min(self._window, len(text) - k + 1)
        num_windows = len(text) - k - window + 2 if text else 0
        for start in range(0, num_windows, BLOCK):
            gram_hashes = self._rolling_hashes(
                code_points(text[start : start + self._block_chars]), k
            )
            min_indices = rightmost_minima(gram_hashes, window)
            selected = min_indices[
                min_indices != np.append(last_position - start, min_indices[:-1])
            ]
            hashes.append(gram_hashes[selected])
            positions.append(start + selected)
            last_position = start + min_indices[-1]
        return np.concatenate(hashes), np.concatenate(positions)

    def _rolling_hashes(self, codepoints: np.ndarray, k: int) -> np.ndarray:
        """Compute Karp-Rabin hashes modulo 2**64 from prefix sums, then mix their bits."""
        powers, inverse_powers = self._powers
        prefix_sums = np.zeros(len(codepoints) + 1, np.uint64)
        np.cumsum(
            (codepoints + 1) * inverse_powers[: len(codepoints)], out=prefix_sums[1:]
        )
        hashes = (prefix_sums[k:] - prefix_sums[:-k]) * powers[k - 1 : len(codepoints)]
        return ((hashes ^ hashes >> np.uint64(32)) * HASH_MULTIPLIER).view(np.int64)

    @cached_property
    def _powers(self) -> list[np.ndarray]:
        bases = int(HASH_MULTIPLIER), pow(int(HASH_MULTIPLIER), -1, 1 << 64)
        return [
            np.cumprod(np.full(self._block_chars, base, np.uint64)) for base in bases
        ]
