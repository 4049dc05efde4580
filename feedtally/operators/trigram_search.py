"""Exact trigram similarity join between query names and listed names.

With a name's trigrams sorted rarest first, a similar name can lack only a few of them. The first
shared trigram therefore falls within a short prefix of both (prefix filtering: Chaudhuri, Ganti and
Kaushik, ICDE 2006), and the prefix trigrams serve as blocking keys. The same holds for subsequent
shared trigrams, so a large block is split by extending its key with the next one.

Each split multiplies a name's entries. Names are therefore shuffled only by their initial keys, and
blocks are split within the receiving task, where the additional entries use no disk space.

Each entry has `hashes`, a 16-bit hash of each sorted trigram, and `used`, the position of the last
trigram in its key. Hash collisions only add candidates; similarity is computed from the names.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from feedtally.functions.arrays import evaluate_once, one_based_indices
from feedtally.functions.text import jaccard_similarity, trigram_codes
from feedtally.operators.blocks import (
    LARGE_BLOCK_THRESHOLD,
    compute_block_sizes,
    union_sides,
)
from feedtally.operators.joins import join_skewed_lookup
from feedtally.session import parallelism, repartition_for_parallelism
from feedtally.storage.scratch import materialize, materialize_measuring

# Keeps floating-point error from making a filter stricter than it should be.
_EPSILON = 1e-9

# Target number of entries per group. A block with more on either side is split into tiles.
_GROUP_ENTRIES = 20_000
_PAIR_BATCH_SIZE = 1 << 16

# Cost of one additional entry, measured in pair comparisons.
_ENTRY_COST = 4
_SIGNATURE_WORDS = 8


def trigram_similarity_join(
    queries: DataFrame,
    listed: DataFrame,
    min_similarity: float,
    crowded: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Pair each query `product` with every `dict_product` with `similarity` >= `min_similarity`.

    Similarity is the Jaccard index of the two names' trigrams.
    """

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _generate_candidate_pairs(
            pa.concat_batches(list(batches)), min_similarity, crowded
        )

    entries = _explode_prefix_trigrams(
        _sort_trigrams_by_frequency(union_sides(queries, listed)), min_similarity
    )
    similarity = evaluate_once(jaccard_similarity(col("grams"), col("dict_grams")))
    return (
        repartition_for_parallelism(_assign_groups(entries), "group")
        .groupBy("group")
        .applyInArrow(generate_candidates, "product string, dict_product string")
        .withColumn("grams", evaluate_once(trigram_codes(col("product"))))
        .withColumn("dict_grams", evaluate_once(trigram_codes(col("dict_product"))))
        .select("product", "dict_product", similarity.alias("similarity"))
        .filter(col("similarity") >= min_similarity)
        .distinct()
    )


def _sort_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Return each name with its `grams` sorted rarest first, dropping names without trigrams."""
    grams = materialize(
        names.withColumn("gram", explode(trigram_codes(col("product"))))
    )
    # Once materialized, the counts are known to be small, so the join avoids shuffling the trigrams.
    grams_with_counts = join_skewed_lookup(
        grams, materialize(grams.groupBy("gram").count()), ["gram"], "left"
    )
    rarest_first = sort_array(collect_list(struct("count", "gram")))["gram"]
    return materialize(
        grams_with_counts.groupBy("product", "is_listed").agg(
            rarest_first.alias("grams")
        )
    )


def _explode_prefix_trigrams(names: DataFrame, min_similarity: float) -> DataFrame:
    """Return one row per name and trigram that could be the first shared with a similar name."""
    size = F.size("grams")
    max_missing = size - ceil(size * min_similarity - _EPSILON).cast("int")
    hashes = transform(
        "grams", lambda gram: shiftright(xxhash64(gram), 48).cast("short")
    )
    return (
        names.withColumn("hashes", evaluate_once(hashes))
        .withColumn("used", explode(one_based_indices(max_missing + 1)))
        .withColumn("block", xxhash64(get("grams", col("used") - 1)))
        .drop("grams")
    )


def _assign_groups(entries: DataFrame) -> DataFrame:
    """Add `group` so that every pair of query and listed entries in a block shares some group.

    Small blocks share a group. Each tile of a large block becomes a separate `block`.
    """
    left_tiles, right_tiles = (
        ceil(col(column) / _GROUP_ENTRIES) for column in ("left_rows", "right_rows")
    )
    replicated_rows = F.sum(
        col("left_rows") * right_tiles + col("right_rows") * left_tiles
    )
    block_sizes, metrics = materialize_measuring(
        compute_block_sizes(entries), copies=replicated_rows
    )
    num_groups = max(
        parallelism(entries.sparkSession), (metrics["copies"] or 0) // _GROUP_ENTRIES
    )

    is_listed = col("is_listed")
    other_tile = col("other_tile")
    own_tile = pmod(
        xxhash64("product"), when(is_listed, right_tiles).otherwise(left_tiles)
    )
    other_tiles = sequence(
        lit(0), when(is_listed, left_tiles).otherwise(right_tiles) - 1
    )
    tile_id = when(is_listed, other_tile * right_tiles + own_tile).otherwise(
        own_tile * right_tiles + other_tile
    )
    return (
        join_skewed_lookup(entries, block_sizes, ["block"], "left")
        .withColumn("other_tile", explode(other_tiles))
        .withColumn("block", F.hash("block", tile_id))
        .withColumn("group", pmod(xxhash64("block"), lit(num_groups)))
        .select("group", "block", "product", "is_listed", "hashes", "used")
    )


def _generate_candidate_pairs(
    entries: pa.RecordBatch, min_similarity: float, crowded: int
) -> Iterator[pa.RecordBatch]:
    """Yield the name pairs in a group that share a block and pass the bit signature filter.

    Each trigram flips one bit of a signature, so the Hamming distance between two signatures is a
    lower bound on the number of trigrams in which the names differ.
    """
    hashes = entries["hashes"].flatten().to_numpy().view(np.uint16).astype(np.int64)
    sizes = entries["hashes"].value_lengths().to_numpy().astype(np.int64)
    signatures = np.zeros((len(sizes), _SIGNATURE_WORDS), np.uint64)
    word_indices = (
        np.repeat(np.arange(len(sizes)), sizes),
        hashes // 64 % _SIGNATURE_WORDS,
    )
    np.bitwise_xor.at(signatures, word_indices, 1 << hashes.astype(np.uint64) % 64)
    folded_signatures = np.bitwise_xor.reduce(signatures, axis=1, keepdims=True)
    tolerance = sizes * ((1 - min_similarity) / (1 + min_similarity)) + _EPSILON

    for query_rows, listed_rows in _generate_block_pairs(
        entries, hashes, sizes, min_similarity, crowded
    ):
        for bits in (folded_signatures, signatures):
            hamming_distance = np.bitwise_count(
                bits[query_rows] ^ bits[listed_rows]
            ).sum(axis=1)
            is_close = (
                hamming_distance <= tolerance[query_rows] + tolerance[listed_rows]
            )
            query_rows = query_rows[is_close]
            listed_rows = listed_rows[is_close]
        if len(query_rows):
            pairs = np.divmod(
                np.unique(query_rows * len(sizes) + listed_rows), len(sizes)
            )
            names = [entries["product"].take(indices) for indices in pairs]
            yield pa.record_batch(names, ["product", "dict_product"])


def _generate_block_pairs(
    entries: pa.RecordBatch,
    hashes: np.ndarray,
    sizes: np.ndarray,
    min_similarity: float,
    crowded: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of query and listed rows that share a block after large blocks are split.

    A block with more than `crowded` entries on both sides is split only if that at least halves the
    cost, since near-identical names would stay together in every sub-block.
    """
    is_listed = entries["is_listed"].to_numpy(zero_copy_only=False)
    max_missing = sizes - np.ceil(sizes * min_similarity - _EPSILON).astype(np.int64)
    offsets = sizes.cumsum() - sizes
    rows = np.arange(len(sizes))
    positions = entries["used"].to_numpy()
    _, blocks, left_counts, right_counts = _count_entries_by_side(
        entries["block"].to_numpy(), is_listed
    )
    for key_length in count(2):
        # The position after the last trigram is a sentinel for 'no more shared trigrams'.
        num_extensions = (
            np.minimum(max_missing[rows] + key_length, sizes[rows] + 1) - positions
        )
        parents, positions = _expand_ranges(
            positions + 1,
            num_extensions * (np.minimum(left_counts, right_counts) > crowded)[blocks],
        )
        child_rows = rows[parents]
        pair_counts = left_counts * right_counts
        next_hashes = np.where(
            positions > sizes[child_rows],
            0,
            hashes.take(offsets[child_rows] + positions - 1, mode="clip"),
        )
        keys, sub_blocks, left_counts, right_counts = _count_entries_by_side(
            blocks[parents] << 16 | next_hashes, is_listed[child_rows]
        )
        split_cost = np.bincount(
            keys >> 16,
            left_counts * right_counts + _ENTRY_COST * (left_counts + right_counts),
            len(pair_counts),
        )
        is_split = ((split_cost > 0) & (2 * split_cost <= pair_counts))[blocks]
        yield from _cross_join_within_blocks(
            rows[~is_split], blocks[~is_split], is_listed
        )

        is_active = is_split[parents] & (left_counts * right_counts > 0)[sub_blocks]
        if not is_active.any():
            return
        rows = child_rows[is_active]
        positions = positions[is_active]
        blocks = sub_blocks[is_active]


def _count_entries_by_side(
    keys: np.ndarray, is_listed: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys, each entry's key index, and the query and listed counts per key."""
    keys, blocks = np.unique(keys, return_inverse=True)
    counts = (
        np.bincount(blocks[mask], minlength=len(keys))
        for mask in (~is_listed, is_listed)
    )
    return keys, blocks, *counts


def _cross_join_within_blocks(
    rows: np.ndarray, blocks: np.ndarray, is_listed: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (query, listed) row pairs per block, in batches of about `_PAIR_BATCH_SIZE`."""
    order = np.argsort(blocks)
    queries = order[~is_listed[rows[order]]]
    listed = order[is_listed[rows[order]]]
    starts, ends = (
        np.searchsorted(blocks[listed], blocks[queries], side)
        for side in ("left", "right")
    )
    batch_boundaries = (
        np.flatnonzero(np.diff((ends - starts).cumsum() // _PAIR_BATCH_SIZE)) + 1
    )
    for batch in np.split(np.arange(len(queries)), batch_boundaries):
        query_indices, listed_indices = _expand_ranges(
            starts[batch], ends[batch] - starts[batch]
        )
        yield rows[queries[batch]][query_indices], rows[listed[listed_indices]]


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + lengths - lengths.cumsum())[range_ids],
    )
