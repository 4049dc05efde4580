"""Near-duplicate detection with SimHash (Manku, Jain and Das Sarma, WWW 2007)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, xxhash64
from xxhash import xxh64_intdigest

from feedtally.llm.columns import apply_text_udf
from feedtally.llm.hamming import find_spanning_edges
from feedtally.llm.lookups import join_by_size
from feedtally.llm.ngrams import BLOCK
from feedtally.operators.graphs import connected_components
from feedtally.operators.joins import join_skewed_lookup
from feedtally.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute each text's 64-bit fingerprint from the bits set in over half of its shingle hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A shingle is `shingle_words`
    words joined by spaces (or all words, for shorter texts), hashed with XXH64 using seed 42.
    Every occurrence of a shingle is counted. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return apply_text_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), text, "bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    `max_distance`. Fingerprints are deduplicated first, so exact duplicates add no search cost.
    Null and blank texts are matched like any other. Null ids are excluded from the minimum, so
    `component_id` is null only if every id in the group is null. Other columns are ignored.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    groups_df = _group_fingerprints(fingerprints_df, col("doc_id"), max_distance)
    return join_skewed_lookup(
        fingerprints_df,
        groups_df.withColumnRenamed("least", "component_id"),
        ["fingerprint"],
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the minimum `doc_id` in each `find_near_duplicate_groups` group.

    Null ids sort last. Ties are broken by text hash and then by the remaining columns, and an exact
    duplicate row is kept only once. Rows are selected using fingerprints alone; only the keys of
    dropped or duplicated rows are joined back to the documents.
    """
    key = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("digest"),
    ).alias("key")
    fingerprints_df = materialize(
        docs.select(key, simhash("text", shingle_words).alias("fingerprint"))
    )
    groups_df = _group_fingerprints(fingerprints_df, col("key"), max_distance)
    key_counts_df = join_skewed_lookup(
        fingerprints_df.groupBy("key", "fingerprint").count(),
        groups_df,
        ["fingerprint"],
    )
    duplicate_keys_df = materialize(key_counts_df.filter("key != least OR count > 1"))

    aliases = [f"column_{index}" for index in range(len(docs.columns))]
    keyed_df = docs.select(key, "*").toDF("key", *aliases)
    unique_df = join_by_size(
        keyed_df, duplicate_keys_df.select("key"), ["key"], "left_anti"
    )
    tied_df = join_by_size(
        keyed_df,
        duplicate_keys_df.filter("key = least").select("key"),
        ["key"],
        "left_semi",
    )
    window = Window.partitionBy("key").orderBy(
        *(col(alias).cast("string") for alias in aliases)
    )
    deduplicated_df = tied_df.withColumn("copy", row_number().over(window)).filter(
        "copy = 1"
    )
    return (
        unique_df.select(*aliases)
        .union(deduplicated_df.select(*aliases))
        .toDF(*docs.columns)
    )


def _group_fingerprints(
    fingerprints_df: DataFrame, key: Column, max_distance: int
) -> DataFrame:
    """Map each distinct `fingerprint` to the minimum key (`least`) in its connected component."""
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(key).alias("least"))
    )
    edges_df = materialize(
        find_spanning_edges(nodes_df.select("fingerprint"), max_distance)
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    joined_df = materialize(nodes_df.join(components_df, "fingerprint", "left"))
    connected_df = joined_df.filter("component IS NOT NULL")
    min_keys_df = connected_df.groupBy("component").agg(F.min("least").alias("least"))
    merged_df = join_skewed_lookup(
        connected_df.drop("least"), min_keys_df, ["component"]
    )
    return (
        joined_df.filter("component IS NULL").unionByName(merged_df).drop("component")
    )


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, num_shingles, BLOCK):
        block = np.fromiter(islice(hashes, BLOCK), "<u8")
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])
