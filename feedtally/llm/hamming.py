"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing.

Two fingerprints within distance d are within d // 2 in one of their two segments (Norouzi, Punjani
and Fleet, CVPR 2012). Each fingerprint is therefore indexed in one bucket per segment, and probes
the non-empty buckets in the Hamming ball around that segment. Full distances are verified per
bucket.

Oversized buckets skip pairwise comparison. Their members are re-indexed in the same way, on the
two halves of the segment that was not used for the bucket key.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    xxhash64,
)

from feedtally.llm.columns import limit_arrow_batch_size
from feedtally.operators.joins import join_skewed_lookup, disable_broadcast
from feedtally.operators.unions import union_all
from feedtally.session import repartition_for_parallelism
from feedtally.storage.scratch import materialize, materialize_measuring

# After the last split only 8 bits remain unconstrained, which bounds the bucket size.
_SEGMENT_BITS = (32, 16, 8)

_COMPARISON_BATCH_SIZE = 1 << 20


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, split_threshold: int = 2048
) -> DataFrame:
    """Return edges (`src`, `dst`) between distinct `fingerprint` values within `max_distance`.

    The edges give the same connected components as all such pairs would, but each bucket emits
    only a spanning forest, so there are fewer edges than entries. Buckets with more than
    `split_threshold` members are split.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "max_distance must be from 0 to 7; wider balls are too large to list"
        )
    limit_arrow_batch_size(fingerprints.sparkSession)
    pending = fingerprints.selectExpr("fingerprint", "0L AS bucket", "0 AS free")
    buckets = []
    for bits in _SEGMENT_BITS:
        needs_split = (col("members") > split_threshold) & lit(
            bits != _SEGMENT_BITS[-1]
        )
        entries, metrics = materialize_measuring(
            _split_buckets(pending, bits, max_distance // 2),
            waiting=count_if(needs_split),
        )
        members = collect_set("fingerprint").alias("members")
        buckets.append(
            entries.filter(~needs_split).groupBy("bucket").agg(members).drop("bucket")
        )
        if not metrics["waiting"]:
            break
        pending = entries.filter(needs_split).drop("members")
    verify = partial(_verify_candidates, max_distance=max_distance)
    return union_all(buckets).mapInArrow(verify, "src bigint, dst bigint")


def build_spanning_forest(
    members: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the edges of a breadth-first spanning forest linking members within `max_distance`."""
    unvisited = np.sort(members).view(np.uint64)
    if len(unvisited) ** 2 <= _COMPARISON_BATCH_SIZE:
        # Prune isolated members: in a large corpus, most share a bucket only by chance.
        is_near = np.bitwise_count(unvisited[:, None] ^ unvisited) <= max_distance
        unvisited = unvisited[is_near.sum(axis=0) > 1]
    frontier = unvisited[:0]
    while len(unvisited):
        if not len(frontier):
            frontier, unvisited = unvisited[:1], unvisited[1:]
        batch_size = _COMPARISON_BATCH_SIZE // (len(unvisited) + 1) + 1
        sources = frontier[:batch_size]
        frontier = frontier[batch_size:]
        is_near = np.bitwise_count(sources[:, None] ^ unvisited) <= max_distance
        if (is_reached := is_near.any(axis=0)).any():
            reached = unvisited[is_reached]
            parents = sources[is_near[:, is_reached].argmax(axis=0)]
            yield np.stack([parents, reached]).view(np.int64)
            frontier = np.append(frontier, reached)
            unvisited = unvisited[~is_reached]


def _split_buckets(df: DataFrame, bits: int, radius: int) -> DataFrame:
    """Split each `bucket` on two segments of `bits` bits, starting at bit offset `free`.

    Return the entries of the new buckets whose `members` count exceeds one. For each pair of
    nearby segments only the larger probes the smaller, which halves the probes and misses no pair.
    """
    flip_masks = [
        sum(1 << bit for bit in positions)
        for distance in range(1, radius + 1)
        for positions in combinations(range(bits), distance)
    ]
    halves = repartition_for_parallelism(df, "fingerprint").selectExpr(
        "*", f"explode(array(0, {bits})) AS half"
    )
    segments = halves.selectExpr(
        "fingerprint",
        "bucket",
        f"free + {bits} - half AS free",
        f"shiftrightunsigned(fingerprint, free + half) & {(1 << bits) - 1} AS segment",
    )
    flip_mask = explode(lit(flip_masks).cast("array<bigint>"))
    neighbor = col("segment").bitwiseXOR(col("flip"))
    hamming_ball = segments.withColumn("flip", flip_mask).filter(
        neighbor < col("segment")
    )

    entry_cols = (
        "fingerprint",
        xxhash64("bucket", "free", "segment").alias("bucket"),
        "free",
    )
    index = segments.select(*entry_cols)
    occupied_buckets = disable_broadcast(index.select("bucket").distinct())
    probes = hamming_ball.withColumn("segment", neighbor).select(*entry_cols)
    entries = materialize(
        index.union(
            join_skewed_lookup(probes, occupied_buckets, ["bucket"], "left_semi")
        )
    )
    bucket_sizes = (
        entries.groupBy("bucket").agg(count("*").alias("members")).filter("members > 1")
    )
    return join_skewed_lookup(entries, bucket_sizes, ["bucket"])


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            pairs
            for members in batch["members"]
            for pairs in build_spanning_forest(members.values.to_numpy(), max_distance)
        ]
        if edges:
            yield pa.record_batch(list(np.hstack(edges)), ["src", "dst"])
