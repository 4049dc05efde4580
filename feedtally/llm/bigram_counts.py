"""Compute exact corpus-wide bigram counts for each block of documents, without a row per token.

Each block sends its distinct bigrams and their local counts to the shards that own them, and
receives the totals across all blocks. A bigram costs one entry per block regardless of its
frequency. Entries are shuffled as one packed matrix per block and shard.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from feedtally.llm.ngrams import HASH_MULTIPLIER, sum_by_key
from feedtally.llm.packed import pack, unpack

SIDES = ("target", "background")

# A key packs two word ids into separate bit ranges, so distinct bigrams never collide.
ID_BITS = 32

# An entry is a key with its target and background counts. Responses omit the key.
REQUEST_SCHEMA = "block bigint, shard int, entries binary"
_TOTALS_SCHEMA = "shard int, entries binary"
_RESPONSE_SCHEMA = REQUEST_SCHEMA


class Layout(NamedTuple):
    """Partitioning of bigrams into `shards`, and of each shard's requests by block into `lanes`."""

    shards: int
    lanes: int

    @classmethod
    def for_tokens(
        cls, num_tokens: int, tokens_per_group: int, max_shards: int
    ) -> "Layout":
        """Size the layout so each (shard, lane) group covers about `tokens_per_group` tokens."""
        num_groups = max(ceil(num_tokens / tokens_per_group), 1)
        return cls(min(num_groups, max_shards), ceil(num_groups / max_shards))


def bigram_keys(ids: np.ndarray) -> np.ndarray:
    """Pack each id and its predecessor into a 64-bit key, wrapping around for the first id."""
    return np.roll(ids, 1) << ID_BITS | ids


def build_count_requests(
    block_id: int, keys: np.ndarray, target_mask: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Build a block's `REQUEST_SCHEMA` rows from per-token keys and a mask of target tokens."""
    unique_keys, background = np.unique(keys, return_counts=True)
    target_keys, target_counts = np.unique(keys[target_mask], return_counts=True)
    target = np.zeros_like(background)
    target[np.searchsorted(unique_keys, target_keys)] = target_counts
    shard_ids = _owners(unique_keys, num_shards)
    entries = np.column_stack([unique_keys, target, background])[
        np.argsort(shard_ids, kind="stable")
    ]
    sizes = np.bincount(shard_ids)
    nonempty_shards = np.flatnonzero(sizes).astype(np.int32)
    payloads = pa.array(
        map(pack, np.split(entries, sizes[nonempty_shards].cumsum()[:-1])), pa.binary()
    )
    columns = [np.full(len(nonempty_shards), block_id), nonempty_shards, payloads]
    return pa.record_batch(columns, ["block", "shard", "entries"])


def resolve_count_requests(requests: DataFrame, layout: Layout) -> DataFrame:
    """Return the `target` and `background` totals of each request's keys across all requests."""
    if layout.lanes == 1:
        return requests.groupBy("shard").applyInArrow(
            lambda table: _lookup_counts(table, table), _RESPONSE_SCHEMA
        )
    lane = pmod(F.hash("block"), layout.lanes)
    by_lane = requests.withColumn("lane", lane).groupBy("shard", "lane")
    totals = (
        by_lane.applyInArrow(_aggregate_shard_counts, _TOTALS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_aggregate_shard_counts, _TOTALS_SCHEMA)
    )
    replicated = totals.withColumn(
        "lane", explode(sequence(lit(0), lit(layout.lanes - 1)))
    )
    return by_lane.cogroup(replicated.groupBy("shard", "lane")).applyInArrow(
        _lookup_counts, _RESPONSE_SCHEMA
    )


def decode_count_responses(
    responses: pa.Table, keys: np.ndarray, num_shards: int
) -> np.ndarray:
    """Return the target and background totals for a block's distinct, ascending `keys`."""
    counts = np.empty((len(keys), len(SIDES)), np.int64)
    counts[np.argsort(_owners(keys, num_shards), kind="stable")] = _unpack_entries(
        responses.sort_by("shard")
    )
    return counts


def _owners(keys: np.ndarray, num_shards: int) -> np.ndarray:
    hashes = keys.view(np.uint64) * HASH_MULTIPLIER >> 32
    return (hashes * num_shards >> 32).astype(np.min_scalar_type(num_shards))


def _aggregate_shard_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    keys = np.empty(0, np.int64)
    counts = np.empty((0, len(SIDES)), np.int64)
    for batch in batches:
        entries = _unpack_entries(batch)
        shard = batch["shard"][:1]
        keys, counts = sum_by_key([keys, entries[:, 0]], [counts, entries[:, 1:]])
    totals = pa.array([pack(np.column_stack([keys, counts]))])
    yield pa.record_batch([shard, totals], ["shard", "entries"])


def _lookup_counts(requests: pa.Table, shard_counts: pa.Table) -> pa.Table:
    entries = _unpack_entries(shard_counts)
    keys, counts = sum_by_key([entries[:, 0]], [entries[:, 1:]])
    keys_per_request = (
        unpack(packed)[:, 0] for packed in requests["entries"].to_pylist()
    )
    totals = pa.array(
        (
            pack(counts[np.searchsorted(keys, request_keys)])
            for request_keys in keys_per_request
        ),
        pa.binary(),
    )
    return pa.table(
        [requests["block"], requests["shard"], totals], ["block", "shard", "entries"]
    )


def _unpack_entries(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.concatenate([unpack(packed) for packed in table["entries"].to_pylist()])
