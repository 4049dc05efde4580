"""Pack documents into training sequences using first-fit decreasing bin packing.

Documents are assigned to groups by a seeded hash, and each group is tokenized and packed
independently. Only raw text is shuffled, once, and grouping is independent of source, length and
input order.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtally.llm.columns import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    sanitize_utf8,
    iter_texts,
)
from feedtally.llm.tokenizing import Tokenizer

ID_BYTES = 4

_SEQUENCE_SCHEMA = (
    "sequence_id bigint, tokens bigint, ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


class _DocumentChunk(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class CapacityTree:
    """Tournament tree over bins; each node stores the maximum free capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> int:
        """Assign an item to the first bin with enough free capacity and return the bin index."""
        remaining, node = self._room, 1
        if remaining[node] < size:
            raise ValueError(f"no bin has room for {size}")
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        bin_index = node - self._first_leaf
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_index


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each bin. Items of equal size are placed in input order."""
    tree = CapacityTree(len(sizes), capacity)
    bins = {}
    for index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bins.setdefault(tree.place(sizes[index]), []).append(index)
    return list(bins.values())


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 1024,
    eos_id: int = 0,
    pad_id: int = 0,
    group_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence of at most `capacity` tokens.

    `eos_id` is appended to every document, so null or empty text yields just that token. Documents
    longer than `capacity` are split into full sequences, and each remainder is bin-packed with
    those of about `group_size` other documents.

    `tokens` is the unpadded sequence length. `ids` holds the token ids as little-endian uint32,
    padded to `capacity` with `pad_id` unless the token count is a power of two. Each entry in
    `pieces` describes a chunk: its `doc_id`, `start` in the document, `length`, the document's
    token count (`doc_tokens`) and `offset` in the sequence. `sequence_id` is unique but not
    consecutive.

    All rows are packed, including duplicates and rows with a null id; other columns are ignored.
    The output is deterministic for a given set of rows and seed, so task retries are safe.
    """
    if min(capacity, group_size) < 1:
        raise ValueError("capacity and group_size must be positive")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))
    eos = np.array([eos_id], np.uint32)

    def iter_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for group_id, group_docs in groupby(_iter_documents(batches), itemgetter(0)):
            encoded = (
                (doc_id, np.append(tokenizer.encode(text), eos))
                for _, doc_id, text in group_docs
            )
            for index, chunks in enumerate(
                _pack_group(encoded, capacity, 2 * group_size)
            ):
                yield _build_sequence_row(
                    group_id << 32 | index, chunks, capacity, pad_id
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            iter_sequences(batches), ceil(BATCH_BYTES / ID_BYTES / capacity)
        ):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    texts_df = docs.select(col("doc_id").cast("bigint"), sanitize_utf8())
    num_groups = max(ceil(texts_df.count() / group_size), 1)
    num_partitions = min(
        num_groups, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        texts_df.withColumn(
            "group", pmod(xxhash64(lit(seed), "doc_id", "text"), num_groups)
        )
        .repartitionById(num_partitions, col("group").cast("int"))
        .sortWithinPartitions("group", "doc_id", "text")
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    )


def _iter_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int | None, str]]:
    for batch in batches:
        group_ids = batch["group"].to_pylist()
        doc_ids = batch["doc_id"].to_pylist()
        yield from zip(group_ids, doc_ids, iter_texts(batch["text"]))


def _pack_group(
    documents: Iterable[tuple[int | None, np.ndarray]], capacity: int, max_buffered: int
) -> Iterator[list[_DocumentChunk]]:
    """Yield the chunks of each sequence. Groups skewed by duplicate rows are packed in batches."""
    remainders = []
    for doc_id, ids in documents:
        for start in range(0, len(ids), capacity):
            chunk = _DocumentChunk(
                doc_id, start, len(ids), ids[start : start + capacity].copy()
            )
            if len(chunk.ids) == capacity:
                yield [chunk]
            else:
                remainders.append(chunk)
        if len(remainders) == max_buffered:
            yield from _bin_pack_chunks(remainders, capacity)
            remainders = []
    yield from _bin_pack_chunks(remainders, capacity)


def _bin_pack_chunks(
    chunks: list[_DocumentChunk], capacity: int
) -> Iterator[list[_DocumentChunk]]:
    for indices in first_fit_decreasing([len(chunk.ids) for chunk in chunks], capacity):
        yield [chunks[index] for index in indices]


def _build_sequence_row(
    sequence_id: int, chunks: list[_DocumentChunk], capacity: int, pad_id: int
) -> dict:
    ids = np.full(capacity, pad_id, "<u4")
    num_tokens = 0
    spans = []
    for chunk in chunks:
        length = len(chunk.ids)
        ids[num_tokens : num_tokens + length] = chunk.ids
        spans.append((chunk.doc_id, chunk.start, length, chunk.doc_tokens, num_tokens))
        num_tokens += length
    output_ids = ids[:num_tokens] if num_tokens.bit_count() == 1 else ids
    return {
        "sequence_id": sequence_id,
        "tokens": num_tokens,
        "ids": output_ids.tobytes(),
        "pieces": spans,
    }
