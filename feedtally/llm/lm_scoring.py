"""Document scoring by cross-entropy difference (Moore and Lewis, ACL 2010).

Two bigram models with the same vocabulary and smoothing are trained, one on the target documents
and one on all documents. The lower a document's cross-entropy under the target model relative to
the background model, the more it resembles the target.

Texts are read once and dictionary-encoded into blocks. The vocabulary and all counts stay
distributed: each block receives only the counts for the words and bigrams it contains.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from feedtally.llm import bigram_counts
from feedtally.llm.bigram_counts import ID_BITS, SIDES, Layout, bigram_keys
from feedtally.llm.columns import limit_arrow_batch_size, sanitize_utf8, iter_texts
from feedtally.llm.packed import pack, unpack
from feedtally.operators.joins import join_skewed_lookup, disable_broadcast
from feedtally.storage.scratch import materialize, materialize_measuring

# A token is a run of ASCII punctuation, or a run of any other characters except ASCII whitespace.
TOKEN_PATTERN = r"[!-/:-@\[-`{-~]+|[^\t-\r !-/:-@\[-`{-~]+"

_BOUNDARY, _UNKNOWN, _FIRST_WORD = range(3)

# Number of independent window partitions used to assign vocabulary IDs.
_ID_PARTITIONS = 4096

# Tokens are stored as local IDs: the word's index in the block's `words`, offset by `_FIRST_WORD`.
_SIZE_COLUMNS = [f"{side}_{unit}" for side in SIDES for unit in ("texts", "tokens")]
_BLOCK_SCHEMA = (
    "block bigint, doc_ids array<bigint>, in_target array<boolean>, places binary, "
    "words array<struct<word: string, place: int, target: bigint, background: bigint>>, "
) + ", ".join(f"{name} bigint" for name in _SIZE_COLUMNS)
_SCORE_SCHEMA = "doc_id bigint, in_target boolean, tokens bigint, target_loss double, background_loss double"


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    words: int | None = None,
    min_count: int = 2,
    prior: float = 2000.0,
    group_tokens: int = 2_000_000,
    max_shards: int = 4096,
) -> DataFrame:
    """Return each row's `doc_id`, `in_target`, `tokens`, losses in bits per token, and `score`.

    `score` is `target_loss` minus `background_loss`. Lower scores mean greater similarity to the
    documents matching `is_target` (null is treated as false). The vocabulary contains tokens that
    occur at least `min_count` times in the target, limited to the `words` most frequent if set,
    with ties broken in byte order. Other tokens map to the unknown token. Each text ends with a
    boundary token, so a null or empty text has one token.

    Each model smooths a word's successor counts with `prior` pseudo-counts that follow the add-one
    unigram distribution. This limits the influence of rare words and keeps a few duplicates from
    driving a text's score. Tokens are scored leave-one-out to avoid favouring texts seen in
    training. Without target documents the target model is uniform. Other columns are ignored.

    `group_tokens` and `max_shards` control task size and do not affect the result.
    """
    if not ((words is None or words >= 0) and prior > 0):
        raise ValueError("words must not be negative, and prior must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    input_df = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(is_target, lit(False)).alias("in_target"),
        sanitize_utf8(),
    )
    indexed_df = input_df.withColumn("row", monotonically_increasing_id())
    encoded_df, sizes = materialize_measuring(
        indexed_df.mapInArrow(_encode_blocks, _BLOCK_SCHEMA),
        **{name: _sum_or_zero(name) for name in _SIZE_COLUMNS},
    )
    block_words = encoded_df.select("block", inline("words"))
    vocabulary, vocab_metrics = _build_vocabulary(block_words, words, min_count)
    blocks = encoded_df.drop("words", *_SIZE_COLUMNS).join(
        _build_block_lexicons(block_words, vocabulary), "block", "left"
    )

    text_counts, token_counts = (
        [sizes[f"{side}_{unit}"] for side in SIDES] for unit in ("texts", "tokens")
    )
    unknown_counts = np.subtract(token_counts, text_counts) - [
        vocab_metrics[side] for side in SIDES
    ]
    special_tokens = np.array([[_BOUNDARY, *text_counts], [_UNKNOWN, *unknown_counts]])
    models = [
        _BigramModel(total, _FIRST_WORD + vocab_metrics["words"], prior)
        for total in token_counts
    ]
    layout = Layout.for_tokens(sizes["background_tokens"], group_tokens, max_shards)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            local_ids, lengths, lexicon = _decode_block(block, special_tokens)
            in_target = np.repeat(block["in_target"][0].as_py(), lengths)
            keys = bigram_keys(lexicon[local_ids, 0])
            yield bigram_counts.build_count_requests(
                block["block"][0].as_py(), keys, in_target, layout.shards
            )

    def compute_losses(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(block, responses, special_tokens, layout.shards, *models)

    responses = bigram_counts.resolve_count_requests(
        blocks.mapInArrow(build_requests, bigram_counts.REQUEST_SCHEMA), layout
    )
    losses = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(compute_losses, _SCORE_SCHEMA)
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


class _BigramModel(NamedTuple):
    tokens: int
    words: int
    prior: float

    def losses(self, counts: list[np.ndarray], held_out: int) -> np.ndarray:
        """Return -log2 P(second word | first word) per bigram, excluding `held_out` occurrences.

        `counts` holds the bigram, first-word and second-word counts, in that order.
        """
        pair_counts, first_counts, second_counts = (
            np.maximum(raw - held_out, 0) for raw in counts
        )
        unigram_probs = (second_counts + 1) / (self.tokens - held_out + self.words)
        return -np.log2(
            (pair_counts + self.prior * unigram_probs) / (first_counts + self.prior)
        )


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    special_tokens: np.ndarray,
    num_shards: int,
    target_model: _BigramModel,
    background_model: _BigramModel,
) -> pa.Table:
    doc_ids = block["doc_ids"][0].values
    in_target = block["in_target"][0].values
    local_ids, lengths, lexicon = _decode_block(block, special_tokens)
    keys, bigram_indices = np.unique(
        bigram_keys(lexicon[local_ids, 0]), return_inverse=True
    )
    first_ids, second_ids = np.empty((2, len(keys)), np.int32)
    first_ids[bigram_indices], second_ids[bigram_indices] = (
        np.roll(local_ids, 1),
        local_ids,
    )
    totals = bigram_counts.decode_count_responses(responses, keys, num_shards)
    target_counts, background_counts = (
        [pair_counts, word_counts[first_ids], word_counts[second_ids]]
        for pair_counts, word_counts in zip(totals.T, lexicon.T[1:])
    )

    def average_per_doc(losses: np.ndarray) -> np.ndarray:
        return (
            np.add.reduceat(losses[bigram_indices], lengths.cumsum() - lengths)
            / lengths
        )

    full_loss, leave_one_out_loss = (
        average_per_doc(target_model.losses(target_counts, held_out))
        for held_out in (0, 1)
    )
    losses = {
        "target_loss": np.where(in_target, leave_one_out_loss, full_loss),
        "background_loss": average_per_doc(
            background_model.losses(background_counts, 1)
        ),
    }
    return pa.table(
        {"doc_id": doc_ids, "in_target": in_target, "tokens": lengths} | losses
    )


def _build_vocabulary(
    block_words: DataFrame, words: int | None, min_count: int
) -> tuple[DataFrame, dict]:
    """Return the vocabulary (`word`, `id` and counts) and metrics with its size and totals."""
    sums = {side: _sum_or_zero(side) for side in SIDES}
    counts = block_words.groupBy("word").agg(
        *(total.alias(side) for side, total in sums.items())
    )
    frequent_words = counts.filter(col("target") >= max(min_count, 1))
    if words is not None:
        frequent_words = frequent_words.orderBy(desc("target"), "word").limit(words)
    partition_id = pmod(xxhash64("word"), _ID_PARTITIONS)
    row_index = (
        row_number()
        .over(Window.partitionBy(partition_id).orderBy("word"))
        .cast("bigint")
        - 1
    )
    indexed_df = frequent_words.withColumn(
        "id", _FIRST_WORD + row_index * _ID_PARTITIONS + partition_id
    )
    vocabulary, metrics = materialize_measuring(
        indexed_df, words=F.count("*"), last=F.max("id"), **sums
    )
    if (metrics["last"] or 0) >> ID_BITS:
        raise OverflowError(
            f"the ids of {metrics['words']} words need more than {ID_BITS} bits"
        )
    return vocabulary, metrics


def _build_block_lexicons(block_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build a packed `lexicon` of local IDs, global IDs and counts per `block` with known words."""
    columns = "place", "id", *SIDES

    def pack_lexicon(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("place")
        matrix = np.column_stack([entries[name].to_numpy() for name in columns])
        return pa.table({"block": entries["block"][:1], "lexicon": [pack(matrix)]})

    known_words = join_skewed_lookup(
        disable_broadcast(block_words.drop(*SIDES)), vocabulary, ["word"]
    )
    by_block = known_words.select("block", *columns).groupBy("block")
    return materialize(
        by_block.applyInArrow(pack_lexicon, "block bigint, lexicon binary")
    )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each non-empty batch as one block, keyed by its first row ID."""
    tokenize = re.compile(TOKEN_PATTERN).findall
    for batch in filter(len, batches):
        word_to_local_id = defaultdict(count(_FIRST_WORD).__next__)
        encoded_docs = [
            np.array(
                [*map(word_to_local_id.__getitem__, tokenize(text)), _BOUNDARY],
                np.int32,
            )
            for text in iter_texts(batch["text"])
        ]
        local_ids = np.concatenate(encoded_docs)
        num_ids = _FIRST_WORD + len(word_to_local_id)
        in_target = np.repeat(
            batch["in_target"].to_pylist(), list(map(len, encoded_docs))
        )
        words = {
            "word": pa.array(list(word_to_local_id), pa.string()),
            "place": np.arange(_FIRST_WORD, num_ids, dtype=np.int32),
        }
        sizes = {}
        for side, side_ids in zip(SIDES, (local_ids[in_target], local_ids)):
            counts = np.bincount(side_ids, minlength=num_ids)
            words[side] = counts[_FIRST_WORD:]
            sizes |= {
                f"{side}_texts": [counts[_BOUNDARY]],
                f"{side}_tokens": [len(side_ids)],
            }
        block = {
            "block": batch["row"][:1],
            "doc_ids": _to_singleton_list_array(batch["doc_id"]),
            "in_target": _to_singleton_list_array(batch["in_target"]),
            "places": [pack(local_ids[:, None])],
            "words": _to_singleton_list_array(pa.record_batch(words).to_struct_array()),
        }
        yield pa.record_batch(block | sizes)


def _decode_block(
    block: pa.Table | pa.RecordBatch, special_tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return local token IDs, text lengths, and a lexicon of global ID and counts by local ID.

    `special_tokens` holds the IDs and counts of the boundary and unknown tokens.
    """
    local_ids = unpack(block["places"][0].as_py())[:, 0]
    lexicon = np.tile(special_tokens[_UNKNOWN], (local_ids.max() + 1, 1))
    lexicon[_BOUNDARY] = special_tokens[_BOUNDARY]
    if packed := block["lexicon"][0].as_py():
        entries = unpack(packed)
        lexicon[entries[:, 0]] = entries[:, 1:]
    return (
        local_ids,
        np.diff(np.flatnonzero(local_ids == _BOUNDARY), prepend=-1),
        lexicon,
    )


def _to_singleton_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))
