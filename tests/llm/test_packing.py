"""Test that packing is lossless and bin assignment matches a naive first-fit decreasing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedtally.llm import queries, recipe
from feedtally.llm.packing import first_fit_decreasing, pack_documents
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, prose
from tests.llm.test_tokenizing import load_reference_tokenizer
from tests.support import rows, read_table_rows


def expected_pieces(docs, capacity):
    """Yield (doc_id, start offset, token ids, document token count) for each document chunk."""
    tokenizer = load_reference_tokenizer()
    for doc_id, text, *_ in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), capacity):
            yield doc_id, start, tuple(token_ids[start : start + capacity]), len(
                token_ids
            )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bins = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        candidate_bins = [
            items for items in bins if sum(sizes[i] for i in items) + sizes[item] <= 12
        ]
        if candidate_bins:
            candidate_bins[0].append(item)
        else:
            bins.append([item])
    assert first_fit_decreasing(sizes, 12) == bins


def test_rejects_item_exceeding_bin_capacity():
    with pytest.raises(ValueError):
        first_fit_decreasing([13], 12)


def test_edge_cases_round_trip_through_packed_sequences(odd_docs):
    sequences = pack_documents(
        odd_docs, recipe.load_default_tokenizer(), 100, pad_id=7, group_size=4
    ).collect()
    actual = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        position = 0
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert offset == position
            position += length
            actual[doc_id, start, tuple(token_ids[offset:position]), doc_tokens] += 1
        assert position == sequence.tokens <= 100
        assert token_ids[position:] == (
            [] if position in (1, 2, 4, 8, 16, 32, 64) else [7] * (100 - position)
        )
    assert actual == Counter(expected_pieces(EDGE_CASE_ROWS, 100))
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_power_of_two_length_is_not_padded(spark):
    packed_df = pack_documents(
        create_documents_df(spark, [(1, "a b c")]),
        recipe.load_default_tokenizer(),
        pad_id=7,
    )
    assert len(packed_df.first().ids) == 4 * 4


def test_grouping_depends_on_seed_not_partitioning(spark):
    docs_df = create_documents_df(spark, [(n, prose(n, n % 50)) for n in range(300)])

    def collect_sequences(df, seed):
        sequences_df = pack_documents(
            df, recipe.load_default_tokenizer(), 64, group_size=40, seed=seed
        )
        return rows(sequences_df.select("sequence_id", "ids"))

    assert (
        collect_sequences(docs_df, 1)
        == collect_sequences(docs_df.repartition(7), 1)
        != collect_sequences(docs_df, 2)
    )


def test_packs_all_duplicate_rows(spark):
    packed_df = pack_documents(
        create_documents_df(spark, [(1, "a")] * 100),
        recipe.load_default_tokenizer(),
        8,
        group_size=6,
    )
    assert rows(packed_df.select("tokens")) == [(8,)] * 25


def test_empty_input_returns_no_sequences(no_docs):
    assert pack_documents(no_docs, recipe.load_default_tokenizer()).collect() == []


def test_query_packs_every_token_with_under_one_percent_padding(spark, sample_dir):
    chunks = rows(queries.packed_chunks(spark, sample_dir))
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert [chunk[:5] for chunk in chunks] == rows(
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
            doc_tokens,
        )
        for doc_id, start, token_ids, doc_tokens in expected_pieces(docs, 1024)
    )
    sequence_lengths = defaultdict(int)
    for _, _, length, _, _, sequence_id, offset in sorted(
        chunks, key=lambda chunk: chunk[5:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 1024
    assert sum(sequence_lengths.values()) > 0.99 * 1024 * len(sequence_lengths)
