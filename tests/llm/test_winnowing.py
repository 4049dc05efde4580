"""Winnowing matches a naive sliding-window implementation and meets its detection guarantee."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedtally.llm.ngrams import HASH_MULTIPLIER
from feedtally.llm.winnowing import (
    fingerprint_documents,
    find_matching_positions,
    fingerprint_similarity,
    rightmost_minima,
    winnow,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, prose


def gram_hash(gram):
    value = 0
    for character in gram:
        value = (value * int(HASH_MULTIPLIER) + ord(character) + 1) % 2**64
    return ((value ^ value >> 32) * int(HASH_MULTIPLIER) + 2**63) % 2**64 - 2**63


def window_minima(values, window):
    starts = range(len(values) - window + 1)
    return [min(reversed(range(i, i + window)), key=values.__getitem__) for i in starts]


def reference_fingerprint(text, k, window):
    if not text:
        return [], []
    hashes = [gram_hash(text[i : i + k]) for i in range(max(len(text) - k + 1, 1))]
    positions = sorted(set(window_minima(hashes, min(window, len(hashes)))))
    return [hashes[i] for i in positions], positions


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), min_size=13, max_size=40), st.integers(1, 13))
def test_ties_resolve_to_rightmost_minimum(values, window):
    assert list(rightmost_minima(np.array(values), window)) == window_minima(
        values, window
    )


@pytest.mark.parametrize(("k", "window"), [(1, 1), (5, 7)])
def test_edge_case_fingerprints_match_reference(odd_docs, k, window):
    result_df = fingerprint_documents(odd_docs, k, window)
    assert result_df.columns == odd_docs.columns
    results = result_df.select("text", "fingerprint").collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    for text, fingerprint in results:
        assert tuple(fingerprint) == reference_fingerprint(text, k, window)


def test_detects_shared_passage_at_guarantee_threshold(spark):
    passage = "0123456789ABCDEFGHIJKLMNOPQRSTU"
    texts = [
        (seed, prose(seed, seed) + passage + prose(-seed, 9)) for seed in range(60)
    ]
    passage_fingerprints = [
        {
            (value, pos - row.text.index(passage))
            for value, pos in zip(*row.fingerprint)
            if row.text[pos : pos + 16] in passage
        }
        for row in fingerprint_documents(create_documents_df(spark, texts)).collect()
    ]
    assert set.intersection(*passage_fingerprints)


def test_similarity_reflects_text_overlap(spark):
    a, b, c = (prose(seed, 3000, "abcdefghijklmnop") for seed in range(3))
    pairs = [(a, a), (a + b, a + c), (a, b), (None, ""), ("a", None), ("a", "b")]
    df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    scores = [
        row[0]
        for row in df.select(fingerprint_similarity(winnow("a"), winnow("b"))).collect()
    ]
    assert scores == [1, pytest.approx(1 / 3, abs=0.03), 0, 1, 0, 0]


def test_empty_input_returns_no_fingerprints(no_docs):
    assert fingerprint_documents(no_docs).collect() == []


def test_matching_positions_locate_shared_passage_at_guarantee_threshold(spark):
    passage = "thirty-one é\U0001f600 characters, shared"[:31]
    pairs = [
        ("x" * n + passage + "y" * 40, "z" * (50 - n) + passage + "w" * n)
        for n in range(40)
    ]
    df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    for left, right, matches in df.select(
        "*", find_matching_positions(winnow("one"), winnow("other"))
    ).collect():
        assert matches
        for left_pos, right_pos in matches:
            assert left_pos - left.index(passage) == right_pos - right.index(passage)
            assert left[left_pos : left_pos + 16] in passage


def test_repeated_hashes_match_first_position_and_nulls_match_nothing(spark):
    text_df = spark.range(1).selectExpr("'aaaa' AS text", "'' AS empty").coalesce(1)
    df = text_df.select(
        winnow("text", 2, 1).alias("some"), winnow("empty").alias("none")
    )
    df = df.selectExpr("*", "if(false, some, NULL) AS missing")
    matches_df = df.select(
        *(find_matching_positions(df["some"], df[name]) for name in df.columns)
    )
    assert tuple(matches_df.first()) == ([(0, 0), (1, 0), (2, 0)], [], [])
