"""Test that n-grams are neither dropped nor duplicated at block boundaries."""

from collections import Counter
from unittest import mock

from hypothesis import given, settings
from hypothesis import strategies as st

from feedtally.llm import ngrams


@settings(deadline=None, database=None)
@given(st.text("ab\x00\U0001f600", max_size=60), st.integers(1, 9))
def test_hash_counts_match_ngram_counts(text, block):
    sizes = range(2, 5)
    expected = Counter(
        text[i : i + size] for size in sizes for i in range(len(text) - size + 1)
    )
    with mock.patch.object(ngrams, "BLOCK", block):
        _, counts = ngrams.ValueCounter(
            ngrams.ngram_hashes(ngrams.code_points(text), sizes)
        ).totals()
    assert sorted(counts) == sorted(expected.values())
