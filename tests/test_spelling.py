"""Tests that fuzzy name searches find every match, even when all blocks are treated as large."""

import random
from itertools import product

import pytest

from feedtally.operators.blocks import LARGE_BLOCK_THRESHOLD
from feedtally.operators.edit_search import find_within_edit_distance
from feedtally.operators.trigram_search import trigram_similarity_join
from tests.brute_force import edit_distance
from tests.support import assert_same_rows, counted_rows


def generate_similar_names(seed):
    rng = random.Random(seed)
    stems = (
        "".join(rng.choices("abB\U0001f600", k=rng.randrange(8))) for _ in range(150)
    )
    return sorted({stem + rng.choice(["", "", "_firmware"]) for stem in stems})


SOUGHT = generate_similar_names(1)
LISTED = generate_similar_names(2)


@pytest.mark.parametrize(
    ("max_edits", "crowded"),
    [
        (1, LARGE_BLOCK_THRESHOLD),
        (2, 10**9),
        (2, 0),
        (2, 16),
        (3, LARGE_BLOCK_THRESHOLD),
    ],
)
def test_edit_distance_search_matches_brute_force(spark, max_edits, crowded):
    query_df = spark.createDataFrame(
        product(["acme"], SOUGHT), "vendor string, product string"
    )
    dictionary_df = spark.createDataFrame(
        product(["acme", "other"], LISTED), query_df.schema
    )
    scored_pairs = (
        ("acme", *pair, edit_distance(*pair)) for pair in product(SOUGHT, LISTED)
    )
    expected = [row for row in scored_pairs if row[3] <= max_edits]
    assert_same_rows(
        find_within_edit_distance(query_df, dictionary_df, max_edits, crowded), expected
    )


@pytest.mark.parametrize(
    ("least", "crowded"), [(0.7, LARGE_BLOCK_THRESHOLD), (0.7, 1), (0.5, 12), (1.0, 2)]
)
def test_trigram_similarity_join_matches_brute_force(spark, least, crowded):
    def jaccard_similarity(*pair):
        left, right = (
            {text.lower()[i : i + 3] for i in range(len(text) - 2)} for text in pair
        )
        return len(left & right) / max(len(left | right), 1)

    query_df, dictionary_df = (
        spark.createDataFrame(zip(names), "product string")
        for names in (SOUGHT, LISTED)
    )
    expected = [
        (*pair, jaccard_similarity(*pair))
        for pair in product(SOUGHT, LISTED)
        if jaccard_similarity(*pair) >= least
    ]
    assert_same_rows(
        trigram_similarity_join(query_df, dictionary_df, least, crowded), expected
    )


def build_near_duplicate_names(spark):
    """Return query and dictionary DataFrames, plus all their name pairs with similarity scores.

    Each name has 24 trigrams, and only the last trigram differs between names.
    """
    stem = "abcdefghijklmnopqrstuvwxy"
    name_lists = [
        [stem + suffix for suffix in suffixes] for suffixes in ("01234", "56789")
    ]
    dfs = (spark.createDataFrame(zip(names), "product string") for names in name_lists)
    return *dfs, [(*pair, 23 / 25) for pair in product(*name_lists)]


def test_large_blocks_do_not_materialize_extra_rows(spark):
    query_df, dictionary_df, expected = build_near_duplicate_names(spark)
    with counted_rows(spark) as counts:
        assert_same_rows(
            trigram_similarity_join(query_df, dictionary_df, 0.9, crowded=2), expected
        )
    assert counts["written"] < 2 * 10 * 24


def test_tiling_large_block_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("feedtally.operators.trigram_search._GROUP_ENTRIES", 2)
    query_df, dictionary_df, expected = build_near_duplicate_names(spark)
    assert_same_rows(trigram_similarity_join(query_df, dictionary_df, 0.9), expected)
