"""Test cross-entropy differences against leave-one-out reference bigram models."""

import re
from collections import Counter
from itertools import pairwise
from math import log2

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from feedtally.llm import columns, queries
from feedtally.llm.lm_scoring import TOKEN_PATTERN, cross_entropy_difference
from feedtally.llm.statements import TARGET_SIMILARITY_SQL
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORDS,
    create_documents_df,
    create_labels_df,
    prose,
)
from tests.support import assert_same_rows, rows, read_table_rows


def reference_loss(doc_bigrams, training_bigrams, vocab_size):
    """Return a document's mean leave-one-out loss under a model fit on `training_bigrams`."""
    loss = 0
    in_training = any(doc_bigrams is other for other in training_bigrams)
    for (prev_word, word), count in doc_bigrams.items():
        bigram_counts = sum(training_bigrams, Counter())
        context_counts = Counter()
        unigram_counts = Counter()
        bigram_counts[prev_word, word] -= in_training
        for (first, second), frequency in bigram_counts.items():
            context_counts[first] += frequency
            unigram_counts[second] += frequency
        unigram_prob = (unigram_counts[word] + 1) / (
            unigram_counts.total() + vocab_size
        )
        loss -= count * log2(
            (bigram_counts[prev_word, word] + 2000 * unigram_prob)
            / (context_counts[prev_word] + 2000)
        )
    return loss / doc_bigrams.total()


def reference_scores(docs, max_vocab_size):
    """Yield the expected score row for each (doc_id, text, in_target) row in `docs`."""
    tokenized = [re.findall(TOKEN_PATTERN, text or "") for _, text, _ in docs]
    counts = Counter(
        word for tokens, doc in zip(tokenized, docs) if doc[2] for word in tokens
    )
    vocab = sorted(
        (w for w in counts if counts[w] >= 2), key=lambda w: (-counts[w], w)
    )[:max_vocab_size]
    all_bigrams = [
        Counter(pairwise([0, *(w if w in vocab else 1 for w in tokens), 0]))
        for tokens in tokenized
    ]
    target_bigrams = [
        doc_bigrams for doc_bigrams, doc in zip(all_bigrams, docs) if doc[2]
    ]
    for doc_bigrams, (doc_id, _, in_target) in zip(all_bigrams, docs):
        losses = [
            reference_loss(doc_bigrams, corpus, len(vocab) + 2)
            for corpus in (target_bigrams, all_bigrams)
        ]
        yield doc_id, in_target, doc_bigrams.total(), *losses, losses[0] - losses[1]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"group_tokens": 50_000}, {"group_tokens": 30_000, "max_shards": 3}],
    ids=["one shard", "several shards", "several lanes"],
)
def test_edge_cases_match_reference_scores(odd_docs, monkeypatch, sizes):
    monkeypatch.setattr(columns, "BATCH_BYTES", 400)
    result_df = cross_entropy_difference(
        odd_docs, col("source") == "web", words=9, **sizes
    )
    flagged_docs = [
        (doc_id, text, source == "web") for doc_id, text, _, source in EDGE_CASE_ROWS
    ]
    assert_same_rows(result_df, reference_scores(flagged_docs, 9))


def test_edge_cases_match_reference_scores_with_full_vocabulary(odd_docs, monkeypatch):
    monkeypatch.setattr(columns, "BATCH_BYTES", 400)
    result_df = cross_entropy_difference(odd_docs, col("source") == "web")
    flagged_docs = [
        (doc_id, text, source == "web") for doc_id, text, _, source in EDGE_CASE_ROWS
    ]
    assert_same_rows(result_df, reference_scores(flagged_docs, None))


def test_large_vocabulary_includes_every_repeated_target_word(spark, tmp_path):
    vocab_size = 70_000
    text = " ".join(f"w{n:05}" for n in range(vocab_size))
    tables = {
        "documents": create_documents_df(
            spark, [(1, text), (2, text), (3, "w69998 w69999"), (4, "new")]
        ),
        "labels": create_labels_df(spark, "quality", [(1, 1), (2, 1)]),
    }
    with duckdb.connect() as connection:
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
            connection.read_parquet(f"{tmp_path}/{name}.parquet/*.parquet").create_view(
                name
            )
        expected = connection.sql(TARGET_SIMILARITY_SQL).to_arrow_table()
    result_df = queries.target_similarity(spark, str(tmp_path))

    # Each word and the boundary token occur twice in the target, as do two of doc 3's three bigrams.
    unigram_prob = 3 / (2 * (vocab_size + 1) + vocab_size + 2)
    loss = (
        -sum(
            log2((bigram_count + 2000 * unigram_prob) / 2002)
            for bigram_count in (0, 2, 2)
        )
        / 3
    )
    assert result_df.filter("doc_id = 3").first()["target_loss"] == pytest.approx(loss)
    assert_same_rows(result_df, expected)


def test_unseen_documents_similar_to_target_score_lower(spark):
    texts = [(n, prose(n, 80, WORDS[:8] if n < 40 else WORDS[4:])) for n in range(80)]
    scores = dict(
        rows(
            cross_entropy_difference(
                create_documents_df(spark, texts), col("doc_id") < 20
            ).select("doc_id", "score")
        )
    )
    assert (
        max(scores[n] for n in range(20, 40))
        < 0
        < min(scores[n] for n in range(40, 80))
    )


def test_empty_target_yields_uniform_model(spark, no_docs):
    assert cross_entropy_difference(no_docs, lit(True)).collect() == []
    result_df = cross_entropy_difference(
        create_documents_df(spark, [(1, "a b"), (2, None)]), lit(False)
    )
    assert rows(result_df.select("tokens", "target_loss")) == [(1, 1.0), (3, 1.0)]


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(TARGET_SIMILARITY_SQL).to_arrow_table()
    assert_same_rows(queries.target_similarity(spark, sample_dir), expected)


def test_ranks_low_quality_documents_below_high_quality(spark, large_dir):
    quality = {
        row["doc_id"]: row["quality"] for row in read_table_rows(large_dir, "labels")
    }
    actual = rows(queries.target_similarity(spark, large_dir))
    low_quality, high_quality = (
        [row[-1] for row in actual if quality.get(row[0]) == label] for label in (0, 1)
    )
    assert np.greater.outer(low_quality, high_quality).mean() > 0.9
