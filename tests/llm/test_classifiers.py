"""Tests for the quality and toxicity classifiers. Toxic and low-quality texts are synthetic."""

import string
import zlib
from collections import Counter
from math import log
from pathlib import Path
from random import Random
from statistics import mean

import numpy as np
import pytest

from feedtally.llm import labels, lookups, queries
from feedtally.llm.naive_bayes import select_features, build_examples
from feedtally.llm.quality import dual_coordinate_descent, fit_quality, score_quality
from feedtally.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_labels_df,
    prose,
)
from tests.support import rows, read_table_rows


def create_training_tables(spark, column, corrupt, corrupted_label):
    """Return documents and labels for the edge cases plus 150 rows, every third one corrupted."""
    doc_ids = range(100, 250)
    texts = [(n, corrupt(prose(n)) if n % 3 == 0 else prose(n)) for n in doc_ids]
    label_rows = [
        (n, corrupted_label if n % 3 == 0 else 1 - corrupted_label) for n in doc_ids
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        *((n, 1 - corrupted_label) for n in (2, 2, 4, 5, 9)),
    ]
    return create_documents_df(spark, EDGE_CASE_ROWS + texts), create_labels_df(
        spark, column, label_rows + edge_case_labels
    )


def predict_labels(spark, score_fn, model, *texts):
    scored_df = score_fn(create_documents_df(spark, enumerate(texts)), model)
    return [predicted for _, predicted in rows(scored_df.select("doc_id", "predicted"))]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return fit_toxicity(
        *create_training_tables(spark, "toxic", lambda text: f"{text} you blorgwit", 1)
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    tables = create_training_tables(
        spark, "quality", lambda text: text.upper().replace(" ", "!! "), 0
    )
    return fit_quality(*tables, sample_rows=100)


def test_detects_insult_in_unseen_forms_and_at_end_of_long_text(spark, toxicity_model):
    texts = "You BLORGWITS!", f"{LONG_TEXT} you blorgwit", LONG_TEXT, prose(1), "", None
    assert predict_labels(spark, score_toxicity, toxicity_model, *texts) == [
        1,
        1,
        0,
        0,
        0,
        0,
    ]


def gibberish(seed):
    """Generate a string of random letters with over 20,000 distinct n-grams."""
    return "".join(Random(seed).choices(string.ascii_lowercase, k=8000))


def fit_toxicity_on_texts(spark, toxic, clean):
    label_rows = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    docs_df = create_documents_df(spark, enumerate(toxic + clean))
    return fit_toxicity(docs_df, create_labels_df(spark, "toxic", label_rows))


def test_deduplicates_long_toxic_text_using_majority_label(spark):
    insults = [f"{prose(n)} you blorgwit" for n in range(50)]
    clean = [*map(prose, range(50, 150))]
    duplicate_text = f"{gibberish(0)} you blorgwit"
    baseline_model = fit_toxicity_on_texts(spark, [*insults, duplicate_text], clean)
    duplicates_model = fit_toxicity_on_texts(
        spark, insults + [duplicate_text] * 300, [*clean, duplicate_text]
    )
    texts = f"{prose(200)} you blorgwit", prose(200), gibberish(0)
    assert predict_labels(spark, score_toxicity, duplicates_model, *texts) == [1, 0, 0]
    assert (
        duplicates_model.features.slots.tolist()
        == baseline_model.features.slots.tolist()
    )
    assert duplicates_model.weights == pytest.approx(baseline_model.weights, abs=1e-6)


def test_detects_rare_insult_despite_near_duplicates_of_long_toxic_text(spark):
    toxic = [f"{gibberish(0)} {n}" for n in range(30)]
    toxic += [f"{prose(n)} you blorgwit" for n in range(12)]
    clean = [*map(gibberish, range(1, 61)), *map(prose, range(50, 150))]
    model = fit_toxicity_on_texts(spark, toxic, clean)
    texts = f"{prose(200)} you blorgwit", prose(200)
    assert predict_labels(spark, score_toxicity, model, *texts) == [1, 0]
    assert len(model.features.slots) > 20_000


def test_penalises_caps_and_exclamation_marks_in_unseen_words(spark, quality_model):
    clean_score, noisy_score = (
        quality_model.probability(text)
        for text in (
            "quite new words in this one",
            "QUITE!! NEW!! WORDS!! IN!! THIS!! ONE",
        )
    )
    assert noisy_score < clean_score
    texts = prose(1), prose(1).upper().replace(" ", "!! ")
    assert predict_labels(spark, score_quality, quality_model, *texts) == [1, 0]


@pytest.mark.parametrize(
    ("score", "model"),
    [(score_toxicity, "toxicity_model"), (score_quality, "quality_model")],
)
def test_edge_case_scores_depend_only_on_text(request, odd_docs, no_docs, score, model):
    model = request.getfixturevalue(model)
    scored_df = score(odd_docs, model)
    assert scored_df.columns == odd_docs.columns
    expected = [
        (doc_id, model.probability(text or "")) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert rows(scored_df.select("doc_id", "score")) == rows(expected)
    assert score(no_docs, model).collect() == []


@pytest.mark.parametrize(("marks", "share"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_scores_are_constant_when_a_class_is_missing(spark, marks, share):
    docs_df = create_documents_df(spark, [(1, "one"), (2, "two")])
    quality = fit_quality(docs_df, create_labels_df(spark, "quality", marks))
    assert quality.probability("one") == quality.probability("") == pytest.approx(share)
    toxicity = fit_toxicity(docs_df, create_labels_df(spark, "toxic", marks))
    assert predict_labels(spark, score_toxicity, toxicity, "one", None) == [0, 0]


@pytest.mark.parametrize(
    ("fit", "column"), [(fit_toxicity, "toxic"), (fit_quality, "quality")]
)
def test_fit_cleans_up_temporary_training_data(spark, fit, column):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("feedtally-*"))
    fit(
        create_documents_df(spark, [(1, "one"), (2, "two")]),
        create_labels_df(spark, column, [(1, 0), (2, 1)]),
    )
    assert set(checkpoint_dir.glob("feedtally-*")) == paths_before


@pytest.mark.parametrize("broadcast_labels", [0, 100])
def test_resolves_conflicting_labels_by_majority_vote(
    spark, monkeypatch, odd_docs, broadcast_labels
):
    monkeypatch.setattr(lookups, "BROADCAST_FACTS", broadcast_labels)
    label_rows = [
        (1, 0),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 5),
        (None, 1),
        (77, 1),
    ]
    joined_df = labels.join_labels(
        odd_docs, create_labels_df(spark, "toxic", label_rows), "toxic"
    )
    assert rows(joined_df.select("doc_id", "label")) == [(1, 0), (2, 1), (2, 1)]


def test_log_count_ratios_use_binary_feature_counts(spark):
    texts = ["aab"] * 30 + ["abc"] * 3 + ["bcc"] * 60 + ["bd"]
    label_rows = [(n, int(n < 31)) for n in range(len(texts))]
    examples = build_examples(
        create_documents_df(spark, enumerate(texts)),
        create_labels_df(spark, "y", label_rows),
        "y",
    )
    features = select_features(
        examples, lambda text: [np.array(list(text.encode()))], 10
    )

    texts_by_class = texts[:31], texts[31:]
    positive, negative = (
        Counter(c for text in class_texts for c in set(text))
        for class_texts in texts_by_class
    )
    prior = positive.total() / (positive + negative).total()
    expected = {
        ord(c): log((positive[c] + prior) / prior)
        - log((negative[c] + 1 - prior) / (1 - prior))
        for c in "ac"
    }
    assert dict(zip(features.slots, features.ratios)) == pytest.approx(expected)


def test_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(3)
    indicators = rng.random((120, 6)) < 0.4
    scales = rng.normal(size=6) * 2
    signs = np.where(
        indicators @ rng.normal(size=6) + rng.normal(size=120) / 2 > 0, 1, -1
    )
    weights, bias = dual_coordinate_descent(
        list(map(np.flatnonzero, indicators)),
        signs,
        scales,
        0.5,
        1.0,
        1e-7,
        max_passes=100_000,
    )

    def objective(params):
        margins = signs * (indicators * scales @ params[:-1] + params[-1])
        return params @ params / 2 + 0.5 * np.maximum(1 - margins, 0).sum()

    solution = np.append(weights, bias)
    perturbations = rng.normal(size=(3000, 7)) * np.logspace(-3, 0, 3000)[:, None]
    assert objective(solution) < min(
        objective(solution + delta) for delta in perturbations
    )


@pytest.mark.parametrize(
    ("query", "column", "threshold", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.7, 0.97),
        (queries.toxicity_scores, "toxic", 0.3, 0.88),
    ],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, large_dir, query, column, threshold, least_recall
):
    true_labels = {
        row["doc_id"]: row[column] for row in read_table_rows(large_dir, "labels")
    }
    actual = rows(query(spark, large_dir))
    assert len(actual) == len(read_table_rows(large_dir, "documents"))
    for doc_id, held_out, score, predicted in actual:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    for label in (0, 1):
        is_correct = [
            row[3] == label
            for row in actual
            if row[1] and true_labels.get(row[0]) == label
        ]
        assert mean(is_correct) >= least_recall
