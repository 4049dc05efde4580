"""Test language identification against a reference out-of-place distance and on held-out data."""

from collections import Counter, defaultdict
from statistics import mean

import pytest

from feedtally.llm import language_id, queries
from feedtally.llm.language_id import (
    fit_profiles,
    identify_languages,
    hash_letter_ngrams,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_same_rows, rows, read_table_rows


def count_ngrams(text):
    return Counter(
        ngram for block in hash_letter_ngrams(text or "") for ngram in block.tolist()
    )


def build_profile(counts, size):
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def reference_predictions(docs, profile_size, doc_profile_size):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang, _ in docs:
        counts_by_lang[lang].update(count_ngrams(text))
    profiles = {
        lang: build_profile(counts, profile_size)
        for lang, counts in counts_by_lang.items()
        if lang and counts
    }
    for doc_id, text, *_ in docs:
        doc_profile = build_profile(count_ngrams(text), doc_profile_size)
        distance, lang = min(
            (
                sum(
                    abs(ranks[g] - rank) if g in ranks else profile_size
                    for g, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        yield (
            (doc_id, lang, 1 - distance / len(doc_profile) / profile_size)
            if doc_profile
            else (doc_id, "und", 0.0)
        )


def test_edge_cases_match_reference_predictions(odd_docs):
    result_df = identify_languages(odd_docs, fit_profiles(odd_docs, 150), 60)
    assert result_df.columns == odd_docs.columns
    predictions = rows(result_df.select("doc_id", "lang_pred", "score"))
    assert_same_rows(predictions, reference_predictions(EDGE_CASE_ROWS, 150, 60))
    assert [row[0] for row in predictions if row[1] == "und"] == [None, 4, 5, 6, 7]


def test_ngrams_ignore_case_and_non_letters():
    assert count_ngrams("Über,  42 Flüsse!") == count_ngrams("über flüsse")
    assert sum(count_ngrams("ab").values()) == 4 + 3 + 2 + 1


def test_breaks_language_ties_alphabetically(spark):
    docs_df = create_documents_df(
        spark, [(1, "same words", "zz"), (2, "same words", "aa")]
    )
    result_df = identify_languages(docs_df, fit_profiles(docs_df))
    assert rows(result_df.select("lang_pred", "score")) == [("aa", 1.0)] * 2


def test_language_is_undetermined_without_training_data(spark, no_docs):
    profiles = fit_profiles(no_docs)
    assert identify_languages(no_docs, profiles).collect() == []
    assert (
        identify_languages(create_documents_df(spark, [(1, "text")]), profiles)
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_profiles(
            create_documents_df(spark, [(1, "some text", lang) for lang in "abc"]), 5
        )


def test_identifies_languages_of_held_out_documents(spark, sample_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    actual = rows(queries.document_languages(spark, sample_dir))
    assert [row[0] for row in actual] == sorted(true_langs)
    assert all(0 <= score <= 1 for *_, score in actual)
    assert (
        mean(
            true_langs[doc_id] == lang
            for doc_id, held_out, lang, _ in actual
            if held_out
        )
        > 0.98
    )
