"""Test each corpus pipeline stage on the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from feedtally.llm import recipe
from feedtally.llm.tables import read_corpus_table
from feedtally.storage.scratch import materialize
from tests.llm.corpus import create_documents_df, create_labels_df
from tests.llm.test_simhash import reference_groups
from tests.support import rows, read_table_rows

# Synthetic texts with no letters, a script absent from the corpus, or an incorrect language label.
NON_ENGLISH_ROWS = [
    (-1, "12345 67890"),
    (-2, None),
    (-3, "это совсем другой язык"),
    (-4, "und die eine ist nicht von der anderen", "fr"),
]


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents").union(
        create_documents_df(spark, NON_ENGLISH_ROWS)
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        stage_outputs[name] = docs_df.collect()
    return stage_outputs


def ids(docs):
    return Counter(row.doc_id for row in docs)


def test_drops_toxic_documents_and_keeps_clean_ones(results, sample_dir):
    retained_ids = ids(results["toxicity"])
    labels = read_table_rows(sample_dir, "labels")
    confusion_matrix = Counter(
        (row["toxic"], row["doc_id"] in retained_ids) for row in labels
    )
    assert confusion_matrix[1, False] > 4 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] > 50 * confusion_matrix[0, False]


def test_language_id_drops_only_unknown_languages(results):
    assert (ids(results["toxicity"]) - ids(results["language_id"])).keys() == {
        -1,
        -2,
        -3,
    }
    assert [row.lang for row in results["language_id"] if row.doc_id == -4] == ["de"]


def test_dedup_keeps_lowest_doc_id_per_group(results):
    min_doc_ids = {min_id for *_, min_id in reference_groups(results["language_id"])}
    assert ids(results["simhash_near_dedup"]) == Counter(min_doc_ids)
    assert len(min_doc_ids) < len(results["language_id"])


def test_mixing_drops_some_documents_and_upsamples_others(results):
    sample_counts = ids(results["mixing"])
    assert sample_counts.keys() < ids(results["simhash_near_dedup"]).keys()
    assert max(sample_counts.values()) == recipe.MAX_EPOCHS


def test_packs_every_sampled_row(results):
    chunks = [chunk for sequence in results["packing"] for chunk in sequence.pieces]
    assert ids(chunk for chunk in chunks if chunk.start == 0) == ids(results["mixing"])


@pytest.mark.parametrize(
    ("docs", "possible"), [("odd_docs", {None, 1, 2, 8, 9}), ("no_docs", set())]
)
def test_pipeline_runs_end_to_end_on_edge_cases_and_empty_input(
    spark, request, tmp_path, docs, possible
):
    request.getfixturevalue(docs).write.parquet(str(tmp_path / "documents.parquet"))
    create_labels_df(spark, "toxic", [(1, None), (2, 0)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path)).selectExpr(
        "explode(pieces.doc_id)"
    )
    packed_ids = {doc_id for (doc_id,) in rows(packed_df)}
    assert packed_ids <= possible and bool(packed_ids) == bool(possible)
