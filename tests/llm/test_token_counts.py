"""Test that incremental totals match a full recount after replayed, reordered or failed batches."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from feedtally.llm import recipe
from feedtally.llm.token_counts import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from feedtally.storage.warehouse import TransactionId
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.llm.test_tokenizing import load_reference_tokenizer
from tests.support import rows


@pytest.fixture
def rollup(warehouse):
    return TokenRollup(warehouse.table("totals"))


@pytest.fixture
def counts(spark):
    schema = "source string, lang string, tokenizer_version string, tokens bigint"
    return lambda *records: spark.createDataFrame(list(records), schema).coalesce(1)


def test_edge_case_totals_match_reference_counts(rollup, odd_docs):
    rollup.commit(
        build_insert_deltas(count_tokens(odd_docs, recipe.load_default_tokenizer())),
        "all",
    )
    tokenizer = load_reference_tokenizer()
    doc_counts = Counter()
    token_counts = Counter()
    for _, text, lang, source in EDGE_CASE_ROWS:
        doc_counts[source, lang] += 1
        token_counts[source, lang] += len(tokenizer.encode(text or ""))
    expected = [
        (*key, "byte_bpe_50k", doc_counts[key], token_counts[key]) for key in doc_counts
    ]
    assert rows(rollup.totals()) == rows(expected)


@pytest.mark.parametrize("order", ["abcb", "ccba"])
def test_commits_are_idempotent_and_order_independent(warehouse, counts, order):
    unchanged_row = ("web", "en", "v1", 10)
    null_tokens_row = ("web", "en", "v2", None)
    row_to_delete = ("books", "en", "v1", 7)
    row_to_update = ("web", None, "v1", 5)
    batches = {
        "a": build_insert_deltas(
            counts(
                unchanged_row,
                unchanged_row,
                null_tokens_row,
                row_to_delete,
                row_to_update,
            )
        ),
        "b": build_update_deltas(counts(row_to_update), counts(("web", "en", "v1", 8))),
        "c": build_delete_deltas(counts(row_to_delete)),
    }
    for i, batch_id in enumerate(order):
        reopened = TokenRollup(warehouse.table("totals"))
        assert reopened.commit(batches[batch_id], batch_id) == (
            batch_id not in order[:i]
        )
    assert rows(reopened.totals()) == [
        ("web", "en", "v1", 3, 28),
        ("web", "en", "v2", 1, 0),
    ]


def test_failed_batch_commits_nothing_and_can_be_retried(rollup, counts):
    deltas_df = build_insert_deltas(counts(("web", "en", "v1", 10)))
    failing_df = deltas_df.withColumn("tokens", raise_error("stop").cast("bigint"))
    with pytest.raises(SparkRuntimeException):
        rollup.commit(failing_df, "first")
    assert rows(rollup.totals()) == []
    assert rollup.commit(deltas_df, "first")
    assert rows(rollup.totals()) == [("web", "en", "v1", 1, 10)]


def test_records_transaction_ids_for_empty_batches(rollup, counts):
    committed = [
        rollup.commit(build_insert_deltas(counts()), TransactionId("stream", batch_id))
        for batch_id in (0, 1, 0)
    ]
    assert (committed, rows(rollup.totals())) == ([True, True, False], [])
