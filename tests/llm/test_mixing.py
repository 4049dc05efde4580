"""Test quota allocation and document sampling against simple reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from feedtally.llm import mixing, queries, recipe
from feedtally.llm.mixing import allocate_quotas, mix_sources, lookup_weight
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import rows, read_table_rows

EQUAL_SOURCES = {"source": 1}


def collect_quotas(spark, leaves, budget):
    leaves_df = spark.createDataFrame(
        leaves, "path array<string>, weights array<int>, capacity bigint"
    )
    quotas_df = allocate_quotas(leaves_df.coalesce(1), len(leaves[0][0]), budget)
    return {"".join(path): quota for path, quota in quotas_df.collect()}


def reference_shares(leaves, budget, level=0):
    if level == len(leaves[0][0]):
        return {"".join(leaves[0][0]): budget}
    children = defaultdict(list)
    child_quotas = {}
    leaf_quotas = {}
    for leaf in leaves:
        children[leaf[0][level], leaf[1][level]].append(leaf)
    capacities = {
        child: sum(leaf[2] for leaf in subtree) for child, subtree in children.items()
    }
    while unallocated := children.keys() - child_quotas.keys():
        rate = Fraction(
            budget - sum(child_quotas.values()),
            sum(weight for _, weight in unallocated),
        )
        saturated = {
            child: capacities[child]
            for child in unallocated
            if capacities[child] <= rate * child[1]
        }
        child_quotas |= saturated or {child: rate * child[1] for child in unallocated}
    for child, subtree in children.items():
        leaf_quotas |= reference_shares(subtree, child_quotas[child], level + 1)
    return leaf_quotas


def run_mix(docs_df, level_weights=EQUAL_SOURCES, **options):
    levels = {level: lit(weight) for level, weight in level_weights.items()}
    return mix_sources(docs_df, levels, col("n_chars"), **options)


@pytest.mark.parametrize(
    ("sibling_capacity", "expected"),
    [(1000, {"ax": 10, "ay": 90, "bx": 100}), (30, {"ax": 10, "ay": 30, "bx": 160})],
)
def test_reallocates_shortfall_to_siblings_before_other_branches(
    spark, sibling_capacity, expected
):
    capacities = {"ax": 10, "ay": sibling_capacity, "bx": 1000}
    leaves = [(list(path), [1, 1], capacity) for path, capacity in capacities.items()]
    assert collect_quotas(spark, leaves, 200) == expected


@pytest.mark.parametrize("share", [0, 0.3, 0.9, 2])
def test_quotas_match_reference_allocation(spark, share):
    rng = random.Random(share)
    weights = defaultdict(lambda: rng.randint(1, 5))
    leaves = [
        (
            [a, b, c],
            [weights[a], weights[a, b], weights[a, b, c]],
            rng.choice([1, 40, 900, 10**6]),
        )
        for a in "abc"
        for b in "klm"
        for c in "wxyz"
    ]
    total_capacity = sum(leaf[2] for leaf in leaves)
    quotas = collect_quotas(spark, leaves, budget := int(share * total_capacity))
    assert sum(quotas.values()) == min(budget, total_capacity)
    assert all(0 <= quotas["".join(path)] <= capacity for path, _, capacity in leaves)
    assert all(
        abs(quotas[path] - exact) < 3
        for path, exact in reference_shares(leaves, budget).items()
    )


@pytest.mark.parametrize("stretch_bits", [(1, 3), (6, 12, 18)])
def test_leaf_samples_full_epochs_then_prefix_of_seeded_shuffle(
    spark, monkeypatch, stretch_bits
):
    monkeypatch.setattr(mixing, "_STRETCH_BITS", stretch_bits)
    docs_df = create_documents_df(spark, [(n, "x" * (1 + n % 9)) for n in range(200)])
    remaining, expected = 2345, []
    for epoch in range(3):
        sort_key = xxhash64(lit(7), lit(epoch).cast("bigint"), "doc_id", "n_chars")
        for _, doc_id, size in rows(docs_df.select(sort_key, "doc_id", "n_chars")):
            if remaining > 0:
                expected.append((doc_id, epoch, min(size, remaining)))
            remaining -= size
    result_df = run_mix(docs_df.repartition(3), budget=2345, max_epochs=3, seed=7)
    assert rows(result_df.select("doc_id", "epoch", "tokens_taken")) == rows(expected)


def test_samples_all_non_empty_documents_when_budget_exceeds_capacity(odd_docs):
    result_df = run_mix(
        odd_docs, {"lang": 1, "source": 1}, budget_share=5.0, max_epochs=2
    )
    assert sorted(result_df.columns) == sorted(odd_docs.columns)
    assert rows(
        result_df.select("doc_id", "text", "lang", "source", "epoch", "path")
    ) == rows(
        (*row, epoch, "extra") for row in EDGE_CASE_ROWS if row[1] for epoch in (0, 1)
    )


def test_samples_duplicates_individually_and_skips_unweighted_sources(spark):
    docs_df = create_documents_df(
        spark, [(None, "four", None, source) for source in ("a", "b", None) * 10]
    )
    result_df = run_mix(
        docs_df, {"source": lookup_weight("source", {"a": 1, "b": 0})}, budget=10
    )
    assert rows(result_df.select("source", "tokens_taken")) == [
        ("a", 2),
        ("a", 4),
        ("a", 4),
    ]


def test_empty_input_returns_empty_mix(no_docs):
    assert run_mix(no_docs, budget=100).collect() == []


def test_query_meets_budget_and_domain_weights(spark, sample_dir):
    texts = [row["text"] for row in read_table_rows(sample_dir, "documents")]
    budget = round(
        recipe.BUDGET_SHARE
        * sum(len(recipe.load_default_tokenizer().encode(t)) for t in texts)
    )
    tokens_by_domain = Counter()
    for row in queries.source_mix(spark, sample_dir).collect():
        tokens_by_domain[row.domain] += row.tokens_taken
    assert tokens_by_domain.total() == budget
    assert all(
        abs(tokens_by_domain[name] - w * budget) <= 1
        for name, w in recipe.DOMAIN_WEIGHTS.items()
    )
