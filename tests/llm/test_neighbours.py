"""Test vantage-point tree search against brute-force inner product search."""

from itertools import accumulate
from operator import mul

import numpy as np
import pytest

from feedtally.llm import queries
from feedtally.llm.neighbours import build_index, compute_recall, search
from feedtally.llm.vantage_tree import TreeSearch, VantageTree, build_tree
from tests.support import rows, read_table_rows

NAN, INFINITY = float("nan"), float("inf")


def table(spark, vectors):
    df = spark.createDataFrame(
        vectors, "vec_id bigint, embedding array<double>"
    ).coalesce(2)
    return df.selectExpr(
        "*", "1 AS shard", "2 AS vector", "3 AS score", "4 AS query_id"
    )


def brute_force_search(vectors, query_vectors, k):
    for query_id, query in query_vectors:
        candidates = [
            (i, v) for i, v in vectors if i != query_id and len(v) == len(query)
        ]
        ranked = sorted(
            (-list(accumulate(map(mul, query, v)))[-1], i) for i, v in candidates
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("width", [2, 16])
def test_factor_one_is_exact_with_varying_norms_and_many_duplicates(spark, width):
    rng = np.random.default_rng(width)
    points = rng.normal(size=(900, width)) * rng.lognormal(size=(900, 1))
    points[::3] = 3 * points[0]
    vectors = list(enumerate(points.tolist()))
    index = build_index(table(spark, vectors), shard_size=300, leaf_size=4)
    result_df = search(index, table(spark, vectors[::10]), k=7, block_size=40)
    assert rows(result_df) == rows(brute_force_search(vectors, vectors[::10], 7))


def test_tree_pruning_increases_with_factor():
    points = np.random.default_rng(1).normal(size=(8000, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    order, radii = build_tree(points, 16, 0)
    tree = VantageTree(order, points[order], radii)
    query_ids = np.arange(200)
    exact, approximate = (
        TreeSearch(tree, query_ids, points[query_ids], 10, factor) for factor in (1, 2)
    )
    exact_pairs, approximate_pairs = (
        set(zip(*tree_search.run()[:2])) for tree_search in (exact, approximate)
    )
    nearest = np.argsort(-points[query_ids] @ points.T, axis=1)[:, 1:11]
    assert exact_pairs == {
        (query_id, vec_id) for query_id in query_ids for vec_id in nearest[query_id]
    }
    assert (
        approximate.comparisons
        < exact.comparisons
        < 0.25 * len(points) * len(query_ids)
    )
    assert (
        0.8 * len(exact_pairs) < len(approximate_pairs & exact_pairs) < len(exact_pairs)
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [0.0, 1e-200]),
        (4, [5.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [-INFINITY, 1.0],
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [1.0, 1.0])]
    )
    result_df = search(build_index(vectors_df), vectors_df)
    assert rows(result_df) == rows(
        brute_force_search(valid_rows, dict(valid_rows).items(), 20)
    )


def test_empty_index_or_query_set_returns_no_neighbours(spark):
    empty_df = table(spark, [])
    vectors_df = table(spark, [(1, [1.0]), (2, [2.0])])
    assert search(build_index(empty_df), vectors_df).collect() == []
    assert search(build_index(vectors_df), empty_df).collect() == []


def test_recall_is_fraction_of_exact_neighbours_retrieved(spark):
    exact_df = spark.range(4).selectExpr("0 AS query_id", "id AS vec_id")
    assert (
        compute_recall(exact_df.filter("vec_id > 0"), exact_df),
        compute_recall(exact_df, exact_df.limit(0)),
    ) == (0.75, 1.0)


def test_query_recall_is_at_least_90_percent(spark, large_dir):
    vectors = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(large_dir, "embeddings")
    ]
    expected = list(
        brute_force_search(vectors, [row for row in vectors if row[0] % 20 == 0], 20)
    )
    actual = rows(queries.nearest_neighbours(spark, large_dir))
    assert [row[:2] for row in actual] == rows(row[:2] for row in expected)
    hits = {(query, *rest) for query, _, *rest in actual} & {
        (q, *rest) for q, _, *rest in expected
    }
    assert len(hits) >= 0.9 * len(expected)


@pytest.mark.parametrize(("sigma", "first_norm"), [(0.0, 2.0), (0.2, 1.0)])
def test_query_is_exact_with_varying_norms(spark, tmp_path, sigma, first_norm):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(600, 64))
    points *= rng.lognormal(0, sigma, (600, 1)) / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    points[0] *= first_norm
    vectors = list(enumerate(points.tolist()))
    table(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = queries.nearest_neighbours(spark, str(tmp_path))
    assert rows(result_df) == rows(brute_force_search(vectors, vectors[::20], 20))
