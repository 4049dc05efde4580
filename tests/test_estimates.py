"""Approximate query results stay within their documented error bounds."""

import pytest

from feedtally.operators.sketches import (
    find_definitely_unlisted,
    build_product_bloom_filter,
)
from feedtally.schemas import MATCH_KEYS, NAME_FIELDS
from tests.support import local_path, get_query, rows, run_sql

ALL_CPES_SQL = """(SELECT 'dict' AS source, * FROM cpe_dictionary
           UNION ALL SELECT 'cve', * FROM cpe_mentions)"""


@pytest.fixture(params=["large_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_catalog_sizes(spark, tables):
    exact = run_sql(
        tables,
        f"""SELECT coalesce(source, 'all'), part, count(*), count(DISTINCT vendor),
                   count(DISTINCT (vendor, product)), count(DISTINCT ({", ".join(NAME_FIELDS)}))
            FROM {ALL_CPES_SQL} GROUP BY part, ROLLUP (source)""",
    )
    for estimated, expected in zip(
        rows(get_query("approx_catalog_sizes")(spark, tables)), rows(exact), strict=True
    ):
        assert estimated[:3] == expected[:3]
        assert estimated[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_feed_overlap(spark, tables):
    estimates = {
        key: counts
        for key, *counts in rows(get_query("approx_feed_overlap")(spark, tables))
    }
    assert estimates.keys() == MATCH_KEYS.keys()
    for key, columns in MATCH_KEYS.items():
        query = f"""SELECT count(*), count_if(listed), count_if(named), count_if(listed AND named)
                    FROM (SELECT bool_or(source = 'dict') AS listed,
                                 bool_or(source = 'cve') AS named
                          FROM {ALL_CPES_SQL} GROUP BY {", ".join(columns)})"""
        union_count, *expected = map(int, *rows(run_sql(tables, query)))
        assert estimates[key] == pytest.approx(expected, abs=max(2, 0.05 * union_count))
        assert 0 <= estimates[key][2] <= min(estimates[key][:2])


def test_heavy_hitter_products(spark, tables):
    exact = dict(
        rows(run_sql(tables, "SELECT product, count(*) FROM cpe_mentions GROUP BY ALL"))
    )
    total = sum(exact.values())
    reported = dict(rows(get_query("approx_heavy_products")(spark, tables)))
    assert {
        product for product, count in exact.items() if count >= 0.005 * total
    } <= reported.keys()
    for product, estimate in reported.items():
        assert exact[product] >= 0.004 * total
        assert abs(estimate - exact[product]) <= 0.001 * total


def test_mention_quantiles(spark, tables):
    query = f"""SELECT source, part, unnest([50, 75, 90, 99]), list(n ORDER BY n)
                FROM (SELECT source, part, count(*) AS n FROM {ALL_CPES_SQL} GROUP BY 1, 2, vendor, product)
                GROUP BY source, part"""
    estimates = rows(get_query("approx_mention_quantiles")(spark, tables))
    for (*group, num_products, value), (*expected_group, counts) in zip(
        estimates, rows(run_sql(tables, query)), strict=True
    ):
        assert (group, num_products) == (expected_group, len(counts))
        ranks = (rank for rank, count in enumerate(counts, 1) if count == value)
        assert any(
            abs(rank - num_products * group[2] / 100) <= 0.002 * num_products + 1
            for rank in ranks
        )


def test_unlisted_screen(spark, tables):
    query = """SELECT product, count(*)
               FROM cpe_mentions ANTI JOIN cpe_dictionary USING (product) GROUP BY ALL"""
    unlisted = set(rows(run_sql(tables, query)))
    reported = set(rows(get_query("approx_unlisted_screen")(spark, tables)))
    assert reported <= unlisted
    assert len(unlisted - reported) <= max(5, 0.03 * len(unlisted))


@pytest.mark.parametrize("listed", [0, 1, 700, 100_000])
def test_stored_bloom_filter_uses_at_most_four_bytes_per_product(
    spark, warehouse, listed
):
    def make_products_df(count):
        return spark.range(count).selectExpr("string(id) AS product")

    table = warehouse.table("filter")
    table.replace(build_product_bloom_filter(make_products_df(listed)))
    files = (path for path in local_path(table.root.uri).rglob("*") if path.is_file())
    assert sum(path.stat().st_size for path in files) <= 4 * listed + 4096

    reported = [
        int(product)
        for product, _ in rows(
            find_definitely_unlisted(make_products_df(listed + 10_000), table.read())
        )
    ]
    assert min(reported) >= listed
    assert len(reported) > 9_900
