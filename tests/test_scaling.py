"""Tests for query plan properties that matter only on large or skewed data."""

import io
import json
import re
from contextlib import redirect_stdout
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from feedtally.operators import membership
from feedtally.operators.co_mentions import compute_co_mentions
from feedtally.operators.coverage import wildcard_matches
from feedtally.operators.joins import tiled_join
from feedtally.operators.membership import split_by_membership
from feedtally.operators.platforms import build_platform_edges
from feedtally.operators.relations import find_deprecated_mentions
from feedtally.schemas import NAME_FIELDS
from feedtally.session import overridden
from tests.support import (
    counted_rows,
    make_leaf_node,
    name,
    get_query,
    rows,
    read_table_rows,
)

# Makes Spark plan small tables as it would plan large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "24",
}


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def get_max_partition_fraction(df):
    sizes = [size for _, size in rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.fixture
def as_if_large(spark):
    with overridden(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def many_cores(monkeypatch):
    monkeypatch.setattr("feedtally.session.parallelism", lambda _: 64)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with product 0 in a third of its rows, and a lookup of even products."""
    skewed_product_expr = "string(if(id % 3 = 0, 0, id)) AS product"
    names_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "md5(string(id)) AS version", skewed_product_expr
    )
    return names_df, spark.range(0, 90_000, 2).selectExpr("string(id) AS product")


def test_small_key_set_uses_broadcast_join_without_shuffle(as_if_large, skewed):
    matched_df = split_by_membership(*skewed).matched
    assert "BroadcastHashJoin" in get_physical_plan(matched_df)
    assert "Exchange hashpartitioning" not in get_physical_plan(matched_df)


def test_key_set_over_broadcast_threshold_uses_skew_join(as_if_large, skewed):
    split_dfs = split_by_membership(*skewed, broadcast_bytes=1000)
    assert [df.toArrow().num_rows for df in split_dfs] == [60_000, 30_000]
    assert all(
        "skew=true" in get_physical_plan(df)
        and "Broadcast" not in get_physical_plan(df)
        for df in split_dfs
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark, many_cores):
    left_df = spark.range(2000).selectExpr(
        "id DIV 2000 AS key", "id AS a", "2000 AS left_rows", "2000 AS right_rows"
    )
    pairs_df = tiled_join(left_df, left_df.withColumnRenamed("a", "b"), ["key"])
    assert rows(pairs_df.agg(count("*"), F.sum(col("a") * col("b")))) == [
        (2000**2, sum(range(2000)) ** 2)
    ]
    assert get_max_partition_fraction(pairs_df) < 0.25


def test_co_mentions_prunes_pairs_unique_to_one_wide_cve(spark):
    # A self-join on the products of the widest CVE would produce over a billion rows.
    products = [f"p{number}" for number in range(50_000)]
    products_per_cve = [products, products[:2], *([product] for product in products)]
    records = [
        (f"CVE-{n}", [json.dumps(make_leaf_node(*map(name, cve_products)))])
        for n, cve_products in enumerate(products_per_cve)
    ]
    co_mentions_df = compute_co_mentions(
        spark.createDataFrame(records, "cve_id string, nodes array<string>")
    )
    assert rows(co_mentions_df) == [("p0", "p1", 2, 3, 3, 0.5)]


def test_platform_edges_of_large_root_are_distributed_across_partitions(
    spark, many_cores
):
    children = [
        make_leaf_node(*map(name, range(1100)), vulnerable=flag)
        for flag in (True, False)
    ]
    record = ("CVE-1", [json.dumps({"operator": "AND", "children": children})])
    edges_df = build_platform_edges(
        spark.createDataFrame([record], "cve_id string, nodes array<string>")
    )
    assert edges_df.count() == 1100 * 1099
    assert get_max_partition_fraction(edges_df) < 0.5


@pytest.mark.parametrize("query_name", ["dict_rows_in_cve", "coverage_worksheet"])
def test_name_tables_are_scanned_once(spark, sample_dir, query_name):
    input_row_count = sum(
        len(read_table_rows(sample_dir, table))
        for table in ("cpe_dictionary", "cpe_mentions")
    )
    with counted_rows(spark) as counts:
        get_query(query_name)(spark, sample_dir).toArrow()
    assert input_row_count <= counts["read"] < 1.2 * input_row_count


def test_shuffled_match_keys_are_narrow_and_read_once(spark, sample_dir):
    coverage_df = get_query("coverage_by_match_key")(spark, sample_dir)
    with counted_rows(spark) as counts:
        coverage_df.toArrow()
    assert counts["shuffled"] <= counts["fetched"] < 1.1 * counts["shuffled"]
    assert not re.search(
        r"hashpartitioning\([^)]*vendor#", get_physical_plan(coverage_df)
    )


def test_wildcard_names_are_shuffled_as_keys_and_never_broadcast(spark, sample_dir):
    plan = get_physical_plan(get_query("wildcard_name_matching")(spark, sample_dir))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert shuffle_keys and not [key for key in shuffle_keys if "vendor#" in key]
    assert "Broadcast" not in plan


def test_wildcard_matching_uses_skew_join_for_hot_product(as_if_large, skewed):
    names_df = skewed[0]
    names_df = names_df.withColumns(
        {f: lit("*") for f in NAME_FIELDS if f not in names_df.columns}
    )
    matches_df = wildcard_matches(names_df, names_df.withColumn("version", lit("*")))
    assert {row[-2:] for row in rows(matches_df)} == {(1, 1), (30_000, 30_000)}
    assert "skew=true" in get_physical_plan(matches_df)


def test_lookup_feed_scan_is_pruned_to_product_column(spark, sample_dir):
    original_materialize = membership.materialize_measuring
    with mock.patch.object(
        membership, "materialize_measuring", wraps=original_materialize
    ) as materialize_spy:
        get_query("dict_rows_in_cve")(spark, sample_dir)
    assert "ReadSchema: struct<product:string>" in get_physical_plan(
        materialize_spy.call_args.args[0]
    )


def test_mentions_are_not_broadcast_even_when_source_files_are_small(spark, tmp_path):
    root = json.dumps(make_leaf_node(*map(name, range(2000))))
    records_df = spark.createDataFrame(
        [("CVE-1", [root])], "cve_id string, nodes array<string>"
    )
    records_df.write.parquet(str(tmp_path / "records"))
    item_xml = f'<cpe23-item name="{name(7)}"><deprecated-by name="{name("new")}"/></cpe23-item>'
    entries_df = spark.createDataFrame(
        [(1, None, f'<cpe-item deprecated="true">{item_xml}</cpe-item>')],
        "entry_id bigint, modified_at timestamp, entry_xml string",
    )
    deprecated_df = find_deprecated_mentions(
        spark.read.parquet(str(tmp_path / "records")), entries_df
    )
    assert "Broadcast" not in get_physical_plan(deprecated_df)
    assert rows(deprecated_df) == [("CVE-1", name(7), name("new"))]
