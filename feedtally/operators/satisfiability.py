"""Evaluation of configuration trees, treating dictionary products as true and all others as false.

The matches of all leaves are looked up in one join and aggregated to a boolean per leaf. Each
root's node metadata, bounded by the size of one input cell, is then collected and evaluated in a
single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from feedtally.functions.arrays import let, evaluate_once, one_based_indices
from feedtally.functions.names import has_all_fields, product_of
from feedtally.functions.trees import is_leaf, node_matches, walk_tree
from feedtally.functions.variants import json_boolean
from feedtally.operators.configurations import explode_roots
from feedtally.operators.membership import with_listed_flag


def count_satisfiable_roots(revisions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count parsable `roots` and `true_roots` per `cve_id`; it is `covered` if any is true."""
    node = col("node")
    matched = when(node["needs_all"], bool_and("listed")).otherwise(bool_or("listed"))
    return (
        with_listed_flag(_explode_node_products(revisions), dictionary)
        .groupBy("cve_id", "root_pos", node)
        .agg(matched.alias("matched"))
        .groupBy("cve_id", "root_pos")
        .agg(collect_list(node.withField("matched", col("matched"))).alias("nodes"))
        .select("cve_id", evaluate_once(_evaluate_root(col("nodes"))).alias("value"))
        .groupBy("cve_id")
        .agg(
            count("value").cast("int").alias("roots"),
            count_if("value").cast("int").alias("true_roots"),
        )
        .withColumn("covered", col("true_roots") > 0)
    )


def _explode_node_products(revisions: DataFrame) -> DataFrame:
    """Return one row per `node` (metadata only) and `product` in its matches, null if absent."""
    node = col("node")
    products = transform(
        node_matches(node)["uri"],
        lambda uri: when(has_all_fields(uri), product_of(uri)),
    )
    node_metadata = struct(
        *(node[field].alias(field) for field in ("depth", "path", "parent")),
        is_leaf(node).alias("is_leaf"),
        node["body"]["operator"].eqNullSafe("AND").alias("needs_all"),
        json_boolean(node["body"]["negate"]).eqNullSafe(True).alias("negate"),
    )
    return (
        explode_roots(revisions)
        .withColumn("node", explode_outer(walk_tree(col("root"), col("root_pos"))))
        .select(
            "cve_id",
            "root_pos",
            when(node.isNotNull(), node_metadata).alias("node"),
            when(is_leaf(node), array_distinct(products)).alias("product"),
        )
        .withColumn("product", explode_outer("product"))
    )


def _evaluate_root(nodes: Column) -> Column:
    """Evaluate a tree's nodes bottom-up and return the root's value, or null if there are none.

    Child values are matched to their parents through maps, so the work is linear in depth and width.
    """

    def build_parent_map(child_results: Column, value: bool) -> Column:
        parents = array_distinct(
            F.filter(child_results, lambda child: child["value"] == value)["parent"]
        )
        return map_from_entries(
            transform(parents, lambda path: struct(path, lit(True)))
        )

    def summarize(_: Column, has_true: Column, has_false: Column) -> Column:
        return struct(
            has_true.isNotNull().alias("any"), has_false.isNull().alias("all")
        )

    def evaluate_node(_: Column, node: Column, children: Column) -> Column:
        branch_value = when(node["needs_all"], children["all"]).otherwise(
            children["any"]
        )
        value = when(node["is_leaf"], node["matched"]).otherwise(branch_value)
        return struct(
            node["parent"].alias("parent"), (value != node["negate"]).alias("value")
        )

    def evaluate_level(acc: Column, level: Column) -> Column:
        children = map_zip_with(
            build_parent_map(acc, True), build_parent_map(acc, False), summarize
        )
        nodes_by_path = map_from_arrays(level["path"], level)
        return map_values(map_zip_with(nodes_by_path, children, evaluate_node))

    empty_results = array().cast("array<struct<parent: string, value: boolean>>")
    levels = let(sort_array(nodes, asc=False), _group_by_depth)
    return get(aggregate(levels, empty_results, evaluate_level), 0)["value"]


def _group_by_depth(nodes: Column) -> Column:
    """Split nodes that are sorted by depth into one array per depth."""

    def is_level_end(position: Column) -> Column:
        return ~get(nodes, position - 1)["depth"].eqNullSafe(
            get(nodes, position)["depth"]
        )

    def split_levels(level_ends: Column) -> Column:
        def slice_level(end: Column, index: Column) -> Column:
            previous_end = coalesce(get(level_ends, index - 1), lit(0))
            return F.slice(nodes, previous_end + 1, end - previous_end)

        return transform(level_ends, slice_level)

    return let(F.filter(one_based_indices(size(nodes)), is_level_end), split_levels)
