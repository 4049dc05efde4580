"""Flatten and evaluate the configuration trees of vulnerability records.

The input has a `nodes` column holding the JSON text of each root. Other columns are preserved. Null
and unparsable roots produce no rows but keep their position.

Required node fields are always projected one step before the node's matches are exploded. Doing
both in one step would make Spark copy the entire node into every match row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    inline,
    octet_length,
    parse_json,
    posexplode_outer,
    transform,
    when,
    zip_with,
)

from feedtally.functions.arrays import evaluate_once
from feedtally.functions.names import has_all_fields, decode_triple_key, triple_key
from feedtally.functions.trees import (
    VERSION_BOUNDS,
    is_leaf,
    is_vulnerable,
    distinct_triple_keys,
    node_matches,
    extract_record_mentions,
    walk_tree,
)
from feedtally.functions.variants import json_string, parse_one_value
from feedtally.session import apply_required_settings
from feedtally.sources.oversized_json import SAFE_CHARS, normalize_roots


def parse_roots(records: DataFrame) -> DataFrame:
    """Parse the JSON strings in `nodes` into VARIANT roots, using null for invalid JSON.

    Parsing runs in the JVM. Only long strings that fail to parse there fall back to Python.
    """

    def get_fallback_text(text: Column, root: Column) -> Column:
        return when(root.isNull() & (octet_length(text) > SAFE_CHARS), text)

    apply_required_settings(records.sparkSession)
    unparsed = zip_with("nodes", "_parsed", get_fallback_text)
    normalized = normalize_roots(
        when(exists(unparsed, lambda text: text.isNotNull()), unparsed)
    )
    roots = zip_with(
        "_parsed",
        coalesce(normalized, array()),
        lambda root, text: coalesce(root, parse_json(text)),
    )
    parsed = records.withColumn(
        "_parsed", evaluate_once(transform("nodes", parse_one_value))
    )
    return parsed.withColumn("nodes", roots).drop("_parsed")


def explode_roots(records: DataFrame) -> DataFrame:
    """Explode roots into `root_pos` and VARIANT `root`, both null for a record with no roots."""
    roots = posexplode_outer("nodes").alias("root_pos", "root")
    return parse_roots(records).select("*", roots).drop("nodes")


def explode_nodes(records: DataFrame) -> DataFrame:
    """Return one row per root or descendant, with a `node` struct (see `functions.trees`)."""
    nodes = explode(walk_tree(col("root"), col("root_pos")))
    return explode_roots(records).withColumn("node", nodes).drop("root_pos", "root")


def tree_leaves(records: DataFrame) -> DataFrame:
    """Return one row per leaf, with `node_path`, `depth` and `match_count`.

    `match_count` is null if the leaf has no `cpe_match` array.
    """
    leaves = explode_nodes(records).filter(is_leaf(col("node")))
    return leaves.withColumns(
        {
            "node_path": col("node.path"),
            "depth": col("node.depth"),
            "match_count": array_size("node.body.cpe_match"),
        }
    ).drop("node")


def leaf_matches(records: DataFrame) -> DataFrame:
    """Return one row per leaf match whose CPE name is a string, regardless of its length.

    Adds `node_path`, `match_pos`, `uri`, `vulnerable` and the `VERSION_BOUNDS` columns.
    """
    node, match = col("node"), col("match")
    bounds = {
        column: json_string(match, f"$.{key}") for column, key in VERSION_BOUNDS.items()
    }
    return (
        explode_nodes(records)
        .filter(is_leaf(node))
        .withColumn("node_path", node["path"])
        .select("*", inline(node_matches(node)))
        .dropna(subset="uri")
        .withColumns({"vulnerable": is_vulnerable(match), **bounds})
        .drop("node", "match")
    )


def extract_mentions(records: DataFrame) -> DataFrame:
    """Return the `leaf_matches` with a complete CPE name, adding its part, vendor and product."""
    uri = col("uri")
    return (
        leaf_matches(records)
        .filter(has_all_fields(uri))
        .select("*", *decode_triple_key(triple_key(uri)))
    )


def with_mentioned_names(records: DataFrame) -> DataFrame:
    """Replace `nodes` with `uris`, an array of the mentioned CPE names, including duplicates."""
    uris = extract_record_mentions(col("nodes"))["uri"]
    return parse_roots(records).withColumn("uris", uris).drop("nodes")


def with_mentioned_triples(records: DataFrame) -> DataFrame:
    """Replace `nodes` with `triples`, the `triple_key` of each product that the record mentions."""
    triples = distinct_triple_keys(extract_record_mentions(col("nodes")))
    return (
        parse_roots(records)
        .withColumn("triples", coalesce(triples, array()))
        .drop("nodes")
    )


def explode_mentioned_products(records: DataFrame) -> DataFrame:
    """Return one row per record and distinct mentioned (part, vendor, product), with no shuffle."""
    triples = distinct_triple_keys(extract_record_mentions(col("nodes")))
    exploded = parse_roots(records).withColumn("triple", explode(triples))
    return exploded.select("*", *decode_triple_key(col("triple"))).drop(
        "nodes", "triple"
    )


def shadowed_names(revisions: DataFrame) -> DataFrame:
    """Return the CPE names per `cve_id` that ingestion skips because they are on non-leaf nodes.

    `occurrences` counts the skipped matches; `lost` is false if the name also appears in a leaf.
    """
    node = col("node")
    return (
        explode_nodes(revisions)
        .withColumn("in_leaf", is_leaf(node))
        .select("cve_id", "in_leaf", inline(node_matches(node)))
        .dropna(subset="uri")
        .groupBy("cve_id", "uri")
        .agg(
            count_if(~col("in_leaf")).alias("occurrences"),
            (~bool_or("in_leaf")).alias("lost"),
        )
        .filter(col("occurrences") > 0)
    )
