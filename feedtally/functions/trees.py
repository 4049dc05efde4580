"""Traverse a vulnerability's configuration trees within a single row.

A node is JSON `{operator, negate, children: [node], cpe_match: [match]}`. Spark has no recursive
types, so children stay VARIANT and a fold expands one level per step. The traversal needs no
shuffle, Python UDFs or iterative jobs, and works the same on streams.

A flattened node is a struct of `path` ('1.0.2': the root's position, then each child position), its
`parent`'s path, `depth` and `body`, whose `children` and `cpe_match` are null unless they are JSON
arrays. A tree that exceeds the limits of Spark's JSON parser is flattened upstream; its inner
nodes have a short identifier instead of a path.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    forall,
    get,
    lit,
    sequence,
    struct,
    transform,
    try_variant_get,
    when,
)

from feedtally.functions.arrays import flat_map, let
from feedtally.functions.names import has_all_fields, triple_key
from feedtally.functions.variants import MAX_NESTING, json_boolean, json_string

# Maps the column name of each version range bound to its JSON key in the feed.
VERSION_BOUNDS = {
    "start_including": "versionStartIncluding",
    "start_excluding": "versionStartExcluding",
    "end_including": "versionEndIncluding",
    "end_excluding": "versionEndExcluding",
}
MATCH_FIELDS = ("cpe23Uri", "vulnerable", *VERSION_BOUNDS.values())

# The key that holds a root's pre-flattened nodes. Randomized to avoid collisions with feed keys.
FLATTENED_NODES_COLUMN = f"walked{uuid.uuid4().hex}"
_FLATTENED_NODES_SCHEMA = (
    "array<struct<path: string, parent: string, depth: int, body: variant>>"
)

_NODE_BODY_SCHEMA = "struct<operator: string, negate: variant, children: array<variant>, cpe_match: array<variant>>"

# Spark copies a fold's accumulator at every step, even a no-op. Trees are therefore expanded in
# increasing strides, each run only if needed. Together they cover the maximum parseable depth.
_STRIDES = [1, 16, MAX_NESTING // 2]


def walk_tree(root: Column, root_pos: Column) -> Column:
    """Flatten the VARIANT tree `root` into an array of nodes, root first; null if it is null."""
    root_path = root_pos.cast("string")

    def get_children(parent: Column) -> Column:
        def build_child(child: Column, i: Column) -> Column:
            path = concat_ws(".", parent["path"], i)
            return _build_node(child, path, parent["path"], parent["depth"] + 1)

        return transform(parent["body"]["children"], build_child)

    def is_complete(levels: Column) -> Column:
        return forall(element_at(levels, -1), is_leaf)

    def expand_level(levels: Column, _: Column) -> Column:
        expanded = concat(levels, array(flat_map(element_at(levels, -1), get_children)))
        return when(is_complete(levels), levels).otherwise(expanded)

    def expand_stride(levels: Column, num_steps: Column) -> Column:
        expanded = aggregate(sequence(lit(1), num_steps), levels, expand_level)
        return when(is_complete(levels), levels).otherwise(expanded)

    def flatten_tree(root_node: Column) -> Column:
        levels = aggregate(lit(_STRIDES), array(array(root_node)), expand_stride)
        return when(is_leaf(root_node), array(root_node)).otherwise(flatten(levels))

    def rebuild_node(node: Column) -> Column:
        path, parent = (concat(root_path, node[field]) for field in ("path", "parent"))
        return _build_node(node["body"], path, parent, node["depth"])

    preflattened = transform(
        try_variant_get(root, f"$.{FLATTENED_NODES_COLUMN}", _FLATTENED_NODES_SCHEMA),
        rebuild_node,
    )
    root_node = _build_node(root, root_path, lit(None).cast("string"), lit(0))
    return coalesce(preflattened, when(root.isNotNull(), let(root_node, flatten_tree)))


def is_leaf(node: Column) -> Column:
    """Check whether a node's `children` array is null or empty."""
    return get(node["body"]["children"], 0).isNull()


def node_matches(node: Column) -> Column:
    """Return a node's own matches as (match_pos, uri, match) structs. Non-string URIs are null."""
    return transform(
        node["body"]["cpe_match"],
        lambda match, i: struct(
            i.alias("match_pos"),
            json_string(match, "$.cpe23Uri").alias("uri"),
            match.alias("match"),
        ),
    )


def is_vulnerable(match: Column) -> Column:
    """Return a VARIANT match's `vulnerable` flag: false if platform-only, null if not a boolean."""
    return json_boolean(match, "$.vulnerable")


def extract_tree_mentions(nodes: Column) -> Column:
    """Extract mentions (leaf node matches with a valid CPE name) from flattened nodes."""
    matches = flat_map(F.filter(nodes, is_leaf), node_matches)
    return F.filter(matches, lambda match: has_all_fields(match["uri"]))


def extract_record_mentions(roots: Column) -> Column:
    """Extract mentions from an array of VARIANT roots, keeping duplicates."""
    return extract_tree_mentions(flat_map(roots, walk_tree))


def distinct_triple_keys(mentions: Column) -> Column:
    """Return the `triple_key` of each distinct product in an array of mentions."""
    return array_distinct(transform(mentions["uri"], triple_key))


def _build_node(value: Column, path: Column, parent: Column, depth: Column) -> Column:
    body = try_variant_get(value, "$", _NODE_BODY_SCHEMA).alias("body")
    return struct(
        path.alias("path"), parent.alias("parent"), depth.alias("depth"), body
    )
