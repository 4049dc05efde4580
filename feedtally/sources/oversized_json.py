"""Normalization of valid JSON that exceeds the limits of Spark's parser.

Spark rejects 1000 levels of nesting, numbers over 1000 digits, and very long keys and strings.
Such documents are pruned to the fields this library reads, and each tree is flattened into a node
list that `functions.trees` uses instead of traversing the tree.
"""

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from feedtally.functions.trees import MATCH_FIELDS, FLATTENED_NODES_COLUMN
from feedtally.functions.variants import MAX_NESTING
from feedtally.sources.json_items import load_json

# Valid JSON up to this length never exceeds the parser limits.
SAFE_CHARS = 1000

_MAX_KEY_BYTES = 50_000

# Any number over 1000 digits spans at least one all-digit slice of this length.
_DIGIT_SLICE = 160

# JSON paths of the scalar fields read from a vulnerability item.
ITEM_FIELD_PATHS = {
    "cve_id": "cve.CVE_data_meta.ID",
    "published_at": "publishedDate",
    "base_score": "impact.baseMetricV3.cvssV3.baseScore",
}
ITEM_ROOTS_PATH = "configurations.nodes"


def restate_item(text: str) -> str:
    """Normalize an item's valid JSON if Spark might reject it; otherwise return it unchanged."""
    if len(text) <= SAFE_CHARS or not _may_exceed_parser_limits(text):
        return text
    item = load_json(text)
    values_by_path = {
        path: _as_scalar(_at(item, path)) for path in ITEM_FIELD_PATHS.values()
    }
    if isinstance(roots := _at(item, ITEM_ROOTS_PATH), list):
        values_by_path[ITEM_ROOTS_PATH] = list(map(_flatten_root, roots))
    normalized = {}
    for path, value in values_by_path.items():
        for key in reversed(path.split(".")):
            value = {key: value}
        normalized |= value
    return json.dumps(normalized)


def normalize_roots(roots_json: Column) -> Column:
    """Normalize each root node in an array of JSON strings. Null or invalid JSON becomes null."""

    @arrow_udf("array<string>")
    def normalize_roots_udf(arrays: pa.Array) -> pa.Array:
        if arrays.null_count == len(arrays):
            return arrays
        normalized = [
            roots and list(map(_normalize_root, roots)) for roots in arrays.to_pylist()
        ]
        return pa.array(normalized, arrays.type)

    return normalize_roots_udf(roots_json)


def _may_exceed_parser_limits(text: str) -> bool:
    slices = (
        text[start : start + _DIGIT_SLICE]
        for start in range(0, len(text), _DIGIT_SLICE)
    )
    return (
        len(text.encode()) > _MAX_KEY_BYTES
        or text.count("[") + text.count("{") >= MAX_NESTING
        or any(map(str.isdigit, slices))
    )


def _normalize_root(text: str | None) -> str | None:
    try:
        return text and json.dumps(_flatten_root(load_json(text)))
    except ValueError:
        return None


def _flatten_root(root: object) -> dict:
    body = _stub_children(root)
    return (
        body | {FLATTENED_NODES_COLUMN: list(_walk_nodes(root))}
        if body.get("children")
        else body
    )


def _walk_nodes(root: object) -> Iterator[dict]:
    """Yield nodes depth-first. Only leaves get a full path, since its length grows with depth."""
    stack = [(root, 0, "", None)]
    segments = []
    node_id = 0
    while stack:
        node, depth, segment, parent = stack.pop()
        segments[depth:], node_id, body = [segment], node_id + 1, _stub_children(node)
        children = node["children"] if body.get("children") else []
        path = f"#{node_id}" if children else "".join(segments)
        yield {"path": path, "parent": parent, "depth": depth, "body": body}
        stack += reversed(
            [(child, depth + 1, f".{i}", path) for i, child in enumerate(children)]
        )


def _stub_children(node: object) -> dict:
    """Return the node's relevant fields, with each child replaced by a 0 placeholder."""
    body = _extract_scalars(node, ("operator", "negate"))
    if isinstance(children := _at(node, "children"), list):
        body["children"] = [0] * len(children)
    if isinstance(matches := _at(node, "cpe_match"), list):
        body["cpe_match"] = [_extract_scalars(match, MATCH_FIELDS) for match in matches]
    return body


def _extract_scalars(value: object, keys: tuple[str, ...]) -> dict:
    return {
        key: scalar
        for key in keys
        if (scalar := _as_scalar(_at(value, key))) is not None
    }


def _as_scalar(value: object) -> str | bool | float | None:
    is_number = isinstance(value, float) and math.isfinite(value)
    return value if is_number or isinstance(value, str | bool) else None


def _at(value: object, path: str) -> object:
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value
