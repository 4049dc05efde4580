"""Typed accessors for JSON in which any field may be missing or have an unexpected type.

JSON is stored as VARIANT, which preserves each value's JSON type. Spark's casts would coerce 7 to
'7' and "true" to true; these functions return null instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from feedtally.functions.arrays import let

# Maximum nesting depth of Spark's JSON parser. Each configuration tree level uses two.
MAX_NESTING = 1000


def parse_one_value(text: Column) -> Column:
    """Parse text containing exactly one JSON value, returning null for anything else.

    `try_parse_json` ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with its own hash as a sentinel, which ends up as the second element only
    if the text is a single well-formed value. Valid JSON that exceeds the parser's limits also
    returns null; `sources.oversized_json` handles that case.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))

    def unwrap(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "string") == sentinel, _at(pair, "$[0]")
        )

    return let(wrapped, unwrap)


def json_array(value: Column, path: str) -> Column:
    """Return the array at `path`, or null if the value is missing or not an array."""
    return try_variant_get(value, path, "array<variant>")


def json_string(value: Column, path: str = "$") -> Column:
    """Return the string at `path`, or null if the value is missing or not a string."""
    # Every JSON value casts to string, but only a string casts to binary.
    return try_variant_get(value, path, "binary").cast("string")


def json_boolean(value: Column, path: str = "$") -> Column:
    """Return the boolean at `path`, or null if the value is missing or not a boolean."""
    return when(
        _json_type_at(value, path) == "BOOLEAN", try_variant_get(value, path, "boolean")
    )


def json_number(value: Column, path: str = "$") -> Column:
    """Return the number at `path` as a double, or null if the value is missing or not a number."""
    is_number = _json_type_at(value, path).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, try_variant_get(value, path, "double"))


def _at(value: Column, path: str) -> Column:
    return try_variant_get(value, path, "variant")


def _json_type_at(value: Column, path: str) -> Column:
    return schema_of_variant(_at(value, path))
