"""Encode multiple string fields as one composite key to reduce the size of large shuffles.

Spark uses at least 16 bytes per row for a string column, even for a single '*', which is the value
of most CPE fields. The encoding is lossless: two keys are equal only if all their fields are equal,
including nulls.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    replace,
    substring_index,
)

_SEPARATOR = ":"
_ESCAPES = {"%": "%25", _SEPARATOR: "%3A"}
_NULL_TOKEN = "%00"


def encode_key(fields: Iterable[str]) -> Column:
    """Encode the columns as a colon-separated key with one percent-encoded token per field."""

    def encode_field(field: Column) -> Column:
        for char, escaped in _ESCAPES.items():
            field = replace(field, lit(char), lit(escaped))
        return coalesce(field, lit(_NULL_TOKEN))

    return join_tokens(encode_field(col(field)) for field in fields)


def join_tokens(tokens: Iterable[Column]) -> Column:
    """Concatenate already encoded tokens or partial keys into one key."""
    return concat_ws(_SEPARATOR, *tokens)


def key_prefix(key: Column, num_fields: int) -> Column:
    """Return the key truncated to its first `num_fields` fields."""
    return substring_index(key, _SEPARATOR, num_fields)


def key_token(key: Column, index: int) -> Column:
    """Return the encoded token at the zero-based `index`."""
    return substring_index(key_prefix(key, index + 1), _SEPARATOR, -1)


def decode_key(key: Column, fields: Iterable[str]) -> list[Column]:
    """Decode a key built by `encode_key(fields)` into its original columns."""

    def decode_token(token: Column) -> Column:
        token = nullif(token, lit(_NULL_TOKEN))
        for char, escaped in reversed(_ESCAPES.items()):
            token = replace(token, lit(escaped), lit(char))
        return token

    return [
        decode_token(key_token(key, i)).alias(field) for i, field in enumerate(fields)
    ]
