"""Parse CPE 2.3 names into fields and format fields back into names."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    split,
    substring_index,
)

from feedtally.schemas import NAME_FIELDS, TRIPLE

NAME_PREFIX = "cpe:2.3:"
PREFIX_TOKENS = 2
NAME_TOKENS = PREFIX_TOKENS + len(NAME_FIELDS)

# Matches a colon and the next token. Possessive quantifiers avoid stack overflows on long names.
_TOKEN_PATTERN = r"(?s):((?:[^:\\]++|\\.?)*+)"


class Dialect(StrEnum):
    """Rules for splitting a CPE name into fields.

    `COMPAT` matches the stored name tables: it splits on every colon, escaped or not, and swaps
    the two target fields. `SPEC` follows the CPE naming specification in both respects.
    """

    COMPAT = "compat"
    SPEC = "spec"

    @property
    def field_order(self) -> tuple[str, ...]:
        """The column name for each token after the prefix, in token order."""
        if self is Dialect.SPEC:
            return NAME_FIELDS
        swapped = {"target_sw": "target_hw", "target_hw": "target_sw"}
        return tuple(swapped.get(field, field) for field in NAME_FIELDS)


def tokenize_name(uri: Column, dialect: Dialect = Dialect.COMPAT) -> Column:
    """Split a CPE name into tokens, preserving empty tokens and backslashes."""
    if Dialect(dialect) is Dialect.SPEC:
        return regexp_extract_all(concat(lit(":"), uri), lit(_TOKEN_PATTERN), 1)
    return split(uri, ":")


def has_all_fields(uri: Column, dialect: Dialect = Dialect.COMPAT) -> Column:
    """Check whether a CPE name has a token for every field. The prefix is not validated."""
    if Dialect(dialect) is Dialect.SPEC:
        return array_size(tokenize_name(uri, dialect)) >= NAME_TOKENS
    # Truncating at the colon before the last field changes the name only if that colon exists.
    return substring_index(uri, ":", NAME_TOKENS - 1) != uri


def tokens_to_fields(tokens: Column, dialect: Dialect = Dialect.COMPAT) -> list[Column]:
    """Map the tokens of a valid CPE name to the eleven field columns."""
    order = Dialect(dialect).field_order
    return [
        get(tokens, PREFIX_TOKENS + order.index(field)).alias(field)
        for field in NAME_FIELDS
    ]


def triple_key(uri: Column) -> Column:
    """Extract the 'part:vendor:product' key from a valid CPE name.

    Arrays store triples in this form because Spark's set operations hash strings but compare
    structs pairwise.
    """
    prefixed_triple = substring_index(uri, ":", PREFIX_TOKENS + len(TRIPLE))
    return substring_index(prefixed_triple, ":", -len(TRIPLE))


def decode_triple_key(key: Column, prefix: str = "") -> list[Column]:
    """Split a `triple_key` into part, vendor and product columns, named with `prefix`."""
    tokens = split(key, ":")
    return [get(tokens, i).alias(prefix + field) for i, field in enumerate(TRIPLE)]


def product_of(uri: Column) -> Column:
    """Extract the product field from a valid CPE name."""
    return substring_index(triple_key(uri), ":", -1)


def format_name(dialect: Dialect = Dialect.COMPAT) -> Column:
    """Rebuild the CPE name from the eleven field columns."""
    return concat(lit(NAME_PREFIX), concat_ws(":", *Dialect(dialect).field_order))
