"""Normalization, tokenization and n-grams for names and free text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    size,
    split,
    substring,
    transform,
    translate,
    try_divide,
)

from feedtally.functions.arrays import let, one_based_indices

# Escape and separator characters that are ignored when comparing names.
_IGNORED_NAME_CHARS = "\\_-. "


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(name: Column) -> Column:
    """Lowercase ASCII letters and remove backslashes, underscores, hyphens, dots and spaces."""
    return translate(
        name, string.ascii_uppercase + _IGNORED_NAME_CHARS, string.ascii_lowercase
    )


def trigrams(name: Column) -> Column:
    """Return the distinct code point trigrams of the ASCII-lowercased name, without padding."""

    def extract_trigrams(lowercased: Column) -> Column:
        starts = one_based_indices(length(lowercased) - 2)
        return array_distinct(
            transform(starts, lambda pos: substring(lowercased, pos, 3))
        )

    return let(ascii_lower(name), extract_trigrams)


def trigram_codes(name: Column) -> Column:
    """Encode a name's `trigrams` as longs. This is lossless: three code points fit in 63 bits."""

    def encode_trigrams(code_points: Column) -> Column:
        def pack_trigram(first: Column, i: Column) -> Column:
            second = get(code_points, i + 1)
            third = get(code_points, i + 2)
            return shiftleft(first, 42) + shiftleft(second, 21) + third

        return array_distinct(array_compact(transform(code_points, pack_trigram)))

    return let(
        transform(split(ascii_lower(name), ""), lambda c: F.ascii(c).cast("long")),
        encode_trigrams,
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard index of two deduplicated arrays, or null if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return try_divide(intersection_size, size(left) + size(right) - intersection_size)


def words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words. Null text returns an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)


def unigrams_and_bigrams(text: Column) -> Column:
    """Return the distinct word unigrams and bigrams of a text."""

    def build_ngrams(tokens: Column) -> Column:
        bigrams = transform(
            tokens, lambda word, i: concat_ws(" ", word, get(tokens, i + 1))
        )
        return array_union(tokens, bigrams)

    return let(words(text), build_ngrams)
