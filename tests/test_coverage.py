"""CPE names are compared field by field, regardless of field contents."""

from collections import Counter
from itertools import product
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedtally.operators.coverage import match_key_coverage, wildcard_matches
from feedtally.schemas import MATCH_KEYS, NAME_FIELDS
from feedtally.sources.tables import TABLE_SCHEMAS
from tests.support import rows

# Synthetic values that resemble delimiters, escape sequences or missing fields.
EDGE_CASE_VALUES = [None, "", "*", ":", "*:*", "%", "%3A", "%25", "%00", "\\", "é😀 \n"]
EDGE_CASE_NAMES = [
    ("*",) * index + pair + ("*",) * (len(NAME_FIELDS) - 2 - index)
    for index in range(len(NAME_FIELDS) - 1)
    for pair in product(EDGE_CASE_VALUES, repeat=2)
]
LISTED = EDGE_CASE_NAMES[::2] + EDGE_CASE_NAMES[::5]
MENTIONED = EDGE_CASE_NAMES[::3] + EDGE_CASE_NAMES[::7]

parametrize_edge_case_tables = pytest.mark.parametrize(
    ("listed", "mentioned"),
    [(LISTED, MENTIONED), (LISTED, []), ([], MENTIONED), ([], [])],
)


def tables(spark, *datasets):
    return [
        spark.createDataFrame(data, TABLE_SCHEMAS["cpe_mentions"]) for data in datasets
    ]


def expected_matches(listed, mentioned):
    def matches(mention, name):
        optional = zip(mention[3:], name[3:])
        return mention[:3] == name[:3] and all(
            pattern in ("*", value) for pattern, value in optional
        )

    complete_names = {name for name in listed if None not in name}
    return rows(
        (*mention, count, sum(matches(mention, name) for name in complete_names))
        for mention, count in Counter(mentioned).items()
    )


@parametrize_edge_case_tables
def test_wildcard_matches_handle_edge_cases_and_duplicates(spark, listed, mentioned):
    matches_df = wildcard_matches(*tables(spark, listed, mentioned))
    assert rows(matches_df) == expected_matches(listed, mentioned)


def test_wildcard_counts_are_unaffected_by_hash_collisions(spark):
    xxhash64 = F.xxhash64
    with mock.patch.object(F, "xxhash64", lambda *columns: xxhash64(*columns) % 2):
        matches_df = wildcard_matches(*tables(spark, LISTED, MENTIONED))
    assert rows(matches_df) == expected_matches(LISTED, MENTIONED)


def test_wildcard_matches_preserve_invalid_utf8_bytes(spark):
    # Two synthetic strings containing invalid UTF-8.
    texts_df = spark.sql(
        "SELECT string(bytes) AS text FROM VALUES X'FE', X'FF' AS texts(bytes)"
    )
    names_df = texts_df.select(*(col("text").alias(field) for field in NAME_FIELDS))
    matches_df = wildcard_matches(names_df, names_df).select(
        F.hex("version"), "mentions", "dict_matches"
    )
    assert rows(matches_df) == [("FE", 1, 1), ("FF", 1, 1)]


@parametrize_edge_case_tables
def test_match_key_coverage_handles_edge_cases_and_duplicates(spark, listed, mentioned):
    def count_by_key(names, fields):
        return Counter(
            tuple(name[NAME_FIELDS.index(field)] for field in fields) for name in names
        )

    expected = []
    for source, left, right in (
        ("dict", listed, mentioned),
        ("cve", mentioned, listed),
    ):
        for match_key, fields in MATCH_KEYS.items():
            counts = count_by_key(left, fields)
            matched = [
                counts[key] for key in count_by_key(right, fields) if key in counts
            ]
            expected.append(
                (source, match_key, len(left), sum(matched), len(counts), len(matched))
            )
    assert rows(match_key_coverage(*tables(spark, listed, mentioned))) == rows(expected)
