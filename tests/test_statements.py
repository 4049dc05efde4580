"""Tests that each query with a reference SQL statement matches that statement's DuckDB result."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedtally.queries.statements import statements
from tests.support import assert_same_rows, get_query, collect_ordered_rows, run_sql

STATEMENTS = statements()


def get_column_types(table):
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, STATEMENTS[name])
    actual = get_query(name)(spark, data_dir).toArrow()
    assert expected.num_rows
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)


def test_listings_and_tied_counts_are_sorted_in_byte_order(spark, tmp_path):
    # UTF-16 ordering would sort the character above U+FFFF before the full-width letter.
    vendors = ["", "Zed", "acme", "\uff21", "\U0001f600"]
    listing = [(part, vendor, "one") for part in "ao" for vendor in vendors]
    listing.append(("o", vendors[-1], "two"))
    columns = dict(zip(("part", "vendor", "product"), zip(*reversed(listing * 2))))
    pq.write_table(pa.table(columns), tmp_path / "cpe_mentions.parquet")
    assert (
        collect_ordered_rows(get_query("product_listing")(spark, tmp_path)) == listing
    )
    ranking = [
        ("o", vendors[-1], 2),
        *((part, vendor, 1) for part, vendor, _ in listing[:-2]),
    ]
    assert collect_ordered_rows(get_query("ranked_counts")(spark, tmp_path)) == ranking
