"""Compare exact queries that have no reference SQL against pure Python implementations."""

import pytest

from tests import brute_force
from tests.support import assert_same_rows, get_query, rows, read_table_rows

QUERIES = [
    "load_dictionary",
    "load_cve_mentions",
    "put_feeds",
    "resume_feed_load",
    "reload_feed_years",
    "feeds_to_reports",
    "republish_reports",
    "feeds_to_coverage",
    "feed_diagnostics",
    "record_validation",
    "zip_member_scan",
    "cve_feed_scan",
    "cve_root_nodes",
    "dictionary_xml_scan",
    "yearly_union_all",
    "stream_archive_load",
    "upsert_dictionary_entries",
    "near_miss_products",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_brute_force(spark, data_dir, name):
    expected = list(getattr(brute_force, name)(data_dir))
    assert expected
    assert_same_rows(get_query(name)(spark, data_dir), expected)


def test_each_product_is_emitted_once_per_feed_with_matching_name_id(spark, data_dir):
    valid_rows = [
        row
        for row in read_table_rows(data_dir, "cpe_names")
        if brute_force.is_valid_uri(row["uri"])
    ]
    candidates = {
        (row["feed"], *brute_force.triple(row["uri"]), row["name_id"])
        for row in valid_rows
    }
    emitted = rows(get_query("stream_new_products")(spark, data_dir))
    assert set(emitted) <= candidates
    assert [row[:4] for row in emitted] == sorted({row[:4] for row in candidates})
