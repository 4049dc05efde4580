"""Queries for the overlap and differences between the dictionary and the vulnerability feeds."""

from pyspark.sql import DataFrame, SparkSession

from feedtally.operators import coverage, spelling, versions
from feedtally.operators.membership import anti_join, split_by_membership
from feedtally.operators.products import distinct_products
from feedtally.operators.relations import cluster_vendors
from feedtally.operators.unions import union_all
from feedtally.plans import worksheet
from feedtally.plans.load import load_feeds
from feedtally.plans.statistics import stored_names
from feedtally.queries.inputs import stage_feeds, read_names_by_feed
from feedtally.schemas import CVE, DICT, TRIPLE
from feedtally.sources.tables import read_name_tables
from feedtally.storage.warehouse import Warehouse

# Example ad hoc query: count each vendor's mentioned products that are missing from the dictionary.
UNLISTED_PER_VENDOR = """
    SELECT vendor, count(*) AS unlisted_products
    FROM tbl_cpe_cve LEFT ANTI JOIN tbl_cpe_dict USING (product)
    GROUP BY vendor
"""


def cve_rows_in_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mentions whose product is in the dictionary."""
    dictionary, mentions = read_name_tables(spark, data_dir)
    return split_by_membership(mentions, dictionary).matched


def cve_rows_not_in_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mentions whose product is missing from the dictionary."""
    dictionary, mentions = read_name_tables(spark, data_dir)
    return split_by_membership(mentions, dictionary).unmatched


def dict_rows_in_cve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary names whose product is mentioned by at least one vulnerability."""
    dictionary, mentions = read_name_tables(spark, data_dir)
    return split_by_membership(dictionary, mentions).matched


def dict_rows_not_in_cve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary names whose product is not mentioned by any vulnerability."""
    dictionary, mentions = read_name_tables(spark, data_dir)
    return split_by_membership(dictionary, mentions).unmatched


def cve_products_not_in_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct mentioned products that are missing from the dictionary."""
    dictionary, mentions = read_name_tables(spark, data_dir)
    return anti_join(distinct_products(mentions), dictionary)


def dict_products_not_in_cve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dictionary products that are not mentioned by any vulnerability."""
    dictionary, mentions = read_name_tables(spark, data_dir)
    return anti_join(distinct_products(dictionary), mentions)


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and products in only one feed or in both, scanning each feed once."""
    row_counts = coverage.count_rows_by_key(*read_name_tables(spark, data_dir), TRIPLE)
    return coverage.overlap_counts(row_counts.selectExpr("*", "1 AS triples"))


def coverage_worksheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both product tables and count the rows and products in only one feed or in both."""
    return worksheet.run_worksheet(
        Warehouse.scratch(spark), read_names_by_feed(spark, data_dir)
    )


def feeds_to_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds from their archives and report which feeds contain each product."""
    warehouse = Warehouse.scratch(spark)
    load_feeds(warehouse, stage_feeds(spark, data_dir, DICT, CVE))
    return worksheet.store_coverage(warehouse, stored_names(warehouse))


def adhoc_feed_sql(
    spark: SparkSession, data_dir: str, statement: str = UNLISTED_PER_VENDOR
) -> DataFrame:
    """Run one SQL statement on `tbl_cpe`, `tbl_cpe_from_cve`, `tbl_cpe_dict` and `tbl_cpe_cve`."""
    worksheet.register_views(read_names_by_feed(spark, data_dir))
    return spark.sql(statement)


def export_unlisted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mentioned names of unlisted products as dictionary XML and read them back."""
    return worksheet.export_supplement(
        Warehouse.scratch(spark), read_names_by_feed(spark, data_dir)
    )


def coverage_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's coverage of the other's products, per part and vendor."""
    return coverage.vendor_coverage(*read_name_tables(spark, data_dir))


def coverage_by_match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how coverage drops with join keys stricter than the product name."""
    return coverage.match_key_coverage(*read_name_tables(spark, data_dir))


def cross_vendor_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mentioned products that match the dictionary only under a different vendor."""
    return coverage.find_vendor_mismatches(*read_name_tables(spark, data_dir))


def missing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For listed products, return the mentioned versions that are missing from the dictionary."""
    return coverage.find_unlisted_versions(*read_name_tables(spark, data_dir))


def wildcard_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each mentioned name against the dictionary, treating its asterisks as wildcards."""
    return coverage.wildcard_matches(*read_name_tables(spark, data_dir))


def latest_version_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest listed version and latest mentioned version."""
    return versions.latest_versions(*read_name_tables(spark, data_dir))


def normalized_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match mentioned and listed products that differ only in case, escapes or separators."""
    return spelling.match_normalized_names(*read_name_tables(spark, data_dir))


def near_miss_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely typos by matching each unlisted product to its vendor's closest listed one."""
    return spelling.find_nearest_products(*read_name_tables(spark, data_dir))


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unlisted product names against the listed products of any vendor."""
    return spelling.find_similar_products(*read_name_tables(spark, data_dir))


def vendor_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendor names that are likely aliases because they share uncommon products."""
    return cluster_vendors(union_all(read_name_tables(spark, data_dir)))
