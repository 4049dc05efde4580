"""Ingestion queries that scan, load, audit and reload downloaded archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count

from feedtally.functions.names import Dialect
from feedtally.functions.variants import json_array, json_string
from feedtally.operators.audits import audit_members
from feedtally.operators.findings import (
    WARNINGS,
    ScanOptions,
    parse_name_rows,
    scan_feed,
    filter_by_reason,
)
from feedtally.operators.unions import union_with_label
from feedtally.plans.load import load_feeds, validate_feeds
from feedtally.plans.resume import load_new_archives, write_new_archives
from feedtally.plans.yearly import MENTIONS_TABLE, load_items, refresh_years
from feedtally.queries.inputs import (
    SECOND_DELIVERY_CUTOFF,
    write_landing_files,
    stage_feeds,
    stage_and_list_files,
    create_landing_folders,
)
from feedtally.schemas import CVE, DICT, NAME_TABLES, TRIPLE
from feedtally.sources.archives import ALL_CONTAINERS
from feedtally.sources.cve_feed import explode_root_nodes, scan_items
from feedtally.sources.dictionary_feed import scan_dictionary
from feedtally.sources.files import list_files
from feedtally.storage.warehouse import Warehouse

_RECENT_YEARS = range(2018, 2023)


def load_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zipped XML dictionaries into `tbl_cpe` and return that table."""
    warehouse = Warehouse.scratch(spark)
    load_feeds(warehouse, stage_feeds(spark, data_dir, DICT))
    return warehouse.read(NAME_TABLES[DICT])


def load_cve_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mentions from the zipped yearly feeds into `tbl_cpe_from_cve` and return it."""
    warehouse = Warehouse.scratch(spark)
    load_feeds(warehouse, stage_feeds(spark, data_dir, CVE))
    return warehouse.read(NAME_TABLES[CVE])


def put_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds in one run and return the status and row counts of every downloaded file."""
    load_log = load_feeds(
        Warehouse.scratch(spark), stage_feeds(spark, data_dir, DICT, CVE)
    )
    return load_log.select(
        "feed", "archive_id", "file_name", "status", "rows_loaded", "names_rejected"
    )


def resume_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per archive and product after a load is interrupted, resumed and rerun.

    The first run processes the first delivery and stops before marking the yearly feeds complete.
    """
    warehouse = Warehouse.scratch(spark)
    folders = create_landing_folders(spark, DICT, CVE)
    is_first_delivery = col("fetched_at") < SECOND_DELIVERY_CUTOFF
    write_landing_files(spark, data_dir, folders, is_first_delivery)
    write_new_archives(warehouse, folders)[DICT].record()

    write_landing_files(spark, data_dir, folders, ~is_first_delivery)
    load_new_archives(warehouse, folders)
    load_new_archives(warehouse, folders)

    all_names = union_with_label(
        {feed: warehouse.read(NAME_TABLES[feed]) for feed in folders}, "feed"
    )
    return all_names.groupBy("feed", "archive_id", *TRIPLE).agg(
        count("*").alias("row_count")
    )


def reload_feed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per year and product after a second delivery refreshes recent years."""
    warehouse = Warehouse.scratch(spark)
    first_folders = create_landing_folders(spark, CVE)
    second_folders = create_landing_folders(spark, CVE)
    is_first_delivery = col("fetched_at") < SECOND_DELIVERY_CUTOFF
    write_landing_files(spark, data_dir, first_folders, is_first_delivery)
    refresh_years(warehouse, first_folders[CVE])
    write_landing_files(spark, data_dir, second_folders, ~is_first_delivery)
    refreshed_years = refresh_years(
        warehouse, second_folders[CVE], ScanOptions(years=_RECENT_YEARS)
    )
    return (
        warehouse.read(MENTIONS_TABLE)
        .groupBy("feed_year", *TRIPLE)
        .agg(count("*").alias("mentions"))
        .withColumn("refreshed", col("feed_year").isin(refreshed_years))
    )


def feed_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per warning for empty feeds and unusual configuration nodes in CVE archives."""
    warnings = filter_by_reason(
        scan_feed(CVE, stage_and_list_files(spark, data_dir, CVE)), WARNINGS
    )
    return warnings.select("archive_id", "feed_year", "item_pos", "root_pos", "reason")


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both feeds and return every document, item and name that a load would reject."""
    errors = validate_feeds(
        Warehouse.scratch(spark), stage_feeds(spark, data_dir, DICT, CVE)
    )
    return errors.select("feed", "archive_id", "item_pos", "reason", "uri")


def zip_member_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each ZIP file's member: its integrity, size, digest and any original it duplicates."""
    folders = stage_feeds(spark, data_dir, DICT, CVE)
    files_by_feed = {
        feed: list_files(spark, folder) for feed, folder in folders.items()
    }
    return audit_members(union_with_label(files_by_feed, "feed"))


def cve_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per vulnerability item from ZIP, gzip and uncompressed files."""
    return load_items(Warehouse.scratch(spark), stage_feeds(spark, data_dir, CVE)[CVE])


def dictionary_xml_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw names from every ZIP, gzip and uncompressed dictionary download."""
    raw_names = scan_dictionary(
        stage_and_list_files(spark, data_dir, DICT), ALL_CONTAINERS
    )
    return raw_names.select("archive_id", "uri").dropna(subset="uri")


def cve_root_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operator, child count and match count of each CVE configuration root node."""
    root = col("root")
    roots = explode_root_nodes(scan_items(stage_and_list_files(spark, data_dir, CVE)))
    return roots.withColumns(
        {
            "operator": json_string(root, "$.operator"),
            "child_count": array_size(json_array(root, "$.children")),
            "match_count": array_size(json_array(root, "$.cpe_match")),
        }
    ).drop("root")


def yearly_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mentions of all years directly from the archives, with a `feed_year` column."""
    return parse_name_rows(
        scan_feed(CVE, stage_and_list_files(spark, data_dir, CVE)),
        Dialect.COMPAT,
        "feed_year",
    )
