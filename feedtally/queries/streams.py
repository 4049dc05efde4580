"""Queries that replay an input table through a streaming job and return its output table.

The input arrives in three batches, and the job is stopped and resumed between them.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedtally.functions.times import period_conditions
from feedtally.queries.inputs import (
    BATCH_CUTOFFS,
    write_landing_files,
    create_landing_folders,
)
from feedtally.schemas import CVE
from feedtally.sources.tables import read_table
from feedtally.storage.warehouse import Warehouse
from feedtally.streaming import archives, names, records
from feedtally.streaming.replay import await_all, replay

_DOWNLOAD_CUTOFFS = (datetime(2023, 2, 1, tzinfo=UTC), datetime(2023, 3, 1, tzinfo=UTC))


def stream_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest yearly archives as they arrive in a landing folder and return their mentions."""
    warehouse = Warehouse.scratch(spark)
    folders = create_landing_folders(spark, CVE)
    for batch_filter in period_conditions(col("fetched_at"), _DOWNLOAD_CUTOFFS):
        write_landing_files(spark, data_dir, folders, batch_filter)
        await_all(archives.load_arriving_archives(folders[CVE], warehouse))
    archives.quarantine_empty_files(folders[CVE], warehouse)
    return warehouse.read(archives.MENTIONS)


def stream_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's products, each emitted once when first seen."""
    warehouse = _run_replay(spark, data_dir, "cpe_names", names.announce_products)
    return warehouse.read(names.ANNOUNCEMENTS)


def stream_vendor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CVE product counts by part and vendor, updated incrementally as names arrive."""
    warehouse = _run_replay(spark, data_dir, "cpe_names", names.report_vendors)
    return warehouse.read(names.VENDOR_REPORT)


def stream_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name, product and late-arrival counts by feed and publication week."""
    warehouse = _run_replay(spark, data_dir, "cpe_names", names.count_weeks)
    return warehouse.read(names.WEEKLY_ACTIVITY)


def stream_listing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mentions joined to dictionary listings of the same name within 30 days."""
    warehouse = _run_replay(spark, data_dir, "cpe_names", names.pair_listings)
    return warehouse.read(names.LISTING_PAIRS)


def stream_unlisted_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming CVEs that mention products missing from the dictionary."""
    warehouse = Warehouse.scratch(spark)
    records.store_listed_products(
        warehouse, read_table(spark, data_dir, "cpe_dictionary")
    )
    job = partial(records.alert_on_unlisted, warehouse=warehouse)
    replay(read_table(spark, data_dir, "cve_records"), BATCH_CUTOFFS, job)
    return warehouse.read(records.ALERTS)


def stream_current_cve_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CVE counts by vendor, updated incrementally as revisions add and retract mentions."""
    warehouse = _run_replay(spark, data_dir, "cve_records", records.count_current)
    return warehouse.read(records.VENDOR_COUNTS)


def _run_replay(
    spark: SparkSession, data_dir: str, table: str, job: Callable
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    replay(
        read_table(spark, data_dir, table),
        BATCH_CUTOFFS,
        partial(job, warehouse=warehouse),
    )
    return warehouse
