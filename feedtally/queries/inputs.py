"""Prepare the input tables for jobs, as per-feed DataFrames or as files in landing folders."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedtally.operators.revisions import get_current_revisions
from feedtally.schemas import CVE, DICT
from feedtally.session import run_concurrently
from feedtally.sources.files import land_archives, list_files
from feedtally.sources.tables import read_name_tables, read_table
from feedtally.storage.scratch import create_scratch_folder

# Arrival-time cutoffs that split the input into three batches for incremental jobs.
BATCH_CUTOFFS = (datetime(2015, 1, 1, tzinfo=UTC), datetime(2020, 1, 1, tzinfo=UTC))

# Downloads before this cutoff belong to the first delivery; the rest belong to the second.
SECOND_DELIVERY_CUTOFF = datetime(2023, 2, 15, tzinfo=UTC)


def read_names_by_feed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the name tables, keyed by feed."""
    return dict(zip((DICT, CVE), read_name_tables(spark, data_dir)))


def read_current_revisions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read `columns`, which may include `base_score`, from each CVE's current revision."""
    records = read_table(spark, data_dir, "cve_records").select(
        "*", "impact.base_score"
    )
    return get_current_revisions(records, *columns)


def create_landing_folders(spark: SparkSession, *feeds: str) -> dict[str, str]:
    """Create an empty landing folder for each feed."""
    return {feed: create_scratch_folder(spark, f"{feed}-files").uri for feed in feeds}


def write_landing_files(
    spark: SparkSession, data_dir: str, folders: dict[str, str], condition: Column
) -> None:
    """Write the downloads matching `condition` to each feed's landing folder."""
    writes = [
        partial(
            land_archives,
            read_table(spark, data_dir, f"{feed}_archives").filter(condition),
            folder,
        )
        for feed, folder in folders.items()
    ]
    run_concurrently(spark, writes)


def stage_feeds(spark: SparkSession, data_dir: str, *feeds: str) -> dict[str, str]:
    """Stage all downloads as files and return the landing folders, keyed by feed."""
    folders = create_landing_folders(spark, *feeds)
    write_landing_files(spark, data_dir, folders, lit(True))
    return folders


def stage_and_list_files(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Stage all downloads of one feed and return the file listing."""
    return list_files(spark, stage_feeds(spark, data_dir, feed)[feed])
