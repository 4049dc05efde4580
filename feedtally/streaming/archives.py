"""Streaming ingestion of yearly feed archives from a landing directory.

Spark's file source would collect the full directory listing on the driver at every trigger.
Instead, tasks list the directory and append new files to an arrivals table, which the stream reads.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, substr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedtally.operators.findings import (
    ERRORS,
    ScanOptions,
    scan_feed,
    select_valid_names,
    filter_by_reason,
)
from feedtally.operators.joins import disable_broadcast
from feedtally.operators.membership import anti_join
from feedtally.schemas import CVE
from feedtally.sources.files import add_file_metadata, list_files
from feedtally.storage.folders import Location
from feedtally.storage.scratch import materialize, materialize_measuring, scratch_scope
from feedtally.storage.warehouse import TransactionId, Table, Warehouse
from feedtally.streaming.runner import AVAILABLE_NOW, Trigger, start

MENTIONS = "streamed_mentions"
QUARANTINE = "streamed_quarantine"

_MENTION_SCHEMA = "archive_id bigint, feed_year int, uri string"
_ARRIVAL_SCHEMA = "path string, size bigint"

# Matches file and directory names that Spark's readers treat as in-progress writes.
_IN_PROGRESS_PATTERN = r"/(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|\z)"

# Copied files keep their mtime, and by default Spark skips files a week older than the newest.
_UNLIMITED_FILE_AGE = "3650000d"


def load_arriving_archives(
    landing_dir: str,
    warehouse: Warehouse,
    options: ScanOptions = ScanOptions(),
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Ingest each archive in `landing_dir` exactly once: append mentions and quarantine errors.

    Empty files are skipped because they may be downloads that have just started;
    `quarantine_empty_files` handles those that remain empty. With a processing-time trigger, a
    second query polls for new files at each interval.
    """
    spark = warehouse.spark
    mentions = warehouse.table(MENTIONS)
    # Stored separately from the warehouse tables: compaction would make the stream reprocess it.
    arrivals = Table(warehouse.root / "_streams", f"{MENTIONS}.arrivals")
    if mentions.exists() and not arrivals.exists():
        raise FileNotFoundError(
            f"without {arrivals.root.uri}, archives would be loaded twice"
        )
    arrivals.ensure(StructType.fromDDL(_ARRIVAL_SCHEMA))
    mentions.ensure(StructType.fromDDL(_MENTION_SCHEMA))

    def poll_new_files(_batch_df: DataFrame, _txn_id: TransactionId) -> None:
        _record_new_files(landing_dir, arrivals)

    def write_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        findings_df = materialize(scan_feed(CVE, batch_df, options))
        warehouse.table(QUARANTINE).append(
            filter_by_reason(findings_df, ERRORS), txn_id
        )
        mentions.append(
            select_valid_names(findings_df, "archive_id", "feed_year"), txn_id
        )

    _record_new_files(landing_dir, arrivals)
    files_df = spark.readStream.load(
        arrivals.path(), "parquet", _ARRIVAL_SCHEMA, maxFileAge=_UNLIMITED_FILE_AGE
    )
    queries = [
        start(add_file_metadata(files_df), warehouse, MENTIONS, write_batch, trigger)
    ]
    if "processingTime" in trigger:
        rate_df = spark.readStream.format("rate").load()
        queries.append(
            start(rate_df, warehouse, f"{MENTIONS}.clock", poll_new_files, trigger)
        )
    return queries


def quarantine_empty_files(
    landing_dir: str, warehouse: Warehouse, options: ScanOptions = ScanOptions()
) -> None:
    """Quarantine each zero-byte archive in `landing_dir` once. Call between streaming runs."""
    quarantine = warehouse.table(QUARANTINE)
    empty_files_df = list_files(warehouse.spark, landing_dir).filter(col("size") == 0)
    if quarantine.exists():
        empty_files_df = anti_join(empty_files_df, quarantine.read(), ["archive_id"])
    quarantine.append(filter_by_reason(scan_feed(CVE, empty_files_df, options), ERRORS))


@scratch_scope()
def _record_new_files(landing_dir: str, arrivals: Table) -> None:
    """Append newly discovered, non-empty files under `landing_dir` to `arrivals`."""
    spark = arrivals.root.spark
    relative_path = substr("path", lit(len(Location(spark, landing_dir).uri) + 1))
    files_df = list_files(spark, landing_dir).filter(
        (col("size") > 0) & ~relative_path.rlike(_IN_PROGRESS_PATTERN)
    )
    # Paths compress so well that Spark would underestimate the table's size and broadcast it.
    known_files_df = disable_broadcast(arrivals.read())
    new_files_df = anti_join(files_df.select("path", "size"), known_files_df, ["path"])
    new_files_df, metrics = materialize_measuring(new_files_df, files=count("*"))
    if metrics["files"]:
        arrivals.append(new_files_df)
