"""Incremental load of new and changed archives that is safe to interrupt and rerun at any point.

It populates the same tables as a full load, adding `archive_id` to each row, so the reports and
comparisons can run downstream. `<feed>_load_log` records the size and modification time of each
completed file. A run first marks the archives it will read as pending, then replaces their rows,
and finally logs their status. Partial output from an interrupted run is therefore overwritten by
the next run.

A full load does not track this state, so the first incremental run after one rereads every file.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from feedtally.operators.findings import ScanOptions, scan_feed
from feedtally.operators.membership import semi_join, anti_join
from feedtally.plans.load import build_feed_tables
from feedtally.plans.statistics import build_products, stored_names, write_reports
from feedtally.schemas import CVE, NAME_TABLES, PRODUCT_TABLES
from feedtally.session import run_concurrently
from feedtally.sources.files import list_files
from feedtally.storage.buckets import AffectedBuckets
from feedtally.storage.scratch import materialize, materialize_measuring, scratch_scope
from feedtally.storage.warehouse import Warehouse

_ARCHIVE_KEY = ["archive_id"]
_FILE_VERSION_KEY = [*_ARCHIVE_KEY, "path", "size", "modified_ns"]


class PendingLoad(NamedTuple):
    """An uncommitted feed load: `archives` is the number written; `record` marks them complete."""

    archives: int = 0
    record: Callable[[], None] = lambda: None


@scratch_scope()
def load_new_archives(
    warehouse: Warehouse,
    folders: Mapping[str, str],
    options: ScanOptions = ScanOptions(),
    forget_missing: bool = False,
) -> int:
    """Load the new and changed archives of each feed in `folders` and return their count.

    Rows from files no longer in the folder are retained unless `forget_missing` is set.
    """
    pending_loads = write_new_archives(
        warehouse, folders, options, forget_missing
    ).values()
    run_concurrently(warehouse.spark, [load.record for load in pending_loads])
    return sum(load.archives for load in pending_loads)


@scratch_scope()
def sync_downloads(
    warehouse: Warehouse,
    folders: Mapping[str, str],
    options: ScanOptions = ScanOptions(),
) -> int:
    """Sync the tables and reports with `folders` and return the number of changed archives.

    The product tables and reports are always rebuilt, since an earlier run may have failed before
    updating them.
    """
    changed_count = load_new_archives(warehouse, folders, options, forget_missing=True)
    tables = {feed: NAME_TABLES[feed] for feed in folders}
    build_products(warehouse, stored_names(warehouse, tables))
    if CVE in folders:
        write_reports(warehouse, warehouse.read(PRODUCT_TABLES[CVE]))
    return changed_count


def write_new_archives(
    warehouse: Warehouse,
    folders: Mapping[str, str],
    options: ScanOptions = ScanOptions(),
    forget_missing: bool = False,
) -> dict[str, PendingLoad]:
    """Write each feed's names, errors and warnings without marking the load as complete."""
    writes = [
        partial(_write_feed, warehouse, feed, folder, options, forget_missing)
        for feed, folder in folders.items()
    ]
    return dict(zip(folders, run_concurrently(warehouse.spark, writes)))


def _write_feed(
    warehouse: Warehouse,
    feed: str,
    folder: str,
    options: ScanOptions,
    forget_missing: bool,
) -> PendingLoad:
    log_name = f"{feed}_load_log"
    log_table = warehouse.table(log_name)
    is_resumed = bool(log_table.properties())
    files = materialize(list_files(warehouse.spark, folder))
    outdated_archives, archive_metrics = materialize_measuring(
        _find_outdated_archives(
            files, log_table.read() if is_resumed else None, forget_missing
        ),
        archives=count("*"),
        logged=count_if("is_logged"),
    )
    if is_resumed and not archive_metrics["archives"]:
        return PendingLoad()

    outdated_archives = outdated_archives.select(*_ARCHIVE_KEY)
    findings, scan_metrics = materialize_measuring(
        scan_feed(feed, semi_join(files, outdated_archives, _ARCHIVE_KEY), options),
        rows=count("*"),
    )
    tables = build_feed_tables(feed, findings, options)
    load_log = tables.pop(log_name).join(
        files.select(*_FILE_VERSION_KEY), [*_ARCHIVE_KEY, "path"]
    )

    def write_table(
        name: str, df: DataFrame, has_old_rows: bool = archive_metrics["logged"] > 0
    ) -> None:
        table = warehouse.table(name)
        if not table.properties():
            table.recreate(df.schema)
        incoming_row_count = scan_metrics["rows"] if name == NAME_TABLES[feed] else 0
        buckets = AffectedBuckets(
            table, _ARCHIVE_KEY, outdated_archives, incoming_row_count
        )
        if has_old_rows:
            buckets.replace(
                anti_join(buckets.stored, outdated_archives, _ARCHIVE_KEY).unionByName(
                    df
                )
            )
        else:
            buckets.append(df)

    write_table(
        log_name,
        load_log.limit(0).unionByName(outdated_archives, allowMissingColumns=True),
    )
    run_concurrently(
        warehouse.spark, [partial(write_table, *table) for table in tables.items()]
    )
    return PendingLoad(
        archive_metrics["archives"],
        partial(write_table, log_name, load_log, has_old_rows=True),
    )


def _find_outdated_archives(
    files: DataFrame, load_log: DataFrame | None, forget_missing: bool
) -> DataFrame:
    """Return new, changed and pending archives, plus deleted ones if `forget_missing` is set.

    Only archives flagged `is_logged` can have existing rows in the tables.
    """
    if load_log is None:
        return files.selectExpr(*_ARCHIVE_KEY, "false AS is_logged").distinct()
    file_versions = files.withColumn("is_present", lit(True)).join(
        load_log.select(*_FILE_VERSION_KEY, "status", lit(True).alias("is_logged")),
        _FILE_VERSION_KEY,
        "full",
    )
    is_outdated = col("status").isNull() | (
        col("is_present").isNull() & lit(forget_missing)
    )
    archives = file_versions.groupBy(*_ARCHIVE_KEY).agg(
        bool_or(is_outdated).alias("is_outdated"),
        bool_or("is_logged").alias("is_logged"),
    )
    return archives.filter("is_outdated").drop("is_outdated")
