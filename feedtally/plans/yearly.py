"""Vulnerability feed tables partitioned by `feed_year`."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, when

from feedtally.operators.findings import (
    ERRORS,
    ScanOptions,
    parse_name_rows,
    scan_feed,
    filter_by_reason,
)
from feedtally.schemas import CVE
from feedtally.session import run_concurrently
from feedtally.sources.archives import ALL_CONTAINERS, SKIPPED
from feedtally.sources.cve_feed import scan_items, extract_item_fields
from feedtally.sources.files import list_files
from feedtally.storage.scratch import materialize_measuring, scratch_scope
from feedtally.storage.warehouse import Warehouse

ITEMS_TABLE = "cve_items"
MENTIONS_TABLE = "cve_mentions_by_year"
QUARANTINE_TABLE = "cve_quarantine_by_year"

_log = logging.getLogger(__name__)


@scratch_scope()
def load_items(
    warehouse: Warehouse,
    folder: str,
    options: ScanOptions = ScanOptions(containers=ALL_CONTAINERS),
) -> DataFrame:
    """Overwrite the items table with one typed row per vulnerability item and return it."""
    raw_items = scan_items(
        list_files(warehouse.spark, folder), options.years, options.containers
    )
    warehouse.table(ITEMS_TABLE).replace(
        _rebalance_by_year(extract_item_fields(raw_items)), "feed_year"
    )
    return warehouse.read(ITEMS_TABLE)


@scratch_scope()
def refresh_years(
    warehouse: Warehouse, folder: str, options: ScanOptions = ScanOptions()
) -> list[int]:
    """Overwrite the `options.years` partitions that have mentions in `folder`; return those years.

    Other partitions and their files are left untouched. The first call creates the table.
    Quarantined errors are replaced for every year scanned, even if its mentions were not.
    """
    year = col("feed_year")
    is_scanned = col("status") != SKIPPED
    findings, scan_metrics = materialize_measuring(
        scan_feed(CVE, list_files(warehouse.spark, folder), options),
        years=collect_set(when(is_scanned, year)),
        faults=count_if(col("kind").isin(*ERRORS)),
    )
    if scan_metrics["faults"]:
        _log.warning(
            "%d faults in %s go to %s", scan_metrics["faults"], folder, QUARANTINE_TABLE
        )
    tables = {
        QUARANTINE_TABLE: filter_by_reason(findings, ERRORS),
        MENTIONS_TABLE: parse_name_rows(findings, options.dialect, "feed_year"),
    }
    writes = [
        partial(warehouse.table(name).stage, _rebalance_by_year(df), "feed_year")
        for name, df in tables.items()
    ]
    staged_errors, staged_mentions = run_concurrently(warehouse.spark, writes)
    staged_errors.replace_partitions(clear=scan_metrics["years"])
    refreshed_years = staged_mentions.replace_partitions()
    return sorted(map(int, refreshed_years))


def _rebalance_by_year(df: DataFrame) -> DataFrame:
    # Avoid writing a small file per task per year. Rebalancing also splits skewed partitions.
    return df.hint("rebalance", "feed_year")
