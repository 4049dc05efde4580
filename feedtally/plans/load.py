"""The 'put' job: load folders of downloaded files into the two name tables.

In addition to its name table, each feed gets `<feed>_load_log` with one row per file and
`<feed>_quarantine` with one row per error. The yearly feeds also get `cve_notices`.
"""

import logging
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, count_if, lit, when

from feedtally.operators.findings import (
    CONTENT_ERRORS,
    ERRORS,
    WARNINGS,
    ScanOptions,
    build_load_log,
    parse_name_rows,
    scan_feed,
    filter_by_reason,
)
from feedtally.operators.unions import union_all
from feedtally.schemas import CVE, NAME_TABLES
from feedtally.session import run_concurrently
from feedtally.sources.archives import LOADED
from feedtally.sources.files import list_files
from feedtally.storage.scratch import materialize_measuring, scratch_scope
from feedtally.storage.warehouse import Warehouse

MISSING_YEAR = "missing_year"
NOTICES_TABLE = "cve_notices"
VALIDATION_TABLE = "validation_quarantine"

_MAX_ERRORS_SHOWN = 5
_log = logging.getLogger(__name__)


class FeedError(Exception):
    """Raised in strict mode when input is invalid or missing."""


@scratch_scope()
def load_feeds(
    warehouse: Warehouse,
    folders: Mapping[str, str],
    options: ScanOptions = ScanOptions(),
    strict: bool = False,
) -> DataFrame:
    """Overwrite the tables of each feed in `folders` and return the load log.

    `folders` maps 'dict', 'cve' or both to the folder with that feed's files. Invalid input is
    quarantined and the rest is loaded; with `strict`, any error, a missing year or a missing
    dictionary raises `FeedError` instead. No table changes until all of them are written.
    """
    spark = warehouse.spark
    scans = [
        partial(_scan_and_validate_feed, spark, feed, folder, options, strict)
        for feed, folder in folders.items()
    ]
    feed_tables = run_concurrently(spark, scans)
    warehouse.replace_all(
        {name: df for tables in feed_tables for name, df in tables.items()}
    )
    return union_all(warehouse.read(f"{feed}_load_log") for feed in folders)


@scratch_scope()
def validate_feeds(
    warehouse: Warehouse,
    folders: Mapping[str, str],
    options: ScanOptions = ScanOptions(),
    strict: bool = False,
) -> DataFrame:
    """Store and return the content errors in readable documents, without loading the feeds.

    With `strict`, any content error raises `FeedError` after the validation table is written.
    """
    spark = warehouse.spark
    findings = union_all(
        scan_feed(feed, list_files(spark, path), options)
        for feed, path in folders.items()
    )
    warehouse.table(VALIDATION_TABLE).replace(
        filter_by_reason(findings, CONTENT_ERRORS)
    )
    errors = warehouse.read(VALIDATION_TABLE)
    if strict:
        _raise_on_errors(errors)
    return errors


def build_feed_tables(
    feed: str, findings: DataFrame, options: ScanOptions
) -> dict[str, DataFrame]:
    """Build a feed's output tables from its scan findings, keyed by table name."""
    tables = {
        NAME_TABLES[feed]: parse_name_rows(findings, options.dialect, "archive_id"),
        f"{feed}_load_log": build_load_log(findings),
        f"{feed}_quarantine": filter_by_reason(findings, ERRORS),
    }
    return (
        tables | {NOTICES_TABLE: filter_by_reason(findings, WARNINGS)}
        if feed == CVE
        else tables
    )


def _scan_and_validate_feed(
    spark: SparkSession, feed: str, folder: str, options: ScanOptions, strict: bool
) -> dict[str, DataFrame]:
    """Scan a feed once, check that it is complete, and return its output tables."""
    is_loaded = col("status") == LOADED
    findings, metrics = materialize_measuring(
        scan_feed(feed, list_files(spark, folder), options),
        faults=count_if(col("kind").isin(*ERRORS)),
        files=count_if(is_loaded),
        years=collect_set(when(is_loaded, col("feed_year"))),
    )
    tables = build_feed_tables(feed, findings, options)
    tables[NAME_TABLES[feed]] = tables[NAME_TABLES[feed]].drop("archive_id")
    if metrics["faults"]:
        if strict:
            _raise_on_errors(tables[f"{feed}_quarantine"])
        _log.warning(
            "%d faults in %s go to %s_quarantine", metrics["faults"], folder, feed
        )

    if feed == CVE:
        missing_years = sorted(set(options.years) - set(metrics["years"]))
        if missing_years:
            _warn_or_raise(
                f"no usable archive in {folder} for the years {missing_years}", strict
            )
        missing_years_df = spark.createDataFrame(
            pa.table({"feed_year": pa.array(missing_years, pa.int32())})
        )
        tables[NOTICES_TABLE] = tables[NOTICES_TABLE].unionByName(
            missing_years_df.withColumns(
                {"feed": lit(CVE), "reason": lit(MISSING_YEAR)}
            ),
            allowMissingColumns=True,
        )
    elif not metrics["files"]:
        _warn_or_raise(f"no sound dictionary in {folder}", strict)
    return tables


def _warn_or_raise(message: str, strict: bool) -> None:
    if strict:
        raise FeedError(message)
    _log.warning(message)


def _raise_on_errors(errors: DataFrame) -> None:
    message = concat_ws(": ", "path", "reason", "uri", "detail").alias("text")
    first_errors = errors.select(message).orderBy("text").take(_MAX_ERRORS_SHOWN)
    if first_errors:
        raise FeedError(
            "the feeds have faults, among them:\n"
            + "\n".join(row.text for row in first_errors)
        )
