"""Deduplication of records that are redelivered on every change, keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from feedtally.sources.entries import parse_entries

# The row with the highest values in these columns is the latest. Nulls sort lowest.
REVISION_ORDER = ("modified_at", "record_id")
ENTRY_ORDER = ("modified_at", "entry_id")


def get_latest_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Nulls sort lowest.

    Uses an aggregate instead of a window, so each task shuffles one row per key even under skew.
    """
    value_columns = [column for column in df.columns if column not in key]
    latest = max_by(struct(*value_columns), struct(*order_by))
    return (
        df.groupBy(*key)
        .agg(latest.alias("_row"))
        .select(*key, "_row.*")
        .select(*df.columns)
    )


def get_current_revisions(records: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `cve_id` with the given columns of its current revision."""
    projected = records.select(*dict.fromkeys(["cve_id", *REVISION_ORDER, *columns]))
    columns_to_drop = [column for column in REVISION_ORDER if column not in columns]
    return get_latest_by_key(projected, ["cve_id"], REVISION_ORDER).drop(
        *columns_to_drop
    )


def get_current_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `uri` with the given `parse_entries` columns of its current entry."""
    parsed = parse_entries(entries.select(*ENTRY_ORDER, "entry_xml"), "uri", *columns)
    return get_latest_by_key(parsed.dropna(subset="uri"), ["uri"], ENTRY_ORDER).drop(
        *ENTRY_ORDER
    )
