"""Incremental jobs that merge a batch into stored tables instead of rebuilding them.

Each job is idempotent, and reads and rewrites only the buckets that contain the batch's keys.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    when,
)
from pyspark.sql.types import StructType

from feedtally.operators.configurations import with_mentioned_names
from feedtally.operators.names import with_triples
from feedtally.operators.revisions import (
    ENTRY_ORDER,
    REVISION_ORDER,
    get_current_revisions,
)
from feedtally.operators.unions import union_with_label
from feedtally.plans.keyed import Upsert
from feedtally.schemas import CVE, DICT, TRIPLE
from feedtally.session import run_concurrently
from feedtally.sources.entries import parse_entries
from feedtally.storage.buckets import AffectedBuckets
from feedtally.storage.scratch import materialize, scratch_scope
from feedtally.storage.warehouse import TransactionId, Warehouse

# Description prefix that marks a withdrawn vulnerability.
REJECTED_MARKER = "** REJECT **"

VULNERABILITIES = "vulnerabilities"
ENTRIES = "dictionary_entries"
MENTIONS = "current_mentions"
ENTRY_QUARANTINE = "entry_quarantine"
MENTION_CHANGES = "mention_changes"
PRODUCT_COUNTS = "product_counts"
_MERGED_NAMES = "product_counts_merged_names"

_FEED_PRODUCT_KEY = ("feed", *TRIPLE)


@scratch_scope()
def merge_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert vulnerability revisions, handling late arrivals, duplicates and withdrawals."""
    columns = (
        "cve_id",
        "record_id",
        "feed_year",
        "modified_at",
        "description",
        "impact.base_score",
    )
    _build_revision_upsert(warehouse, VULNERABILITIES, records.select(*columns)).store()


def read_vulnerabilities(warehouse: Warehouse) -> DataFrame:
    """Read the merged vulnerabilities, excluding withdrawn ones.

    Withdrawals remain in the table as tombstones so that older revisions cannot be reinserted.
    """
    is_withdrawn = col("description").startswith(REJECTED_MARKER).eqNullSafe(True)
    return warehouse.read(VULNERABILITIES).filter(~is_withdrawn)


@scratch_scope()
def merge_entries(warehouse: Warehouse, entries: DataFrame) -> None:
    """Parse and upsert dictionary entries by name, quarantining each unnamed entry only once."""
    attribute_columns = ("title", "deprecated", "reference_count")
    raw_entries = entries.select(*ENTRY_ORDER, "entry_xml")
    batch = materialize(parse_entries(raw_entries, "uri", *attribute_columns, "fault"))

    def upsert_entries() -> None:
        named_entries = batch.dropna(subset="uri").select(
            "uri", "entry_id", "modified_at", *attribute_columns
        )
        Upsert(warehouse.table(ENTRIES), ["uri"], ENTRY_ORDER, named_entries).store()

    def quarantine_entries() -> None:
        rejected = batch.dropna(subset="fault").select(
            "entry_id", col("fault").alias("reason")
        )
        table = warehouse.table(ENTRY_QUARANTINE)
        buckets = AffectedBuckets(table, ["entry_id"], rejected.distinct())
        buckets.append(buckets.unseen())

    run_concurrently(warehouse.spark, [upsert_entries, quarantine_entries])


def read_dictionary_entries(warehouse: Warehouse) -> DataFrame:
    """Read the merged dictionary, which has one row per name."""
    return warehouse.read(ENTRIES)


@scratch_scope()
def start_mentions(warehouse: Warehouse, records: DataFrame) -> None:
    """Initialize the mentions table for `merge_mentions` from the current revisions."""
    current_revisions = with_mentioned_names(
        get_current_revisions(records, *REVISION_ORDER, "nodes")
    )
    warehouse.table(MENTIONS).recreate(current_revisions.schema)
    _build_revision_upsert(warehouse, MENTIONS, current_revisions).store()


@scratch_scope()
def merge_mentions(
    warehouse: Warehouse, records: DataFrame, delivery: TransactionId
) -> DataFrame:
    """Upsert revisions into the mentions table, and log and return the changes in mention counts.

    The change log is written first, with `delivery` as its transaction ID, so a merge retried
    after a failure logs its changes exactly once.
    """
    change_log = warehouse.table(MENTION_CHANGES)
    delivery_label = _transaction_label(delivery)
    batch = with_mentioned_names(records.select("cve_id", *REVISION_ORDER, "nodes"))
    upsert = _build_revision_upsert(warehouse, MENTIONS, batch)
    sign = col("sign")
    old_count = col("old_count")
    new_count = col("new_count")
    change_type = (
        when(old_count == 0, "insert")
        .when(new_count == 0, "delete")
        .otherwise("update")
    )
    changes = (
        upsert.changes()
        .select(sign, "cve_id", explode("uris").alias("uri"))
        .groupBy("cve_id", "uri")
        .agg(
            count_if(sign < 0).alias("old_count"), count_if(sign > 0).alias("new_count")
        )
        .filter(old_count != new_count)
        .select("cve_id", "uri", change_type.alias("change_type"), old_count, new_count)
    )
    change_log.append(changes.withColumn("delivery", delivery_label), delivery)
    upsert.store()
    return change_log.read().filter(col("delivery") == delivery_label).drop("delivery")


def read_current_mentions(warehouse: Warehouse) -> DataFrame:
    """Return the current `mentions` count per `cve_id` and `uri`."""
    mentions = warehouse.read(MENTIONS).select("cve_id", explode("uris").alias("uri"))
    return mentions.groupBy("cve_id", "uri").agg(count("*").alias("mentions"))


@scratch_scope()
def start_product_counts(warehouse: Warehouse, names: Mapping[str, DataFrame]) -> None:
    """Initialize the table for `merge_names` with a `row_count` per feed and product."""
    all_names = union_with_label(
        {feed: df.select(*TRIPLE) for feed, df in names.items()}, "feed"
    )
    counts = _build_product_counts(all_names, lit(""))
    counts_table = warehouse.table(PRODUCT_COUNTS)
    # Recreating the tables clears the history of previously merged deliveries.
    warehouse.table(_MERGED_NAMES).recreate(StructType.fromDDL("name_id bigint"))
    counts_table.recreate(counts.schema)
    buckets = AffectedBuckets(counts_table, _FEED_PRODUCT_KEY, counts)
    buckets.append(buckets.batch)


@scratch_scope()
def merge_names(
    warehouse: Warehouse, names: DataFrame, delivery: TransactionId
) -> DataFrame:
    """Add logged names to the product counts and return all products with this merge's `outcome`.

    Each `name_id` is counted once, even if it reappears in a later delivery.
    """
    counts_table = warehouse.table(PRODUCT_COUNTS)
    merged_ids_table = warehouse.table(_MERGED_NAMES)
    delivery_label = _transaction_label(delivery)
    if not merged_ids_table.has(delivery):
        valid_names = with_triples(names.filter(col("feed").isin(DICT, CVE)))
        distinct_names = valid_names.select("name_id", *_FEED_PRODUCT_KEY).distinct()
        id_buckets = AffectedBuckets(merged_ids_table, ["name_id"], distinct_names)
        new_names = materialize(id_buckets.unseen())
        count_buckets = AffectedBuckets(
            counts_table,
            _FEED_PRODUCT_KEY,
            _build_product_counts(new_names, delivery_label),
        )
        combined_counts = union_with_label(
            {False: count_buckets.stored, True: count_buckets.batch}, "is_new"
        )
        counts = combined_counts.groupBy(*_FEED_PRODUCT_KEY).agg(
            F.sum("row_count").alias("row_count"),
            min_by("first_delivery", "is_new").alias("first_delivery"),
            max_by("last_delivery", "is_new").alias("last_delivery"),
        )
        count_buckets.replace(counts, delivery)
        id_buckets.append(new_names.select("name_id"), delivery)

    outcome = (
        when(col("first_delivery") == delivery_label, "inserted")
        .when(col("last_delivery") == delivery_label, "updated")
        .otherwise("kept")
    )
    return counts_table.read().select(
        *_FEED_PRODUCT_KEY, "row_count", outcome.alias("outcome")
    )


def stored_products(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the merged products, keyed by feed."""
    products = warehouse.read(PRODUCT_COUNTS)
    return {
        feed: products.filter(col("feed") == feed).select(*TRIPLE)
        for feed in (DICT, CVE)
    }


def _build_product_counts(names: DataFrame, delivery_label: Column) -> DataFrame:
    counts = names.groupBy(*_FEED_PRODUCT_KEY).agg(count("*").alias("row_count"))
    return counts.withColumns(
        {"first_delivery": delivery_label, "last_delivery": delivery_label}
    )


def _build_revision_upsert(
    warehouse: Warehouse, table_name: str, batch: DataFrame
) -> Upsert:
    return Upsert(warehouse.table(table_name), ["cve_id"], REVISION_ORDER, batch)


def _transaction_label(delivery: TransactionId) -> Column:
    return lit(f"{delivery.source}/{delivery.number}")
