"""Streaming jobs over CVE revisions with the `cve_records` schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    explode,
    expr,
    lit,
    substring_index,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedtally.functions.names import decode_triple_key
from feedtally.operators.configurations import (
    explode_mentioned_products,
    with_mentioned_triples,
)
from feedtally.operators.membership import PRODUCT_KEY, semi_join
from feedtally.operators.revisions import REVISION_ORDER
from feedtally.plans.keyed import Upsert
from feedtally.schemas import TRIPLE
from feedtally.storage.buckets import AffectedBuckets
from feedtally.storage.scratch import materialize, scratch_scope
from feedtally.storage.warehouse import TransactionId, Warehouse
from feedtally.streaming.runner import AVAILABLE_NOW, Trigger, start

ALERTS = "unlisted_alerts"
VENDOR_COUNTS = "live_vendor_counts"
_LISTED = "listed_products"
_PRODUCT_COUNTS = "live_product_counts"
_REVISIONS = "live_revisions"

_VENDOR_KEY = ("part", "vendor")


@scratch_scope()
def store_listed_products(warehouse: Warehouse, dictionary_df: DataFrame) -> None:
    """Store the dictionary's distinct products as the lookup table for `alert_on_unlisted`.

    Do not call this while that job is running.
    """
    table = warehouse.table(_LISTED)
    products_df = dictionary_df.select(*PRODUCT_KEY).distinct()
    table.recreate(products_df.schema)
    buckets = AffectedBuckets(table, PRODUCT_KEY, products_df)
    buckets.append(buckets.batch)


def alert_on_unlisted(
    records: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append one alert per CVE and triple whose product was not stored by `store_listed_products`.

    Mentions of listed products are filtered out first. The alerts table is the job's only state.
    """
    listed_table = warehouse.table(_LISTED)
    if not listed_table.exists():
        raise FileNotFoundError("call store_listed_products before starting the alerts")
    mentions_df = explode_mentioned_products(records.select("cve_id", "nodes"))
    alerts_table = warehouse.table(ALERTS).ensure(mentions_df.schema)

    def write_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        batch_mentions_df = materialize(batch_df, warehouse.spark)
        unlisted_df = AffectedBuckets(
            listed_table, PRODUCT_KEY, batch_mentions_df.select(*PRODUCT_KEY).distinct()
        ).unseen()
        alert_buckets = AffectedBuckets(
            alerts_table,
            mentions_df.columns,
            semi_join(batch_mentions_df, unlisted_df).distinct(),
        )
        alert_buckets.append(alert_buckets.unseen(), txn_id)

    return [start(mentions_df, warehouse, ALERTS, write_batch, trigger)]


def count_current(
    records: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Maintain `cves` and `products` counts per part and vendor from each CVE's latest revision.

    A newer revision retracts the contribution of the one it replaces. The resulting deltas are
    applied to the CVE counts per product and per vendor, and rows that reach zero are deleted.
    Unchanged CVEs are never recounted.
    """

    def write_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        revision_upsert = Upsert(
            warehouse.table(_REVISIONS), ["cve_id"], REVISION_ORDER, batch_df
        )
        deltas_df = materialize(_compute_count_deltas(revision_upsert.changes()))
        product_deltas_df = deltas_df.dropna(subset="product")
        product_buckets = AffectedBuckets(
            warehouse.table(_PRODUCT_COUNTS), TRIPLE, product_deltas_df
        )
        vendor_deltas_df = _compute_vendor_deltas(
            deltas_df.filter("product IS NULL"), product_buckets
        )
        # Write each table after those that depend on its old rows, so the batch is safe to replay.
        AffectedBuckets(
            warehouse.table(VENDOR_COUNTS), _VENDOR_KEY, vendor_deltas_df
        ).add(txn_id)
        product_buckets.add(txn_id)
        revision_upsert.store(txn_id)

    parsed_df = with_mentioned_triples(
        records.select("cve_id", *REVISION_ORDER, "nodes")
    )
    return [start(parsed_df, warehouse, _REVISIONS, write_batch, trigger)]


def _compute_count_deltas(changes_df: DataFrame) -> DataFrame:
    """Return the nonzero `cves` deltas per triple and per vendor. Vendor rows have a null product."""
    vendor_keys = transform("triples", lambda triple: substring_index(triple, ":", 2))
    keys_df = changes_df.select(
        "sign", explode(array_union("triples", vendor_keys)).alias("key")
    )
    deltas_df = (
        keys_df.groupBy("key").agg(F.sum("sign").alias("cves")).filter("cves != 0")
    )
    return deltas_df.select(*decode_triple_key(col("key")), "cves")


def _compute_vendor_deltas(
    cve_deltas_df: DataFrame, product_buckets: AffectedBuckets
) -> DataFrame:
    """Return per-vendor deltas for `cves` and `products` (products with at least one CVE)."""
    previous_counts_df = product_buckets.stored.withColumnRenamed("cves", "before")
    product_delta = (
        when(col("before").isNull(), 1).when(expr("before + cves = 0"), -1).otherwise(0)
    )
    product_deltas_df = product_buckets.batch.join(
        previous_counts_df, list(TRIPLE), "left"
    ).select(*_VENDOR_KEY, lit(0).alias("cves"), product_delta.alias("products"))
    deltas_by_vendor = product_deltas_df.union(
        cve_deltas_df.select(*_VENDOR_KEY, "cves", lit(0))
    ).groupBy(*_VENDOR_KEY)
    return deltas_by_vendor.agg(
        F.sum("cves").alias("cves"), F.sum("products").alias("products")
    )
