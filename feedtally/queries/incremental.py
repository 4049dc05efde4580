"""Queries that maintain tables incrementally by merging one batch at a time."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedtally.functions.times import period_conditions
from feedtally.plans import merges
from feedtally.queries.inputs import BATCH_CUTOFFS, read_names_by_feed
from feedtally.sources.tables import read_table
from feedtally.storage.warehouse import TransactionId, Warehouse

# The mentions table is initialized from the revisions received before this cutoff.
_MENTIONS_STORED_AT = datetime(2018, 1, 1, tzinfo=UTC)


def upsert_cve_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late, duplicate and withdrawal revisions and return the current vulnerabilities."""
    warehouse = Warehouse.scratch(spark)
    for batch in _split_into_batches(
        read_table(spark, data_dir, "cve_records"), BATCH_CUTOFFS
    ):
        merges.merge_records(warehouse, batch)
    return merges.read_vulnerabilities(warehouse)


def upsert_dictionary_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dictionary entries and return one typed row per name."""
    warehouse = Warehouse.scratch(spark)
    for batch in _split_into_batches(
        read_table(spark, data_dir, "dict_entries"), BATCH_CUTOFFS
    ):
        merges.merge_entries(warehouse, batch)
    return merges.read_dictionary_entries(warehouse)


def merge_mention_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later revisions into the stored mentions and return the change log."""
    warehouse = Warehouse.scratch(spark)
    initial_batch, update_batch = _split_into_batches(
        read_table(spark, data_dir, "cve_records"), [_MENTIONS_STORED_AT]
    )
    merges.start_mentions(warehouse, initial_batch)
    return merges.merge_mentions(warehouse, update_batch, TransactionId("cve_records"))


def merge_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the name log into the product counts and return the products of both feeds."""
    warehouse = Warehouse.scratch(spark)
    merges.start_product_counts(warehouse, read_names_by_feed(spark, data_dir))
    return merges.merge_names(
        warehouse, read_table(spark, data_dir, "cpe_names"), TransactionId("cpe_names")
    )


def _split_into_batches(
    rows: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    return map(rows.where, period_conditions(col("received_at"), cutoffs))
