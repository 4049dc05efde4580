"""Shared streaming utilities: exactly-once writes to warehouse tables and deduplication.

Each job's checkpoint is stored in the warehouse alongside its tables. Writes are tagged with the
batch ID, so a micro-batch that Spark replays after a failure is not written twice.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtally.session import overridden, parallelism
from feedtally.storage.buckets import AffectedBuckets
from feedtally.storage.scratch import scratch_scope
from feedtally.storage.warehouse import TransactionId, Warehouse

# Keyword arguments for `DataStreamWriter.trigger`. The default processes available data and stops;
# {"processingTime": "1 minute"} keeps a job running.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    write_batch: Callable[[DataFrame, TransactionId], None],
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` for each micro-batch not yet committed.

    The last step of `write_batch` must be a write to `table_name` with the given transaction ID.
    """

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn_id = TransactionId(table_name, batch_id)
        if warehouse.table(table_name).has(txn_id):
            # Stateful operators save their state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, txn_id)

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with overridden(
        stream_df.sparkSession, _get_state_settings(stream_df.sparkSession)
    ):
        return writer.start(
            checkpointLocation=(warehouse.root / f"_streams/{table_name}").uri
        )


def start_append_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each row of `stream_df` to `table_name` exactly once."""
    target_table = warehouse.table(table_name).ensure(stream_df.schema)
    return start(stream_df, warehouse, table_name, target_table.append, trigger)


def start_upsert_stream(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    key: Sequence[str],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert a streaming aggregation into `table_name` on its grouping `key`, which must be non-null."""
    target_table = warehouse.table(table_name).ensure(aggregated_df.schema)

    def upsert_batch(updates_df: DataFrame, txn_id: TransactionId) -> None:
        buckets = AffectedBuckets(target_table, key, updates_df)
        unchanged_df = buckets.stored.join(buckets.batch, list(key), "left_anti")
        buckets.replace(buckets.batch.unionByName(unchanged_df), txn_id)

    return start(
        aggregated_df,
        warehouse,
        table_name,
        upsert_batch,
        trigger,
        output_mode="update",
    )


def deduplicate_stream(
    stream_df: DataFrame, key: Sequence[str] | None = None
) -> DataFrame:
    """Emit one row per `key` (default: all columns) in the micro-batch where it first appears.

    Duplicates can arrive years apart, so there is no watermark and every key stays in state.
    Spark sends all rows for a hot key to one task, so each Arrow batch is deduplicated before
    the shuffle.
    """
    key = list(key or stream_df.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = (
                pa.table(batch)
                .select(key)
                .append_column("_at", pa.arange(0, len(batch)))
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(first_indices["_at_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key
    )


def get_state_partition_count(warehouse: Warehouse, table_name: str) -> int:
    """Return the state partition count of the stream writing `table_name`, fixed at first start."""
    count_file = warehouse.root / f"_streams/{table_name}.partitions"
    if not count_file.exists():
        count_file.create_text(str(parallelism(warehouse.spark)))
    return int(count_file.read_text())


def _get_state_settings(spark: SparkSession) -> dict[str, object]:
    """Return the state settings, which cannot be changed after a stream first starts."""
    settings = {"spark.sql.shuffle.partitions": parallelism(spark)}
    # Default to RocksDB: without a watermark, state outgrows Spark's default on-heap store.
    return (
        settings
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        else settings | _ROCKSDB_SETTINGS
    )
