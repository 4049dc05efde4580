"""Incremental updates by key, with a cost that scales with batch size rather than table size.

The table is hash-partitioned by key, so an update reads and rewrites only the buckets containing
its keys. The bucket count scales with the square root of the row count to keep both the number and
size of buckets manageable: each time the table quadruples, one update doubles the bucket count.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, pmod, xxhash64

from feedtally.session import create_empty_df
from feedtally.storage.scratch import materialize_measuring
from feedtally.storage.warehouse import BUCKET_COLUMN, TransactionId, StagedRows, Table


class AffectedBuckets:
    """The buckets of `table` that contain the keys in `batch`, valid for a single update.

    `batch` is materialized for reuse. `stored` holds all existing rows in the affected buckets,
    including those with other keys. A new table uses the batch's schema. If the batch contains only
    keys, pass the approximate number of rows to be written as `estimated_rows`.
    """

    def __init__(
        self,
        table: Table,
        key: Sequence[str],
        batch: DataFrame,
        estimated_rows: int = 0,
    ):
        self._table, self._key = table, list(key)
        layout = table.properties()
        self._buckets = layout.get("buckets", 1)
        self._rows = layout.get("rows", 0)
        self.batch, metrics = materialize_measuring(
            batch,
            table.root.spark,
            rows=count("*"),
            buckets=collect_set(self._bucket()),
        )
        self._touched = metrics["buckets"]
        target_buckets = (
            1
            << (
                isqrt(self._rows + max(metrics["rows"], estimated_rows)) // 16
            ).bit_length()
        )
        if not layout or target_buckets > self._buckets:
            self._buckets = target_buckets
            self._touched = None
        if table.exists():
            self.stored = table.read(self._touched)
        else:
            self.stored = create_empty_df(table.root.spark, batch.schema)

    def unseen(self) -> DataFrame:
        """Return the batch rows whose key is not yet in the table."""
        return self.batch.join(self.stored, self._key, "left_anti").select(
            *self.batch.columns
        )

    def replace(self, rows: DataFrame, txn_id: TransactionId | None = None) -> None:
        """Overwrite the affected buckets with `rows`, whose keys must be in `stored` or `batch`."""
        if self._table.has(txn_id):
            return
        staged, row_count = self._stage(rows, txn_id)
        if self._touched is None:
            staged.replace_table(buckets=self._buckets, rows=row_count)
        else:
            unaffected_count = (
                self._rows - self._rows * len(self._touched) // self._buckets
            )
            staged.replace_partitions(
                self._touched, buckets=self._buckets, rows=unaffected_count + row_count
            )

    def append(self, rows: DataFrame, txn_id: TransactionId | None = None) -> None:
        """Append `rows` without rewriting `stored`, unless the table is being rebucketed."""
        if self._touched is None:
            self.replace(self.stored.unionByName(rows), txn_id)
        elif not self._table.has(txn_id):
            staged, row_count = self._stage(rows.select(*self.stored.columns), txn_id)
            staged.append(buckets=self._buckets, rows=self._rows + row_count)

    def add(self, txn_id: TransactionId | None = None) -> None:
        """Add the batch's non-key columns to the stored totals and delete all-zero rows."""
        value_columns = [
            column for column in self.batch.columns if column not in self._key
        ]
        grouped = self.stored.unionByName(self.batch).groupBy(*self._key)
        totals_df = grouped.agg(
            *(F.sum(column).alias(column) for column in value_columns)
        )
        self.replace(
            totals_df.filter(" OR ".join(f"{column} != 0" for column in value_columns)),
            txn_id,
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self._key), self._buckets).cast("int")

    def _stage(
        self, rows: DataFrame, txn_id: TransactionId | None
    ) -> tuple[StagedRows, int]:
        observation = Observation()
        bucketed_df = rows.withColumn(BUCKET_COLUMN, self._bucket()).hint(
            "rebalance", BUCKET_COLUMN
        )
        observed_df = bucketed_df.observe(observation, count("*").alias("rows"))
        return (
            self._table.stage(observed_df, BUCKET_COLUMN, txn_id),
            observation.get["rows"],
        )
