"""Upserts into tables that store the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from feedtally.operators.revisions import get_latest_by_key
from feedtally.storage.buckets import AffectedBuckets
from feedtally.storage.warehouse import TransactionId, Table


class Upsert:
    """A batch upsert into a table that keeps the row with the highest `order_by` values per `key`.

    Late, out-of-order and duplicate rows are supported. Only the buckets containing the batch's
    keys are read and rewritten.
    """

    def __init__(
        self,
        table: Table,
        key: Sequence[str],
        order_by: Sequence[str],
        batch: DataFrame,
    ):
        self._key, self._order = list(key), order_by
        self._touched = AffectedBuckets(
            table, key, get_latest_by_key(batch, key, order_by)
        )

    def changes(self) -> DataFrame:
        """Return the rows the batch adds, with a `sign` of 1, and those they replace, with -1.

        The result must be evaluated before calling `store`.
        """
        batch = self._touched.batch
        stored = self._touched.stored
        row = struct(*batch.columns)
        sort_key = struct(*self._order)
        joined = batch.select(
            *self._key, row.alias("new"), sort_key.alias("rank")
        ).join(
            stored.select(*self._key, row.alias("old"), sort_key.alias("to_beat")),
            self._key,
            "left",
        )
        upserts = joined.filter("to_beat IS NULL OR rank > to_beat")
        deltas = upserts.selectExpr("stack(2, 1, new, -1, old) AS (sign, row)")
        return deltas.filter("row IS NOT NULL").select("sign", "row.*")

    def store(self, transaction_id: TransactionId | None = None) -> None:
        """Insert the batch's new keys and update those for which it has a newer row."""
        combined = self._touched.stored.unionByName(self._touched.batch)
        self._touched.replace(
            get_latest_by_key(combined, self._key, self._order), transaction_id
        )
