"""Incremental token totals by source, language and tokenizer version, built from signed deltas.

Totals are additive, so applying a batch never rescans the corpus and only rewrites the affected
buckets. Totals and their batch ids are committed atomically, which makes batch replays idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from feedtally.llm.tokenizing import Tokenizer, token_count
from feedtally.storage.buckets import AffectedBuckets
from feedtally.storage.scratch import scratch_scope
from feedtally.storage.warehouse import TransactionId, Table

ROLLUP_KEYS = ("source", "lang", "tokenizer_version")

_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, documents bigint, tokens bigint"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add each document's token count (`tokens`) and the `tokenizer_version` used."""
    return docs.withColumns(
        {
            "tokens": token_count("text", tokenizer),
            "tokenizer_version": lit(tokenizer.version),
        }
    )


def build_insert_deltas(counts_df: DataFrame) -> DataFrame:
    """Build positive deltas from the token counts of inserted documents."""
    return _to_signed_deltas(counts_df, 1)


def build_delete_deltas(counts_df: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents from the counts they were inserted with."""
    return _to_signed_deltas(counts_df, -1)


def build_update_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Build deltas that replace old counts with new ones. Source or language may also change."""
    return build_delete_deltas(before_df).union(build_insert_deltas(after_df))


class TokenRollup:
    """Rollup table of `documents` and `tokens` totals by source, language and tokenizer version.

    A null source or language forms its own group, null counts are treated as 0, and deltas are not
    deduplicated. Batches may arrive out of order, so a total can be temporarily negative when a
    delete precedes its insert. Groups whose totals are both 0 are omitted. Concurrent writers are
    not supported.
    """

    def __init__(self, table: Table):
        self._table = table.ensure(StructType.fromDDL(_TOTALS_SCHEMA))

    @scratch_scope()
    def commit(self, deltas_df: DataFrame, batch: str | TransactionId) -> bool:
        """Apply a batch of deltas idempotently. Return False if it was already committed.

        `batch` is any unique name. Streams pass `TransactionId(name, batch_id)` instead, for which
        only the latest batch id is stored. An empty batch is recorded but leaves totals unchanged.
        """
        txn_id = TransactionId(batch) if isinstance(batch, str) else batch
        if self._table.has(txn_id):
            return False
        sums = (F.sum(metric).alias(metric) for metric in ("documents", "tokens"))
        AffectedBuckets(
            self._table, ROLLUP_KEYS, deltas_df.groupBy(*ROLLUP_KEYS).agg(*sums)
        ).add(txn_id)
        return True

    def totals(self) -> DataFrame:
        return self._table.read()


def _to_signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    return counts_df.select(
        *(col(key).cast("string") for key in ROLLUP_KEYS),
        lit(sign).cast("bigint").alias("documents"),
        (sign * coalesce(col("tokens").cast("bigint"), lit(0))).alias("tokens"),
    )
