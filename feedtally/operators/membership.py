"""Check whether the products in one feed occur in the other feed."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, lit, octet_length

from feedtally.operators.joins import join_skewed_lookup
from feedtally.storage.scratch import materialize_measuring

# The feeds are joined on the product name alone unless the caller passes a stricter key.
PRODUCT_KEY = ("product",)

# Broadcast key sets up to this size to avoid shuffling the much larger side of the join.
BROADCAST_THRESHOLD_BYTES = 64 << 20
_OVERHEAD_BYTES_PER_KEY = 48


class MembershipSplit(NamedTuple):
    matched: DataFrame
    unmatched: DataFrame


def semi_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Return the rows whose key occurs in `other`, unchanged and including duplicates."""
    return join_skewed_lookup(rows, other.select(*on).distinct(), on, "left_semi")


def anti_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Return the rows whose key does not occur in `other`, unchanged and including duplicates."""
    return join_skewed_lookup(rows, other.select(*on).distinct(), on, "left_anti")


def split_by_membership(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str] = PRODUCT_KEY,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> MembershipSplit:
    """Return the `semi_join` and `anti_join` results for a large table where shuffle cost dominates.

    Adaptive query execution would only detect a small key set after it had started shuffling
    `rows`. The keys are therefore materialized and sized first, in one pass over `other`. They are
    broadcast if they fit in `broadcast_bytes`, and shuffled otherwise.
    """
    key_bytes = octet_length(concat_ws("", *on)) + _OVERHEAD_BYTES_PER_KEY
    keys, metrics = materialize_measuring(
        other.select(*on).distinct(), size=F.sum(key_bytes)
    )
    if (metrics["size"] or 0) <= broadcast_bytes:
        keys = broadcast(keys)
    return MembershipSplit(
        *(join_skewed_lookup(rows, keys, on, how) for how in ("left_semi", "left_anti"))
    )


def with_listed_flag(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add a `listed` flag indicating whether the row's product is in the dictionary."""
    products = (
        dictionary.select(*PRODUCT_KEY).distinct().withColumn("listed", lit(True))
    )
    return join_skewed_lookup(rows, products, PRODUCT_KEY, "left").fillna(
        {"listed": False}
    )
