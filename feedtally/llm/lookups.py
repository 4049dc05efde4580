"""Join narrow lookup tables to documents, avoiding a shuffle of large texts where possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count

from feedtally.operators.joins import join_skewed_lookup
from feedtally.storage.scratch import materialize_measuring

# Broadcast lookup tables with up to this many rows to avoid shuffling the texts.
BROADCAST_FACTS = 1_000_000


def join_by_size(
    docs: DataFrame, facts: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join the narrow lookup table `facts` to `docs`, choosing the strategy by its row count.

    Tables too large to broadcast use a single shuffle join that splits hot keys.
    """
    lookup_df, metrics = materialize_measuring(facts, facts=count("*"))
    if metrics["facts"] <= BROADCAST_FACTS:
        return docs.join(broadcast(lookup_df), list(on), how)
    return join_skewed_lookup(docs, lookup_df, on, how)
