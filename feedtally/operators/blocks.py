"""Blocking helpers for name searches: compare query and dictionary names only within a block.

A search assigns each name a few `block` keys, chosen so that every true match shares at least one.
Its entries have one row per name and key, with `is_listed` marking the dictionary side. Common
suffixes like '_firmware' produce oversized blocks, whose names are compared under finer keys instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, least

from feedtally.operators.joins import join_skewed_lookup, disable_broadcast
from feedtally.operators.unions import union_with_label
from feedtally.session import repartition_for_parallelism

# A block is oversized if both of its sides have more names than this.
LARGE_BLOCK_THRESHOLD = 64


def union_sides(query_names: DataFrame, dict_names: DataFrame) -> DataFrame:
    """Union the query and dictionary names, and repartition them for parallel key generation."""
    return repartition_for_parallelism(
        union_with_label({False: query_names, True: dict_names}, "is_listed"),
        *query_names.columns,
    )


def compute_block_sizes(entries: DataFrame) -> DataFrame:
    """Count query (`left_rows`) and dictionary (`right_rows`) names per `block` that has both."""
    sizes = entries.groupBy("block").agg(
        count_if(~col("is_listed")).alias("left_rows"),
        count_if("is_listed").alias("right_rows"),
    )
    return sizes.filter(smaller_side_count() > 0)


def with_block_sizes(entries: DataFrame) -> DataFrame:
    """Add the block sizes that `tiled_join` needs, keeping only blocks with names on both sides."""
    return join_skewed_lookup(
        entries, disable_broadcast(compute_block_sizes(entries)), ["block"]
    )


def smaller_side_count() -> Column:
    """Return the number of names on the smaller side of an entry's block."""
    return least("left_rows", "right_rows")


def split_sides(entries: DataFrame, *cols: str) -> tuple[DataFrame, DataFrame]:
    """Split into query and dictionary entries, prefixing the latter's `cols` with 'dict_'."""
    dict_entries = entries.filter("is_listed").withColumnsRenamed(
        {name: f"dict_{name}" for name in cols}
    )
    return entries.filter("NOT is_listed").drop("is_listed"), dict_entries.drop(
        "is_listed"
    )
