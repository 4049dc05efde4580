"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from feedtally.session import apply_required_settings, repartition_for_parallelism

# Rows per side of a tile. One task generates all pairs in a tile without splitting it further.
TILE_ROWS = 512


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to `lookup`, which has few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits the skewed partitions of `df`. Splitting requires both sides to come directly from a
    shuffle, which Spark skips for a lookup that was just grouped by the join key. Also joining on
    the key's hash forces that shuffle, and lets the sort-merge join compare numbers before strings.
    """
    apply_required_settings(df.sparkSession)
    key_hash = xxhash64(*on)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup.withColumn("_key_hash", key_hash), ["_key_hash", *on], how
    )
    return joined.select(*dict.fromkeys(df.columns + joined.columns[1:]))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for exploded data, which Spark estimates at its pre-explode size."""
    return df.hint("merge")


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join for keys with many rows on both sides, returning all pairs.

    Both sides must have `left_rows` and `right_rows`, the row counts per join key. Each key's pairs
    are split into tiles of about `TILE_ROWS` squared and distributed across the cluster. Small keys
    fit in one tile, so their rows are not replicated.
    """

    def count_tiles(count_col: str) -> Column:
        return ceil(col(count_col) / TILE_ROWS)

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tile_id = pmod(xxhash64(*df.columns), count_tiles(f"{side}_rows"))
        other_tile_ids = sequence(lit(0), count_tiles(f"{other_side}_rows") - 1)
        replicated = (
            df.filter((col("left_rows") > 0) & (col("right_rows") > 0))
            .withColumn(f"{side}_tile", tile_id)
            .withColumn(f"{other_side}_tile", explode(other_tile_ids))
        )
        return repartition_for_parallelism(
            replicated.drop("left_rows", "right_rows"), *join_keys
        )

    join_keys = [*on, "left_tile", "right_tile"]
    pairs = assign_tiles(left, "left", "right").join(
        disable_broadcast(assign_tiles(right, "right", "left")), join_keys
    )
    return pairs.drop("left_tile", "right_tile")
