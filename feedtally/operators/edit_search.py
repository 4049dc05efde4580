"""Edit-distance search over a vendor's product names, using blocking to avoid comparing all pairs.

Each dictionary name is split into `max_edits + 1` segments, so a matching query name contains at
least one segment unchanged and near its original position (Pass-Join: Li, Deng, Wang and Feng,
VLDB 2011). The segments are the blocking keys. Names in large blocks are keyed by their deletion
variants instead, which two names share only if they are similar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    inline,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from feedtally.operators.blocks import (
    LARGE_BLOCK_THRESHOLD,
    union_sides,
    split_sides,
    smaller_side_count,
    with_block_sizes,
)
from feedtally.operators.joins import tiled_join, disable_broadcast
from feedtally.schemas import VENDOR_PRODUCT
from feedtally.session import repartition_for_parallelism
from feedtally.storage.scratch import materialize_measuring

# The name length that `LARGE_BLOCK_THRESHOLD` is calibrated for. Longer names have many more
# deletion variants, so pairwise comparison stays cheaper up to larger block sizes.
_TYPICAL_LENGTH = 8


def find_within_edit_distance(
    queries: DataFrame,
    dictionary: DataFrame,
    max_edits: int,
    block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Pair each query `product` with every `dict_product` of its `vendor` within `max_edits`.

    `distance` is the Levenshtein distance of the pair.
    """
    block_keys = when(col("is_listed"), _index_segment_keys(max_edits))
    block_keys = block_keys.otherwise(_probe_segment_keys(max_edits))
    entries = with_block_sizes(
        union_sides(queries, dictionary).select("*", inline(block_keys))
    )
    deletion_cost = F.pow(col("listed_length") / _TYPICAL_LENGTH, max_edits)
    is_large_block = smaller_side_count() > deletion_cost * block_threshold
    entries, metrics = materialize_measuring(entries, crowded=count_if(is_large_block))

    small_blocks = entries.filter(~is_large_block).drop("listed_length")
    pairs = tiled_join(*split_sides(small_blocks, "product"), ["block", "vendor"])
    if metrics["crowded"]:
        pairs = pairs.unionByName(
            _join_on_deletion_variants(entries.filter(is_large_block), max_edits)
        )

    distance = levenshtein("product", "dict_product", max_edits)
    scored_pairs = pairs.select(
        *VENDOR_PRODUCT, "dict_product", distance.alias("distance")
    )
    return scored_pairs.filter(col("distance") >= 0).distinct()


def _index_segment_keys(max_edits: int) -> Column:
    length = F.length("product")
    return transform(
        sequence(lit(0), lit(max_edits)),
        lambda index: _segment_key(length, index, lit(0), max_edits + 1),
    )


def _probe_segment_keys(max_edits: int) -> Column:
    # At least one unchanged segment has no more edits before it than segments before it, and
    # likewise after it. Those edits shift the segment and change the length of the name.
    probes = [
        [index, shift, shift + suffix_delta]
        for index in range(max_edits + 1)
        for shift in range(-index, index + 1)
        for suffix_delta in range(index - max_edits, max_edits - index + 1)
    ]

    def build_probe_key(probe: Column) -> Column:
        index = probe[0]
        shift = probe[1]
        length_delta = probe[2]
        return _segment_key(
            F.length("product") - length_delta, index, shift, max_edits + 1
        )

    return transform(lit(probes), build_probe_key)


def _segment_key(
    length: Column, index: Column, shift: Column, num_segments: int
) -> Column:
    """Build the blocking key for segment `index` of a name of `length`, offset by `shift`."""
    start, end = (
        (length * boundary / num_segments).cast("int")
        for boundary in (index, index + 1)
    )
    segment = substring("product", start + shift + 1, end - start)
    block = xxhash64("vendor", length, index, segment)
    return struct(block.alias("block"), length.alias("listed_length"))


def _join_on_deletion_variants(entries: DataFrame, max_edits: int) -> DataFrame:
    names = repartition_for_parallelism(
        entries.select(*VENDOR_PRODUCT, "is_listed").distinct(), *VENDOR_PRODUCT
    )
    variants = names.withColumns({"rest": col("product"), "at": lit(1)})
    for _ in range(max_edits):
        # Deletions are applied left to right. Deleting past the end of the string is a no-op.
        variants = variants.withColumn(
            "at", explode(sequence("at", F.length("rest") + 1))
        )
        variants = variants.withColumn("rest", overlay("rest", lit(""), "at", 1))
    keyed = variants.select(*names.columns, xxhash64("rest").alias("block"))
    queries, dictionary = split_sides(keyed, "product")
    return queries.join(disable_broadcast(dictionary), ["block", "vendor"])
