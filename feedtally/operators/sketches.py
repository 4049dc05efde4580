"""Compact, mergeable sketches of the name tables and the estimates derived from them."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    pmod,
    sequence,
    struct,
    theta_intersection_agg,
    theta_sketch_agg,
    theta_sketch_estimate,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from feedtally.operators.joins import join_skewed_lookup
from feedtally.schemas import CVE, DICT, MATCH_KEYS, NAME_FIELDS, TRIPLE

# 2^14 registers or hashes per sketch: 0.8% standard error, and (nearly) exact at lower cardinality.
_LOG_SKETCH_SIZE = 14

_CATALOG_KEYS = {
    "vendor_count": ("vendor",),
    "product_count": ("vendor", "product"),
    "name_count": NAME_FIELDS,
}

# Bloom filter sizing: 2.7 bytes per product, with a false positive rate of about 1 in 500.
_PRODUCTS_PER_WORD = 3
_BITS_PER_PRODUCT = 7
_WORDS_PER_SHARD = 64


def catalog_sketches(names: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row count and HyperLogLog sketches of vendors, products and names per group."""
    sketches = (
        hll_sketch_agg(_fingerprint(columns), _LOG_SKETCH_SIZE).alias(measure)
        for measure, columns in _CATALOG_KEYS.items()
    )
    return names.groupBy(*by).agg(count("*").alias("row_count"), *sketches)


def estimate_catalog_sizes(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge `catalog_sketches` grouped by the `by` columns and estimate their distinct counts."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _CATALOG_KEYS
    )
    return sketches.groupBy(*by).agg(F.sum("row_count").alias("row_count"), *estimates)


def key_sketches(names: DataFrame) -> DataFrame:
    """Build a theta `sketch` of the table's distinct keys for each `match_key`."""
    sketches = (
        theta_sketch_agg(_fingerprint(columns), _LOG_SKETCH_SIZE).alias(key)
        for key, columns in MATCH_KEYS.items()
    )
    return names.agg(*sketches).unpivot([], list(MATCH_KEYS), "match_key", "sketch")


def estimate_key_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate per-feed and shared key counts from `key_sketches` labelled by `source`."""

    def estimate_key_count(feed: str) -> Column:
        return F.max(when(col("source") == feed, theta_sketch_estimate("sketch")))

    overlap = theta_sketch_estimate(theta_intersection_agg("sketch"))
    return sketches.groupBy("match_key").agg(
        estimate_key_count(DICT).alias("dict_keys"),
        estimate_key_count(CVE).alias("cve_keys"),
        least(overlap, estimate_key_count(DICT), estimate_key_count(CVE)).alias(
            "shared_keys"
        ),
    )


def find_heavy_hitter_products(
    mentions: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find product names with at least `min_share` of all rows, in one pass and bounded memory.

    There are no false negatives, and nothing below `min_share - max_error` is reported. A
    frequent-items sketch that tracks k items has a count error below 3 / k of the rows, which here
    is at most half of `max_error`.
    """
    items_tracked = math.ceil(6 / max_error)
    max_results = math.ceil(1 / (min_share - max_error))
    top_k = call_function(
        "approx_top_k",
        col("product"),
        lit(max_results),
        lit(max(items_tracked, max_results)),
    )
    return (
        mentions.agg(count("*").alias("total"), top_k.alias("top"))
        .select("total", inline_outer("top"))
        .filter(col("count") >= (min_share - max_error / 2) * col("total"))
        .select(col("item").alias("product"), col("count").alias("mentions"))
    )


def rows_per_product_percentiles(
    names: DataFrame, by: Sequence[str], percents: Sequence[int] = (50, 75, 90, 99)
) -> DataFrame:
    """Estimate each percentile `pct` of rows per triple by group, within a 0.01% rank error."""
    percentiles = percentile_approx(
        "count", [percent / 100 for percent in percents], 10_000
    )
    return (
        names.groupBy(*dict.fromkeys([*by, *TRIPLE]))
        .count()
        .groupBy(*by)
        .agg(count("*").alias("products"), percentiles.alias("values"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(percents)), "values")).alias(
                "pct", "value"
            ),
        )
        .select(*by, "pct", "products", col("value").alias("rows_per_product"))
    )


def build_product_bloom_filter(dictionary: DataFrame) -> DataFrame:
    """Build a Bloom filter of the listed product names, as rows of `shards`, `shard` and `words`.

    The filter grows with the dictionary, so it is a table that is built by aggregation and probed
    with a join. No single process has to hold all of it in memory.
    """
    products = dictionary.select("product").distinct()
    num_shards = max(
        1, math.ceil(products.count() / (_PRODUCTS_PER_WORD * _WORDS_PER_SHARD))
    )
    slots = sequence(lit(0), lit(_WORDS_PER_SHARD - 1))
    words = transform(
        slots, lambda slot: coalesce(try_element_at("filled", slot), lit(0))
    )
    return (
        products.withColumns(_bloom_filter_address(num_shards))
        .groupBy("shard", "slot")
        .agg(bit_or("bits").alias("bits"))
        .groupBy("shard")
        .agg(map_from_entries(collect_list(struct("slot", "bits"))).alias("filled"))
        .select(
            lit(num_shards).cast("long").alias("shards"), "shard", words.alias("words")
        )
    )


def find_definitely_unlisted(mentions: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the product names that the Bloom filter rules out, with their number of `mentions`."""
    first_shard = bloom_filter.select("shards").first()
    address = _bloom_filter_address(first_shard["shards"] if first_shard else 1)
    products = (
        mentions.groupBy("product")
        .agg(count("*").alias("mentions"))
        .withColumns(address)
    )
    bits = col("bits")
    maybe_listed = get("words", col("slot")).bitwiseAND(bits).eqNullSafe(bits)
    unlisted = join_skewed_lookup(products, bloom_filter, ["shard"], "left").filter(
        ~maybe_listed
    )
    return unlisted.select("product", "mentions")


def _fingerprint(columns: Sequence[str]) -> Column:
    # Each column is hashed with its length and seeds the next, so column boundaries affect the hash.
    return xxhash64(*columns)


def _bloom_filter_address(num_shards: int) -> dict[str, Column]:
    """Return the Bloom filter shard, word index and bitmask expressions for `product`."""

    def hash_to_bucket(salt: str, num_buckets: int) -> Column:
        return pmod(xxhash64(lit(salt), "product"), lit(num_buckets))

    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, hash_to_bucket(f"bit {n}", 64).cast("int"))
        for n in range(_BITS_PER_PRODUCT)
    )
    return {
        "shard": hash_to_bucket("shard", num_shards),
        "slot": hash_to_bucket("slot", _WORDS_PER_SHARD).cast("int"),
        "bits": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
    }
