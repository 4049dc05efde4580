"""Coverage metrics between the dictionary and the vulnerability feeds.

Most metrics build on `count_rows_by_key`, which counts both feeds in one aggregation. Partial
aggregation reduces even a product with a third of all rows to one row per task before the first
shuffle, and raw rows are never joined.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    min_by,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from feedtally.functions.keys import (
    join_tokens,
    decode_key,
    key_prefix,
    key_token,
    encode_key,
)
from feedtally.functions.names import product_of
from feedtally.functions.trees import extract_record_mentions
from feedtally.functions.versions import ANY, is_concrete
from feedtally.operators.configurations import parse_roots
from feedtally.operators.joins import join_skewed_lookup, disable_broadcast
from feedtally.operators.membership import PRODUCT_KEY, with_listed_flag, anti_join
from feedtally.operators.unions import union_with_label
from feedtally.schemas import CVE, DICT, MATCH_KEYS, NAME_FIELDS, TRIPLE


def count_rows_by_key(
    dictionary: DataFrame, mentions: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Count `dict_rows` and `cve_rows` for each key that occurs in either feed."""
    dict_keys = dictionary.selectExpr(*key_cols, "1 AS dict_rows", "0 AS cve_rows")
    cve_keys = mentions.selectExpr(*key_cols, "0 AS dict_rows", "1 AS cve_rows")
    return dict_keys.union(cve_keys).groupBy(*key_cols).agg(*_sum_row_counts())


def classify_product_coverage(dictionary: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count rows per triple and add a coverage `status` based on the product name alone.

    The status is 'both', 'dict_only' or 'cve_only'. Product names match across parts and vendors,
    so a 'both' row can have a count of 0 for one feed.
    """
    triple_counts = count_rows_by_key(dictionary, mentions, TRIPLE)
    status = (
        when(F.sum("cve_rows") == 0, "dict_only")
        .when(F.sum("dict_rows") == 0, "cve_only")
        .otherwise("both")
    )
    statuses = triple_counts.groupBy(*PRODUCT_KEY).agg(status.alias("status"))
    return join_skewed_lookup(triple_counts, statuses, PRODUCT_KEY, "left")


def count_rows_per_product(names_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Count the `rows` of each feed's name table by `feed` and triple."""
    triples = union_with_label(
        {feed: df.select(*TRIPLE) for feed, df in names_by_feed.items()}, "feed"
    )
    return triples.groupBy("feed", *TRIPLE).agg(count("*").alias("rows"))


def compare_coverage(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two `count_rows_per_product` snapshots as `old_rows` and `new_rows` (0 if absent).

    `old_matched` and `new_matched` flag whether the other feed had the product in that snapshot.
    """
    key_cols = ["feed", *TRIPLE]
    snapshots = {"old": old, "new": new}
    counts = (
        _sum_if(col("state") == state, "rows").alias(f"{state}_rows")
        for state in snapshots
    )
    changes = union_with_label(snapshots, "state").groupBy(*key_cols).agg(*counts)
    other_feed = when(col("feed") == DICT, CVE).otherwise(DICT).alias("feed")
    for state, df in snapshots.items():
        matches = df.select(
            other_feed, *PRODUCT_KEY, lit(True).alias(f"{state}_matched")
        )
        changes = join_skewed_lookup(
            changes, matches.distinct(), ["feed", *PRODUCT_KEY], "left"
        )
    return changes.fillna(False)


def overlap_counts(triple_counts: DataFrame) -> DataFrame:
    """Summarize the row and product overlap between the feeds as six rows of `metric` and `cnt`.

    The `dict_rows`, `cve_rows` and `triples` columns of `triple_counts` are summed per `product`.
    """
    products = triple_counts.groupBy(*PRODUCT_KEY).agg(
        *_sum_row_counts(), F.sum("triples").alias("triples")
    )
    is_listed = col("dict_rows") > 0
    is_mentioned = col("cve_rows") > 0
    totals = products.agg(
        _sum_if(~is_listed, "cve_rows").alias("cve_rows_not_in_dict"),
        _sum_if(~is_mentioned, "dict_rows").alias("dict_rows_not_in_cve"),
        _sum_if(is_listed, "cve_rows").alias("cve_rows_in_dict"),
        _sum_if(is_mentioned, "dict_rows").alias("dict_rows_in_cve"),
        _sum_if(~is_listed, "triples").alias("cve_products_not_in_dict"),
        _sum_if(~is_mentioned, "triples").alias("dict_products_not_in_cve"),
    )
    return totals.unpivot([], totals.columns, "metric", "cnt")


def vendor_coverage(dictionary: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count the products and mentions missing from the other feed, per part and vendor."""
    is_unlisted = col("status") == "cve_only"
    listed_products = col("cve_products") - col("unlisted_products")
    return (
        classify_product_coverage(dictionary, mentions)
        .groupBy("part", "vendor")
        .agg(
            count_if(col("dict_rows") > 0).alias("dict_products"),
            count_if(col("cve_rows") > 0).alias("cve_products"),
            count_if(is_unlisted).alias("unlisted_products"),
            count_if(col("status") == "dict_only").alias("unmentioned_products"),
            F.sum("cve_rows").alias("mentions"),
            _sum_if(is_unlisted, "cve_rows").alias("unlisted_mentions"),
        )
        .withColumn("listed_share", try_divide(listed_products, "cve_products"))
    )


def match_key_coverage(dictionary: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count rows and distinct keys per source and match key, in total and matched across feeds.

    Each match key is rolled up from the next stricter one, as a prefix of its `encode_key` value.
    Totals for the stricter keys are carried through each rollup, so the tables and the shuffled
    keys are read only once.
    """
    is_matched = (col("dict_rows") > 0) & (col("cve_rows") > 0)

    def build_metrics(match_key: str, feed: str) -> Column:
        row_count = col(f"{feed}_rows")
        in_scope = (col("total_of") == match_key) & (row_count > 0)
        return struct(
            lit(feed).alias("source"),
            _sum_if(in_scope, row_count).alias("total_rows"),
            _sum_if(in_scope & is_matched, row_count).alias("matched_rows"),
            _sum_if(in_scope, "keys").alias("total_keys"),
            _sum_if(in_scope & is_matched, "keys").alias("matched_keys"),
        )

    fields_coarse_to_fine = dict.fromkeys(
        field for fields in MATCH_KEYS.values() for field in fields
    )
    key = encode_key(fields_coarse_to_fine).alias("key")
    counts = count_rows_by_key(dictionary.select(key), mentions.select(key), ["key"])
    counts = counts.selectExpr("*", "string(null) AS total_of", "bigint(null) AS keys")
    for level, parent_level in pairwise([*reversed(MATCH_KEYS), None]):
        counts = _aggregate_and_roll_up(
            counts, level, len(MATCH_KEYS.get(parent_level, ()))
        )
    metrics_by_level = {
        level: counts.select(
            inline(array(build_metrics(level, DICT), build_metrics(level, CVE)))
        )
        for level in reversed(MATCH_KEYS)
    }
    return union_with_label(metrics_by_level, "match_key").select(
        "source",
        "match_key",
        "total_rows",
        "matched_rows",
        "total_keys",
        "matched_keys",
    )


def year_coverage(revisions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the vulnerabilities per `feed_year` whose mentions are fully, partly or not listed."""
    products = transform(extract_record_mentions(col("nodes"))["uri"], product_of)
    mention_counts = (
        parse_roots(revisions)
        .select("cve_id", "feed_year", explode_outer(products).alias("product"))
        .groupBy("cve_id", "feed_year", "product")
        .agg(count("product").alias("total"))
    )
    total = col("total")
    unlisted = col("unlisted")
    return (
        with_listed_flag(mention_counts, dictionary)
        .groupBy("cve_id", "feed_year")
        .agg(
            F.sum(total).alias("total"),
            _sum_if(~col("listed"), total).alias("unlisted"),
        )
        .groupBy("feed_year")
        .agg(
            count("*").alias("cves"),
            count_if(total == 0).alias("without_mentions"),
            count_if((total > 0) & (unlisted == 0)).alias("fully_listed"),
            count_if((unlisted > 0) & (unlisted < total)).alias("partly_listed"),
            count_if((total > 0) & (unlisted == total)).alias("not_listed"),
            F.sum(total).alias("mentions"),
            F.sum(unlisted).alias("unlisted_mentions"),
        )
    )


def find_vendor_mismatches(dictionary: DataFrame, mentions: DataFrame) -> DataFrame:
    """Find mentioned triples whose product is in the dictionary only under other vendors.

    `dict_vendors` counts those vendors, and `likely_vendor` is the one with the most dictionary
    rows for the product.
    """
    dict_counts = dictionary.groupBy("vendor", "product").count()
    product_vendors = dict_counts.groupBy("product").agg(
        count("*").alias("dict_vendors"),
        min_by("vendor", struct(-col("count"), "vendor")).alias("likely_vendor"),
    )
    mention_counts = mentions.groupBy(*TRIPLE).agg(count("*").alias("mentions"))
    return join_skewed_lookup(
        anti_join(mention_counts, dict_counts, ["vendor", "product"]),
        product_vendors,
        PRODUCT_KEY,
    )


def find_unlisted_versions(dictionary: DataFrame, mentions: DataFrame) -> DataFrame:
    """Find concrete mentioned versions that are missing from the dictionary for listed triples."""
    versions = count_rows_by_key(dictionary, mentions, [*TRIPLE, "version"])
    has_concrete_version = is_concrete(col("version"))
    is_listed = col("dict_rows") > 0
    listed_triples = (
        versions.filter(is_listed)
        .groupBy(*TRIPLE)
        .agg(count_if(has_concrete_version).alias("listed_versions"))
    )
    unlisted_versions = versions.filter(has_concrete_version & ~is_listed)
    return join_skewed_lookup(unlisted_versions, listed_triples, TRIPLE).select(
        *TRIPLE, "version", col("cve_rows").alias("mentions"), "listed_versions"
    )


def wildcard_matches(dictionary: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count distinct dictionary matches per distinct mentioned name, treating '*' as a wildcard.

    To avoid pairwise comparison, a mention's wildcard positions are encoded as one of 256
    bitmasks. Each mask that occurs for a product is applied to its dictionary names. A masked name
    is equal to the mention it matches, so one aggregation counts the matches. Names are encoded
    with `encode_key` for the shuffle. A name with a null field matches nothing.
    """
    optional_fields = NAME_FIELDS[len(TRIPLE) :]
    wildcard_mask = sum(
        (col(field) == ANY).cast("int") * (1 << i)
        for i, field in enumerate(optional_fields)
    )
    name_key = encode_key(NAME_FIELDS).alias("name")
    name = col("name")
    mask = col("mask")
    masked_tokens = (
        when(mask.bitwiseAND(1 << i) != 0, ANY).otherwise(
            key_token(name, len(TRIPLE) + i)
        )
        for i in range(len(optional_fields))
    )
    # Hash collisions only apply extra masks to a product and do not affect any mention's count.
    masks = mentions.select(
        xxhash64(*TRIPLE).alias("triple_hash"), wildcard_mask.alias("mask")
    )
    dict_names = (
        dictionary.dropna(subset=NAME_FIELDS)
        .select(name_key, wildcard_mask.alias("own_mask"))
        .distinct()
        .withColumn("triple_hash", xxhash64(*decode_key(name, TRIPLE)))
    )
    masked_names = (
        # Both sides grow with the feeds, and Spark underestimates an encoded key as a single field.
        join_skewed_lookup(
            disable_broadcast(dict_names), masks.distinct(), ["triple_hash"]
        )
        # A wildcard in the dictionary only matches a wildcard in the mention.
        .filter(mask.bitwiseOR(col("own_mask")) == mask).select(
            join_tokens([key_prefix(name, len(TRIPLE)), *masked_tokens]).alias("name")
        )
    )
    count_cols = col("cve_rows").alias("mentions"), col("dict_rows").alias(
        "dict_matches"
    )
    name_counts = count_rows_by_key(masked_names, mentions.select(name_key), ["name"])
    return name_counts.filter(col("cve_rows") > 0).select(
        *decode_key(name, NAME_FIELDS), *count_cols
    )


def _aggregate_and_roll_up(
    counts: DataFrame, match_key: str, num_fields: int
) -> DataFrame:
    """Total the per-key counts and roll keys up to their first `num_fields` in one aggregation.

    A total row has its match key in `total_of` and a coverage status (one feed only, or both) in
    `key`. It sums the row counts and `keys` for that status. Existing total rows pass through.
    """
    is_total = col("is_total")
    status = (
        when(col("cve_rows") == 0, "dict_only")
        .when(col("dict_rows") == 0, "cve_only")
        .otherwise("both")
    )
    return (
        counts.withColumn("is_total", explode(lit([True, False])))
        .filter(is_total | col("total_of").isNull())
        .groupBy(
            when(is_total, coalesce("total_of", lit(match_key))).alias("total_of"),
            when(is_total, status)
            .otherwise(key_prefix(col("key"), num_fields))
            .alias("key"),
        )
        .agg(
            *_sum_row_counts(),
            F.sum(when(is_total, coalesce("keys", lit(1)))).alias("keys"),
        )
    )


def _sum_row_counts() -> list[Column]:
    return [F.sum(column).alias(column) for column in ("dict_rows", "cve_rows")]


def _sum_if(condition: Column, value: Column | str) -> Column:
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))
