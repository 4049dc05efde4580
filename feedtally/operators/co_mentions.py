"""Compute exact co-occurrence counts for product pairs that share at least two CVEs.

A full self-join is quadratic in the number of products per CVE, and most pairs from the largest
CVEs occur only once. Each product is therefore excluded from its largest CVE before the join. A
pair that shares two CVEs still co-occurs in the smaller one. Its count can miss at most one CVE:
the smaller of the two that its products were excluded from. A single lookup corrects for that.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    explode_outer,
    least,
    lit,
    struct,
    transform,
    when,
)

from feedtally.functions.names import product_of
from feedtally.operators.configurations import with_mentioned_names
from feedtally.operators.joins import tiled_join, join_skewed_lookup
from feedtally.storage.scratch import materialize


def compute_co_mentions(revisions: DataFrame) -> DataFrame:
    """Return the pairs of product names that share at least two CVEs.

    Each row has both products' CVE counts, their shared count and their Jaccard similarity.
    """
    postings = materialize(_build_postings(revisions))
    a, b = col("a"), col("b")
    other_product = when(a["widest"] <= b["widest"], b["product"]).otherwise(
        a["product"]
    )
    candidate_pairs = _count_co_occurrences(postings).withColumns(
        {"cve": least(a["widest"], b["widest"]), "product": other_product}
    )
    lookup = postings.withColumn("missed", lit(1))
    joined = join_skewed_lookup(candidate_pairs, lookup, ["cve", "product"], "left")
    shared_count = col("meetings") + coalesce("missed", lit(0))
    return joined.filter(shared_count >= 2).select(
        a["product"].alias("product_a"),
        b["product"].alias("product_b"),
        shared_count.alias("shared_cves"),
        a["cves"].alias("cves_a"),
        b["cves"].alias("cves_b"),
        (shared_count / (a["cves"] + b["cves"] - shared_count)).alias("jaccard"),
    )


def _build_postings(revisions: DataFrame) -> DataFrame:
    """Return one row per `product` and `cve`, a struct that orders CVEs by product count."""
    return (
        with_mentioned_names(revisions)
        .withColumn("products", array_distinct(transform("uris", product_of)))
        .withColumn("cve", struct(array_size("products").alias("width"), "cve_id"))
        # With a plain explode, Spark would parse the trees twice more to filter out empty arrays.
        .select("cve", explode_outer("products").alias("product"))
        .dropna(subset="product")
    )


def _count_co_occurrences(postings: DataFrame) -> DataFrame:
    """Count co-occurrences (`meetings`) per product pair, excluding each product's largest CVE.

    The structs `a` and `b` hold each product with its CVE count (`cves`) and largest CVE (`widest`).
    """
    product_stats = postings.groupBy("product").agg(
        count("*").alias("cves"), F.max("cve").alias("widest")
    )
    pruned_postings = materialize(
        join_skewed_lookup(postings, product_stats, ["product"])
        .filter(col("cve") != col("widest"))
        .select("cve", struct(*product_stats.columns).alias("a"))
    )
    sizes = pruned_postings.groupBy("cve").count().filter("count > 1")
    sizes = sizes.selectExpr("cve", "count AS left_rows", "count AS right_rows")
    sized_postings = join_skewed_lookup(pruned_postings, sizes, ["cve"])
    return (
        tiled_join(sized_postings, sized_postings.withColumnRenamed("a", "b"), ["cve"])
        .filter("a.product < b.product")
        .groupBy("a", "b")
        .agg(count("*").alias("meetings"))
    )
