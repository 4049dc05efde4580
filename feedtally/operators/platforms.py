"""Derive which products run on which platforms from the AND roots of the current revisions.

An AND root links every product marked vulnerable to every product marked not vulnerable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    get,
    inline,
    struct,
    when,
)

from feedtally.functions.arrays import let, chunk_array
from feedtally.functions.names import decode_triple_key
from feedtally.functions.trees import (
    is_vulnerable,
    distinct_triple_keys,
    extract_tree_mentions,
    walk_tree,
)
from feedtally.operators.configurations import explode_roots
from feedtally.operators.graphs import page_rank
from feedtally.operators.joins import TILE_ROWS
from feedtally.session import repartition_for_parallelism


def build_platform_edges(revisions: DataFrame) -> DataFrame:
    """Return one row per link in a root, with `cve_id` and triple keys `software` and `platform`.

    Each root's software and platform lists are chunked, and the chunk pairs are repartitioned
    before being exploded into product pairs. This spreads a very large root across many tasks.
    """
    nodes = walk_tree(col("root"), col("root_pos"))
    roots = explode_roots(revisions).select(
        "cve_id", inline(let(nodes, _chunk_software_and_platforms))
    )
    tiles = repartition_for_parallelism(_explode_platform_pairs(roots), *roots.columns)
    return _explode_platform_pairs(tiles).filter(col("software") != col("platform"))


def platform_links(revisions: DataFrame) -> DataFrame:
    """Count the distinct `cves` that link each vulnerable product to each platform."""
    software = col("software")
    platform = col("platform")
    return (
        build_platform_edges(revisions)
        .groupBy(software, platform)
        .agg(count_distinct("cve_id").alias("cves"))
        .select(
            *decode_triple_key(software),
            *decode_triple_key(platform, "platform_"),
            "cves"
        )
    )


def platform_scores(revisions: DataFrame) -> DataFrame:
    """Compute each triple's number of direct `dependents` and its PageRank in the platform graph."""
    edges = (
        build_platform_edges(revisions)
        .selectExpr("software AS src", "platform AS dst")
        .distinct()
    )
    return page_rank(edges).select(
        *decode_triple_key(col("node")), col("in_degree").alias("dependents"), "score"
    )


def _chunk_software_and_platforms(nodes: Column) -> Column:
    """Return an array with one struct of `software` and `platform` chunks; null for non-AND roots."""

    def split_mentions(mentions: Column) -> Column:
        def chunk_triples(vulnerable: bool) -> Column:
            filtered = F.filter(
                mentions, lambda mention: is_vulnerable(mention["match"]) == vulnerable
            )
            return let(
                distinct_triple_keys(filtered),
                lambda triples: chunk_array(triples, TILE_ROWS),
            )

        return array(
            struct(
                chunk_triples(True).alias("software"),
                chunk_triples(False).alias("platform"),
            )
        )

    is_and_root = get(nodes, 0)["body"]["operator"] == "AND"
    return when(is_and_root, let(extract_tree_mentions(nodes), split_mentions))


def _explode_platform_pairs(df: DataFrame) -> DataFrame:
    with_platform = df.withColumn("platform", explode("platform"))
    return with_platform.withColumn("software", explode("software"))
