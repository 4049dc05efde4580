"""Resolution of deprecated names and clustering of vendor aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
)

from feedtally.operators.configurations import extract_mentions
from feedtally.operators.graphs import connected_components, shortest_paths_to_terminals
from feedtally.operators.joins import join_skewed_lookup, disable_broadcast
from feedtally.operators.revisions import get_current_entries
from feedtally.storage.scratch import materialize


def find_deprecated_mentions(revisions: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the deprecated names mentioned per `cve_id`, with each `replacement` or null."""
    deprecated = get_current_entries(entries, "deprecated", "replacements").filter(
        "deprecated"
    )
    mentions = disable_broadcast(
        extract_mentions(revisions).select("cve_id", "uri").distinct()
    )
    replacement = explode_outer(array_distinct("replacements")).alias("replacement")
    return join_skewed_lookup(mentions, deprecated, ["uri"]).select(
        "cve_id", "uri", replacement
    )


def resolve_deprecated_names(entries: DataFrame) -> DataFrame:
    """Resolve each deprecated name transitively to all of its non-deprecated replacements.

    `final_listed` indicates whether the replacement has an entry. Unresolved names get nulls.
    """
    current = materialize(get_current_entries(entries, "deprecated", "replacements"))
    deprecated = current.filter("deprecated").withColumnRenamed("uri", "src")
    targets = current.select(col("uri").alias("dst"), "deprecated")
    replacements = deprecated.select("src", explode("replacements").alias("dst"))
    edges = join_skewed_lookup(replacements, targets, ["dst"], "left")
    paths = shortest_paths_to_terminals(
        edges.withColumn("is_end", ~col("deprecated").eqNullSafe(True))
    )
    resolved = join_skewed_lookup(paths, targets, ["dst"], "left").select(
        "src",
        col("dst").alias("final_uri"),
        col("hops").cast("int"),
        col("deprecated").isNotNull().alias("final_listed"),
    )
    unresolved = deprecated.select("src").join(
        paths.select("src").distinct(), "src", "left_anti"
    )
    return resolved.unionByName(unresolved, allowMissingColumns=True).withColumnRenamed(
        "src", "uri"
    )


def cluster_vendors(
    names: DataFrame, max_vendors: int = 5, min_shared: int = 2
) -> DataFrame:
    """Transitively cluster vendors that share at least `min_shared` distinctive product names.

    A name is distinctive if it appears under two to `max_vendors` vendors. Names are filtered by
    vendor count first, so the thousands of vendors of a generic name never reach `collect_list`.
    """
    vendor_products = names.select("vendor", "product").distinct()
    distinctive = (
        vendor_products.groupBy("product")
        .count()
        .filter(col("count").between(2, max_vendors))
    )
    edges = materialize(
        join_skewed_lookup(vendor_products, distinctive, ["product"], "left_semi")
        .groupBy("product")
        .agg(collect_list("vendor").alias("vendors"))
        .withColumn("src", explode("vendors"))
        .withColumn(
            "dst", explode(F.filter("vendors", lambda vendor: vendor > col("src")))
        )
        .groupBy("src", "dst")
        .count()
        .filter(col("count") >= min_shared)
        .drop("count")
    )
    degrees = (
        edges.select(explode(array("src", "dst")).alias("node")).groupBy("node").count()
    )
    members = materialize(connected_components(edges).join(degrees, "node"))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("group_vendor"), count("*").alias("group_size")
    )
    return join_skewed_lookup(members, clusters, ["component"]).select(
        col("node").alias("vendor"),
        col("count").alias("links"),
        "group_vendor",
        "group_size",
    )
