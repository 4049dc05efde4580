"""Product and vendor exposure to current vulnerabilities.

Every function expects one row per `cve_id`, as returned by `get_current_revisions`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from feedtally.operators.configurations import (
    explode_mentioned_products,
    extract_mentions,
)
from feedtally.schemas import TRIPLE


def product_exposure(revisions: DataFrame) -> DataFrame:
    """Count the CVEs that mention each triple and aggregate the scores of those that affect it."""
    score = when(col("affected"), col("base_score"))
    return (
        extract_mentions(revisions)
        .groupBy(*TRIPLE, "cve_id", "base_score", "published_at")
        .agg(bool_or("vulnerable").alias("affected"))
        .groupBy(*TRIPLE)
        .agg(
            count("*").alias("cves"),
            count_if("affected").alias("vulnerable_cves"),
            F.max(score).alias("max_score"),
            avg(score).alias("mean_score"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
    )


def top_vendors(revisions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top vendors by CVE count per `feed_year`, with their previous year's count.

    Each vendor's window partition has one row per year. Spark pushes the limit on `place` below
    the shuffle for the ranking window, so each year receives at most `top_n` rows per task.
    """
    previous_year_window = (
        Window.partitionBy("vendor").orderBy("feed_year").rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("feed_year").orderBy(desc("cves"), "vendor")
    return (
        explode_mentioned_products(revisions)
        .groupBy("feed_year", "vendor")
        .agg(
            count_distinct("cve_id").alias("cves"),
            count_distinct("part", "product").alias("products"),
        )
        .withColumn(
            "previous_cves", coalesce(F.sum("cves").over(previous_year_window), lit(0))
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("feed_year", "place", "vendor", "cves", "products", "previous_cves")
    )
