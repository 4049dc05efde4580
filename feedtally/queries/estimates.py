"""Approximate queries based on sketches of the name tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from feedtally.operators import sketches
from feedtally.operators.unions import union_feeds, union_with_label
from feedtally.queries.inputs import read_names_by_feed
from feedtally.sources.tables import read_name_tables, read_table
from feedtally.storage.warehouse import Warehouse


def approx_catalog_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vendors, products and names per part, for each feed and both ('all')."""
    feed_sketches = _materialize_summaries(
        spark, data_dir, partial(sketches.catalog_sketches, by=["part"])
    )
    rollup_sketches = feed_sketches.withColumn(
        "source", explode(array("source", lit("all")))
    )
    return sketches.estimate_catalog_sizes(rollup_sketches, ["source", "part"])


def approx_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each feed and of their intersection, per match key."""
    return sketches.estimate_key_overlap(
        _materialize_summaries(spark, data_dir, sketches.key_sketches)
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that account for at least 0.5% of all mentions."""
    return sketches.find_heavy_hitter_products(
        read_table(spark, data_dir, "cpe_mentions")
    )


def approx_mention_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the row count per product, grouped by feed and part."""
    return sketches.rows_per_product_percentiles(
        union_feeds(*read_name_tables(spark, data_dir)), ["source", "part"]
    )


def approx_unlisted_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a stored Bloom filter to find mentioned products definitely not in the dictionary."""
    dictionary, mentions = read_name_tables(spark, data_dir)
    bloom_filter_table = Warehouse.scratch(spark).table("listed_product_filter")
    bloom_filter_table.replace(sketches.build_product_bloom_filter(dictionary))
    return sketches.find_definitely_unlisted(mentions, bloom_filter_table.read())


def _materialize_summaries(
    spark: SparkSession, data_dir: str, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write a summary of each name table and return their union, labeled by `source`."""
    warehouse = Warehouse.scratch(spark)
    names = read_names_by_feed(spark, data_dir)
    warehouse.replace_all(
        {f"{feed}_summary": summarize(df) for feed, df in names.items()}
    )
    return union_with_label(
        {feed: warehouse.read(f"{feed}_summary") for feed in names}, "source"
    )
