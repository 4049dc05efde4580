"""Distinct products, and the counts and rankings used in reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, lit

from feedtally.operators.joins import join_skewed_lookup
from feedtally.operators.ordering import SortedRows
from feedtally.schemas import TRIPLE


def distinct_products(names: DataFrame) -> DataFrame:
    """Return the distinct (part, vendor, product) triples."""
    return names.select(*TRIPLE).distinct()


def count_products(products: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the rows of a product table per group, as `cnt`."""
    return products.groupBy(*by).agg(count("*").alias("cnt"))


def count_desc_order(keys: Sequence[str]) -> list[Column]:
    """Return the report sort order: `cnt` descending, with ties broken by `keys` ascending."""
    return [desc("cnt"), *map(asc, keys)]


def vendor_shares(products: DataFrame) -> DataFrame:
    """Rank the vendors within each part by product count, with `share` and `running_share`.

    There are only a few parts, so a window partitioned by part would put most vendors in one task.
    Instead, running totals are computed over a global sort, and each part's offset is subtracted.
    """
    sorted_vendors = SortedRows(
        count_products(products, ["part", "vendor"]),
        ["part", *count_desc_order(["vendor"])],
    )
    cumulative_counts = sorted_vendors.running_totals(
        vendors_so_far=lit(1), products_so_far=col("cnt")
    )
    part_offsets = cumulative_counts.groupBy("part").agg(
        (F.min("vendors_so_far") - 1).alias("vendors_before"),
        F.min(col("products_so_far") - col("cnt")).alias("products_before"),
        F.sum("cnt").alias("total"),
    )
    return join_skewed_lookup(cumulative_counts, part_offsets, ["part"]).select(
        "part",
        "vendor",
        "cnt",
        (col("vendors_so_far") - col("vendors_before")).alias("place"),
        (col("cnt") / col("total")).alias("share"),
        expr("(products_so_far - products_before) / total").alias("running_share"),
    )
