"""Exact data profiling of the two name tables."""

from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    grouping,
    lit,
    min_by,
    struct,
    when,
)

from feedtally.functions.versions import ANY, NOT_APPLICABLE, is_concrete
from feedtally.operators.unions import union_feeds, union_all
from feedtally.schemas import CVE, DICT, NAME_FIELDS, TRIPLE

# Groups of correlated fields. Pre-aggregating each group before the unpivot avoids an 11x
# fan-out of the raw rows, and every column is still read only once.
_FIELD_GROUPS = (TRIPLE, NAME_FIELDS[len(TRIPLE) :])


def profile_fields(dictionary: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return placeholder counts, cardinality and the most frequent value per source and field."""
    value, count = col("value"), col("count")

    def count_placeholder(placeholder: str) -> Column:
        return F.sum(when(value == placeholder, count).otherwise(0))

    def count_values(fields: tuple[str, ...]) -> DataFrame:
        combinations = (
            union_feeds(dictionary, mentions).groupBy("source", *fields).count()
        )
        return combinations.unpivot(["source", "count"], list(fields), "field", "value")

    value_counts = union_all(map(count_values, _FIELD_GROUPS)).groupBy(
        "source", "field", "value"
    )
    value_counts = value_counts.agg(F.sum(count).alias("count"))
    # Zero-count rows ensure that every field appears in the profile, even for an empty table.
    default_rows = [
        {"source": source, "field": field, "value": ANY, "count": 0}
        for source, field in product((DICT, CVE), NAME_FIELDS)
    ]
    concrete = is_concrete(value)
    return (
        value_counts.unionByName(
            value_counts.sparkSession.createDataFrame(
                pa.Table.from_pylist(default_rows)
            )
        )
        .groupBy("source", "field")
        .agg(
            F.sum(count).alias("row_count"),
            count_placeholder(ANY).alias("any_count"),
            count_placeholder(NOT_APPLICABLE).alias("na_count"),
            count_placeholder("").alias("empty_count"),
            count_if(concrete).alias("distinct_values"),
            min_by(value, when(concrete, struct(-count, value))).alias("top_value"),
            F.max(when(concrete, count).otherwise(0)).alias("top_count"),
        )
    )


def roll_up_catalog(dictionary: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count rows, vendors, products and versions per source at total, part and vendor level."""
    return union_feeds(_roll_up_names(dictionary), _roll_up_names(mentions))


def _roll_up_names(names: DataFrame) -> DataFrame:
    # Each aggregation counts the previous one's groups, avoiding a distinct count on the raw rows.
    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0)).alias(column)

    vendor_counts = (
        names.groupBy(*TRIPLE, "version")
        .agg(F.count("*").alias("row_count"))
        .groupBy(*TRIPLE)
        .agg(sum_or_zero("row_count"), F.count("*").alias("version_count"))
        .groupBy("part", "vendor")
        .agg(
            sum_or_zero("row_count"),
            sum_or_zero("version_count"),
            F.count("*").alias("product_count"),
        )
    )
    measures = [
        sum_or_zero("row_count"),
        count_distinct("vendor").alias("vendor_count"),
        sum_or_zero("product_count"),
        sum_or_zero("version_count"),
    ]
    level = when(grouping("vendor") == 1, "part").otherwise("vendor").alias("level")
    grouped = vendor_counts.groupingSets(
        [["part", "vendor"], ["part"]], "part", "vendor"
    )
    subtotals = grouped.agg(level, *measures)
    # Computed separately because a rollup returns no grand total for an empty table.
    grand_total = vendor_counts.agg(lit("total").alias("level"), *measures)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level",
        "part",
        "vendor",
        "row_count",
        "vendor_count",
        "product_count",
        "version_count",
    )
