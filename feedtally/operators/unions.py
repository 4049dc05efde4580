"""Helpers for unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from feedtally.schemas import CVE, DICT


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(dfs: Mapping[object, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a `label_column` that holds each one's mapping key."""
    return union_all(
        df.select(lit(key).alias(label_column), "*") for key, df in dfs.items()
    )


def union_feeds(dictionary: DataFrame, mentions: DataFrame) -> DataFrame:
    """Union both feeds, adding a `source` column set to 'dict' or 'cve'."""
    return union_with_label({DICT: dictionary, CVE: mentions}, "source")
