"""Fuzzy matching of mentioned product names against the dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from feedtally.functions.text import normalize_name
from feedtally.operators.edit_search import find_within_edit_distance
from feedtally.operators.membership import anti_join
from feedtally.operators.trigram_search import trigram_similarity_join
from feedtally.schemas import VENDOR_PRODUCT


def match_normalized_names(dictionary: DataFrame, mentions: DataFrame) -> DataFrame:
    """Match unlisted vendor and product pairs to listed ones that are equal after normalization."""
    normalized_keys = {
        f"normal_{field}": normalize_name(col(field)) for field in VENDOR_PRODUCT
    }
    listed = dictionary.select(*VENDOR_PRODUCT).distinct()
    mention_counts = mentions.groupBy(*VENDOR_PRODUCT).agg(count("*").alias("mentions"))
    candidates = listed.withColumns(normalized_keys).toDF(
        "dict_vendor", "dict_product", *normalized_keys
    )
    return (
        anti_join(mention_counts, listed, VENDOR_PRODUCT)
        .withColumns(normalized_keys)
        .filter((col("normal_vendor") != "") & (col("normal_product") != ""))
        .join(candidates, list(normalized_keys))
        .select(*VENDOR_PRODUCT, "dict_vendor", "dict_product", "mentions")
    )


def find_nearest_products(
    dictionary: DataFrame, mentions: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each unlisted product to its vendor's nearest listed product within `max_edits`."""
    listed = dictionary.select(*VENDOR_PRODUCT).distinct()
    unlisted = anti_join(mentions.select(*VENDOR_PRODUCT).distinct(), listed)
    nearest = F.min(struct("distance", "dict_product")).alias("nearest")
    return (
        find_within_edit_distance(unlisted, listed, max_edits)
        .groupBy(*VENDOR_PRODUCT)
        .agg(nearest, count("*").alias("candidates"))
        .select(
            *VENDOR_PRODUCT, "nearest.dict_product", "nearest.distance", "candidates"
        )
    )


def find_similar_products(
    dictionary: DataFrame, mentions: DataFrame, min_similarity: float = 0.7
) -> DataFrame:
    """Pair unlisted and listed products whose trigram similarity is at least `min_similarity`."""
    listed = dictionary.select("product").distinct()
    unlisted = anti_join(mentions.select("product").distinct(), listed)
    return trigram_similarity_join(unlisted, listed, min_similarity)
