"""Suggest dictionary products from the description of a vulnerability.

The model is a lookup table. For each term (unigram or bigram) of a dictionary name, it stores the
probability that a description containing the term refers to that product. The dictionary provides a
uniform prior over all products with the term. Historical vulnerabilities update the prior, which
downweights common words like 'backup' and favours frequently affected products.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    inline,
    length,
    lit,
    row_number,
    struct,
    substring_index,
    transform,
)

from feedtally.functions.arrays import flat_map, evaluate_once
from feedtally.functions.text import unigrams_and_bigrams
from feedtally.operators.configurations import with_mentioned_triples
from feedtally.operators.joins import join_skewed_lookup
from feedtally.schemas import VENDOR_PRODUCT
from feedtally.storage.scratch import materialize, scratch_scope
from feedtally.storage.warehouse import Table

# Added to every text so descriptions with no known terms fall back to the most frequent products.
_BIAS_TERM = ""

# Weight of the prior, as a pseudo-count of historical descriptions.
_PRIOR_WEIGHT = 1.0


@scratch_scope()
def train_suggestions(
    dictionary: DataFrame, history: DataFrame, model: Table, top_k: int = 3
) -> None:
    """Train on the `description` and `nodes` of historical vulnerabilities and save the model.

    A product's score is the maximum over its terms, so keeping only the `top_k` products per term
    does not change the `top_k` suggestions.
    """
    evidence = materialize(_extract_term_evidence(history))
    name_terms = explode(_extract_terms(concat_ws(":", *VENDOR_PRODUCT)))
    dict_terms = materialize(
        dictionary.select(*VENDOR_PRODUCT).distinct().withColumn("term", name_terms)
    )
    term_counts = (
        evidence.selectExpr("explode(said) AS term", "1 AS uses", "0 AS products")
        .unionByName(dict_terms.selectExpr("term", "0 AS uses", "1 AS products"))
        .groupBy("term")
        .agg(F.sum("uses").alias("uses"), F.sum("products").alias("products"))
    )
    match_counts = (
        evidence.select(inline("confirmed")).groupBy("term", *VENDOR_PRODUCT).count()
    )

    prior = _PRIOR_WEIGHT / col("products")
    score = (coalesce("count", lit(0)) + prior) / (col("uses") + _PRIOR_WEIGHT)
    scored = (
        join_skewed_lookup(dict_terms, term_counts, ["term"])
        .join(match_counts, ["term", *VENDOR_PRODUCT], "left")
        .select("term", *VENDOR_PRODUCT, score.alias("score"))
    )
    model.replace(_top_k_per_group(scored, "term", top_k).drop("place"))


def suggest(vulnerabilities: DataFrame, model: Table, top_k: int = 3) -> DataFrame:
    """Return the `top_k` dictionary products for each `cve_id` that has a description.

    Each suggestion includes its rank (`place`) and `score`.
    """
    descriptions = vulnerabilities.dropna(subset="description")
    terms = descriptions.select(
        "cve_id", explode(_extract_terms(col("description"))).alias("term")
    )
    grouped = join_skewed_lookup(terms, model.read(), ["term"]).groupBy(
        "cve_id", *VENDOR_PRODUCT
    )
    top_products = _top_k_per_group(
        grouped.agg(F.max("score").alias("score")), "cve_id", top_k
    )
    return top_products.select("cve_id", "place", *VENDOR_PRODUCT, "score")


def _extract_term_evidence(history: DataFrame) -> DataFrame:
    """Extract each description's terms (`said`) and those in a mentioned name (`confirmed`)."""

    def match_name_terms(pair: Column) -> Column:
        vendor = substring_index(pair, ":", 1)
        product = substring_index(pair, ":", -1)
        vendor_product = struct(vendor.alias("vendor"), product.alias("product"))
        terms = array_intersect(_extract_terms(pair), "said")
        return transform(terms, lambda term: vendor_product.withField("term", term))

    pairs = array_distinct(
        transform("triples", lambda key: substring_index(key, ":", -2))
    )
    return (
        with_mentioned_triples(history.dropna(subset="description"))
        .withColumn("said", evaluate_once(_extract_terms(col("description"))))
        .select("said", flat_map(pairs, match_name_terms).alias("confirmed"))
    )


def _extract_terms(text: Column) -> Column:
    return array_append(unigrams_and_bigrams(text), _BIAS_TERM)


def _top_k_per_group(scored: DataFrame, group_col: str, top_k: int) -> DataFrame:
    # Break ties by preferring the shorter name, since less of it is missing from the text.
    window = Window.partitionBy(group_col).orderBy(
        desc("score"), length("product"), *VENDOR_PRODUCT
    )
    return scored.withColumn("place", row_number().over(window)).filter(
        col("place") <= top_k
    )
