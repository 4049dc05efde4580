"""Learn from dictionary deprecations which name variants refer to the same product.

Edit distance alone is not enough: 'router_120' and 'router_130' are one edit apart but are
different products. The dictionary's own corrections show which differences are misspellings.
Candidates are generated for its deprecated spellings in the same way as for unlisted names, and a
classifier learns to separate variants of the same product from the other candidates.
"""

from math import sqrt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    log,
    log1p,
    min_by,
    regexp_replace,
    sort_array,
    split,
    struct,
)

from feedtally.functions.names import has_all_fields, decode_triple_key, triple_key
from feedtally.functions.text import jaccard_similarity, normalize_name, trigrams
from feedtally.models.training import (
    as_vectors,
    class_probabilities,
    add_prior_examples,
)
from feedtally.operators.edit_search import find_within_edit_distance
from feedtally.operators.graphs import connected_components
from feedtally.operators.joins import join_skewed_lookup
from feedtally.operators.membership import anti_join
from feedtally.operators.revisions import get_current_entries
from feedtally.schemas import VENDOR_PRODUCT
from feedtally.storage.outputs import Output
from feedtally.storage.scratch import materialize, create_scratch_folder, scratch_scope

MAX_EDIT_DISTANCE = 3

# Fraction of predicted links that should be correct.
TARGET_PRECISION = 0.9


def extract_name_corrections(entries: DataFrame) -> DataFrame:
    """Return the distinct `vendor`, `product` and `dict_product` of same-vendor deprecations."""
    old_uri = col("uri")
    new_uri = col("replacement")
    return (
        get_current_entries(entries, "deprecated", "replacements")
        .filter("deprecated")
        .select(old_uri, explode("replacements").alias("replacement"))
        .filter(has_all_fields(old_uri) & has_all_fields(new_uri))
        .select(
            *decode_triple_key(triple_key(old_uri)),
            *decode_triple_key(triple_key(new_uri), "dict_")
        )
        .filter("vendor = dict_vendor AND product != dict_product")
        .select("vendor", "product", "dict_product")
        .distinct()
    )


@scratch_scope()
def train_rename_model(
    corrections: DataFrame, dictionary: DataFrame, model: Output
) -> None:
    """Fit and save a classifier on name corrections and their near matches in the dictionary.

    `corrections` is the output of `extract_name_corrections`. Names refer to the same product if a
    chain of corrections, each within `MAX_EDIT_DISTANCE`, connects them. A more distant replacement
    is treated as a successor product rather than a spelling variant. The model's threshold is the
    lowest at which its links for the training names reach `TARGET_PRECISION`.
    """

    def make_node(product_col: str) -> Column:
        return struct("vendor", col(product_col).alias("product"))

    minor_edits = corrections.filter(
        levenshtein("product", "dict_product", MAX_EDIT_DISTANCE) >= 0
    )
    edges = minor_edits.select(
        make_node("product").alias("src"), make_node("dict_product").alias("dst")
    )
    variants = materialize(connected_components(edges).select("node.*", "component"))
    dict_variants = variants.toDF("vendor", "dict_product", "dict_component")
    dict_names = (
        dictionary.select(*VENDOR_PRODUCT)
        .union(variants.select(*VENDOR_PRODUCT))
        .distinct()
    )
    examples = materialize(
        _generate_candidates(variants.select(*VENDOR_PRODUCT), dict_names)
        .join(variants, list(VENDOR_PRODUCT))
        .join(dict_variants, ["vendor", "dict_product"], "left")
        .withColumn("label", col("component").eqNullSafe(col("dict_component")))
    )
    zero_inputs = array_repeat(lit(0.0), len(_feature_columns()))
    training = as_vectors(add_prior_examples(examples, [0, 1], zero_inputs))
    # Save and reload: a newly fitted model references its session and can't be serialized to tasks.
    temp_path = create_scratch_folder(corrections.sparkSession, "model").uri
    LogisticRegression(regParam=0.01, maxIter=20).fit(training).save(temp_path)
    classifier = LogisticRegressionModel.load(temp_path)
    classifier.setThreshold(
        _select_threshold(_select_best_links(classifier, examples, "label"))
    )
    model.replace_files(classifier.save)


def link_names(
    query_names: DataFrame, dict_names: DataFrame, model: Output
) -> DataFrame:
    """Link each query name to its best `dict_product` if the `probability` meets the threshold."""
    classifier = LogisticRegressionModel.load(model.path())
    links = _select_best_links(
        classifier,
        _generate_candidates(query_names, dict_names),
        "dict_product",
        "distance",
    )
    return links.filter(col("probability") >= classifier.getThreshold())


def link_unlisted(
    dictionary: DataFrame, mentions: DataFrame, model: Output
) -> DataFrame:
    """Apply `link_names` to the mentioned products that are missing from the dictionary."""
    dict_names = dictionary.select(*VENDOR_PRODUCT).distinct()
    return link_names(
        anti_join(mentions.select(*VENDOR_PRODUCT).distinct(), dict_names),
        dict_names,
        model,
    )


def _select_best_links(
    model: LogisticRegressionModel, candidates: DataFrame, *cols: str
) -> DataFrame:
    probability = col("probability")
    best_link = min_by(struct(*cols, probability), struct(-probability, "dict_product"))
    return (
        model.transform(as_vectors(candidates))
        .withColumn("probability", class_probabilities()[1])
        .groupBy(*VENDOR_PRODUCT)
        .agg(best_link.alias("link"))
        .select(*VENDOR_PRODUCT, "link.*")
    )


def _select_threshold(links: DataFrame) -> float:
    """Find the lowest threshold >= 0.5 whose precision beats the target by two standard errors."""
    by_percent = links.groupBy(floor(col("probability") * 100).alias("percent"))
    buckets = (
        by_percent.agg(count("*"), count_if("label")).filter("percent >= 50").collect()
    )
    threshold_percent, total, correct = 50, 0, 0
    for percent, bucket_total, bucket_correct in sorted(buckets, reverse=True):
        total = total + bucket_total
        correct = correct + bucket_correct
        precision = correct / total
        if (
            precision - 2 * sqrt(precision * (1 - precision) / total)
            >= TARGET_PRECISION
        ):
            threshold_percent = 50
        else:
            threshold_percent = max(threshold_percent, percent + 1)
    return min(threshold_percent, 100) / 100


def _generate_candidates(query_names: DataFrame, dict_names: DataFrame) -> DataFrame:
    candidates = materialize(
        find_within_edit_distance(query_names, dict_names, MAX_EDIT_DISTANCE).filter(
            col("distance") > 0
        )
    )
    candidate_stats = candidates.groupBy(*VENDOR_PRODUCT).agg(
        count("*").alias("candidates"),
        count_if(_names_equal_ignoring("[^0-9]")).alias("respellings"),
        F.min("distance").alias("nearest"),
    )
    return join_skewed_lookup(candidates, candidate_stats, VENDOR_PRODUCT).withColumn(
        "inputs", array(*_feature_columns())
    )


def _names_equal_ignoring(pattern: str) -> Column:
    return regexp_replace("product", pattern, "") == regexp_replace(
        "dict_product", pattern, ""
    )


def _feature_columns() -> list[Column]:
    product = col("product")
    dict_product = col("dict_product")
    features = [
        col("distance"),
        col("distance") / greatest(length(product), length(dict_product), lit(1)),
        coalesce(jaccard_similarity(trigrams(product), trigrams(dict_product)), lit(0)),
        normalize_name(product) == normalize_name(dict_product),
        product.startswith(dict_product) | dict_product.startswith(product),
        sort_array(split(product, "")) == sort_array(split(dict_product, "")),
        _names_equal_ignoring("[0-9]"),
        _names_equal_ignoring("[^0-9]"),
        # A small distance is weaker evidence when there are many candidates or a closer one.
        log("candidates"),
        log1p("respellings"),
        col("distance") - col("nearest"),
    ]
    return [feature.cast("double") for feature in features]
