"""Classify products as applications, operating systems or hardware by vendor and product name."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_replace,
    transform,
)

from feedtally.functions.text import trigrams, words
from feedtally.models.training import (
    class_probabilities,
    hash_terms,
    add_prior_examples,
)
from feedtally.operators.products import distinct_products
from feedtally.schemas import PARTS
from feedtally.storage.outputs import Output
from feedtally.storage.scratch import materialize, scratch_scope


@scratch_scope()
def train_part_model(dictionary: DataFrame, model: Output) -> None:
    """Fit a logistic regression to the dictionary's distinct products and save it."""
    label = array_position(lit(list(PARTS)), col("part")) - 1
    products = distinct_products(dictionary.filter(col("part").isin(*PARTS)))
    examples = products.select(_extract_terms().alias("inputs"), label.alias("label"))
    estimator = LogisticRegression(
        family="multinomial", regParam=3e-4, standardization=False, maxIter=25
    )
    training = materialize(add_prior_examples(examples, range(len(PARTS)), array()))
    model.replace_files(estimator.fit(hash_terms(training)).save)


def predict_parts(products: DataFrame, model: Output) -> DataFrame:
    """Add `predicted_part` and its `confidence`, using only `vendor` and `product`."""
    classifier = LogisticRegressionModel.load(model.path())
    return classifier.transform(
        hash_terms(products.withColumn("inputs", _extract_terms()))
    ).select(
        *products.columns,
        get(lit(list(PARTS)), col("prediction").cast("int")).alias("predicted_part"),
        array_max(class_probabilities()).alias("confidence"),
    )


def _extract_terms() -> Column:
    """Extract feature terms from the vendor and the product name's shape, words and suffix.

    Suffix trigrams are included to tolerate typos.
    """

    def tag_term(tag: str, *values: Column) -> Column:
        return concat_ws(" ", lit(tag), *values)

    product = regexp_replace(lower("product"), "[0-9]+", "9")
    shape = regexp_replace(product, r"\p{L}+", "a")
    suffix = concat(regexp_replace(product, r"^\p{L}+", ""), lit("$$"))
    base_terms = array(
        tag_term("vendor", col("vendor")),
        tag_term("shape", shape),
        tag_term("ending", suffix),
        tag_term("vendor and shape", col("vendor"), shape),
    )
    return concat(
        base_terms,
        words(product),
        transform(trigrams(suffix), lambda gram: tag_term("gram", gram)),
    )
