"""Predict a vulnerability's base score from its description and weakness classes."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    greatest,
    least,
    lit,
)

from feedtally.functions.text import words
from feedtally.models.training import hash_terms, add_prior_examples
from feedtally.storage.outputs import Output
from feedtally.storage.scratch import materialize, scratch_scope

_LOWEST_SCORE, _HIGHEST_SCORE = 0.0, 10.0


@scratch_scope()
def train_severity_model(scored_cves: DataFrame, model: Output) -> None:
    """Fit a ridge regression of `base_score` on `description` and `weaknesses` and save it."""
    examples = _with_terms(scored_cves).withColumnRenamed("base_score", "label")
    midpoint = (_LOWEST_SCORE + _HIGHEST_SCORE) / 2
    estimator = LinearRegression(regParam=0.02, standardization=False, maxIter=25)
    training = materialize(add_prior_examples(examples, [midpoint], array()))
    model.replace_files(estimator.fit(hash_terms(training)).save)


def predict_severity(vulnerabilities: DataFrame, model: Output) -> DataFrame:
    """Add `predicted_score`, using only `description` and `weaknesses`."""
    regressor = LinearRegressionModel.load(model.path())
    score = least(greatest("prediction", lit(_LOWEST_SCORE)), lit(_HIGHEST_SCORE))
    predictions = regressor.transform(hash_terms(_with_terms(vulnerabilities)))
    return predictions.select(*vulnerabilities.columns, score.alias("predicted_score"))


def _with_terms(vulnerabilities: DataFrame) -> DataFrame:
    weaknesses = array_compact(coalesce("weaknesses", array()))
    return vulnerabilities.withColumn(
        "inputs", array_union(words(col("description")), weaknesses)
    )
