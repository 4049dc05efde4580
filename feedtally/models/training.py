"""Shared model helpers for building feature vectors and avoiding degenerate training sets."""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

_NUM_HASH_FEATURES = 1 << 16


def hash_terms(df: DataFrame) -> DataFrame:
    """Hash the term array column `inputs` into the vector column `features`."""
    hasher = HashingTF(
        inputCol="inputs",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hasher.transform(df)


def as_vectors(df: DataFrame) -> DataFrame:
    """Convert the numeric array column `inputs` to the vector column `features`."""
    return df.withColumn("features", array_to_vector("inputs"))


def add_prior_examples(
    examples: DataFrame, labels: Sequence[float], default_inputs: Column
) -> DataFrame:
    """Select `inputs` and `label`, and add one synthetic example per label with `default_inputs`.

    These act as a weak prior and allow a model to be fitted when a label, or all data, is missing.
    """
    prior_examples = examples.sparkSession.range(1, numPartitions=1).select(
        default_inputs.alias("inputs"), explode(lit(list(labels))).alias("label")
    )
    return examples.select("inputs", col("label").cast("double")).unionByName(
        prior_examples
    )


def class_probabilities() -> Column:
    """Return the `probability` vector added by a classifier's `transform` as an array."""
    return vector_to_array("probability")
