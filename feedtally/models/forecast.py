"""Predict which products new vulnerabilities will mention in a target year.

Training and prediction take the output of `count_cves_by_year`: the number of `cves` that mention
each triple per UTC `year` of publication.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    bool_or,
    col,
    count,
    explode,
    lit,
    log1p,
    sequence,
    when,
)

from feedtally.functions.times import utc_date
from feedtally.models.training import (
    as_vectors,
    class_probabilities,
    add_prior_examples,
)
from feedtally.operators.configurations import explode_mentioned_products
from feedtally.operators.joins import join_skewed_lookup
from feedtally.schemas import PARTS, TRIPLE
from feedtally.storage.outputs import Output
from feedtally.storage.scratch import materialize, scratch_scope


def count_cves_by_year(revisions: DataFrame) -> DataFrame:
    """Count the current revisions with a `published_at` per mentioned triple and year."""
    year = F.year(utc_date(col("published_at"))).alias("year")
    published = revisions.dropna(subset="published_at").select(year, "nodes")
    return (
        explode_mentioned_products(published)
        .groupBy(*TRIPLE, "year")
        .agg(count("*").alias("cves"))
    )


@scratch_scope()
def train_forecast(
    counts: DataFrame, year: int, model: Output, training_years: int = 4
) -> None:
    """Train and save a model for `year`, using the preceding `training_years` years as targets."""
    target_year = explode(sequence(lit(year - training_years), lit(year - 1)))
    features = _build_history_features(
        counts.filter(col("year") < year).withColumn("coming", target_year)
    )
    examples = features.withColumnRenamed("mentioned_next", "label")
    zero_inputs = array_repeat(lit(0.0), len(_feature_columns()))
    training = materialize(add_prior_examples(examples, [0, 1], zero_inputs))
    model.replace_files(
        LogisticRegression(regParam=0.01, maxIter=20).fit(as_vectors(training)).save
    )


def forecast(counts: DataFrame, year: int, model: Output) -> DataFrame:
    """Predict the `probability` of a mention in `year` for each triple mentioned before that year.

    Also returns `past_cves` and `mentioned_next`. The latter is the outcome observed in `counts`
    and is not used as a feature.
    """
    classifier = LogisticRegressionModel.load(model.path())
    predictions = classifier.transform(
        as_vectors(_build_history_features(counts.withColumn("coming", lit(year))))
    )
    return predictions.select(
        *TRIPLE,
        "past_cves",
        "mentioned_next",
        class_probabilities()[1].alias("probability")
    )


def _build_history_features(counts: DataFrame) -> DataFrame:
    """Build `inputs` from earlier years, plus the label, per triple and target year (`coming`)."""
    age = when(col("year") < col("coming"), col("coming") - col("year"))
    cves = col("cves")
    product_stats = (
        counts.groupBy(*TRIPLE, "coming")
        .agg(
            F.sum(when(age.isNotNull(), cves)).alias("past_cves"),
            F.sum(cves * F.pow(0.5, age)).alias("recent"),
            F.sum(cves * F.pow(0.8, age)).alias("lasting"),
            count(age).alias("active_years"),
            F.min(age).alias("since_last"),
            F.max(age).alias("since_first"),
            bool_or(col("year") == col("coming")).alias("mentioned_next"),
        )
        .dropna(subset="past_cves")
    )
    vendor_stats = product_stats.groupBy("vendor", "coming").agg(
        avg("recent").alias("vendor_recent")
    )
    return join_skewed_lookup(
        product_stats, vendor_stats, ["vendor", "coming"]
    ).withColumn("inputs", array(*_feature_columns()))


def _feature_columns() -> list[Column]:
    numeric_cols = (
        "past_cves",
        "recent",
        "lasting",
        "active_years",
        "since_last",
        "since_first",
        "vendor_recent",
    )
    return [
        *map(log1p, numeric_cols),
        *((col("part") == part).cast("double") for part in PARTS),
    ]
