"""Queries that train and save a model, then apply the saved model to unseen data."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from feedtally.models import forecast, parts, renames, severity, suggestions
from feedtally.operators.membership import anti_join
from feedtally.operators.products import distinct_products
from feedtally.queries.inputs import read_current_revisions
from feedtally.sources.tables import read_name_tables, read_table
from feedtally.storage.scratch import materialize
from feedtally.storage.warehouse import Warehouse

# Text models are trained on the vulnerabilities published before this cutoff.
TRAINING_CUTOFF = datetime(2020, 1, 1, tzinfo=UTC)
FORECAST_YEAR = 2022


def part_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported and predicted part of each unlisted product."""
    dictionary, mentions = read_name_tables(spark, data_dir)
    model_location = Warehouse.scratch(spark).output("part_model")
    parts.train_part_model(dictionary, model_location)
    return parts.predict_parts(
        anti_join(distinct_products(mentions), dictionary), model_location
    )


def severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported and predicted score of each recent, undated or unscored vulnerability."""
    current_revisions = read_current_revisions(
        spark, data_dir, "published_at", "description", "weaknesses", "base_score"
    )
    is_training_row = _is_training_period() & col("base_score").isNotNull()
    model_location = Warehouse.scratch(spark).output("severity_model")
    severity.train_severity_model(
        current_revisions.filter(is_training_row), model_location
    )
    predictions = severity.predict_severity(
        current_revisions.filter(~is_training_row), model_location
    )
    return predictions.select("cve_id", "base_score", "predicted_score")


def suggest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three listed products per recent or undated CVE, based on its description."""
    current_revisions = read_current_revisions(
        spark, data_dir, "published_at", "description", "nodes"
    )
    training_df = current_revisions.filter(_is_training_period())
    inference_df = read_current_revisions(
        spark, data_dir, "published_at", "description"
    ).filter(~_is_training_period())
    model_table = Warehouse.scratch(spark).table("suggestion_model")
    suggestions.train_suggestions(
        read_table(spark, data_dir, "cpe_dictionary"), training_df, model_table
    )
    return suggestions.suggest(inference_df, model_table)


def product_mention_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each previously mentioned product's probability of a mention in the next year."""
    yearly_counts = materialize(
        forecast.count_cves_by_year(
            read_current_revisions(spark, data_dir, "published_at", "nodes")
        )
    )
    model_location = Warehouse.scratch(spark).output("forecast_model")
    forecast.train_forecast(yearly_counts, FORECAST_YEAR, model_location)
    return forecast.forecast(yearly_counts, FORECAST_YEAR, model_location)


def rename_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link unlisted mentioned products to their most likely spelling variant in the dictionary."""
    dictionary, mentions = read_name_tables(spark, data_dir)
    model_location = Warehouse.scratch(spark).output("rename_model")
    corrections = materialize(
        renames.extract_name_corrections(read_table(spark, data_dir, "dict_entries"))
    )
    renames.train_rename_model(corrections, dictionary, model_location)
    return renames.link_unlisted(dictionary, mentions, model_location)


def _is_training_period() -> Column:
    return (col("published_at") < TRAINING_CUTOFF).eqNullSafe(True)
