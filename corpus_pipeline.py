"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of the tables
used to fit the models. All stages except the last return the columns of `documents` and drop any
others. An empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedtally.llm import recipe
from feedtally.llm.language_id import UNDETERMINED, fit_profiles, identify_languages
from feedtally.llm.packing import pack_documents
from feedtally.llm.simhash import drop_near_duplicates
from feedtally.llm.tables import read_corpus_table
from feedtally.llm.toxicity import fit_toxicity, score_toxicity
from feedtally.storage.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier fit on all labels. Null and empty texts are kept."""
    examples, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(docs, fit_toxicity(examples, labels))
    return scored.filter("predicted = 0").select(*DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set `lang` to the predicted language; drop null, letterless and unidentified texts."""
    profiles = fit_profiles(read_corpus_table(spark, sf_dir, "documents"))
    is_known = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= recipe.MIN_LANGUAGE_SCORE
    )
    identified = identify_languages(docs, profiles).filter(is_known)
    return identified.withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document once per epoch in which the mix samples it. Empty texts are excluded."""
    docs_with_counts = recipe.with_token_counts(docs.select(*DOCUMENT_COLUMNS))
    return recipe.build_training_mix(docs_with_counts).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of token ids."""
    return pack_documents(docs, recipe.load_default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
