"""Named queries for the corpus operators. Each takes a session and a Parquet data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, inline, substring

from feedtally.llm import recipe
from feedtally.llm.labels import join_labels
from feedtally.llm.language_id import fit_profiles, identify_languages
from feedtally.llm.lm_scoring import cross_entropy_difference
from feedtally.llm.neighbours import build_index, search
from feedtally.llm.packing import ID_BYTES, pack_documents
from feedtally.llm.quality import fit_quality, score_quality
from feedtally.llm.simhash import find_near_duplicate_groups
from feedtally.llm.tables import read_corpus_table
from feedtally.llm.toxicity import fit_toxicity, score_toxicity


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix: one row per document and epoch, with its token contribution."""
    docs = recipe.with_token_counts(read_corpus_table(spark, data_dir, "documents"))
    return recipe.build_training_mix(docs.select("doc_id", "lang", "source", "tokens"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, folds=3)
    predictions_df = identify_languages(docs, fit_profiles(docs.filter(~is_held_out)))
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def target_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score similarity to the documents labelled high quality, using cross-entropy difference."""
    docs, labels = _read_labelled_corpus(spark, data_dir)
    labelled_df = join_labels(docs, labels, "quality", "left")
    return cross_entropy_difference(labelled_df, col("label") == 1)


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    sequences_df = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), recipe.load_default_tokenizer()
    )
    token_ids = substring("ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES)
    chunks_df = sequences_df.select("sequence_id", "ids", inline("pieces"))
    return chunks_df.withColumn("ids_crc32", crc32(token_ids)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours, by inner product, of embeddings whose id is divisible by 20."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    queries_df = embeddings_df.filter(col("vec_id") % 20 == 0)
    return search(
        build_index(embeddings_df), queries_df, recipe.NUM_NEIGHBOURS, recipe.RELAXATION
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier on the training split and score every document."""
    (docs, labels), is_held_out = _read_labelled_corpus(spark, data_dir), _is_in_fold(
        2, folds=4
    )
    scored_df = score_quality(docs, fit_quality(docs, labels.filter(~is_held_out)))
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the toxicity classifier on the training split and score every document."""
    (docs, labels), is_held_out = _read_labelled_corpus(spark, data_dir), _is_in_fold(
        2, folds=4
    )
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels.filter(~is_held_out)))
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def _read_labelled_corpus(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    ]


def _is_in_fold(fold: int, folds: int) -> Column:
    """Check fold membership using the CRC-32 of `doc_id` as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
