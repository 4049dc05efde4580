"""Toxicity classifier: logistic regression on character n-grams scaled by log-count ratios.

Character n-grams capture inflections and spelling variants. Only n-grams positively associated with
toxicity are used as features, so surrounding benign text cannot outweigh toxic content.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedtally.llm.columns import iter_texts
from feedtally.llm.naive_bayes import (
    SLOT_BITS,
    SelectedFeatures,
    LinearTextModel,
    select_features,
    build_deduplicated_examples,
)
from feedtally.llm.ngrams import code_points, ngram_hashes
from feedtally.storage.scratch import materialize, scratch_scope

THRESHOLD = 0.3

_NGRAM_SIZES = range(4, 7)
_INDICATORS_PER_TASK = 4_000_000

# Fallback log-odds (about 2% probability) for every text when no toxic n-grams are selected.
_DEFAULT_LOG_ODDS = -4.0


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    l2_penalty: float = 3.0,
    max_iterations: int = 40,
) -> LinearTextModel:
    """Run distributed training on all documents labelled 0 or 1 in `labels`.

    Identical texts are deduplicated and given their majority label, since duplicates add no
    evidence. Every n-gram significantly associated with toxicity becomes a feature; model size is
    bounded by the number of hash slots.

    `l2_penalty` scales half the squared weight norm relative to the summed loss. Null labels are
    ignored. If no toxic n-grams are found (e.g. one class is missing), the model flags nothing.
    """
    examples = build_deduplicated_examples(docs, labels, label)
    features = select_features(examples, character_ngrams, only_positive=True)
    if not len(features.slots):
        return LinearTextModel(features, np.empty(0), _DEFAULT_LOG_ODDS)
    num_rows = examples.negatives + examples.positives
    # Standardisation would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        regParam=l2_penalty / num_rows, maxIter=max_iterations, standardization=False
    )
    vectors_df = materialize(_build_scaled_vectors(examples.rows, features))
    num_partitions = ceil((num_rows + features.indicators) / _INDICATORS_PER_TASK)
    model = estimator.fit(vectors_df.coalesce(num_partitions))
    return LinearTextModel(features, model.coefficients.toArray(), model.intercept)


def score_toxicity(
    docs: DataFrame, model: LinearTextModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity `score` in [0, 1] and a `predicted` label (1 if `score` >= `threshold`).

    Only the text column is used. Null or empty text has no features and is scored by the bias only.
    """
    return model.classify(docs, threshold)


def character_ngrams(text: str) -> Iterator[np.ndarray]:
    """Return character n-gram hash slots for lowercased text with one space around each word."""
    normalized = " ".join(["", *text.lower().split(), ""])
    return ngram_hashes(code_points(normalized), _NGRAM_SIZES, SLOT_BITS)


def _build_scaled_vectors(
    examples_df: DataFrame, features: SelectedFeatures
) -> DataFrame:
    """Return each example's `label` and a sparse `features` vector of n-gram log-count ratios."""
    vector_type = to_arrow_type(VectorUDT())
    sparse_tag = 0

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices_per_row = map(features.of, iter_texts(batch["text"]))
            vectors = [
                (sparse_tag, len(features.slots), indices, features.ratios[indices])
                for indices in indices_per_row
            ]
            columns = [batch["label"], pa.array(vectors, vector_type)]
            yield pa.record_batch(columns, ["label", "features"])

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples_df.select("label", "text").mapInArrow(vectorize, schema)
