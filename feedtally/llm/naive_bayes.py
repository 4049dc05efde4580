"""Shared text classifier features: n-gram indicators scaled by naive Bayes log-count ratios.

N-grams are hashed into a fixed number of slots, which bounds the size of count tables and models.
Counts are computed over all labelled texts (Wang and Manning, ACL 2012).
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from math import log, tanh
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from feedtally.llm.columns import (
    limit_arrow_batch_size,
    apply_text_udf,
    iter_texts,
    with_struct_fields,
)
from feedtally.llm.labels import join_labels
from feedtally.llm.lookups import join_by_size
from feedtally.llm.ngrams import ValueCounter
from feedtally.storage.scratch import materialize, materialize_measuring

SLOT_BITS = 21

# Chi-squared critical value for one degree of freedom at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.83

# Maps a text to blocks of n-gram hash slots, including duplicates.
Featurizer = Callable[[str], Iterable[np.ndarray]]


class LabeledExamples(NamedTuple):
    """Materialized `rows` of `doc_id`, `text` and a binary `label`, with per-class counts."""

    rows: DataFrame
    negatives: int
    positives: int

    @property
    def prior_log_odds(self) -> float:
        return log((self.positives + 1) / (self.negatives + 1))


@dataclass
class SelectedFeatures:
    """Selected hash `slots`, their log-count `ratios`, and the examples' nonzero feature count."""

    featurize: Featurizer
    slots: np.ndarray
    ratios: np.ndarray
    indicators: int

    def of(self, text: str) -> np.ndarray:
        """Return the distinct features in a text as sorted indices into `slots`."""
        index_blocks = (self._indexes[block] for block in self.featurize(text))
        return (
            ValueCounter(block[block >= 0] for block in index_blocks)
            .totals()[0]
            .astype(np.int32)
        )

    def column(self) -> Column:
        """Return a column of feature indices for each row's `text`."""
        return apply_text_udf(self.of, "text", "array<int>")

    @cached_property
    def _indexes(self) -> np.ndarray:
        slot_to_index = np.full(1 << SLOT_BITS, -1, np.int32)
        slot_to_index[self.slots] = np.arange(len(self.slots))
        return slot_to_index


@dataclass
class LinearTextModel:
    """Linear classifier: log-odds of label 1 = `bias` + sum(weight * ratio) of active features."""

    features: SelectedFeatures
    weights: np.ndarray
    bias: float

    def probability(self, text: str) -> float:
        indices = self.features.of(text)
        return (
            1
            + tanh(
                (self.bias + self.weights[indices] @ self.features.ratios[indices]) / 2
            )
        ) / 2

    def classify(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Add a `score` from 0 to 1 and a `predicted` label that is 1 if `score` >= `threshold`."""
        score = apply_text_udf(self.probability, "text", "double").alias("score")
        scored_df = with_struct_fields(docs, struct(score))
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


def build_examples(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> LabeledExamples:
    """Build examples from documents labelled 0 or 1 in the `label_col` column of `labels`."""
    labeled_df = join_labels(docs, labels, label_col)
    is_positive = col("label") == 1
    rows, class_counts = materialize_measuring(
        labeled_df, negatives=count_if(~is_positive), positives=count_if(is_positive)
    )
    return LabeledExamples(rows, **class_counts)


def build_deduplicated_examples(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> LabeledExamples:
    """Like `build_examples`, but deduplicate texts and label by majority vote, with ties set to 1.

    Duplicates are detected by digest to avoid shuffling the full texts for comparison.
    """
    dedup_cols = {
        "row": monotonically_increasing_id(),
        "digest": unhex(sha2(coalesce("text", lit("")), 256)),
    }
    labeled_df = materialize(
        join_labels(docs, labels, label_col).withColumns(dedup_cols)
    )
    majority_label = (avg("label") >= 0.5).cast("int").alias("vote")
    digest_groups = labeled_df.groupBy("digest").agg(
        majority_label, F.min("row").alias("first_row"), F.count("*").alias("copies")
    )
    is_positive = col("vote") == 1
    digest_groups, class_counts = materialize_measuring(
        digest_groups, negatives=count_if(~is_positive), positives=count_if(is_positive)
    )
    joined_df = join_by_size(
        labeled_df, digest_groups.filter("copies > 1"), ["digest"], "left"
    )
    deduplicated_df = joined_df.filter(col("row") == coalesce("first_row", "row"))
    rows = deduplicated_df.select(
        "doc_id", "text", coalesce("vote", "label").alias("label")
    )
    return LabeledExamples(rows, **class_counts)


def select_features(
    examples: LabeledExamples,
    featurize: Featurizer,
    max_features: int | None = None,
    only_positive: bool = False,
) -> SelectedFeatures:
    """Select n-grams that pass a likelihood-ratio test, limited to the top `max_features` if set.

    With `only_positive`, keep only features associated with label 1. The smoothing pseudo-count is
    split in proportion to class size, so rare n-grams are not biased towards either class.
    """
    counts, totals = materialize_measuring(
        count_document_frequencies(examples.rows, featurize),
        negative=F.sum("negative"),
        positive=F.sum("positive"),
    )
    if not all(totals.values()):
        return SelectedFeatures(featurize, np.empty(0, np.int32), np.empty(0), 0)
    doc_freq = col("negative") + col("positive")
    log_rates, g_statistic = {}, lit(0.0)
    for class_name, total in totals.items():
        count = col(class_name)
        class_share = total / sum(totals.values())
        log_rates[class_name] = F.log(count / class_share + 1)
        g_statistic += when(
            count > 0, 2 * count * F.log(count / (doc_freq * class_share))
        ).otherwise(0.0)
    candidates = counts.withColumns(
        {
            "ratio": log_rates["positive"] - log_rates["negative"],
            "evidence": g_statistic,
            "texts": doc_freq,
        }
    ).filter(col("evidence") >= _CHI_SQUARE_THRESHOLD)
    if only_positive:
        candidates = candidates.filter("ratio > 0")
    if max_features is None:
        selected = candidates.select("slot", "ratio", "texts").toArrow().sort_by("slot")
    else:
        selected = (
            candidates.orderBy(desc("evidence"), "slot").limit(max_features).toArrow()
        )
    slots, ratios, doc_counts = (
        selected[name].to_numpy() for name in ("slot", "ratio", "texts")
    )
    return SelectedFeatures(featurize, slots, ratios, int(doc_counts.sum()))


def count_document_frequencies(df: DataFrame, featurize: Featurizer) -> DataFrame:
    """Count the `negative` and `positive` texts containing each `slot`, pre-aggregating by task."""
    limit_arrow_batch_size(df.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << SLOT_BITS), np.int32)
        for batch in batches:
            for label, text in zip(
                batch["label"].to_pylist(), iter_texts(batch["text"])
            ):
                counts[label][ValueCounter(featurize(text)).totals()[0]] += 1
        slots = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            [slots, *counts.take(slots, 1)], ["slot", "negative", "positive"]
        )

    partial_counts = df.select("label", "text").mapInArrow(
        count_partition, "slot int, negative int, positive int"
    )
    return partial_counts.groupBy("slot").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )
