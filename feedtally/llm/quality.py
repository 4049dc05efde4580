"""Quality classifier: a linear SVM on n-grams scaled by log-count ratios (NBSVM).

Features are word and word-shape n-grams. Word shapes let the model detect all-caps text, symbol
noise and repeated words, even for out-of-vocabulary words.
"""

import string
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from feedtally.llm.naive_bayes import (
    SLOT_BITS,
    LabeledExamples,
    SelectedFeatures,
    LinearTextModel,
    select_features,
    build_examples,
)
from feedtally.llm.ngrams import ngram_hashes
from feedtally.storage.scratch import scratch_scope

THRESHOLD = 0.7

# Log-odds per unit of SVM margin, chosen so that a text on the positive margin scores 0.95.
_MARGIN_LOG_ODDS = 3.0

_WORD_NGRAM_SIZES = range(1, 3)
_SHAPE_NGRAM_SIZES = range(1, 5)

# Word shapes map uppercase letters to A, digits to 0, and lowercase and non-ASCII bytes to a.
_BYTE_TO_SHAPE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)

# Shape ids are offset above the 32-bit word hashes. The first id marks a repeated word.
_REPEAT_MARKER = np.uint64(1 << 32)


@scratch_scope()
def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_features: int = 65_536,
    sample_rows: int = 20_000,
    sample_nonzeros: int = 8_000_000,
    cost: float = 0.1,
    seed: int = 0,
) -> LinearTextModel:
    """Train the quality classifier on documents labelled 0 or 1 in `labels`.

    Log-count ratios are computed from all labelled documents. The hinge loss, weighted by `cost`,
    is minimised on a seeded sample of at most `sample_rows` rows, downsampled to about
    `sample_nonzeros` nonzero feature values in total. Null labels are ignored. If no n-gram is
    discriminative (e.g. one class is missing), every text scores the smoothed positive-class prior.
    """
    examples = build_examples(docs, labels, label)
    features = select_features(examples, word_and_shape_ngrams, max_features)
    if not len(features.slots):
        return LinearTextModel(features, np.empty(0), examples.prior_log_odds)
    sample = _sample_examples(examples, features, sample_rows, sample_nonzeros, seed)
    rows = [row.values.to_numpy() for row in sample["features"]]
    targets = [2 * value - 1 for value in sample["label"].to_pylist()]
    weights, bias = dual_coordinate_descent(
        rows, targets, features.ratios, cost, seed=seed
    )
    return LinearTextModel(
        features, _MARGIN_LOG_ODDS * weights, _MARGIN_LOG_ODDS * bias
    )


def score_quality(
    docs: DataFrame, model: LinearTextModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a quality `score` in [0, 1] and a `predicted` label (1 if `score` >= `threshold`).

    Only the text column is used. Null or empty text has no features and is scored by the bias only.
    """
    return model.classify(docs, threshold)


def word_and_shape_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the hash slots of word n-grams and word-shape n-grams (e.g. `Aa,` for `Hello,`)."""
    data = text.encode()
    if words := data.split():
        char_classes = np.frombuffer(data.translate(_BYTE_TO_SHAPE), np.uint8)
        shapes = (
            char_classes[np.append(True, char_classes[1:] != char_classes[:-1])]
            .tobytes()
            .split()
        )
        word_ids = _hash_words(words)
        shape_ids = _hash_words(shapes) + _REPEAT_MARKER
        shape_ids[1:][word_ids[1:] == word_ids[:-1]] = _REPEAT_MARKER
        yield from ngram_hashes(word_ids, _WORD_NGRAM_SIZES, SLOT_BITS)
        yield from ngram_hashes(shape_ids, _SHAPE_NGRAM_SIZES, SLOT_BITS)


def dual_coordinate_descent(
    rows: Sequence[np.ndarray],
    targets: Sequence[int],
    scales: np.ndarray,
    cost: float,
    bias_scale: float = 10.0,
    tolerance: float = 0.01,
    max_passes: int = 1000,
    seed: int = 0,
) -> tuple[np.ndarray, float]:
    """Fit a linear hinge-loss SVM and return its weights and bias (Hsieh et al., ICML 2008).

    Each row holds feature indices, with values taken from `scales`. The bias is an extra feature
    with constant value `bias_scale`. Each step solves the dual subproblem for one row. Rows whose
    dual variable stays at a bound leave the active set until the others converge (shrinking), and
    a final pass covers all rows.
    """
    weights, bias = np.zeros(len(scales)), 0.0
    squared_norms = [scales[row] @ scales[row] + bias_scale**2 for row in rows]
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(seed)
    active = all_indices = list(range(len(rows)))
    for _ in range(max_passes):
        max_violation, next_active = 0.0, []
        for index in rng.permutation(active).tolist():
            row, target, dual = rows[index], targets[index], duals[index]
            values = scales[row]
            gradient = target * (weights[row] @ values + bias) - 1
            if (dual == 0 and gradient >= 0) or (dual == cost and gradient <= 0):
                continue
            duals[index] = min(max(dual - gradient / squared_norms[index], 0.0), cost)
            step = target * (duals[index] - dual)
            weights[row] += step * values
            bias += step * bias_scale**2
            max_violation = max(max_violation, abs(gradient))
            next_active.append(index)
        if max_violation < tolerance and active is all_indices:
            break
        active = next_active if max_violation >= tolerance else all_indices
    return weights, float(bias)


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def _sample_examples(
    examples: LabeledExamples,
    features: SelectedFeatures,
    max_rows: int,
    max_nonzeros: int,
    seed: int,
) -> pa.Table:
    fraction = min(
        max_rows / (examples.negatives + examples.positives),
        max_nonzeros / features.indicators,
    )
    sample_key = xxhash64(lit(seed), "doc_id", "text") / 2.0**64 + 0.5
    sampled_df = examples.rows.withColumn("draw", sample_key).filter(
        col("draw") <= fraction
    )
    features_df = sampled_df.select(
        "draw", "label", features.column().alias("features")
    )
    return features_df.orderBy("draw").limit(max_rows).toArrow()
