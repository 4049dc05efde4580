"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a language or document. The out-of-place
distance sums the rank differences between the two profiles over the document's n-grams. An n-gram
missing from the language profile incurs a penalty equal to the profile size.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, log2

from feedtally.llm.columns import (
    limit_arrow_batch_size,
    apply_text_udf,
    sanitize_utf8,
    iter_texts,
    with_struct_fields,
)
from feedtally.llm.lookups import join_by_size
from feedtally.llm.ngrams import ValueCounter, code_points, ngram_hashes
from feedtally.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Profiles are serialized to every task, so cap the number of languages.
MAX_LANGUAGES = 1000

_NGRAM_SIZES = range(1, 5)
_SPACE = np.uint32(ord(" "))
_RANKING_SALTS = 256
_BANDS_PER_DOUBLING = 4


class LanguageProfiles:
    """Ranks of the top `size` hashed n-grams for each language."""

    def __init__(self, ranks: pa.Table, size: int):
        ranks = ranks.sort_by("gram")
        self.size = size
        self.languages = sorted(ranks["lang"].unique().to_pylist())
        self._grams = ranks["gram"].to_numpy().astype(np.uint32)
        self._ranks = ranks["rank"].to_numpy()
        self._owners = np.searchsorted(
            np.array(self.languages, object), ranks["lang"].to_numpy()
        )

    def nearest(self, text: str, doc_profile_size: int) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance."""
        ngrams, counts = ValueCounter(hash_letter_ngrams(text)).totals()
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[:doc_profile_size]]
        distances = self._distances(profile)
        best_idx = distances.argmin()
        return self.languages[best_idx], 1 - distances[best_idx] / (
            len(profile) * self.size
        )

    def _distances(self, profile: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self._grams, profile)
        match_counts = np.searchsorted(self._grams, profile, "right") - starts
        doc_ranks = np.repeat(np.arange(len(profile)), match_counts)
        match_indices = (
            np.arange(len(doc_ranks))
            + (starts + match_counts - match_counts.cumsum())[doc_ranks]
        )
        rank_diffs = np.minimum(
            np.abs(self._ranks[match_indices] - doc_ranks), self.size
        )
        similarities = np.bincount(
            self._owners[match_indices], self.size - rank_diffs, len(self.languages)
        )
        return len(profile) * self.size - similarities


@scratch_scope()
def fit_profiles(docs: DataFrame, size: int = 4000) -> LanguageProfiles:
    """Fit a profile of the top `size` n-grams for each `lang`, using all of its texts.

    Rows with a null `lang` or no letters are ignored. Ties are broken by n-gram hash. Counts are
    pre-aggregated per batch before the shuffle, and ranked within salted partitions first.
    """
    limit_arrow_batch_size(docs.sparkSession)
    examples = docs.select(col("lang").cast("string"), sanitize_utf8()).dropna()
    counts = materialize(
        examples.mapInArrow(_count_ngrams, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    ranked = _select_candidate_ngrams(counts, size)
    for partition_cols in (["lang", col("gram") % _RANKING_SALTS], ["lang"]):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc("count"), "gram")
        )
        ranked = ranked.withColumn("rank", row_number - 1).filter(col("rank") < size)
    ranks = (
        ranked.select("lang", "gram", "rank").limit(MAX_LANGUAGES * size + 1).toArrow()
    )
    if len(ranks["lang"].unique()) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(ranks, size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, doc_profile_size: int = 400
) -> DataFrame:
    """Add the predicted language `lang_pred` and a profile similarity `score` from 0 to 1.

    Only `text` is read. N-grams are counted over the full text, and the top `doc_profile_size` are
    compared. Null texts and texts without letters get `und` and 0, as do all texts if `profiles`
    is empty. Ties are broken by language name. No shuffle is required.
    """
    return_type = "struct<lang_pred: string, score: double>"
    prediction = apply_text_udf(
        lambda text: profiles.nearest(text, doc_profile_size), "text", return_type
    )
    return with_struct_fields(docs, prediction)


def hash_letter_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram hashes of the lowercased letters, with a single space around each letter run."""
    chars = code_points(f" {text.lower()} ")
    is_letter = np.char.isalpha(chars.view("<U1"))
    if is_letter.any():
        keep_mask = np.append(True, is_letter[1:] | is_letter[:-1])
        yield from ngram_hashes(
            np.where(is_letter, chars, _SPACE)[keep_mask], _NGRAM_SIZES
        )


def _select_candidate_ngrams(counts: DataFrame, size: int) -> DataFrame:
    """Use a count histogram to prune n-grams that cannot rank in their language's top `size`."""
    banded = counts.withColumn("band", floor(log2("count") * _BANDS_PER_DOUBLING))
    band_window = Window.partitionBy("lang").orderBy(desc("band"))
    preceding_count = F.sum("count").over(band_window) - col("count")
    bands = banded.groupBy("lang", "band").count().withColumn("ahead", preceding_count)
    candidate_bands = bands.filter(col("ahead") < size).select("lang", "band")
    return join_by_size(banded, candidate_bands, candidate_bands.columns, "left_semi")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counters = defaultdict(ValueCounter)
        for language, text in zip(batch["lang"].to_pylist(), iter_texts(batch["text"])):
            counters[language].add(hash_letter_ngrams(text))
        for language, counter in counters.items():
            ngrams, counts = counter.totals()
            columns = [
                pa.repeat(language, len(ngrams)),
                ngrams.astype(np.int64),
                counts,
            ]
            yield pa.record_batch(columns, ["lang", "gram", "count"])
