"""Small test corpora. All texts are synthetic."""

import random

WORDS = "river stone cloud garden window market silver evening harbour letter meadow lamp".split()


def prose(seed, words=40, vocabulary=WORDS):
    return " ".join(random.Random(seed).choices(vocabulary, k=words))


# Exceeds the operators' text block size in both characters and words.
LONG_TEXT = prose(0, 270_000, ["a", "to", "of", "sun", "sea"])

# (doc_id, text, lang, source) rows covering nulls in every column, duplicates and extreme texts.
EDGE_CASE_ROWS = [
    (1, prose(1), "en", "web"),
    (2, prose(2), "en", "web"),
    (2, prose(2), "en", "web"),
    (3, prose(1), "de", None),
    (4, None, "en", "web"),
    (5, "", None, "books"),
    (6, " \t\n", "en", "books"),
    (7, "12 34 !?", None, None),
    (8, "é\U0001f600\x00", "fr", "web"),
    (9, LONG_TEXT, "en", "books"),
    (None, prose(3), "en", "web"),
    (None, None, None, None),
]


def create_documents_df(spark, rows):
    """Create a documents DataFrame from rows of doc_id, text, and optionally lang and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id bigint, text string, lang string, source string"
    )
    return df.selectExpr("*", "bigint(length(text)) AS n_chars").coalesce(2)


def create_labels_df(spark, column, rows):
    return spark.createDataFrame(list(rows), f"doc_id bigint, {column} int").coalesce(1)
