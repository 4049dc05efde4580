"""Operator configuration shared by the named queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from feedtally.llm.mixing import mix_sources, lookup_weight
from feedtally.llm.tokenizing import Tokenizer, load_tokenizer, token_count

TOKENIZER_FILE = "byte_bpe_50k.json"

# Curated sources by domain. All other sources default to the web domain.
DOMAIN_SOURCES = {
    "wiki": ("src1", "src2", "src3"),
    "books": ("src4", "src5", "src6", "src7"),
    "news": ("src8", "src9", "src10", "src11", "src12"),
}
DOMAIN_WEIGHTS = {"web": 0.4, "wiki": 0.2, "books": 0.2, "news": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
OTHER_LANGUAGE_WEIGHT = 0.05
BUDGET_SHARE = 0.8
MAX_EPOCHS = 2

# A text's language is treated as unknown if its best profile score is below this threshold.
MIN_LANGUAGE_SCORE = 0.3

NUM_NEIGHBOURS = 20

# 1.0 gives exact search. Larger values sharply reduce recall when vector norms vary.
RELAXATION = 1.0


def load_default_tokenizer() -> Tokenizer:
    return load_tokenizer(TOKENIZER_FILE)


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Mix documents by domain, then language, then equally by source. Requires a `tokens` count."""
    domain = lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = when(col("source").isin(*sources), name).otherwise(domain)
    weights_by_level = {
        "domain": lookup_weight("domain", DOMAIN_WEIGHTS),
        "lang": lookup_weight("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        "source": lit(1.0),
    }
    return mix_sources(
        docs.withColumn("domain", domain),
        weights_by_level,
        col("tokens"),
        budget_share=BUDGET_SHARE,
        max_epochs=MAX_EPOCHS,
    )


def with_token_counts(docs: DataFrame) -> DataFrame:
    """Add a `tokens` column with each document's token count."""
    return docs.withColumn("tokens", token_count("text", load_default_tokenizer()))
