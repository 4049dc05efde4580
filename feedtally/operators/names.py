"""Parse raw CPE names into fields and validate them against the naming standard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    when,
)

from feedtally.functions.arrays import evaluate_once
from feedtally.functions.names import (
    NAME_PREFIX,
    NAME_TOKENS,
    PREFIX_TOKENS,
    Dialect,
    has_all_fields,
    tokenize_name,
    tokens_to_fields,
    decode_triple_key,
    triple_key,
)
from feedtally.schemas import PARTS, TRIPLE
from feedtally.sources.entries import parse_entries


def split_names(names: DataFrame, dialect: Dialect = Dialect.COMPAT) -> DataFrame:
    """Replace `uri` with the eleven name fields, dropping rows that `find_rejected_names` reports."""
    tokens = col("_tokens")
    return (
        names.withColumn("_tokens", evaluate_once(tokenize_name(col("uri"), dialect)))
        .filter(array_size(tokens) >= NAME_TOKENS)
        .select("*", *tokens_to_fields(tokens, dialect))
        .drop("uri", "_tokens")
    )


def find_rejected_names(
    names: DataFrame, dialect: Dialect = Dialect.COMPAT
) -> DataFrame:
    """Return the rows that cannot be parsed, with a `reason` of 'null_name' or 'short_name'."""
    uri = col("uri")
    reason = when(uri.isNull(), "null_name").when(
        ~has_all_fields(uri, dialect), "short_name"
    )
    return names.withColumn("reason", reason).dropna(subset="reason")


def with_triples(names: DataFrame) -> DataFrame:
    """Keep the rows with a parseable `uri` and add its part, vendor and product as columns."""
    uri = col("uri")
    return names.filter(has_all_fields(uri)).select(
        "*", *decode_triple_key(triple_key(uri))
    )


def extract_entry_names(entries: DataFrame) -> DataFrame:
    """Return one row of `entry_id` and `uri` per `cpe23-item` attribute in well-formed entries.

    Entries are parsed map-side, so only the extracted names are shuffled for deduplication.
    """
    parsed = parse_entries(entries.select("entry_id", "entry_xml"), "names")
    exploded = parsed.select("entry_id", posexplode("names").alias("place", "uri"))
    return exploded.distinct().drop("place")


def find_rule_violations(names: DataFrame) -> DataFrame:
    """Return each row once per `rule` of the naming standard that its `uri` violates."""
    uri, tokens = col("uri"), col("_tokens")
    part = coalesce(get(tokens, PREFIX_TOKENS), lit(""))
    rules = {
        "null_name": uri.isNull(),
        "prefix": ~uri.startswith(NAME_PREFIX),
        "token_count": array_size(tokens) != NAME_TOKENS,
        "part": uri.isNotNull() & ~part.isin(*PARTS),
        "empty_field": array_contains(tokens, ""),
        "upper_case": uri.rlike("[A-Z]"),
        "white_space": uri.rlike(r"[ \t\r\n]"),
        "non_ascii": octet_length(uri) > length(uri),
    }
    violations = array_compact(
        array(*(when(condition, rule) for rule, condition in rules.items()))
    )
    tokenized = names.withColumn(
        "_tokens", evaluate_once(tokenize_name(uri, Dialect.SPEC))
    )
    return tokenized.withColumn("rule", explode(violations)).drop("_tokens")


def find_conflated_products(names: DataFrame) -> DataFrame:
    """Find products under `Dialect.COMPAT` that map to multiple products under `Dialect.SPEC`.

    `true_products` counts the `SPEC` products, and `name_count` counts their `name_id` values.
    """
    uri = col("uri")
    spec_triple = F.slice(
        tokenize_name(uri, Dialect.SPEC), PREFIX_TOKENS + 1, len(TRIPLE)
    )
    return (
        with_triples(names)
        # The dialects agree on triples without a backslash, so few names need to be shuffled.
        .filter(concat(*TRIPLE).contains("\\") & has_all_fields(uri, Dialect.SPEC))
        .groupBy(*TRIPLE, spec_triple)
        .agg(count_distinct("name_id").alias("names"))
        .groupBy(*TRIPLE)
        .agg(count("*").alias("true_products"), F.sum("names").alias("name_count"))
        .filter(col("true_products") > 1)
    )
