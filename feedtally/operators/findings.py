"""Scan feed files into a single table of findings.

A finding is a name, an error, a warning or a file status, as indicated by its `kind`. Loads,
quarantines, logs and diagnostics are all filters on this table, so files are decompressed and
parsed once regardless of how many outputs are needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    forall,
    inline,
    lit,
    parse_json,
    posexplode_outer,
    struct,
    transform,
    when,
)

from feedtally.functions.arrays import flat_map, let
from feedtally.functions.names import Dialect, has_all_fields
from feedtally.functions.trees import is_leaf, node_matches, walk_tree
from feedtally.operators.names import split_names
from feedtally.schemas import CVE, DICT
from feedtally.sources.archives import (
    BAD_DOCUMENT,
    NO_MEMBER,
    STATUSES,
    UNREADABLE,
    ZIP_ONLY,
)
from feedtally.sources.cve_feed import FEED_YEARS, get_item_roots, scan_items
from feedtally.sources.dictionary_feed import scan_dictionary

NAME = "name"

# Errors indicate data loss. They are quarantined and fail a strict load.
XML_ERROR = "xml_error"
INVALID_JSON = "invalid_json"
NODES_NOT_ARRAY = "nodes_not_array"
URI_NOT_STRING = "uri_not_string"
SHORT_NAME = "short_name"
NAME_ERRORS = (URI_NOT_STRING, SHORT_NAME)
CONTENT_ERRORS = (XML_ERROR, INVALID_JSON, NODES_NOT_ARRAY, *NAME_ERRORS)
ERRORS = (UNREADABLE, NO_MEMBER, *CONTENT_ERRORS)

# Warnings flag unexpected but harmless structures.
FEED_WITHOUT_ITEMS = "feed_without_items"
CHILDREN_NOT_ARRAY = "children_not_array"
CPE_MATCH_NOT_ARRAY = "cpe_match_not_array"
ROOT_WITHOUT_CPE = "root_without_cpe"
WARNINGS = (
    FEED_WITHOUT_ITEMS,
    CHILDREN_NOT_ARRAY,
    CPE_MATCH_NOT_ARRAY,
    ROOT_WITHOUT_CPE,
)

_FILE_COLUMNS = ("feed", "archive_id", "file_name", "path", "feed_year")


@dataclass(frozen=True)
class ScanOptions:
    """Options that control which files are read and how CPE names are parsed."""

    years: Sequence[int] = FEED_YEARS
    containers: Sequence[str] = ZIP_ONLY
    dialect: Dialect = Dialect.COMPAT


def scan_feed(
    feed: str, files: DataFrame, options: ScanOptions = ScanOptions()
) -> DataFrame:
    """Scan the files of one feed, 'dict' or 'cve', and return the findings.

    Each row identifies its file and, where applicable, has `item_pos`, `root_pos`, `uri` and
    `detail`. Exactly one row per file has a `status`.
    """
    findings = {DICT: _scan_dictionary_findings, CVE: _scan_yearly_feed_findings}[feed](
        files, options
    )
    is_short = (col("kind") == NAME) & ~has_all_fields(col("uri"), options.dialect)
    kind = when(is_short, SHORT_NAME).otherwise(col("kind"))
    return findings.withColumns({"feed": lit(feed), "kind": kind}).select(
        *_FILE_COLUMNS, "status", "item_pos", "root_pos", "kind", "uri", "detail"
    )


def select_valid_names(findings: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per valid name, with `keep_cols` and the raw `uri`."""
    return findings.filter(col("kind") == NAME).select(*keep_cols, "uri")


def parse_name_rows(
    findings: DataFrame, dialect: Dialect, *keep_cols: str
) -> DataFrame:
    """Return one row per valid name, with `keep_cols` and the eleven parsed name fields."""
    return split_names(select_valid_names(findings, *keep_cols), dialect)


def filter_by_reason(findings: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Filter findings by `kind`, e.g. `ERRORS` or `WARNINGS`, and rename the column to `reason`."""
    filtered = findings.filter(col("kind").isin(*reasons))
    # These rows are sparse among the names, so rebalance to avoid writing one tiny file per task.
    return filtered.withColumnRenamed("kind", "reason").drop("status").hint("rebalance")


def build_load_log(findings: DataFrame) -> DataFrame:
    """Return one row per file, with its `status`, `rows_loaded` and `names_rejected`."""
    kind = col("kind")
    statuses = lit(list(STATUSES))
    # Aggregate the status as a number to avoid a sort-based aggregation over all findings.
    status_index = F.max(array_position(statuses, col("status"))).cast("int")
    return findings.groupBy(*_FILE_COLUMNS).agg(
        element_at(statuses, status_index).alias("status"),
        count_if(kind == NAME).alias("rows_loaded"),
        count_if(kind.isin(*NAME_ERRORS)).alias("names_rejected"),
    )


def _scan_dictionary_findings(files: DataFrame, options: ScanOptions) -> DataFrame:
    null_cols = dict.fromkeys(
        ["feed_year", "item_pos", "root_pos"], lit(None).cast("int")
    )
    kind = coalesce(_status_to_kind(XML_ERROR), lit(NAME))
    return scan_dictionary(files, options.containers).withColumns(
        {**null_cols, "kind": kind}
    )


def _scan_yearly_feed_findings(files: DataFrame, options: ScanOptions) -> DataFrame:
    roots = col("roots")
    file_or_item_kind = col("above_roots")
    file_or_item_kind_expr = (
        when(col("status").isNotNull(), _status_to_kind(INVALID_JSON))
        .when(col("item_pos").isNull(), FEED_WITHOUT_ITEMS)
        .when(roots.isNull(), NODES_NOT_ARRAY)
    )
    nodes = walk_tree(col("root"), col("root_pos"))
    findings = coalesce(
        when(file_or_item_kind.isNotNull(), array(_build_finding(file_or_item_kind))),
        when(col("root_pos").isNotNull(), _extract_tree_findings(nodes)),
    )
    return (
        scan_items(files, options.years, options.containers)
        .withColumn("roots", get_item_roots(parse_json("item_json")))
        .withColumn("above_roots", file_or_item_kind_expr)
        .select("*", posexplode_outer(roots).alias("root_pos", "root"))
        .select("*", inline(findings))
    )


def _extract_tree_findings(nodes: Column) -> Column:
    def warn_if(condition: Column, kind: str) -> Column:
        return when(condition, array(_build_finding(lit(kind)))).otherwise(array())

    def build_match_finding(match: Column) -> Column:
        return _build_finding(
            when(match["uri"].isNull(), URI_NOT_STRING).otherwise(NAME), match["uri"]
        )

    def extract_node_findings(node: Column) -> Column:
        not_array_warning = array(_build_finding(lit(CPE_MATCH_NOT_ARRAY)))
        leaf_findings = coalesce(
            transform(node_matches(node), build_match_finding), not_array_warning
        )
        return concat(
            warn_if(node["body"]["children"].isNull(), CHILDREN_NOT_ARRAY),
            when(is_leaf(node), leaf_findings).otherwise(array()),
        )

    def with_root_warning(findings: Column) -> Column:
        has_no_cpe = forall(findings, lambda finding: finding["uri"].isNull())
        return concat(findings, warn_if(has_no_cpe, ROOT_WITHOUT_CPE))

    return let(flat_map(nodes, extract_node_findings), with_root_warning)


def _build_finding(kind: Column, uri: Column | None = None) -> Column:
    return struct(kind.alias("kind"), lit(uri).cast("string").alias("uri"))


def _status_to_kind(bad_document_kind: str) -> Column:
    return when(col("status") == BAD_DOCUMENT, bad_document_kind).otherwise(
        col("status")
    )
