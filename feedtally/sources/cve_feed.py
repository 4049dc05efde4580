"""Read CVE items from downloaded yearly vulnerability feeds."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    parse_json,
    posexplode,
    regexp_extract,
    when,
)

from feedtally.functions.times import parse_feed_time
from feedtally.functions.variants import json_array, json_number, json_string
from feedtally.session import apply_required_settings
from feedtally.sources.archives import (
    BAD_DOCUMENT,
    MAX_BUFFER_BYTES,
    ZIP_ONLY,
    CorruptFileError,
)
from feedtally.sources.documents import DocumentFormat, SplitRule, scan_documents
from feedtally.sources.json_items import ARRAY_STARTS, NOT_AN_ARRAY, iter_array_elements
from feedtally.sources.oversized_json import (
    ITEM_FIELD_PATHS,
    ITEM_ROOTS_PATH,
    restate_item,
)

# The years loaded by default, and the file name pattern of a yearly feed.
FEED_YEARS = range(2002, 2023)
_FEED_FILE_PATTERN = r"nvdcve-1\.1-([0-9]{4})\.json"

_ITEMS_KEY = "CVE_Items"
_ITEM_BOUNDARY = re.compile(rb',(?=\s*\{\s*"(?:cve|configurations)"\s*:)')


def scan_items(
    files_df: DataFrame,
    years: Sequence[int] = FEED_YEARS,
    extensions: Sequence[str] = ZIP_ONLY,
) -> DataFrame:
    """Return one row per item plus the status rows from `scan_documents`, all with `feed_year`.

    Each item has a zero-based `item_pos` and its JSON text in `item_json`, rewritten if Spark could
    not otherwise parse it. A valid document without an items array produces one row with both
    columns null. Invalid JSON produces no items.
    """
    apply_required_settings(files_df.sparkSession)
    extension_pattern = "|".join(re.escape(extension) for extension in extensions)
    year = regexp_extract(
        "file_name", rf"\A{_FEED_FILE_PATTERN}(?:{extension_pattern})\z", 1
    ).try_cast("int")
    files_with_year_df = files_df.withColumn("feed_year", year)
    file_filter = col("feed_year").isin(list(years))
    scanned_df = scan_documents(
        files_with_year_df, file_filter, FEED_FORMAT
    ).withColumnRenamed("text", "item_json")
    item_pos = when(col("item_json").isNotNull(), col("place").cast("int"))
    return scanned_df.withColumn("item_pos", item_pos).drop("place")


def get_item_roots(item: Column) -> Column:
    """Return a VARIANT item's root configuration nodes, or null if missing or not an array."""
    return json_array(item, f"$.{ITEM_ROOTS_PATH}")


def extract_item_fields(scanned_df: DataFrame) -> DataFrame:
    """Extract the main fields of each scanned item. Missing or wrongly typed values become null."""
    item = col("item")
    paths = {column: f"$.{path}" for column, path in ITEM_FIELD_PATHS.items()}
    parsed_df = scanned_df.dropna(subset="item_pos").withColumn(
        "item", parse_json("item_json")
    )
    return parsed_df.select(
        "archive_id",
        "item_pos",
        "feed_year",
        json_string(item, paths["cve_id"]).alias("cve_id"),
        parse_feed_time(json_string(item, paths["published_at"])).alias("published_at"),
        json_number(item, paths["base_score"]).alias("base_score"),
        array_size(get_item_roots(item)).alias("roots"),
    )


def explode_root_nodes(scanned_df: DataFrame) -> DataFrame:
    """Explode items into one row per root configuration node, with `root_pos` and VARIANT `root`."""
    roots = posexplode(get_item_roots(parse_json("item_json"))).alias(
        "root_pos", "root"
    )
    return scanned_df.select("archive_id", "feed_year", "item_pos", roots)


def _parse_items(document: Iterable[bytes]) -> Iterator[str | None]:
    # Validate the whole document before yielding any items; for duplicate keys, use the last
    # value. Small documents are buffered in memory; large ones require a second pass.
    buffered_items = []
    size = 0
    last_sentinel = NOT_AN_ARRAY
    first_item_index = 0
    try:
        for count, element in enumerate(
            iter_array_elements(document, _ITEMS_KEY), start=1
        ):
            if element in (ARRAY_STARTS, NOT_AN_ARRAY):
                buffered_items, size, last_sentinel, first_item_index = (
                    [],
                    0,
                    element,
                    count,
                )
            elif (size := size + len(element)) <= MAX_BUFFER_BYTES:
                buffered_items.append(element)
    except ValueError as error:
        raise CorruptFileError(BAD_DOCUMENT, error) from error

    if last_sentinel == NOT_AN_ARRAY:
        yield None
    elif size <= MAX_BUFFER_BYTES:
        yield from map(restate_item, buffered_items)
    else:
        yield from map(
            restate_item,
            islice(iter_array_elements(document, _ITEMS_KEY), first_item_index, None),
        )


def _build_split_rule(_head: bytes, marker: str) -> SplitRule:
    return SplitRule(
        _ITEM_BOUNDARY,
        f",{marker}]}}".encode(),
        f'{{"{_ITEMS_KEY}":[{marker},'.encode(),
    )


FEED_FORMAT = DocumentFormat(_parse_items, _build_split_rule)
