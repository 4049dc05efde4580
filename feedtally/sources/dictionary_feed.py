"""Read CPE names from downloaded product dictionaries.

Spark's XML source cannot open ZIP files, does not report truncated documents, and ignores
attributes not declared in its schema, so tasks stream the documents through expat instead.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedtally.sources.archives import BAD_DOCUMENT, ZIP_ONLY, CorruptFileError
from feedtally.sources.documents import DocumentFormat, SplitRule, scan_documents

# The dictionary's published file name, and the XML element that holds its CPE names.
DICTIONARY_DOCUMENT = "official-cpe-dictionary_v2.3.xml"
NAME_ELEMENT = "cpe23-item"

# Separates the namespace from the local name. It is invalid in XML, so neither can contain it.
_SEPARATOR = "\x01"

# Exceptions raised for malformed XML or an unsupported declared encoding.
_XML_ERRORS = (expat.ExpatError, LookupError, ValueError)

_ENTRY_BOUNDARY = re.compile(rb"(?=<(?:[\w.-]+:)?cpe-item[\s>])")


def scan_dictionary(
    files_df: DataFrame, extensions: Sequence[str] = ZIP_ONLY
) -> DataFrame:
    """Return one row with `uri` per dictionary name, plus the status rows from `scan_documents`.

    A name is any attribute value of a `cpe23-item` element, in any namespace, deprecated or not.
    On an XML error, names parsed so far are kept and the file's status is `BAD_DOCUMENT`.
    """
    file_filter = col("file_name").isin(
        [DICTIONARY_DOCUMENT + extension for extension in extensions]
    )
    scanned_df = scan_documents(files_df, file_filter, DICTIONARY_FORMAT)
    return scanned_df.drop("place").withColumnRenamed("text", "uri")


def _parse_names(document: Iterable[bytes]) -> Iterator[str]:
    names = []

    def on_start(tag: str, attributes: dict) -> None:
        if tag.endswith(NAME_ELEMENT) and tag.rpartition(_SEPARATOR)[2] == NAME_ELEMENT:
            names.extend(attributes.values())

    parser = expat.ParserCreate(namespace_separator=_SEPARATOR)
    parser.StartElementHandler = on_start
    try:
        for chunk in document:
            parser.Parse(chunk, False)
            yield from names
            names.clear()
        parser.Parse(b"", True)
    except _XML_ERRORS as error:
        yield from names
        raise CorruptFileError(BAD_DOCUMENT, error) from error
    yield from names


def _build_split_rule(head: bytes, marker: str) -> SplitRule | None:
    """Split before entries, prefixing each split with everything before the root's first child."""
    start_tags = []
    parser = expat.ParserCreate()
    parser.StartElementHandler = lambda tag, _: start_tags.append(
        (tag, parser.CurrentByteIndex)
    )
    with suppress(*_XML_ERRORS):
        parser.Parse(head, False)
    if len(start_tags) < 2:
        return None
    (root_tag, _), (_, first_child_offset) = start_tags[:2]
    marker_element = f'<{NAME_ELEMENT} name="{marker}"/>'.encode()
    return SplitRule(
        _ENTRY_BOUNDARY,
        marker_element + f"</{root_tag}>".encode(),
        head[:first_child_offset] + marker_element,
    )


DICTIONARY_FORMAT = DocumentFormat(_parse_names, _build_split_rule)
