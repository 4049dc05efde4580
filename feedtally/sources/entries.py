"""Parse a column of dictionary entries, each a single `cpe-item` XML element.

Spark's `xpath` fails the whole job on one malformed value, so entries are parsed in Arrow batches.
"""

from collections import defaultdict
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from feedtally.sources.dictionary_feed import NAME_ELEMENT
from feedtally.sources.expanding import expand_rows

_XML_LANG = "{http://www.w3.org/XML/1998/namespace}lang"

_FIELD_TYPES = {
    "uri": "string",
    "title": "string",
    "deprecated": "boolean",
    "reference_count": "int",
    "names": "array<string>",
    "replacements": "array<string>",
    "fault": "string",
}


def parse_entries(entries_df: DataFrame, *fields: str) -> DataFrame:
    """Replace the `entry_xml` column with the requested `fields`, matching elements by local name.

    - `uri`: the `name` attribute of the first `cpe23-item`
    - `title`: the text of the first en-US title
    - `deprecated`: whether the root element is marked as deprecated
    - `reference_count`: the number of `reference` elements
    - `names`: all attribute values of all `cpe23-item` elements
    - `replacements`: the `name` attributes of the `deprecated-by` elements
    - `fault`: the reason `uri` is null: 'null_xml', 'xml_error' or 'no_name'

    For null or malformed XML, every field except `fault` is null.
    """

    def parse_row(row: dict) -> list[tuple]:
        return [_parse_entry(row["entry_xml"], fields)]

    schema_ddl = ", ".join(f"{field} {_FIELD_TYPES[field]}" for field in fields)
    return expand_rows(entries_df, parse_row, schema_ddl, ["entry_xml"])


def _parse_entry(text: str | None, fields: tuple[str, ...]) -> tuple:
    try:
        entry = _Entry(text or "")
    except ElementTree.ParseError:
        error_code = "null_xml" if text is None else "xml_error"
        return tuple(error_code if field == "fault" else None for field in fields)
    return tuple(getattr(entry, field)() for field in fields)


class _Entry:
    """A well-formed entry, with one accessor method per field."""

    def __init__(self, text: str):
        self._root = ElementTree.fromstring(text)
        self._elements = defaultdict(list)
        for element in self._root.iter():
            self._elements[element.tag.rpartition("}")[2]].append(element)

    def uri(self) -> str | None:
        return next((item.get("name") for item in self._elements[NAME_ELEMENT]), None)

    def title(self) -> str | None:
        titles = (
            title
            for title in self._elements["title"]
            if title.get(_XML_LANG) == "en-US"
        )
        return next(("".join(title.itertext()) for title in titles), None)

    def deprecated(self) -> bool:
        return self._root.get("deprecated") == "true"

    def reference_count(self) -> int:
        return len(self._elements["reference"])

    def names(self) -> list[str]:
        return [
            value
            for item in self._elements[NAME_ELEMENT]
            for value in item.attrib.values()
        ]

    def replacements(self) -> list[str]:
        replacement_names = (
            element.get("name") for element in self._elements["deprecated-by"]
        )
        return [name for name in replacement_names if name is not None]

    def fault(self) -> str | None:
        return "no_name" if self.uri() is None else None
