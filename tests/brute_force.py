"""Brute-force Python reference implementations of the queries that SQL cannot express.

Each query takes a data directory.
"""

import gzip
import hashlib
import io
import json
import re
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime
from xml.etree import ElementTree

from tests.support import DICTIONARY_FILE, feed_file, read_table_rows, utc

YEARS = {feed_file(year): year for year in range(2002, 2023)}
INVALID = object()


def get(value, *keys, kind=object):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, kind) else None


def parse_json(text):
    try:
        text = text.decode() if isinstance(text, bytes) else text
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID


def walk_nodes(node):
    yield node
    for child in get(node, "children", kind=list) or []:
        yield from walk_nodes(child)


def get_leaf_nodes(root):
    return [node for node in walk_nodes(root) if not get(node, "children", kind=list)]


def get_cpe_matches(root):
    return [
        match
        for node in get_leaf_nodes(root)
        for match in get(node, "cpe_match", kind=list) or []
    ]


def get_uri(match):
    return get(match, "cpe23Uri", kind=str)


def is_valid_uri(uri):
    return uri is not None and uri.count(":") >= 12


def fields(uri):
    tokens = uri.split(":")
    return (*tokens[2:10], tokens[11], tokens[10], tokens[12])


def triple(uri):
    return fields(uri)[:3]


def find_by_local_name(root, local_name):
    return [
        element for element in root.iter() if element.tag.split("}")[-1] == local_name
    ]


@dataclass
class Download:
    feed: str
    id: int
    file_name: str
    is_early: bool
    year: int | None = None
    status: str = "skipped"
    items: list | None = None
    found: list = field(default_factory=list)

    @property
    def names(self):
        return [uri for _, uri in self.found if is_valid_uri(uri)]

    def roots(self):
        for item_pos, item in enumerate(self.items or []):
            for root_pos, root in enumerate(
                get(item, "configurations", "nodes", kind=list) or []
            ):
                yield item_pos, root_pos, root


def decompress(file_name, content):
    try:
        if file_name.endswith(".zip"):
            return "ok", zipfile.ZipFile(io.BytesIO(content)).read(file_name[:-4])
        return "ok", gzip.decompress(content) if file_name.endswith(".gz") else content
    except KeyError:
        return "no_member", None
    except Exception:
        return "unreadable", None


def read_xml(download, document):
    class Collector:
        def start(self, tag, attributes):
            if tag.split("}")[-1] == "cpe23-item":
                download.found += [(None, value) for value in attributes.values()]

    try:
        ElementTree.fromstring(document, ElementTree.XMLParser(target=Collector()))
    except (ElementTree.ParseError, LookupError):
        download.status = "bad_document"


def read_json(download, document):
    value = parse_json(document)
    if value is INVALID:
        download.status = "bad_document"
    download.items = get(value, "CVE_Items", kind=list)
    download.found = [
        (item_pos, get_uri(match))
        for item_pos, _, root in download.roots()
        for match in get_cpe_matches(root)
    ]


def iter_downloads(data_dir, *feeds, endings=(".zip",)):
    for feed in feeds:
        year_by_member = {DICTIONARY_FILE: None} if feed == "dict" else YEARS
        year_by_file_name = {
            member + suffix: year
            for member, year in year_by_member.items()
            for suffix in endings
        }
        for row in read_table_rows(data_dir, f"{feed}_archives"):
            is_early = row["fetched_at"] < utc(2023, 2, 15)
            download = Download(feed, row["archive_id"], row["file_name"], is_early)
            if download.file_name in year_by_file_name:
                download.year = year_by_file_name[download.file_name]
                download.status, document = decompress(
                    download.file_name, row["content"]
                )
                if download.status == "ok":
                    download.status = "loaded"
                    (read_xml if feed == "dict" else read_json)(download, document)
            yield download


def load_dictionary(data_dir):
    return [fields(uri) for d in iter_downloads(data_dir, "dict") for uri in d.names]


def load_cve_mentions(data_dir):
    return [fields(uri) for d in iter_downloads(data_dir, "cve") for uri in d.names]


def yearly_union_all(data_dir):
    return [
        (d.year, *fields(uri))
        for d in iter_downloads(data_dir, "cve")
        for uri in d.names
    ]


def stream_archive_load(data_dir):
    return [
        (d.id, d.year, uri) for d in iter_downloads(data_dir, "cve") for uri in d.names
    ]


def dictionary_xml_scan(data_dir):
    downloads = iter_downloads(data_dir, "dict", endings=(".zip", ".gz", ""))
    return [(d.id, uri) for d in downloads for _, uri in d.found]


def put_feeds(data_dir):
    for d in iter_downloads(data_dir, "dict", "cve"):
        yield d.feed, d.id, d.file_name, d.status, len(d.names), len(d.found) - len(
            d.names
        )


def resume_feed_load(data_dir):
    downloads = iter_downloads(data_dir, "dict", "cve")
    counts = Counter((d.feed, d.id, *triple(uri)) for d in downloads for uri in d.names)
    return [(*key, count) for key, count in counts.items()]


def reload_feed_years(data_dir):
    downloads = list(iter_downloads(data_dir, "cve"))
    refreshed_years = {
        d.year for d in downloads if d.names and not d.is_early and d.year >= 2018
    }
    current_downloads = [
        d for d in downloads if d.is_early != (d.year in refreshed_years)
    ]
    counts = Counter(
        (d.year, *triple(uri)) for d in current_downloads for uri in d.names
    )
    return [(*key, count, key[0] in refreshed_years) for key, count in counts.items()]


def feeds_to_reports(data_dir):
    return build_report_lines(sorted({row[:3] for row in load_cve_mentions(data_dir)}))


def republish_reports(data_dir):
    tables = {
        "dict": ("tbl_cpe", "tbl_cpe_dict"),
        "cve": ("tbl_cpe_from_cve", "tbl_cpe_cve"),
    }
    for feed, (names_table, products_table) in tables.items():
        downloads = iter_downloads(data_dir, feed)
        refreshed_triples = [
            triple(uri) for d in downloads if not d.is_early for uri in d.names
        ]
        yield names_table, 0, str(len(refreshed_triples))
        yield products_table, 0, str(len(set(refreshed_triples)))
    report_texts = defaultdict(str)
    for report, _, line in build_report_lines(sorted(set(refreshed_triples))):
        report_texts[report] += f"{line}\n"
    for report, text in report_texts.items():
        yield from (
            (report, line_number, line)
            for line_number, line in enumerate(text.split("\n")[:-1], 1)
        )


def build_report_lines(triples):
    reports = {"part_vendor_product": triples}
    for report, key_length in (("group_by_part", 1), ("group_by_part_vendor", 2)):
        counts = Counter(row[:key_length] for row in triples)
        reports[report] = [(*key, str(count)) for key, count in counts.most_common()]
    for report, lines in reports.items():
        yield from (
            (report, line_number, ",".join(line))
            for line_number, line in enumerate(lines, 1)
        )


def feeds_to_coverage(data_dir):
    listing_counts = Counter(row[:3] for row in load_dictionary(data_dir))
    mention_counts = Counter(row[:3] for row in load_cve_mentions(data_dir))
    shared_products = {key[2] for key in listing_counts} & {
        key[2] for key in mention_counts
    }
    for key in listing_counts | mention_counts:
        status = (
            "both"
            if key[2] in shared_products
            else "dict_only" if listing_counts[key] else "cve_only"
        )
        yield *key, listing_counts[key], mention_counts[key], status


def feed_diagnostics(data_dir):
    for d in iter_downloads(data_dir, "cve"):
        if d.status == "loaded" and d.items is None:
            yield d.id, d.year, None, None, "feed_without_items"
        for *position, root in d.roots():
            reasons = [
                "children_not_array"
                for n in walk_nodes(root)
                if get(n, "children", kind=list) is None
            ]
            reasons += [
                "cpe_match_not_array"
                for n in get_leaf_nodes(root)
                if get(n, "cpe_match", kind=list) is None
            ]
            reasons += ["root_without_cpe"] * all(
                get_uri(match) is None for match in get_cpe_matches(root)
            )
            yield from ((d.id, d.year, *position, reason) for reason in reasons)


def record_validation(data_dir):
    for d in iter_downloads(data_dir, "dict", "cve"):
        if d.status == "bad_document":
            yield d.feed, d.id, None, (
                "xml_error" if d.feed == "dict" else "invalid_json"
            ), None
        for item_pos, item in enumerate(d.items or []):
            if get(item, "configurations", "nodes", kind=list) is None:
                yield d.feed, d.id, item_pos, "nodes_not_array", None
        for item_pos, uri in d.found:
            if not is_valid_uri(uri):
                yield d.feed, d.id, item_pos, (
                    "uri_not_string" if uri is None else "short_name"
                ), uri


def zip_member_scan(data_dir):
    for feed in ("dict", "cve"):
        first_id_by_document = {}
        for row in sorted(
            read_table_rows(data_dir, f"{feed}_archives"),
            key=lambda row: row["archive_id"],
        ):
            if row["file_name"].endswith(".zip"):
                status, document = decompress(row["file_name"], row["content"])
                metadata = None, None, None
                if status == "ok":
                    digest = hashlib.sha256(document).hexdigest()
                    metadata = len(document), digest, first_id_by_document.get(document)
                    first_id_by_document.setdefault(document, row["archive_id"])
                yield feed, row["archive_id"], row["file_name"][:-4], status, *metadata


def cve_feed_scan(data_dir):
    def parse_timestamp(text):
        try:
            parts = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d)Z", text).groups()
            return datetime(*map(int, parts), tzinfo=UTC)
        except (AttributeError, TypeError, ValueError):
            return None

    for d in iter_downloads(data_dir, "cve", endings=(".zip", ".gz", "")):
        for item_pos, item in enumerate(d.items or []):
            score = get(item, "impact", "baseMetricV3", "cvssV3", "baseScore")
            yield (
                *(
                    d.id,
                    item_pos,
                    d.year,
                    get(item, "cve", "CVE_data_meta", "ID", kind=str),
                ),
                parse_timestamp(get(item, "publishedDate")),
                float(score) if type(score) in (int, float) else None,
                length(get(item, "configurations", "nodes", kind=list)),
            )


def cve_root_nodes(data_dir):
    for d in iter_downloads(data_dir, "cve"):
        for *position, root in d.roots():
            sizes = (
                length(get(root, key, kind=list)) for key in ("children", "cpe_match")
            )
            yield d.id, d.year, *position, get(root, "operator", kind=str), *sizes


def length(values):
    return None if values is None else len(values)


def deduplicate_and_sort(rows, id_column):
    unique_rows = {row[id_column]: row for row in rows}.values()
    return sorted(
        unique_rows,
        key=lambda row: (row["modified_at"] or utc(1, 1, 1), row[id_column]),
    )


def iter_parsed_entries(data_dir):
    for row in deduplicate_and_sort(
        read_table_rows(data_dir, "dict_entries"), "entry_id"
    ):
        try:
            yield row, ElementTree.fromstring(row["entry_xml"] or "")
        except ElementTree.ParseError:
            continue


def get_current_entries(data_dir):
    entries = {}
    for row, root in iter_parsed_entries(data_dir):
        for item in find_by_local_name(root, "cpe23-item")[:1]:
            entries[item.get("name")] = row, root
    entries.pop(None, None)
    return entries


def replacements(data_dir):
    """Map each deprecated name to the set of its direct replacements."""
    return {
        uri: {
            element.get("name") for element in find_by_local_name(root, "deprecated-by")
        }
        - {None}
        for uri, (_, root) in get_current_entries(data_dir).items()
        if root.get("deprecated") == "true"
    }


def get_current_revisions(data_dir):
    """Yield the latest revision of each CVE, with its parsed configuration nodes in `roots`."""
    latest_by_cve = {
        row["cve_id"]: row
        for row in deduplicate_and_sort(
            read_table_rows(data_dir, "cve_records"), "record_id"
        )
    }
    for row in latest_by_cve.values():
        yield row | {
            "roots": [
                root
                for root in map(parse_json, row["nodes"] or [])
                if root is not INVALID
            ]
        }


def get_mentioned_names(revision):
    return [
        get_uri(match)
        for root in revision["roots"]
        for match in get_cpe_matches(root)
        if is_valid_uri(get_uri(match))
    ]


def xml_entry_names(data_dir):
    for row, root in iter_parsed_entries(data_dir):
        for item in find_by_local_name(root, "cpe23-item"):
            yield from ((row["entry_id"], value) for value in item.attrib.values())


def upsert_dictionary_entries(data_dir):
    lang_attribute = "{http://www.w3.org/XML/1998/namespace}lang"
    for uri, (row, root) in get_current_entries(data_dir).items():
        titles = [
            title.text or ""
            for title in find_by_local_name(root, "title")
            if title.get(lang_attribute) == "en-US"
        ]
        metadata = (
            (titles or [None])[0],
            root.get("deprecated") == "true",
            len(find_by_local_name(root, "reference")),
        )
        yield uri, row["entry_id"], row["modified_at"], *metadata


def deprecated_name_mentions(data_dir):
    replacements_by_uri = replacements(data_dir)
    for revision in get_current_revisions(data_dir):
        for uri in replacements_by_uri.keys() & get_mentioned_names(revision):
            yield from (
                (revision["cve_id"], uri, target)
                for target in replacements_by_uri[uri] or [None]
            )


def compute_hop_counts(start, adjacency):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency.get(node, ()):
            if target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return hops


def deprecation_chains(data_dir):
    replacements_by_uri = replacements(data_dir)
    entries = get_current_entries(data_dir)
    for uri in replacements_by_uri:
        reachable = compute_hop_counts(uri, replacements_by_uri).items()
        terminal_rows = [
            (uri, target, hops, target in entries)
            for target, hops in reachable
            if target not in replacements_by_uri
        ]
        yield from terminal_rows or [(uri, None, None, None)]


def config_tree_coverage(data_dir):
    listed_products = {
        row["product"] for row in read_table_rows(data_dir, "cpe_dictionary")
    }

    def evaluate_node(node):
        operands = [
            evaluate_node(child) for child in get(node, "children", kind=list) or []
        ] or [
            is_valid_uri(get_uri(match))
            and triple(get_uri(match))[2] in listed_products
            for match in get_cpe_matches(node)
        ]
        value = bool(operands) and (all if get(node, "operator") == "AND" else any)(
            operands
        )
        return value != (get(node, "negate") is True)

    for revision in get_current_revisions(data_dir):
        true_root_count = sum(map(evaluate_node, revision["roots"]))
        yield revision["cve_id"], len(
            revision["roots"]
        ), true_root_count, true_root_count > 0


def page_rank(edges):
    nodes = {node for edge in edges for node in edge}
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not adjacency[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges:
            contributions[target] += scores[source] / len(adjacency[source])
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores


def platform_rank(data_dir):
    def get_triples(root, is_vulnerable):
        uris = (
            get_uri(match)
            for match in get_cpe_matches(root)
            if get(match, "vulnerable") is is_vulnerable
        )
        return {triple(uri) for uri in uris if is_valid_uri(uri)}

    roots = [root for row in get_current_revisions(data_dir) for root in row["roots"]]
    edges = {
        (software, platform)
        for root in roots
        if get(root, "operator") == "AND"
        for software in get_triples(root, True)
        for platform in get_triples(root, False) - {software}
    }
    dependent_counts = Counter(platform for _, platform in edges)
    return [
        (*node, dependent_counts[node], score)
        for node, score in page_rank(edges).items()
    ]


def edit_distance(one, other):
    previous_row = range(len(other) + 1)
    for i, char in enumerate(one, 1):
        current_row = [i]
        for j, other_char in enumerate(other):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (char != other_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def near_miss_products(data_dir):
    products_by_vendor = defaultdict(set)
    for row in read_table_rows(data_dir, "cpe_dictionary"):
        products_by_vendor[row["vendor"]].add(row["product"])
    listed_products = set().union(*products_by_vendor.values())
    for vendor, product in {
        (row["vendor"], row["product"])
        for row in read_table_rows(data_dir, "cpe_mentions")
    }:
        if product not in listed_products:
            distances = (
                (edit_distance(product, candidate), candidate)
                for candidate in products_by_vendor[vendor]
            )
            if close_matches := [pair for pair in distances if pair[0] <= 2]:
                yield vendor, product, min(close_matches)[1], min(close_matches)[
                    0
                ], len(close_matches)
