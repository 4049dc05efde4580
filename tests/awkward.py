"""Generate small test tables that consist mostly of edge cases.

All data is synthetic, including the corrupt archives and malformed text.
"""

import gzip
import json
import random
import zipfile
from datetime import timedelta
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from feedtally.schemas import NAME_FIELDS
from tests.support import DICTIONARY_FILE, feed_file, name, utc, make_zip

PARTS = ["a", "a", "a", "o", "h", "", "A"]
VENDORS = ["acme"] * 6 + [
    "Acme",
    "ac-me",
    "bolt,co",
    'q"t',
    "",
    "\U0001f600",
    "\uff5e",
    "#1",
    "_",
]
PRODUCTS = [
    *["portal"] * 8,
    *(
        "Portal",
        "protal",
        "por_tal",
        "portals",
        " portal ",
        "port",
        "p",
        "",
        "*",
        "-",
        "__",
    ),
    *(
        "net\\",
        "café",
        "cafe\u0301",
        "caf\U0001f600",
        "r&d<kit>",
        "two\nlines",
        "tab\tcr\r",
    ),
    *(
        "gateway_firmware",
        "Gateway_firmwares",
        "gatewax_firmware",
        "x" * 300,
        "x" * 299 + "y",
    ),
]
VERSIONS = [
    *(
        "*",
        "-",
        "",
        "0",
        "0.0",
        "1",
        "1.0",
        "1.0.0",
        "01.00",
        "1.0.1",
        "1.9",
        "1.10",
        "2",
        "10",
    ),
    *("1.", "1..2", "1.0a", "1\n", "\u0661", "9" * 30, "1" + "0" * 30, "1.0.0.0.7"),
]
EDGE_CASE_NAMES = [
    *(None, "", ":", ":" * 11, ":" * 12, "cpe:/a:acme:portal", "cpe:2.3:a:acme", "\\"),
    *(
        name("net\\:\\:probe"),
        name("net\\:\\:trace"),
        name("net\\\\"),
        name("portal") + "\\",
    ),
    *(
        name("portal") + ":extra",
        " " + name("portal"),
        name("a\\:b")[:-2],
        name("\\x" * 20_000),
    ),
    *(name("p", vendor="v\\:w"), name("q", vendor="v\\:w"), name("line\\\nfeed")),
]
EDGE_CASE_VALUES = [
    None,
    7,
    1.5,
    True,
    "true",
    "text",
    [],
    {},
    [name("hidden")],
    {"0": {}},
]
VERSION_BOUND_KEYS = [
    "versionStartIncluding",
    "versionStartExcluding",
    "versionEndIncluding",
    "versionEndExcluding",
]

_MICROSECOND = timedelta(microseconds=1)
BOUNDARY_TIMESTAMPS = [
    base + offset
    for base in (utc(2015, 1, 1), utc(2018, 1, 1), utc(2020, 1, 1), utc(2022, 1, 1))
    for offset in (
        -_MICROSECOND,
        0 * _MICROSECOND,
        timedelta(days=30),
        timedelta(days=30) + _MICROSECOND,
    )
] + [utc(1969, 12, 31, 23), utc(2010, 6, 6, 12)]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_STRING_LIST_TYPE = pa.list_(pa.string())
_COLUMN_TYPES = {
    **dict.fromkeys(["archive_id", "entry_id", "record_id", "name_id"], pa.int64()),
    **dict.fromkeys(
        ["fetched_at", "modified_at", "received_at", "published_at", "seen_at"],
        _TIMESTAMP_TYPE,
    ),
    "feed_year": pa.int32(),
    "content": pa.binary(),
    "weaknesses": _STRING_LIST_TYPE,
    "nodes": _STRING_LIST_TYPE,
    "impact": pa.struct([("base_score", pa.float64()), ("severity", pa.string())]),
}


def write_edge_case_tables(output_dir, seed=1):
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "cpe_dictionary": generator.split_names(400, PRODUCTS[::2], ["bell\a"]),
        "cpe_mentions": generator.split_names(
            700, PRODUCTS, ["nul\0", "esc\x1b", "\ufffe", "\x85\u2028"]
        ),
        "cpe_names": generator.with_copies(
            [generator.logged_name(n) for n in range(500)]
        ),
        "cve_records": generator.with_copies([generator.record(n) for n in range(240)]),
        "dict_entries": generator.with_copies([generator.entry(n) for n in range(150)]),
        "dict_archives": generator.archives(
            [DICTIONARY_FILE], generator.dictionaries()
        ),
        "cve_archives": generator.archives(
            list(map(feed_file, (2002, 2018, 2019, 2022))), generator.feeds()
        ),
    }
    for table_name, rows in tables.items():
        schema = pa.schema(
            (column, _COLUMN_TYPES.get(column, pa.string())) for column in rows[0]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table_name}.parquet"
        )


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases, probability=0.15):
        return self.choice(edge_cases) if self.random() < probability else default

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def thinned(self, fields):
        """Randomly drop a few fields and replace a few others with values of unexpected types."""
        retained_fields = {
            key: value for key, value in fields.items() if self.random() > 0.07
        }
        return {
            key: self.mostly(value, EDGE_CASE_VALUES, 0.07)
            for key, value in retained_fields.items()
        }

    def with_copies(self, rows):
        return self.sample(rows + rows[::7], len(rows + rows[::7]))

    def moment(self):
        return self.mostly(self.choice(BOUNDARY_TIMESTAMPS), [None])

    def uri(self):
        fields = (
            self.choice(PRODUCTS),
            self.mostly("acme", VENDORS, 0.4),
            self.choice("*12"),
        )
        return self.mostly(name(*fields, self.mostly("a", PARTS)), EDGE_CASE_NAMES)

    def split_names(self, count, products, rare_products):
        def make_row(vendor, product):
            other_fields = [
                self.mostly("*", ["-", "", "x", "x*"], 0.1) for _ in range(7)
            ]
            values = [
                self.choice(PARTS),
                vendor,
                product,
                self.choice(VERSIONS),
                *other_fields,
            ]
            return dict(zip(NAME_FIELDS, values))

        base_rows = [
            make_row(self.choice(VENDORS), self.choice(products)) for _ in range(count)
        ]
        shared_product_rows = [
            make_row(f"v{self.randrange(14)}", f"shared{self.randrange(20)}")
            for _ in range(28)
        ]
        return self.with_copies(
            base_rows
            + shared_product_rows
            + [make_row("acme", product) for product in rare_products]
        )

    def logged_name(self, index):
        return {
            "name_id": index - 5,
            "feed": self.choice(["cve", "cve", "dict", "dict", "other"]),
            "uri": self.uri(),
            "seen_at": self.moment(),
            "received_at": self.choice(BOUNDARY_TIMESTAMPS),
        }

    def match(self):
        bounds = {
            bound: self.choice(VERSIONS)
            for bound in VERSION_BOUND_KEYS
            if self.random() < 0.3
        }
        fields = {"vulnerable": self.random() < 0.6, "cpe23Uri": self.uri(), **bounds}
        ignored_fields = {
            "cpe_name": [{"cpe23Uri": name("hidden")}],
            "cpe23uri": name("hidden"),
        }
        return self.mostly(
            self.thinned(fields | ignored_fields), EDGE_CASE_VALUES, 0.05
        )

    def node(self, depth=0):
        has_children = self.random() < 0.5 / (depth + 1)
        fields = {
            "operator": self.choice(["AND", "AND", "OR", "and"]),
            "negate": self.random() < 0.3,
            "children": (
                self.some(lambda: self.node(depth + 1), 3) if has_children else []
            ),
            "cpe_match": self.some(self.match, 4),
        }
        node = self.mostly(self.thinned(fields), EDGE_CASE_VALUES, 0.05)
        for _ in range(self.mostly(0, [25], 0.01)):
            node = {"children": [node], "negate": True}
        return node

    def root_text(self):
        text = json.dumps(self.node(), ensure_ascii=self.random() < 0.5)
        escaped_key_text = text.replace('"children"', '"\\u0063hildren"')
        return self.mostly(
            text,
            [
                None,
                "",
                text[:-1],
                text + " 1",
                text + "]",
                f" {text}\n",
                escaped_key_text,
            ],
        )

    def record(self, record_id):
        score = self.mostly(self.randrange(101) / 10, [None])
        return {
            "record_id": record_id,
            "cve_id": f"CVE-{self.mostly(self.randrange(90), [0], 0.2)}",
            "feed_year": self.choice([2018, 2019, 2021]),
            "published_at": self.moment(),
            "modified_at": self.moment(),
            "received_at": self.choice(BOUNDARY_TIMESTAMPS),
            "description": self.choice(
                ["A flaw in Acme Portal", "", None, "** REJECT **", " ** REJECT **"]
            ),
            "weaknesses": self.choice([["CWE-1"], [], None, [None]]),
            "impact": self.mostly({"base_score": score, "severity": "HIGH"}, [None]),
            "nodes": self.mostly(self.some(self.root_text, 4), [None], 0.05),
        }

    def item_xml(self):
        def make_quoted_name():
            return quoteattr(
                name(self.choice(PRODUCTS[6:22]), version=self.choice("*12"))
            )

        deprecated_by_xml = "".join(
            self.some(lambda: f"<x:deprecated-by name={make_quoted_name()}/>", 2)
        )
        edge_case_attributes = [
            "",
            f"alias={make_quoted_name()} name={make_quoted_name()}",
            'name="short" x:y="short"',
        ]
        attributes = self.mostly(
            f"name={make_quoted_name()}", edge_case_attributes, 0.3
        )
        edge_case_fragments = [
            "<!-- <cpe23-item name='comment'/> --><![CDATA[<cpe23-item name='cdata'/>]]>",
            "<title xml:lang='ja'>x</title><x:title xml:lang='en-US'> a &amp; b </x:title>",
            "<title xml:lang='en-US'/>",
            "<references><reference/><x:reference/></references>",
            "<not-cpe23-item name='no'/><CPE23-ITEM name='no'/><deprecated-by/>",
            f"<a><cpe23-item xmlns='urn:a b' name={make_quoted_name()}/></a>",
        ]
        deprecated_attribute = self.choice(
            ['deprecated="true"'] * 3 + ['deprecated="TRUE"', ""]
        )
        return (
            f"<cpe-item xmlns='urn:d' xmlns:x='urn:x' {deprecated_attribute}>{self.choice(edge_case_fragments)}"
            f"<x:cpe23-item {attributes}>{deprecated_by_xml}</x:cpe23-item></cpe-item>"
        )

    def entry(self, entry_id):
        text = self.item_xml()
        malformed_variants = [
            None,
            "",
            text[:-3],
            text + "<b/>",
            text.replace("xmlns:x='urn:x'", ""),
        ]
        return {
            "entry_id": entry_id,
            "modified_at": self.moment(),
            "received_at": self.choice(BOUNDARY_TIMESTAMPS),
            "entry_xml": self.mostly(text, malformed_variants),
        }

    def dictionaries(self):
        def make_items():
            return "".join(self.item_xml() for _ in range(6))

        return [
            *(f"<cpe-list>{make_items()}</cpe-list>" for _ in range(4)),
            f"<cpe-list>{make_items()} & {make_items()}</cpe-list>",
            f"<cpe-list>{make_items()}"[:-30],
            f"<cpe-list>{make_items()}".encode() + b"\xff</cpe-list>",
            "<?xml version='1.0' encoding='no-such'?><cpe-list/>",
            "<cpe-list/>",
            "",
        ]

    def item(self):
        published_date = self.mostly(
            "2019-03-07T15:29Z", ["2019-02-30T00:00Z", "2019-03-07", "soon"], 0.3
        )
        fields = {
            "cve": {"CVE_data_meta": self.thinned({"ID": "CVE-1"})},
            "configurations": self.thinned({"nodes": self.some(self.node, 3)}),
            "impact": {
                "baseMetricV3": {
                    "cvssV3": {"baseScore": self.choice([9.8, 7, 1e-30, "7", None])}
                }
            },
            "publishedDate": published_date,
        }
        return self.mostly(self.thinned(fields), EDGE_CASE_VALUES, 0.05)

    def feeds(self):
        def make_items():
            return json.dumps(
                [self.item() for _ in range(8)], indent=self.choice([None, 1])
            )

        return [
            *(
                f'{{"before": [1], "CVE_Items": {make_items()}, "after": 2.5e3}}\n'
                for _ in range(10)
            ),
            f'{{"CVE_Items": {make_items()}, "CVE_\\u0049tems": {make_items()}}}',
            f'{{"CVE_Items": {make_items()}, "CVE_Items": null}}',
            f'{{"CVE_Items": {make_items()}}} trailing',
            f'{{"CVE_Items": {make_items()}, "x": NaN}}',
            f'{{"CVE_Items": {make_items()},}}',
            f'{{"CVE_Items": {make_items()}',
            *(
                '{"CVE_Items": []}',
                '{"CVE_Items": {}}',
                '{"cve_items": [1]}',
                "[1]",
                "7",
                "",
                b'"\xff"',
            ),
        ]

    def archives(self, members, documents):
        member, text = members[0], documents[0]
        valid_zip = make_zip({member: text}, zipfile.ZIP_STORED)
        invalid_archives = [
            *(
                b"",
                b"<html>Service unavailable</html>",
                valid_zip[:-30],
                valid_zip[100:],
            ),
            valid_zip[:200] + bytes([valid_zip[200] ^ 1]) + valid_zip[201:],
            make_zip({member.upper(): text, f"old/{member}": text}),
        ]
        files = [
            *(
                (f"{member}.zip", content)
                for content in (valid_zip, valid_zip, *invalid_archives)
            ),
            (
                f"{member}.zip",
                make_zip({"notice.txt": "", member: text}, zipfile.ZIP_BZIP2),
            ),
            (member, text.encode()),
            (f"{member}.gz", gzip.compress(text.encode())),
            (f"{member}.gz", gzip.compress(text.encode())[:-5]),
            *(
                (f"{unexpected_member}.zip", make_zip({unexpected_member: text}))
                for unexpected_member in (feed_file(2023), "a b+%41:_", "")
            ),
            *(
                (file_name, valid_zip)
                for file_name in (
                    "",
                    "..",
                    "../up",
                    "_hidden",
                    f"{member}.zip\n",
                    "50%",
                )
            ),
        ]
        for document in documents:
            member = self.choice(members)
            files.append((f"{member}.zip", make_zip({member: document})))
        fetch_timestamps = [
            utc(2023, 1, 9),
            utc(2023, 2, 15) - _MICROSECOND,
            utc(2023, 2, 15),
            utc(2023, 3, 9),
        ]
        return [
            {
                "archive_id": n - 1,
                "file_name": file_name,
                "fetched_at": self.choice(fetch_timestamps),
                "content": content,
            }
            for n, (file_name, content) in enumerate(files)
        ]
