"""Tests for loading two small feeds with hand-computed results and for handling invalid input.

The feeds and their errors are synthetic.
"""

import gzip
import json
from collections import Counter
from pathlib import Path

import pytest

from feedtally.cli import main
from feedtally.functions.names import Dialect
from feedtally.operators.findings import ScanOptions
from feedtally.plans.load import VALIDATION_TABLE, FeedError, load_feeds, validate_feeds
from feedtally.plans.statistics import run_statistics, stored_names
from feedtally.plans.worksheet import run_worksheet
from feedtally.plans.yearly import load_items
from feedtally.queries.comparisons import adhoc_feed_sql
from feedtally.sources.archives import ALL_CONTAINERS
from feedtally.storage.warehouse import Warehouse
from tests.support import (
    DICTIONARY_FILE,
    make_dictionary_xml,
    expected_rows,
    feed_file,
    make_feed_json,
    make_leaf_node,
    local_path,
    name,
    make_oversized_roots,
    write_zip_archive,
    read_report_text,
    rows,
    read_table_rows,
    utc,
)

DICTIONARY_XML = rf"""<?xml version="1.0" encoding="UTF-8"?>
<cpe-list xmlns="urn:example:dictionary" xmlns:x="urn:example:extension">
  <cpe-item name="cpe:/a:acme:portal:1.0">
    <x:cpe23-item name="{name("portal", version="1.0")}"/>
  </cpe-item>
  <cpe-item>
    <x:cpe23-item name="cpe:2.3:a:acme:portal:2.0:sp1:pro:en:cloud:linux:x64:misc"/>
  </cpe-item>
  <cpe-item><x:cpe23-item name="{name("gridos", part="o")}"/></cpe-item>
  <cpe-item deprecated="true">
    <x:cpe23-item name="{name("relay", "boltco", part="h")}">
      <x:deprecation><x:deprecated-by name="{name("relay2", "boltco")}"/></x:deprecation>
    </x:cpe23-item>
  </cpe-item>
  <cpe-item><x:cpe23-item name="cpe:2.3:a:cobalt:net\:\:probe:0.9:*:*:*:*:perl:*:*"/></cpe-item>
  <cpe-item><x:cpe23-item name="cpe:2.3:a:cobalt:r\&amp;d_kit:1:*:*:*:*:*:*:*"/></cpe-item>
  <cpe-item name="cpe:/a:acme:legacy"><title>No 2.3 name</title></cpe-item>
</cpe-list>
"""

FEEDS_BY_YEAR = {
    2002: make_feed_json(
        make_leaf_node(name("portal"), name("portal")),
        make_leaf_node(name("shadowed"))
        | {
            "children": [
                make_leaf_node(name("gridos", part="o"), vulnerable=False),
                {"children": [make_leaf_node(name("portal", "dynamo"))]},
            ]
        },
    ),
    2003: make_feed_json(
        {"cpe_match": [{"cpe23Uri": name(r"net\:\:trace", "cobalt")}]},
        make_leaf_node(
            *(name(r"mail\,news", "dynamo", v) for v in "56"),
            name("Relay", "boltco", part="h"),
        ),
        make_leaf_node(),
        {},
    ),
    2004: '{"CVE_data_type": "CVE"}',
}
SCAN_OPTIONS = ScanOptions(years=list(FEEDS_BY_YEAR))
DEEPLY_NESTED_JSON = '{"CVE_Items": ' + "[" * 1100 + "]" * 1100 + "}"


@pytest.fixture
def folders(tmp_path):
    write_zip_archive(tmp_path / "dict", DICTIONARY_FILE, DICTIONARY_XML)
    for year, document in FEEDS_BY_YEAR.items():
        write_zip_archive(tmp_path / "cve", feed_file(year), document)
    return {"dict": tmp_path / "dict", "cve": tmp_path / "cve"}


@pytest.mark.parametrize(
    ("dialect", "telling_rows", "counts"),
    [
        (
            Dialect.COMPAT,
            [
                "a acme portal 2.0 sp1 pro en cloud x64 linux misc",
                r"a cobalt net\ \ probe 0.9 * * * * perl",
            ],
            (5, 6, 3, 2, 5, 4, 2, 2),
        ),
        (
            Dialect.SPEC,
            [
                "a acme portal 2.0 sp1 pro en cloud linux x64 misc",
                r"a cobalt net\:\:probe 0.9 * * * * perl * *",
            ],
            (5, 6, 4, 3, 4, 3, 3, 3),
        ),
    ],
)
def test_load_and_worksheet(warehouse, folders, dialect, telling_rows, counts):
    load_feeds(
        warehouse,
        folders,
        ScanOptions(years=list(FEEDS_BY_YEAR), dialect=dialect),
        strict=True,
    )
    dictionary_rows = [" ".join(row) for row in rows(warehouse.read("tbl_cpe"))]
    assert len(dictionary_rows) == 6
    assert set(telling_rows) <= set(dictionary_rows)
    assert warehouse.read("tbl_cpe_from_cve").count() == 8
    worksheet_df = run_worksheet(warehouse, stored_names(warehouse))
    assert tuple(row.cnt for row in worksheet_df.collect()) == counts


def test_statistics_writes_exact_reports_from_stored_tables(spark, warehouse, folders):
    load_feeds(warehouse, folders, SCAN_OPTIONS)
    run_statistics(Warehouse(spark, warehouse.root.uri))
    assert read_report_text(warehouse.output("group_by_part.csv")) == "a,4\nh,1\no,1\n"
    assert read_report_text(warehouse.output("group_by_part_vendor.csv")) == (
        "a,dynamo,2\na,acme,1\na,cobalt,1\nh,boltco,1\no,acme,1\n"
    )
    assert read_report_text(warehouse.output("part_vendor_product.csv")) == (
        "a,acme,portal\na,cobalt,net\\\na,dynamo,mail\\,news\n"
        "a,dynamo,portal\nh,boltco,Relay\no,acme,gridos\n"
    )


def test_load_and_worksheet_are_idempotent(warehouse, folders):
    def run_pipeline():
        load_feeds(warehouse, folders, SCAN_OPTIONS)
        run_worksheet(warehouse, stored_names(warehouse))
        return {table: rows(warehouse.read(table)) for table in warehouse.names()}

    assert run_pipeline() == run_pipeline()


def test_external_readers_see_only_latest_run_at_stable_paths(
    spark, warehouse, folders
):
    warehouse_dir = local_path(warehouse.root.uri)
    warehouse_dir.mkdir()
    (warehouse_dir / "notes.txt").write_text("not ours")
    for years in (list(FEEDS_BY_YEAR), [2002]):
        load_feeds(warehouse, folders, ScanOptions(years))
        run_statistics(warehouse)
    mentions_df = spark.read.parquet(str(warehouse_dir / "tbl_cpe_from_cve"))
    assert (mentions_df.count(), len(mentions_df.columns)) == (4, 11)
    part_files = sorted((warehouse_dir / "group_by_part.csv").rglob("part-*"))
    assert "".join(path.read_text() for path in part_files) == "a,2\no,1\n"
    assert {path.parent.name for path in part_files} == {"group_by_part.csv"}
    assert (warehouse_dir / "notes.txt").read_text() == "not ours"


def test_loads_valid_items_exceeding_json_parser_limits(warehouse, tmp_path):
    metadata_json = (
        '"cve":{"CVE_data_meta":{"ID":"CVE-1"}},"publishedDate":"2002-03-04T05:06Z",'
        '"impact":{"baseMetricV3":{"cvssV3":{"baseScore":7}}}'
    )
    roots = make_oversized_roots()
    roots["long_text"] = json.dumps(
        make_leaf_node(name("long_text"), n="x" * 21_000_000)
    )
    plain_root = json.dumps(make_leaf_node(name("plain")))
    items = (
        f'{{{metadata_json},"configurations":{{"nodes":[{plain_root},{root}]}}}}'
        for root in roots.values()
    )
    document = f'{{"other":{roots["deep_20000"]},"CVE_Items":[{",".join(items)}]}}'
    write_zip_archive(tmp_path / "in", feed_file(2002), document)

    load_feeds(warehouse, {"cve": tmp_path / "in"}, ScanOptions([2002]), strict=True)
    products = rows(warehouse.read("tbl_cpe_from_cve").select("product"))
    assert products == rows(zip([*roots, *["plain"] * len(roots)]))
    items_df = load_items(warehouse, tmp_path / "in").drop("archive_id", "item_pos")
    assert rows(items_df) == [(2002, "CVE-1", utc(2002, 3, 4, 5, 6), 7.0, 2)] * len(
        roots
    )


def test_adhoc_sql_exposes_all_four_views(spark, awkward_dir):
    views = {
        "cpe_dictionary": ("tbl_cpe", "tbl_cpe_dict"),
        "cpe_mentions": ("tbl_cpe_from_cve", "tbl_cpe_cve"),
    }
    for table, view_names in views.items():
        stored_rows = [
            tuple(row.values()) for row in read_table_rows(awkward_dir, table)
        ]
        actual = [
            rows(adhoc_feed_sql(spark, awkward_dir, f"SELECT * FROM {view}"))
            for view in view_names
        ]
        assert actual == [rows(stored_rows), rows({row[:3] for row in stored_rows})]


def test_reports_unexpected_structure_and_missing_years(warehouse, folders, caplog):
    load_feeds(warehouse, {"cve": folders["cve"]}, ScanOptions(years=range(2002, 2007)))
    assert Counter(
        rows(warehouse.read("cve_notices").select("reason", "feed_year"))
    ) == {
        ("root_without_cpe", 2003): 2,
        ("children_not_array", 2003): 2,
        ("cpe_match_not_array", 2003): 1,
        ("feed_without_items", 2004): 1,
        ("missing_year", 2005): 1,
        ("missing_year", 2006): 1,
    }
    assert "[2005, 2006]" in caplog.text


def test_quarantines_invalid_input_with_path_and_reason(warehouse, tmp_path):
    write_zip_archive(
        tmp_path / "in/cut",
        DICTIONARY_FILE,
        make_dictionary_xml(name("kept"), "short", name("lost"))[:-30],
    )
    write_zip_archive(tmp_path / "in/page", DICTIONARY_FILE, "")
    (tmp_path / f"in/page/{DICTIONARY_FILE}.zip").write_text("<html>Not found</html>")
    load_feeds(warehouse, {"dict": tmp_path / "in"})
    quarantined_rows = rows(
        warehouse.read("dict_quarantine").select("path", "reason", "uri")
    )
    assert [(Path(path).parent.name, *rest) for path, *rest in quarantined_rows] == [
        ("cut", "short_name", "short"),
        ("cut", "xml_error", None),
        ("page", "unreadable", None),
    ]
    assert rows(warehouse.read("tbl_cpe").select("product")) == [("kept",)]


@pytest.mark.parametrize(
    ("feed", "member", "document", "reason"),
    [
        ("dict", DICTIONARY_FILE, make_dictionary_xml("cpe:2.3:a"), "short_name"),
        ("dict", DICTIONARY_FILE, "<cpe-list>", "xml_error"),
        ("cve", feed_file(2002), '{"CVE_Items": [', "invalid_json"),
        ("cve", feed_file(2002), '{"CVE_Items": [{}]}', "nodes_not_array"),
        ("cve", feed_file(2002), make_feed_json(make_leaf_node(7)), "uri_not_string"),
        pytest.param(
            "cve", feed_file(2002), DEEPLY_NESTED_JSON, "nodes_not_array", id="deep"
        ),
    ],
)
def test_strict_load_reports_invalid_file_and_publishes_nothing(
    warehouse, folders, feed, member, document, reason
):
    write_zip_archive(folders[feed] / "bad", member, document)
    with pytest.raises(FeedError, match=f"bad/{member}.zip: {reason}"):
        load_feeds(warehouse, folders, SCAN_OPTIONS, strict=True)
    assert warehouse.root.children() == []


def test_strict_load_requires_all_years_and_a_dictionary(warehouse, folders):
    with pytest.raises(FeedError, match=r"\[2005\]"):
        load_feeds(
            warehouse, folders, ScanOptions(years=range(2002, 2006)), strict=True
        )
    with pytest.raises(FeedError, match="no sound dictionary"):
        load_feeds(warehouse, {"dict": folders["cve"]}, strict=True)


def test_strict_validation_stores_errors_and_reports_invalid_file(warehouse, folders):
    assert validate_feeds(warehouse, folders, strict=True).isEmpty()
    write_zip_archive(
        folders["cve"], feed_file(2010), make_feed_json(make_leaf_node("short"))
    )
    with pytest.raises(FeedError, match="2010.json.zip: short_name"):
        validate_feeds(warehouse, folders, strict=True)
    assert warehouse.read(VALIDATION_TABLE).count() == 1


def test_all_container_formats_load_identical_rows(warehouse, folders):
    (folders["dict"] / DICTIONARY_FILE).write_text(DICTIONARY_XML)
    (folders["dict"] / f"{DICTIONARY_FILE}.gz").write_bytes(
        gzip.compress(DICTIONARY_XML.encode())
    )
    load_feeds(
        warehouse, {"dict": folders["dict"]}, ScanOptions(containers=ALL_CONTAINERS)
    )
    assert list(Counter(rows(warehouse.read("tbl_cpe"))).values()) == [3] * 6


def test_cli_end_to_end(warehouse, folders, capsys):
    def run_cli(command, *args):
        assert main([command, warehouse.root.uri, *map(str, args)]) == 0
        return capsys.readouterr().out.replace(" ", "")

    assert "|cve|loaded|3|8|0|" in run_cli(
        "put", "--dictionary", folders["dict"], "--feeds", folders["cve"]
    )
    assert "group_by_part.csv" in run_cli("stat", "--feed", "dict", "--single-file")
    assert read_report_text(warehouse.output("group_by_part.csv")) == "a,3\nh,1\no,1\n"
    assert "|cve_rows_in_dict|5|" in run_cli("compare")
    assert "|Relay|" in run_cli(
        "sql",
        "SELECT * FROM tbl_cpe_cve WHERE product NOT IN (SELECT product FROM tbl_cpe)",
    )
    assert len(run_cli("superseded").splitlines()) == 2
    assert [run_cli("sync", "--feeds", folders["cve"])[0] for _ in range(2)] == [
        "3",
        "0",
    ]
    assert "|cve_rows_in_dict|5|" in run_cli("compare")


def test_cli_named_query_result_survives_scratch_cleanup(warehouse, awkward_dir):
    assert main(["query", warehouse.root.uri, "build_product_tables", awkward_dir]) == 0
    assert main(["compact", warehouse.root.uri, "build_product_tables"]) == 0
    stored_df = warehouse.read("build_product_tables")
    assert rows(stored_df) == rows(expected_rows(awkward_dir, "build_product_tables"))


def test_cli_failure_exit_codes(warehouse, folders):
    for args in (["fetch", warehouse.root.uri], [], ["put", warehouse.root.uri]):
        with pytest.raises(SystemExit) as exc_info:
            main(args)
        assert exc_info.value.code == 2
    assert main(["stat", warehouse.root.uri]) == 1
    assert (
        main(["put", warehouse.root.uri, "--feeds", str(folders["cve"] / "absent")])
        == 1
    )
    assert (
        main(["put", warehouse.root.uri, "--feeds", str(folders["cve"]), "--strict"])
        == 1
    )
