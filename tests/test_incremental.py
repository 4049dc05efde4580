"""Tests for failure recovery, idempotency and out-of-order input in incremental batch jobs."""

import os
from functools import partial

import pytest
from pyspark.sql.functions import expr, lit, pmod

from feedtally.cli import main
from feedtally.operators.configurations import extract_mentions
from feedtally.operators.findings import ScanOptions
from feedtally.operators.revisions import get_current_revisions
from feedtally.plans import merges, yearly
from feedtally.plans.keyed import Upsert
from feedtally.plans.name_log import QUARANTINE_TABLE, split_name_log
from feedtally.plans.resume import load_new_archives, sync_downloads, write_new_archives
from feedtally.plans.statistics import run_statistics
from feedtally.plans.yearly import MENTIONS_TABLE, refresh_years
from feedtally.queries.inputs import read_names_by_feed
from feedtally.sources.tables import read_table
from feedtally.storage.warehouse import TransactionId
from tests import brute_force
from tests.support import (
    DICTIONARY_FILE,
    SimulatedJobFailure,
    assert_same_rows,
    counted_rows,
    make_dictionary_xml,
    expected_rows,
    feed_file,
    make_feed_json,
    interrupt_write,
    make_leaf_node,
    name,
    write_zip_archive,
    read_report_text,
    rows,
)


def write_feed(directory, year, *products):
    write_zip_archive(
        directory, feed_file(year), make_feed_json(make_leaf_node(*map(name, products)))
    )


def test_resumed_load_writes_rows_and_errors_exactly_once(warehouse, tmp_path):
    input_dirs = {"cve": tmp_path / "in"}
    write_feed(tmp_path / "in/1", 2002, "finished")
    assert load_new_archives(warehouse, input_dirs) == 1

    # Simulate corruption: the loaded archive would be quarantined if it were read again.
    loaded_archive = tmp_path / f"in/1/{feed_file(2002)}.zip"
    original_stat = loaded_archive.stat()
    loaded_archive.write_bytes(bytes(original_stat.st_size))
    os.utime(loaded_archive, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_feed(tmp_path / "in/2", 2003, "interrupted")
    write_zip_archive(tmp_path / "in/3", feed_file(2004), "{")
    write_new_archives(warehouse, input_dirs)

    write_feed(tmp_path / "in/4", 2005, "later")
    assert [load_new_archives(warehouse, input_dirs) for _ in range(2)] == [3, 0]
    products = rows(warehouse.read("tbl_cpe_from_cve").select("product"))
    assert products == [("finished",), ("interrupted",), ("later",)]
    assert rows(warehouse.read("cve_quarantine").select("reason")) == [
        ("invalid_json",)
    ]
    assert warehouse.read("cve_load_log").count() == 4


def test_overwritten_download_replaces_rows_and_updates_reports(warehouse, tmp_path):
    input_dirs = {"dict": tmp_path / "dict", "cve": tmp_path / "cve"}
    write_zip_archive(
        input_dirs["dict"], DICTIONARY_FILE, make_dictionary_xml(name("listed"))
    )
    write_feed(input_dirs["cve"], 2002, "old")
    # Simulate a download that returned an error page instead of an archive.
    (input_dirs["cve"] / f"{feed_file(2003)}.zip").write_text("<html>Busy</html>")
    assert load_new_archives(warehouse, input_dirs) == 3

    write_feed(input_dirs["cve"], 2002, "new")
    write_feed(input_dirs["cve"], 2003, "mended")
    assert [load_new_archives(warehouse, input_dirs) for _ in range(2)] == [2, 0]
    assert warehouse.read("cve_quarantine").isEmpty()
    assert warehouse.read("tbl_cpe_from_cve").count() == 2
    run_statistics(warehouse)
    assert (
        read_report_text(warehouse.output("part_vendor_product.csv"))
        == "a,acme,mended\na,acme,new\n"
    )


def test_only_sync_removes_committed_rows_of_deleted_files(warehouse, tmp_path):
    input_dirs = {"cve": tmp_path / "in"}
    write_feed(tmp_path / "in", 2002, "stays")
    write_feed(tmp_path / "in", 2003, "finished")
    load_new_archives(warehouse, input_dirs)
    write_feed(tmp_path / "in", 2004, "interrupted")
    write_new_archives(warehouse, input_dirs)
    for year in (2003, 2004):
        (tmp_path / f"in/{feed_file(year)}.zip").unlink()

    for job, expected in (
        (load_new_archives, ["finished", "stays"]),
        (sync_downloads, ["stays"]),
    ):
        assert job(warehouse, input_dirs) == 1
        assert rows(warehouse.read("tbl_cpe_from_cve").select("product")) == rows(
            zip(expected)
        )


def test_refresh_updates_quarantine_and_reports(warehouse, tmp_path):
    def refresh_and_read_quarantine(directory):
        refresh_years(warehouse, tmp_path / directory)
        return rows(
            warehouse.read(yearly.QUARANTINE_TABLE).select("feed_year", "reason")
        )

    # Synthetic malformed input.
    write_zip_archive(tmp_path / "first", feed_file(2018), "{")
    write_zip_archive(
        tmp_path / "first", feed_file(2019), make_feed_json(make_leaf_node("short"))
    )
    write_feed(tmp_path / "second", 2018, "mended")
    assert refresh_and_read_quarantine("first") == [
        (2018, "invalid_json"),
        (2019, "short_name"),
    ]
    assert refresh_and_read_quarantine("second") == [(2019, "short_name")]
    assert main(["stat", warehouse.root.uri, "--input", "years"]) == 0
    assert (
        read_report_text(warehouse.output("part_vendor_product.csv"))
        == "a,acme,mended\n"
    )


def test_refresh_overwrites_only_year_partitions_with_new_rows(warehouse, tmp_path):
    for year in (2017, 2018, 2019):
        write_feed(tmp_path / "old", year, "old")
    for year in (2017, 2018, 2020):
        write_feed(tmp_path / "new", year, "new")
    write_feed(tmp_path / "new", 2019)
    table = warehouse.table(MENTIONS_TABLE)
    refresh_years(warehouse, tmp_path / "old")
    unchanged_files = {
        path for path in table.read().inputFiles() if "=2018" not in path
    }

    for _ in range(2):
        refreshed = refresh_years(
            warehouse, tmp_path / "new", ScanOptions(range(2018, 2023))
        )
        assert refreshed == [2018, 2020]
        stored_rows = rows(table.read().select("feed_year", "product"))
        assert stored_rows == [
            (2017, "old"),
            (2018, "new"),
            (2019, "old"),
            (2020, "new"),
        ]
        assert unchanged_files < set(table.read().inputFiles())


def test_upsert_reports_changes_and_keeps_only_latest_rows(spark, warehouse):
    table, changes = warehouse.table("keyed"), []
    for batch in (
        [(1, None), (2, 5), (2, 4)],
        [(1, 0), (2, 5), (2, None)],
        [(3, 1), (2, 6)],
    ):
        upsert = Upsert(
            table, ["key"], ["rank"], spark.createDataFrame(batch, "key int, rank int")
        )
        changes.append(rows(upsert.changes()))
        upsert.store()
    assert changes == [
        [(1, 1, None), (1, 2, 5)],
        [(-1, 1, None), (1, 1, 0)],
        [(-1, 2, 5), (1, 2, 6), (1, 3, 1)],
    ]
    assert rows(spark.read.parquet(table.path()).select("key", "rank")) == [
        (1, 0),
        (2, 6),
        (3, 1),
    ]


def test_small_merge_reads_and_rewrites_small_fraction_of_large_table(spark, warehouse):
    def merge(keys, rank):
        batch_df = spark.range(keys.start, keys.stop, keys.step).withColumn(
            "rank", lit(rank)
        )
        Upsert(table, ["id"], ["rank"], batch_df).store()

    table = warehouse.table("keyed")
    num_rows = 2_000_000
    merge(range(1000), 0)
    merge(range(1000, num_rows), 0)
    table.compact()
    updated_keys = range(0, num_rows, num_rows // 10)
    with counted_rows(spark) as counts:
        merge(updated_keys, 1)
    assert 0 < counts["read"] < num_rows / 10 and 0 < counts["written"] < num_rows / 10
    assert table.read().count() == num_rows
    assert rows(table.read().filter("rank = 1").select("id")) == rows(zip(updated_keys))


def split_into_unordered_batches_with_replay(df, id_column):
    return [df.filter(pmod(id_column, lit(3)) == bucket) for bucket in (2, 0, 1, 0)]


def test_merge_records_handles_out_of_order_and_replayed_batches(
    spark, warehouse, awkward_dir
):
    records_df = read_table(spark, awkward_dir, "cve_records")
    for batch_df in split_into_unordered_batches_with_replay(records_df, "record_id"):
        merges.merge_records(warehouse, batch_df)
    assert_same_rows(
        merges.read_vulnerabilities(warehouse),
        expected_rows(awkward_dir, "upsert_cve_records"),
    )


def test_merge_entries_handles_out_of_order_and_replayed_batches(
    spark, warehouse, awkward_dir
):
    entries_df = read_table(spark, awkward_dir, "dict_entries")
    for batch_df in split_into_unordered_batches_with_replay(entries_df, "entry_id"):
        merges.merge_entries(warehouse, batch_df)
    assert_same_rows(
        merges.read_dictionary_entries(warehouse),
        brute_force.upsert_dictionary_entries(awkward_dir),
    )
    rejected = rows(warehouse.read(merges.ENTRY_QUARANTINE))
    assert len(rejected) == len(dict(rejected))
    assert set(dict(rejected).values()) == {"null_xml", "xml_error", "no_name"}


def test_mention_changes_are_logged_exactly_once_after_failure(
    spark, warehouse, awkward_dir
):
    records_df = read_table(spark, awkward_dir, "cve_records")
    is_old = expr("received_at < TIMESTAMP '2018-01-01 00:00:00Z'")
    merges.start_mentions(warehouse, records_df.filter(is_old))
    merge = partial(merges.merge_mentions, warehouse, records_df.filter(~is_old))
    with interrupt_write("current_mentions"), pytest.raises(SimulatedJobFailure):
        merge(TransactionId("feed", 0))

    assert_same_rows(
        merge(TransactionId("feed", 0)),
        expected_rows(awkward_dir, "merge_mention_changes"),
    )
    assert merge(TransactionId("feed", 1)).isEmpty()
    full_reload_df = (
        extract_mentions(get_current_revisions(records_df, "nodes"))
        .groupBy("cve_id", "uri")
        .count()
    )
    assert_same_rows(merges.read_current_mentions(warehouse), full_reload_df)


def test_names_are_counted_exactly_once_after_failure_and_replay(
    spark, warehouse, awkward_dir
):
    expected = expected_rows(awkward_dir, "merge_new_products")
    merges.start_product_counts(warehouse, read_names_by_feed(spark, awkward_dir))
    merge = partial(
        merges.merge_names, warehouse, read_table(spark, awkward_dir, "cpe_names")
    )
    with interrupt_write("product_counts_merged_names"), pytest.raises(
        SimulatedJobFailure
    ):
        merge(TransactionId("log", 0))
    for _ in range(2):
        assert_same_rows(merge(TransactionId("log", 0)), expected)
    assert_same_rows(
        merge(TransactionId("log", 1)).drop("outcome"), expected.drop_columns("outcome")
    )
    assert main(["stat", warehouse.root.uri, "--input", "merged"]) == 0
    cve_products = [row[1:4] for row in rows(expected) if row[0] == "cve"]
    assert rows(warehouse.read("tbl_cpe_cve")) == cve_products


def test_unparseable_names_are_quarantined(spark, warehouse):
    log_rows = [
        (1, None),
        (2, name(r"a\:b")[:-2]),
        (2, name(r"a\:b")[:-2]),
        (3, name("fine")),
    ]
    parsed_df = split_name_log(
        warehouse, spark.createDataFrame(log_rows, "name_id long, uri string"), "spec"
    )
    assert rows(parsed_df.select("name_id", "product")) == [(3, "fine")]
    assert rows(warehouse.read(QUARANTINE_TABLE).drop("uri")) == [
        (1, "null_name"),
        (2, "short_name"),
    ]
