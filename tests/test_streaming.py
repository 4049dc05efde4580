"""Tests that streaming jobs produce the same tables after a mid-batch failure and restart."""

import os
import time
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name, monotonically_increasing_id

from feedtally.sources.tables import TABLE_SCHEMAS, read_table
from feedtally.storage.warehouse import TransactionId
from feedtally.streaming import archives, names, records, runner
from feedtally.streaming.replay import await_all, replay
from tests import brute_force
from tests.support import (
    assert_same_rows,
    counted_rows,
    expected_rows,
    feed_file,
    make_feed_json,
    interrupt_write,
    make_leaf_node,
    local_path,
    name,
    write_zip_archive,
    rows,
    read_table_rows,
    utc,
)


def stream_in_three_batches(spark, data_dir, table, input_dir):
    """Append the table in three arbitrary batches, yielding (batch index, stream) after each."""
    source_df = read_table(spark, data_dir, table)
    for batch_index in range(3):
        batch_df = source_df.filter(monotonically_increasing_id() % 3 == batch_index)
        batch_df.write.parquet(str(input_dir), "append")
        yield batch_index, spark.readStream.schema(source_df.schema).parquet(
            str(input_dir)
        )


def delete_last_checkpoint_commit(warehouse):
    """Delete each checkpoint's latest commit to simulate a crash after the last batch write."""
    for commits_dir in local_path(warehouse.root.uri).glob("_streams/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (names.report_vendors, names.VENDOR_REPORT, "stream_vendor_counts"),
        (names.pair_listings, names.LISTING_PAIRS, "stream_listing_match"),
    ],
)
def test_batch_replay_is_idempotent(
    spark, warehouse, awkward_dir, tmp_path, job, table, statement
):
    for batch_index, stream in stream_in_three_batches(
        spark, awkward_dir, "cpe_names", tmp_path / "inbox"
    ):
        await_all(job(stream, warehouse))
        if batch_index == 1:
            delete_last_checkpoint_commit(warehouse)
    assert_same_rows(warehouse.read(table), expected_rows(awkward_dir, statement))


def test_late_and_undated_names_are_written_to_side_table_once(
    spark, warehouse, awkward_dir, tmp_path
):
    for _, stream in stream_in_three_batches(
        spark, awkward_dir, "cpe_names", tmp_path / "inbox"
    ):
        await_all(names.count_weeks(stream, warehouse))
    expected = {
        (row["name_id"], "late" if row["seen_at"] else "no_seen_at")
        for row in read_table_rows(awkward_dir, "cpe_names")
        if brute_force.is_valid_uri(row["uri"])
        and (
            not row["seen_at"]
            or row["received_at"] - row["seen_at"] > timedelta(days=30)
        )
    }
    assert_same_rows(
        warehouse.read(names.UNTIMELY_NAMES).select("name_id", "reason"), expected
    )
    assert_same_rows(
        warehouse.read(names.WEEKLY_ACTIVITY),
        expected_rows(awkward_dir, "stream_weekly_activity"),
    )


def run_with_injected_failure(job, batches, failing_table):
    for batch_index, stream in batches:
        if batch_index == 1:
            with interrupt_write(failing_table), pytest.raises(StreamingQueryException):
                await_all(job(stream))
        await_all(job(stream))


def test_live_counts_recover_from_failure_between_table_writes(
    spark, warehouse, awkward_dir, tmp_path
):
    batches = stream_in_three_batches(
        spark, awkward_dir, "cve_records", tmp_path / "inbox"
    )
    run_with_injected_failure(
        partial(records.count_current, warehouse=warehouse), batches, "live_revisions"
    )
    assert_same_rows(
        warehouse.read(records.VENDOR_COUNTS),
        expected_rows(awkward_dir, "stream_current_cve_counts"),
    )


def test_alerts_recover_from_failure_without_state_store(
    spark, warehouse, awkward_dir, tmp_path
):
    records.store_listed_products(
        warehouse, read_table(spark, awkward_dir, "cpe_dictionary")
    )
    job = partial(records.alert_on_unlisted, warehouse=warehouse)
    run_with_injected_failure(
        job,
        stream_in_three_batches(spark, awkward_dir, "cve_records", tmp_path / "inbox"),
        records.ALERTS,
    )
    assert_same_rows(
        warehouse.read(records.ALERTS),
        expected_rows(awkward_dir, "stream_unlisted_mentions"),
    )
    assert not list(local_path(warehouse.root.uri).glob("_streams/*/state"))


def test_archives_are_loaded_and_quarantined_exactly_once(warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    start_load = partial(archives.load_arriving_archives, str(input_dir), warehouse)
    write_zip_archive(
        input_dir / "1",
        feed_file(2002),
        make_feed_json(make_leaf_node(name("first"), "short")),
    )
    with interrupt_write(archives.MENTIONS), pytest.raises(StreamingQueryException):
        await_all(start_load())

    write_zip_archive(
        input_dir / "2", feed_file(2003), make_feed_json(make_leaf_node(name("second")))
    )
    (input_dir / f"{feed_file(2004)}.zip").touch()
    for _ in range(2):
        await_all(start_load())
        archives.quarantine_empty_files(str(input_dir), warehouse)
    assert rows(warehouse.read(archives.MENTIONS).select("uri")) == [
        (name("first"),),
        (name("second"),),
    ]
    quarantine_df = warehouse.read(archives.QUARANTINE).select("feed_year", "reason")
    assert rows(quarantine_df) == [(2002, "short_name"), (2004, "unreadable")]


def test_archive_with_old_modification_time_is_loaded_once(warehouse, tmp_path):
    start_load = partial(
        archives.load_arriving_archives, str(tmp_path / "inbox"), warehouse
    )
    write_zip_archive(
        tmp_path / "inbox",
        feed_file(2022),
        make_feed_json(make_leaf_node(name("fresh"))),
    )
    await_all(start_load())
    write_zip_archive(
        tmp_path / "inbox", feed_file(2002), make_feed_json(make_leaf_node(name("old")))
    )
    one_year_ago = time.time() - timedelta(days=365).total_seconds()
    os.utime(tmp_path / f"inbox/{feed_file(2002)}.zip", (one_year_ago, one_year_ago))
    for _ in range(2):
        await_all(start_load())
    assert rows(warehouse.read(archives.MENTIONS).select("feed_year")) == [
        (2002,),
        (2022,),
    ]


def test_listing_join_is_complete_when_parallelism_changes_between_runs(
    spark, warehouse, awkward_dir, tmp_path, monkeypatch
):
    for batch_index, stream in stream_in_three_batches(
        spark, awkward_dir, "cpe_names", tmp_path / "inbox"
    ):
        monkeypatch.setattr(
            runner, "parallelism", lambda _, cores=2 + 20 * batch_index: cores
        )
        await_all(names.pair_listings(stream, warehouse))
    expected = expected_rows(awkward_dir, "stream_listing_match")
    assert_same_rows(warehouse.read(names.LISTING_PAIRS), expected)


def test_listing_join_does_not_replicate_mentions(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "parallelism", lambda _: 8)
    mentioned_at = utc(2020, 1, 1)
    listed_at = utc(2020, 1, 2)
    events = [(n, "cve", name("hot"), mentioned_at, listed_at) for n in range(1000)]
    events.append((1000, "dict", name("hot"), listed_at, listed_at))
    schema = TABLE_SCHEMAS["cpe_names"]
    input_dir = str(tmp_path / "inbox")
    spark.createDataFrame(events, schema).write.parquet(input_dir)
    with counted_rows(spark) as counts:
        await_all(
            names.pair_listings(
                spark.readStream.schema(schema).parquet(input_dir), warehouse
            )
        )
    # Expect two shuffles: one for deduplication and one for the join.
    assert counts["shuffled"] < 2.1 * len(events)

    pairs_df = warehouse.read(names.LISTING_PAIRS)
    rows_per_task = [
        size for _, size in rows(pairs_df.groupBy(input_file_name()).count())
    ]
    assert sum(rows_per_task) == 1000 and max(rows_per_task) < 600


@pytest.mark.parametrize("partitions", [1, 8])
def test_listing_join_handles_late_duplicate_and_invalid_rows(
    spark, warehouse, monkeypatch, partitions
):
    monkeypatch.setattr(runner, "parallelism", lambda _: partitions)
    uri = name("p")
    epoch = utc(1970, 1, 1)
    first_arrival = utc(2020, 1, 1)
    second_arrival = utc(2021, 1, 1)
    month = timedelta(days=30)
    microsecond = timedelta(microseconds=1)
    # Synthetic data: rows at the join window boundaries, duplicate IDs and malformed names.
    events = [
        (1, "cve", uri, epoch - microsecond, first_arrival),
        (2, "cve", uri, epoch, second_arrival),
        (3, "dict", uri, epoch - microsecond, second_arrival),
        (4, "dict", uri, epoch + month - microsecond, first_arrival),
        (5, "dict", uri, epoch + month, first_arrival),
        (6, "dict", uri, epoch + month + microsecond, second_arrival),
        (1, "cve", uri, epoch - microsecond, second_arrival),
        (2, "cve", uri, epoch, second_arrival),
        (5, "dict", uri, epoch, second_arrival),
        (7, None, uri, epoch, first_arrival),
    ]
    invalid_rows = [(uri, None), (None, epoch), ("", epoch), ("cpe:2.3:a:short", epoch)]
    for feed, start_id in (("cve", 10), ("dict", 20)):
        events += [
            (n, feed, *row, first_arrival)
            for n, row in enumerate(invalid_rows, start_id)
        ]
    events_df = spark.createDataFrame(events, TABLE_SCHEMAS["cpe_names"])
    replay(
        events_df, [second_arrival], partial(names.pair_listings, warehouse=warehouse)
    )
    max_lag_seconds = month // timedelta(seconds=1)
    assert rows(warehouse.read(names.LISTING_PAIRS)) == [
        (1, 3, uri, 0),
        (1, 4, uri, max_lag_seconds),
        (2, 4, uri, max_lag_seconds - 1),
        (2, 5, uri, max_lag_seconds),
    ]


def test_checkpoint_source_log_has_no_per_archive_entries(warehouse, tmp_path):
    input_dir = tmp_path / "_inbox"
    for folder in ("a", "a/b", "a/_day=1", "_incoming", "a/_incoming", "a/.draft"):
        write_zip_archive(
            input_dir / folder,
            feed_file(2002),
            make_feed_json(make_leaf_node(name(folder))),
        )
    await_all(archives.load_arriving_archives(str(input_dir), warehouse))
    loaded_df = warehouse.read(archives.MENTIONS).select("uri")
    assert rows(loaded_df) == rows(
        [name(folder)] for folder in ("a", "a/b", "a/_day=1")
    )
    source_logs = list(
        local_path(warehouse.root.uri).glob("_streams/*/sources/0/[0-9]*")
    )
    assert source_logs and not [
        log for log in source_logs if feed_file(2002) in log.read_text()
    ]


def test_running_stream_ingests_new_archives(warehouse, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    trigger = {"processingTime": "1 second"}
    queries = archives.load_arriving_archives(
        str(input_dir), warehouse, trigger=trigger
    )
    try:
        write_zip_archive(
            input_dir / "_incoming",
            feed_file(2002),
            make_feed_json(make_leaf_node(name("late"))),
        )
        (input_dir / "_incoming").rename(input_dir / "landed")
        deadline = time.monotonic() + 180
        while not warehouse.table(archives.MENTIONS).has(
            TransactionId(archives.MENTIONS)
        ):
            assert time.monotonic() < deadline and all(
                query.isActive for query in queries
            )
            time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
    assert rows(warehouse.read(archives.MENTIONS).select("uri")) == [(name("late"),)]


def test_load_does_not_resume_without_arrival_log(spark, warehouse, tmp_path):
    warehouse.table(archives.MENTIONS).ensure(spark.range(0).schema)
    with pytest.raises(FileNotFoundError, match="twice"):
        archives.load_arriving_archives(str(tmp_path), warehouse)
