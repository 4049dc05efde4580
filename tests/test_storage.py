"""Tests for table publishing, scratch storage, and the report and XML sinks."""

import csv
import io
from types import SimpleNamespace
from unittest import mock
from xml.etree import ElementTree

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, desc, raise_error, when

from feedtally.session import overridden, run_concurrently
from feedtally.sinks.dictionary_xml import read_dictionary, write_dictionary
from feedtally.sinks.reports import ReportFormat, read_quoted_report, write_report
from feedtally.storage.folders import Location
from feedtally.storage.scratch import (
    materialize,
    checkpoint_rows,
    create_scratch_folder,
    scratch_scope,
)
from feedtally.storage.warehouse import TransactionId
from tests.support import SimulatedJobFailure, local_path, read_report_text, rows

EDGE_CASE_STRINGS = [
    *(
        "",
        " padded ",
        "a,b",
        'q"t',
        "back\\",
        "a\nb",
        "a\r\nb",
        "\t",
        "#",
        "\U0001f600",
    ),
    *("<&>'", "a/>b", "]]>", "<!--", "</cpe23-item>"),
]


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.replace_all({"one": spark.range(1), "other": spark.range(2)})
    failing_df = spark.range(100).filter(
        when(col("id") < 99, True).otherwise(raise_error("stop"))
    )
    with pytest.raises(SparkRuntimeException):
        warehouse.replace_all({"one": spark.range(10), "other": failing_df})
    assert [warehouse.read(table).count() for table in ("one", "other")] == [1, 2]


def test_replacing_table_from_itself_retains_previous_version(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    version_paths = [table.path(), *warehouse.superseded()]
    assert [spark.read.parquet(path).count() for path in version_paths] == [2, 3]


def test_second_concurrent_writer_fails_to_commit(spark, warehouse):
    table = warehouse.table("numbers")
    first_write = table.stage(spark.range(1))
    second_write = table.stage(spark.range(2))
    first_write.replace_table()
    with pytest.raises(FileExistsError):
        second_write.replace_table()
    assert table.read().count() == 1


@pytest.mark.parametrize(("renames", "count"), [(0, 1), (1, 2), (2, 2), (3, 2)])
def test_publish_is_atomic_on_job_failure(spark, warehouse, renames, count):
    table = warehouse.table("numbers")
    move_to = Location.move_to
    allowed_renames = iter(range(renames))
    table.replace(spark.range(1))

    def failing_move_to(source, target):
        if next(allowed_renames, None) is None:
            raise SimulatedJobFailure
        move_to(source, target)

    with mock.patch.object(Location, "move_to", failing_move_to), pytest.raises(
        SimulatedJobFailure
    ):
        table.replace(spark.range(2))
    assert spark.read.parquet(table.path()).count() == count


def test_replace_rejects_unmanaged_directory(spark, warehouse):
    external_file = local_path(warehouse.root.uri) / "numbers/theirs.txt"
    external_file.parent.mkdir(parents=True)
    external_file.touch()
    with pytest.raises(FileExistsError, match="not written by this library"):
        warehouse.table("numbers").replace(spark.range(1))
    assert list(external_file.parent.iterdir()) == [external_file]


def test_read_returns_latest_table_version(spark, warehouse):
    table = warehouse.table("numbers")
    for version in range(20):
        table.recreate(spark.range(0).toDF(f"c{version}").schema)
        assert table.read().columns == [f"c{version}"]


def test_recreated_table_is_empty_and_appends_by_column_name(spark, warehouse):
    table = warehouse.table("pairs")
    pair_df = spark.createDataFrame([("a", "b")], "left string, right string")
    table.replace(pair_df)
    table.recreate(pair_df.schema)
    assert rows(table.read()) == []
    table.append(pair_df.select("right", "left"))
    assert rows(table.read()) == [("a", "b")]
    with pytest.raises(ValueError, match="right"):
        table.append(pair_df.select("left"))


def test_append_is_idempotent_per_transaction_id(spark, warehouse):
    table = warehouse.table("numbers")
    for transaction in [("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)]:
        table.append(spark.range(1), TransactionId(*transaction))
    assert table.read().count() == 3

    table.compact()
    table.append(spark.range(1), TransactionId("a", 1))
    compacted_df = spark.read.parquet(table.path())
    assert (compacted_df.count(), len(compacted_df.inputFiles())) == (3, 1)


def test_materialized_data_stays_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope():
        (materialized_df,) = run_concurrently(
            spark, [lambda: materialize(spark.range(5))]
        )
        path = local_path(materialized_df.inputFiles()[0])
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not path.exists()


def test_scratch_scope_removes_only_its_own_directories(spark):
    unscoped_df = materialize(spark.range(5))
    with scratch_scope():
        scoped_df = materialize(spark.range(5))
    assert [
        local_path(df.inputFiles()[0]).exists() for df in (unscoped_df, scoped_df)
    ] == [True, False]


def test_scratch_scope_removes_its_checkpoints(spark):
    def list_checkpoints():
        return set(local_path(spark.sparkContext.getCheckpointDir()).iterdir())

    initial_checkpoints = list_checkpoints()
    with scratch_scope():
        checkpointed_df = checkpoint_rows(spark.range(5))
        assert checkpointed_df.count() == 5 and list_checkpoints() - initial_checkpoints
    assert not list_checkpoints() - initial_checkpoints


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "stage")


@pytest.mark.parametrize("single_file", [False, True])
def test_report_is_globally_sorted_across_part_files(spark, warehouse, single_file):
    report = warehouse.output("numbers.csv")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lines_df = write_report(
            spark.range(5000),
            [desc("id")],
            report,
            ReportFormat(single_file=single_file),
        )
    expected = [str(number) for number in reversed(range(5000))]
    assert rows(lines_df) == list(enumerate(expected, 1))
    assert read_report_text(report).splitlines() == expected
    assert (len(list(local_path(report.path()).glob("part-*"))) == 1) == single_file


def test_quoted_report_round_trips_values(spark, warehouse):
    values = [(text, text) for text in sorted(EDGE_CASE_STRINGS)]
    report = warehouse.output("values.csv")
    write_report(
        spark.createDataFrame(values, "a string, b string"),
        ["a"],
        report,
        ReportFormat(quote=True),
    )
    assert (
        list(map(tuple, csv.reader(io.StringIO(read_report_text(report), newline=""))))
        == values
    )
    assert rows(read_quoted_report(report, ["a", "b"])) == values


def test_exported_names_round_trip_through_xml_parsers(spark, tmp_path):
    uris = sorted(f"cpe:{text}" for text in EDGE_CASE_STRINGS)
    names_df = spark.createDataFrame(zip([*uris, "cpe:\x01"]), "uri string")
    write_dictionary(names_df, str(tmp_path / "out"))
    documents = [
        ElementTree.parse(path).getroot() for path in (tmp_path / "out").rglob("*.xml")
    ]
    assert {document.tag for document in documents} == {"cpe-list"}
    items = [
        item
        for document in documents
        for item in document.findall("cpe-item/cpe23-item")
    ]
    assert sorted(item.get("name") for item in items) == uris
    assert rows(read_dictionary(spark, str(tmp_path / "out"))) == list(zip(uris))


def test_empty_export_is_well_formed_xml(spark, tmp_path):
    write_dictionary(spark.createDataFrame([], "uri string"), str(tmp_path / "out"))
    assert all(
        len(ElementTree.parse(path).getroot()) == 0
        for path in (tmp_path / "out").rglob("*.xml")
    )
    assert rows(read_dictionary(spark, str(tmp_path / "out"))) == []
