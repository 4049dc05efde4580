"""Helpers for building test inputs and comparing results."""

import io
import json
import zipfile
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from feedtally.queries.catalog import get_query_registry
from feedtally.queries.statements import statements
from feedtally.sources.tables import TABLE_SCHEMAS
from feedtally.storage.outputs import Output

DICTIONARY_FILE = "official-cpe-dictionary_v2.3.xml"


def get_query(name):
    return get_query_registry()[name]


def name(product, vendor="acme", version="*", part="a"):
    return f"cpe:2.3:{part}:{vendor}:{product}:{version}:*:*:*:*:*:*:*"


def utc(*fields):
    return datetime(*fields, tzinfo=UTC)


def make_leaf_node(*uris, **match_fields):
    return {
        "children": [],
        "cpe_match": [{"cpe23Uri": uri, **match_fields} for uri in uris],
    }


def make_nested_root(depth, leaf):
    """Return the JSON for a root node with `leaf` nested under `depth` negated nodes."""
    return '{"negate":true,"children":[' * depth + json.dumps(leaf) + "]}" * depth


def make_oversized_roots():
    """Return valid root nodes that exceed Spark's JSON parser limits, keyed by product."""
    extras = {
        "long_number": '"n":' + "9" * 1001,
        "longer_number": '"n":-0.' + "9" * 5000,
        "long_key": f'"{"k" * 50_001}":0',
        "deep_field": '"n":' + "[" * 1100 + "]" * 1100,
    }
    roots = {
        key: f"{{{extra},{json.dumps(make_leaf_node(name(key)))[1:]}"
        for key, extra in extras.items()
    }
    return roots | {
        f"deep_{n}": make_nested_root(n, make_leaf_node(name(f"deep_{n}")))
        for n in (600, 20_000)
    }


def feed_file(year):
    return f"nvdcve-1.1-{year}.json"


def make_feed_json(*roots):
    """Return the JSON for a yearly CVE feed with one item per root node."""
    return json.dumps(
        {"CVE_Items": [{"configurations": {"nodes": [root]}} for root in roots]}
    )


def make_dictionary_xml(*uris):
    items = "".join(f'<cpe-item><cpe23-item name="{uri}"/></cpe-item>' for uri in uris)
    return f"<cpe-list>{items}</cpe-list>"


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for member, text in members.items():
            archive.writestr(member, text)
    return buffer.getvalue()


def write_zip_archive(directory, member, text):
    directory.mkdir(parents=True, exist_ok=True)
    (directory / f"{member}.zip").write_bytes(make_zip({member: text}))


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def expected_rows(data_dir, query_name):
    return run_sql(data_dir, statements()[query_name])


def local_path(uri):
    return Path(uri.removeprefix("file:").removeprefix("//"))


def read_report_text(output):
    part_files = sorted(local_path(output.path()).glob("part-*"))
    return b"".join(path.read_bytes() for path in part_files).decode()


def collect_ordered_rows(result):
    """Collect a DataFrame, Arrow table or iterable as tuples, preserving row order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return list(map(tuple, result))


def rows(result):
    """Collect rows as a sorted list of tuples, with nulls first."""
    return sorted(
        collect_ordered_rows(result), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_same_rows(actual, expected):
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
    assert len(actual) == len(expected)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


def interrupt_write(table_name):
    """Return a patch that fails any job just before it publishes to the existing `table_name`."""
    original_publish = Output.publish

    def failing_publish(table, *args, **kwargs):
        if table.root.uri.endswith(f"/{table_name}") and table.exists():
            raise SimulatedJobFailure
        original_publish(table, *args, **kwargs)

    return mock.patch.object(Output, "publish", failing_publish)


@contextmanager
def counted_rows(spark):
    """Collect row counts for the block's Spark jobs: `read` and `written` measure file I/O.

    `shuffled` and `fetched` count shuffle write and shuffle read records, respectively.
    """
    sc = spark.sparkContext._jsc.sc()
    counts = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield counts
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            counts.update(read=stage.inputRecords(), written=stage.outputRecords())
            counts.update(
                shuffled=stage.shuffleWriteRecords(), fetched=stage.shuffleReadRecords()
            )
