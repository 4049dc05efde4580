"""Tests for streaming documents from archives. All corrupt input is synthetic."""

import io
import json
import tracemalloc
import uuid
import zipfile
from itertools import batched, chain, repeat

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    get_json_object,
    lit,
    spark_partition_id,
)

from feedtally.sources import archives
from feedtally.sources.archives import CorruptFileError, Document, StorageError
from feedtally.sources.cve_feed import FEED_FORMAT, scan_items
from feedtally.sources.dictionary_feed import DICTIONARY_FORMAT, scan_dictionary
from feedtally.sources.documents import (
    SPLIT_MARKER,
    MAX_UNSPLIT_FILE_BYTES,
    DocumentTail,
    split_document,
    parse_split_records,
    scan_documents,
)
from feedtally.sources.files import FileSystemResolver, list_files
from feedtally.sources.json_items import ARRAY_STARTS, iter_array_elements, load_json
from tests.brute_force import INVALID, parse_json
from tests.support import (
    DICTIONARY_FILE,
    make_dictionary_xml,
    feed_file,
    name,
    rows,
    make_zip,
)

FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | FINITE_FLOATS | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=8,
)


def parse_elements(text, chunk_size):
    return list(
        iter_array_elements(map(bytes, batched(text.encode(), chunk_size)), "items")
    )


@settings(deadline=None, database=None)
@given(
    st.lists(JSON_VALUES, max_size=5), JSON_VALUES, st.integers(1, 40), st.booleans()
)
def test_parsing_is_independent_of_chunk_boundaries(
    items, sibling, chunk_size, ensure_ascii
):
    text = json.dumps(
        {"before": sibling, "items": items, "after": sibling},
        ensure_ascii=ensure_ascii,
        indent=1,
    )
    marker, *elements = parse_elements(text, chunk_size)
    assert marker == ARRAY_STARTS
    assert list(map(json.loads, elements)) == items


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(JSON_VALUES, max_size=3), st.integers(1, 40), st.data())
def test_rejects_invalid_json_and_accepts_valid_json(items, chunk_size, data):
    text = json.dumps({"items": items, "after": 1})
    i = data.draw(st.integers(0, len(text)))
    text = (
        text[:i]
        + data.draw(st.sampled_from(["", "NaN", *'{}[],:"\\ 0e\n']))
        + text[i + 1 :]
    )
    if parse_json(text) is INVALID:
        with pytest.raises(ValueError):
            parse_elements(text, chunk_size)
    else:
        parse_elements(text, chunk_size)


@settings(deadline=None, database=None, max_examples=20)
@given(JSON_VALUES)
def test_loads_deeply_nested_json(value):
    text, depth = json.dumps(value), 15_000
    loaded = load_json('[{"a":' * depth + text + "}]" * depth)
    for _ in range(depth):
        loaded = loaded[0]["a"]
    assert loaded == json.loads(text, parse_int=float)


def test_array_under_another_key_is_not_buffered():
    chunks = chain(
        [b'{"other": ['], repeat(b'"' + b"x" * 100_000 + b'",', 500), [b"0]}"]
    )
    tracemalloc.start()
    assert list(iter_array_elements(chunks, "items")) == []
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 5_000_000


def test_parser_fails_fast_without_consuming_stream():
    chunks = iter([b'{"items": [{"a": oops}, ', *[b"1, " * 100] * 1000])
    with pytest.raises(ValueError):
        list(iter_array_elements(chunks, "items"))
    assert len(list(chunks)) > 990


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_corrupt_archive_returns_original_bytes_or_raises(tmp_path, method):
    text = b"some text " * 20
    path = tmp_path / "doc.zip"
    intact = make_zip({"doc": text}, method)
    flipped = (
        intact[:i] + bytes([intact[i] ^ 0xFF]) + intact[i + 1 :]
        for i in range(len(intact))
    )
    for content in (*flipped, *(intact[:length] for length in range(len(intact)))):
        path.write_bytes(content)
        try:
            assert (
                b"".join(Document(FileSystemResolver(), f"file:{path}", path.name))
                == text
            )
        except CorruptFileError:
            continue


def test_storage_failure_is_not_reported_as_corruption():
    class FailingFileSystem(io.BytesIO):
        def resolve(self, path):
            return self, path

        def open_input_file(self, path):
            return self

        def size(self):
            return 1000

        def read_at(self, count, offset):
            raise OSError("connection reset")

    with pytest.raises(StorageError):
        Document(FailingFileSystem(), "file:/doc.zip", "doc.zip")


def test_large_feed_is_fully_read_and_distributed_across_tasks(spark, tmp_path):
    items = json.dumps(
        [{"n": n, "text": "é" * 2000} for n in range(9000)], ensure_ascii=False
    )
    document = f'{{"CVE_Items": [0], "CVE_Items": {items}}}'.encode()
    assert len(document) > archives.MAX_BUFFER_BYTES
    splittable = document.replace(b'{"n"', b'{"cve": 0, "n"')
    for year, content in ((2019, splittable), (2020, document), (2021, document[:-1])):
        (tmp_path / f"{feed_file(year)}.zip").write_bytes(
            make_zip({feed_file(year): content}, zipfile.ZIP_STORED)
        )

    scanned_df = scan_items(list_files(spark, tmp_path)).withColumn(
        "task", spark_partition_id()
    )
    position_matches = get_json_object("item_json", "$.n") == col("item_pos")
    summary_df = scanned_df.groupBy("feed_year").agg(
        F.max("status"),
        F.count("item_pos"),
        count_if(position_matches),
        count_distinct("task") > 1,
    )
    assert rows(summary_df) == [
        (2019, "loaded", 9000, 9000, True),
        (2020, "loaded", 9000, 9000, True),
        (2021, "bad_document", 0, 0, False),
    ]


@pytest.mark.parametrize(
    ("cut_off", "expected"),
    [(None, ("loaded", 60_000, 60_000)), (-30, ("bad_document", 59_999, 59_999))],
)
def test_large_dictionary_keeps_all_names_before_parse_error(
    spark, tmp_path, cut_off, expected
):
    document = make_dictionary_xml(*map(name, range(60_000)))[:cut_off]
    content = make_zip({DICTIONARY_FILE: document}, zipfile.ZIP_STORED)
    assert len(content) > MAX_UNSPLIT_FILE_BYTES
    (tmp_path / f"{DICTIONARY_FILE}.zip").write_bytes(content)
    scanned_df = scan_dictionary(list_files(spark, tmp_path))
    summary_df = scanned_df.agg(F.max("status"), F.count("uri"), count_distinct("uri"))
    assert rows(summary_df) == [expected]


@pytest.mark.parametrize(
    ("form", "kept"), [(DICTIONARY_FORMAT, 99_999), (FEED_FORMAT, 0)]
)
def test_large_truncated_document_is_parsed_without_task_skew(
    spark, tmp_path, form, kept
):
    uris = list(map(name, range(100_000)))
    log_dir = tmp_path / "_parsed"
    feed = json.dumps({"CVE_Items": [{"cve": uri} for uri in uris]})
    document = (make_dictionary_xml(*uris) if kept else feed)[:-30]
    (tmp_path / "document").write_text(document)
    log_dir.mkdir()

    def log_size_and_parse(chunks):
        (log_dir / f"{sum(map(len, chunks))}.{uuid.uuid4().hex}").touch()
        return form.records(chunks)

    instrumented_format = form._replace(records=log_size_and_parse)
    scanned_df = scan_documents(
        list_files(spark, tmp_path), lit(True), instrumented_format
    )
    summary_df = scanned_df.agg(
        collect_list("status"), F.count("text"), count_distinct("place")
    )
    assert rows(summary_df) == [(["bad_document"], kept, kept)]
    sizes = [int(path.stem) for path in log_dir.iterdir()]
    assert max(sizes) < len(document) / 4 and sum(sizes) < 1.25 * len(document)


def parse_in_splits(text, doc_format, split_bytes):
    """Return (split count, records), where records is None if any split is rejected."""
    splits = enumerate(split_document(iter([text.encode()]), doc_format, split_bytes))
    parsed = [
        parse_split_records(split, i == 0, is_last, doc_format)
        for i, (_, split, is_last) in splits
    ]
    return len(parsed), None if None in parsed else sum(parsed, [])


ENTRY = '<cpe-item><x:cpe23-item name="é"/></cpe-item>'
XML_HEAD = '<?xml version="1.0"?><x:cpe-list xmlns:x="urn:x"><generator/>'
XML_EDGE_CASES = [
    *("<!--", "-->", "<![CDATA[", "]]>", "<a>", "</a>", "&", "</x:cpe-list>"),
    *(f"<!--{ENTRY}-->", f"<![CDATA[{ENTRY}]]>", f"<x:cpe-list>{ENTRY}</x:cpe-list>"),
]
ITEM = ', {"cve": "é"}'
JSON_HEAD = '{"CVE_Items": [0'
JSON_EDGE_CASES = [
    *(
        ", [0",
        "]",
        ",",
        '], "other": [1',
        '], "CVE_Items": [2',
        '], "CVE_Items": 3, "x": [4',
    ),
    *(f", [5{ITEM}]", f', {{"inner": [6{ITEM}]}}'),
]
FORMATS = [
    (DICTIONARY_FORMAT, XML_HEAD, ENTRY, XML_EDGE_CASES, "</x:cpe-list>"),
    (FEED_FORMAT, JSON_HEAD, ITEM, JSON_EDGE_CASES, "]}"),
]


@pytest.mark.parametrize("case", FORMATS, ids=["xml", "json"])
def test_typical_document_is_parsed_in_splits(case):
    doc_format, header, record, _, footer = case
    text = header + record * 100 + footer
    num_splits, records = parse_in_splits(text, doc_format, 100)
    assert num_splits > 10
    assert records == list(doc_format.records([text.encode()]))


@settings(deadline=None, database=None, max_examples=2000)
@given(st.sampled_from(FORMATS), st.integers(1, 120), st.data())
def test_splits_are_rejected_or_match_full_parse(case, split_bytes, data):
    doc_format, header, record, edge_cases, footer = case
    body = data.draw(
        st.lists(st.just(record) | st.sampled_from(edge_cases), max_size=10)
    )
    text = header + "".join(body) + footer
    _, records = parse_in_splits(text, doc_format, split_bytes)
    assert records is None or records == list(doc_format.records([text.encode()]))


def try_parse_records(chunks, doc_format):
    records = []
    try:
        records.extend(doc_format.records(chunks))
    except CorruptFileError:
        return records, False
    return records, True


@settings(deadline=None, database=None, max_examples=2000)
@given(st.sampled_from(FORMATS), st.integers(1, 120), st.data())
def test_resuming_from_rejected_split_matches_full_parse(case, split_bytes, data):
    doc_format, header, record, edge_cases, footer = case
    body = data.draw(
        st.lists(st.just(record) | st.sampled_from(edge_cases), max_size=10)
    )
    chunks = list(
        map(bytes, batched((header + record * 3 + "".join(body) + footer).encode(), 80))
    )
    head_records = []
    tail_records = [SPLIT_MARKER]
    is_valid = True
    for offset, split, is_last in split_document(iter(chunks), doc_format, split_bytes):
        if (
            split_records := parse_split_records(
                split, offset == 0, is_last, doc_format
            )
        ) is None:
            remainder = DocumentTail(chunks, offset, doc_format) if offset else chunks
            tail_records, is_valid = try_parse_records(remainder, doc_format)
            break
        head_records += split_records
    actual = (
        head_records + tail_records[1:]
        if tail_records[:1] == [SPLIT_MARKER]
        else tail_records
    )
    assert (actual, is_valid) == try_parse_records(chunks, doc_format)


def test_listing_includes_empty_files_and_skips_staging_files(spark, tmp_path):
    for path in ("top", "a/b/archive_id=7/deep", "_incoming/half"):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).touch()
    files_df = list_files(spark, tmp_path).select(
        "file_name", "size", col("archive_id") == 7
    )
    assert rows(files_df) == [("deep", 0, True), ("top", 0, False)]
