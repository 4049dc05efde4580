"""Read records from feed documents, parsing large documents in parallel.

Compressed files are not splittable, so a single task must decompress each file. Decompression is
much faster than parsing, so that task only splits a large document at likely record boundaries
and wraps each split as a standalone document. The splits are then parsed across the cluster.

Split boundaries are heuristic, so each is validated: a marker inserted on both sides must parse
as a record. If every split passes, the document is valid and has exactly the splits' records.
Otherwise, one task reads sequentially from the first failed split. Earlier splits are kept if that
read still yields the marker first, as it does before an XML error but not for invalid JSON. A bad
boundary or parse error therefore never changes the result, and earlier splits are not reparsed.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from feedtally.session import parallelism, repartition_for_parallelism
from feedtally.sources.archives import (
    MAX_BUFFER_BYTES,
    LOADED,
    SKIPPED,
    CorruptFileError,
    Document,
    read_decompressed_chunks,
)
from feedtally.sources.expanding import expand_rows
from feedtally.sources.files import FileSystemResolver
from feedtally.storage.scratch import materialize, materialize_measuring

# Files up to this size are faster to parse directly than to split and shuffle.
MAX_UNSPLIT_FILE_BYTES = 2 << 20

# Sentinel record on both sides of each split boundary. Random to avoid colliding with real data.
SPLIT_MARKER = str(uuid.uuid4().int)

_SPLIT_BYTES = 1 << 20
_SPLIT_KEY = ["path", "piece_no"]
_INVALID_SPLIT = -1


class SplitRule(NamedTuple):
    """Split delimiter (`between`, dropped), split suffix (`ending`) and prefix (`beginning`)."""

    between: re.Pattern[bytes]
    ending: bytes
    beginning: bytes


class DocumentFormat(NamedTuple):
    """Parsing and splitting functions for a document format.

    `records` yields the text of each record from chunks that it may iterate repeatedly, and raises
    `CorruptFileError` on invalid input. `seam` takes a document's first chunk and a numeric marker.
    It returns a `SplitRule` whose suffix and prefix each add the marker as a record, or None if
    the document cannot be split.
    """

    records: Callable[[Iterable[bytes]], Iterator[str | None]]
    seam: Callable[[bytes, str], SplitRule | None]


def scan_documents(
    files_df: DataFrame, file_filter: Column, doc_format: DocumentFormat
) -> DataFrame:
    """Return one row per record in matching files: file columns, zero-based `place` and `text`.

    Every file, whether or not it matches `file_filter`, also produces exactly one status row. Only
    that row has `status` set, with any error in `detail`. The file list is materialized eagerly.
    """
    size = when(col("wanted"), col("size")).otherwise(0)
    # Assign files to tasks round-robin, largest first, to balance the bytes per task.
    sorted_df = files_df.withColumn("wanted", file_filter).sortWithinPartitions(
        size.desc()
    )
    round_robin_index = monotonically_increasing_id() % (1 << 30) + spark_partition_id()
    files_df, metrics = materialize_measuring(
        sorted_df.withColumn("turn", round_robin_index.cast("int")),
        total=F.sum(size),
        largest=F.max(size),
    )

    # Splitting requires a shuffle, so only split files large enough to cause straggler tasks.
    split_threshold = max(
        MAX_UNSPLIT_FILE_BYTES,
        (metrics["total"] or 0) // (2 * parallelism(files_df.sparkSession)),
    )
    records_df = _read_sequentially(
        files_df.filter(size <= split_threshold), doc_format
    )
    if (metrics["largest"] or 0) > split_threshold:
        split_records_df = _read_in_splits(
            files_df.filter(size > split_threshold), doc_format
        )
        records_df = records_df.unionByName(split_records_df, allowMissingColumns=True)
    return records_df.drop("wanted", "size", "turn", "continues")


def split_document(
    chunks: Iterator[bytes], doc_format: DocumentFormat, split_bytes: int = _SPLIT_BYTES
) -> Iterator[tuple[int, bytes, bool]]:
    """Yield `(start_offset, content, is_last)` for each split of a document.

    The last split is empty if splitting was aborted.
    """
    start_offset, prefix, buffer = 0, b"", b""
    try:
        head = next(chunks, b"")
        rule = doc_format.seam(head, SPLIT_MARKER)
        for chunk in chain([head], chunks):
            buffer += chunk
            while rule and (boundary := rule.between.search(buffer, split_bytes)):
                yield start_offset, prefix + buffer[
                    : boundary.start()
                ] + rule.ending, False
                start_offset, prefix, buffer = (
                    start_offset + boundary.end(),
                    rule.beginning,
                    buffer[boundary.end() :],
                )
            if len(buffer) > MAX_BUFFER_BYTES:
                yield start_offset, b"", True
                return
        yield start_offset, prefix + buffer, True
    except CorruptFileError:
        yield start_offset, b"", True


@dataclass(frozen=True)
class DocumentTail:
    """A document's chunks from byte offset `start`, preceded by the split prefix and its marker."""

    document: Iterable[bytes]
    start: int
    form: DocumentFormat

    def __iter__(self) -> Iterator[bytes]:
        chunks = iter(self.document)
        bytes_to_skip = self.start
        head = next(chunks)
        yield self.form.seam(head, SPLIT_MARKER).beginning
        for chunk in chain([head], chunks):
            if bytes_to_skip < len(chunk):
                yield chunk[bytes_to_skip:]
            bytes_to_skip = max(bytes_to_skip - len(chunk), 0)


def parse_split_records(
    split: bytes, is_first: bool, is_last: bool, doc_format: DocumentFormat
) -> list[str | None] | None:
    """Return a split's records without markers, or None if its content or boundary is invalid."""
    leading_markers = [] if is_first else [SPLIT_MARKER]
    trailing_markers = [] if is_last else [SPLIT_MARKER]
    try:
        parsed = list(doc_format.records([split]))
    except CorruptFileError:
        return None
    records = parsed[len(leading_markers) : len(parsed) - len(trailing_markers)]
    return records if parsed == leading_markers + records + trailing_markers else None


def _distribute_files(files_df: DataFrame) -> DataFrame:
    return files_df.repartitionById(parallelism(files_df.sparkSession), "turn")


def _read_sequentially(
    files_df: DataFrame, doc_format: DocumentFormat, resumes: bool = False
) -> DataFrame:
    """Read each file in one task. If `resumes`, begin at byte `start` and record index `before`.

    The status row's `continues` flag indicates whether the read continues from the earlier records.
    """
    resolver = FileSystemResolver()

    def read_file(file: dict) -> Iterator[tuple]:
        status = SKIPPED
        detail = None
        record_index = 0
        is_continuation = False
        start_offset = file["start"] if resumes else 0
        if file["wanted"]:
            try:
                document = Document(resolver, file["path"], file["file_name"])
                for text in doc_format.records(
                    DocumentTail(document, start_offset, doc_format)
                    if start_offset
                    else document
                ):
                    if text == SPLIT_MARKER:
                        record_index, is_continuation = file["before"], True
                    else:
                        yield record_index, text, None, None, None
                        record_index += 1
                status = LOADED
            except CorruptFileError as error:
                offset_note = (
                    f" (counted from byte {start_offset})" if start_offset else ""
                )
                status, detail = error.status, f"{error}{offset_note}"
        yield None, None, status, detail, is_continuation

    schema_ddl = (
        "place bigint, text string, status string, detail string, continues boolean"
    )
    return expand_rows(
        _distribute_files(files_df),
        read_file,
        schema_ddl,
        ["start", "before"] if resumes else [],
    )


def _read_in_splits(files_df: DataFrame, doc_format: DocumentFormat) -> DataFrame:
    parsed_df = materialize(_parse_splits(files_df, doc_format))
    # This window only processes one small summary row per split.
    file_window = Window.partitionBy("path").orderBy("piece_no")
    record_count = col("records")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    through_first_failure_df = materialize(
        parsed_df.dropna(subset="records")
        .withColumn(
            "before", coalesce(F.sum(record_count).over(preceding_window), lit(0))
        )
        .withColumn(
            "failures", count_if(record_count == _INVALID_SPLIT).over(preceding_window)
        )
        .filter(col("failures") == 0)
    )
    failed_splits_df = through_first_failure_df.filter(
        record_count == _INVALID_SPLIT
    ).select(*files_df.columns, "start", "before")
    fallback_df = materialize(
        _read_sequentially(failed_splits_df, doc_format, resumes=True)
    )

    invalidated_paths_df = fallback_df.filter(~col("continues")).select("path")
    valid_splits_df = through_first_failure_df.filter(
        record_count != _INVALID_SPLIT
    ).join(invalidated_paths_df, "path", "left_anti")
    records_df = parsed_df.dropna(subset="place").join(
        valid_splits_df.select(*_SPLIT_KEY, "before"), _SPLIT_KEY
    )
    records_df = records_df.select(
        *files_df.columns, (col("before") + col("place")).alias("place"), "text"
    )
    status_df = valid_splits_df.filter("is_last").select(
        *files_df.columns, lit(LOADED).alias("status")
    )
    return (
        repartition_for_parallelism(fallback_df, "path", "place")
        .unionByName(records_df, allowMissingColumns=True)
        .unionByName(status_df, allowMissingColumns=True)
    )


def _parse_splits(files_df: DataFrame, doc_format: DocumentFormat) -> DataFrame:
    """Return each split's records, indexed by `place`, and a summary row with a `records` count."""
    resolver = FileSystemResolver()

    def split_file(file: dict) -> Iterator[tuple]:
        splits = split_document(
            read_decompressed_chunks(resolver, file["path"], file["file_name"]),
            doc_format,
        )
        yield from ((split_index, *split) for split_index, split in enumerate(splits))

    def parse_split(row: dict) -> Iterator[tuple]:
        records = parse_split_records(
            row["piece"], row["piece_no"] == 0, row["is_last"], doc_format
        )
        yield from (
            (record_index, text, None)
            for record_index, text in enumerate(records or ())
        )
        yield None, None, _INVALID_SPLIT if records is None else len(records)

    schema_ddl = "piece_no int, start bigint, piece binary, is_last boolean"
    splits_df = expand_rows(
        _distribute_files(files_df), split_file, schema_ddl, batch_rows=8
    )
    return expand_rows(
        repartition_for_parallelism(splits_df, *_SPLIT_KEY),
        parse_split,
        "place bigint, text string, records bigint",
        ["piece"],
    )
