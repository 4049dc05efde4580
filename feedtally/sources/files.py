"""Utilities for listing, opening and writing downloaded feed files.

Tasks open files directly as streams. Spark's `binaryFile` source loads each file fully into
memory, rejects files over 2 GiB and skips empty files, which ingestion must account for.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedtally.functions.times import utc_date
from feedtally.session import repartition_for_parallelism
from feedtally.storage.folders import Location

_URI = re.compile(r"(?P<scheme>[^:/]+):(?P<authority>//[^/]*)?(?P<path>/.*)", re.DOTALL)

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified_ns": pa.int64()}
)
_LISTING_BATCH_SIZE = 10_000


class FileSystemResolver:
    """Resolves Hadoop URIs to Arrow file systems and paths, caching one connection per store."""

    def __init__(self):
        self._stores = {}

    def resolve(self, uri: str) -> tuple[arrow_fs.FileSystem, str]:
        scheme, authority, path = _URI.fullmatch(uri).groups()
        store_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}/"
        if store_uri not in self._stores:
            self._stores[store_uri] = arrow_fs.FileSystem.from_uri(store_uri)
        filesystem, root = self._stores[store_uri]
        return filesystem, root.rstrip("/") + path

    def entries(self, uri: str, recursive: bool) -> Iterator[dict]:
        """Yield each directory entry's path, size (None for directories) and modification time."""
        filesystem, path = self.resolve(uri)
        for info in filesystem.get_file_info(
            arrow_fs.FileSelector(path, recursive=recursive)
        ):
            yield {
                "path": uri + info.path.removeprefix(path),
                "size": info.size if info.is_file else None,
                "modified_ns": info.mtime_ns,
            }


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List files recursively with `path`, `size`, `modified_ns` and `add_file_metadata` columns.

    A single task lists the top level, then its subdirectories are listed in parallel. Top-level
    subdirectories starting with '_' or '.' hold in-progress writes and are skipped.
    """
    location = Location(spark, directory)
    if not location.exists():
        raise FileNotFoundError(f"there is no folder {location.uri}")
    root = location.uri

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(FileSystemResolver().entries(root, recursive=False))

    def expand_subdirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()
        for batch in batches:
            yield batch
            subdirs = batch.filter(batch["size"].is_null())["path"].to_pylist()
            yield from _to_record_batches(
                entry for path in subdirs for entry in resolver.entries(path, True)
            )

    path = col("path")
    is_hidden = path.startswith(f"{root}/_") | path.startswith(f"{root}/.")
    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, from_arrow_schema(_LISTING_SCHEMA)
    )
    visible_df = repartition_for_parallelism(
        top_level_df.where(col("size").isNotNull() | ~is_hidden), "path"
    )
    return add_file_metadata(
        visible_df.mapInArrow(expand_subdirs, top_level_df.schema).dropna(subset="size")
    )


def add_file_metadata(files_df: DataFrame) -> DataFrame:
    """Add `archive_id` and `file_name` columns to a file listing with `path` and `size`.

    The ID is parsed from an `archive_id=<number>` parent directory, falling back to a path hash.
    """
    parsed_id = regexp_extract("path", r"/archive_id=(-?[0-9]+)/[^/]*$", 1).try_cast(
        "bigint"
    )
    encoded_name = substring_index("path", "/", -1)
    return files_df.withColumns(
        {
            "archive_id": coalesce(parsed_id, xxhash64("path")),
            "file_name": coalesce(_decode_file_name(encoded_name), encoded_name),
        }
    )


def land_archives(archives: DataFrame, landing_dir: str) -> None:
    """Write each downloaded archive to `fetched_on=<date>/archive_id=<id>/<file_name>`.

    Files are written atomically, so retried tasks and streaming readers never see a partial file.
    """
    root = Location(archives.sparkSession, landing_dir)
    (root / "_incoming").make_folder()
    root_uri = root.uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystemResolver().resolve(root_uri)
        for batch in batches:
            for fetched_on, archive_id, name, content in zip(*batch.columns):
                temp_path = f"{base_path}/_incoming/{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                target_dir = (
                    f"{base_path}/fetched_on={fetched_on}/archive_id={archive_id}"
                )
                filesystem.create_dir(target_dir)
                filesystem.move(
                    temp_path, f"{target_dir}/{_encode_file_name(name.as_py())}"
                )
            yield batch.select(["archive_id"])

    fetched_on = utc_date(col("fetched_at")).cast("string").alias("fetched_on")
    files_df = archives.select(fetched_on, "archive_id", "file_name", "content")
    files_df.mapInArrow(write_files, "archive_id bigint").write.format("noop").mode(
        "append"
    ).save()


def _to_record_batches(entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    for batch in batched(entries, _LISTING_BATCH_SIZE):
        yield pa.RecordBatch.from_pylist(list(batch), _LISTING_SCHEMA)


def _encode_file_name(file_name: str) -> str:
    """Percent-encode a name to prevent path traversal, appending '%' if it is empty or all dots."""
    return quote(file_name, safe="") + ("" if file_name.strip(".") else "%")


def _decode_file_name(encoded_name: Column) -> Column:
    url_encoded = replace(regexp_replace(encoded_name, "%$", ""), lit("+"), lit("%2B"))
    return try_url_decode(url_encoded)
