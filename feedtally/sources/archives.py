"""Extract feed documents from ZIP, gzip and uncompressed files on the executors.

Spark has no ZIP reader. Documents are streamed in chunks to keep memory usage bounded.
"""

import gzip
import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedtally.session import repartition_for_parallelism
from feedtally.sources.expanding import expand_rows
from feedtally.sources.files import FileSystemResolver

# File extensions that may follow the document name.
ZIP_ONLY = (".zip",)
ALL_CONTAINERS = (".zip", ".gz", "")

# File scan statuses.
LOADED = "loaded"
SKIPPED = "skipped"
UNREADABLE = "unreadable"
NO_MEMBER = "no_member"
BAD_DOCUMENT = "bad_document"
STATUSES = (LOADED, SKIPPED, UNREADABLE, NO_MEMBER, BAD_DOCUMENT)

# Documents up to this size are buffered in memory during parsing.
MAX_BUFFER_BYTES = 32 << 20

_CHUNK_BYTES = 1 << 20

# Exceptions raised by the standard library's decompressors for corrupt or unsupported content.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class CorruptFileError(Exception):
    """Raised for invalid file content. Stops the scan of that file without failing the job."""

    def __init__(self, status: str, detail: object):
        super().__init__(str(detail))
        self.status = status


class StorageError(Exception):
    """Raised when a storage read fails. Fails the task so that Spark retries it."""


def read_decompressed_chunks(
    resolver: FileSystemResolver, path: str, file_name: str
) -> Iterator[bytes]:
    """Yield decompressed chunks. May raise `CorruptFileError`, even after the last chunk."""
    filesystem, path = resolver.resolve(path)
    with filesystem.open_input_file(path) as input_file:
        try:
            document = _open_document(
                io.BufferedReader(_StorageReader(input_file)), file_name
            )
            while chunk := document.read(_CHUNK_BYTES):
                yield chunk
        except _CORRUPTION_ERRORS as error:
            raise CorruptFileError(UNREADABLE, error) from error


class Document:
    """A reusable iterable over the chunks of an integrity-checked document.

    Checksums can only be verified at EOF, so the constructor reads the entire file once. Small
    documents are cached from that pass; large ones are decompressed again on each iteration.
    """

    def __init__(self, resolver: FileSystemResolver, path: str, file_name: str):
        self._file = resolver, path, file_name
        self._kept, self._size = [], 0
        for chunk in read_decompressed_chunks(*self._file):
            self._size += len(chunk)
            if self._size <= MAX_BUFFER_BYTES:
                self._kept.append(chunk)

    def __iter__(self) -> Iterator[bytes]:
        return (
            iter(self._kept)
            if self._size <= MAX_BUFFER_BYTES
            else read_decompressed_chunks(*self._file)
        )


def scan_members(files_df: DataFrame) -> DataFrame:
    """Return one row per ZIP file with its `member`, `status`, `member_bytes` and `member_sha256`.

    The status is 'ok', 'unreadable' or 'no_member'. The member's content is not parsed.
    """
    resolver = FileSystemResolver()

    def inspect_member(file: dict) -> Iterator[tuple]:
        member = file["file_name"].removesuffix(".zip")
        size = 0
        digest = hashlib.sha256()
        try:
            for chunk in read_decompressed_chunks(
                resolver, file["path"], file["file_name"]
            ):
                size += len(chunk)
                digest.update(chunk)
            yield member, "ok", size, digest.hexdigest()
        except CorruptFileError as error:
            yield member, error.status, None, None

    zip_files_df = files_df.filter(col("file_name").endswith(".zip"))
    schema_ddl = (
        "member string, status string, member_bytes bigint, member_sha256 string"
    )
    return expand_rows(
        repartition_for_parallelism(zip_files_df, "path"), inspect_member, schema_ddl
    )


def _open_document(stream: BinaryIO, file_name: str) -> BinaryIO:
    if file_name.endswith(".gz"):
        return gzip.GzipFile(fileobj=stream, mode="rb")
    if not file_name.endswith(".zip"):
        return stream
    archive = zipfile.ZipFile(stream)
    member = file_name.removesuffix(".zip")
    if member not in archive.namelist():
        raise CorruptFileError(NO_MEMBER, f"the archive has no member {member}")
    return archive.open(member)


class _StorageReader(io.RawIOBase):
    """Distinguishes storage failures from corruption, as decompressors raise OSError for both."""

    def __init__(self, input_file: pa.NativeFile):
        self._stored = input_file
        self._size = input_file.size()
        self._at = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        target = offset + (0, self._at, self._size)[whence]
        if target < 0:
            raise OSError("position before the start of the file")
        self._at = target
        return target

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = min(len(buffer), self._size - self._at)
        if num_bytes <= 0:
            return 0
        try:
            data = self._stored.read_at(num_bytes, self._at)
        except OSError as error:
            raise StorageError(error) from error
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)
