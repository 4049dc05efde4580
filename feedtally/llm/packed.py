"""Compact binary serialization of int64 matrices for storage and shuffles."""

import struct

import numpy as np
import pyarrow as pa

_HEADER_FORMAT = "<qB"


def pack(matrix: np.ndarray) -> bytes:
    """Serialize a matrix with zstd, grouping bytes by significance so unused ones compress well."""
    byte_planes = np.ascontiguousarray(matrix, "<i8").view(np.uint8).T.copy()
    return struct.pack(_HEADER_FORMAT, *matrix.shape) + pa.compress(
        byte_planes.ravel(), "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    num_rows, num_cols = struct.unpack_from(_HEADER_FORMAT, packed)
    byte_planes = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], 8 * num_cols * num_rows, "zstd"
    )
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(8 * num_cols, num_rows)
        .T.copy()
        .view("<i8")
    )
