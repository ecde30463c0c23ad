"""Serialize multiple NumPy arrays into a single compressed value for a binary column."""

import numpy as np
import zstandard


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize and compress 1-D arrays. Signed integers are usually small, so they are stored as byte planes."""
    header = " ".join(f"{array.dtype.str}:{len(array)}" for array in arrays)
    planes = [
        np.ascontiguousarray(array)
        .view(np.uint8)
        .reshape(-1, _byte_plane_count(array.dtype))
        .T
        for array in arrays
    ]
    return zstandard.compress(
        b"".join([header.encode(), b"\n", *(plane.tobytes() for plane in planes)]), 1
    )


def unpack(payload: bytes) -> list[np.ndarray]:
    """Decompress and deserialize the arrays written by :func:`pack`."""
    data = zstandard.decompress(payload)
    offset, arrays = data.index(b"\n") + 1, []
    for entry in data[:offset].decode().split():
        dtype_str, length = entry.split(":")
        dtype = np.dtype(dtype_str)
        planes = np.frombuffer(
            data, np.uint8, int(length) * dtype.itemsize, offset
        ).reshape(_byte_plane_count(dtype), -1)
        arrays.append(planes.T.flatten().view(dtype))
        offset += planes.size
    return arrays


def _byte_plane_count(dtype: np.dtype) -> int:
    return dtype.itemsize if dtype.kind == "i" else 1
