"""Arrow and NumPy array helpers for code that runs inside Spark tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists of length ``width`` to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array with Zstandard, which has a much better ratio on numeric data than Spark's default codec."""
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def decompress_array(data: bytes, dtype: type, length: int) -> np.ndarray:
    """Decompress the output of ``compress_array`` into a flat array of ``length`` values."""
    return np.frombuffer(
        pa.decompress(data, length * np.dtype(dtype).itemsize, "zstd", asbytes=True),
        dtype,
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
