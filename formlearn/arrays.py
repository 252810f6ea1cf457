"""Conversions between Arrow list columns and NumPy matrices, for executor-side code."""

import math
import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix, one row per array."""
    min_length, max_length = pc.min_max(pc.list_value_length(vectors)).as_py().values()
    if vectors.null_count or min_length != max_length:
        raise ValueError(
            "Vectors must be present and equally long; filter out malformed rows"
        )
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    if not np.isfinite(values).all():
        raise ValueError(
            "Vectors must hold no null, NaN or infinity; filter out malformed rows"
        )
    return values.astype(np.float64, copy=False).reshape(len(vectors), max_length)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_indices_by_value(values: np.ndarray | pa.Array) -> dict:
    """Map each distinct value to its row indices, in ascending order."""
    encoded = pc.dictionary_encode(values)
    codes = encoded.indices.to_numpy()
    groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return dict(zip(encoded.dictionary.to_pylist(), groups))


def scatter_add_rows(
    matrix: np.ndarray, src_rows: np.ndarray, dst_rows: np.ndarray, n_sums: int
) -> np.ndarray:
    """Accumulate matrix row `src_rows[i]` into output row `dst_rows[i]`, for each i in order."""
    columns = np.ascontiguousarray(matrix.T)
    sums = [np.bincount(dst_rows, column.take(src_rows), n_sums) for column in columns]
    return np.stack(sums, axis=1, dtype=np.float64)


def compress_arrays(arrays: Any) -> bytes:
    """Serialize and compress arrays into a single binary value for a scratch table."""
    serialized = pickle.dumps(arrays)
    return len(serialized).to_bytes(8) + pa.compress(serialized, "zstd", asbytes=True)


def decompressed(cell: bytes) -> Any:
    """Decompress and deserialize a value produced by `compress_arrays`."""
    return pickle.loads(pa.decompress(cell[8:], int.from_bytes(cell[:8]), "zstd"))


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int = 100_000, n_bytes: float = math.inf
) -> Iterator[pa.Table]:
    """Combine Arrow batches into larger tables to make matrix multiplication more efficient."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows or sum(b.nbytes for b in buffer) >= n_bytes:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def bind_group_function(function: Callable[..., pa.Table], *args: object) -> Callable:
    """Bind a function's leading arguments for `applyInArrow`, which does not accept a `partial`."""

    def apply(group: pa.Table) -> pa.Table:
        return function(*args, group)

    return apply
