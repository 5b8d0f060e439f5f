"""Arrow and NumPy conversions used inside Arrow-batched tasks.

Vector columns arrive in ``mapInArrow`` and ``applyInPandas`` tasks as Arrow
list arrays (or pandas object columns); dense math wants a 2-D NumPy matrix.
These helpers convert whole batches at once, never row by row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def list_to_matrix(arr: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """A list array of equal-length, non-null rows as an ``n x d`` matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, 0), dtype=dtype)
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    if flat.size % n:
        raise ValueError("vectors in one batch must share one width")
    return flat.astype(dtype, copy=False).reshape(n, flat.size // n)


def matrix_to_list(matrix: np.ndarray, value_type: pa.DataType = pa.float32()) -> pa.ListArray:
    """An ``n x d`` matrix as an Arrow list array."""
    n, d = matrix.shape
    offsets = pa.array(np.arange(0, (n + 1) * d, d, dtype=np.int32) if n else np.zeros(1, np.int32))
    values = pa.array(np.ascontiguousarray(matrix).reshape(-1).astype(value_type.to_pandas_dtype()))
    return pa.ListArray.from_arrays(offsets, values)


def series_to_matrix(series, dtype=np.float64) -> np.ndarray:
    """A pandas column of equal-length arrays as an ``n x d`` matrix."""
    if len(series) == 0:
        return np.zeros((0, 0), dtype=dtype)
    return np.stack([np.asarray(v, dtype=dtype) for v in series.to_numpy()])


def codes_to_binary(codes: np.ndarray) -> pa.BinaryArray:
    """An ``n x d`` uint8 matrix as one binary value per row."""
    n, d = codes.shape
    offsets = pa.py_buffer(np.arange(0, (n + 1) * d, d, dtype=np.int32).tobytes())
    data = pa.py_buffer(np.ascontiguousarray(codes, dtype=np.uint8).tobytes())
    return pa.BinaryArray.from_buffers(pa.binary(), n, [None, offsets, data])


def binary_to_codes(values, width: int) -> np.ndarray:
    """Binary code values (Arrow array or pandas column of bytes) as an ``n x d`` uint8 matrix."""
    if isinstance(values, (pa.Array, pa.ChunkedArray)):
        values = values.to_pylist()
    else:
        values = list(values)
    if not values:
        return np.zeros((0, width), dtype=np.uint8)
    return np.frombuffer(b"".join(values), dtype=np.uint8).reshape(len(values), width)


def unit_rows(matrix: np.ndarray, floor: float = 1e-12) -> np.ndarray:
    """Rows scaled to unit length; zero rows stay zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.maximum(norms, floor)


def first_argmax(scores: np.ndarray, tolerance: float = 1e-12) -> np.ndarray:
    """Per row, the lowest column whose score is within ``tolerance`` of the row maximum."""
    best = scores.max(axis=1, keepdims=True)
    return np.argmax(scores >= best - tolerance, axis=1)


# Rows scored against all centroids at once: bounds the rows x centroids
# score matrix (1,024 x 4,096 doubles is 32 MiB) whatever the Arrow batch size.
SCORE_BLOCK_ROWS = 1024


def sub_batches(batches, rows: int = SCORE_BLOCK_ROWS):
    """Split each Arrow record batch into slices of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
