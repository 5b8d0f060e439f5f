"""8-bit locally-adaptive vector quantisation (LVQ8) of vector tables.

Each vector ``x`` is stored relative to the table's mean vector ``mu``:
``r = x - mu``, ``lo = min(r)``, ``step = (max(r) - lo) / 255`` and
``code_i = floor((r_i - lo) / step + 0.5)`` (all codes 0 when ``step`` is 0).
It decodes to ``y = mu + lo + step * code`` with ``norm = |y|``, so every
component errs by at most ``step / 2``.  After Aguerrebere et al. (VLDB 2023).

The mean is one distributed aggregate; encoding runs per Arrow batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import arrays

LEVELS = 255


def mean_vector(df: DataFrame, column: str = "embedding") -> np.ndarray:
    """The mean of a vector column, in double precision, as a NumPy array.

    ``Summarizer`` is a JVM aggregate with partial aggregation, so only one
    vector per partition is shuffled and one reaches the driver.
    """
    row = df.select(
        vector_to_array(Summarizer.mean(array_to_vector(F.col(column)))).alias("mu")
    ).first()
    if row is None or row["mu"] is None:
        raise ValueError("cannot take the mean of an empty vector table")
    return np.asarray(row["mu"], dtype=np.float64)


def encode(x: np.ndarray, mu: np.ndarray):
    """Encode rows of ``x``; returns ``lo, step, norm, codes, decoded``."""
    r = x.astype(np.float64) - mu
    if r.shape[0] == 0:
        z = np.zeros(0)
        return z, z, z, np.zeros((0, mu.shape[0]), np.uint8), r
    lo = r.min(axis=1)
    step = (r.max(axis=1) - lo) / LEVELS
    safe = np.where(step > 0, step, 1.0)
    codes = np.floor((r - lo[:, None]) / safe[:, None] + 0.5)
    codes = np.where(step[:, None] > 0, codes, 0.0)
    codes = np.clip(codes, 0, LEVELS).astype(np.uint8)
    decoded = decode(mu, lo, step, codes)
    return lo, step, np.linalg.norm(decoded, axis=1), codes, decoded


def decode(mu: np.ndarray, lo: np.ndarray, step: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return mu[None, :] + lo[:, None] + step[:, None] * codes.astype(np.float64)


QUANTIZED_SCHEMA = "page_id long, lo double, step double, norm double, codes binary"


def quantize(df: DataFrame, mu: np.ndarray, key: str = "page_id", column: str = "embedding",
             extra: tuple[str, ...] = ()) -> DataFrame:
    """``<key>, <extra>, lo, step, norm, codes`` for every row of a vector table."""
    mu = np.asarray(mu, dtype=np.float64)
    in_df = df.select(key, *extra, column)
    out_fields = [f for f in in_df.schema.fields if f.name != column]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in out_fields)
    schema += ", lo double, step double, norm double, codes binary"
    passthrough = [f.name for f in out_fields]

    def run(batches):
        for batch in batches:
            x = arrays.list_to_matrix(batch.column(column))
            if x.shape[0] == 0:
                continue
            lo, step, norm, codes, _ = encode(x, mu)
            cols = [batch.column(name) for name in passthrough]
            cols += [pa.array(lo), pa.array(step), pa.array(norm), arrays.codes_to_binary(codes)]
            yield pa.RecordBatch.from_arrays(cols, names=passthrough + ["lo", "step", "norm", "codes"])

    return in_df.mapInArrow(run, schema)


def dequantize(df: DataFrame, mu: np.ndarray, key: str = "page_id", source: DataFrame | None = None,
               source_column: str = "embedding") -> DataFrame:
    """Decode LVQ8 rows to ``<key>, embedding`` (float), with ``max_error`` when the
    original vectors are given as ``source`` (joined on the key)."""
    mu = np.asarray(mu, dtype=np.float64)
    width = mu.shape[0]
    cols = [key, "lo", "step", "codes"]
    in_df = df.select(*cols)
    with_source = source is not None
    if with_source:
        in_df = in_df.join(source.select(key, F.col(source_column).alias("_x")), key)
    schema = f"{key} long, embedding array<float>" + (", max_error double" if with_source else "")

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            lo = batch.column("lo").to_numpy(zero_copy_only=False)
            step = batch.column("step").to_numpy(zero_copy_only=False)
            codes = arrays.binary_to_codes(batch.column("codes"), width)
            y = decode(mu, lo, step, codes)
            out = [batch.column(key), arrays.matrix_to_list(y)]
            names = [key, "embedding"]
            if with_source:
                x = arrays.list_to_matrix(batch.column("_x"))
                out.append(pa.array(np.abs(y - x).max(axis=1)))
                names.append("max_error")
            yield pa.RecordBatch.from_arrays(out, names=names)

    return in_df.mapInArrow(run, schema)


def error_rows(source: DataFrame, mu: np.ndarray, key: str = "page_id", column: str = "embedding") -> DataFrame:
    """Per vector: ``step``, the largest component error and the self-distance error."""
    mu = np.asarray(mu, dtype=np.float64)

    def run(batches):
        for batch in batches:
            x = arrays.list_to_matrix(batch.column(column))
            if x.shape[0] == 0:
                continue
            _, step, norm, _, y = encode(x, mu)
            err = np.abs(y - x).max(axis=1)
            dist_err = np.abs((x * x).sum(axis=1) - (x * y).sum(axis=1) / np.maximum(norm, 1e-12))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(step), pa.array(err), pa.array(dist_err)],
                names=[key, "step", "max_error", "distance_error"],
            )

    return source.select(key, column).mapInArrow(
        run, f"{key} long, step double, max_error double, distance_error double"
    )
