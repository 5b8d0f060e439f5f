"""Vector table operators: validation, normalisation, current-vector merge, pooling.

The current vector table is the result of a merge that is commutative,
associative and idempotent: per (page, model) it keeps the latest valid
delivery time together with the largest and smallest embedding delivered at
that time.  A pair has a current vector exactly when those two agree.
Because ``max`` and ``min`` combine in any order and any batching, the same
aggregation serves a one-shot build, an incremental upsert and a restarted
stream, and every step aggregates map-side before it shuffles, so a page
delivered very often does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import vectors as vx

INDEX_MODEL = "enc-a"

# Norm tolerance that separates unit vectors from unnormalised ones.
UNIT_TOLERANCE = 1e-3


def model_widths(specs: DataFrame) -> DataFrame:
    """``model, dimension`` per encoder spec (a small dimension table)."""
    return specs.select("model", F.col("dimension").alias("_width"))


def _with_width(vectors: DataFrame, specs: DataFrame) -> DataFrame:
    # encoder_specs holds one row per encoder model; the join is a small
    # dimension lookup and Spark broadcasts it by its measured size.
    return vectors.join(model_widths(specs), "model", "left")


def vector_statuses(vectors: DataFrame, specs: DataFrame) -> DataFrame:
    """``page_id, model, embedded_at, status, embedding`` for every stored row."""
    return _with_width(vectors, specs).select(
        "page_id",
        "model",
        "embedded_at",
        vx.vector_status(F.col("embedding"), F.col("_width")).alias("status"),
        "embedding",
    )


def health_statuses(vectors: DataFrame, specs: DataFrame) -> DataFrame:
    """Validation status with ``ok`` split into ``ok_zero``, ``ok_not_unit`` and ``ok_unit``."""
    rows = vector_statuses(vectors, specs).withColumn("_norm", vx.l2_norm(F.col("embedding")))
    status = (
        F.when(F.col("status") != F.lit("ok"), F.col("status"))
        .when(vx.all_zero(F.col("embedding")), F.lit("ok_zero"))
        .when(F.abs(F.col("_norm") - F.lit(1.0)) > F.lit(UNIT_TOLERANCE), F.lit("ok_not_unit"))
        .otherwise(F.lit("ok_unit"))
    )
    return rows.select("page_id", "model", "embedded_at", status.alias("status"))


def health_report(vectors: DataFrame, specs: DataFrame) -> DataFrame:
    return (
        health_statuses(vectors, specs)
        .groupBy("model", "status")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("page_id").alias("pages"))
    )


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is present with every element non-null and finite."""
    emb = F.col("embedding")
    return vectors.where(
        emb.isNotNull() & ~vx.has_null_element(emb) & ~vx.has_nan(emb) & ~vx.has_infinity(emb)
    )


def l2_normalize(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Scale every vector to unit length (norm in double); zero vectors stay zero."""
    return (
        vectors.withColumn("_norm", vx.l2_norm(F.col(column)))
        .withColumn(column, vx.scale_to_unit(F.col(column), F.col("_norm")))
        .drop("_norm")
    )


def valid_vectors(vectors: DataFrame, specs: DataFrame) -> DataFrame:
    """Rows whose embedding has the model's width and only finite, non-null elements."""
    return (
        _with_width(vectors, specs)
        .where(vx.is_valid_vector(F.col("embedding"), F.col("_width")))
        .drop("_width")
    )


def merge_state(rows: DataFrame) -> DataFrame:
    """Fold valid deliveries (or earlier states) into the per-pair merge state.

    Input columns: ``page_id, model, embedded_at, hi, lo`` where ``hi`` and
    ``lo`` are embeddings; a raw delivery has ``hi = lo = embedding``.  The
    state keeps the latest time and the largest and smallest embedding seen
    at that time.
    """
    t = F.col("embedded_at")
    return (
        rows.groupBy("page_id", "model")
        .agg(
            F.max(F.struct(t.alias("t"), F.col("hi").alias("v"))).alias("_hi"),
            F.min(F.struct((-F.unix_micros(t)).alias("t"), F.col("lo").alias("v"))).alias("_lo"),
        )
        .select(
            "page_id",
            "model",
            F.col("_hi.t").alias("embedded_at"),
            F.col("_hi.v").alias("hi"),
            F.col("_lo.v").alias("lo"),
        )
    )


def deliveries_as_state(valid: DataFrame) -> DataFrame:
    return valid.select(
        "page_id", "model", "embedded_at", F.col("embedding").alias("hi"), F.col("embedding").alias("lo")
    )


def current_from_state(state: DataFrame) -> DataFrame:
    """Pairs whose latest deliveries agree, with that embedding as stored."""
    return state.where(F.col("hi") == F.col("lo")).select(
        "page_id", "model", "embedded_at", F.col("hi").alias("embedding")
    )


def latest_vectors(vectors: DataFrame, specs: DataFrame) -> DataFrame:
    """One current vector per (page, model): its latest valid, unambiguous delivery."""
    return current_from_state(merge_state(deliveries_as_state(valid_vectors(vectors, specs))))


def index_source(current: DataFrame, model: str = INDEX_MODEL) -> DataFrame:
    """``page_id, embedding``: the model's current vectors scaled to unit length."""
    return l2_normalize(current.where(F.col("model") == F.lit(model)).select("page_id", "embedding"))


def compare_versions(expected: DataFrame, actual: DataFrame, tolerance: float) -> DataFrame:
    """Per page on either side: the largest elementwise difference and a status."""
    e = expected.select("page_id", F.col("embedding").alias("_e"))
    a = actual.select("page_id", F.col("embedding").alias("_a"))
    joined = e.join(a, "page_id", "full_outer")
    err = vx.max_abs_difference(F.col("_e"), F.col("_a"))
    status = (
        F.when(F.col("_a").isNull(), F.lit("missing_actual"))
        .when(F.col("_e").isNull(), F.lit("missing_expected"))
        .when(F.size("_e") != F.size("_a"), F.lit("width_mismatch"))
        .when(F.col("max_abs_error") <= F.lit(tolerance), F.lit("pass"))
        .otherwise(F.lit("fail"))
    )
    return (
        joined.withColumn("max_abs_error", err)
        .withColumn("status", status)
        .select("page_id", "max_abs_error", "status")
    )


def mean_pool(states: DataFrame) -> DataFrame:
    """``page_id, model, pooled``: mask-weighted mean of well-formed token states."""
    return states.where(vx.states_well_formed(F.col("hidden"), F.col("mask"))).select(
        "page_id",
        "model",
        vx.masked_mean(F.col("hidden"), F.col("mask")).alias("_pooled_d"),
    )


def states_to_vectors(states: DataFrame, specs: DataFrame) -> DataFrame:
    """Pool, normalise and validate; a non-finite or wrong-width vector fails the job."""
    pooled = (
        mean_pool(states)
        .withColumn("_norm", F.sqrt(F.aggregate("_pooled_d", F.lit(0.0), lambda a, x: a + x * x)))
        .withColumn("embedding", vx.scale_to_unit(F.col("_pooled_d"), F.col("_norm")))
    )
    checked = _with_width(pooled, specs)
    ok = vx.is_valid_vector(F.col("embedding"), F.col("_width"))
    message = F.concat(F.lit("pooled vector is not finite or has the wrong width for page "), F.col("page_id").cast("string"))
    return checked.select(
        "page_id",
        "model",
        F.when(ok, F.col("embedding")).otherwise(F.raise_error(message).cast("array<float>")).alias("embedding"),
    )


def pooled_as_float(pooled: DataFrame) -> DataFrame:
    return pooled.select("page_id", "model", F.col("_pooled_d").cast("array<float>").alias("pooled"))
