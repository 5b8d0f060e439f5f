"""Vector rules: validation, normalisation, pooling, the current-vector merge, LVQ8."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecsift.operators import lvq
from vecsift.operators import vectors as vec_ops
from vecsift.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _specs(spark, width=3):
    row = ("m", "r", "v", "onnx", "f", "h", width, 256, "mean", True, "{title}", "p", [0.0] * width, 0.002)
    return spark.createDataFrame([row], SCHEMAS["encoder_specs"])


def _vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["page_vectors"])


def test_statuses_follow_the_first_failing_check(spark):
    rows = [
        (1, "m", None, T0),
        (2, "m", [1.0, 2.0], T0),
        (3, "m", [1.0, None, 2.0], T0),
        (4, "m", [1.0, float("nan"), 2.0], T0),
        (5, "m", [1.0, float("inf"), 2.0], T0),
        (6, "m", [0.0, 0.0, 0.0], T0),
        (7, "other", [1.0, 2.0, 3.0], T0),
        (8, "m", [3.0, 4.0, 0.0], T0),
    ]
    got = {r["page_id"]: r["status"] for r in vec_ops.vector_statuses(_vectors(spark, rows), _specs(spark)).collect()}
    assert got == {1: "null", 2: "wrong_width", 3: "null_element", 4: "nan", 5: "infinite", 6: "ok", 7: "unknown_model", 8: "ok"}


def test_l2_normalize_examples(spark):
    df = _vectors(spark, [(1, "m", [3.0, 4.0], T0), (2, "m", [0.0, 0.0], T0)])
    got = {r["page_id"]: r["embedding"] for r in vec_ops.l2_normalize(df).collect()}
    assert np.allclose(got[1], [0.6, 0.8]) and got[2] == [0.0, 0.0]


def test_mean_pool_examples(spark):
    schema = SCHEMAS["encoder_output"]
    df = spark.createDataFrame(
        [(1, "m", [[1.0, 2.0], [3.0, 4.0], [9.0, 9.0]], [1.0, 1.0, 0.0]),
         (2, "m", [[1.0, 2.0], [3.0, 4.0], [9.0, 9.0]], [0.0, 0.0, 0.0])],
        schema,
    )
    got = {r["page_id"]: r["pooled"] for r in vec_ops.pooled_as_float(vec_ops.mean_pool(df)).collect()}
    assert got[1] == [2.0, 3.0] and got[2] == [0.0, 0.0]


def test_current_vector_rules(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    rows = [
        (1, "m", [1.0, 0.0, 0.0], t1),
        (1, "m", [0.0, 1.0, 0.0], t2),
        (1, "m", [0.0, 1.0, 0.0], t2),
        (1, "m", [float("nan"), 0.0, 0.0], t2 + dt.timedelta(days=1)),
        (2, "m", [1.0, 0.0, 0.0], t2),
        (2, "m", [0.0, 0.0, 1.0], t2),
        (3, "m", [1.0, 1.0, 1.0], t1),
    ]
    current = {r["page_id"]: r for r in vec_ops.latest_vectors(_vectors(spark, rows), _specs(spark)).collect()}
    assert set(current) == {1, 3}
    assert current[1]["embedding"] == [0.0, 1.0, 0.0]


def test_lvq_error_bound_and_constant_residual():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    mu = x.mean(axis=0)
    lo, step, norm, codes, y = lvq.encode(x, mu)
    assert (np.abs(y - x).max(axis=1) <= step / 2 + 1e-9).all()
    assert np.allclose(norm, np.linalg.norm(y, axis=1))
    flat = np.full((3, 16), 0.25)
    lo, step, _, codes, y = lvq.encode(flat, np.zeros(16))
    assert (step == 0).all() and (codes == 0).all() and np.allclose(y, flat)


def test_lvq_round_trip_through_spark(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, 8)).astype(np.float32)
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "page_id long, embedding array<float>")
    mu = lvq.mean_vector(df)
    assert np.allclose(mu, x.astype(np.float64).mean(axis=0), atol=1e-9)
    decoded = lvq.dequantize(lvq.quantize(df, mu), mu, source=df).collect()
    _, step, _, _, _ = lvq.encode(x, mu)
    for r in decoded:
        assert r["max_error"] <= step[r["page_id"]] / 2 + 1e-6


@pytest.mark.parametrize("bad", [[1.0, 2.0], None])
def test_tokenstates_fail_on_wrong_width(spark, bad):
    schema = SCHEMAS["encoder_output"]
    states = [[1.0, 2.0]] if bad else [[float("inf"), 1.0, 0.0]]
    df = spark.createDataFrame([(1, "m", states, [1.0])], schema)
    with pytest.raises(Exception):
        vec_ops.states_to_vectors(df, _specs(spark)).collect()


def test_compare_versions_statuses(spark):
    e = spark.createDataFrame([(1, [0.0, 0.0]), (2, [0.0, 0.0]), (3, [0.0, 0.0]), (4, [0.0])], "page_id long, embedding array<float>")
    a = spark.createDataFrame([(1, [0.001, 0.0]), (2, [0.003, 0.0]), (5, [0.0, 0.0]), (4, [0.0, 1.0])], "page_id long, embedding array<float>")
    got = {r["page_id"]: (r["status"], r["max_abs_error"]) for r in vec_ops.compare_versions(e, a, 0.002).collect()}
    assert got[1][0] == "pass" and math.isclose(got[1][1], 0.001, rel_tol=1e-6)
    assert got[2][0] == "fail"
    assert got[3][0] == "missing_actual" and got[5][0] == "missing_expected"
    assert got[4] == ("width_mismatch", None)


def test_spec_and_probe_checks(spark, sf001):
    from vecsift.plans import vectors as jobs

    match = {r["model"]: r for r in jobs.check_encoder_spec_match(spark, sf001).collect()}
    assert match["enc-a"]["matches"] and match["enc-a"]["mismatched"] == []
    parity = {r["model"]: r["status"] for r in jobs.check_probe_parity(spark, sf001).collect()}
    assert parity["enc-a"] == "pass"


def test_normalised_source_is_unit_or_zero(spark, sf001):
    from vecsift.plans.workspace import Workspace

    src = Workspace(spark, sf001).index_source()
    norms = src.select(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)).alias("n")).collect()
    assert all(abs(r["n"] - 1) < 1e-6 or r["n"] == 0 for r in norms)
    assert src.select("page_id").distinct().count() == src.count()


def test_rejected_vectors_are_quarantined_and_strict_mode_fails(spark, sf001, tmp_path):
    from vecsift.plans import vectors as jobs

    quarantine = str(tmp_path / "quarantine")
    statuses = jobs.validate_vectors(spark, sf001, quarantine=quarantine)
    rejected = statuses.where(F.col("status") != "ok").count()
    assert rejected > 0
    assert spark.read.parquet(quarantine).count() == rejected
    with pytest.raises(Exception, match="rejected vector"):
        jobs.validate_vectors(spark, sf001, quarantine=str(tmp_path / "q2"), strict=True).collect()
