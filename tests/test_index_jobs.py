"""Laws of the index and search jobs whose exact values depend on the trained index."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from vecsift.plans import index as index_jobs
from vecsift.plans import vectors as vector_jobs
from vecsift.plans.workspace import Workspace
from vecsift.sources.tables import read_table


@pytest.fixture(scope="module")
def ws(spark, sf001):
    return Workspace(spark, sf001)


def test_index_assignment_laws(spark, sf001, ws):
    package = ws.index()
    rows = index_jobs.build_ivf_index(spark, sf001).collect()
    source_ids = {r["page_id"] for r in ws.index_source().select("page_id").collect()}
    assert sorted(r["page_id"] for r in rows) == sorted(source_ids)
    offsets = package.offsets
    assert offsets[0] == 0 and offsets[-1] == package.nlist
    assert all(offsets[b] < offsets[b + 1] for b in range(package.root_count))
    for r in rows:
        assert 0 <= r["cid"] < package.nlist
        assert offsets[r["cid_bucket"]] <= r["cid"] < offsets[r["cid_bucket"] + 1]
    again = {r["page_id"]: (r["cid"], r["cid_bucket"]) for r in index_jobs.assign_clusters(spark, sf001).collect()}
    assert again == {r["page_id"]: (r["cid"], r["cid_bucket"]) for r in rows}


def test_hierarchy_and_population_laws(spark, sf001, ws):
    source_rows = ws.index_source().count()
    buckets = sorted(index_jobs.build_cluster_hierarchy(spark, sf001).collect(), key=lambda r: r["cid_bucket"])
    assert [b["cid_bucket"] for b in buckets] == list(range(len(buckets)))
    assert buckets[0]["first_cid"] == 0
    assert all(b["first_cid"] == a["last_cid"] + 1 for a, b in zip(buckets, buckets[1:]))
    assert all(1 <= b["leaves"] <= b["rows"] for b in buckets)
    assert sum(b["rows"] for b in buckets) == source_rows
    population = index_jobs.cluster_population_report(spark, sf001).collect()
    assert sorted(r["cid"] for r in population) == list(range(ws.index().nlist))
    assert sum(r["rows"] for r in population) == source_rows
    assert abs(sum(r["share"] for r in population) - 1) < 1e-9
    per_bucket = {}
    for r in population:
        per_bucket[r["cid_bucket"]] = per_bucket.get(r["cid_bucket"], 0) + r["rows"]
    assert all(per_bucket[r["cid_bucket"]] == r["bucket_rows"] for r in population)


def test_posting_files_match_the_manifest(spark, sf001, ws):
    package = ws.index()
    stats = {r["path"]: r for r in index_jobs.posting_file_stats(spark, sf001).collect()}
    entries = {f["path"]: f for f in package.manifest["postings"]["files"] if f["rows"] > 0}
    assert set(stats) == set(entries)
    for path, s in stats.items():
        e = entries[path]
        assert (s["cid_bucket"], s["min_cid"], s["max_cid"], s["rows"]) == (e["cid-bucket"], e["min-cid"], e["max-cid"], e["rows"])
    folders = index_jobs.write_postings(spark, sf001).collect()
    assert sum(f["rows"] for f in folders) == ws.index_source().count()
    for f in folders:
        assert package.offsets[f["cid_bucket"]] <= f["min_cid"] <= f["max_cid"] < package.offsets[f["cid_bucket"] + 1]


def test_quantisation_laws(spark, sf001):
    report = index_jobs.quantization_error_report(spark, sf001).first()
    assert report["violations"] == 0
    assert report["max_error"] <= report["max_step"] / 2 + 1e-6
    decoded = index_jobs.dequantize_postings(spark, sf001)
    codes = {r["page_id"]: r for r in index_jobs.quantize_vectors_lvq8(spark, sf001).collect()}
    for r in decoded.collect():
        assert r["max_error"] <= codes[r["page_id"]]["step"] / 2 + 1e-6
        assert len(codes[r["page_id"]]["codes"]) == 384


def test_new_vectors_are_the_late_current_ones(spark, sf001, ws):
    import datetime as dt

    cutoff = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    placed = index_jobs.assign_new_vectors(spark, sf001).collect()
    late = [
        r for r in ws.current_vectors().where(F.col("model") == "enc-a").collect()
        if r["embedded_at"].replace(tzinfo=dt.timezone.utc) > cutoff
    ]
    assert sorted(r["page_id"] for r in placed) == sorted(r["page_id"] for r in late)


def test_mean_pool_matches_numpy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    states = {r["page_id"]: r for r in read_table(spark, folder, "encoder_output").collect()}
    pooled = vector_jobs.mean_pool_token_states(spark, folder).collect()
    assert len(pooled) == len(states)
    for r in pooled:
        h = np.asarray(states[r["page_id"]]["hidden"], np.float64)
        m = np.asarray(states[r["page_id"]]["mask"], np.float64)
        want = (h * m[:, None]).sum(axis=0) / max(m.sum(), 1.0)
        assert np.allclose(r["pooled"], want, rtol=1e-5, atol=1e-6)
    unit = vector_jobs.tokenstates_to_vectors(spark, folder).collect()
    assert all(abs(np.linalg.norm(r["embedding"]) - 1) < 1e-5 or not np.any(r["embedding"]) for r in unit)
