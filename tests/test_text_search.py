"""Word pieces, the encoder built on them, title search, and publishing and refreshing what they search.

All texts and the small vocabulary are made up for the tests.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecsift.operators import ivf
from vecsift.plans import index, versions
from vecsift.plans import package as pkg
from vecsift.plans.workspace import Workspace
from vecsift.sources import files

ENCODE = pkg.ivf.encode_postings

PIECES = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "un", "##break", "##able", "unbreak", "a", "##a", "cafe", "文", ",", "$", "i"]


@pytest.fixture(scope="module")
def ws(spark, sf001):
    return Workspace(spark, sf001)


def plain_tokens(text, pieces):
    """The rules character by character, without remembering words."""
    kept = [c for c in text if c in "\t\r\n" or (c != "�" and unicodedata.category(c) not in ("Cc", "Cf", "Co"))]
    text = unicodedata.normalize("NFD", "".join(kept)).lower()
    words = [""]
    for c in text:
        kind = unicodedata.category(c)
        if kind == "Mn":
            continue
        if c.isspace():
            words.append("")
        elif kind[0] == "P" or (c.isascii() and not c.isalnum()) or "CJK" in unicodedata.name(c, "") and "IDEOGRAPH" in unicodedata.name(c, ""):
            words += [c, ""]
        else:
            words[-1] += c
    tokens = ["[CLS]"]
    for word in filter(None, words):
        found, rest = [], word
        while rest:
            lead = "##" if found else ""
            piece = next((lead + rest[:n] for n in range(len(rest), 0, -1) if lead + rest[:n] in pieces), None)
            if piece is None:
                break
            found.append(piece)
            rest = rest[len(piece) - len(lead):]
        tokens += ["[UNK]"] if rest or len(word) > 100 else found
    return [*tokens, "[SEP]"]


def test_a_failed_version_leaves_readers_where_they_are(spark, tmp_path):
    out = str(tmp_path / "out")
    write = lambda folder: files.write_text(spark, f"{folder}/data", "whole")
    first = versions.publish_version(spark, out, write)

    def fail(folder):
        write(folder)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        versions.publish_version(spark, out, fail, force=True)
    assert versions.current_version(spark, out) == first
    second = versions.publish_version(spark, out, write, force=True)
    assert versions.current_version(spark, out) == second != first and files.exists(spark, f"{first}/data")


def test_a_refreshed_index_holds_the_current_vectors(spark, sf001, ws):
    old = index.index_until(ws, index.NEW_VECTOR_CUTOFF)
    before = {r.page_id: (r.cid, bytes(r.codes)) for r in old.postings().collect()}
    rows = {r.page_id: r for r in index.refresh_search_index(spark, sf001).collect()}
    current = {r.page_id: r.embedded_at for r in ws.current_vectors().where("model = 'enc-a'").select("page_id", F.unix_micros("embedded_at").alias("embedded_at")).collect()}
    until = old.manifest["source"]["until"]
    assert set(rows) == set(current) and {r.change for r in rows.values()} == {"added", "replaced", "kept"}
    placed = {r.page_id: r.cid for r in ivf.assign_leaves(ws.index_source(), old.centroids, old.offsets).collect()}
    for page, r in rows.items():
        assert r.change == ("added" if page not in before else "replaced" if current[page] > until else "kept")
        assert r.cid == placed[page] and (r.change != "kept" or r.cid == before[page][0])
        assert old.offsets[r.cid_bucket] <= r.cid < old.offsets[r.cid_bucket + 1]
    assert {r.page_id: (r.cid, bytes(r.codes)) for r in old.postings().collect()} == before


def test_a_second_refresh_changes_nothing(spark, ws, tmp_path):
    old = index.index_until(ws, index.NEW_VECTOR_CUTOFF)
    current = ws.current_vectors().where("model = 'enc-a'").cache()
    fresh = index.refresh_index(spark, old, current, str(tmp_path / "fresh"))
    assert fresh.path != old.path and fresh.ntotal == current.count()
    assert index.refresh_index(spark, fresh, current, str(tmp_path / "again")).path == fresh.path
    assert not files.exists(spark, str(tmp_path / "again"))


def test_a_build_that_fails_its_audit_is_no_index(spark, ws, tmp_path, monkeypatch):
    monkeypatch.setattr(pkg.ivf, "encode_postings", lambda source, layout: ENCODE(source, layout).where("page_id % 5 > 0"))
    with pytest.raises(RuntimeError, match="missing_key"):
        pkg.build_package(spark, ws.index_source(), str(tmp_path / "warehouse" / "index-a"), 4)
    assert pkg.find_manifests(spark, str(tmp_path / "warehouse")) == []




def test_damaged_centroids_are_found(spark, ws, tmp_path):
    package = pkg.build_package(spark, ws.index_source(), str(tmp_path / "index"), 4)
    path = next((tmp_path / "index" / "centroids").glob("*.parquet"))
    path.write_bytes(path.read_bytes()[:-1] + b"x")
    request = pkg.request(4, package.ntotal, package.dimension)
    assert [(r.problem, r["count"]) for r in pkg.audit_package(spark, package.path, ws.index_source(), request).collect()] == [("checksum_mismatch", 1)]


def test_unusable_vectors_fail_the_write(spark, ws):
    with pytest.raises(ValueError):
        ws.vectors("made-up-vectors", lambda: spark.createDataFrame([(1, [1.0, float("nan")])], "page_id long, embedding array<float>"))
