"""Streams resume without losing or repeating rows; publishing and resuming builds."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from vecsift.plans import publish as publishing
from vecsift.plans import versions
from vecsift.sources import files


def _split_tables(src_folder: str, dst_folder: str, names: list[str], parts: int) -> dict[str, list[str]]:
    """Copy tables as folders of ``parts`` files each, to be delivered one by one."""
    pieces = {}
    for name in names:
        table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
        step = -(-table.num_rows // parts)
        pieces[name] = [table.slice(i * step, step) for i in range(parts)]
    return pieces


def _deliver(pieces, dst_folder: str, name: str, upto: int) -> None:
    folder = os.path.join(dst_folder, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i, piece in enumerate(pieces[name][:upto]):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(piece, path)


@pytest.fixture
def arriving(tmp_path, sf001):
    dst = str(tmp_path / "tables")
    os.makedirs(dst)
    pieces = _split_tables(sf001, dst, ["page_vectors", "search_log"], 3)
    for name in ["encoder_specs", "articles"]:
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    return dst, pieces


def test_publish_holds_exactly_the_named_objects(spark, sf001, tmp_path):
    out = str(tmp_path / "published")
    objects = {r["path"] for r in publishing.publish(spark, sf001, out).collect()}
    assert {"model.json", "source-manifest.json", "index/manifest.json"} <= objects
    folder = versions.current_version(spark, out)
    manifest = files.read_json(spark, f"{folder}/index/manifest.json")
    named = {"index/manifest.json"} | {f"index/{f['path']}" for f in manifest["postings"]["files"]}
    named |= {f"index/{o['path']}" for o in manifest["hierarchy"]["roots"] + manifest["hierarchy"]["centroids"]}
    docs = {p for p in objects if p.startswith("documents.parquet/")}
    assert objects == named | docs | {"model.json", "source-manifest.json"}
    with pytest.raises(FileExistsError):
        publishing.publish(spark, sf001, out)
    assert publishing.publish(spark, sf001, out, force=True).count() == len(objects)
    assert versions.current_version(spark, out) != folder and files.exists(spark, f"{folder}/index/manifest.json")


def test_resume_reuses_good_stages_and_refuses_bad_ones(spark, sf001, tmp_path):
    work = str(tmp_path / "work")
    first = {r["stage"]: r["action"] for r in publishing.resume(spark, sf001, work).collect()}
    assert first == {"documents": "built", "index_source": "built", "index": "built"}
    again = {r["stage"]: r["action"] for r in publishing.resume(spark, sf001, work).collect()}
    assert again == {"documents": "reused", "index_source": "reused", "index": "reused"}
    with pytest.raises(RuntimeError, match="documents"):
        publishing.resume(spark, sf001, work, rows=5)
    with pytest.raises(RuntimeError, match="does not match"):
        publishing.resume(spark, sf001, work, nlist=8)


def test_object_listing_matches_the_bytes(spark, tmp_path):
    import hashlib

    from vecsift.sources.sinks import describe_objects

    folder = tmp_path / "objects"
    (folder / "nested" / "deeper").mkdir(parents=True)
    # Made-up file contents, including an empty file and one larger than a read chunk.
    contents = {"a.txt": b"alpha", "nested/empty": b"", "nested/deeper/big.bin": bytes(range(256)) * 40000,
                "_marker": b"done", "with space%20.txt": b"odd name"}
    for rel, data in contents.items():
        (folder / rel).write_bytes(data)
    got = {r["path"]: (r["size"], r["sha256"]) for r in describe_objects(spark, str(folder)).collect()}
    assert got == {rel: (len(data), hashlib.sha256(data).hexdigest()) for rel, data in contents.items()}
