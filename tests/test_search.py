"""Search: exact search equals brute force, full probing equals an exhaustive scan
of the decoded vectors, pair search is complete, and the plans prune storage."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vecsift.operators import ivf, kmeans, near_pairs
from vecsift.plans import package as pkg


def _made_up_vectors(n=300, d=12, seed=7):
    """Made-up clustered unit vectors with exact duplicates and zero vectors."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, d))
    x = centres[rng.integers(0, 6, n)] + 0.3 * rng.normal(size=(n, d))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[10] = x[11]
    x[20] = x[21] = x[22]
    x[30] = 0.0
    x[31] = 0.0
    return x.astype(np.float32)


def _table(spark, x, offset=100):
    return spark.createDataFrame(
        [(offset + i, [float(v) for v in row]) for i, row in enumerate(x)], "page_id long, embedding array<float>"
    )


def _brute(x, q, k, exclude=None):
    d = 1.0 - x.astype(np.float64) @ q.astype(np.float64)
    ids = np.arange(len(x)) + 100
    if exclude is not None:
        d[exclude - 100] = np.inf
    order = np.lexsort((ids, d))
    order = [i for i in order if np.isfinite(d[i])][:k]
    return [(int(ids[i]), float(d[i])) for i in order]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    x = _made_up_vectors()
    source = _table(spark, x)
    path = str(tmp_path_factory.mktemp("pkg") / "index")
    package = pkg.build_package(spark, source, path, 9, rounds=4)
    return x, source, package


def _near(x, threshold):
    d = 1.0 - x.astype(np.float64) @ x.astype(np.float64).T
    return sorted((i + 100, j + 100) for i in range(len(x)) for j in range(i + 1, len(x)) if d[i, j] <= threshold)


@pytest.mark.parametrize("threshold", [0.0, 0.05, 0.3, 1.0])
def test_threshold_pairs_equal_brute_force(spark, built, threshold):
    x, source, _ = built
    items = source.select("page_id", F.col("embedding").alias("vec"))
    # Rounding decides whether equal vectors are at distance 0 or just above, so the border gets some room.
    got = sorted((r["page_a"], r["page_b"]) for r in near_pairs.within_threshold(items, threshold + 1e-6).collect())
    assert got == _near(x, threshold + 1e-6)
    assert (110, 111) in got and (120, 121) in got


def test_threshold_pairs_with_split_cells_and_without_vectors(spark, built, monkeypatch):
    x, source, _ = built
    items = source.select("page_id", F.col("embedding").alias("vec"))
    monkeypatch.setattr(near_pairs, "HOME_BLOCK", 20)
    monkeypatch.setattr(near_pairs, "VISITOR_BLOCK", 15)
    got = sorted((r["page_a"], r["page_b"]) for r in near_pairs.within_threshold(items, 0.05).collect())
    assert got == _near(x, 0.05)
    assert near_pairs.within_threshold(items.where("page_id < 0"), 0.05).collect() == []
    assert near_pairs.within_threshold(items.where("page_id = 100"), 0.05).collect() == []


def test_few_pairs_are_scored_in_full():
    rng = np.random.default_rng(3)
    # Made-up vectors around 400 centres, three close ones at each.
    x = np.repeat(rng.normal(size=(400, 48)), 3, axis=0) + 0.02 * rng.normal(size=(1200, 48))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    centres, axes = near_pairs.centres_and_axes(x, 60)
    home, visited = near_pairs.visited_cells(x, centres, 0.02)
    met = (visited * np.bincount(home, minlength=len(centres))).sum()
    scored = sum(len(v) for v, _ in near_pairs.close_pairs(x, x, axes, 0.02))
    assert met < 0.3 * len(x) ** 2
    assert scored < 0.01 * len(x) ** 2


def test_index_layout_invariants(spark, built):
    x, source, package = built
    offsets = package.offsets
    assert offsets[0] == 0 and offsets[-1] == package.nlist and all(a < b for a, b in zip(offsets, offsets[1:]))
    assignment = package.assignment().collect()
    assert len(assignment) == len(x) and len({r["page_id"] for r in assignment}) == len(x)
    for r in assignment:
        assert offsets[r["cid_bucket"]] <= r["cid"] < offsets[r["cid_bucket"] + 1]
    files = package.manifest["postings"]["files"]
    assert sum(f["rows"] for f in files) == len(x)
    ids = np.asarray([r["page_id"] for r in assignment]) - 100
    assigned = np.asarray([r["cid"] for r in assignment])
    expect = ivf.arrays.first_argmax((x[ids].astype(np.float64) @ package.centroids.T)
                                     / np.maximum(np.linalg.norm(package.centroids, axis=1), 1e-12)[None, :])
    assert (assigned == expect).all()


def test_build_options_are_checked(spark, built, tmp_path):
    _, source, package = built
    for bad in (0, 10_000):
        with pytest.raises(ValueError):
            pkg.build_package(spark, source, str(tmp_path / f"bad{bad}"), bad)
    with pytest.raises(FileExistsError):
        pkg.build_package(spark, source, package.path, 9)


def test_share_leaves_rules():
    assert ivf.share_leaves({0: 10, 1: 30, 2: 0}, 6) == {0: 2, 1: 4}
    assert ivf.share_leaves({0: 10, 1: 30}, 8) == {0: 3, 1: 5}
    assert ivf.share_leaves({0: 1, 1: 100}, 5) == {0: 1, 1: 4}
    assert sum(ivf.share_leaves({0: 5, 1: 7, 2: 9}, 21).values()) == 21
    with pytest.raises(ValueError):
        ivf.share_leaves({0: 2, 1: 2}, 5)


def test_short_buckets_merge_with_a_neighbour():
    rows = {c: 5 for c in range(16)}
    assert ivf.populated_offsets([0, 4, 8, 12, 16], rows) == [0, 4, 8, 12, 16]
    rows = {0: 1, 1: 0, 2: 0, 3: 0, **{c: 10 for c in range(4, 16)}}
    assert ivf.populated_offsets([0, 4, 8, 12, 16], rows) == [0, 8, 12, 16]
    rows = {**{c: 10 for c in range(12)}, 12: 1}
    assert ivf.populated_offsets([0, 4, 8, 12, 16], rows) == [0, 4, 8, 16]
    assert ivf.populated_offsets([0, 2, 4], {0: 1, 3: 3}) == [0, 4]


def test_audit_names_each_damage(spark, built, tmp_path):
    import json
    import os
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq

    _, source, package = built
    req = pkg.request(package.nlist, source.count(), package.dimension)
    assert pkg.audit_package(spark, package.path, source, req).collect() == []
    base = package.path.replace("file:", "")
    entry = [f for f in package.manifest["postings"]["files"] if f["rows"] > 1][0]["path"]
    damages = {}
    for name in ("byte", "missing", "duplicate", "nlist"):
        target = str(tmp_path / name)
        shutil.copytree(base, target)
        damages[name] = target
    with open(os.path.join(damages["byte"], entry), "r+b") as fh:
        fh.seek(40)
        b = fh.read(1)
        fh.seek(40)
        fh.write(bytes([b[0] ^ 0x55]))
    os.remove(os.path.join(damages["missing"], entry))
    table = pq.read_table(os.path.join(damages["duplicate"], entry))
    pq.write_table(pa.concat_tables([table, table.slice(0, 1)]), os.path.join(damages["duplicate"], entry))
    manifest = json.load(open(os.path.join(damages["nlist"], "manifest.json")))
    manifest["index"]["nlist"] += 1
    json.dump(manifest, open(os.path.join(damages["nlist"], "manifest.json"), "w"))
    expected = {"byte": "checksum_mismatch", "missing": "missing_file", "duplicate": "duplicate_key", "nlist": "setting_mismatch"}
    for name, problem in expected.items():
        found = {r["problem"] for r in pkg.audit_package(spark, damages[name], source, req).collect()}
        assert problem in found, (name, found)
    with pytest.raises(RuntimeError, match="failed its audit"):
        pkg.audit_package(spark, damages["missing"], source, req, strict=True)


def test_index_does_not_depend_on_partitioning(spark, tmp_path):
    x = _made_up_vectors(n=120, seed=3)
    source = _table(spark, x)
    built = []
    for parts in (1, 7):
        package = pkg.build_package(spark, source.repartition(parts), str(tmp_path / f"p{parts}"), 6, rounds=3)
        built.append((package.offsets, sorted(tuple(r) for r in package.assignment().collect()), package.centroids))
    assert built[0][0] == built[1][0]
    assert built[0][1] == built[1][1]
    assert np.allclose(built[0][2], built[1][2], atol=1e-12)


def test_grouped_training_equals_training_each_group_alone(spark):
    x = _made_up_vectors(240)
    table = _table(spark, x).withColumn("root", (F.col("page_id") % 3).cast("int"))
    quotas = {0: 4, 1: 1, 2: 7}
    centres, owners = kmeans.train(table, quotas, group="root", rounds=5)
    assert owners.tolist() == [0] * 4 + [1] + [2] * 7
    for root, count in quotas.items():
        alone, _ = kmeans.train(table.where(F.col("root") == root), count, rounds=5)
        assert np.allclose(centres[owners == root], alone)
        assert np.allclose(np.linalg.norm(alone, axis=1), 1.0)
