"""The two-level cosine IVF layout: roots, leaves, offsets and assignment.

After Jégou, Douze and Schmid (TPAMI 2011).  ``roots = ceil(sqrt(nlist))``
coarse clusters are trained first.  Every non-empty root gets one leaf and the
remaining leaves are shared out by largest remainder of root population,
never more leaves than a root has vectors.  Leaves are then trained inside
each root, and numbered so that root ``b`` owns the contiguous leaf range
``offsets[b] .. offsets[b+1] - 1``.  Leaf centroids are stored LVQ8-encoded;
final assignment and query routing compare against the decoded centroids,
so a stored vector's own leaf is its first probe.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import arrays
from ..session import materialize
from . import kmeans, lvq


def default_roots(nlist: int) -> int:
    return max(1, math.ceil(math.sqrt(nlist)))


def default_nprobe(nlist: int) -> int:
    return max(1, math.ceil(math.sqrt(nlist)))


def share_leaves(counts: dict[int, int], nlist: int) -> dict[int, int]:
    """Leaves per non-empty root: one each, the rest by largest remainder of
    ``counts``, capped at each root's count."""
    roots = sorted(r for r, n in counts.items() if n > 0)
    if nlist < len(roots):
        raise ValueError("fewer leaves than non-empty roots")
    if nlist > sum(counts[r] for r in roots):
        raise ValueError("more leaves than vectors")
    leaves = {r: 1 for r in roots}
    remaining = nlist - len(roots)
    while remaining > 0:
        room = {r: counts[r] - leaves[r] for r in roots if counts[r] > leaves[r]}
        weight = sum(counts[r] for r in room)
        ideal = {r: remaining * counts[r] / weight for r in room}
        grant = {r: min(room[r], math.floor(ideal[r])) for r in room}
        left = remaining - sum(grant.values())
        for r in sorted(room, key=lambda r: (-(ideal[r] - math.floor(ideal[r])), r)):
            if left == 0:
                break
            if grant[r] < room[r]:
                grant[r] += 1
                left -= 1
        for r, g in grant.items():
            leaves[r] += g
        granted = sum(grant.values())
        if granted == 0:
            raise ValueError("cannot place the requested leaves")
        remaining -= granted
    return leaves


class Layout:
    """Trained leaf centroids with their bucket offsets and quantiser mean."""

    def __init__(self, mu: np.ndarray, centroids: np.ndarray, offsets: list[int], roots: np.ndarray):
        self.mu = np.asarray(mu, dtype=np.float64)
        self.centroids = np.asarray(centroids, dtype=np.float64)
        self.offsets = [int(o) for o in offsets]
        self.roots = np.asarray(roots, dtype=np.float64)
        lo, step, norm, codes, decoded = lvq.encode(self.centroids, self.mu)
        self.centroid_lo, self.centroid_step, self.centroid_norm, self.centroid_codes = lo, step, norm, codes
        self.decoded = decoded

    @classmethod
    def stored(cls, mu: np.ndarray, offsets: list[int], roots: np.ndarray, lo: np.ndarray, step: np.ndarray,
               norm: np.ndarray, codes: np.ndarray, decoded: np.ndarray) -> Layout:
        """The layout of a written index, its centroids as they are stored."""
        layout = cls.__new__(cls)
        layout.mu, layout.offsets, layout.roots = mu, offsets, roots
        layout.centroid_lo, layout.centroid_step, layout.centroid_norm, layout.centroid_codes = lo, step, norm, codes
        layout.centroids = layout.decoded = decoded
        return layout

    @property
    def nlist(self) -> int:
        return len(self.centroids)

    @property
    def root_count(self) -> int:
        return len(self.offsets) - 1

    def bucket_of(self, cid: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.asarray(self.offsets), cid, side="right") - 1


def train_layout(source: DataFrame, nlist: int, rounds: int = kmeans.DEFAULT_ROUNDS,
                 roots: int | None = None, mu: np.ndarray | None = None) -> Layout:
    """Train roots and leaves over ``page_id, embedding`` unit vectors."""
    rows = source.count()
    if not 1 <= nlist <= rows:
        raise ValueError(f"nlist must be in [1, {rows}], got {nlist}")
    roots = min(roots or default_roots(nlist), nlist)
    if mu is None:
        mu = lvq.mean_vector(source)
    root_centres, _ = kmeans.train(source, roots, rounds=rounds)
    with_root = materialize(kmeans.assign(source, root_centres, out="root"))
    nonzero = F.exists("embedding", lambda x: x != F.lit(0.0))
    counts = {
        int(r["root"]): int(r["n"])
        for r in with_root.where(nonzero).groupBy("root").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    quotas = share_leaves(counts, nlist)
    leaf_centres, owners = kmeans.train(with_root, quotas, group="root", rounds=rounds)
    ordered_roots = sorted(quotas)
    offsets = [0]
    for r in ordered_roots:
        offsets.append(offsets[-1] + quotas[r])
    kept_roots = root_centres[ordered_roots]
    layout = Layout(mu, leaf_centres, offsets, kept_roots)
    # Final assignment compares against every leaf, so a vector can land in
    # another root's range; merge any bucket left with fewer vectors than
    # leaves into a neighbour (one row per leaf reaches the driver).
    leaf_rows = {
        int(r["cid"]): int(r["n"])
        for r in assign_leaves(source, layout.decoded, layout.offsets)
        .groupBy("cid").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    merged = populated_offsets(layout.offsets, leaf_rows)
    if merged != layout.offsets:
        groups = [[b for b in range(len(offsets) - 1) if merged[g] <= offsets[b] < merged[g + 1]]
                  for g in range(len(merged) - 1)]
        weights = [sum(leaf_rows.get(c, 0) for c in range(offsets[b], offsets[b + 1])) for b in range(len(offsets) - 1)]
        roots_merged = np.vstack([
            arrays.unit_rows(sum(kept_roots[b] * max(weights[b], 1) for b in group)[None, :])[0] for group in groups
        ])
        layout = Layout(mu, leaf_centres, merged, roots_merged)
    return layout


def populated_offsets(offsets: list[int], leaf_rows: dict[int, int]) -> list[int]:
    """Bucket offsets in which every bucket holds at least as many vectors as leaves.

    Buckets short of vectors are merged with their right neighbour (the last
    one with its left), which keeps every range contiguous; with at least as
    many vectors as leaves overall, this ends at the latest with one bucket.
    """
    bounds = list(offsets)

    def short(b: int) -> bool:
        rows = sum(leaf_rows.get(c, 0) for c in range(bounds[b], bounds[b + 1]))
        return rows < bounds[b + 1] - bounds[b]

    while len(bounds) > 2:
        bad = [b for b in range(len(bounds) - 1) if short(b)]
        if not bad:
            break
        b = bad[0]
        del bounds[b + 1 if b + 1 < len(bounds) - 1 else b]
    return bounds


def assign_leaves(df: DataFrame, decoded: np.ndarray, offsets: list[int], *, key: str = "page_id",
                  column: str = "embedding") -> DataFrame:
    """``<key>, cid, cid_bucket``: the leaf whose decoded centroid has the highest
    cosine to each vector (scores within 1e-12 go to the lowest cid)."""
    cents = np.asarray(decoded, dtype=np.float64)
    norms = np.maximum(np.linalg.norm(cents, axis=1), 1e-12)
    bounds = np.asarray(offsets, dtype=np.int64)

    def run(batches):
        for batch in arrays.sub_batches(batches):
            x = arrays.list_to_matrix(batch.column(column))
            if x.shape[0] == 0:
                continue
            cid = arrays.first_argmax((x @ cents.T) / norms[None, :])
            bucket = np.searchsorted(bounds, cid, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(cid.astype(np.int32)), pa.array(bucket.astype(np.int32))],
                names=[key, "cid", "cid_bucket"],
            )

    return df.select(key, column).mapInArrow(run, f"{key} long, cid int, cid_bucket int")


def encode_postings(source: DataFrame, layout: Layout, *, key: str = "page_id",
                    column: str = "embedding") -> DataFrame:
    """Assign every vector to its leaf and LVQ8-encode it in the same Arrow pass.

    Returns ``<key>, cid, cid_bucket, lo, step, norm, codes``.
    """
    cents = layout.decoded
    norms = np.maximum(np.linalg.norm(cents, axis=1), 1e-12)
    bounds = np.asarray(layout.offsets, dtype=np.int64)
    mu = layout.mu

    def run(batches):
        for batch in arrays.sub_batches(batches):
            x = arrays.list_to_matrix(batch.column(column))
            if x.shape[0] == 0:
                continue
            cid = arrays.first_argmax((x @ cents.T) / norms[None, :])
            bucket = np.searchsorted(bounds, cid, side="right") - 1
            lo, step, norm, codes, _ = lvq.encode(x, mu)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(cid.astype(np.int32)), pa.array(bucket.astype(np.int32)),
                 pa.array(lo), pa.array(step), pa.array(norm), arrays.codes_to_binary(codes)],
                names=[key, "cid", "cid_bucket", "lo", "step", "norm", "codes"],
            )

    return source.select(key, column).mapInArrow(
        run, f"{key} long, cid int, cid_bucket int, lo double, step double, norm double, codes binary"
    )
