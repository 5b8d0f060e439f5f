"""Spherical k-means (cosine) on vector tables, flat or per group.

After Dhillon and Modha (Machine Learning, 2001).  Seeds are the rows with
the smallest ``md5(key)``, so training is reproducible.  Each Lloyd round is
one Spark job: the centres travel with the task, every partition assigns
its rows and sums them per centre as fixed-point integers, and a
``Summarizer`` aggregate merges the partial sums.  Fixed-point sums are exact
and therefore the same under any partitioning.  Only the centres (bounded by
the number of clusters) reach the driver.

Grouped training runs one independent k-means per group (each root of the
index hierarchy gets its own leaves) in the same jobs.  Training stops after
a fixed number of rounds, or earlier once the centres stop moving; both
depend only on the data, never on partitioning.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import arrays

# Fixed-point scale of the partial sums: exact in double up to 2**53 / 1e6 rows
# per cluster.
FIXED_POINT = 1e6

DEFAULT_ROUNDS = 10

# Training stops early once no centre coordinate moves by more than this.
CONVERGED = 1e-9


def _seed_rows(df: DataFrame, key: str, column: str, quotas: dict[int, int], group: str | None) -> list:
    """Per group, the quota rows of smallest md5(key) among non-zero vectors."""
    hashed = df.where(F.exists(column, lambda x: x != F.lit(0.0))).withColumn(
        "_h", F.md5(F.col(key).cast("string"))
    )
    top = max(quotas.values())
    if group is None:
        rows = hashed.orderBy("_h", key).limit(top).select(F.lit(0).alias("_g"), column, "_h").collect()
    else:
        w = Window.partitionBy(group).orderBy("_h", key)
        # One row per group.  The common limit lets Spark cut each group before it is shuffled.
        own = df.sparkSession.createDataFrame(list(quotas.items()), "_g long, _quota long")
        rows = (
            hashed.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= F.lit(top))
            .join(F.broadcast(own), F.col(group) == F.col("_g"))
            .where(F.col("_rn") <= F.col("_quota"))
            .select("_g", column, "_h")
            .collect()
        )
    seeds: dict[int, list] = {}
    for row in sorted(rows, key=lambda r: (r["_g"], r["_h"])):
        g = int(row["_g"])
        if g in quotas and len(seeds.setdefault(g, [])) < quotas[g]:
            seeds[g].append(np.asarray(row[column], dtype=np.float64))
    return seeds


def assign_to_centres(x: np.ndarray, centres: np.ndarray, centre_groups: np.ndarray | None = None,
                      row_groups: np.ndarray | None = None) -> np.ndarray:
    """Index of the highest-cosine centre per row, ties to the lowest index.

    With groups, a row is only scored against the centres of its own group; it gets
    index 0 if its group has none.
    """
    if centre_groups is not None:
        nearest = np.zeros(len(x), np.int64)
        for group in np.intersect1d(row_groups, centre_groups):
            rows, own = np.flatnonzero(row_groups == group), np.flatnonzero(centre_groups == group)
            nearest[rows] = own[assign_to_centres(x[rows], centres[own])]
        return nearest
    norms = np.maximum(np.linalg.norm(centres, axis=1), 1e-12)
    return arrays.first_argmax((x @ centres.T) / norms[None, :])


def train(
    df: DataFrame,
    k: int | dict[int, int],
    *,
    key: str = "page_id",
    column: str = "embedding",
    group: str | None = None,
    rounds: int = DEFAULT_ROUNDS,
) -> tuple[np.ndarray, np.ndarray]:
    """Train unit centres; returns ``(centres, centre_group)`` as NumPy arrays.

    ``k`` is one count for flat training, or a per-group count when ``group``
    names an integer column.  Centres are ordered by group, then by seed.
    An empty cluster keeps its previous centre.
    """
    quotas = {0: int(k)} if group is None else {int(g): int(n) for g, n in dict(k).items()}
    if any(n <= 0 for n in quotas.values()):
        raise ValueError("every group needs at least one centre")
    seeds = _seed_rows(df, key, column, quotas, group)
    centres, owners = [], []
    for g in sorted(quotas):
        got = seeds.get(g, [])
        if len(got) < quotas[g]:
            raise ValueError(f"group {g} has fewer non-zero vectors than the {quotas[g]} centres asked for")
        centres.extend(got)
        owners.extend([g] * len(got))
    centres = arrays.unit_rows(np.vstack(centres))
    owners = np.asarray(owners, dtype=np.int64)
    source = df.select(column, *( [F.col(group).alias("_g")] if group else []))

    for _ in range(rounds):
        current, current_owners, grouped = centres, owners, group is not None

        def partial_sums(batches, current=current, current_owners=current_owners, grouped=grouped):
            # One row per used centre and partition, however many rows the partition has.
            sums = np.zeros(current.shape)
            counts = np.zeros(len(current), np.int64)
            for batch in arrays.sub_batches(batches):
                x = arrays.list_to_matrix(batch.column(column))
                if x.shape[0] == 0:
                    continue
                rows_g = batch.column("_g").to_numpy(zero_copy_only=False) if grouped else None
                cid = assign_to_centres(x, current, current_owners if grouped else None, rows_g)
                np.add.at(sums, cid, np.floor(x * FIXED_POINT + 0.5))
                counts += np.bincount(cid, minlength=len(current))
            used = np.nonzero(counts)[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(used.astype(np.int32)), pa.array(counts[used]), arrays.matrix_to_list(sums[used], pa.float64())],
                names=["cid", "n", "s"],
            )

        merged = (
            source.mapInArrow(partial_sums, "cid int, n long, s array<double>")
            .groupBy("cid")
            .agg(F.sum("n").alias("n"),
                 vector_to_array(Summarizer.sum(array_to_vector(F.col("s")))).alias("s"))
            .collect()
        )
        updated = centres.copy()
        for row in merged:
            total = np.asarray(row["s"], dtype=np.float64)
            norm = np.linalg.norm(total)
            if norm > 0:
                updated[row["cid"]] = total / norm
        moved = float(np.abs(updated - centres).max()) if len(centres) else 0.0
        centres = updated
        if moved <= CONVERGED:
            break
    return centres, owners


def assign(df: DataFrame, centres: np.ndarray, *, key: str = "page_id", column: str = "embedding",
           out: str = "cid") -> DataFrame:
    """``<key>, <column>, <out>``: each row with its highest-cosine centre (ties to the lowest)."""
    centres = np.asarray(centres, dtype=np.float64)

    def run(batches):
        for batch in arrays.sub_batches(batches):
            x = arrays.list_to_matrix(batch.column(column))
            if x.shape[0] == 0:
                continue
            cid = assign_to_centres(x, centres)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column(column), pa.array(cid.astype(np.int32))], names=[key, column, out]
            )

    return df.select(key, column).mapInArrow(run, f"{key} long, {column} array<float>, {out} int")
