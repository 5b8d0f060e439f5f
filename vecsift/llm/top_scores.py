"""Exact top-k inner products by reading sorted lists without random access.

Candidates are dealt into blocks.  A block holds one list per component, sorted
by value.  A query reads all lists in step, from the top where its own component is
positive and from the bottom where it is negative.  What it has read bounds every
candidate's score: an entry not read yet lies between the last value read and the far
end of its list.  Reading stops once few candidates can still reach the k-th best score;
these alone are scored exactly, in whole numbers.

The k-th score found so far carries over from part to part of a block.  Only the first
part, which has no score to go by, is read to the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

# Rows of one task: few copies of each vector are sent, and a block of 64 components takes 32 MB.
QUERY_BLOCK = 1 << 14
LEAST_ITEM_BLOCK, MOST_ITEM_BLOCK = 1 << 12, 1 << 16

MOST_PARTITIONS = 10_000

# Queries and candidates whose bounds are held at once (8 MB for each matrix).
QUERIES_AT_ONCE, ITEMS_AT_ONCE = 256, 4096

# The lists are read in this many steps.
STEPS = 16

# Pairs are scored one by one once at most this share of them is left.
FEW = 0.02

SCORES = "query_id long, vec_id long, score long"


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct ids and their vectors, short ones filled up with zeros."""
    ids = table.column("id").to_numpy()
    lists = table.column("vector").combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    values = np.zeros((len(ids), width), np.int64)
    values[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*values.T[::-1], ids))
    ids, values = ids[order], values[order]
    last = np.append(ids[1:] != ids[:-1], True) if len(ids) else np.zeros(0, bool)
    return ids[last], values[last]


class SortedLists:
    """The values of some candidates, with one sorted list per component."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.float64)
        rising = np.sort(self.values, axis=0)
        reached = np.ceil(np.arange(1, STEPS + 1) * len(values) / STEPS).astype(int)
        # The last value read after each step, from the top and from the bottom.
        self.from_top, self.from_bottom = rising[::-1][reached - 1], rising[reached - 1]
        self.least, self.most = rising[0], rising[-1]

    def lowest(self, up: np.ndarray, down: np.ndarray, step: int) -> np.ndarray:
        """Lowest possible score of every query and candidate after a step."""
        read_up = np.where(self.values >= self.from_top[step], self.values, self.least)
        read_down = np.where(self.values <= self.from_bottom[step], self.values, self.most)
        return up @ read_up.T + down @ read_down.T

    def highest(self, up: np.ndarray, down: np.ndarray, step: int) -> np.ndarray:
        """Highest possible score of every query and candidate after a step."""
        return up @ np.maximum(self.values, self.from_top[step]).T + down @ np.minimum(self.values, self.from_bottom[step]).T

    def first_useful_step(self, up: np.ndarray, down: np.ndarray, needed: np.ndarray) -> int:
        """The step after which most queries need no candidate that they have not met in any list."""
        unmet = up @ self.from_top.T + down @ self.from_bottom.T
        return min(STEPS - 1, int(np.median((unmet >= needed[:, None]).sum(axis=1))))


def _contenders(lists: SortedLists, own: np.ndarray, queries: np.ndarray, needed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Query and candidate rows of all pairs that may be among a query's ``k`` best.

    ``own`` marks pairs that are out, ``needed`` is the score to reach so far.
    """
    up, down = np.maximum(queries, 0.0), np.minimum(queries, 0.0)
    # Far above the rounding of sums of doubles.
    slack = 1e-9 * np.abs(queries).sum(axis=1) * np.abs(lists.values).max(initial=0)
    unknown = np.isneginf(needed).any() and k <= len(lists.values)
    for step in range(lists.first_useful_step(up, down, needed), STEPS):
        if unknown:
            low = lists.lowest(up, down, step)
            low[own] = -np.inf
            needed = np.maximum(needed, np.partition(low, -k, axis=1)[:, -k])
        left = (lists.highest(up, down, step) >= (needed - slack)[:, None]) & ~own
        if left.sum() <= max(FEW * left.size, 2 * k * len(left)):
            break
    return np.nonzero(left)


def block_top_scores(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, values: np.ndarray, k: int, at_once: int = ITEMS_AT_ONCE
) -> tuple[np.ndarray, ...]:
    """Query id, candidate id and score of each query's ``k`` best among ``values``; ties go to the smaller id."""
    found = [(np.zeros(0, np.int64),) * 3]
    parts = [(at, SortedLists(values[at : at + at_once])) for at in range(0, len(ids), at_once)]
    for first in range(0, len(query_ids), QUERIES_AT_ONCE):
        asking, asked = query_ids[first : first + QUERIES_AT_ONCE], queries[first : first + QUERIES_AT_ONCE]
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        needed = np.full(len(asking), -np.inf)
        for at, lists in parts:
            own = asking[:, None] == ids[at : at + at_once]
            row, column = _contenders(lists, own, asked.astype(np.float64), needed, k)
            scores = np.einsum("ij,ij->i", asked[row], values[at + column])
            row, column, scores = (np.concatenate(pair) for pair in zip(best, (row, at + column, scores)))
            order = np.lexsort((column, -scores, row))
            row, column, scores = row[order], column[order], scores[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            needed[row[rank == k - 1]] = scores[rank == k - 1]
            best = row[rank < k], column[rank < k], scores[rank < k]
        found.append((asking[best[0]], ids[best[1]], best[2]))
    return tuple(np.concatenate(column) for column in zip(*found))


def top_scores(
    queries: DataFrame, candidates: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` candidates of highest integer inner product.

    Components count as ``floor(scale * x)``; a short vector is filled up with zeros.  A query is
    never its own answer, and ties go to the smaller id.  Rows without an id, and vectors that are
    null or hold a null or a value that is not finite, take no part.  Of rows that repeat an id the one with
    the largest vector, compared component by component, counts.  Scores are exact as long as they fit a long.
    """

    def usable(df: DataFrame) -> DataFrame:
        whole = df.select(F.col(key).cast("long").alias("id"), whole_components(F.col(vector), scale).alias("vector"))
        return materialize(whole.where(F.col("id").isNotNull() & F.col("vector").isNotNull()))

    asked, offered = usable(queries), usable(candidates)
    size = offered.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    widest = max(size["width"] or 0, asked.agg(F.max(F.size("vector"))).first()[0] or 0)
    tasks = 2 * queries.sparkSession.sparkContext.defaultParallelism
    item_blocks = math.ceil(size["n"] / min(MOST_ITEM_BLOCK, max(LEAST_ITEM_BLOCK, size["n"] // tasks))) or 1
    query_blocks = math.ceil(asked.count() / QUERY_BLOCK) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(other, copies)

    def search(asking: pa.Table, offering: pa.Table) -> pa.Table:
        found = block_top_scores(*_matrix(asking, widest), *_matrix(offering, widest), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    blocks = ["_queries", "_items"]
    # A number of its own, since small partitions would be merged though each takes long.
    partitions = min(2 * query_blocks * item_blocks, MOST_PARTITIONS)
    hits = (
        dealt(asked, "_queries", query_blocks, "_items", item_blocks).repartition(partitions, *blocks).groupBy(*blocks)
        .cogroup(dealt(offered, "_items", item_blocks, "_queries", query_blocks).repartition(partitions, *blocks).groupBy(*blocks))
        .applyInArrow(search, SCORES)
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best others in ``embeddings`` for every vector whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_scores(vectors.where(F.col("vec_id") % 50 == 0), vectors)
