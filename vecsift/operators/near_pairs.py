"""All pairs of nearly equal vectors, found without scoring all pairs.

Every vector gets the nearest of some centres as its home cell.  Two vectors at most ``reach``
apart can only have different homes if both lie near the plane between the two centres,
so each vector also visits the cells whose plane is within its reach.  Of two cells, only the
higher one's vectors visit the lower one, so every pair meets once.

Vectors are stored in blocks, cell by cell, and every two blocks meet (see ``operators.blocks``), so
visits copy no vectors; in a block, a visitor is compared with the cells that it visits only.

In a cell, vectors are first compared by their coordinates on a few principal axes.  Distances
never grow by such a projection, so pairs that are too far apart there are done with; only the rest
is scored in full.  Centres and axes come from a sample; they decide how much work is
left out, never which pairs are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import arrays
from . import blocks

# Vectors sampled for centres and axes.
SAMPLE = 4096

# Vectors per cell on average.
CELL_ROWS = 4096
LEAST_CELLS, MOST_CELLS = 8, 4096

AXES = 16

# Vectors to a block of residents, and to a block of visitors, which a task holds.
HOME_BLOCK = 8192
VISITOR_BLOCK = 8192

# Visitors compared by projection at a time, and pairs scored in full at a time.
COMPARED = 512
SCORED = 8192

# Added to squared distances: far above the rounding of unit vectors stored as floats.
ROUNDING = 1e-5


def squared_reach(threshold: float) -> float:
    """Largest squared distance of two vectors, of length one or zero, with ``1 - a.b <= threshold``."""
    return 2.0 * threshold + ROUNDING


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2.0 * (a @ b.T)


def centres_and_axes(sample: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """``cells`` different vectors of the sample, or all if there are fewer, and its principal axes as columns."""
    different = np.unique(sample, axis=0)
    chosen = np.unique(np.linspace(0, len(different) - 1, min(cells, len(different))).astype(int))
    spread = sample - sample.mean(axis=0)
    return different[chosen], np.linalg.eigh(spread.T @ spread)[1][:, ::-1][:, :AXES]


def visited_cells(vectors: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's home, and which cells up to its home it visits (a row per vector, a column per cell)."""
    distance = squared_distances(vectors, centres)
    home = distance.argmin(axis=1)
    between = np.sqrt(np.maximum(squared_distances(centres, centres), 0.0))
    # Twice the distance between two centres times the distance to the plane between them.
    beyond = distance - distance[np.arange(len(home)), home][:, None]
    visited = beyond <= 2.0 * np.sqrt(squared_reach(threshold)) * between[home] + ROUNDING
    return home, visited & (np.arange(len(centres)) <= home[:, None])


def close_pairs(visitors: np.ndarray, residents: np.ndarray, axes: np.ndarray, threshold: float):
    """Rows of visitors and residents that their projections leave as possible pairs, in parts."""
    low_visitors, low_residents = visitors @ axes, residents @ axes
    for start in range(0, len(visitors), COMPARED):
        near = squared_distances(low_visitors[start : start + COMPARED], low_residents) <= squared_reach(threshold)
        v, r = np.nonzero(near)
        for first in range(0, len(v), SCORED):
            yield v[first : first + SCORED] + start, r[first : first + SCORED]


class Visitors:
    """A block of vectors (``page_id, vec, home``) that visits the cells of others."""

    def __init__(self, visitors: pa.Table, centres: np.ndarray, axes: np.ndarray, threshold: float):
        self.ids, self.home = visitors["page_id"].to_numpy(), visitors["home"].to_numpy()
        self.vectors = arrays.list_to_matrix(visitors["vec"])
        self.visited = np.vstack([
            visited_cells(self.vectors[start : start + COMPARED], centres, threshold)[1] for start in range(0, len(self.ids), COMPARED)
        ])
        self.axes, self.threshold = axes, threshold

    def meet(self, residents: pa.Table) -> Iterator[pa.RecordBatch]:
        """``page_a, page_b, distance`` of the near pairs with a block of residents."""
        ids, home, vectors = residents["page_id"].to_numpy(), residents["home"].to_numpy(), arrays.list_to_matrix(residents["vec"])
        for cell in np.unique(home):
            visiting, at_home = np.flatnonzero(self.visited[:, cell]), np.flatnonzero(home == cell)
            for v, r in close_pairs(self.vectors[visiting], vectors[at_home], self.axes, self.threshold):
                v, r = visiting[v], at_home[r]
                # Two residents of one cell meet twice.
                once = (self.home[v] != cell) | (self.ids[v] < ids[r])
                v, r = v[once], r[once]
                distance = 1.0 - np.einsum("ij,ij->i", self.vectors[v], vectors[r])
                near = distance <= self.threshold
                x, y = self.ids[v[near]], ids[r[near]]
                if len(x):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y)), pa.array(distance[near])], ["page_a", "page_b", "distance"]
                    )

    def results(self) -> Iterator[pa.RecordBatch]:
        return iter(())


def within_threshold(items: DataFrame, threshold: float) -> DataFrame:
    """``page_a, page_b, distance`` of every two items with ``1 - a.b <= threshold``, each pair once.

    ``items``: ``page_id, vec``, one row per page, with vectors of length one or zero.
    ``page_a`` is the smaller id.
    """
    found = "page_a long, page_b long, distance double"
    total = items.count()
    # About SAMPLE to 2 * SAMPLE vectors, however many there are.
    some = F.pmod(F.xxhash64("page_id"), F.lit(max(1, total // SAMPLE))) == 0
    sample = arrays.list_to_matrix(items.where(some).select("vec").toArrow().column("vec"))
    if not len(sample):
        return items.sparkSession.createDataFrame([], found)
    centres, axes = centres_and_axes(sample, min(MOST_CELLS, max(LEAST_CELLS, total // CELL_ROWS)))

    def place(batches):
        for batch in arrays.sub_batches(batches):
            if batch.num_rows:
                home, _ = visited_cells(arrays.list_to_matrix(batch.column("vec")), centres, threshold)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("vec"), pa.array(home.astype(np.int32))], names=["page_id", "vec", "home"]
                )

    placed = items.select("page_id", "vec").mapInArrow(place, "page_id long, vec array<float>, home int")

    def stored(size: int) -> DataFrame:
        return blocks.packed(placed.repartitionByRange(math.ceil(total / size), "home", "page_id"), 2 * size)

    return blocks.meet(stored(HOME_BLOCK), stored(VISITOR_BLOCK), lambda own: Visitors(own, centres, axes, threshold), found)
