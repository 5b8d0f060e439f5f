"""How far the sources of a language differ in the terms that they use.

Sources and terms span a matrix of counts, of which most cells are zero.  It is cut into
tiles of some groups by some terms.  A tile's nonzero cells form a K-squared tree: a
quadrant is kept only if it holds a cell, down to single cells.  Two groups of tiles are walked
through together, from the root on: where both have a quadrant of zeros only, the walk ends, since every term
there adds the same known difference.  These terms are counted, not visited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .columns import join_small, whole_text
from .words import LOWER_ASCII, text_blocks

# Terms are runs of ASCII letters and of all characters beyond ASCII, which UTF-8 writes with bytes from 128 on.
IN_TERM = np.array([b > 127 or chr(b).isalpha() for b in range(256)])

# Bytes of text whose terms are counted at once (about 20 bytes of memory each).
COUNTED_BYTES = 4 << 20

# Tiles: groups by terms, on average. A pair of tiles has about 2 million pairs of cells at most.
TILE_GROUPS = 64
TILE_TERMS = 512

SCALE = 1_000_000_000
SMOOTHING = 5


def split_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The terms of some rows' UTF-8 bytes, A-Z in lower case, and the row of each."""
    inside = IN_TERM[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[starts] = inside[starts]
    # With the separators gone, a term ends where the next one begins.
    letters = LOWER_ASCII[data[inside]]
    bounds = np.append(np.flatnonzero(opens[inside]), len(letters)).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return terms, np.searchsorted(offsets, np.flatnonzero(opens), "right") - 1


def _term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each language, source and term, and how many documents hold it."""
    for batch in batches:
        lang, source = (column.dictionary_encode() for column in batch.columns[:2])
        groups = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        for first, end, data, offsets in text_blocks(batch.column(2), COUNTED_BYTES):
            terms, rows = split_terms(data, offsets)
            terms = terms.dictionary_encode()
            size = max(1, len(terms.dictionary))
            own, uses = np.unique(rows * size + terms.indices.to_numpy(), return_counts=True)
            found, which = np.unique(groups[first:end][own // size] * size + own % size, return_inverse=True)
            group = found // size
            yield pa.RecordBatch.from_arrays(
                [
                    lang.dictionary.take(pa.array(group // max(1, len(source.dictionary)))),
                    source.dictionary.take(pa.array(group % max(1, len(source.dictionary)))),
                    terms.dictionary.take(pa.array(found % size)).cast(pa.string()),
                    pa.array(np.bincount(which, uses, len(found)).astype(np.int64)),
                    pa.array(np.bincount(which, minlength=len(found)).astype(np.int64)),
                ],
                ["lang", "source", "term", "uses", "documents"],
            )


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, uses, documents``; nulls are read as empty."""
    rows = docs.select(*[whole_text(F.col(c)).alias(c) for c in ("lang", "source", "text")])
    parts = rows.mapInArrow(_term_batches, "lang string, source string, term string, uses long, documents long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def smoothed_share(uses: str, total: str, terms: str) -> Column:
    """``1 + floor(SCALE * (uses + 5) / (total + 5 * terms))``, exact; null where there are no terms."""
    above = f"cast({uses} + {SMOOTHING} as decimal(20,0)) * {SCALE}BD"
    return F.expr(f"1 + {above} div nullif({total} + {SMOOTHING} * {terms}, 0)").cast("long")


def cell_tree(rows: np.ndarray, columns: np.ndarray, levels: int) -> list[np.ndarray]:
    """For each level, from single cells up, the sorted codes of the quadrants that hold a cell."""
    return [np.unique((rows >> level) << 32 | columns >> level) for level in range(levels + 1)]


def _holds(quadrants: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Whether each of the given quadrants holds a cell."""
    code = rows << 32 | columns
    return quadrants[np.minimum(np.searchsorted(quadrants, code), len(quadrants) - 1)] == code


def shared_leaves(left: list[np.ndarray], right: list[np.ndarray], rows: tuple[int, int], same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ``left row, right row, column`` where at least one of both rows has a cell.

    Both trees are walked from the root; what is empty in both is left at once.  The tiles have
    ``rows`` rows.  With ``same``, each pair of rows of one tile comes once.
    """
    a = b = c = np.zeros(1, np.int64)
    for level in range(len(left) - 1, -1, -1):
        if level < len(left) - 1:
            child = np.arange(8)
            a, b, c = ((x[:, None] * 2 + (child >> bit & 1)).ravel() for bit, x in enumerate((a, b, c)))
        open_ = _holds(left[level], a, c) | _holds(right[level], b, c)
        open_ &= (a << level < rows[0]) & (b << level < rows[1])
        if same:
            open_ &= a <= b if level else a < b
        a, b, c = a[open_], b[open_], c[open_]
    return a, b, c


def _tile_differences(key: tuple, cells: pa.Table, zeros: pa.Table, size: int) -> pa.Table:
    """Summed differences of all pairs of groups of two tiles over the terms visited, and their number.

    A tile has ``size`` groups.
    """
    lang, _, left, right = [k.as_py() for k in key]
    found = [np.zeros(0, np.int64)] * 4
    if cells.num_rows:
        place, share = (cells.column(c).to_numpy() for c in ("place", "share"))
        terms = cells.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
        # Terms of many groups first, so that zeros lie together.
        terms = np.argsort(np.argsort(-np.bincount(terms), kind="stable"))[terms].astype(np.int64)
        levels = int(max(size - 1, terms.max())).bit_length()
        sides = []
        for block in (left, right):
            own = place // size == block
            rows = place[own] - block * size
            groups = zeros.column("place").to_numpy() - block * size
            inside = (groups >= 0) & (groups < size)
            matrix = np.zeros((int(groups[inside].max()) + 1, int(terms.max()) + 1), np.int64)
            matrix[groups[inside]] = zeros.column("zero").to_numpy()[inside, None]
            matrix[rows, terms[own]] = share[own]
            sides.append((matrix, cell_tree(rows, terms[own], levels) if own.any() else [np.full(1, -1)] * (levels + 1)))
        (first, one), (second, other) = sides
        a, b, c = shared_leaves(one, other, (len(first), len(second)), left == right)
        pairs, which = np.unique(a * size + b, return_inverse=True)
        # Sums stay below 2**53, so doubles hold them exactly.
        apart = np.bincount(which, np.abs(first[a, c] - second[b, c]), len(pairs)).astype(np.int64)
        found = [left * size + pairs // size, right * size + pairs % size, apart, np.bincount(which, minlength=len(pairs))]
    names = ["first", "second", "apart", "visited"]
    return pa.table({"lang": pa.array([lang] * len(found[0]), pa.string())} | {n: pa.array(x, pa.int64()) for n, x in zip(names, found)})


def kept_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """Counts of the terms that enough of a language's documents hold, with the language's own count."""
    of_term = Window.partitionBy("lang", "term")
    counts = term_counts(docs).withColumns({"held_by": F.sum("documents").over(of_term), "lang_uses": F.sum("uses").over(of_term)})
    return counts.where(F.col("held_by") >= least_documents).drop("held_by", "documents")


def source_groups(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Every source of every language: its place in the language, its total, the language's total and terms."""
    named = docs.select(*[whole_text(F.col(c)).alias(c) for c in ("lang", "source")]).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    terms = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    of_lang = Window.partitionBy("lang")
    return (
        named.join(totals, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0, ["total", "terms"])
        .withColumns({
            "place": F.row_number().over(of_lang.orderBy("source")).cast("long") - 1,
            "sources": F.count(F.lit(1)).over(of_lang), "lang_total": F.sum("total").over(of_lang),
        })
        .withColumn("zero", F.coalesce(smoothed_share("0", "total", "terms"), F.lit(0)))
    )


def pair_divergences(shares: DataFrame, groups: DataFrame, tile_groups: int = TILE_GROUPS, tile_terms: int = TILE_TERMS) -> DataFrame:
    """``lang, source, item, value``: the summed difference between each source and each other of its language."""
    tiles = F.ceil(F.col("terms") / tile_terms)
    last_block = F.floor((F.col("sources") - 1) / tile_groups)
    key = ["lang", "tile", "left", "right"]

    def paired(rows: DataFrame) -> DataFrame:
        """One copy for each block of groups that a row's own block meets."""
        own, other = F.floor(F.col("place") / tile_groups), F.col("_other")
        met = rows.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
        return met.withColumns({"left": F.least(own, other), "right": F.greatest(own, other)})

    cells = paired(shares.withColumn("tile", F.pmod(F.xxhash64("term"), tiles))).select(*key, "place", "term", "share")
    zeros = paired(
        groups.where("terms > 0").withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
    ).select(*key, "place", "zero")
    parts = cells.groupBy(*key).cogroup(zeros.groupBy(*key)).applyInArrow(
        lambda at, own, zero: _tile_differences(at, own, zero, tile_groups), "lang string, first long, second long, apart long, visited long"
    )
    visited = parts.groupBy("lang", "first", "second").agg(F.sum("apart").alias("apart"), F.sum("visited").alias("visited"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("item_place"), F.col("zero").alias("item_zero"))
    pairs = groups.join(others, "lang").where("place != item_place").withColumns(
        {"first": F.least("place", "item_place"), "second": F.greatest("place", "item_place")}
    )
    unvisited = (F.col("terms") - F.coalesce("visited", F.lit(0))) * F.abs(F.col("zero") - F.col("item_zero"))
    return pairs.join(visited, ["lang", "first", "second"], "left").select(
        "lang", "source", "item", (F.coalesce("apart", F.lit(0)) + unvisited).alias("value")
    )


def source_divergence(
    docs: DataFrame, least_documents: int = 30, top_terms: int = 50, tile_groups: int = TILE_GROUPS, tile_terms: int = TILE_TERMS
) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from its language's others.

    Part ``pair`` lists every other source of the language; its value sums the differences of all kept terms'
    smoothed shares.  Part ``term`` lists the terms that the source uses more than its language, the
    ``top_terms`` furthest above.  Shares are whole billionths and all sums exact.  Null texts, languages and
    sources are read as empty.  Repeated rows count each time.  A language in which no term is kept has pairs of value 0.
    """
    kept = materialize(kept_terms(docs, least_documents))
    groups = materialize(source_groups(docs, kept))
    placed = join_small(kept, groups, ["lang", "source"])
    shares = materialize(placed.select(
        "lang", "source", "term", "place", "terms", "sources", smoothed_share("uses", "total", "terms").alias("share"),
        smoothed_share("lang_uses", "lang_total", "terms").alias("lang_share"),
    ))
    above = F.col("share") - F.col("lang_share")
    parts = {
        "pair": pair_divergences(shares, groups, tile_groups, tile_terms),
        "term": shares.where(above > 0).select("lang", "source", F.col("term").alias("item"), above.alias("value")),
    }
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = {part: rows.withColumn("rank", F.row_number().over(order)) for part, rows in parts.items()}
    both = ranked["pair"].withColumn("part", F.lit("pair")).unionByName(
        ranked["term"].where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    )
    return both.select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of ``documents`` within their languages."""
    return source_divergence(read_table(spark, tables_dir, "documents").select("lang", "source", "text"))
