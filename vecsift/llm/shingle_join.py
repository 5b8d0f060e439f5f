"""Jaccard join of documents on word shingles through a token-group matrix.

Similar documents are put into groups, and each group keeps the union of its
members' tokens: a row of the matrix of tokens and groups.  No member can share more
tokens with a query than that union does, so a group whose overlap with the
query is too small is never opened.

Which groups a query has to be held against is found without comparing all of
them.  Two sets of a and b tokens with similarity t differ in at most
(1 - t) / (1 + t) * (a + b) tokens.  Tokens are dealt into more slices than that by
their hash, and each differing token spoils one slice at most.  The others are the
same in both sets and have the same signature.  So every set knows how many
signatures it must share with a partner, and a group that shares fewer with a query
holds no partner.  No link is lost:

- A slice that is empty in both says nothing, so empty slices lower the number.
  Where it would fall below one, each token is given out as a signature too.
- Sets of different size must deal into equally many slices.  Sizes form levels; a
  set that can have a partner in the next level deals its tokens for that one too.

Grouping goes in two steps.  Each document joins the group of the one it shares most
slices with, and is held against that one if they share enough.  Then only documents that
share enough slices with another group's members query that group.  A family of copies is
thus compared with one of its members, not pair by pair, and the result is still exact
for components.

A passage that many documents share makes signatures that bring all of them together.
A document that must share n signatures with a partner may leave out its n - 1 most
common ones and still shares one of the others, if both order them alike.  So documents
meet by their telling signatures only; all of them are counted once two have met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .columns import join_small, whole_text
from .components import connected_components
from .words import distinct_per_row, hash_words, mix, text_blocks

# Sizes from one level to the next.
LEVEL_RATIO = 1.6

# Members whose union forms one row of the matrix, and queries held against it at a time.
GROUP_MEMBERS = 256
GROUP_QUERIES = 256

_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_NO_WORD = mix(np.arange(101, 165, dtype=np.uint64))


def shingle_tokens(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each row's shingles, and the row bounds.

    A row with fewer words than ``width`` has one shingle, all its words.
    """
    words, bounds = hash_words(data, offsets)
    counts = np.diff(bounds)
    lengths = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    ends = np.cumsum(lengths)
    starts = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(bounds[:-1] - (ends - lengths), lengths)
    last = np.repeat(bounds[1:], lengths)
    sums = np.zeros(len(starts), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for j in range(width):
        sums += np.where(starts + j < last, padded[starts + j] * _PLACES[j], _NO_WORD[j])
    return distinct_per_row(mix(sums), np.concatenate([[0], ends]))


def _level_starts(most: int = 1 << 40) -> np.ndarray:
    starts = [1]
    while starts[-1] < most:
        starts.append(max(starts[-1] + 1, int(starts[-1] * LEVEL_RATIO)))
    return np.array(starts)


LEVELS = _level_starts()


def slice_signatures(tokens: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of all slices of all rows, their rows, and how many the row must share with a partner."""
    share = (100 - percent) / (100 + percent)
    sizes = np.diff(bounds)
    own_level = np.searchsorted(LEVELS, sizes, "right") - 1
    found, owners, needs = [], [], []
    for step in (0, 1):
        level = own_level + step
        # Without a differing token the sets are equal, which their digests tell.
        chosen = np.floor(share * (sizes + sizes * 100 / percent) + 1e-6) >= 1
        if step:
            chosen &= np.floor(sizes * 100 / percent + 1e-6) >= LEVELS[level]
        rows = np.flatnonzero(chosen)
        if not len(rows):
            continue
        most = share * 2 * (LEVELS[level[rows] + 1] - 1)
        slices = (most * 1.03).astype(np.int64) + 4
        counts = sizes[rows]
        places = np.arange(int(counts.sum())) + np.repeat(bounds[:-1][rows] - (np.cumsum(counts) - counts), counts)
        own = tokens[places]
        first = np.cumsum(slices) - slices
        cell = np.repeat(first, counts) + (own % np.repeat(slices, counts).astype(np.uint64)).astype(np.int64)
        sums = np.zeros(int(slices.sum()), np.uint64)
        np.add.at(sums, cell, mix(own))
        filled = np.bincount(cell, minlength=len(sums)) > 0
        number = np.arange(len(sums)) - np.repeat(first, slices)
        marks = mix((np.repeat(slices, slices) << 32 | number).astype(np.uint64))
        empty = slices - np.add.reduceat(filled, first)
        # Partners met here are no larger than this level allows.
        partner = np.minimum(counts * 100 / percent, LEVELS[level[rows] + 1] - 1)
        need = (slices - np.floor(share * (counts + partner) + 1e-6) - empty).astype(np.int64)
        weak = need < 1
        need = np.maximum(need, 1)
        found.append(mix(sums ^ marks)[filled])
        owners.append(np.repeat(rows, slices)[filled])
        needs.append(np.repeat(need, slices)[filled])
        if weak.any():
            by_token = np.repeat(weak, counts)
            found.append(mix(own[by_token] ^ np.repeat(mix(slices.astype(np.uint64)), counts)[by_token]))
            owners.append(np.repeat(rows, counts)[by_token])
            needs.append(np.ones(int(by_token.sum()), np.int64))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owners), np.concatenate(needs)


def _digests(tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit sums over each row's tokens."""
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens ^ key))]) for key in _PLACES[:2]]
    return tuple((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``id, n_shingles, x, y`` of each row of ``id, text``; equal sets have equal ``x, y``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                tokens, bounds = shingle_tokens(data, offsets, width)
                x, y = _digests(tokens, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(np.diff(bounds)), pa.array(x), pa.array(y)], ["id", "n_shingles", "x", "y"]
                )

    return docs.select("id", "text").mapInArrow(measure, "id long, n_shingles long, x long, y long")


def shared_slices(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``signature, id, need`` of every slice that at least two rows of ``id, text`` have."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, end, data, offsets in text_blocks(batch.column(1)):
                tokens, bounds = shingle_tokens(data, offsets, width)
                signatures, rows, needs = slice_signatures(tokens, bounds, percent)
                # Of equal sets in a block, the smallest id stands for all.
                x, y = _digests(tokens, bounds)
                order = np.lexsort((ids[first:end], x, y))
                stands = np.ones(end - first, bool)
                stands[order[1:]] = (x[order[1:]] != x[order[:-1]]) | (y[order[1:]] != y[order[:-1]])
                keep = stands[rows]
                yield _slices(signatures[keep].view(np.int64), ids[first:end][rows[keep]], needs[keep].astype(np.int32))

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows whose signature comes more than once; a batch's last row waits for the next batch."""
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)]
        before = None
        for batch in batches:
            signatures, ids, needs = (np.concatenate([h, batch.column(i).to_numpy()]) for i, h in enumerate(held))
            if not len(ids):
                continue
            same = signatures[1:] == signatures[:-1]
            keep = np.append(same, False)
            keep[1:] |= same
            keep[0] |= signatures[0] == before
            if len(ids) > 1:
                before = signatures[-2]
            held = [c[-1:] for c in (signatures, ids, needs)]
            yield _slices(signatures[:-1][keep[:-1]], ids[:-1][keep[:-1]], needs[:-1][keep[:-1]])
        keep = held[0] == before
        yield _slices(*(c[keep] for c in held))

    schema = "signature long, id long, need int"
    dealt = docs.select("id", "text").mapInArrow(deal, schema)
    return dealt.repartition("signature").sortWithinPartitions("signature").mapInArrow(repeated, schema)


def _slices(signatures: np.ndarray, ids: np.ndarray, needs: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(signatures), pa.array(ids), pa.array(needs)], ["signature", "id", "need"])


def _intersection(a: np.ndarray, b: np.ndarray) -> int:
    if len(a) > len(b):
        a, b = b, a
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum()) if len(b) else 0


def open_group(members: list[tuple], queries: list[tuple], percent: int) -> Iterator[tuple[int, int]]:
    """Links between queries and members, both given as id, what it is connected with, tokens.

    A query whose overlap with the union of all members is too small is passed over.
    """
    if not members or not queries:
        return
    union = members[0][2] if len(members) == 1 else np.unique(np.concatenate([tokens for _, _, tokens in members]))
    for query_id, query_own, query in queries:
        if 100 * _intersection(query, union) < percent * len(query):
            continue
        linked = {query_own}
        for member_id, own, member in members:
            if own in linked or percent * max(len(query), len(member)) > 100 * min(len(query), len(member)):
                continue
            shared = _intersection(query, member)
            if 100 * shared >= percent * (len(query) + len(member) - shared):
                linked.add(own)
                yield query_id, member_id


def query_groups(members: DataFrame, queries: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` between queries and the members of the groups they name.

    ``members`` holds ``group, row, id, own``, where a row of the matrix has about GROUP_MEMBERS
    members; ``queries`` holds the same for each row to be asked.  ``own`` names what a document is
    already connected with: links within it are not looked for, and one link to each
    other is enough.  Many queries of one row are split, so that each task holds a
    bounded number of texts.
    """
    runs = queries.groupBy("group", "row").agg(F.ceil(F.count(F.lit(1)) / GROUP_QUERIES).cast("int").alias("runs"))
    every = F.explode(F.sequence(F.lit(0), F.col("runs") - 1))
    one = F.pmod(F.xxhash64("id"), F.col("runs")).cast("int")
    key = ["group", "row"]
    placed = members.join(runs, key).select(*key, every.alias("run"), F.lit(0).alias("asks"), "id", "own").unionByName(
        queries.join(runs, key).select(*key, one.alias("run"), F.lit(1).alias("asks"), "id", "own")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by matrix row, members first; a matrix row may go on in the next batch."""
        now, sides = None, ([], [])
        for batch in batches:
            found = []
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            asks, ids, own = (batch.column(i).to_pylist() for i in (3, 4, 5))
            for first, end, data, offsets in text_blocks(batch.column(6)):
                tokens, bounds = shingle_tokens(data, offsets, width)
                for i in range(first, end):
                    if keys[i] != now:
                        found += open_group(*sides, percent)
                        now, sides = keys[i], ([], [])
                    sides[asks[i]].append((ids[i], own[i], tokens[bounds[i - first] : bounds[i - first + 1]].copy()))
            yield _pairs(found)
        yield _pairs(list(open_group(*sides, percent)))

    order = [*key, "run", "asks", "id"]
    return (
        placed.join(texts, "id")
        .repartition(*order[:3])
        .sortWithinPartitions(*order)
        .select(*order, "own", "text")
        .mapInArrow(compare, "a long, b long")
    )


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _texts(known: DataFrame, *tables: DataFrame) -> DataFrame:
    """``id, text`` of the ids in the tables, stored for the joins that follow."""
    ids = tables[0].select("id")
    for table in tables[1:]:
        ids = ids.unionAll(table.select("id"))
    return materialize(join_small(known, materialize(ids.distinct()), "id"))


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``key, n_shingles, component_id`` for every row.

    Two documents link when the Jaccard similarity of their sets of ``width``-word shingles is
    at least ``percent`` percent; ``component_id`` is the smallest key reachable by links.  A document without
    words has no shingles and links with nothing.  Rows that repeat a key share one component;
    a row without a key has none.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), whole_text(F.col(text)).alias("text"))
    known = rows.where(F.col("id").isNotNull())
    sets = materialize(shingle_sets(rows, width))
    copies = (
        sets.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
        .groupBy("n_shingles", "x", "y")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last")
        .drop("last")
    )
    copy_of = materialize(
        sets.join(copies, ["n_shingles", "x", "y"]).where("id != first").groupBy("id").agg(F.min("first").alias("first"))
    )
    slices = materialize(
        join_small(shared_slices(known, width, percent), copy_of, "id", "left")
        .select("signature", F.coalesce("first", "id").alias("id"), "need").distinct()
    )
    enough = F.count(F.lit(1)) >= F.min("need")
    heads = slices.groupBy("signature").agg(F.min("id").alias("group"), F.max("id").alias("last")).where("group < last").drop("last")
    best = F.struct("enough", "n", -F.col("group"))
    nearest = materialize(
        slices.join(heads, "signature").where("id != group")
        .groupBy("id", "group").agg(F.count(F.lit(1)).alias("n"), enough.alias("enough"))
        .groupBy("id").agg(F.max_by("group", best).alias("group"), F.max("enough").alias("enough"))
    )
    queries = nearest.where("enough").select("group", F.lit(0).alias("row"), "id", F.col("id").alias("own"))
    pivots = queries.select("group", "row", F.col("group").alias("id"), F.col("group").alias("own")).distinct()
    links = materialize(query_groups(pivots, queries, _texts(known, pivots, queries), width, percent))

    # A group is a document with all that are nearest to it, linked or not.
    connected = connected_components(links)
    sizes = connected.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    heads = nearest.select(F.col("group").alias("id"), "group").distinct().join(nearest.select("id"), "id", "left_anti")
    heard = nearest.select("id", "group").unionByName(heads)
    rows = heard.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / GROUP_MEMBERS).cast("int").alias("rows"))
    groups = materialize(
        heard.join(rows, "group").join(connected.join(sizes, "component"), "id", "left")
        .select("id", "group", "rows", F.coalesce("component", "id").alias("own"), F.coalesce("size", F.lit(1)).alias("size"))
    )
    rank = F.struct("size", "own")
    grouped = join_small(slices, groups, "id", "left").select(
        "signature", "id", "need", F.coalesce("group", "id").alias("group"), F.coalesce("rows", F.lit(1)).alias("rows"),
        F.coalesce("own", "id").alias("own"), F.coalesce("size", F.lit(1)).alias("size"),
    )
    several = grouped.groupBy("signature").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.count(F.lit(1)).alias("rows_with_it"))
    place = F.row_number().over(Window.partitionBy("id", "need").orderBy(F.desc("rows_with_it"), "signature"))
    in_row = F.pmod(F.xxhash64("id"), F.col("rows")).cast("int").alias("row")
    meeting = materialize(
        grouped.join(several.where("low < high").select("signature", "rows_with_it"), "signature")
        .select("signature", "id", "need", "group", in_row, "own", "size", (place >= F.col("need")).alias("telling"))
    )
    # Of two documents, the one connected with fewer others asks.
    telling = meeting.where("telling")
    held = telling.groupBy("signature", F.col("group").alias("other"), F.col("row").alias("part")).agg(F.max(rank).alias("top"))
    met = telling.join(held, "signature").where(rank < F.col("top")).select("id", "own", "need", "other", "part").distinct()
    # All signatures of a document, and of the members of one row of the matrix.
    asked = meeting.groupBy("id", "need").agg(F.collect_set("signature").alias("asked"))
    kept = meeting.groupBy(F.col("group").alias("other"), F.col("row").alias("part")).agg(F.collect_set("signature").alias("kept"))
    later = materialize(
        met.join(asked, ["id", "need"]).join(kept, ["other", "part"])
        .where(F.size(F.array_intersect("asked", "kept")) >= F.col("need"))
        .select(F.col("other").alias("group"), F.col("part").alias("row"), "id", "own").distinct()
    )
    named = later.select("group", "row").distinct()
    members = named.join(groups.select("group", in_row, "id", "own"), ["group", "row"], "left").select(
        "group", "row", F.coalesce("id", "group").alias("id"), F.coalesce("own", "group").alias("own")
    )
    more = materialize(query_groups(members, later, _texts(known, members, later), width, percent))

    linked = connected_components(links.unionAll(more))
    placed = copy_of.join(linked.withColumnRenamed("id", "first"), "first", "left").select("id", F.coalesce("component", "first").alias("component"))
    own = materialize(linked.unionByName(placed).groupBy("id").agg(F.min("component").alias("component_id")))
    return sets.join(own, "id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near-duplicates in ``documents``: 4-word shingles, similarity 0.85."""
    return link_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), width=4, percent=85)
