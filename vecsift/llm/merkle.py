"""Document fingerprints as Merkle trees over sections, paragraphs and sentences.

A blank line ends a section, a line break a paragraph.  Leaves are the
sentences of a paragraph, long ones cut every 32 characters.  Each inner node
hashes its children's hashes, up to one root: equal roots mean equal texts, and where
roots differ, only differing branches hold edits.  Everything is a built-in
expression.

As a string, a fingerprint is the root and its sections after slashes; a section
is its hash and its paragraphs after commas; a paragraph is its hash, a dot
and eight digits for each leaf.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .columns import bind, whole_text

LEAF = r"[^.!?]{1,32}[.!?]{0,8}|[.!?]{1,32}"

# Documents that one task puts in order; a table of as many rows as there are such buckets is broadcast.
ROWS_PER_BUCKET = 1 << 13


def _node(children: Column, level: str) -> Column:
    return F.sha2(F.concat(F.lit(level), F.array_join(children, "")), 256)


def merkle_tree(text: Column) -> Column:
    """The tree: ``root`` and ``sections`` of ``hash`` and ``paragraphs`` of ``hash`` and ``leaves``.

    A null text has the tree of the empty text.
    """

    def paragraph(line: Column) -> Column:
        leaves = F.transform(F.regexp_extract_all(line, F.lit(LEAF), F.lit(0)), lambda leaf: F.sha2(leaf, 256))
        return bind(
            leaves,
            lambda h: F.struct(_node(h, "p").alias("hash"), F.transform(h, lambda x: F.substring(x, 1, 8)).alias("leaves")),
        )

    def section(part: Column) -> Column:
        return bind(
            F.transform(F.split(part, "\n", -1), paragraph),
            lambda p: F.struct(_node(p["hash"], "s").alias("hash"), p.alias("paragraphs")),
        )

    return bind(
        F.transform(F.split(whole_text(text), "\n\n", -1), section),
        lambda s: F.struct(_node(s["hash"], "r").alias("root"), s.alias("sections")),
    )


def as_string(tree: Column) -> Column:
    """The fingerprint of a tree; inner hashes are cut to 16 digits, the root is whole."""

    def paragraph(p: Column) -> Column:
        return F.concat(F.substring(p["hash"], 1, 16), F.lit("."), F.array_join(p["leaves"], ""))

    def section(s: Column) -> Column:
        return F.concat(F.substring(s["hash"], 1, 16), F.lit(","), F.array_join(F.transform(s["paragraphs"], paragraph), ","))

    return F.concat(tree["root"], F.lit("/"), F.array_join(F.transform(tree["sections"], section), "/"))


def leaves(tree: Column) -> Column:
    return F.flatten(F.transform(F.flatten(tree["sections"]["paragraphs"]), lambda p: p["leaves"]))


def likeness(a: Column, b: Column) -> Column:
    """Share of the larger tree's distinct leaves that both trees hold; 1 for equal roots."""
    own = F.array_distinct(leaves(a))
    other = F.array_distinct(leaves(b))
    shared = F.size(F.array_intersect(own, other)) / F.greatest(F.size(own), F.size(other), F.lit(1))
    return F.when(a["root"] == b["root"], F.lit(1.0)).otherwise(shared)


def edited_branches(old: Column, new: Column) -> Column:
    """Where two texts differ: ``section`` and ``paragraph`` of the new tree, from 0.

    Only sections whose hash the old tree lacks are opened.
    """
    known = F.transform(old["sections"], lambda s: s["hash"])
    paragraphs = F.transform(F.flatten(old["sections"]["paragraphs"]), lambda p: p["hash"])

    def changed(s: Column, i: Column) -> Column:
        places = F.transform(
            s["paragraphs"],
            lambda p, k: F.when(~F.array_contains(paragraphs, p["hash"]), F.struct(i.alias("section"), k.alias("paragraph"))),
        )
        nothing = F.array().cast("array<struct<section:int,paragraph:int>>")
        return F.when(F.array_contains(known, s["hash"]), nothing).otherwise(F.array_compact(places))

    return F.when(old["root"] == new["root"], F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
        F.flatten(F.transform(new["sections"], changed))
    )


def with_next(rows: DataFrame, key: str, columns: list[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds ``next``: a struct of ``columns`` of the row with the next smaller ``key``.

    The smallest key is followed by the largest; null keys come last, equal keys in
    the order of ``columns``.  Keys are cut into buckets by quantiles and ordered within them; the
    first row of each bucket also visits the bucket before.
    """
    # Doubles choose the buckets' borders only; large ids that round to the same double are told apart within.
    order = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))
    total = rows.select(key).count()
    buckets = max(1, math.ceil(total / rows_per_bucket))
    cuts = []
    if buckets > 1:
        cuts = rows.select(order.alias("k")).where(F.col("k") > float("-inf")).approxQuantile(
            "k", [i / buckets for i in range(1, buckets)], 1 / (8 * buckets)
        )
    splits = [-math.inf, *sorted(set(cuts)), math.inf]

    def cut(df: DataFrame) -> DataFrame:
        if len(splits) == 2:
            return df.withColumn("_bucket", F.lit(0.0))
        return Bucketizer(splits=splits, inputCol="_order", outputCol="_bucket").transform(df)

    placed = cut(rows.withColumn("_order", order))
    tops = cut(rows.select(F.col(key).alias("_top"), order.alias("_order"))).groupBy("_bucket").agg(F.max("_top").alias("top")).collect()
    tops = sorted(((r["_bucket"], r["top"]) for r in tops), key=lambda top: top[0])
    # One row per bucket: the bucket above it, or the lowest for the highest.
    hosts = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    guests = rows.sparkSession.createDataFrame(hosts, rows.select(F.col(key).alias("_top")).schema.add("_host", "double"))
    visiting = placed.join(F.broadcast(guests), placed[key].eqNullSafe(guests["_top"]), "left").drop("_top")
    both = F.array(
        F.struct(F.col("_bucket").alias("bucket"), F.lit(0).alias("guest")), F.struct(F.col("_host").alias("bucket"), F.lit(1).alias("guest"))
    )
    spread = visiting.withColumn("_place", F.explode(F.when(F.col("_host").isNull(), F.slice(both, 1, 1)).otherwise(both)))
    within = Window.partitionBy("_place.bucket").orderBy("_place.guest", F.col(key).desc_nulls_last(), *columns)
    return (
        spread.withColumn("next", F.lead(F.struct(*columns)).over(within))
        .where(F.col("_place.guest") == 0)
        .drop("_order", "_bucket", "_host", "_place")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document in ``documents`` and of an edited version of it.

    The edit replaces the last third of a text with the beginning of the next document.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", whole_text(F.col("text")).alias("text"))
    pairs = with_next(docs, "doc_id", ["text"])
    n_chars = F.length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - third), F.substring(F.col("next.text"), F.lit(1), third))
    trees = pairs.select("doc_id", "text", edited.alias("edited"), F.col("next.text").alias("next_text")).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        merkle_tree(F.col("text")).alias("own"),
        merkle_tree(F.col("edited")).alias("changed"),
        merkle_tree(F.col("next_text")).alias("following"),
    )
    return trees.select(
        "doc_id", "n_chars", "edited_sha256",
        as_string(F.col("own")).alias("fingerprint"),
        as_string(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
