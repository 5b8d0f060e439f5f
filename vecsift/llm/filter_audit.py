"""How much each of several filters removes, in every order in which they can run.

Which documents a filter removes depends only on the filters before it, not on their
order.  So the orders are paths through the lattice of filter sets: a step is an edge from
the set of filters that have run to that set and one more.  One pass over the documents
counts them by the filters that they fail.  The edges' measures come from these counts, and
every order reads its steps from the same edges.  Counting the paths that reach an edge and
those that go on from it tells in how many orders the edge occurs, which weights its
removals for the Shapley value.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .columns import bind, whole_text, word_array

MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def paths_through_edges(filters: int) -> dict[tuple[int, int], int]:
    """In how many orders each edge occurs: ``(filters before, as bits; next filter)``."""
    everything = (1 << filters) - 1
    reaching, leaving = {0: 1}, {everything: 1}
    for state in range(1, everything + 1):
        reaching[state] = sum(reaching[state ^ 1 << f] for f in range(filters) if state >> f & 1)
    for state in range(everything - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return {
        (state, f): reaching[state] * leaving[state | 1 << f]
        for state in range(everything + 1) for f in range(filters) if not state >> f & 1
    }


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """Every step of every order of ``filters``, one letter each.

    ``counts`` holds ``part, failed, documents, good, toxic``: documents of a part by the filters that they
    fail, the first filter as the lowest bit.  The result has a row for each part, order and step, also where
    nothing is removed.  Work after the counts depends on the filters and parts alone.
    """
    spark = counts.sparkSession
    paths = paths_through_edges(len(filters))
    effects = [
        (failed, before, f, orders, *[int(x) for x in (
            not failed & (before | 1 << f), failed >> f & 1 and not failed & before, failed >> f & 1 and failed & before != 0, failed == 1 << f
        )])
        for failed in range(1 << len(filters)) for (before, f), orders in paths.items()
    ]
    steps = [
        ("".join(filters[f] for f in order), at + 1, sum(1 << f for f in order[:at]), f)
        for order in permutations(range(len(filters))) for at, f in enumerate(order)
    ]
    # Fixed tables: their sizes depend on the number of filters only.
    effect = F.broadcast(spark.createDataFrame(effects, "failed int, before int, filter int, orders long, k int, r int, again int, only int"))
    step = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, before int, filter int"))
    total = lambda n, where: F.sum(F.col(n) * F.col(where))
    edges = (
        counts.join(effect, "failed")
        .groupBy("part", "before", "filter", "orders")
        .agg(
            total("documents", "k").alias("kept"), total("documents", "r").alias("removed"), total("documents", "again").alias("redundant"),
            total("documents", "only").alias("unique_fails"), total("good", "r").alias("good_lost"), total("toxic", "r").alias("toxic_lost"),
        )
    )
    edges = materialize(edges)
    shapley = edges.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    return (
        edges.join(step, ["before", "filter"]).join(shapley, ["part", "filter"])
        .select("part", "filter_order", "step", *MEASURES, "shapley")
    )


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as bits: short, repetitive, many capitals, odd signs."""
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    by_words = bind(
        word_array(text),
        lambda words: (F.size(words) < 100).cast("int") + (100 * F.size(F.array_distinct(words)) < 80 * F.size(words)).cast("int") * 2,
    )
    return by_words + (100 * capitals > 10 * F.char_length(text)).cast("int") * 4 + text.rlike(r"[#$%&*|]").cast("int") * 8


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by language and failed filters: ``part, failed, documents, good, toxic``.

    Null texts and languages are read as empty.  The fifth filter fails for a text that a document
    with a smaller ``doc_id`` has too; documents without an id neither fail it nor make others fail it.  Rows
    that repeat an id count one by one.  A document is good or toxic if one of its labels says so.
    """
    text = whole_text(F.col("text"))
    judged = materialize(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("content")
    ))
    # A text's first document is found by the text and its own id, so many copies of a text do not meet in one task.
    firsts = judged.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (
        judged.join(firsts, ["content", "doc_id"], "left").join(marks, "doc_id", "left")
        .groupBy("part", (F.col("failed") + copied.cast("int") * 16).alias("failed"))
        .agg(F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders of five filters over ``documents``, with what each costs in good and toxic documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return audit_orders(failure_counts(docs, read_table(spark, tables_dir, "labels")), "ABCDE")
