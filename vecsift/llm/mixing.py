"""Mixing sources to target weights with whole numbers of equal blocks.

Targets come from the sources' weights.  They are turned into blocks of equal
size by the Sainte-Laguë method: blocks go one by one to the highest quotient of
target and ``blocks so far + 1/2``.  Large sources are cut into shards, which
share their source's blocks the same way.  Each shard puts its documents in a
seeded order, end to end in a ring, and takes its blocks from a seeded place on.
Everything is a built-in expression and repeats exactly for the same seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .columns import join_small, unused_name, word_count

BLOCK_WORDS = 16
SHARD_WORDS = 1 << 22


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Adds ``target`` to ``source, source_size``: one row per source.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all sizes.  No target exceeds ``most`` times its source's size; what is
    above goes to the others by weight.  That is one common rate per weight at which
    sources fill up: with sources in the order in which they reach their limit,
    the rate is the largest that any number of filled sources leaves to the rest.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(most))
    by_filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    filled = F.coalesce(F.sum("limit").over(by_filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_filling.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy())
    rates = limits.withColumn("rate", (everything * share - filled) / open_weight)
    rate = F.max("rate").over(Window.partitionBy())
    return rates.withColumn("target", F.least(F.col("limit"), rate * F.col("weight"))).select("source", "source_size", "target")


def apportion(units: DataFrame, group: list[str], unit: str, weight: str, seats: Column) -> DataFrame:
    """Sainte-Laguë: whole ``seats`` for each unit of each group; one row per unit.

    ``seats`` is the number to give out in the group.  Seats that are certain to be won
    are counted, not listed: with N units, all but about 2N seats are decided by the
    quotients' bounds.  Equal quotients go to the first unit.
    """
    own = Window.partitionBy(*group)
    total = F.greatest(F.sum(weight).over(own), F.lit(1e-9))
    half = F.count(F.lit(1)).over(own) / 2
    bounded = units.withColumn("_seats", seats).select(
        "*",
        F.floor(F.col(weight) * F.greatest(F.col("_seats") - half, F.lit(0.0)) / total + 0.5).alias("_sure"),
        F.floor(F.col(weight) * (F.col("_seats") + half) / total + 0.5).alias("_most"),
    )
    bounded = bounded.withColumn("_sure", F.when(F.col("_seats") > half, F.col("_sure")).otherwise(F.lit(0))).withColumn(
        "_open", F.col("_seats") - F.sum("_sure").over(own)
    )
    seat = F.explode_outer(F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure"), F.col("_most") - 1)))
    ranked = bounded.withColumn("_seat", seat).withColumn(
        "_rank",
        F.row_number().over(own.orderBy((F.col(weight) / (F.col("_seat") + 0.5)).desc_nulls_last(), F.col(unit).asc_nulls_last())),
    )
    won = F.when(F.col("_seat").isNotNull() & (F.col("_rank") <= F.col("_open")), 1).otherwise(0)
    keys = list(dict.fromkeys([*group, unit]))
    return ranked.groupBy(*keys).agg((F.first("_sure") + F.sum(won)).cast("long").alias("seats"))


def mix(
    docs: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size", seed: int = 1,
    block: int = BLOCK_WORDS, shard: int = SHARD_WORDS, into: str = "mix",
) -> DataFrame:
    """All rows, with ``source_size, target, taken`` of each in a struct column ``into``.

    ``taken`` is how much of the document's ``size`` the mix takes, repeats counted: never
    more than twice.  A null size counts as 0; null sources form one source.  Rows that
    repeat a key are documents of their own.  An existing column ``into`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != into]
    rows = docs.select(
        F.struct(*kept).alias("row"),
        F.col(source).alias("source"),
        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(key), F.lit(seed)).alias("draw"),
        F.col(key).alias("key"),
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block).cast("long")
    shares = apportion(targets.withColumn("all", F.lit(0)), ["all"], "source", "target", blocks)
    # Null-safe keys: a null source would match nothing.
    named = lambda df: df.withColumn("name", F.to_json(F.struct("source"))).drop("source")
    sources = materialize(
        named(targets).join(named(shares).select("name", F.col("seats").alias("source_seats")), "name")
        .withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard)))
    )
    placed = join_small(named(rows), sources, ["name"]).withColumn("shard", F.pmod(F.xxhash64("draw"), F.col("shards")))
    shards = placed.groupBy("name", "shard", "source_seats").agg(F.sum("size").cast("double").alias("shard_size"))
    quotas = materialize(apportion(shards, ["name"], "shard", "shard_size", F.col("source_seats")))
    own = Window.partitionBy("name", "shard")
    in_order = own.orderBy("draw", "key", "size").rowsBetween(Window.unboundedPreceding, 0)
    ring = F.col("ring")
    wanted = F.least(F.col("seats") * block, 2 * ring)
    first, rest = F.col("first"), F.col("rest")
    last = F.col("last")

    def overlap(shift: Column) -> Column:
        return F.greatest(F.lit(0), F.least(last + shift, first + rest) - F.greatest(last - F.col("size") + shift, first))

    laid = (
        join_small(placed, quotas, ["name", "shard"])
        .withColumn("last", F.sum("size").over(in_order))
        .withColumn("ring", F.sum("size").over(own))
        .withColumn("whole", F.when(ring > 0, F.floor(wanted / F.greatest(ring, F.lit(1)))).otherwise(0))
        .withColumn("rest", wanted - F.col("whole") * ring)
        .withColumn("first", F.pmod(F.xxhash64("name", "shard", F.lit(seed)), F.greatest(ring, F.lit(1))))
    )
    taken = F.col("whole") * F.col("size") + overlap(F.lit(0)) + overlap(ring)
    return laid.select("row.*", F.struct("source_size", "target", taken.cast("long").alias("taken")).alias(into))


def repeat_as_mixed(mixed: DataFrame, size: str = "size", mix: str = "mix") -> DataFrame:
    """Each row as often as column ``mix`` says, to the nearest whole number; that column is dropped.

    A document taken by less than half is left out; one without words stays once.
    """
    times = F.when(F.coalesce(F.col(size), F.lit(0)) == 0, F.lit(1)).otherwise(
        F.round(F.col(mix)["taken"] / F.greatest(F.col(size), F.lit(1)))
    )
    copies = F.explode(F.when(times > 0, F.sequence(F.lit(1), times.cast("int"))).otherwise(F.array().cast("array<int>")))
    return mixed.select(*[F.col(f"`{c}`") for c in mixed.columns if c != mix], copies.alias(unused_name(mixed, "copy"))).drop(unused_name(mixed, "copy"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document in ``documents`` the mix takes."""
    docs = read_table(spark, tables_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix(sized).select("doc_id", "size", "mix.source_size", "mix.target", "mix.taken")
