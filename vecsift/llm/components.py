"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``a, b``: the smallest id it is connected with.

    Each round takes the smallest label among the neighbours and then that label's own
    label, so the number of rounds grows with the logarithm of a component's
    width for most graphs.  Labels only fall; the rounds end when their sum stays.
    """
    both = materialize(edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("component")))
    total = None
    while total != (total := labels.agg(F.sum(F.col("component").cast("decimal(38,0)")).alias("s")).first()["s"]):
        near = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        fallen = labels.join(near, "id").select("id", F.least("component", "near").alias("component"))
        heads = labels.select(F.col("id").alias("component"), F.col("component").alias("head"))
        labels = materialize(
            fallen.join(heads, "component").select("id", F.least("component", "head").alias("component"))
        )
    return labels
