"""Order statistics over a unique integer column without a global sort or window.

``nth_smallest`` narrows a histogram of the column until one value is left,
so a "first L rows" scan becomes a plain ``<=`` filter that Parquet can push
down.  ``dense_rank`` numbers rows 0..M-1 in column order: approximate
quantiles cut the rows into buckets of bounded size, exact bucket counts give
each bucket its offset, and a window numbers rows inside each bucket only.
Only histogram counts (bounded by the fan-out or the bucket count) reach the
driver.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Histogram width of one narrowing pass in ``nth_smallest``.
HISTOGRAM_FANOUT = 4096

# Target rows per numbering bucket in ``dense_rank``: one window task each.
ROWS_PER_BUCKET = 1 << 20


def nth_smallest(df: DataFrame, column: str, n: int) -> int | None:
    """The ``n``-th smallest value (1-based) of a unique, non-null integer column.

    Returns None when the column has fewer than ``n`` rows.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    col = F.col(column)
    stats = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).first()
    if stats["n"] < n:
        return None
    lo, hi, need = int(stats["lo"]), int(stats["hi"]), n
    while True:
        span = hi - lo + 1
        width = 1 if span <= HISTOGRAM_FANOUT else -(-span // HISTOGRAM_FANOUT)
        counts = (
            df.where(col.between(lo, hi))
            .groupBy(F.floor((col - F.lit(lo)) / F.lit(width)).cast("long").alias("b"))
            .count()
            .collect()
        )
        cum = 0
        chosen = None
        for row in sorted(counts, key=lambda r: r["b"]):
            if cum + row["count"] >= need:
                chosen = row["b"]
                break
            cum += row["count"]
        if chosen is None:
            raise RuntimeError(f"{column} is not unique or changed while being read")
        need -= cum
        if width == 1:
            return lo + chosen
        lo, hi = lo + chosen * width, min(hi, lo + (chosen + 1) * width - 1)


def first_rows(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Rows with the ``limit`` smallest values of a unique integer column (all if fewer)."""
    threshold = nth_smallest(df, column, limit)
    return df if threshold is None else df.where(F.col(column) <= F.lit(threshold))


def dense_rank(
    df: DataFrame, column: str, rank_column: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> tuple[DataFrame, int]:
    """Number rows 0..M-1 by a unique, non-null integer column; returns (rows, M).

    The numbering depends only on the values, never on how the input is
    partitioned.  ``df`` should be materialised (a written table or a
    checkpoint), since it is read more than once.
    """
    total = df.count()
    if total == 0:
        return df.withColumn(rank_column, F.lit(None).cast("long")), 0
    buckets = max(1, math.ceil(total / rows_per_bucket))
    if buckets == 1:
        bucketed = df.withColumn("_bucket", F.lit(0))
    else:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(df.approxQuantile(column, probs, 1.0 / (8 * buckets))))
        splits = [-float("inf"), *[float(c) for c in cuts], float("inf")]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_order_key", outputCol="_bucket_d", handleInvalid="error"
        )
        bucketed = (
            bucketizer.transform(df.withColumn("_order_key", F.col(column).cast("double")))
            .withColumn("_bucket", F.col("_bucket_d").cast("int"))
            .drop("_order_key", "_bucket_d")
        )
    counts = sorted(
        (r["_bucket"], r["count"]) for r in bucketed.groupBy("_bucket").count().collect()
    )
    offsets, cum = [], 0
    for bucket, count in counts:
        offsets.append((bucket, cum))
        cum += count
    window = Window.partitionBy("_bucket").orderBy(F.col(column))
    if len(offsets) == 1:
        with_offset = bucketed.withColumn("_offset", F.lit(0).cast("long"))
    else:
        spark = df.sparkSession
        offset_schema = T.StructType(
            [T.StructField("_bucket", T.IntegerType()), T.StructField("_offset", T.LongType())]
        )
        # One row per bucket: its size is bounded by the bucket count computed above.
        offset_df = F.broadcast(spark.createDataFrame(offsets, offset_schema))
        with_offset = bucketed.join(offset_df, "_bucket")
    ranked = with_offset.withColumn(
        rank_column, F.col("_offset") + F.row_number().over(window) - F.lit(1)
    ).drop("_bucket", "_offset")
    return ranked, cum
