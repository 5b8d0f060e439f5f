"""Plan shape: filters reach the Parquet scan, columns are pruned, no all-pairs joins."""

from __future__ import annotations

import pytest

from vecsift.plans import corpus, index, vectors


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_rows_scan_pushes_its_bound(spark, sf001):
    plan = _plan(corpus.scan_articles_in_dump_order(spark, sf001))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "LessThanOrEqual(dump_row" in pushed


def test_lead_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(corpus.lead_paragraph(spark, sf001))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "url" not in schema and "id:" not in schema and "text" in schema


def test_numbering_windows_are_partitioned_by_bucket(spark, sf001):
    from vecsift.operators import corpus as corpus_ops
    from vecsift.operators import ordering
    from vecsift.sources.tables import read_table

    rows = corpus_ops.qualifying_rows(read_table(spark, sf001, "articles")).select("dump_row").cache()
    ranked, _ = ordering.dense_rank(rows, "dump_row", "doc_id", rows_per_bucket=20)
    windows = [line for line in _plan(ranked).splitlines() if "Window [" in line]
    assert windows and all("_bucket" in line for line in windows)


def test_per_group_seed_selection_is_trimmed_before_the_shuffle(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = spark.range(1000).select(
        F.col("id").alias("page_id"), (F.col("id") % 3).cast("int").alias("root")
    ).withColumn("_h", F.md5(F.col("page_id").cast("string")))
    window = Window.partitionBy("root").orderBy("_h", "page_id")
    seeds = rows.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") <= F.lit(4))
    lines = _plan(seeds).splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert partial and exchange and max(partial) > min(exchange)
    assert seeds.count() == 12
