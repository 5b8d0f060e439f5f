"""Sinks and file-level readers: documents, vectors, postings and object listings.

Writers choose the layout that makes later reads cheap: documents sorted by
key in small row groups (one key lookup reads one small block), postings in
one folder per root bucket sorted by cluster (a search reads only the buckets
it probes and skips row groups by cluster statistics).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import files

# Documents: rows per Parquet row group, page size and zstd level of the lookup table.
DOCUMENT_ROW_GROUP_ROWS = 128
DOCUMENT_PAGE_BYTES = 16 * 1024
DOCUMENT_ZSTD_LEVEL = 6

# Vectors and postings: zstd level, and rows per written file.
VECTOR_ZSTD_LEVEL = 3
ROWS_PER_DOCUMENT_FILE = 1_000_000
ROWS_PER_POSTING_FILE = 250_000

BUCKET_DIGITS = 6


def write_documents(df: DataFrame, path: str, key: str = "doc_id",
                    row_group_rows: int = DOCUMENT_ROW_GROUP_ROWS, mode: str = "errorifexists") -> None:
    """Write a table sorted by ``key`` in small row groups with page statistics.

    Range partitioning gives every file a contiguous, non-overlapping key
    range, so files and row groups ascend together.
    """
    total = df.count()
    parts = max(1, math.ceil(total / ROWS_PER_DOCUMENT_FILE))
    (
        df.repartitionByRange(parts, F.col(key))
        .sortWithinPartitions(key)
        .write.mode(mode)
        .option("compression", "zstd")
        .option("parquet.compression.codec.zstd.level", str(DOCUMENT_ZSTD_LEVEL))
        .option("parquet.block.row.count.limit", str(row_group_rows))
        .option("parquet.page.size", str(DOCUMENT_PAGE_BYTES))
        .option("parquet.page.row.count.limit", str(row_group_rows))
        .parquet(path)
    )


def write_vectors(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a ``<key>, embedding array<float>`` table, zstd level 3."""
    (
        df.withColumn("embedding", F.col("embedding").cast("array<float>"))
        .write.mode(mode)
        .option("compression", "zstd")
        .option("parquet.compression.codec.zstd.level", str(VECTOR_ZSTD_LEVEL))
        .parquet(path)
    )


def require_vectors(written: DataFrame, column: str = "embedding") -> int:
    """The number of rows of a written vector table; fails unless all vectors are finite and of one width."""
    bad = F.col(column).isNull() | ~F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    found = written.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad"), F.min(F.size(column)).alias("least"), F.max(F.size(column)).alias("most")
    ).first()
    if found["bad"] or found["least"] != found["most"]:
        raise ValueError(f"{found['bad']} written vectors are not finite; widths run from {found['least']} to {found['most']}")
    return found["rows"]


def bucket_label(col) -> F.Column:
    return F.lpad(col.cast("string"), BUCKET_DIGITS, "0")


def write_postings(df: DataFrame, path: str, total_rows: int, mode: str = "errorifexists") -> None:
    """Write postings into ``cid_bucket=NNNNNN/`` folders, each sorted by ``cid``.

    Range partitioning on ``(cid_bucket, cid, page_id)`` cuts the table into
    files of about ``ROWS_PER_POSTING_FILE`` rows, so a large bucket becomes
    several files written by several tasks instead of one.
    """
    parts = max(1, math.ceil(total_rows / ROWS_PER_POSTING_FILE))
    (
        df.withColumn("cid_bucket", bucket_label(F.col("cid_bucket")))
        .repartitionByRange(parts, "cid_bucket", "cid", "page_id")
        .sortWithinPartitions("cid_bucket", "cid", "page_id")
        .write.mode(mode)
        .partitionBy("cid_bucket")
        .option("compression", "zstd")
        .option("parquet.compression.codec.zstd.level", str(VECTOR_ZSTD_LEVEL))
        .parquet(path)
    )


def describe_objects(spark: SparkSession, folder: str) -> DataFrame:
    """``path, size, sha256`` of every regular file below ``folder``, at any depth.

    The file list is metadata, bounded by the file count.  Files are read by Spark's own reader,
    so any path that Spark can open will do; each is held in memory whole, and none may exceed 2 GB.
    """
    root = files.qualified(spark, folder).rstrip("/") + "/"
    found = files.sizes(spark, folder)
    # Spark's readers pass over empty files and names that begin so: markers and side files, which are small.
    hidden = {p for p, size in found.items() if not size or any(part[0] in "._" for part in p[len(root):].split("/"))}
    listing = spark.createDataFrame(
        [(p, p[len(root):], size, files.sha256(spark, p) if p in hidden else None) for p, size in found.items()],
        "full string, path string, size bigint, known string",
    )
    if len(hidden) == len(found):
        return listing.select("path", "size", F.col("known").alias("sha256"))
    contents = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    hashed = contents.select(F.col("path").alias("full"), F.sha2("content", 256).alias("sha256"))
    return listing.join(hashed, "full", "left").select("path", "size", F.coalesce("known", "sha256").alias("sha256"))


def row_group_stats(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """One row per Parquet row group below ``folder``: ``file, row_group, min_<key>,
    max_<key>, rows``, read from the file footers on the executors."""
    root = files.qualified(spark, folder).rstrip("/") + "/"
    paths = [p for p in files.list_files(spark, folder) if p.endswith(".parquet")]
    schema = f"file string, row_group int, min_{key} bigint, max_{key} bigint, rows bigint"
    if not paths:
        return spark.createDataFrame([], schema)
    listing = spark.createDataFrame([(p,) for p in paths], "path string")

    def footers(frames):
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for frame in frames:
            out = []
            for path in frame["path"]:
                fs, inner = pafs.FileSystem.from_uri(path)
                with fs.open_input_file(inner) as handle:
                    meta = pq.ParquetFile(handle).metadata
                    col = meta.schema.names.index(key)
                    for g in range(meta.num_row_groups):
                        group = meta.row_group(g)
                        stats = group.column(col).statistics
                        out.append((path[len(root):], g, stats.min, stats.max, group.num_rows))
            yield pd.DataFrame(out, columns=["file", "row_group", f"min_{key}", f"max_{key}", "rows"])

    return listing.repartition(max(1, len(paths))).mapInPandas(footers, schema)
