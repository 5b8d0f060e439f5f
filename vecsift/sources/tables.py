"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps the jobs independent of what a writer
happened to infer, and lets Spark prune columns and push filters into the
Parquet scan without a schema-inference pass over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import limit_batches, ship_package

_KEY_FIELD = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("type", T.StringType())]
)

_FILE_ENTRY = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("cid_bucket", T.IntegerType()),
        T.StructField("min_cid", T.IntegerType()),
        T.StructField("max_cid", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("sha256", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "articles": T.StructType(
        [
            T.StructField("dump_row", T.LongType()),
            T.StructField("id", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("url", T.StringType()),
            T.StructField("text", T.StringType()),
        ]
    ),
    "page_vectors": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("model", T.StringType()),
            T.StructField("embedding", T.ArrayType(T.FloatType())),
            T.StructField("embedded_at", T.TimestampType()),
        ]
    ),
    "search_log": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("client_id", T.StringType()),
            T.StructField("sent_at", T.TimestampType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("mode", T.StringType()),
            T.StructField("query_text", T.StringType()),
            T.StructField("similar_to", T.LongType()),
            T.StructField("query_vector", T.ArrayType(T.FloatType())),
            T.StructField("k", T.IntegerType()),
            T.StructField("nprobe", T.IntegerType()),
            T.StructField("lang", T.StringType()),
        ]
    ),
    "encoder_output": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("model", T.StringType()),
            T.StructField("hidden", T.ArrayType(T.ArrayType(T.FloatType()))),
            T.StructField("mask", T.ArrayType(T.FloatType())),
        ]
    ),
    "encoder_specs": T.StructType(
        [
            T.StructField("model", T.StringType()),
            T.StructField("repository", T.StringType()),
            T.StructField("revision", T.StringType()),
            T.StructField("runtime", T.StringType()),
            T.StructField("onnx_file", T.StringType()),
            T.StructField("onnx_sha256", T.StringType()),
            T.StructField("dimension", T.IntegerType()),
            T.StructField("max_length", T.IntegerType()),
            T.StructField("pooling", T.StringType()),
            T.StructField("normalize", T.BooleanType()),
            T.StructField("input_template", T.StringType()),
            T.StructField("probe_text", T.StringType()),
            T.StructField("probe_vector", T.ArrayType(T.FloatType())),
            T.StructField("probe_max_abs_error", T.DoubleType()),
        ]
    ),
    "encoder_tokens": T.StructType(
        [T.StructField("piece", T.StringType()), T.StructField("vector", T.ArrayType(T.FloatType()))]
    ),
    "index_manifests": T.StructType(
        [
            T.StructField("manifest_path", T.StringType()),
            T.StructField("format_version", T.IntegerType()),
            T.StructField("package_uuid", T.StringType()),
            T.StructField("metric", T.StringType()),
            T.StructField("posting_encoding", T.StringType()),
            T.StructField("dimension", T.IntegerType()),
            T.StructField("nlist", T.IntegerType()),
            T.StructField("ntotal", T.LongType()),
            T.StructField("key_fields", T.ArrayType(_KEY_FIELD)),
            T.StructField("root_count", T.IntegerType()),
            T.StructField("cid_offsets", T.ArrayType(T.IntegerType())),
            T.StructField("centroid_encoding", T.StringType()),
            T.StructField("files", T.ArrayType(_FILE_ENTRY)),
            T.StructField("built_at", T.TimestampType()),
        ]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from a folder of ``<name>.parquet`` datasets.

    Every job starts here, so this also makes sure the session's Python
    workers can import this package (once per Spark context) and get their rows in
    small batches.
    """
    ship_package(spark)
    limit_batches(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
