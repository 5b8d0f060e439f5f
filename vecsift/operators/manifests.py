"""Audits of index manifests held as a table (one row per stored manifest).

Every check is a column expression over the manifest's arrays, so a warehouse
with any number of manifests is audited in one pass without a driver loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Settings compared by a reuse check, in the order they are reported.
SETTING_FIELDS = ["metric", "posting_encoding", "dimension", "nlist", "ntotal", "key_fields"]


def _size(col: Column) -> Column:
    return F.coalesce(F.size(col), F.lit(0))


def _file_buckets() -> Column:
    return F.transform(F.coalesce(F.col("files"), F.array()), lambda f: f["cid_bucket"])


def problem_entries(df: DataFrame) -> DataFrame:
    """``manifest_path, problem, entries`` for every structural problem found."""
    offsets = F.col("cid_offsets")
    roots = F.col("root_count")
    files = F.coalesce(F.col("files"), F.array())
    n_off = _size(offsets)
    length_ok = offsets.isNotNull() & roots.isNotNull() & (n_off == roots + F.lit(1))
    not_rising = F.size(
        F.filter(
            F.sequence(F.lit(0), F.greatest(n_off - 2, F.lit(0))),
            lambda b: (b + 1 < n_off) & (F.get(offsets, b + 1) <= F.get(offsets, b)),
        )
    )
    bucket_range = F.when(roots > 0, F.sequence(F.lit(0), roots - 1)).otherwise(F.array().cast("array<int>"))
    buckets_of_files = _file_buckets()
    without_file = F.size(F.filter(bucket_range, lambda b: ~F.array_contains(buckets_of_files, b)))
    out_of_range = F.size(
        F.filter(files, lambda f: f["cid_bucket"].isNull() | (f["cid_bucket"] < 0) | (f["cid_bucket"] >= roots))
    )
    cid_outside = F.size(
        F.filter(
            files,
            lambda f: F.coalesce(
                (f["min_cid"] > f["max_cid"])
                | (f["min_cid"] < F.get(offsets, f["cid_bucket"]))
                | (f["max_cid"] >= F.get(offsets, f["cid_bucket"] + 1)),
                F.lit(False),
            ),
        )
    )
    row_sum = F.aggregate(files, F.lit(0).cast("long"), lambda acc, f: acc + F.coalesce(f["rows"], F.lit(0).cast("long")))

    def item(name: str, found: Column, entries: Column | None = None) -> Column:
        return F.struct(
            F.lit(name).alias("problem"),
            F.coalesce(found, F.lit(False)).alias("found"),
            (entries if entries is not None else F.lit(1)).cast("long").alias("entries"),
        )

    checks = F.array(
        item("unsupported_version", F.col("format_version") != F.lit(1)),
        item("no_uuid", F.col("package_uuid").isNull() | (F.col("package_uuid") == F.lit(""))),
        item("offsets_length", ~length_ok),
        item(
            "offsets_bounds",
            (n_off == 0) | (F.get(offsets, 0) != F.lit(0)) | (F.get(offsets, n_off - 1) != F.col("nlist")),
        ),
        item("offsets_not_rising", not_rising > 0, not_rising),
        item("rows_sum", row_sum != F.col("ntotal")),
        item("bucket_without_file", length_ok & (without_file > 0), without_file),
        item("file_bucket_out_of_range", length_ok & (out_of_range > 0), out_of_range),
        item("cid_out_of_bucket", length_ok & (cid_outside > 0), cid_outside),
    )
    return (
        df.select("manifest_path", F.explode(checks).alias("c"))
        .where(F.col("c.found"))
        .select("manifest_path", F.col("c.problem").alias("problem"), F.col("c.entries").alias("entries"))
    )


def request_key_fields(name: str = "page_id", type_: str = "long") -> Column:
    return F.array(F.struct(F.lit(name).alias("name"), F.lit(type_).alias("type")))


def setting_mismatches(df: DataFrame, request: dict) -> Column:
    """The names of requested settings whose stored value differs, in report order.

    ``request`` holds any of ``metric, posting_encoding, dimension, nlist,
    ntotal`` and ``key`` (a (name, type) pair compared with ``key_fields``).
    """
    expected = {}
    for name in ("metric", "posting_encoding", "dimension", "nlist"):
        if name in request:
            expected[name] = F.lit(request[name])
    if "ntotal" in request:
        expected["ntotal"] = F.lit(int(request["ntotal"])).cast("long")
    if "key" in request:
        expected["key_fields"] = request_key_fields(*request["key"])
    flags = [
        F.when(~F.coalesce(F.col(name) == expected[name], F.lit(False)), F.lit(name))
        for name in SETTING_FIELDS
        if name in expected
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def reuse_check(df: DataFrame, request: dict) -> DataFrame:
    """``manifest_path, matches, mismatched`` for every stored manifest."""
    return df.select(
        "manifest_path", setting_mismatches(df, request).alias("mismatched")
    ).select("manifest_path", (F.size("mismatched") == 0).alias("matches"), "mismatched")


def first_reusable(df: DataFrame, request: dict) -> DataFrame:
    """The manifest a restarted build would pick: version 1 with a uuid, smallest path."""
    candidates = df.where(
        (F.col("format_version") == F.lit(1))
        & F.col("package_uuid").isNotNull()
        & (F.col("package_uuid") != F.lit(""))
    )
    # Collation note: Spark compares strings by UTF-8 bytes, which orders code points.
    first = candidates.orderBy("manifest_path").limit(1)
    return reuse_check(first.select("*"), request).join(
        first.select("manifest_path", "package_uuid"), "manifest_path"
    ).select("manifest_path", "package_uuid", "matches")


def size_report(df: DataFrame) -> DataFrame:
    files = F.coalesce(F.col("files"), F.array())
    rows = F.aggregate(files, F.lit(0).cast("long"), lambda a, f: a + F.coalesce(f["rows"], F.lit(0).cast("long")))
    size = F.aggregate(files, F.lit(0).cast("long"), lambda a, f: a + F.coalesce(f["size"], F.lit(0).cast("long")))
    raw = F.col("ntotal") * F.col("dimension").cast("long") * F.lit(4)
    return df.select(
        "manifest_path",
        F.size(files).cast("int").alias("files"),
        rows.alias("posting_rows"),
        size.alias("posting_bytes"),
        F.when(rows != 0, size / rows).alias("bytes_per_row"),
        F.array_min(F.transform(files, lambda f: f["rows"])).alias("min_file_rows"),
        F.array_max(F.transform(files, lambda f: f["rows"])).alias("max_file_rows"),
        raw.alias("raw_bytes"),
        F.when(size != 0, raw / size).alias("ratio"),
    )


def open_report(df: DataFrame) -> DataFrame:
    files = F.coalesce(F.col("files"), F.array())
    status = (
        F.when(F.col("format_version") != F.lit(1), F.lit("unsupported_version"))
        .when(F.col("package_uuid").isNull() | (F.col("package_uuid") == F.lit("")), F.lit("no_uuid"))
        .otherwise(F.lit("ok"))
    )
    first_key = F.get(F.col("key_fields"), 0)
    return df.select(
        "manifest_path",
        status.alias("status"),
        "metric",
        "dimension",
        "nlist",
        "ntotal",
        first_key["name"].alias("key_name"),
        first_key["type"].alias("key_type"),
        "root_count",
        F.size(files).cast("int").alias("files"),
        F.aggregate(files, F.lit(0).cast("long"), lambda a, f: a + F.coalesce(f["rows"], F.lit(0).cast("long"))).alias("file_rows"),
    )
