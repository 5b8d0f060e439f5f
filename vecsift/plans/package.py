"""Immutable IVF index packages: build, open and audit.

A package is a folder::

    manifest.json                      written last; a folder without it is not an index
    roots/part-*.parquet               one row per root bucket
    centroids/part-*.parquet           one LVQ8 row per leaf
    postings/cid_bucket=NNNNNN/*.parquet

The manifest records the settings, the bucket offsets, the quantiser mean and
every object with its size and SHA-256.  Opening needs only the manifest and
the centroid table (one row per leaf); postings are read lazily, pruned to
the buckets and clusters a search probes.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import arrays
from ..operators import ivf, kmeans, lvq
from ..operators import manifests as mf
from ..session import quiet_writes
from ..sources import files, sinks
from ..sources.tables import SCHEMAS

FORMAT_VERSION = 1
METRIC = "cosine"
ENCODING = "lvq8"
MANIFEST = "manifest.json"
UNCHECKED_MANIFEST = "manifest.unchecked.json"

POSTINGS_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("cid", T.IntegerType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("step", T.DoubleType()),
        T.StructField("norm", T.DoubleType()),
        T.StructField("codes", T.BinaryType()),
        T.StructField("cid_bucket", T.IntegerType()),
    ]
)


def request(nlist: int, ntotal: int, dimension: int, key: tuple[str, str] = ("page_id", "long")) -> dict:
    """The build settings a package must match to be reused."""
    return {
        "metric": METRIC,
        "posting_encoding": ENCODING,
        "dimension": int(dimension),
        "nlist": int(nlist),
        "ntotal": int(ntotal),
        "key": key,
    }


def content_fingerprint(df: DataFrame, columns: list[str]) -> tuple[int, str]:
    """Row count and an order-independent fingerprint of a table's rows.

    Each row hashes to two 64-bit values; their sums modulo 2**64 (and the
    count) are independent of row order and partitioning, and change when any
    row is changed, added or removed, except with negligible probability.
    """
    row = F.to_json(F.struct(*[F.col(c) for c in columns]))
    h1 = F.xxhash64(row)
    h2 = F.xxhash64(F.concat(F.lit("~"), row))
    # Sums of 32-bit halves as decimals, which hold more rows than any table has.
    parts = []
    for h in (h1, h2):
        parts.append(F.sum(F.shiftrightunsigned(h, 32).cast("decimal(20,0)")))
        parts.append(F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF)).cast("decimal(20,0)")))
    agg = df.agg(F.count(F.lit(1)).alias("n"), *[p.alias(f"p{i}") for i, p in enumerate(parts)]).first()
    n = int(agg["n"])
    digest = hashlib.sha256(
        json.dumps([n] + [int(agg[f"p{i}"] or 0) for i in range(len(parts))]).encode()
    ).hexdigest()
    return n, digest


class IndexPackage:
    """An opened package: its manifest, decoded centroids and postings reader."""

    def __init__(self, spark: SparkSession, path: str, manifest: dict, centroid_rows: list):
        self.spark = spark
        self.path = path.rstrip("/")
        self.manifest = manifest
        index = manifest["index"]
        self.nlist = int(index["nlist"])
        self.ntotal = int(index["ntotal"])
        self.dimension = int(index["dimension"])
        self.offsets = [int(o) for o in manifest["hierarchy"]["cid-offsets"]]
        self.mu = np.asarray(manifest["quantizer"]["mean"], dtype=np.float64)
        rows = sorted(centroid_rows, key=lambda r: r["cid"])
        if [r["cid"] for r in rows] != list(range(self.nlist)):
            raise ValueError("centroid table does not hold one row per leaf")
        lo = np.asarray([r["lo"] for r in rows])
        step = np.asarray([r["step"] for r in rows])
        codes = arrays.binary_to_codes([bytes(r["codes"]) for r in rows], self.dimension)
        self.centroids = lvq.decode(self.mu, lo, step, codes)
        self._stored = (lo, step, np.asarray([r["norm"] for r in rows]), codes)
        # Leaf sizes, recorded at build time.
        self.leaf_rows = {int(r["cid"]): int(r["rows"]) for r in rows if r["rows"]}

    def layout(self) -> ivf.Layout:
        """The trained clusters, to place further vectors as this index would."""
        roots = self.spark.read.parquet(f"{self.path}/roots").orderBy("cid_bucket").collect()
        return ivf.Layout.stored(self.mu, self.offsets, np.array([r["centroid"] for r in roots], np.float64), *self._stored, self.centroids)

    @property
    def root_count(self) -> int:
        return len(self.offsets) - 1

    @property
    def default_nprobe(self) -> int:
        return ivf.default_nprobe(self.nlist)

    def postings(self, buckets: list[int] | None = None, cids: list[int] | None = None) -> DataFrame:
        """The posting table, pruned to the given buckets (folders) and clusters."""
        df = (
            self.spark.read.schema(POSTINGS_SCHEMA)
            .option("basePath", f"{self.path}/postings")
            .parquet(f"{self.path}/postings")
        )
        if buckets is not None:
            df = df.where(F.col("cid_bucket").isin([int(b) for b in buckets]))
        if cids is not None:
            df = df.where(F.col("cid").isin([int(c) for c in cids]))
        return df

    def assignment(self) -> DataFrame:
        """``page_id, cid, cid_bucket`` of every indexed vector."""
        return self.postings().select("page_id", "cid", "cid_bucket")


def open_package(spark: SparkSession, path: str) -> IndexPackage:
    """Open a package from its manifest; refuses unsupported or unnamed packages."""
    manifest = files.read_json(spark, f"{path.rstrip('/')}/{MANIFEST}")
    if manifest.get("format-version") != FORMAT_VERSION:
        raise ValueError(f"unsupported package format: {manifest.get('format-version')}")
    if not manifest.get("package-uuid"):
        raise ValueError("package has no uuid")
    centroid_rows = spark.read.parquet(f"{path.rstrip('/')}/centroids").collect()
    return IndexPackage(spark, path, manifest, centroid_rows)


def posting_file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Per posting file, from its rows: ``path, cid_bucket, min_cid, max_cid, rows``."""
    root = files.qualified(spark, path).rstrip("/") + "/"
    df = (
        spark.read.schema(POSTINGS_SCHEMA)
        .option("basePath", f"{path.rstrip('/')}/postings")
        .parquet(f"{path.rstrip('/')}/postings")
    )
    return (
        df.select("cid", "cid_bucket", F.col("_metadata.file_path").alias("_file"))
        .groupBy("_file", "cid_bucket")
        .agg(F.min("cid").alias("min_cid"), F.max("cid").alias("max_cid"), F.count(F.lit(1)).alias("rows"))
        .select(
            F.expr(f"substring(_file, {len(root) + 1})").alias("path"),
            "cid_bucket",
            "min_cid",
            "max_cid",
            "rows",
        )
    )


def build_package(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    nlist: int,
    *,
    rounds: int = kmeans.DEFAULT_ROUNDS,
    fingerprint: str | None = None,
    encoder_spec: dict | None = None,
    until: int | None = None,
) -> IndexPackage:
    """Build a new package at ``path`` from ``page_id, embedding`` unit vectors.

    ``source`` should be a written table; it is read once per training round.
    """
    if files.exists(spark, path):
        raise FileExistsError(f"refusing to overwrite an existing index at {path}")
    layout = ivf.train_layout(source, nlist, rounds=rounds)
    return write_package(
        spark, source, ivf.encode_postings(source, layout), layout, path, fingerprint=fingerprint, encoder_spec=encoder_spec, until=until
    )


def refresh_package(old: IndexPackage, source: DataFrame, changed: DataFrame, path: str, until: int) -> IndexPackage:
    """A new package at ``path`` that holds ``source``, in the clusters of ``old``, which stays as it is.

    ``changed`` lists the ``page_id`` of vectors that are new or differ from the old ones.  Only these are
    placed and quantised; the postings of the other pages of ``source`` are taken over.
    """
    layout = old.layout()
    kept = old.postings().join(source.select("page_id"), "page_id", "left_semi").join(changed, "page_id", "left_anti")
    fresh = ivf.encode_postings(source.join(changed, "page_id", "left_semi"), layout)
    return write_package(old.spark, source, kept.unionByName(fresh), layout, path, until=until)


def write_package(
    spark: SparkSession,
    source: DataFrame,
    postings: DataFrame,
    layout: ivf.Layout,
    path: str,
    *,
    fingerprint: str | None = None,
    encoder_spec: dict | None = None,
    until: int | None = None,
) -> IndexPackage:
    """Write postings and clusters as a package and open it.

    Refuses an existing path.  The manifest gets its name, which makes the folder an index, only after the
    package has been audited against ``source``; any problem fails the build and leaves no index behind.
    ``until`` records up to which time (microseconds since 1970) the source's deliveries are in.
    """
    path = path.rstrip("/")
    if files.exists(spark, path):
        raise FileExistsError(f"refusing to overwrite an existing index at {path}")
    quiet_writes(spark)
    ntotal = source.count()
    first = source.select(F.size("embedding").alias("d")).first()
    dimension = int(first["d"]) if first else 0
    sinks.write_postings(postings, f"{path}/postings", ntotal)

    bucket_rows = {
        int(r["cid_bucket"]): int(r["n"])
        for r in spark.read.schema(POSTINGS_SCHEMA).parquet(f"{path}/postings")
        .groupBy("cid_bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    for b in range(layout.root_count):
        if b not in bucket_rows:
            # An empty bucket still gets a (row-less) file, so every bucket has one.
            empty = spark.createDataFrame([], POSTINGS_SCHEMA).drop("cid_bucket")
            empty.coalesce(1).write.option("compression", "zstd").parquet(
                f"{path}/postings/cid_bucket={b:0{sinks.BUCKET_DIGITS}d}"
            )

    # Roots and centroids hold one row per bucket and per leaf: small, one file each.
    root_rows = [
        (b, layout.offsets[b], layout.offsets[b + 1] - 1, layout.offsets[b + 1] - layout.offsets[b],
         int(bucket_rows.get(b, 0)), [float(v) for v in layout.roots[b]])
        for b in range(layout.root_count)
    ]
    spark.createDataFrame(
        root_rows, "cid_bucket int, first_cid int, last_cid int, leaves int, rows long, centroid array<float>"
    ).coalesce(1).write.option("compression", "zstd").parquet(f"{path}/roots")
    # Leaf sizes are kept with the centroids, so that searches can split large leaves without counting them.
    counted = spark.read.schema(POSTINGS_SCHEMA).parquet(f"{path}/postings").groupBy("cid").count().collect()
    leaf_rows = {r["cid"]: r["count"] for r in counted}
    cent_rows = [
        (c, int(layout.bucket_of(np.asarray([c]))[0]), float(layout.centroid_lo[c]), float(layout.centroid_step[c]),
         float(layout.centroid_norm[c]), bytes(layout.centroid_codes[c].tobytes()), leaf_rows.get(c, 0))
        for c in range(layout.nlist)
    ]
    spark.createDataFrame(
        cent_rows, "cid int, cid_bucket int, lo double, step double, norm double, codes binary, rows long"
    ).coalesce(1).write.option("compression", "zstd").parquet(f"{path}/centroids")

    objects = {r["path"]: (int(r["size"]), r["sha256"]) for r in sinks.describe_objects(spark, path).collect()}
    stats = posting_file_stats(spark, path).collect()
    stat_by_path = {r["path"]: r for r in stats}
    file_entries = []
    for obj_path in sorted(p for p in objects if p.startswith("postings/")):
        size, sha = objects[obj_path]
        bucket = int(obj_path.split("cid_bucket=")[1].split("/")[0])
        st = stat_by_path.get(obj_path)
        file_entries.append(
            {
                "path": obj_path,
                "cid-bucket": bucket,
                "min-cid": int(st["min_cid"]) if st else layout.offsets[bucket],
                "max-cid": int(st["max_cid"]) if st else layout.offsets[bucket],
                "rows": int(st["rows"]) if st else 0,
                "size": size,
                "sha256": sha,
            }
        )

    def described(prefix: str) -> list[dict]:
        return [
            {"path": p, "size": objects[p][0], "sha256": objects[p][1]} for p in sorted(objects) if p.startswith(prefix)
        ]

    manifest = {
        "format-version": FORMAT_VERSION,
        "package-uuid": str(uuid.uuid4()),
        "built-at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "index": {
            "metric": METRIC,
            "posting-encoding": ENCODING,
            "dimension": dimension,
            "nlist": layout.nlist,
            "ntotal": ntotal,
            "source-key-fields": [{"name": "page_id", "type": "long"}],
        },
        "hierarchy": {
            "root-count": layout.root_count,
            "cid-offsets": layout.offsets,
            "centroid-encoding": ENCODING,
            "roots": described("roots/"),
            "centroids": described("centroids/"),
        },
        "quantizer": {"mean": [float(v) for v in layout.mu]},
        "postings": {"files": file_entries},
        "source": {"rows": ntotal, "fingerprint": fingerprint, "until": until},
        "encoder": encoder_spec,
    }
    files.write_json(spark, f"{path}/{UNCHECKED_MANIFEST}", manifest)
    audit_package(spark, path, source, request(layout.nlist, ntotal, dimension), strict=True, manifest_name=UNCHECKED_MANIFEST)
    if not files.rename(spark, f"{path}/{UNCHECKED_MANIFEST}", f"{path}/{MANIFEST}"):
        raise RuntimeError(f"cannot name the manifest of {path}")
    return open_package(spark, path)


# --- manifests as table rows -------------------------------------------------


def manifest_row(manifest_path: str, manifest: dict) -> tuple:
    """A package manifest as one row of the ``index_manifests`` table schema."""
    index = manifest.get("index", {})
    hierarchy = manifest.get("hierarchy", {})
    files_ = [
        (f.get("path"), f.get("cid-bucket"), f.get("min-cid"), f.get("max-cid"), f.get("rows"), f.get("size"), f.get("sha256"))
        for f in manifest.get("postings", {}).get("files", [])
    ]
    built = manifest.get("built-at")
    return (
        manifest_path,
        manifest.get("format-version"),
        manifest.get("package-uuid"),
        index.get("metric"),
        index.get("posting-encoding"),
        index.get("dimension"),
        index.get("nlist"),
        index.get("ntotal"),
        [(k.get("name"), k.get("type")) for k in index.get("source-key-fields", [])],
        hierarchy.get("root-count"),
        hierarchy.get("cid-offsets"),
        hierarchy.get("centroid-encoding"),
        files_,
        dt.datetime.fromisoformat(built) if built else dt.datetime.now(dt.timezone.utc),
    )


def manifests_table(spark: SparkSession, manifest_paths: list[str]) -> DataFrame:
    """Read package manifests into the ``index_manifests`` table schema."""
    rows = []
    for p in manifest_paths:
        try:
            rows.append(manifest_row(p, files.read_json(spark, p)))
        except (ValueError, KeyError):
            continue
    return spark.createDataFrame(rows, SCHEMAS["index_manifests"])


def find_manifests(spark: SparkSession, warehouse: str) -> list[str]:
    return files.list_files(spark, warehouse, MANIFEST)


def find_reusable(spark: SparkSession, warehouse: str, req: dict) -> tuple[str, bool] | None:
    """The first version-1 package with a uuid below ``warehouse`` (path order),
    and whether it matches ``req``."""
    paths = find_manifests(spark, warehouse)
    if not paths:
        return None
    rows = mf.first_reusable(manifests_table(spark, paths), req).collect()
    if not rows:
        return None
    return rows[0]["manifest_path"], bool(rows[0]["matches"])


# --- audit ------------------------------------------------------------------


def audit_package(spark: SparkSession, path: str, source: DataFrame, req: dict, strict: bool = False,
                  manifest_name: str = MANIFEST) -> DataFrame:
    """``package, problem, count`` for every problem of a package against its source.

    All objects, those of roots and centroids too, are checked against the manifest (missing, size, checksum); only
    intact posting files are read for row and key checks; settings are
    compared with ``req``; the manifest's own structure is audited too.
    With ``strict``, any problem fails the job.
    """
    path = path.rstrip("/")
    manifest_path = f"{path}/{manifest_name}"
    manifest = files.read_json(spark, manifest_path)
    entries = manifest.get("postings", {}).get("files", [])
    hierarchy = manifest.get("hierarchy", {})
    clusters = [*hierarchy.get("roots", []), *hierarchy.get("centroids", [])]
    recorded = spark.createDataFrame(
        [(e["path"], int(e["size"]), e["sha256"], e.get("rows")) for e in [*entries, *clusters]],
        "path string, m_size long, m_sha string, m_rows long",
    )
    objects = sinks.describe_objects(spark, path)
    checked = recorded.join(objects, "path", "left").cache()
    problems = [
        checked.where(F.col("size").isNull()).agg(F.count(F.lit(1)).alias("count")).withColumn("problem", F.lit("missing_file")),
        checked.where(F.col("size").isNotNull() & (F.col("size") != F.col("m_size")))
        .agg(F.count(F.lit(1)).alias("count")).withColumn("problem", F.lit("size_mismatch")),
        checked.where(F.col("size").isNotNull() & (F.col("sha256") != F.col("m_sha")))
        .agg(F.count(F.lit(1)).alias("count")).withColumn("problem", F.lit("checksum_mismatch")),
    ]
    present = [r["path"] for r in checked.where(F.col("size").isNotNull() & F.col("m_rows").isNotNull()).select("path").collect()]
    intact = checked.where((F.col("size") == F.col("m_size")) & (F.col("sha256") == F.col("m_sha"))).count()
    spark_rows = []
    if present:
        # Damaged files are skipped rather than failing the audit; the
        # checksum check above already names them.
        postings = (
            spark.read.schema(POSTINGS_SCHEMA)
            .option("ignoreCorruptFiles", "true")
            .option("basePath", f"{path}/postings")
            .parquet(*[f"{path}/{p}" for p in present])
        )
        root = files.qualified(spark, path).rstrip("/") + "/"
        per_file = postings.groupBy(F.expr(f"substring(_metadata.file_path, {len(root) + 1})").alias("path")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        problems.append(
            recorded.join(per_file, "path", "left").where(F.coalesce(F.col("rows"), F.lit(0)) != F.col("m_rows"))
            .join(checked.where(F.col("size").isNotNull()).select("path"), "path")
            .agg(F.count(F.lit(1)).alias("count")).withColumn("problem", F.lit("file_rows_mismatch"))
        )
        keys = postings.select("page_id")
    else:
        keys = spark.createDataFrame([], "page_id long")
    key_counts = keys.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"))
    src_keys = source.select("page_id")
    problems += [
        key_counts.where(F.col("n") > 1).agg(F.count(F.lit(1)).alias("count")).withColumn("problem", F.lit("duplicate_key")),
        src_keys.join(key_counts, "page_id", "left_anti").agg(F.count(F.lit(1)).alias("count")).withColumn("problem", F.lit("missing_key")),
        key_counts.join(src_keys, "page_id", "left_anti").agg(F.count(F.lit(1)).alias("count")).withColumn("problem", F.lit("extra_key")),
    ]
    ntotal = int(manifest.get("index", {}).get("ntotal", -1))
    total_rows = keys.count() if intact == len(entries) + len(clusters) else None
    src_rows = source.count()
    if ntotal != src_rows or (total_rows is not None and total_rows != ntotal):
        spark_rows.append(("ntotal_mismatch", 1))
    table = manifests_table(spark, [manifest_path])
    settings = table.select(
        F.size(mf.setting_mismatches(table, {k: v for k, v in req.items() if k != "ntotal"})).alias("n")
    ).first()["n"]
    if settings:
        spark_rows.append(("setting_mismatch", int(settings)))
    structural = mf.problem_entries(table).select("problem", F.col("entries").alias("count"))
    found = structural
    for df in problems:
        found = found.unionByName(df.select("problem", "count"))
    if spark_rows:
        found = found.unionByName(spark.createDataFrame(spark_rows, "problem string, count long"))
    result = found.where(F.col("count") > 0).select(F.lit(path).alias("package"), "problem", "count")
    # A few rows per package.
    rows = result.collect()
    if strict and rows:
        raise RuntimeError(f"index at {path} failed its audit: {[(r['problem'], r['count']) for r in rows]}")
    return spark.createDataFrame(rows, "package string, problem string, count long")
