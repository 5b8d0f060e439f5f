"""Index jobs: build, inspect, quantise and audit IVF packages and manifests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_instant
from ..operators import ivf, kmeans, lvq
from ..operators import manifests as mf
from ..operators import vectors as vec_ops
from ..session import fresh_folder, materialize
from ..sources import files, sinks
from ..sources.tables import read_table
from . import package as pkg
from .workspace import Workspace

# Leaf count of the full-size published build; cached packages are checked against it.
PUBLISHED_NLIST = 4096

NEW_VECTOR_CUTOFF = "2026-03-16 00:00:00"


def build_ivf_index(spark: SparkSession, tables_dir: str, nlist: int | None = None) -> DataFrame:
    """Build (or reuse) the IVF index over the index source; ``page_id, cid, cid_bucket``."""
    return Workspace(spark, tables_dir).index(nlist).assignment()


def train_cosine_centroids(spark: SparkSession, tables_dir: str, nlist: int | None = None,
                           rounds: int = kmeans.DEFAULT_ROUNDS) -> DataFrame:
    """Flat spherical k-means over the index source: ``cid, centroid, rows``."""
    ws = Workspace(spark, tables_dir)
    source = ws.index_source()
    from .workspace import default_nlist

    nlist = nlist or default_nlist(source.count())
    centres, _ = kmeans.train(source, nlist, rounds=rounds)
    counts = kmeans.assign(source, centres).groupBy("cid").agg(F.count(F.lit(1)).alias("rows"))
    table = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centres)], "cid int, centroid array<float>"
    )
    return table.join(counts, "cid", "left").select(
        "cid", "centroid", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def build_cluster_hierarchy(spark: SparkSession, tables_dir: str, nlist: int | None = None) -> DataFrame:
    """Root buckets of the index: leaf range, leaf count and source rows each."""
    package = Workspace(spark, tables_dir).index(nlist)
    rows = package.postings().groupBy("cid_bucket").agg(F.count(F.lit(1)).alias("rows"))
    offsets = package.offsets
    ranges = spark.createDataFrame(
        [(b, offsets[b], offsets[b + 1] - 1, offsets[b + 1] - offsets[b]) for b in range(package.root_count)],
        "cid_bucket int, first_cid int, last_cid int, leaves int",
    )
    return ranges.join(rows, "cid_bucket", "left").select(
        "cid_bucket", "first_cid", "last_cid", "leaves", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def assign_clusters(spark: SparkSession, tables_dir: str, nlist: int | None = None) -> DataFrame:
    """Each index-source vector's nearest decoded leaf centroid and bucket."""
    ws = Workspace(spark, tables_dir)
    package = ws.index(nlist)
    return ivf.assign_leaves(ws.index_source(), package.centroids, package.offsets)


def assign_new_vectors(spark: SparkSession, tables_dir: str, cutoff: str = NEW_VECTOR_CUTOFF,
                       nlist: int | None = None) -> DataFrame:
    """Vectors delivered after an index was trained, placed into its leaves."""
    ws = Workspace(spark, tables_dir)
    package = index_until(ws, cutoff, nlist)
    current = ws.current_vectors().where(
        (F.col("model") == F.lit(vec_ops.INDEX_MODEL)) & (F.col("embedded_at") > utc_instant(cutoff))
    )
    fresh = vec_ops.l2_normalize(current.select("page_id", "embedding"))
    return ivf.assign_leaves(fresh, package.centroids, package.offsets)


def refresh_index(spark: SparkSession, old: pkg.IndexPackage, current: DataFrame, path: str) -> pkg.IndexPackage:
    """Bring an index up to date with ``current`` (``page_id, embedding, embedded_at``) without training anew.

    Pages that the old index lacks are added, those embedded after its recorded time are replaced, and pages
    without a current vector go.  The new version is written to ``path``; the old one stays as it is.  If
    nothing changed, the old version is returned and nothing is written.
    """
    source = vec_ops.l2_normalize(current.select("page_id", "embedding"))
    placed = materialize(page_changes(old, current))
    changed = placed.where(F.col("change") != F.lit("kept")).select("page_id")
    if changed.isEmpty() and placed.count() == old.ntotal:
        return old
    latest = current.agg(F.max(F.unix_micros("embedded_at"))).first()[0]
    staged = f"{path}.vectors"
    sinks.write_vectors(source, staged)
    written = spark.read.parquet(staged)
    sinks.require_vectors(written)
    package = pkg.refresh_package(old, written, changed, path, until=latest)
    files.delete_own(spark, staged)
    return package


def page_changes(old: pkg.IndexPackage, current: DataFrame) -> DataFrame:
    """``page_id, change`` of every current vector: ``added``, ``replaced`` or ``kept`` since the old index."""
    late = F.unix_micros("embedded_at") > F.lit(old.manifest["source"]["until"])
    change = F.when(F.col("_old").isNull(), "added").when(late, "replaced").otherwise("kept")
    known = old.postings().select("page_id", F.lit(True).alias("_old"))
    return current.select("page_id", "embedded_at").join(known, "page_id", "left").select("page_id", change.alias("change"))


def refresh_search_index(spark: SparkSession, tables_dir: str, cutoff: str = NEW_VECTOR_CUTOFF, nlist: int | None = None) -> DataFrame:
    """An index of the vectors delivered until ``cutoff``, brought up to date: where each page lies and why."""
    ws = Workspace(spark, tables_dir)
    old = index_until(ws, cutoff, nlist)
    current = materialize(ws.current_vectors().where(F.col("model") == F.lit(vec_ops.INDEX_MODEL)))
    package = refresh_index(spark, old, current, fresh_folder(spark, "refreshed-index"))
    return package.assignment().join(page_changes(old, current), "page_id")


def index_until(ws: Workspace, cutoff: str, nlist: int | None = None) -> pkg.IndexPackage:
    """The index over the vectors that were current at ``cutoff``."""
    label = "until-" + cutoff.replace(" ", "T").replace(":", "")
    until = ws.spark.range(1).select(F.unix_micros(utc_instant(cutoff))).first()[0]
    return ws.index(nlist, source=ws.index_source_before(cutoff), label=label, until=until)


def quantize_vectors_lvq8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LVQ8 codes of every index-source vector, relative to the index's mean vector."""
    ws = Workspace(spark, tables_dir)
    package = ws.index()
    return lvq.quantize(ws.index_source(), package.mu)


def dequantize_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index postings decoded to float vectors, with their largest error."""
    ws = Workspace(spark, tables_dir)
    package = ws.index()
    return lvq.dequantize(package.postings(), package.mu, source=ws.index_source())


def quantization_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row summarising LVQ8 error over the whole index source."""
    ws = Workspace(spark, tables_dir)
    package = ws.index()
    errors = lvq.error_rows(ws.index_source(), package.mu)
    return errors.agg(
        F.count(F.lit(1)).alias("pages"),
        F.avg("max_error").alias("mean_error"),
        F.max("max_error").alias("max_error"),
        F.max("step").alias("max_step"),
        F.count_if(F.col("max_error") > F.col("step") / 2 + F.lit(1e-6)).alias("violations"),
        F.max("distance_error").alias("max_distance_error"),
    )


def posting_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per posting file of the index, from its rows: bucket, cluster range, rows."""
    package = Workspace(spark, tables_dir).index()
    return pkg.posting_file_stats(spark, package.path)


def write_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket folder of the written postings: files, rows and cluster range."""
    stats = posting_file_stats(spark, tables_dir)
    return stats.groupBy("cid_bucket").agg(
        F.count(F.lit(1)).cast("int").alias("files"),
        F.sum("rows").alias("rows"),
        F.min("min_cid").alias("min_cid"),
        F.max("max_cid").alias("max_cid"),
    )


def cluster_population_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per leaf (empty leaves included) and per bucket, with shares."""
    package = Workspace(spark, tables_dir).index()
    counts = package.postings().groupBy("cid").agg(F.count(F.lit(1)).alias("rows"))
    offsets = package.offsets
    leaves = spark.createDataFrame(
        [(c, int(np.searchsorted(offsets, c, side="right") - 1)) for c in range(package.nlist)],
        "cid int, cid_bucket int",
    )
    per_leaf = leaves.join(counts, "cid", "left").select(
        "cid", "cid_bucket", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )
    per_bucket = per_leaf.groupBy("cid_bucket").agg(F.sum("rows").alias("bucket_rows"))
    return per_leaf.join(per_bucket, "cid_bucket").select(
        "cid", "cid_bucket", "rows", "bucket_rows", (F.col("rows") / F.lit(package.ntotal)).alias("share")
    )


# --- stored manifests --------------------------------------------------------


def _manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_manifests")


def check_manifest_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structural problems of every stored manifest."""
    return mf.problem_entries(_manifests(spark, tables_dir))


def _build_request(spark: SparkSession, tables_dir: str, nlist: int) -> dict:
    ws = Workspace(spark, tables_dir)
    source = ws.index_source()
    dimension = ws.specs().where(F.col("model") == F.lit(vec_ops.INDEX_MODEL)).select("dimension").first()[0]
    return pkg.request(nlist, source.count(), int(dimension))


def validate_cached_package(spark: SparkSession, tables_dir: str, nlist: int = PUBLISHED_NLIST) -> DataFrame:
    """Whether each stored package matches the build request, naming differing fields."""
    req = _build_request(spark, tables_dir, nlist)
    return mf.reuse_check(_manifests(spark, tables_dir), req)


def find_published_package(spark: SparkSession, tables_dir: str, nlist: int = PUBLISHED_NLIST) -> DataFrame:
    """The package a restarted build would reuse, and whether it matches."""
    req = _build_request(spark, tables_dir, nlist)
    return mf.first_reusable(_manifests(spark, tables_dir), req)


def index_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting bytes, rows and compression of every stored manifest."""
    return mf.size_report(_manifests(spark, tables_dir))


def open_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored manifest's settings, or why it cannot be opened."""
    return mf.open_report(_manifests(spark, tables_dir))


def describe_index_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of the built index package with its size and SHA-256."""
    package = Workspace(spark, tables_dir).index()
    return sinks.describe_objects(spark, package.path)


# --- reference SQL (DuckDB, over the input tables as views) --------------------

MANIFEST_PROBLEMS_SQL = """
WITH m AS (
  SELECT manifest_path, format_version, package_uuid, nlist, ntotal, root_count,
         coalesce(cid_offsets, []) AS o, coalesce(files, []) AS f,
         cid_offsets IS NOT NULL AND root_count IS NOT NULL AND len(coalesce(cid_offsets, [])) = root_count + 1 AS len_ok
  FROM index_manifests
), checks AS (
  SELECT manifest_path, 'unsupported_version' AS problem, format_version IS DISTINCT FROM 1 AS found, 1 AS entries FROM m
  UNION ALL SELECT manifest_path, 'no_uuid', package_uuid IS NULL OR package_uuid = '', 1 FROM m
  UNION ALL SELECT manifest_path, 'offsets_length', NOT len_ok, 1 FROM m
  UNION ALL SELECT manifest_path, 'offsets_bounds', len(o) = 0 OR o[1] <> 0 OR o[len(o)] IS DISTINCT FROM nlist, 1 FROM m
  UNION ALL SELECT manifest_path, 'offsets_not_rising', n > 0, n FROM (
    SELECT manifest_path, len(list_filter(range(1, greatest(len(o), 1)), lambda b: o[b + 1] <= o[b])) AS n FROM m)
  UNION ALL SELECT manifest_path, 'rows_sum', coalesce(list_sum(list_transform(f, lambda x: coalesce(x.rows, 0))), 0) IS DISTINCT FROM ntotal, 1 FROM m
  UNION ALL SELECT manifest_path, 'bucket_without_file', len_ok AND n > 0, n FROM (
    SELECT manifest_path, len_ok, CASE WHEN root_count > 0 THEN len(list_filter(range(0, root_count),
      lambda b: NOT list_contains(list_transform(f, lambda x: x.cid_bucket), b))) ELSE 0 END AS n FROM m)
  UNION ALL SELECT manifest_path, 'file_bucket_out_of_range', len_ok AND n > 0, n FROM (
    SELECT manifest_path, len_ok, len(list_filter(f, lambda x: x.cid_bucket IS NULL OR x.cid_bucket < 0 OR x.cid_bucket >= root_count)) AS n FROM m)
  UNION ALL SELECT manifest_path, 'cid_out_of_bucket', len_ok AND n > 0, n FROM (
    SELECT manifest_path, len_ok, len(list_filter(f, lambda x: coalesce(x.min_cid > x.max_cid
      OR x.min_cid < o[x.cid_bucket + 1] OR x.max_cid >= o[x.cid_bucket + 2], false))) AS n FROM m)
)
SELECT manifest_path, problem, CAST(entries AS BIGINT) AS entries FROM checks WHERE found
"""

_SQL_REQUEST_ROWS = """
(SELECT count(*) FROM (
  SELECT page_id FROM (
    SELECT * FROM (
      SELECT DISTINCT v.page_id, v.embedded_at, v.embedding FROM page_vectors v JOIN encoder_specs s USING (model)
      WHERE v.model = 'enc-a' AND v.embedding IS NOT NULL AND len(v.embedding) = s.dimension
        AND NOT coalesce(list_bool_or(list_transform(v.embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))), false)
    ) QUALIFY embedded_at = max(embedded_at) OVER (PARTITION BY page_id)
  ) GROUP BY page_id HAVING count(*) = 1
))
"""

_INDEX_SOURCE_SQL = """
SELECT page_id, list_transform(embedding, lambda x: CAST(CAST(x AS DOUBLE) / greatest(n, 1e-12) AS FLOAT)) AS embedding
FROM (
  SELECT *, sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS n
  FROM (
    SELECT * FROM (
      SELECT DISTINCT v.page_id, v.embedded_at, v.embedding FROM page_vectors v JOIN encoder_specs s USING (model)
      WHERE v.model = 'enc-a' AND v.embedding IS NOT NULL AND len(v.embedding) = s.dimension
        AND NOT coalesce(list_bool_or(list_transform(v.embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))), false)
    ) QUALIFY embedded_at = max(embedded_at) OVER (PARTITION BY page_id)
  ) QUALIFY count(*) OVER (PARTITION BY page_id) = 1
)
"""

_SQL_MISMATCHED = f"""
list_filter([
  CASE WHEN metric IS DISTINCT FROM 'cosine' THEN 'metric' END,
  CASE WHEN posting_encoding IS DISTINCT FROM 'lvq8' THEN 'posting_encoding' END,
  CASE WHEN dimension IS DISTINCT FROM 384 THEN 'dimension' END,
  CASE WHEN nlist IS DISTINCT FROM 4096 THEN 'nlist' END,
  CASE WHEN ntotal IS DISTINCT FROM {_SQL_REQUEST_ROWS} THEN 'ntotal' END,
  CASE WHEN key_fields IS DISTINCT FROM [{{'name': 'page_id', 'type': 'long'}}] THEN 'key_fields' END
], lambda x: x IS NOT NULL)
"""

CACHED_PACKAGE_CHECK_SQL = f"""
SELECT manifest_path, len(m) = 0 AS matches, m AS mismatched
FROM (SELECT manifest_path, {_SQL_MISMATCHED} AS m FROM index_manifests)
"""

FIRST_REUSABLE_PACKAGE_SQL = f"""
SELECT manifest_path, package_uuid, len({_SQL_MISMATCHED}) = 0 AS matches
FROM index_manifests
WHERE format_version = 1 AND package_uuid IS NOT NULL AND package_uuid <> ''
ORDER BY manifest_path LIMIT 1
"""

INDEX_SIZE_SQL = """
SELECT manifest_path, CAST(len(f) AS INTEGER) AS files, r AS posting_rows, b AS posting_bytes,
  CASE WHEN r <> 0 THEN b / r END AS bytes_per_row,
  list_min(list_transform(f, lambda x: x.rows)) AS min_file_rows,
  list_max(list_transform(f, lambda x: x.rows)) AS max_file_rows,
  ntotal * dimension * 4 AS raw_bytes,
  CASE WHEN b <> 0 THEN (ntotal * dimension * 4) / b END AS ratio
FROM (SELECT *, coalesce(files, []) AS f,
        CAST(coalesce(list_sum(list_transform(coalesce(files, []), lambda x: coalesce(x.rows, 0))), 0) AS BIGINT) AS r,
        CAST(coalesce(list_sum(list_transform(coalesce(files, []), lambda x: coalesce(x.size, 0))), 0) AS BIGINT) AS b
      FROM index_manifests)
"""

OPEN_INDEX_SQL = """
SELECT manifest_path,
  CASE WHEN format_version IS DISTINCT FROM 1 THEN 'unsupported_version'
       WHEN package_uuid IS NULL OR package_uuid = '' THEN 'no_uuid' ELSE 'ok' END AS status,
  metric, dimension, nlist, ntotal, key_fields[1].name AS key_name, key_fields[1].type AS key_type, root_count,
  CAST(len(coalesce(files, [])) AS INTEGER) AS files,
  CAST(coalesce(list_sum(list_transform(coalesce(files, []), lambda x: coalesce(x.rows, 0))), 0) AS BIGINT) AS file_rows
FROM index_manifests
"""

_SQL_LVQ = """
WITH src AS ({source}),
e AS (SELECT page_id, embedding, generate_subscripts(embedding, 1) AS j, unnest(embedding) AS x FROM src),
mu AS (SELECT list(m ORDER BY j) AS mu FROM (SELECT j, avg(CAST(x AS DOUBLE)) AS m FROM e GROUP BY j)),
r AS (
  SELECT page_id, embedding AS x, mu.mu AS mu,
         list_transform(range(1, len(embedding) + 1), lambda i: CAST(embedding[i] AS DOUBLE) - mu.mu[i]) AS r
  FROM src CROSS JOIN mu
),
q AS (
  SELECT page_id, x, mu, r, list_min(r) AS lo, (list_max(r) - list_min(r)) / 255 AS step FROM r
),
c AS (
  SELECT page_id, x, mu, lo, step,
    list_transform(r, lambda v: CASE WHEN step > 0 THEN least(greatest(floor((v - lo) / step + 0.5), 0), 255) ELSE 0 END) AS codes
  FROM q
),
y AS (
  SELECT page_id, x, lo, step,
    list_transform(range(1, len(codes) + 1), lambda i: mu[i] + lo + step * codes[i]) AS y
  FROM c
)
SELECT page_id, x, y, step,
  list_max(list_transform(range(1, len(y) + 1), lambda i: abs(y[i] - CAST(x[i] AS DOUBLE)))) AS max_error,
  sqrt(list_sum(list_transform(y, lambda v: v * v))) AS norm
FROM y
"""


def _lvq_sql(source_sql: str) -> str:
    return _SQL_LVQ.format(source=source_sql)


DEQUANTIZED_POSTINGS_SQL = f"""
SELECT page_id, CAST(y AS FLOAT[]) AS embedding, max_error FROM ({_lvq_sql(_INDEX_SOURCE_SQL)})
"""

QUANTIZATION_ERROR_SQL = f"""
SELECT count(*) AS pages, avg(max_error) AS mean_error, max(max_error) AS max_error, max(step) AS max_step,
  count(*) FILTER (WHERE max_error > step / 2 + 1e-6) AS violations,
  max(abs(list_sum(list_transform(x, lambda v: CAST(v AS DOUBLE) * CAST(v AS DOUBLE)))
      - list_sum(list_transform(range(1, len(y) + 1), lambda i: CAST(x[i] AS DOUBLE) * y[i])) / greatest(norm, 1e-12)))
    AS max_distance_error
FROM ({_lvq_sql(_INDEX_SOURCE_SQL)})
"""
