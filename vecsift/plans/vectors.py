"""Vector jobs: validation, health, normalisation, the current table, encoders.

Reads ``page_vectors``, ``encoder_output`` and ``encoder_specs`` from a tables
folder.  Expected values taken from ``encoder_specs`` (one row per encoder,
a table that does not grow) are read on the driver and compared as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vectors as vx
from ..operators import vectors as vec_ops
from ..session import fresh_folder
from ..sources.tables import read_table
from . import tables as vt
from .workspace import Workspace

INDEX_MODEL = vec_ops.INDEX_MODEL
SECOND_MODEL = "enc-b"

# Fields of an encoder spec that must agree for its vectors to be comparable.
SPEC_FIELDS = [
    "repository", "revision", "runtime", "onnx_file", "onnx_sha256",
    "dimension", "max_length", "pooling", "normalize", "input_template",
]


def _vectors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "page_vectors"), read_table(spark, tables_dir, "encoder_specs")


def validate_vectors(spark: SparkSession, tables_dir: str, quarantine: str | None = None,
                     strict: bool = False) -> DataFrame:
    """A status for every stored vector row; rejected rows go to ``quarantine``
    (a fresh folder below the work folder by default) with their status.

    With ``strict``, any rejected row fails the job.
    """
    vectors, specs = _vectors(spark, tables_dir)
    statuses = vec_ops.vector_statuses(vectors, specs)
    quarantine = quarantine or fresh_folder(spark, "quarantined-vectors")
    if quarantine:
        statuses.where(F.col("status") != F.lit("ok")).write.mode("errorifexists").parquet(quarantine)
    if strict:
        message = F.concat(F.lit("rejected vector for page "), F.col("page_id").cast("string"), F.lit(": "), F.col("status"))
        statuses = statuses.withColumn(
            "status", F.when(F.col("status") == F.lit("ok"), F.col("status")).otherwise(F.raise_error(message).cast("string"))
        )
    return statuses.select("page_id", "model", "embedded_at", "status")


def vector_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and pages per model and validation outcome, unit-length split out."""
    vectors, specs = _vectors(spark, tables_dir)
    return vec_ops.health_report(vectors, specs)


def l2_normalize_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every finite stored vector scaled to unit length."""
    vectors, _ = _vectors(spark, tables_dir)
    return vec_ops.l2_normalize(vec_ops.finite_vectors(vectors)).select("page_id", "model", "embedded_at", "embedding")


def latest_vectors_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge all deliveries into a current vector table and return its rows.

    ``table_path`` names the current-vector table to upsert into (a fresh one
    below the work folder by default).  Merging the same deliveries again
    leaves it unchanged.
    """
    vectors, specs = _vectors(spark, tables_dir)
    table = vt.CurrentVectors(spark, table_path or fresh_folder(spark, "current-vectors"))
    table.upsert(vectors, specs)
    return table.current()


def compare_encoder_versions(spark: SparkSession, tables_dir: str, tolerance: float | None = None) -> DataFrame:
    """Per page, how far the second encoder's current vector is from the first's."""
    ws = Workspace(spark, tables_dir)
    current = ws.current_vectors()
    if tolerance is None:
        tolerance = float(
            ws.specs().where(F.col("model") == F.lit(INDEX_MODEL)).select("probe_max_abs_error").first()[0]
        )
    expected = current.where(F.col("model") == F.lit(INDEX_MODEL))
    actual = current.where(F.col("model") == F.lit(SECOND_MODEL))
    return vec_ops.compare_versions(expected, actual, tolerance)


def write_index_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written index source: one unit ``enc-a`` vector per page."""
    return Workspace(spark, tables_dir).index_source().select("page_id", "embedding")


def mean_pool_token_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's token states pooled by the mask-weighted mean."""
    states = read_table(spark, tables_dir, "encoder_output")
    return vec_ops.pooled_as_float(vec_ops.mean_pool(states))


def tokenstates_to_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token states pooled, normalised and validated into finished embeddings."""
    states = read_table(spark, tables_dir, "encoder_output")
    specs = read_table(spark, tables_dir, "encoder_specs")
    return vec_ops.states_to_vectors(states, specs)


def _spec_of(specs: DataFrame, model: str) -> dict:
    row = specs.where(F.col("model") == F.lit(model)).first()
    if row is None:
        raise ValueError(f"no encoder spec for {model}")
    return row.asDict()


def spec_mismatches(specs: DataFrame, expected: dict) -> DataFrame:
    """``model, matches, mismatched`` of every spec against the expected spec."""
    flags = [
        F.when(~F.coalesce(F.col(name) == F.lit(expected[name]), F.lit(expected[name] is None) & F.col(name).isNull()), F.lit(name))
        for name in SPEC_FIELDS
    ]
    mismatched = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return specs.select("model", mismatched.alias("mismatched")).select(
        "model", (F.size("mismatched") == 0).alias("matches"), "mismatched"
    )


def check_encoder_spec_match(spark: SparkSession, tables_dir: str, index_model: str = INDEX_MODEL) -> DataFrame:
    """Which encoders match the index's encoder, naming the fields that differ."""
    specs = read_table(spark, tables_dir, "encoder_specs")
    return spec_mismatches(specs, _spec_of(specs, index_model))


def check_probe_parity(spark: SparkSession, tables_dir: str, index_model: str = INDEX_MODEL) -> DataFrame:
    """Each encoder's probe vector against the index encoder's, within its bound."""
    specs = read_table(spark, tables_dir, "encoder_specs")
    ref = _spec_of(specs, index_model)
    ref_vec = F.array(*[F.lit(float(v)).cast("float") for v in ref["probe_vector"] or []])
    err = vx.max_abs_difference(F.col("probe_vector"), ref_vec)
    status = (
        F.when(~F.coalesce(F.col("probe_text") == F.lit(ref["probe_text"]), F.lit(False)), F.lit("different_probe"))
        .when(F.col("probe_vector").isNull() | (F.size("probe_vector") != F.size(ref_vec)), F.lit("width_mismatch"))
        .when(F.col("max_abs_error") <= F.col("probe_max_abs_error"), F.lit("pass"))
        .otherwise(F.lit("fail"))
    )
    return (
        specs.withColumn("max_abs_error", err)
        .withColumn("status", status)
        .select("model", "max_abs_error", "status")
    )


# --- reference SQL (DuckDB, over the input tables as views) --------------------

def _sql_any(e: str, pred: str) -> str:
    return f"coalesce(list_bool_or(list_transform({e}, lambda x: {pred})), false)"


def _sql_norm(e: str) -> str:
    return f"sqrt(list_sum(list_transform({e}, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))))"


_SQL_STATUS = f"""
CASE WHEN v.embedding IS NULL THEN 'null'
     WHEN s.dimension IS NOT NULL AND len(v.embedding) <> s.dimension THEN 'wrong_width'
     WHEN {_sql_any('v.embedding', 'x IS NULL')} THEN 'null_element'
     WHEN {_sql_any('v.embedding', 'isnan(x)')} THEN 'nan'
     WHEN {_sql_any('v.embedding', 'isinf(x)')} THEN 'infinite'
     WHEN s.dimension IS NULL THEN 'unknown_model'
     ELSE 'ok' END
"""

VECTOR_STATUS_SQL = f"""
SELECT v.page_id, v.model, v.embedded_at, {_SQL_STATUS} AS status
FROM page_vectors v LEFT JOIN encoder_specs s USING (model)
"""

VECTOR_HEALTH_SQL = f"""
SELECT model, status, count(*) AS rows, count(DISTINCT page_id) AS pages FROM (
  SELECT v.page_id, v.model,
    CASE WHEN st <> 'ok' THEN st
         WHEN list_bool_and(list_transform(v.embedding, lambda x: x = 0)) THEN 'ok_zero'
         WHEN abs({_sql_norm('v.embedding')} - 1) > 0.001 THEN 'ok_not_unit'
         ELSE 'ok_unit' END AS status
  FROM (SELECT v.*, {_SQL_STATUS} AS st FROM page_vectors v LEFT JOIN encoder_specs s USING (model)) v
) GROUP BY model, status
"""

UNIT_VECTORS_SQL = f"""
SELECT page_id, model, embedded_at,
  list_transform(embedding, lambda x: CAST(x / greatest(n, 1e-12) AS FLOAT)) AS embedding
FROM (SELECT *, {_sql_norm('embedding')} AS n FROM page_vectors
      WHERE embedding IS NOT NULL AND NOT {_sql_any('embedding', 'x IS NULL OR isnan(x) OR isinf(x)')})
"""

CURRENT_VECTORS_SQL = f"""
WITH valid AS (
  SELECT DISTINCT v.page_id, v.model, v.embedded_at, v.embedding
  FROM page_vectors v JOIN encoder_specs s USING (model)
  WHERE v.embedding IS NOT NULL AND len(v.embedding) = s.dimension
    AND NOT {_sql_any('v.embedding', 'x IS NULL OR isnan(x) OR isinf(x)')}
), latest AS (
  SELECT * FROM valid QUALIFY embedded_at = max(embedded_at) OVER (PARTITION BY page_id, model)
)
SELECT page_id, model, embedded_at, embedding FROM latest
QUALIFY count(*) OVER (PARTITION BY page_id, model) = 1
"""

INDEX_SOURCE_SQL = f"""
SELECT page_id, list_transform(embedding, lambda x: CAST(x / greatest(n, 1e-12) AS FLOAT)) AS embedding
FROM (SELECT *, {_sql_norm('embedding')} AS n FROM ({CURRENT_VECTORS_SQL}) WHERE model = 'enc-a')
"""

ENCODER_COMPARISON_SQL = f"""
WITH cur AS ({CURRENT_VECTORS_SQL}),
e AS (SELECT page_id, embedding FROM cur WHERE model = 'enc-a'),
a AS (SELECT page_id, embedding FROM cur WHERE model = 'enc-b'),
j AS (
  SELECT coalesce(e.page_id, a.page_id) AS page_id, e.embedding AS ev, a.embedding AS av
  FROM e FULL OUTER JOIN a ON e.page_id = a.page_id
)
SELECT page_id,
  CASE WHEN ev IS NOT NULL AND av IS NOT NULL AND len(ev) = len(av)
       THEN list_max(list_transform(range(1, len(ev) + 1), lambda i: abs(CAST(ev[i] AS DOUBLE) - CAST(av[i] AS DOUBLE)))) END
    AS max_abs_error,
  CASE WHEN av IS NULL THEN 'missing_actual'
       WHEN ev IS NULL THEN 'missing_expected'
       WHEN len(ev) <> len(av) THEN 'width_mismatch'
       WHEN list_max(list_transform(range(1, len(ev) + 1), lambda i: abs(CAST(ev[i] AS DOUBLE) - CAST(av[i] AS DOUBLE)))) <= 0.002 THEN 'pass'
       ELSE 'fail' END AS status
FROM j
"""

SPEC_MATCH_SQL = """
WITH r AS (SELECT * FROM encoder_specs WHERE model = 'enc-a')
SELECT s.model, len(m) = 0 AS matches, m AS mismatched FROM (
  SELECT s.model, list_filter([
    CASE WHEN s.repository IS DISTINCT FROM r.repository THEN 'repository' END,
    CASE WHEN s.revision IS DISTINCT FROM r.revision THEN 'revision' END,
    CASE WHEN s.runtime IS DISTINCT FROM r.runtime THEN 'runtime' END,
    CASE WHEN s.onnx_file IS DISTINCT FROM r.onnx_file THEN 'onnx_file' END,
    CASE WHEN s.onnx_sha256 IS DISTINCT FROM r.onnx_sha256 THEN 'onnx_sha256' END,
    CASE WHEN s.dimension IS DISTINCT FROM r.dimension THEN 'dimension' END,
    CASE WHEN s.max_length IS DISTINCT FROM r.max_length THEN 'max_length' END,
    CASE WHEN s.pooling IS DISTINCT FROM r.pooling THEN 'pooling' END,
    CASE WHEN s.normalize IS DISTINCT FROM r.normalize THEN 'normalize' END,
    CASE WHEN s.input_template IS DISTINCT FROM r.input_template THEN 'input_template' END
  ], lambda x: x IS NOT NULL) AS m
  FROM encoder_specs s CROSS JOIN r
) s
"""

PROBE_PARITY_SQL = """
WITH r AS (SELECT probe_text AS rt, probe_vector AS rv FROM encoder_specs WHERE model = 'enc-a'),
x AS (
  SELECT s.model, s.probe_text, s.probe_vector AS v, s.probe_max_abs_error AS bound, r.rt, r.rv,
    CASE WHEN s.probe_vector IS NOT NULL AND len(s.probe_vector) = len(r.rv)
         THEN list_max(list_transform(range(1, len(r.rv) + 1), lambda i: abs(CAST(s.probe_vector[i] AS DOUBLE) - CAST(r.rv[i] AS DOUBLE)))) END AS err
  FROM encoder_specs s CROSS JOIN r
)
SELECT model, err AS max_abs_error,
  CASE WHEN probe_text IS DISTINCT FROM rt THEN 'different_probe'
       WHEN v IS NULL OR len(v) <> len(rv) THEN 'width_mismatch'
       WHEN err <= bound THEN 'pass' ELSE 'fail' END AS status
FROM x
"""

POOLED_STATES_SQL = """
SELECT page_id, model,
  CAST(list_transform(range(1, len(hidden[1]) + 1), lambda j:
    list_sum(list_transform(range(1, len(hidden) + 1), lambda t: CAST(hidden[t][j] AS DOUBLE) * CAST(mask[t] AS DOUBLE)))
    / greatest(list_sum(list_transform(mask, lambda m: CAST(m AS DOUBLE))), 1.0)) AS FLOAT[]) AS pooled
FROM encoder_output
WHERE hidden IS NOT NULL AND mask IS NOT NULL AND len(hidden) = len(mask) AND len(hidden) > 0
  AND list_bool_and(list_transform(hidden, lambda h: h IS NOT NULL AND len(h) = len(hidden[1])))
"""
