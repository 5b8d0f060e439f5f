"""Corpus jobs: from the raw dump to the numbered, written document table.

Each job takes ``(spark, tables_dir)``: a folder holding ``articles.parquet``
and the other input tables.  Jobs whose size parameter is not given use half
the dump (``N = floor(R / 2)``, ``R`` the dump's row count) so that every
job covers the whole table it reads.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import PY_WHITESPACE
from ..operators import corpus
from ..session import materialize, quiet_writes
from ..sources import files, sinks
from ..sources.tables import read_table
from .workspace import Workspace

SOURCE_MANIFEST = "source-manifest.json"
DOCUMENTS = "documents.parquet"
SELECTION = "first {n} qualifying rows in pinned shard order"


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "articles")




def scan_articles_in_dump_order(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """The first ``limit`` dump rows (default half the dump), as stored."""
    articles = _articles(spark, tables_dir)
    limit = limit if limit is not None else articles.count() // 2
    return corpus.scan_in_dump_order(articles, limit)


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump row's title and text with whitespace collapsed."""
    return corpus.normalized_text(_articles(spark, tables_dir))


def lead_paragraph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump row's lead paragraph and its length in code points."""
    return corpus.lead_paragraphs(_articles(spark, tables_dir))


def qualify_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every qualifying dump row as a document row (before numbering)."""
    return corpus.qualify_articles(_articles(spark, tables_dir))


def assign_dense_doc_ids(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """``dump_row, doc_id``: qualifying rows numbered 0.. in dump order."""
    rows = materialize(corpus.qualifying_rows(_articles(spark, tables_dir)).select("dump_row"))
    return corpus.assign_dense_ids(rows, limit).select("dump_row", "doc_id")


def corpus_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump rows per build outcome, with how many leads hit the length cap."""
    return corpus.drop_report(_articles(spark, tables_dir))


def embedding_input_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoder input string of every qualifying dump row."""
    return corpus.embedding_input(corpus.qualify_articles(_articles(spark, tables_dir))).select(
        "dump_row", "page_id", "input"
    )


def documents_table(articles: DataFrame, rows: int) -> DataFrame:
    """The document rows of a build of ``rows`` documents (not yet written).

    Reads only the first ``max(2N, N + 10000)`` dump rows, keeps the first
    ``N`` qualifying ones and fails when fewer qualify or a kept id is not an
    integer.
    """
    if rows <= 0:
        raise ValueError("the number of documents must be positive")
    scanned = corpus.scan_in_dump_order(articles, corpus.raw_scan_limit(rows))
    qualifying = materialize(corpus.qualifying_rows(scanned))
    numbered = corpus.assign_dense_ids(qualifying, rows)
    return corpus.to_documents(numbered)


def write_documents(spark: SparkSession, articles: DataFrame, rows: int, folder: str,
                    model_spec: dict | None = None) -> str:
    """Build and write ``<folder>/documents.parquet`` and its source manifest.

    An existing document table is reused only when it holds exactly ``rows``
    rows; any other count fails.  Returns the document table's path.
    """
    quiet_writes(spark)
    path = f"{folder.rstrip('/')}/{DOCUMENTS}"
    if files.exists(spark, path):
        have = spark.read.parquet(path).count()
        if have != rows:
            raise RuntimeError(f"{path} holds {have} documents, {rows} were requested")
    else:
        staging = f"{folder.rstrip('/')}/.staging-documents-{uuid.uuid4().hex[:8]}"
        sinks.write_documents(documents_table(articles, rows), staging)
        if not files.rename(spark, staging, path):
            files.delete_own(spark, staging)
    manifest_path = f"{folder.rstrip('/')}/{SOURCE_MANIFEST}"
    if not files.exists(spark, manifest_path):
        files.write_json(spark, manifest_path, source_manifest(spark, path, rows, model_spec))
    return path


def source_manifest(spark: SparkSession, path: str, rows: int, model_spec: dict | None) -> dict:
    """The description of a written document table (sizes and checksums of its files)."""
    objects = sorted(
        ((r["path"], int(r["size"]), r["sha256"]) for r in sinks.describe_objects(spark, path).collect()),
    )
    data = [o for o in objects if o[0].endswith(".parquet")]
    # One file has a checksum; a table of several is told by the hash of its sorted file list.
    listing = "".join(f"{p} {s} {h}\n" for p, s, h in data)
    return {
        "format-version": 1,
        "rows": rows,
        "row-group-rows": sinks.DOCUMENT_ROW_GROUP_ROWS,
        "key": {"name": "doc_id", "type": "long"},
        "columns": corpus.DOCUMENT_COLUMNS,
        "object": {
            "path": DOCUMENTS,
            "size": sum(size for _, size, _ in data),
            "sha256": data[0][2] if len(data) == 1 else None,
            "listing-sha256": hashlib.sha256(listing.encode()).hexdigest(),
            "files": [{"path": f"{DOCUMENTS}/{p}", "size": s, "sha256": h} for p, s, h in data],
        },
        "selection": SELECTION.format(n=rows),
        "embedding": model_spec or {},
    }


def _workspace_documents(spark: SparkSession, tables_dir: str) -> tuple[str, int]:
    ws = Workspace(spark, tables_dir)
    articles = ws.table("articles")
    rows = articles.count() // 2
    spec = encoder_spec(ws.specs(), "enc-a")
    folder = f"{ws.root}/documents-{rows}"
    return write_documents(spark, articles, rows, folder, spec), rows


def encoder_spec(specs: DataFrame, model: str) -> dict:
    """One encoder's specification as a JSON-ready dict (one row of a small table)."""
    row = specs.where(F.col("model") == F.lit(model)).first()
    if row is None:
        raise ValueError(f"no encoder spec for {model}")
    spec = row.asDict()
    return {
        "model": spec["model"],
        "repository": spec["repository"],
        "revision": spec["revision"],
        "runtime": spec["runtime"],
        "onnx-file": spec["onnx_file"],
        "onnx-sha256": spec["onnx_sha256"],
        "dimension": spec["dimension"],
        "max-length": spec["max_length"],
        "pooling": spec["pooling"],
        "normalize": spec["normalize"],
        "input-template": spec["input_template"],
        "parity-probe": {
            "text": spec["probe_text"],
            "vector": [float(v) for v in spec["probe_vector"] or []],
            "max-absolute-error": spec["probe_max_abs_error"],
        },
    }


def build_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build (or reuse) the document table of half the dump and read it back."""
    path, _ = _workspace_documents(spark, tables_dir)
    return spark.read.parquet(path).select(*corpus.DOCUMENT_COLUMNS)


def write_documents_for_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written document table's row groups, read from the file footers."""
    path, _ = _workspace_documents(spark, tables_dir)
    return sinks.row_group_stats(spark, path, "doc_id")


def write_source_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source manifest written next to the documents, as one row."""
    path, _ = _workspace_documents(spark, tables_dir)
    manifest = files.read_json(spark, path.rsplit("/", 1)[0] + "/" + SOURCE_MANIFEST)
    row = (
        manifest["format-version"],
        manifest["rows"],
        manifest["row-group-rows"],
        manifest["key"]["name"],
        manifest["key"]["type"],
        manifest["columns"],
        manifest["object"]["path"],
        manifest["object"]["size"],
        manifest["object"]["sha256"],
        manifest["selection"],
        manifest["embedding"].get("model"),
    )
    schema = (
        "format_version int, rows bigint, row_group_rows int, key_name string, key_type string, "
        "columns array<string>, object_path string, object_size bigint, object_sha256 string, "
        "selection string, model string"
    )
    return spark.createDataFrame([row], schema)


def documents_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An order-independent fingerprint of the document table's rows."""
    from .package import content_fingerprint

    docs = build_documents(spark, tables_dir)
    rows, digest = content_fingerprint(docs, corpus.DOCUMENT_COLUMNS)
    return spark.createDataFrame([(rows, digest)], "rows bigint, fingerprint string")



# --- reference SQL (DuckDB, over the input tables as views) --------------------
# These state what the corpus jobs return; the tests compare each job with its
# statement.  The whitespace class is the same Python-whitespace class as in
# ``functions.text``; DuckDB's regular expressions (RE2) accept it as written.

_WS = PY_WHITESPACE


def _sql_collapse(e: str) -> str:
    return f"trim(regexp_replace(coalesce({e}, ''), '{_WS}+', ' ', 'g'), ' ')"


def _sql_strip(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_lead(e: str) -> str:
    stripped = _sql_strip(e)
    parts = f"string_split_regex({stripped}, '\\n{_WS}*\\n+')"
    firsts = f"list_filter(list_transform({parts}, lambda p: {_sql_collapse('p')}), lambda p: length(p) >= 80)"
    return f"(CASE WHEN {e} IS NULL THEN '' ELSE substring(coalesce({firsts}[1], {_sql_collapse(stripped)}), 1, 1600) END)"


def _sql_page_id(e: str) -> str:
    trimmed = _sql_strip(e)
    return f"(CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed} AS BIGINT) END)"


NORMALIZED_TEXT_SQL = f"""
SELECT dump_row, {_sql_collapse('title')} AS clean_title, {_sql_collapse('text')} AS clean_text
FROM articles
"""

LEAD_PARAGRAPH_SQL = f"""
SELECT dump_row, lead, CAST(length(lead) AS INTEGER) AS lead_chars
FROM (SELECT dump_row, {_sql_lead('text')} AS lead FROM articles)
"""

_QUALIFYING = f"""
SELECT dump_row, {_sql_page_id('id')} AS page_id, clean_title AS title, lead AS text, coalesce(url, 'None') AS url
FROM (SELECT dump_row, id, url, {_sql_collapse('title')} AS clean_title, {_sql_lead('text')} AS lead FROM articles)
WHERE length(lead) >= 80 AND clean_title <> ''
"""

QUALIFIED_ARTICLES_SQL = _QUALIFYING

DENSE_DOC_IDS_SQL = f"""
SELECT dump_row, row_number() OVER (ORDER BY dump_row) - 1 AS doc_id FROM ({_QUALIFYING})
"""

EMBEDDING_INPUT_SQL = f"""
SELECT dump_row, page_id, title || chr(10) || chr(10) || text AS input FROM ({_QUALIFYING})
"""

DROP_REPORT_SQL = f"""
SELECT outcome, count(*) AS rows, count(*) FILTER (WHERE length(lead) = 1600) AS capped
FROM (
  SELECT lead,
         CASE WHEN clean_title = '' THEN 'blank_title'
              WHEN length(lead) < 80 THEN 'short_lead'
              WHEN {_sql_page_id('id')} IS NULL THEN 'bad_id'
              ELSE 'kept' END AS outcome
  FROM (SELECT id, {_sql_collapse('title')} AS clean_title, {_sql_lead('text')} AS lead FROM articles)
)
GROUP BY outcome
"""

FIRST_DUMP_ROWS_SQL = """
SELECT dump_row, id, title, url, text FROM articles
ORDER BY dump_row LIMIT (SELECT count(*) // 2 FROM articles)
"""

DOCUMENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY dump_row) - 1 AS doc_id, page_id, title, text, url
FROM ({_QUALIFYING.replace('FROM articles', 'FROM (SELECT * FROM articles ORDER BY dump_row LIMIT (SELECT greatest(2 * (count(*) // 2), count(*) // 2 + 10000) FROM articles))')})
QUALIFY doc_id < (SELECT count(*) // 2 FROM articles)
"""
