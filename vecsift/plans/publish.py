"""Publishing: build every stage, audit it, and switch one immutable folder into place.

The published folder holds the document table, its source manifest, the
index encoder's specification and the index package, and nothing else.  It
is one version of the output (see ``versions``), so readers see either the old
folder or the new one.
Stage outputs live in a work folder and are reused on a restart only when
they check out.
"""

from __future__ import annotations

import logging
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ..operators import vectors as vec_ops
from ..session import quiet_writes
from ..sources import files, sinks
from . import corpus as corpus_jobs
from . import package as pkg
from . import versions
from .workspace import Workspace, default_nlist

log = logging.getLogger(__name__)

STAGE_SCHEMA = "stage string, action string, rows bigint"


def copy_objects(spark: SparkSession, pairs: list[tuple[str, str]]) -> None:
    """Copy files byte for byte, in parallel on the executors.

    ``pairs`` lists (source, target) paths, one per file: metadata bounded by
    the file count.
    """
    if not pairs:
        return
    listing = spark.createDataFrame(pairs, "src string, dst string")

    def run(frames):
        import pyarrow.fs as pafs

        for frame in frames:
            for src, dst in zip(frame["src"], frame["dst"]):
                fs, inner_src = pafs.FileSystem.from_uri(src)
                _, inner_dst = pafs.FileSystem.from_uri(dst)
                fs.create_dir(inner_dst.rsplit("/", 1)[0], recursive=True)
                fs.copy_file(inner_src, inner_dst)
            yield pd.DataFrame({"n": [len(frame)]})

    listing.repartition(max(1, len(pairs))).mapInPandas(run, "n long").collect()


def _folder_pairs(spark: SparkSession, source: str, target: str) -> list[tuple[str, str]]:
    root = files.qualified(spark, source).rstrip("/") + "/"
    target = files.qualified(spark, target).rstrip("/")
    return [(p, f"{target}/{p[len(root):]}") for p in files.list_files(spark, source)]


def check_options(rows: int, nlist: int, source_rows: int | None = None) -> None:
    if rows <= 0:
        raise ValueError("the number of documents must be positive")
    if nlist <= 0:
        raise ValueError("nlist must be positive")
    if nlist > rows or (source_rows is not None and nlist > source_rows):
        raise ValueError("nlist must not exceed the number of rows")


def publish(spark: SparkSession, tables_dir: str, output: str, *, rows: int | None = None,
            nlist: int | None = None, force: bool = False) -> DataFrame:
    """Build, audit and publish the search package; returns the published objects.

    Refuses an existing ``output`` unless ``force``; versions that are replaced stay (see ``versions``).
    """
    output = output.rstrip("/")
    ws = Workspace(spark, tables_dir)
    articles = ws.table("articles")
    rows = rows if rows is not None else articles.count() // 2
    source = ws.index_source()
    source_rows = source.count()
    nlist = nlist or default_nlist(min(rows, source_rows))
    check_options(rows, nlist, source_rows)
    versions.refuse_existing(spark, output, force)
    quiet_writes(spark)

    spec = corpus_jobs.encoder_spec(ws.specs(), vec_ops.INDEX_MODEL)
    documents = corpus_jobs.write_documents(spark, articles, rows, f"{ws.root}/documents-{rows}", spec)
    package = ws.index(nlist)
    pkg.audit_package(spark, package.path, source, pkg.request(nlist, source_rows, int(spec["dimension"])), strict=True)

    def write(folder: str) -> None:
        pairs = _folder_pairs(spark, documents, f"{folder}/{corpus_jobs.DOCUMENTS}")
        copy_objects(spark, pairs + _folder_pairs(spark, package.path, f"{folder}/index"))
        # Manifests last: each describes data already in place.
        source_manifest = corpus_jobs.source_manifest(spark, f"{folder}/{corpus_jobs.DOCUMENTS}", rows, spec)
        files.write_json(spark, f"{folder}/model.json", spec)
        files.write_json(spark, f"{folder}/{corpus_jobs.SOURCE_MANIFEST}", source_manifest)

    folder = versions.publish_version(spark, output, write, force)
    log.info("published %d files, %d bytes", *files.totals(spark, folder))
    return sinks.describe_objects(spark, folder)


def publish_search_package(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the package of half the dump into a fresh folder; list its objects."""
    ws = Workspace(spark, tables_dir)
    return publish(spark, tables_dir, f"{ws.root}/published-{uuid.uuid4().hex[:8]}")


def resume(spark: SparkSession, tables_dir: str, work: str, *, rows: int | None = None,
           nlist: int | None = None) -> DataFrame:
    """Run the build stages in ``work``, reusing each finished stage that checks out.

    Documents and index source are reused when their row counts are right and
    fail the job otherwise; the index is reused when the first package found
    matches the request, and a mismatched one fails the job rather than being
    rebuilt over.  Returns ``stage, action, rows``.
    """
    work = work.rstrip("/")
    ws = Workspace(spark, tables_dir)
    articles = ws.table("articles")
    rows = rows if rows is not None else articles.count() // 2
    spec = corpus_jobs.encoder_spec(ws.specs(), vec_ops.INDEX_MODEL)
    report = []

    doc_path = f"{work}/{corpus_jobs.DOCUMENTS}"
    existed = files.exists(spark, doc_path)
    corpus_jobs.write_documents(spark, articles, rows, work, spec)
    report.append(("documents", "reused" if existed else "built", spark.read.parquet(doc_path).count()))

    src_path = f"{work}/index-source.parquet"
    wanted = vec_ops.index_source(ws.current_vectors())
    if files.exists(spark, src_path):
        have = spark.read.parquet(src_path).count()
        need = ws.index_source().count()
        if have != need:
            raise RuntimeError(f"{src_path} holds {have} vectors, {need} were expected")
        report.append(("index_source", "reused", have))
    else:
        staging = f"{work}/.staging-index-source-{uuid.uuid4().hex[:8]}"
        sinks.write_vectors(wanted, staging)
        if not files.rename(spark, staging, src_path):
            files.delete_own(spark, staging)
        report.append(("index_source", "built", spark.read.parquet(src_path).count()))

    source = spark.read.parquet(src_path)
    source_rows = source.count()
    nlist = nlist or default_nlist(source_rows)
    req = pkg.request(nlist, source_rows, int(spec["dimension"]))
    warehouse = f"{work}/warehouse"
    found = pkg.find_reusable(spark, warehouse, req)
    if found is not None:
        manifest_path, matches = found
        if not matches:
            raise RuntimeError(f"cached package {manifest_path} does not match this build; use a fresh work folder")
        package = pkg.open_package(spark, manifest_path.rsplit("/", 1)[0])
        report.append(("index", "reused", package.ntotal))
    else:
        package = pkg.build_package(spark, source, f"{warehouse}/index-{uuid.uuid4().hex[:12]}", nlist)
        report.append(("index", "built", package.ntotal))
    return spark.createDataFrame(report, STAGE_SCHEMA)


def resume_cached_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume the build in the input folder's work folder (stages built once, then reused)."""
    ws = Workspace(spark, tables_dir)
    return resume(spark, tables_dir, f"{ws.root}/resume")


def describe_published_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of a freshly published package folder with its size and SHA-256."""
    ws = Workspace(spark, tables_dir)
    output = f"{ws.root}/published-{uuid.uuid4().hex[:8]}"
    return publish(spark, tables_dir, output)
