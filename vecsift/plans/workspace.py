"""Derived tables of one input folder, written once and reused by every job.

Several jobs start from the same derived tables: the current vector table,
the index source and the IVF index built over it.  A :class:`Workspace`
writes each of them once below the shared work folder
(``spark.checkpoint.dir``), in a folder keyed by the input files' names,
sizes and modification times, and reuses them while the inputs are
unchanged.  A table is published by writing it under a fresh name and
renaming it into place, so a stopped job never leaves a half-written table
where a later job would reuse it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_instant
from ..operators import corpus
from ..operators import vectors as vec_ops
from ..session import checkpoint_root, materialize
from ..sources import files, sinks
from ..sources.tables import read_table, table_path
from . import package as pkg

# To be changed with any change of what derived tables hold, so that older ones are not reused.
DERIVED_VERSION = "3"

# Leaf clusters unless a build names its own number; full-size builds should (4,096 for 100,000 vectors).
DEFAULT_NLIST = 16


def default_nlist(rows: int) -> int:
    """DEFAULT_NLIST, or one leaf per vector where there are fewer vectors.

    Only the default adapts: an explicit number above the rows fails the build.
    """
    return max(1, min(DEFAULT_NLIST, rows))


class Workspace:
    """Input tables of one folder plus their derived, reusable tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self._version = None
        self._packages: dict[int, pkg.IndexPackage] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def root(self) -> str:
        if self._version is None:
            listing = []
            for name in ("articles", "page_vectors", "encoder_specs", "encoder_tokens", "search_log", "encoder_output"):
                jfs = self.spark.sparkContext._jvm.org.apache.hadoop.fs
                conf = self.spark.sparkContext._jsc.hadoopConfiguration()
                path = jfs.Path(table_path(self.tables_dir, name))
                fs = path.getFileSystem(conf)
                if fs.exists(path):
                    it = fs.listFiles(path, True)
                    while it.hasNext():
                        st = it.next()
                        listing.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
            digest = hashlib.sha256("\n".join([DERIVED_VERSION, self.tables_dir, *sorted(listing)]).encode()).hexdigest()[:16]
            self._version = digest
        return f"{checkpoint_root(self.spark)}/vecsift-work/{self._version}"

    def derived(self, name: str, build) -> DataFrame:
        """A derived table written once per input version, then read back.

        ``build`` returns the DataFrame to write; it runs only when the table
        is not there yet.
        """

        def write(path: str) -> None:
            build().write.mode("errorifexists").parquet(path)

        return self.spark.read.parquet(self.published(name, write))

    def published(self, name: str, build) -> str:
        """Path of a derived table, writing it first when it is not there yet."""
        final = f"{self.root}/{name}"
        if not files.exists(self.spark, final):
            staging = f"{self.root}/.staging-{name}-{uuid.uuid4().hex[:8]}"
            build(staging)
            if not files.rename(self.spark, staging, final):
                files.delete_own(self.spark, staging)
        return final

    def numbered_documents(self) -> DataFrame:
        """Every qualifying dump row as a document, numbered 0.. in dump order and stored for lookups by number."""

        def write(path: str) -> None:
            rows = materialize(corpus.qualifying_rows(self.table("articles")))
            sinks.write_documents(materialize(corpus.to_documents(corpus.assign_dense_ids(rows))), path)

        return self.spark.read.parquet(self.published("numbered-documents", write))

    # --- vectors ---------------------------------------------------------

    def specs(self) -> DataFrame:
        return self.table("encoder_specs")

    def current_vectors(self) -> DataFrame:
        """One current valid vector per (page, model), as stored."""
        return vec_ops.latest_vectors(self.table("page_vectors"), self.specs())

    def vectors(self, name: str, build) -> DataFrame:
        """A derived vector table; fails if a written vector is unusable or a reused table lost rows.

        The row count is recorded beside the table before the table gets its name.
        """
        record = f"{self.root}/{name}.rows.json"

        def write(path: str) -> None:
            sinks.write_vectors(build(), path)
            rows = sinks.require_vectors(self.spark.read.parquet(path))
            files.write_json(self.spark, record, {"rows": rows}, overwrite=True)

        table = self.spark.read.parquet(self.published(name, write))
        have, wanted = table.count(), files.read_json(self.spark, record)["rows"]
        if have != wanted:
            raise RuntimeError(f"{name} holds {have} vectors, {wanted} were written")
        return table

    def index_source(self) -> DataFrame:
        """The written index source: one unit ``enc-a`` vector per page."""

        return self.vectors("index_source", lambda: vec_ops.index_source(self.current_vectors()))

    def index_source_before(self, cutoff: str) -> DataFrame:
        """The index source built only from deliveries up to ``cutoff``."""
        name = "index_source_until_" + hashlib.sha256(cutoff.encode()).hexdigest()[:10]

        def build() -> DataFrame:
            early = self.table("page_vectors").where(F.col("embedded_at") <= utc_instant(cutoff))
            return vec_ops.index_source(vec_ops.latest_vectors(early, self.specs()))

        return self.vectors(name, build)

    # --- index -----------------------------------------------------------

    def index(self, nlist: int | None = None, source: DataFrame | None = None, label: str = "main",
              **recorded) -> pkg.IndexPackage:
        """The IVF index over the index source, built once and then reused; its manifest keeps what is ``recorded``."""
        src = source if source is not None else self.index_source()
        rows = src.count()
        nlist = nlist or default_nlist(rows)
        if not 1 <= nlist <= max(1, rows):
            raise ValueError(f"nlist must be between 1 and the {rows} vectors of the source, not {nlist}")
        key = (label, nlist)
        if key in self._packages:
            return self._packages[key]
        warehouse = f"{self.root}/warehouse-{label}-{nlist}"
        dim_row = src.select(F.size("embedding").alias("d")).first()
        req = pkg.request(nlist, rows, int(dim_row["d"]) if dim_row else 0)
        found = pkg.find_reusable(self.spark, warehouse, req)
        if found is not None:
            manifest_path, matches = found
            if not matches:
                raise RuntimeError(f"found package {manifest_path} does not match this build; refusing to rebuild over it")
            package = pkg.open_package(self.spark, manifest_path.rsplit("/", 1)[0])
        else:
            package = pkg.build_package(
                self.spark, src, f"{warehouse}/index-{uuid.uuid4().hex[:12]}", nlist, **recorded
            )
        self._packages[key] = package
        return package
