"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that must cut lineage or keep intermediate tables write them below the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting must point
at shared storage; only a local-mode session without it gets a private
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_ROOT: str | None = None


def local_session(cores: int = 8, app: str = "vecsift", checkpoint_dir: str | None = None) -> SparkSession:
    """A local-mode session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session (a static setting, given
    when the session is created).  Only a local-mode session without it gets
    a private temporary folder, which also becomes its checkpoint directory.
    """
    global _LOCAL_ROOT
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running vecsift jobs"
            )
        if _LOCAL_ROOT is None:
            _LOCAL_ROOT = tempfile.mkdtemp(prefix="vecsift-")
        root = _LOCAL_ROOT
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, never-used path below the shared work folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write a DataFrame to the shared checkpoint folder and cut its lineage.

    Used where a result is read more than once; a lost executor then
    re-reads the checkpoint instead of recomputing the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def quiet_writes(spark: SparkSession) -> None:
    """Write only data files: no ``_SUCCESS`` markers and no local ``.crc`` side files.

    Published folders must hold exactly the objects their manifests name.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    conf.set("parquet.summary.metadata.level", "NONE")
    jvm = spark.sparkContext._jvm
    local = jvm.org.apache.hadoop.fs.FileSystem.getLocal(conf)
    local.setWriteChecksum(False)
    local.setVerifyChecksum(False)


_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPARK_BATCH_LIMIT = "67108864b"


def limit_batches(spark: SparkSession, limit: str = "4m") -> None:
    """Send Python workers at most ``limit`` at a time, unless the session has a limit of its own.

    Every core has its own workers, and each keeps the memory that its largest batch took.
    """
    if spark.conf.get(_BATCH_LIMIT, _SPARK_BATCH_LIMIT) == _SPARK_BATCH_LIMIT:
        spark.conf.set(_BATCH_LIMIT, limit)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Installs nothing: zips the package once per Spark context and adds it with
    ``addPyFile``, which Spark copies to every executor.  Clusters that
    install the package on their executors do not need this.
    """
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="vecsift-pyfiles-")
    archive = os.path.join(out_dir, "vecsift.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
