"""Small file-system helpers over the session's Hadoop file system.

Manifests and markers are tiny JSON files written by the Spark driver; the
data itself is always written by Spark writers.  Going through Hadoop's
``FileSystem`` keeps the same code working on local disk, HDFS and object
stores.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, overwrite)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_json(spark: SparkSession, path: str, value: object, overwrite: bool = False) -> None:
    write_text(spark, path, json.dumps(value, indent=2, sort_keys=True) + "\n", overwrite)


def read_json(spark: SparkSession, path: str) -> object:
    return json.loads(read_text(spark, path))


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a path in one file-system call; fails if the target exists."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if fs.exists(dst):
        return False
    return bool(fs.rename(src, dst))


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file over another in one step: readers find the old one or the new one."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path
    src, dst = jpath(qualified(spark, source)), jpath(qualified(spark, target))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context.rename(src, dst, options)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run (a staging folder)."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def list_files(spark: SparkSession, root: str, pattern_name: str | None = None) -> list[str]:
    """Every regular file below ``root`` (recursively), as full paths, sorted.

    Listing is file-system metadata, bounded by the number of files, not rows.
    """
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    out = []
    it = fs.listFiles(jroot, True)
    while it.hasNext():
        status = it.next()
        path = status.getPath().toString()
        if pattern_name is None or path.rsplit("/", 1)[-1] == pattern_name:
            out.append(path)
    return sorted(out)


def sizes(spark: SparkSession, root: str) -> dict[str, int]:
    """Full path and size in bytes of every regular file below ``root``."""
    fs, _ = _fs(spark, root)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return {p: int(fs.getFileStatus(jpath(p)).getLen()) for p in list_files(spark, root)}


def sha256(spark: SparkSession, path: str) -> str:
    """Hex SHA-256 of one file, streamed."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.codec.digest.DigestUtils.sha256Hex(stream)
    finally:
        stream.close()


def totals(spark: SparkSession, root: str) -> tuple[int, int]:
    """Number and total size in bytes of all regular files below ``root``."""
    fs, jroot = _fs(spark, root)
    summary = fs.getContentSummary(jroot)
    return int(summary.getFileCount()), int(summary.getLength())


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, as Spark reports ``_metadata.file_path``."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toString()
