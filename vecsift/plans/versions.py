"""Published folders as versions behind one small pointer file.

``<output>/versions/<id>`` holds one whole, immutable version; ``<output>/current.json`` names the one
that readers use.  Replacing that file is the only switch, so a reader finds the old version or the new
one, whole, at any time.  Versions that were replaced stay for readers that are still in them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from ..sources import files

POINTER = "current.json"


def current_version(spark: SparkSession, output: str) -> str:
    """The folder of the version that readers of ``output`` should open."""
    output = output.rstrip("/")
    return f"{output}/{files.read_json(spark, f'{output}/{POINTER}')['version']}"


def refuse_existing(spark: SparkSession, output: str, force: bool) -> None:
    if not force and files.exists(spark, output):
        raise FileExistsError(f"output already exists: {output}; pass force=True to replace it")


def publish_version(spark: SparkSession, output: str, write: Callable[[str], None], force: bool = False) -> str:
    """Let ``write`` fill a new version's folder, then switch readers to it; returns the folder.

    Refuses an existing ``output`` unless ``force``.  If ``write`` fails, readers keep the version they have.
    """
    output = output.rstrip("/")
    refuse_existing(spark, output, force)
    version = f"versions/{uuid.uuid4().hex[:12]}"
    write(f"{output}/{version}")
    fresh = f"{output}/.{POINTER}-{uuid.uuid4().hex[:8]}"
    files.write_json(spark, fresh, {"version": version})
    files.replace(spark, fresh, f"{output}/{POINTER}")
    return f"{output}/{version}"
