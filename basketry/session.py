"""Session settings and shared storage locations.

Stored tables go to the session's warehouse folder and streaming or lineage
checkpoints to ``spark.checkpoint.dir``; on a cluster both name shared storage.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution, which
# coalesces small shuffle partitions and splits skewed join partitions.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs build long plans; keep their printed form bounded.
    "spark.sql.maxPlanStringLength": "200000",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _warehouse(spark: SparkSession) -> str:
    path = spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is absent (local runs), a folder inside the warehouse is
    used and registered as the checkpoint folder of the context.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = os.path.join(_warehouse(spark), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def store_root(spark: SparkSession) -> str:
    """Folder of the stored tables this library writes (the session warehouse)."""
    return os.path.join(_warehouse(spark), "basketry")


def scoped(root: str, name: str, source: str) -> str:
    """A location for output ``name`` derived from input folder ``source``.

    Keying by the input keeps runs over different data sets apart, while a
    rerun over the same input finds its earlier state (checkpoints, appends).
    """
    tag = hashlib.sha1((source if "://" in source else os.path.abspath(source)).encode()).hexdigest()[:12]
    return os.path.join(root, tag, name)


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Remove the shuffle files of each query run inside, as soon as its result is stored."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used for intermediate results that several later steps read: the plan
    after it starts from stored files (a lost executor costs a re-read, not
    a recomputation of everything before) and plans stay small.
    """
    checkpoint_root(df.sparkSession)
    # Cached first, so writing the checkpoint does not compute the rows twice.
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def store_step(df):
    """Like ``materialize``, for the steps of a long iteration over large rows.

    The copy is all that is kept: neither a cache nor the shuffles that led to it. So a job
    of many steps needs the disk of one step's shuffles.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/steps/{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        # A new frame, since a frame keeps the settings it was made with.
        df.select("*").write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
