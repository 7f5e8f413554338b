"""Where the jobs keep the tables they write.

Stored tables live under the session warehouse (``spark.sql.warehouse.dir``,
shared storage on a cluster), in a folder keyed by the input data folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import scoped, store_root


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    return scoped(store_root(spark), name, data_dir)


def read_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolves the files now, so a missing path raises here
        return df
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet and return the stored table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, path: str, state: dict) -> None:
    """Make ``state`` the current one of the stored table at ``path``.

    It is a small description of the folders that hold the table now. It appears in one
    write, after all data is in place, so readers see the old table or the new one.
    """
    number = F.lit((published(spark, path) or {"number": 0})["number"] + 1)
    row = spark.createDataFrame([(json.dumps(state),)], "state string").select(number.cast("long").alias("number"), "state")
    row.coalesce(1).write.mode("append").parquet(f"{path}/published")


def published(spark: SparkSession, path: str) -> dict | None:
    """The current state with its ``number``, or None before the first."""
    states = read_if_present(spark, f"{path}/published")
    if states is None:
        return None
    last = states.orderBy(F.desc("number")).first()
    return json.loads(last.state) | {"number": last.number}


def replace_published(df: DataFrame, path: str) -> DataFrame:
    """Write a new version of a whole table, publish it and read it back."""
    version = f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(version)
    publish(df.sparkSession, path, {"version": version})
    return df.sparkSession.read.parquet(version)
