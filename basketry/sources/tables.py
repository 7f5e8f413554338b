"""Declared schemas of the shop tables and readers that enforce them.

Tables are Parquet datasets named after the table (``<dir>/<name>.parquet``).
Reading with the declared schema keeps column types stable whatever the
writer inferred, and lets Catalyst prune columns and push filters into
the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "users": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("preferences", T.MapType(T.StringType(), T.StringType())),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("brand", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("stock", T.IntegerType()),
    ]),
    "interactions": T.StructType([
        T.StructField("interaction_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("interaction_type", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    "event_context": T.StructType([
        T.StructField("interaction_id", T.LongType()),
        T.StructField("time_of_day", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("location", T.StringType()),
    ]),
    "user_context": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("time_of_day", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("location", T.StringType()),
    ]),
    "reviews": T.StructType([
        T.StructField("review_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("review_text", T.StringType()),
    ]),
    "raw_interactions": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("interaction_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "signups": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("preferences", T.MapType(T.StringType(), T.StringType())),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "sale_interactions": T.StructType([
        T.StructField("sale_event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("interaction_type", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one shop table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class ShopTables:
    """Lazy accessor for the tables of one data folder: ``tables.users`` etc."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
