"""Joins that split hot keys across tasks.

A popular product or a shared account can hold a large share of all rows.
A plain hash join sends every row of such a key to one task. Here the keys
whose left side exceeds ``hot_rows`` rows are split into ``ceil(n / hot_rows)``
parts: the left rows of the key are spread over the parts by a hash of their
own columns, and the right rows are copied once per part. Every output row
is produced exactly once. Adaptive execution's skew handling remains on as a
second line of defence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 20_000


def split_hot_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   spread: Sequence[str], hot_rows: int = DEFAULT_HOT_ROWS,
                   how: str = "inner") -> DataFrame:
    """``left.join(right, keys, how)`` with hot keys split over several tasks.

    ``spread`` names left columns whose hash picks a row's part; they should
    vary within a key (e.g. the user of a (product, user) row).
    """
    keys = list(keys)
    hot = (left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > hot_rows)
           .select(*keys, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_parts")))
    lsalted = (left.join(hot, keys, "left")
               .withColumn("_salt", F.when(F.col("_parts").isNull(), F.lit(0))
                           .otherwise(F.pmod(F.xxhash64(*spread), F.col("_parts")).cast("int")))
               .drop("_parts"))
    rsalted = (right.join(hot, keys, "left")
               .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)))
               .drop("_parts"))
    return lsalted.join(rsalted, keys + ["_salt"], how).drop("_salt")
