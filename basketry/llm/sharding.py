"""Deal documents into shards of nearly equal bytes by sampled splitters.

A size-weighted sample of keys gives the boundaries of many small ranges. Ranges that turn
out overfull, because one text is repeated a lot, are divided further. Runs of ranges make
up the shards. The key is a hash of the text, so copies stay together where they fit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.common import stored, text_or_empty

# Ranges per shard and sampled keys per range. Both are fixed, so what the driver plans
# with doesn't grow with the data.
RANGES, DRAWS = 256, 16
# A range is divided if it holds more than this share of a shard.
FULL = 0.05


def splitters(records: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Boundaries between ranges of about equal size, from keys drawn in proportion to size."""
    expected = F.col("size") * (ranges * DRAWS / max(total, 1))
    drawn = np.array([tuple(r) for r in records.where(F.col("tie") / F.lit(2.0 ** 63) < expected).select(
        "key", F.greatest(expected, F.lit(1.0))).collect()], dtype=[("key", "i8"), ("weight", "f8")])
    drawn.sort(order="key")
    reached = drawn["weight"].cumsum()
    if not len(drawn):
        return np.array([], "i8")
    cuts = np.searchsorted(reached, np.arange(1, ranges) * reached[-1] / ranges)
    return np.unique(drawn["key"][cuts])


def deal(docs: DataFrame, shards: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every document a ``shard`` from 0 and a ``slot`` in it, gapless from 0.

    Returns the id, ``size`` (UTF-8 bytes and 8 for the row), ``text_crc32``, ``shard`` and
    ``slot``. A null text counts as empty. Shards differ by a few per cent or by the largest
    document, whichever is more.
    """
    body = text_or_empty(text)
    records = stored(docs.select(
        F.col(id_column), (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("key"),
        F.shiftrightunsigned(F.xxhash64(F.lit(1), F.col(id_column), body), 1).alias("tie")))
    total = records.agg(F.sum("size")).first()[0] or 0
    bounds = splitters(records, total, shards * RANGES)

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(), side="left").astype("i4"))

    ranged = stored(records.withColumn("range", range_of("key")))
    full = max(total / shards * FULL, 1)
    counted = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    divided = counted.select("range", F.ceil(F.col("bytes") / full).cast("int").alias("pieces"))
    # At most shards * RANGES rows.
    pieces = ranged.join(F.broadcast(divided), "range").withColumn(
        "piece", F.floor(F.col("tie") / F.lit(2.0 ** 63) * F.col("pieces")).cast("int")).drop("pieces")
    sizes = np.array([tuple(r) for r in pieces.groupBy("range", "piece").agg(F.sum("size"), F.count("*")).orderBy(
        "range", "piece").collect()], "i8").reshape(-1, 4)
    middle = sizes[:, 2].cumsum() - sizes[:, 2] / 2
    shard = np.minimum(middle * shards // max(total, 1), shards - 1).astype("i8")
    before = sizes[:, 3].cumsum() - sizes[:, 3]
    first = before[np.searchsorted(shard, shard)] if len(shard) else before
    placed = docs.sparkSession.createDataFrame(
        np.column_stack([sizes[:, :2], shard, before - first]).tolist(),
        "range int, piece int, shard int, first_slot long")
    order = Window.partitionBy("range", "piece").orderBy("key", "tie", id_column)
    return (pieces.withColumn("_row", F.row_number().over(order) - 1).join(F.broadcast(placed), ["range", "piece"])
            .select(id_column, "size", "text_crc32", "shard", (F.col("first_slot") + F.col("_row")).alias("slot")))
