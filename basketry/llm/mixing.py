"""Mix sources to target weights, cut at each source's word budget.

Documents get hash-random keys and are put in key order within their source. Running
sums of their sizes say where the budget ends. The sums are taken in ranges of keys: keys
are uniform, so the ranges of even a very large source stay equally small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.common import maybe_broadcast, stored

# Documents of one source that are summed in one task.
RANGE_ROWS = 10_000
KEY = "shiftrightunsigned(xxhash64(CAST({seed} AS BIGINT), {id}, {text}), 1)"


def source_targets(sizes: DataFrame, weight: str, epochs: float, at_least: float, at_most: float) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``documents`` and ``target``.

    Targets are in proportion to the weights, add up to ``epochs`` times all sizes, and
    stay between ``at_least`` and ``at_most`` times the source's own size; what a bound
    takes or gives is shared among the others by weight. ``weight`` is SQL and may use the source's
    ``place`` in code point order, counted from 0, with null last.
    """
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # a row per source
    sources = sources.withColumn("place", place).withColumn("weight", F.expr(weight).cast("double"))
    # Every target is level * weight within its bounds. The total grows with the level along
    # straight lines that bend where a source leaves its lower bound or reaches its upper one.
    bends = sources.select(F.explode(F.array(
        F.struct((at_least * F.col("source_size") / F.col("weight")).alias("level"), F.col("weight").alias("bend")),
        F.struct((at_most * F.col("source_size") / F.col("weight")).alias("level"), (-F.col("weight")).alias("bend")),
    )).alias("b")).select("b.*").groupBy("level").agg(F.sum("bend").alias("bend"))
    order = Window.orderBy("level")
    lines = bends.withColumn("slope", F.sum("bend").over(order)).withColumn(
        "rise", F.coalesce(F.lag("slope").over(order) * (F.col("level") - F.lag("level").over(order)), F.lit(0.0)))
    whole = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    reached = (lines.withColumn("above", F.sum("rise").over(order)).where(F.col("above") <= (epochs - at_least) * whole)
               .orderBy(F.desc("level")).first())
    level = 0.0
    if reached:
        rest = (epochs - at_least) * whole - reached.above
        level = reached.level + (rest / reached.slope if reached.slope > 1e-9 else 0.0)
    target = F.least(F.greatest(F.col("weight") * level, at_least * F.col("source_size")), at_most * F.col("source_size"))
    return stored(sources.select("source", "source_size", "documents", target.alias("target")))


def take(docs: DataFrame, size: Column, weight: str, epochs: float = 1.5, at_least: float = 0.0,
         at_most: float = 2.0, id_column: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """How many words the mix takes of each document.

    Returns the id, ``source``, ``key``, ``size``, ``source_size``, ``target`` and ``taken``.
    Whole passes over a source are taken first, then documents in key order; the last is
    cut where the budget ends, so each source gives its target to the word. Equal rows get
    equal keys and stand next to each other. A null source is a source; null sizes are 0.
    """
    sizes = stored(docs.select(
        F.col(id_column), "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.expr(KEY.format(seed=seed, id=id_column, text=text)).alias("key")))
    targets = source_targets(sizes, weight, epochs, at_least, at_most)
    targets = maybe_broadcast(targets, targets.count()).withColumnRenamed("source", "_source")
    # Where a range is among those of its source; it grows with the key.
    part = F.floor(F.col("key") / F.lit(2.0 ** 63) * F.ceil(F.col("documents") / RANGE_ROWS)).alias("part")
    placed = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").select("*", part)
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.select(F.col("source").alias("_source"), F.col("part").alias("_part"),
                                F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("before_part")))
    parts = maybe_broadcast(parts, parts.count())
    inside = Window.partitionBy("source", "part").orderBy("key", id_column, "size").rowsBetween(
        Window.unboundedPreceding, -1)
    summed = placed.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    before = F.col("before_part") + F.col("_inside")
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return (summed.join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
            .select(id_column, "source", "key", "size", "source_size", "target",
                    (passes * F.col("size") + last).cast("long").alias("taken")))


def mix(docs: DataFrame, size: Column, weight: str, id_column: str = "doc_id", text: str = "text",
        seed: int = 0, **bounds: float) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it.

    Documents stay whole, so a source may miss its target by half a document. A source's
    budget ends at one key, so only a row per source meets the texts, which aren't shuffled.
    """
    taken = take(docs, size, weight, id_column=id_column, text=text, seed=seed, **bounds)
    share = F.col("taken") / F.col("size")
    # Shares fall with the key: from passes + 1, over the cut document's, to passes.
    cuts = stored(taken.where("size > 0").groupBy("source").agg(
        F.floor(F.min(share)).alias("_passes"),
        F.max(F.when(share >= F.floor(share) + 0.5, F.col("key"))).alias("_part_key"),
        F.max(F.struct(F.floor(share).alias("copies"), "key")).alias("_whole")))
    cuts = maybe_broadcast(cuts, cuts.count()).withColumnRenamed("source", "_source")
    key = F.expr(KEY.format(seed=seed, id=id_column, text=text))
    again = ((F.col("_whole.copies") > F.col("_passes")) & (key <= F.col("_whole.key"))) | (key <= F.col("_part_key"))
    copies = F.coalesce("_passes", F.lit(1)) + F.when(again, 1).otherwise(0)
    return (docs.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select(docs.columns))
