"""Ranking building blocks: per-key top-k, max normalisation, catalog details,
the dense catalog view, and the lowest free positions of an ordered list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.expressions import score_key
from basketry.operators.events import USER_ITEM_WEIGHTS_SQL

# Products that a user of the dense view meets at once.
CATALOG_BLOCK = 1000
# Dense rows that one task makes, about.
DENSE_ROWS = 5_000_000


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int | None,
                rank_col: str = "rank") -> DataFrame:
    """Number rows 1..n per ``keys`` by ``order`` and keep the first ``k``.

    ``row_number() <= k`` over a window lets Spark plan a WindowGroupLimit, so
    each task keeps only its k best rows per key before the final sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out


def top_k(weights: DataFrame, k: int = 10, key: str = "user_id", item: str = "product_id",
          score: str = "weight") -> DataFrame:
    """The k highest ``score`` rows per key, ties to the lower item id."""
    ranked = rank_within(weights, [key], [F.col(score).desc(), F.col(item).asc()], k)
    return ranked.select(key, "rank", item, score)


TOP_K_SQL = """
SELECT user_id, rank, product_id, weight FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, product_id) AS INTEGER) AS rank
  FROM ({uiw})) WHERE rank <= 10
""".format(uiw=USER_ITEM_WEIGHTS_SQL)


def top_scores(scores: DataFrame, k: int | None, key: str = "user_id", item: str = "product_id",
               score: str = "score") -> DataFrame:
    """Top k by score rounded to 9 decimals descending, ties by item ascending."""
    return rank_within(scores, [key], [score_key(score).desc(), F.col(item).asc()], k)


def max_normalize(scores: DataFrame, value: str = "weight", key: str = "user_id",
                  out: str = "normalized") -> DataFrame:
    """Divide by the key's largest value when that is positive, else keep it."""
    m = F.max(value).over(Window.partitionBy(key))
    return scores.withColumn(out, F.when(m > 0, F.col(value) / m).otherwise(F.col(value).cast("double")))


def attach_products(ranked: DataFrame, products: DataFrame,
                    columns: Sequence[str] = ("product_name", "category", "brand", "price")) -> DataFrame:
    """Add catalog details after ranking; ids the catalog lacks drop out, ranks are kept."""
    return ranked.join(products.select("product_id", *columns), "product_id")


def align_scores(weights: DataFrame, products: DataFrame) -> DataFrame:
    """Dense form: every active user paired with every catalog row, 0 where absent.

    Its size is users x catalog by definition; it is meant for small catalogs
    or a restricted set of users, never as an input of the ranking jobs.
    """
    # Products are packed into blocks, and a user meets blocks. What is joined and shuffled are
    # these pairs; the dense rows are made last and go nowhere.
    users, size = weights.select("user_id").distinct(), products.count()
    blocks = 1 + size // CATALOG_BLOCK
    block = F.pmod(F.xxhash64("product_id"), F.lit(blocks)).cast("int").alias("_block")
    catalog = products.groupBy(block).agg(F.collect_list("product_id").alias("_products"))
    own = weights.groupBy("user_id", block).agg(F.map_from_entries(F.collect_list(F.struct("product_id", "weight"))).alias("_weights"))
    grid = users.select("user_id", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))
    # Dealt out by the rows to come: the pairs alone would seem little work.
    grid = grid.repartition(1 + users.count() * size // DENSE_ROWS, "user_id", "_block")
    return (grid.join(own, ["user_id", "_block"], "left").join(catalog, "_block")
            .select("user_id", "_weights", F.explode("_products").alias("product_id"))
            .select("user_id", "product_id", F.coalesce(F.col("_weights")[F.col("product_id")], F.lit(0)).cast("long").alias("weight")))


def first_free_ranks(needs: DataFrame, excluded: DataFrame | None, keys: Sequence[str],
                     need: str = "need", size: str = "size", rank: str = "rank") -> DataFrame:
    """The lowest positions of an ordered list that are not excluded.

    ``needs`` has one row per key with how many positions are wanted (``need``)
    and the list length (``size``); ``excluded`` holds the excluded positions
    (1-based) per key. Returns ``(keys, slot, position)`` for slots 1..need.

    Works on the gaps between excluded positions with a window and bounded
    ``sequence`` explodes, so it never enumerates the list itself: the cost is
    the number of excluded positions plus the number of slots returned.
    """
    keys = list(keys)
    if excluded is None:
        spans = needs.select(*keys, F.lit(1).alias("_lo"), F.least(F.col(need), F.col(size)).alias("_hi"),
                             F.lit(0).alias("_off"))
        return (spans.select(*keys, "_off", F.explode(F.sequence("_lo", "_hi")).alias("slot"))
                .select(*keys, F.col("slot").cast("int").alias("slot"),
                        (F.col("slot") + F.col("_off")).cast("long").alias("position")))
    ex = (excluded.select(*keys, F.col(rank).alias("_e")).distinct()
          .join(needs.select(*keys), keys, "left_semi"))
    w = Window.partitionBy(*keys).orderBy("_e")
    ex = ex.withColumn("_i", F.row_number().over(w)).withColumn("_prev", F.lag("_e", 1, 0).over(w))
    # Free positions before the i-th excluded one: slots (prev - (i-1), e - i], offset i - 1.
    gaps = (ex.join(needs, keys)
            .select(*keys, (F.col("_prev") - F.col("_i") + 2).alias("_lo"),
                    F.least(F.col("_e") - F.col("_i"), F.col(need)).alias("_hi"),
                    (F.col("_i") - 1).alias("_off")))
    # After the last excluded position: slots (e_m - m, need], offset m, within the list.
    tail = (needs.join(ex.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"), F.max("_e").alias("_last")),
                       keys, "left")
            .select(*keys, (F.coalesce("_last", F.lit(0)) - F.coalesce("_m", F.lit(0)) + 1).alias("_lo"),
                    F.least(F.col(need), F.col(size) - F.coalesce("_m", F.lit(0))).alias("_hi"),
                    F.coalesce("_m", F.lit(0)).alias("_off")))
    spans = gaps.unionByName(tail).where(F.col("_lo") <= F.col("_hi"))
    return (spans.select(*keys, "_off", F.explode(F.sequence("_lo", "_hi")).alias("slot"))
            .select(*keys, F.col("slot").cast("int").alias("slot"),
                    (F.col("slot") + F.col("_off")).cast("long").alias("position")))


def dense_positions(df: DataFrame, order: Sequence[str], out: str = "position",
                    base: int = 0) -> DataFrame:
    """Number all rows ``base, base+1, ...`` by ``order`` without a single-task sort.

    Approximate quantiles of the first order column (a number or timestamp)
    split the rows into value ranges; rows are numbered inside their range by
    a window, and each range is offset by the row count of the ranges before
    it. Only the range boundaries and one count per range reach the driver,
    at most ``spark.sql.shuffle.partitions`` of each. Equal first values share
    a range, so ties are numbered by the remaining order columns. ``order``
    must be unique per row for the numbering to be repeatable.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    first = F.col(order[0])
    if dict(df.dtypes)[order[0]].startswith("timestamp"):
        first = F.unix_micros(first)
    keyed = df.withColumn("_key", first.cast("double"))
    bounds = sorted(set(keyed.approxQuantile("_key", [i / parts for i in range(1, parts)], 0.001)))
    bucket = (F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds]), lambda b: b < F.col("_key")))
              if bounds else F.lit(0))
    keyed = keyed.withColumn("_bucket", bucket)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1
    return (keyed.withColumn("_local", local)
            .join(F.broadcast(offsets), "_bucket")
            .withColumn(out, (F.col("_offset") + F.col("_local") + F.lit(base)).cast("long"))
            .drop("_bucket", "_local", "_offset", "_key"))


MAX_NORMALIZE_SQL = """
SELECT user_id, product_id, weight,
       CASE WHEN MAX(weight) OVER (PARTITION BY user_id) > 0 THEN weight / MAX(weight) OVER (PARTITION BY user_id)
            ELSE CAST(weight AS DOUBLE) END AS normalized
FROM ({uiw})
""".format(uiw=USER_ITEM_WEIGHTS_SQL)

ATTACH_PRODUCTS_SQL = """
SELECT t.user_id, t.rank, t.product_id, t.weight, p.product_name, p.category, p.brand, p.price
FROM ({top}) t JOIN products p USING (product_id)
""".format(top=TOP_K_SQL)

ALIGN_SCORES_SQL = """
WITH w AS ({uiw})
SELECT a.user_id, p.product_id, COALESCE(w.weight, 0) AS weight
FROM (SELECT DISTINCT user_id FROM w) a CROSS JOIN products p
LEFT JOIN w ON w.user_id = a.user_id AND w.product_id = p.product_id
""".format(uiw=USER_ITEM_WEIGHTS_SQL)
