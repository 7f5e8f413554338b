"""Exploratory statistics of the shop: the wide event table, frequency tables,
age summary, per-location type mix, category and brand counts, and price
box-plot figures (exact and approximate)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.config import VALID_TYPES


def enrich_interactions(interactions: DataFrame, event_context: DataFrame, users: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Events inner-joined with context rows, the shopper and the product.

    The context's location stays ``location``; the shopper's is ``location_user``.
    """
    return (interactions.select("interaction_id", "user_id", "product_id", "interaction_type", "ts")
            .join(event_context.select("interaction_id", "time_of_day", "device", "location"), "interaction_id")
            .join(users.select("user_id", F.col("location").alias("location_user"), "age", "gender"), "user_id")
            .join(products.select("product_id", "category", "brand", "price"), "product_id")
            .select("interaction_id", "user_id", "product_id", "interaction_type", "ts", "time_of_day",
                    "device", "location", "location_user", "age", "gender", "category", "brand", "price"))


ENRICH_INTERACTIONS_SQL = """
SELECT i.interaction_id, i.user_id, i.product_id, i.interaction_type, i.ts, c.time_of_day, c.device, c.location,
       u.location AS location_user, u.age, u.gender, p.category, p.brand, p.price
FROM interactions i JOIN event_context c USING (interaction_id)
JOIN users u ON u.user_id = i.user_id JOIN products p ON p.product_id = i.product_id
"""

# The frequency tables of the exploratory report: (table, column, keep only the top n).
VALUE_COUNT_COLUMNS = (
    ("event_context", "location", None),
    ("event_context", "device", None),
    ("event_context", "time_of_day", None),
    ("interactions", "interaction_type", None),
    ("products", "category", None),
    ("products", "brand", 10),
    ("users", "location", None),
    ("users", "gender", None),
    ("reviews", "rating", None),
)


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One frequency table per listed column, nulls dropped, every row counted."""
    parts = []
    for table, column, top in VALUE_COUNT_COLUMNS:
        counts = (tables[table].where(F.col(column).isNotNull())
                  .groupBy(F.col(column).cast("string").alias("value"))
                  .agg(F.count(F.lit(1)).alias("n"))
                  .select(F.lit(f"{table}.{column}").alias("column_name"), "value", "n"))
        if top is not None:
            counts = counts.orderBy(F.col("n").desc(), F.col("value")).limit(top)
        parts.append(counts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _vc_sql(table: str, column: str, top: int | None) -> str:
    base = (f"SELECT '{table}.{column}' AS column_name, CAST({column} AS VARCHAR) AS value, COUNT(*) AS n "
            f"FROM {table} WHERE {column} IS NOT NULL GROUP BY 2")
    if top:
        base = f"SELECT * FROM ({base}) ORDER BY n DESC, value LIMIT {top}"
    return f"({base})"


VALUE_COUNTS_SQL = "\nUNION ALL\n".join(_vc_sql(*c) for c in VALUE_COUNT_COLUMNS)


def describe_age(users: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles, max of age."""
    a = F.col("age").cast("double")
    q = F.percentile(a, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (users.where(F.col("age").isNotNull())
            .agg(F.count(F.lit(1)).alias("count"), F.avg(a).alias("mean"), F.stddev_samp(a).alias("std"),
                 F.min(a).alias("min"), q.alias("_q"), F.max(a).alias("max"))
            .select("count", "mean", "std", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"), "max"))


DESCRIBE_AGE_SQL = """
SELECT COUNT(*) AS count, AVG(age) AS mean, STDDEV_SAMP(age) AS std, CAST(MIN(age) AS DOUBLE) AS min,
       quantile_cont(age, 0.25) AS p25, quantile_cont(age, 0.5) AS p50, quantile_cont(age, 0.75) AS p75,
       CAST(MAX(age) AS DOUBLE) AS max
FROM users WHERE age IS NOT NULL
"""


def type_mix_by_location(enriched: DataFrame) -> DataFrame:
    """Share of each valid type among a context location's events, 3 decimals (half even)."""
    rows = enriched.where(F.col("location").isNotNull())
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count(F.when(F.col("interaction_type") == t, 1)).alias(f"_{t}") for t in VALID_TYPES]
    g = rows.groupBy("location").agg(*aggs)
    return g.select("location", *[F.bround(F.col(f"_{t}") / F.col("_n"), 3).alias(t) for t in VALID_TYPES])


TYPE_MIX_BY_LOCATION_SQL = """
SELECT location,
       round_even(COUNT(*) FILTER (WHERE interaction_type = 'view') / COUNT(*), 3) AS view,
       round_even(COUNT(*) FILTER (WHERE interaction_type = 'add_to_cart') / COUNT(*), 3) AS add_to_cart,
       round_even(COUNT(*) FILTER (WHERE interaction_type = 'purchase') / COUNT(*), 3) AS purchase
FROM (""" + ENRICH_INTERACTIONS_SQL + """) WHERE location IS NOT NULL GROUP BY location
"""


def count_by_location(enriched: DataFrame, dimension: str) -> DataFrame:
    """Rows per (context location, product category or brand), both non-null."""
    return (enriched.where(F.col("location").isNotNull() & F.col(dimension).isNotNull())
            .groupBy("location", dimension).agg(F.count(F.lit(1)).alias("n")))


def _count_sql(d: str) -> str:
    return (f"SELECT location, {d}, COUNT(*) AS n FROM ({ENRICH_INTERACTIONS_SQL}) "
            f"WHERE location IS NOT NULL AND {d} IS NOT NULL GROUP BY 1, 2")


CATEGORY_BY_LOCATION_SQL = _count_sql("category")
BRAND_BY_LOCATION_SQL = _count_sql("brand")


def price_by_location(enriched: DataFrame) -> DataFrame:
    """Box-plot figures of price per context location, one observation per event.

    Exact quartiles use ``percentile``, whose state is a count per distinct
    price (bounded by the catalog), merged across tasks. The fences are joined
    back per location for the whisker and outlier aggregates.
    """
    obs = enriched.where(F.col("location").isNotNull() & F.col("price").isNotNull()).select("location", "price")
    q = F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = obs.groupBy("location").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "location", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    stats = stats.withColumn("_lo", F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))) \
                 .withColumn("_hi", F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")))
    fences = obs.join(stats.select("location", "_lo", "_hi"), "location").groupBy("location").agg(
        F.min(F.when(F.col("price") >= F.col("_lo"), F.col("price"))).alias("lower_whisker"),
        F.max(F.when(F.col("price") <= F.col("_hi"), F.col("price"))).alias("upper_whisker"),
        F.count(F.when((F.col("price") < F.col("_lo")) | (F.col("price") > F.col("_hi")), 1)).alias("outliers"))
    return stats.join(fences, "location").select("location", "n", "q1", "median", "q3", "lower_whisker",
                                                 "upper_whisker", "outliers")


PRICE_BY_LOCATION_SQL = """
WITH o AS (SELECT location, price FROM (""" + ENRICH_INTERACTIONS_SQL + """) WHERE location IS NOT NULL AND price IS NOT NULL),
s AS (SELECT location, COUNT(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM o GROUP BY location),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s)
SELECT f.location, f.n, f.q1, f.median, f.q3,
       MIN(o.price) FILTER (WHERE o.price >= f.lo) AS lower_whisker,
       MAX(o.price) FILTER (WHERE o.price <= f.hi) AS upper_whisker,
       COUNT(*) FILTER (WHERE o.price < f.lo OR o.price > f.hi) AS outliers
FROM f JOIN o USING (location) GROUP BY f.location, f.n, f.q1, f.median, f.q3
"""


def approx_price_quartiles_by_location(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles (observed values, rank error about 1/accuracy) and exact n."""
    obs = enriched.where(F.col("location").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return obs.groupBy("location").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "location", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
