"""Event-log operators: scored events, weights, the user x item matrix, recency,
decay, affinity, seen items, routing status and catalog popularity."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.config import (DECAY_RATE, EVENT_WEIGHTS, LOCATION_WEIGHTS, RECENCY_WINDOW)
from basketry.functions.expressions import mapped_weight, ts_lit


def scored_events(interactions: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Events every strategy scores: both ids present, not after as_of."""
    return interactions.where(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
        & (F.col("ts") <= ts_lit(as_of)))


def weight_interactions(interactions: DataFrame, as_of=None) -> DataFrame:
    """Each scored event's 1/3/5 strategy weight and 1/2/3 location weight."""
    return scored_events(interactions, as_of).select(
        "interaction_id",
        mapped_weight("interaction_type", EVENT_WEIGHTS).alias("weight"),
        mapped_weight("interaction_type", LOCATION_WEIGHTS).alias("location_weight"))


WEIGHT_INTERACTIONS_SQL = """
SELECT interaction_id,
       CASE interaction_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 5 ELSE 0 END AS weight,
       CASE interaction_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'purchase' THEN 3 ELSE 0 END AS location_weight
FROM interactions
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""


def user_item_weights(interactions: DataFrame, as_of=None) -> DataFrame:
    """Sparse user x product matrix of summed 1/3/5 weights; only positive cells.

    The aggregation is partial on the map side, so each task ships at most one
    row per (user, product) it saw, whatever the skew of the raw log.
    """
    return (scored_events(interactions, as_of)
            .groupBy("user_id", "product_id")
            .agg(F.sum(mapped_weight("interaction_type", EVENT_WEIGHTS)).cast("long").alias("weight"))
            .where(F.col("weight") > 0))


USER_ITEM_WEIGHTS_SQL = """
SELECT user_id, product_id, weight FROM (
  SELECT user_id, product_id,
         CAST(SUM(CASE interaction_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 5 ELSE 0 END) AS BIGINT) AS weight
  FROM interactions
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  GROUP BY user_id, product_id) WHERE weight > 0
"""


def recent_interactions(interactions: DataFrame, as_of=None,
                        window: timedelta = RECENCY_WINDOW) -> DataFrame:
    """Scored events with as_of - window <= ts <= as_of (both ends included)."""
    start = ts_lit(as_of) - F.expr(f"INTERVAL {int(window.total_seconds() * 1_000_000)} MICROSECONDS")
    return (scored_events(interactions, as_of)
            .where(F.col("ts") >= start)
            .select("interaction_id", "user_id", "product_id", "interaction_type", "ts"))


RECENT_INTERACTIONS_SQL = """
SELECT interaction_id, user_id, product_id, interaction_type, ts FROM interactions
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
  AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND ts >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 30 DAY
"""


def time_decay(interactions: DataFrame, as_of=None, window: timedelta = RECENCY_WINDOW,
               decay: str = "saturating", rate: float = DECAY_RATE) -> DataFrame:
    """Decayed weight of each recent event by its age in seconds.

    ``saturating``: weight x (1 - exp(-rate x age)); a brand-new event weighs 0.
    ``exponential``: weight x exp(-rate x age); a brand-new event weighs fully.
    """
    age = (F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("ts"))) / F.lit(1e6)
    factor = F.exp(-F.lit(rate) * F.col("age_seconds"))
    if decay == "saturating":
        factor = F.lit(1.0) - factor
    elif decay != "exponential":
        raise ValueError(f"unknown decay {decay!r}")
    return (recent_interactions(interactions, as_of, window)
            .select("interaction_id", "user_id", "product_id",
                    mapped_weight("interaction_type", EVENT_WEIGHTS).alias("weight"),
                    age.alias("age_seconds"))
            .withColumn("final_weight", F.col("weight") * factor))


TIME_DECAY_SQL = """
SELECT interaction_id, user_id, product_id, weight, age_seconds,
       weight * (1 - exp(-0.05 * age_seconds)) AS final_weight
FROM (SELECT interaction_id, user_id, product_id,
             CASE interaction_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 5 ELSE 0 END AS weight,
             (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(ts)) / 1e6 AS age_seconds
      FROM interactions
      WHERE user_id IS NOT NULL AND product_id IS NOT NULL
        AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
        AND ts >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 30 DAY)
"""


def affinity_from_decayed(decayed: DataFrame, products: DataFrame) -> DataFrame:
    """Sum decayed weight per (user, category) and (user, brand) of known products."""
    joined = decayed.join(products.select("product_id", "category", "brand"), "product_id")
    long = joined.select(
        "user_id", "final_weight",
        F.explode(F.array(
            F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
            F.struct(F.lit("brand").alias("dimension"), F.col("brand").alias("value")))).alias("d"))
    return (long.where(F.col("d.value").isNotNull())
            .groupBy("user_id", F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"))
            .agg(F.sum("final_weight").alias("weight")))


def recent_affinity(interactions: DataFrame, products: DataFrame, as_of=None,
                    window: timedelta = RECENCY_WINDOW, decay: str = "saturating",
                    rate: float = DECAY_RATE) -> DataFrame:
    """Recent category and brand affinity per user: summed decayed weight."""
    return affinity_from_decayed(time_decay(interactions, as_of, window, decay, rate), products)


RECENT_AFFINITY_SQL = """
WITH d AS (""" + TIME_DECAY_SQL + """),
j AS (SELECT d.user_id, d.final_weight, p.category, p.brand FROM d JOIN products p USING (product_id))
SELECT user_id, 'category' AS dimension, category AS value, SUM(final_weight) AS weight
FROM j WHERE category IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT user_id, 'brand', brand, SUM(final_weight) FROM j WHERE brand IS NOT NULL GROUP BY 1, 3
"""


def seen_items(interactions: DataFrame, as_of=None) -> DataFrame:
    """Distinct products each user touched, ascending (pairs are deduplicated first)."""
    pairs = scored_events(interactions, as_of).select("user_id", "product_id").distinct()
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("product_id")).alias("product_ids"))


def seen_pairs(interactions: DataFrame, as_of=None) -> DataFrame:
    """The same relation as distinct (user_id, product_id) rows, for anti-joins."""
    return scored_events(interactions, as_of).select("user_id", "product_id").distinct()


SEEN_ITEMS_SQL = """
SELECT user_id, list_sort(list(DISTINCT product_id)) AS product_ids FROM interactions
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY user_id
"""


def user_status(users: DataFrame, interactions: DataFrame, as_of=None,
                window: timedelta = RECENCY_WINDOW) -> DataFrame:
    """cold: no event up to as_of; stale: none in the window; warm otherwise."""
    last = (interactions.where(F.col("user_id").isNotNull() & (F.col("ts") <= ts_lit(as_of)))
            .groupBy("user_id").agg(F.max("ts").alias("last_ts")))
    start = ts_lit(as_of) - F.expr(f"INTERVAL {int(window.total_seconds() * 1_000_000)} MICROSECONDS")
    return (users.select("user_id").join(last, "user_id", "left")
            .select("user_id",
                    F.when(F.col("last_ts").isNull(), "cold")
                     .when(F.col("last_ts") < start, "stale")
                     .otherwise("warm").alias("status"),
                    "last_ts"))


USER_STATUS_SQL = """
WITH l AS (SELECT user_id, MAX(ts) AS last_ts FROM interactions
           WHERE user_id IS NOT NULL AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY user_id)
SELECT u.user_id,
       CASE WHEN l.last_ts IS NULL THEN 'cold'
            WHEN l.last_ts < TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 30 DAY THEN 'stale'
            ELSE 'warm' END AS status,
       l.last_ts
FROM users u LEFT JOIN l USING (user_id)
"""


def popularity_scores(interactions: DataFrame, products: DataFrame, as_of=None) -> DataFrame:
    """Event count per catalog product over the largest count.

    The global maximum is a scalar subquery (a one-row aggregate), not a
    window over all rows, so no single task has to see every product.
    """
    counts = (scored_events(interactions, as_of)
              .join(products.select("product_id"), "product_id", "left_semi")
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("events")))
    top = counts.agg(F.max("events")).scalar()
    return counts.select("product_id", "events", (F.col("events") / top).alias("score"))


POPULARITY_SCORES_SQL = """
WITH c AS (SELECT product_id, COUNT(*) AS events FROM interactions
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
             AND product_id IN (SELECT product_id FROM products)
           GROUP BY product_id)
SELECT product_id, events, events / (SELECT MAX(events) FROM c) AS score FROM c
"""
