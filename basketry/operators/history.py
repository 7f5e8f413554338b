"""Shopper history: carts, orders, event summaries, preference shares, recent
activity and the assembled profile. All are computed for every shopper at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.config import EVENT_WEIGHTS
from basketry.functions.expressions import mapped_weight
from basketry.operators.ranking import rank_within

PRODUCT_DETAILS = ("product_name", "price", "description", "category", "brand")


def typed_events(interactions: DataFrame, products: DataFrame, interaction_type: str) -> DataFrame:
    """Events of one exact type on catalog products, with product details."""
    ev = interactions.where((F.col("interaction_type") == interaction_type) & F.col("user_id").isNotNull())
    return ev.join(products.select("product_id", *PRODUCT_DETAILS), "product_id").select(
        "user_id", "interaction_id", "ts", "product_id", *PRODUCT_DETAILS)


def cart_events(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Every add-to-cart event; purchases do not empty the cart. Read by ts descending."""
    return typed_events(interactions, products, "add_to_cart")


def order_history(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Every purchase event with product details."""
    return typed_events(interactions, products, "purchase")


def _typed_sql(t: str) -> str:
    return f"""
SELECT i.user_id, i.interaction_id, i.ts, i.product_id, p.product_name, p.price, p.description, p.category, p.brand
FROM interactions i JOIN products p USING (product_id)
WHERE i.interaction_type = '{t}' AND i.user_id IS NOT NULL
"""


CART_EVENTS_SQL = _typed_sql("add_to_cart")
ORDER_HISTORY_SQL = _typed_sql("purchase")

MONEY = T.DecimalType(18, 2)


def cart_lines(cart: DataFrame) -> DataFrame:
    """Quantity and exact line total per (user, product) of the cart."""
    lines = cart.groupBy("user_id", "product_id").agg(
        F.first("product_name").alias("product_name"), F.first("price").alias("price"),
        F.count(F.lit(1)).alias("quantity"))
    cents = F.round(F.col("price").cast(T.DecimalType(38, 10)), 2)
    return lines.select("user_id", "product_id", "product_name", "price", "quantity",
                        (cents * F.col("quantity")).cast(MONEY).alias("line_total"))


CART_LINES_SQL = """
WITH c AS (""" + CART_EVENTS_SQL + """)
SELECT user_id, product_id, any_value(product_name) AS product_name, any_value(price) AS price,
       COUNT(*) AS quantity,
       CAST(round(CAST(any_value(price) AS DECIMAL(38, 10)), 2) * COUNT(*) AS DECIMAL(18, 2)) AS line_total
FROM c GROUP BY user_id, product_id
"""


def cart_totals(lines: DataFrame) -> DataFrame:
    """Items and exact cart total per user."""
    return lines.groupBy("user_id").agg(
        F.sum("quantity").alias("items"),
        F.coalesce(F.sum("line_total"), F.lit(0).cast(MONEY)).cast(MONEY).alias("cart_total"))


CART_TOTALS_SQL = """
SELECT user_id, SUM(quantity) AS items, CAST(COALESCE(SUM(line_total), 0) AS DECIMAL(18, 2)) AS cart_total
FROM (""" + CART_LINES_SQL + """) GROUP BY user_id
"""


def interaction_summary(interactions: DataFrame) -> DataFrame:
    """Events per user and exact interaction type (unknown products and types included)."""
    return (interactions.where(F.col("user_id").isNotNull())
            .groupBy("user_id", "interaction_type").agg(F.count(F.lit(1)).alias("n")))


INTERACTION_SUMMARY_SQL = """
SELECT user_id, interaction_type, COUNT(*) AS n FROM interactions WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def preference_shares(interactions: DataFrame, products: DataFrame, dimension: str) -> DataFrame:
    """Share of a user's profile weight (1/3/5, other types 1) per category or brand.

    Events on unknown products and on null or empty values are skipped; the
    denominator is the user's weight over the events kept.
    """
    ev = (interactions.where(F.col("user_id").isNotNull())
          .join(products.select("product_id", dimension), "product_id")
          .where(F.col(dimension).isNotNull() & (F.col(dimension) != "")))
    sums = ev.groupBy("user_id", dimension).agg(
        F.sum(mapped_weight("interaction_type", EVENT_WEIGHTS, default=1)).cast("long").alias("weight"))
    total = F.sum("weight").over(Window.partitionBy("user_id"))
    return sums.select("user_id", dimension, "weight", (F.col("weight") / total).alias("share"))


def category_preferences(interactions: DataFrame, products: DataFrame) -> DataFrame:
    return preference_shares(interactions, products, "category")


def brand_preferences(interactions: DataFrame, products: DataFrame) -> DataFrame:
    return preference_shares(interactions, products, "brand")


def _pref_sql(d: str) -> str:
    return f"""
WITH s AS (SELECT i.user_id, p.{d},
                  CAST(SUM(CASE interaction_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 5 ELSE 1 END) AS BIGINT) AS weight
           FROM interactions i JOIN products p USING (product_id)
           WHERE i.user_id IS NOT NULL AND p.{d} IS NOT NULL AND p.{d} <> ''
           GROUP BY 1, 2)
SELECT user_id, {d}, weight, weight / SUM(weight) OVER (PARTITION BY user_id) AS share FROM s
"""


CATEGORY_PREFERENCES_SQL = _pref_sql("category")
BRAND_PREFERENCES_SQL = _pref_sql("brand")


def recent_activity(interactions: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """A user's n newest events (ts, then id, descending), then known products only.

    The limit comes before the catalog join, so fewer than n rows may remain.
    """
    ev = interactions.where(F.col("user_id").isNotNull())
    top = rank_within(ev, ["user_id"], [F.col("ts").desc(), F.col("interaction_id").desc()], n)
    return (top.join(products.select("product_id", "product_name", "category", "brand", "price"), "product_id")
            .select("user_id", F.col("rank").cast("int"), "interaction_id", "product_id", "interaction_type",
                    "ts", "product_name", "category", "brand", "price"))


RECENT_ACTIVITY_SQL = """
WITH r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, interaction_id DESC) AS INTEGER) AS rank
           FROM interactions WHERE user_id IS NOT NULL)
SELECT r.user_id, r.rank, r.interaction_id, r.product_id, r.interaction_type, r.ts,
       p.product_name, p.category, p.brand, p.price
FROM r JOIN products p USING (product_id) WHERE r.rank <= 10
"""


def _to_map(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per-user map of key to value; a null key cannot be a map key and is left out."""
    return df.where(F.col(key).isNotNull()).groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct(key, value))).alias(name))


def user_profiles(users: DataFrame, interactions: DataFrame, products: DataFrame) -> DataFrame:
    """One profile row per user: e-mail, preferences, counts, shares and recent activity.

    Every collection is built per user by a grouped aggregation (bounded by
    the user's distinct types, categories, brands and 10 recent events), then
    left-joined to the users, with empty collections where a user has none.
    """
    counts = _to_map(interaction_summary(interactions), "interaction_type", "n", "type_counts")
    cats = _to_map(category_preferences(interactions, products), "category", "share", "category_shares")
    brands = _to_map(brand_preferences(interactions, products), "brand", "share", "brand_shares")
    recent = (recent_activity(interactions, products)
              .groupBy("user_id")
              .agg(F.sort_array(F.collect_list(F.struct(
                  "rank", "interaction_id", "product_id", "interaction_type", "ts", "product_name"))).alias("_r"))
              .select("user_id", F.transform("_r", lambda e: F.struct(
                  e["interaction_id"].alias("interaction_id"), e["product_id"].alias("product_id"),
                  e["interaction_type"].alias("interaction_type"), e["ts"].alias("ts"),
                  e["product_name"].alias("product_name"))).alias("recent")))
    empty_map_long = F.create_map().cast("map<string,bigint>")
    empty_map_double = F.create_map().cast("map<string,double>")
    recent_type = ("array<struct<interaction_id:bigint,product_id:bigint,interaction_type:string,"
                   "ts:timestamp,product_name:string>>")
    return (users.select("user_id", "email", "preferences")
            .join(counts, "user_id", "left").join(cats, "user_id", "left")
            .join(brands, "user_id", "left").join(recent, "user_id", "left")
            .select("user_id", "email",
                    F.coalesce("preferences", F.create_map().cast("map<string,string>")).alias("preferences"),
                    F.coalesce("type_counts", empty_map_long).alias("type_counts"),
                    F.coalesce("category_shares", empty_map_double).alias("category_shares"),
                    F.coalesce("brand_shares", empty_map_double).alias("brand_shares"),
                    F.coalesce("recent", F.array().cast(recent_type)).alias("recent")))


def lookup_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog details of every product id that reviews mention (semi-join)."""
    return (products.select("product_id", "product_name", "category", "brand", "price")
            .join(reviews.select("product_id"), "product_id", "left_semi"))


LOOKUP_PRODUCTS_SQL = """
SELECT product_id, product_name, category, brand, price FROM products
WHERE product_id IN (SELECT product_id FROM reviews)
"""
