"""Cold-start strategies: everything here depends only on a shopper's home
location or current context, so it is computed once per segment and joined
to the shoppers afterwards.

* location quotas (live): each category's share of the location's 1/2/3
  weight decides its number of slots, filled by the location's top products;
* boosted location scores (older): location popularity with compounding
  boosts for the categories and brands of its popular products;
* context scores: products popular in the same (time of day, device, place);
* the older 70/30 blend of the last two.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.config import EVENT_WEIGHTS, LIST_SIZE, LOCATION_WEIGHTS, SCORE_DECIMALS
from basketry.functions.expressions import mapped_weight, score_key
from basketry.operators.events import popularity_scores, scored_events
from basketry.operators.ranking import rank_within
from basketry.operators.recency import CatalogLayout
from basketry.session import materialize

CONTEXT_KEYS = ("time_of_day", "device", "location")
# Products that a task scores for all segments, about, and the least number of such blocks.
BLOCK_PRODUCTS, LEAST_BLOCKS = 50_000, 12


def cohort_interactions(users: DataFrame, interactions: DataFrame, products: DataFrame,
                        as_of=None) -> DataFrame:
    """Scored events of users with a home location, on catalog products."""
    homes = users.where(F.col("location").isNotNull()).select("user_id", "location")
    return (scored_events(interactions, as_of)
            .join(homes, "user_id")
            .join(products.select("product_id", "category", "brand", "price"), "product_id")
            .select("interaction_id", "location", "user_id", "product_id", "interaction_type",
                    "category", "brand", "price"))


COHORT_INTERACTIONS_SQL = """
SELECT i.interaction_id, u.location, i.user_id, i.product_id, i.interaction_type, p.category, p.brand, p.price
FROM interactions i JOIN users u ON u.user_id = i.user_id AND u.location IS NOT NULL
JOIN products p ON p.product_id = i.product_id
WHERE i.user_id IS NOT NULL AND i.product_id IS NOT NULL AND i.ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""


def location_category_share(cohort: DataFrame) -> DataFrame:
    """Each category's share of a location's 1/2/3 weight."""
    sums = (cohort.where(F.col("category").isNotNull())
            .groupBy("location", "category")
            .agg(F.sum(mapped_weight("interaction_type", LOCATION_WEIGHTS)).cast("long").alias("weight")))
    total = F.sum("weight").over(Window.partitionBy("location"))
    return (sums.withColumn("_total", total).where(F.col("_total") > 0)
            .select("location", "category", "weight", (F.col("weight") / F.col("_total")).alias("share")))


LOCATION_CATEGORY_SHARE_SQL = """
WITH s AS (SELECT location, category,
                  CAST(SUM(CASE interaction_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'purchase' THEN 3 ELSE 0 END) AS BIGINT) AS weight
           FROM ({cohort}) WHERE category IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, SUM(weight) OVER (PARTITION BY location) AS total FROM s)
SELECT location, category, weight, weight / total AS share FROM t WHERE total > 0
""".format(cohort=COHORT_INTERACTIONS_SQL)


def category_quotas(shares: DataFrame, n_items: int = LIST_SIZE) -> DataFrame:
    """Slots per category: share x n rounded half to even, then corrected.

    diff = n - sum of quotas. If positive, the diff largest shares gain one
    slot; if negative, the -diff smallest shares lose one (possibly below 0).
    Share ties go to the category first in code-point order.
    """
    loc = Window.partitionBy("location")
    q = shares.withColumn("_q", F.bround(F.col("share") * F.lit(n_items), 0).cast("int"))
    q = q.withColumn("_diff", F.lit(n_items) - F.sum("_q").over(loc))
    q = q.withColumn("_up", F.row_number().over(loc.orderBy(F.col("share").desc(), F.col("category"))))
    q = q.withColumn("_down", F.row_number().over(loc.orderBy(F.col("share").asc(), F.col("category"))))
    quota = (F.col("_q")
             + F.when((F.col("_diff") > 0) & (F.col("_up") <= F.col("_diff")), 1).otherwise(0)
             - F.when((F.col("_diff") < 0) & (F.col("_down") <= -F.col("_diff")), 1).otherwise(0))
    return q.select("location", "category", "share", quota.cast("int").alias("quota"))


CATEGORY_QUOTAS_SQL = """
WITH q AS (SELECT *, CAST(round_even(share * 20, 0) AS INTEGER) AS q0 FROM ({shares})),
d AS (SELECT *, 20 - SUM(q0) OVER (PARTITION BY location) AS diff,
             row_number() OVER (PARTITION BY location ORDER BY share DESC, category) AS up,
             row_number() OVER (PARTITION BY location ORDER BY share ASC, category) AS down FROM q)
SELECT location, category, share,
       CAST(q0 + CASE WHEN diff > 0 AND up <= diff THEN 1 ELSE 0 END
               - CASE WHEN diff < 0 AND down <= -diff THEN 1 ELSE 0 END AS INTEGER) AS quota
FROM d
""".format(shares=LOCATION_CATEGORY_SHARE_SQL)


def demographic_recs(cohort: DataFrame, quotas: DataFrame) -> DataFrame:
    """Fill each category's quota with the location's most weighted products in it."""
    weights = (cohort.where(F.col("category").isNotNull())
               .groupBy("location", "category", "product_id")
               .agg(F.sum(mapped_weight("interaction_type", LOCATION_WEIGHTS)).cast("long").alias("weight")))
    open_ = quotas.where(F.col("quota") > 0).select("location", "category", "quota")
    picked = rank_within(weights.join(open_, ["location", "category"]), ["location", "category"],
                         [F.col("weight").desc(), F.col("product_id")], None, "_rn")
    picked = picked.where(F.col("_rn") <= F.col("quota"))
    ranked = rank_within(picked, ["location"], [F.col("category"), F.col("_rn")], None)
    return ranked.select("location", F.col("rank").cast("int"), "product_id", "category", "weight")


DEMOGRAPHIC_RECS_SQL = """
WITH w AS (SELECT location, category, product_id,
                  CAST(SUM(CASE interaction_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'purchase' THEN 3 ELSE 0 END) AS BIGINT) AS weight
           FROM ({cohort}) WHERE category IS NOT NULL GROUP BY 1, 2, 3),
q AS ({quotas}),
r AS (SELECT w.*, q.quota, row_number() OVER (PARTITION BY w.location, w.category ORDER BY weight DESC, product_id) AS rn
      FROM w JOIN q ON q.location = w.location AND q.category = w.category AND q.quota > 0)
SELECT location, CAST(row_number() OVER (PARTITION BY location ORDER BY category, rn) AS INTEGER) AS rank,
       product_id, category, weight
FROM r WHERE rn <= quota
""".format(cohort=COHORT_INTERACTIONS_SQL, quotas=CATEGORY_QUOTAS_SQL)


def location_top_products(users: DataFrame, interactions: DataFrame, products: DataFrame,
                          as_of=None, n: int = 5) -> DataFrame:
    """Each home location's n most weighted products (1/3/5), unknown ids kept as Unknown."""
    homes = users.where(F.col("location").isNotNull()).select("user_id", "location")
    sums = (scored_events(interactions, as_of).join(homes, "user_id")
            .groupBy("location", "product_id")
            .agg(F.sum(mapped_weight("interaction_type", EVENT_WEIGHTS)).cast("long").alias("weight")))
    top = rank_within(sums, ["location"], [F.col("weight").desc(), F.col("product_id")], n)
    return (top.join(products.select("product_id", "product_name"), "product_id", "left")
            .select("location", F.col("rank").cast("int"), "product_id", "weight",
                    F.coalesce("product_name", F.lit("Unknown")).alias("product_name")))


LOCATION_TOP_PRODUCTS_SQL = """
WITH s AS (SELECT u.location, i.product_id,
                  CAST(SUM(CASE interaction_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 5 ELSE 0 END) AS BIGINT) AS weight
           FROM interactions i JOIN users u ON u.user_id = i.user_id AND u.location IS NOT NULL
           WHERE i.user_id IS NOT NULL AND i.product_id IS NOT NULL AND i.ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
           GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY location ORDER BY weight DESC, product_id) AS INTEGER) AS rank FROM s)
SELECT r.location, r.rank, r.product_id, r.weight, COALESCE(p.product_name, 'Unknown') AS product_name
FROM r LEFT JOIN products p USING (product_id) WHERE rank <= 5
"""


# ---------------------------------------------------------------- boosted location scores

def _fold_boosts(groups: DataFrame, start: DataFrame, key: str, value: str) -> DataFrame:
    """Compounding boosts: for groups in order, boost = 0.1 x M, M = max(M, gmax + boost).

    ``groups``: (key, value, ord, gmax) with at most n_items groups per key;
    ``start``: (key, M). Returns (key, value, boost) and the final M per key.
    The fold runs over a sorted array per key with the built-in ``aggregate``.
    """
    arr = (groups.groupBy(key)
           .agg(F.sort_array(F.collect_list(F.struct("ord", value, "gmax"))).alias("_g")))
    folded = arr.join(start, key).select(
        key, "_g",
        F.aggregate("_g", F.array(F.col("M")),
                    lambda acc, g: F.concat(acc, F.array(F.greatest(
                        F.element_at(acc, -1), g["gmax"] + F.lit(0.1) * F.element_at(acc, -1)))))
        .alias("_m"))
    boosts = folded.select(key, "_m", F.posexplode("_g").alias("_i", "_e")).select(
        key, F.col("_e")[value].alias(value),
        (F.lit(0.1) * F.element_at("_m", F.col("_i") + 1)).alias("boost"))
    final = folded.select(key, F.element_at("_m", -1).alias("M"))
    return boosts, final


def boosted_location_parts(cohort: DataFrame, layout: CatalogLayout, n_items: int = LIST_SIZE):
    """The pieces of the boosted location score, per location.

    Returns ``touched`` (location, product_id, v), ``cat_boost`` (location,
    category, boost), ``brand_boost`` (location, brand, boost) and ``final``
    (location, M). A product's score is (v + its category boost + its brand
    boost) / M, with v = 0 for products the location never touched.
    """
    v = (cohort.groupBy("location", "product_id")
         .agg(F.sum(mapped_weight("interaction_type", EVENT_WEIGHTS)).cast("double").alias("v"))
         .join(layout.products.select("product_id", "category", "brand", "cell_id"), "product_id"))
    v = materialize(v)
    popular = rank_within(v, ["location"], [F.col("v").desc(), F.col("product_id")], n_items, "_ord")
    m0 = v.groupBy("location").agg(F.greatest(F.max("v"), F.lit(0.0)).alias("M"))
    # Category pass: groups are the categories of popular products, by first appearance.
    cat_order = (popular.where(F.col("category").isNotNull())
                 .groupBy("location", "category").agg(F.min("_ord").alias("ord")))
    cat_gmax = v.groupBy("location", "category").agg(F.max("v").alias("_tmax"))
    cat_groups = (cat_order.join(cat_gmax, ["location", "category"], "left")
                  .select("location", "category", "ord",
                          F.greatest(F.coalesce("_tmax", F.lit(0.0)), F.lit(0.0)).alias("gmax")))
    cat_boost, m1 = _fold_boosts(cat_groups, m0, "location", "category")
    # Brand pass: group maxima after the category boosts. Untouched products of a
    # brand score their category boost, so cells with an untouched product count.
    touched_after = (v.join(cat_boost, ["location", "category"], "left")
                     .select("location", "brand", "cell_id", (F.col("v") + F.coalesce("boost", F.lit(0.0))).alias("s")))
    touched_cells = v.groupBy("location", "cell_id").agg(F.count(F.lit(1)).alias("_t"))
    brand_order = (popular.where(F.col("brand").isNotNull())
                   .groupBy("location", "brand").agg(F.min("_ord").alias("ord")))
    cells = layout.cells
    untouched_after = (brand_order.select("location", "brand")
                       .join(cells.select("cell_id", "category", "brand", "size"), "brand")
                       .join(touched_cells, ["location", "cell_id"], "left")
                       .where(F.col("size") - F.coalesce("_t", F.lit(0)) > 0)
                       .join(cat_boost, ["location", "category"], "left")
                       .select("location", "brand", F.coalesce("boost", F.lit(0.0)).alias("s")))
    brand_gmax = (touched_after.select("location", "brand", "s").unionByName(untouched_after)
                  .groupBy("location", "brand").agg(F.max("s").alias("gmax")))
    brand_groups = brand_order.join(brand_gmax, ["location", "brand"], "left") \
        .select("location", "brand", "ord", F.coalesce("gmax", F.lit(0.0)).alias("gmax"))
    brand_boost, m2 = _fold_boosts(brand_groups, m1, "location", "brand")
    final = m1.select("location", F.col("M").alias("_m1")).join(m2, "location", "left") \
        .select("location", F.coalesce("M", "_m1").alias("M"))
    # Small per-location results that every later step reads: stored once.
    return (materialize(v.select("location", "product_id", "v")), materialize(cat_boost),
            materialize(brand_boost), materialize(final))


def best_products(layout: CatalogLayout, segments: DataFrame, parts: tuple[DataFrame, ...], contexts: DataFrame | None,
                  k: int, shares: tuple[float, float] = (1.0, 0.0)) -> DataFrame:
    """The k best catalog products of each segment by ``shares[0]`` x d + ``shares[1]`` x c.

    ``segments`` are distinct (location, context), ``parts`` the pieces of the boosted location
    score d, and ``contexts`` has the context score c as (context, product_id, score). Products
    are dealt into blocks, and all segments meet each block in one task, which keeps k products
    per segment. So the scores of segments over the catalog are never rows. Returns
    (location, context, rank, product_id, score, in_context), the last one if c > d.
    """
    v, cat_boost, brand_boost, final = parts
    blocks = LEAST_BLOCKS + layout.size // BLOCK_PRODUCTS
    block = F.pmod(F.xxhash64("product_id"), F.lit(blocks)).alias("block")

    def listed(scores: DataFrame, kind: str, value: str) -> DataFrame:
        none = F.lit(None).cast("string")
        return scores.groupBy(block, F.col(kind).alias("name")).agg(F.collect_list(F.struct("product_id", value)).alias("l")).select(
            "block", F.lit(kind).alias("kind"), "name", none.alias("category"), none.alias("brand"),
            F.col("l.product_id").alias("products"), F.col(f"l.{value}").alias("scores"))

    facts = layout.products.groupBy(block, "category", "brand").agg(F.collect_list("product_id").alias("products")).select(
        "block", F.lit("cell").alias("kind"), F.lit(None).cast("string").alias("name"), "category", "brand", "products",
        F.lit(None).cast("array<double>").alias("scores")).unionByName(listed(v, "location", "v"))
    if contexts is not None:
        facts = facts.unionByName(listed(contexts, "context", "score"))

    def boosts(rows: DataFrame, kind: str, names: str) -> DataFrame:
        return rows.groupBy("location").agg(F.collect_list(F.struct(kind, "boost")).alias("l")).select(
            "location", F.col(f"l.{kind}").alias(names), F.col("l.boost").alias(f"{kind}_boosts"))

    met = (segments.join(final, "location", "left").join(boosts(cat_boost, "category", "categories"), "location", "left")
           .join(boosts(brand_boost, "brand", "brands"), "location", "left")
           .select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "location", "context", "M",
                   "categories", "category_boosts", "brands", "brand_boosts"))

    def best(segments: pa.Table, facts: pa.Table) -> pa.Table:
        return _best_in_block(segments, facts, k, shares)

    found = (met.repartition(2 * blocks, "block").groupBy("block").cogroup(facts.repartition(2 * blocks, "block").groupBy("block"))
             .applyInArrow(best, "location string, context string, product_id long, score double, in_context boolean"))
    return rank_within(found, ["location", "context"], [score_key("score").desc(), F.col("product_id")], k)


def _best_in_block(segments: pa.Table, facts: pa.Table, k: int, shares: tuple[float, float]) -> pa.Table:
    schema = pa.schema([("location", pa.string()), ("context", pa.string()), ("product_id", pa.int64()),
                        ("score", pa.float64()), ("in_context", pa.bool_())])
    tables = [schema.empty_table()]
    cells = facts.filter(pc.equal(facts["kind"], "cell"))
    if not len(segments) or not len(cells):
        return tables[0]
    ids = cells["products"].combine_chunks()
    cell = np.repeat(np.arange(len(cells)), ids.value_lengths().to_numpy())
    order = np.argsort(ids.flatten().to_numpy(), kind="stable")
    ids, cell = ids.flatten().to_numpy()[order], cell[order]
    categories, brands = cells["category"].to_pylist(), cells["brand"].to_pylist()
    rows = {(kind, name): row for row, (kind, name) in enumerate(zip(facts["kind"].to_pylist(), facts["name"].to_pylist())) if kind != "cell"}
    products, scores = facts["products"].combine_chunks(), facts["scores"].combine_chunks()

    def dense(kind: str, name: str | None) -> np.ndarray:
        values = np.zeros(len(ids))
        if (row := rows.get((kind, name))) is not None:
            values[np.searchsorted(ids, products[row].values.to_numpy())] = scores[row].values.to_numpy()
        return values

    def boost(segment: dict, names: str, boosts: str, kinds: list[str | None]) -> np.ndarray:
        own = dict(zip(segment[names] or (), segment[boosts] or ()))
        return np.array([own.get(kind, 0.0) for kind in kinds])[cell]

    last, d = (), np.zeros(len(ids))
    for segment in segments.sort_by("location").to_pylist():
        location, most = segment["location"], segment["M"]
        if last != (location,):
            last, d = (location,), np.zeros(len(ids))
            if most is not None:
                # Added in the order in which the boosts compound, so the best product has the largest score exactly.
                d = (dense("location", location) + boost(segment, "categories", "category_boosts", categories)
                     + boost(segment, "brands", "brand_boosts", brands)) / (most if most > 0 else 1.0)
        c = dense("context", segment["context"])
        total = shares[0] * d + shares[1] * c
        # The slack keeps all that may tie after rounding.
        least = np.partition(total, -k)[-k] if len(total) > k else -np.inf
        near = np.flatnonzero(total >= least - 2e-9)
        near = near[np.argsort(-total[near].round(SCORE_DECIMALS), kind="stable")[:k]]
        tables.append(pa.table([pa.array([location] * len(near), pa.string()), pa.array([segment["context"]] * len(near), pa.string()),
                                ids[near], total[near], c[near] > d[near]], schema))
    return pa.concat_tables(tables)


def demographic_scores(cohort: DataFrame, layout: CatalogLayout, n_items: int = LIST_SIZE,
                       k: int = LIST_SIZE) -> DataFrame:
    """Boosted location scores, top k per location."""
    parts = boosted_location_parts(cohort, layout, n_items)
    locations = parts[-1].select("location", F.lit(None).cast("string").alias("context"))
    return best_products(layout, locations, parts, None, k).select("location", F.col("rank").cast("int"), "product_id", "score")


# ---------------------------------------------------------------- context scores

def context_counts(event_context: DataFrame, interactions: DataFrame, products: DataFrame,
                   as_of=None) -> DataFrame:
    """Per (time_of_day, device, location, product): scored events on catalog
    products in that context, each event counted once per distinct context."""
    ctx = event_context.select("interaction_id", *CONTEXT_KEYS).distinct()
    ev = (scored_events(interactions, as_of).select("interaction_id", "product_id")
          .join(products.select("product_id"), "product_id", "left_semi"))
    return ev.join(ctx, "interaction_id").groupBy(*CONTEXT_KEYS, "product_id").agg(
        F.count(F.lit(1)).alias("events"))


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def context_segments(users: DataFrame, user_context: DataFrame) -> DataFrame:
    """(user_id, basis, time_of_day, device, location) of each user: the user's
    context, or basis popularity when the user has none."""
    uc = user_context.select("user_id", *CONTEXT_KEYS)
    return (users.select("user_id").join(uc, "user_id", "left")
            .join(uc.select("user_id").withColumn("_has", F.lit(True)), "user_id", "left")
            .select("user_id", F.when(F.col("_has"), "context").otherwise("popularity").alias("basis"),
                    *CONTEXT_KEYS))


def context_vectors(event_context: DataFrame, interactions: DataFrame, products: DataFrame,
                    as_of=None) -> DataFrame:
    """Normalised context score per (context, product) before any cut."""
    counts = context_counts(event_context, interactions, products, as_of)
    m = F.max("events").over(Window.partitionBy(*CONTEXT_KEYS))
    return counts.select(*CONTEXT_KEYS, "product_id", (F.col("events") / m).alias("score"))


def context_scores(users: DataFrame, user_context: DataFrame, event_context: DataFrame,
                   interactions: DataFrame, products: DataFrame, as_of=None,
                   k: int = LIST_SIZE) -> DataFrame:
    """Each user's k best products in the user's current context, or by catalog
    popularity when the user has no context. Ranked once per context."""
    vec = context_vectors(event_context, interactions, products, as_of)
    top_ctx = rank_within(vec, list(CONTEXT_KEYS), [score_key("score").desc(), F.col("product_id")], k)
    seg = context_segments(users, user_context)
    with_ctx = seg.where(F.col("basis") == "context")
    ctx_rows = with_ctx.alias("u").join(top_ctx.alias("c"), _null_safe_on(with_ctx, top_ctx, CONTEXT_KEYS)) \
        .select(F.col("u.user_id"), F.col("c.rank"), F.col("c.product_id"), F.col("c.score"), F.col("u.basis"))
    pop = bounded_list(_global_top(popularity_scores(interactions, products, as_of), k),
                       ["rank", "product_id", "score"])
    pop_rows = (seg.where(F.col("basis") == "popularity")
                .select("user_id", "basis", F.inline(pop)))
    out = ctx_rows.unionByName(pop_rows.select("user_id", "rank", "product_id", "score", "basis"))
    return out.where(F.col("score") > 0).select("user_id", F.col("rank").cast("int"), "product_id",
                                                "score", "basis")


def bounded_list(rows: DataFrame, columns) -> Column:
    """A small table (a top-k list, say) as one array value, via a scalar subquery.

    Lets every row of a large table receive the same short list with an
    explode instead of a join; callers guarantee the list is bounded.
    """
    return rows.agg(F.sort_array(F.collect_list(F.struct(*columns)))).scalar()


def _global_top(scores: DataFrame, k: int) -> DataFrame:
    """The k best rows of a whole table, ranked, via a per-task limit then one small sort."""
    top = scores.orderBy(score_key("score").desc(), F.col("product_id")).limit(k)
    return rank_within(top.withColumn("_g", F.lit(0)), ["_g"],
                       [score_key("score").desc(), F.col("product_id")], None).drop("_g")


# ---------------------------------------------------------------- 70/30 blend

def cold_start_blend(cold_users: DataFrame, users: DataFrame, user_context: DataFrame,
                     event_context: DataFrame, interactions: DataFrame, cohort: DataFrame,
                     layout: CatalogLayout, products: DataFrame, as_of=None,
                     n_items: int = LIST_SIZE, k: int = LIST_SIZE) -> DataFrame:
    """0.7 x boosted location score + 0.3 x context score, per cold user.

    Computed once per segment (home location, context or popularity), then
    joined to the users of the segment.
    """
    parts = boosted_location_parts(cohort, layout, n_items)
    # Null-safe: the text of a context leaves out what is null.
    context = F.to_json(F.struct(*CONTEXT_KEYS))
    own = context_segments(users, user_context).select(
        "user_id", F.when(F.col("basis") == "context", context).otherwise("popularity").alias("context"))
    members = materialize(cold_users.select("user_id").join(users.select("user_id", "location"), "user_id").join(own, "user_id"))
    scores = (context_vectors(event_context, interactions, products, as_of).select(context.alias("context"), "product_id", "score")
              .unionByName(popularity_scores(interactions, products, as_of).select(F.lit("popularity").alias("context"), "product_id", "score")))
    best = best_products(layout, members.select("location", "context").distinct(), parts, scores, k, (0.7, 0.3))
    best = best.withColumnRenamed("location", "home").withColumnRenamed("context", "situation")
    return (members.join(best, F.col("location").eqNullSafe(F.col("home")) & (F.col("context") == F.col("situation")))
            .select("user_id", F.col("rank").cast("int"), "product_id", "score",
                    F.when(F.col("in_context"), "context").otherwise("demographic").alias("recommendation_source")))
