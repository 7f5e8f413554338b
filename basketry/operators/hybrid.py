"""The hybrid recommender: route every shopper to a strategy and merge lists.

* warm (an event in the last 30 days): the best ``per_strategy`` collaborative
  picks (padded with the lowest ids at score 0 when short) plus the best
  ``per_strategy`` recency picks not already chosen, merged by their own
  scores, first ``k`` kept;
* stale (events, none recent): the best ``k`` positive collaborative scores;
* cold (no events): the home location's quota list, without a score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.config import LIST_SIZE, PER_STRATEGY
from basketry.functions.expressions import score_key
from basketry.operators.ranking import rank_within
from basketry.operators.recency import CatalogLayout, lowest_free_products, recency_candidates
from basketry.session import materialize

DETAIL_COLUMNS = ("product_name", "category", "brand", "price")


def collaborative_picks(layout: CatalogLayout, scores: DataFrame, users: DataFrame,
                        n: int, seen: DataFrame | None = None) -> DataFrame:
    """The n best catalog products by collaborative score, a missing score being 0.

    Users with fewer than n positive scores are padded with the lowest product
    ids that have no positive score (and, with ``seen``, are unseen).
    """
    pos = scores.join(users.select("user_id"), "user_id", "left_semi")
    if seen is not None:
        pos = pos.join(seen, ["user_id", "product_id"], "left_anti")
    top = rank_within(pos, ["user_id"], [score_key("score").desc(), F.col("product_id")], n)
    top = materialize(top.select("user_id", "product_id", "score"))
    short = (users.select("user_id").join(top.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")),
                                          "user_id", "left")
             .select("user_id", (F.lit(n) - F.coalesce("_n", F.lit(0))).alias("need"))
             .where(F.col("need") > 0))
    positions = layout.products.select("product_id", "gpos")
    blockers = pos.select("user_id", "product_id")
    if seen is not None:
        blockers = blockers.unionByName(seen.select("user_id", "product_id"))
    blockers = blockers.join(short.select("user_id"), "user_id", "left_semi").join(positions, "product_id")

    def blocked(m: int) -> DataFrame:
        return blockers.where(F.col("gpos") <= m).select("user_id", "gpos")

    short = materialize(short)
    pad = lowest_free_products(layout, short, blocked).select("user_id", "product_id",
                                                              F.lit(0.0).alias("score"))
    return top.unionByName(pad)


def hybrid_recs(layout: CatalogLayout, collab: DataFrame, affinity: DataFrame, warm: DataFrame,
                per_strategy: int = PER_STRATEGY, k: int = LIST_SIZE,
                seen: DataFrame | None = None) -> DataFrame:
    """Warm users' merged list: collaborative picks, then recency picks not chosen."""
    a = materialize(collaborative_picks(layout, collab, warm, per_strategy, seen))
    exclude = a.select("user_id", "product_id")
    if seen is not None:
        exclude = exclude.unionByName(seen.select("user_id", "product_id"))
    r = recency_candidates(layout, affinity.join(warm, "user_id", "left_semi"), warm, exclude, per_strategy)
    r = rank_within(r, ["user_id"], [score_key("score").desc(), F.col("product_id")], per_strategy)
    merged = (a.withColumn("recommendation_source", F.lit("collaborative"))
              .unionByName(r.select("user_id", "product_id", "score")
                           .withColumn("recommendation_source", F.lit("recency"))))
    ranked = rank_within(merged, ["user_id"],
                         [score_key("score").desc(),
                          F.when(F.col("recommendation_source") == "collaborative", 0).otherwise(1),
                          F.col("product_id")], k)
    return ranked.select("user_id", F.col("rank").cast("int"), "product_id", "score", "recommendation_source")


def stale_recs(collab: DataFrame, stale: DataFrame, k: int = LIST_SIZE,
               seen: DataFrame | None = None) -> DataFrame:
    pos = collab.join(stale.select("user_id"), "user_id", "left_semi")
    if seen is not None:
        pos = pos.join(seen, ["user_id", "product_id"], "left_anti")
    ranked = rank_within(pos, ["user_id"], [score_key("score").desc(), F.col("product_id")], k)
    return ranked.select("user_id", F.col("rank").cast("int"), "product_id", "score",
                         F.lit("collaborative").alias("recommendation_source"))


def cold_recs(cold: DataFrame, users: DataFrame, location_lists: DataFrame) -> DataFrame:
    """Cold users get their home location's list (null score)."""
    homes = cold.select("user_id").join(users.select("user_id", "location"), "user_id") \
        .where(F.col("location").isNotNull())
    return homes.join(location_lists.select("location", "rank", "product_id"), "location").select(
        "user_id", F.col("rank").cast("int"), "product_id", F.lit(None).cast("double").alias("score"),
        F.lit("demographic").alias("recommendation_source"))


def recommend(status: DataFrame, users: DataFrame, layout: CatalogLayout, collab: DataFrame,
              affinity: DataFrame, location_lists: DataFrame, products: DataFrame,
              per_strategy: int = PER_STRATEGY, k: int = LIST_SIZE,
              seen: DataFrame | None = None) -> DataFrame:
    """One ranked list with its source per user, every user in one plan."""
    warm = status.where(F.col("status") == "warm").select("user_id")
    stale = status.where(F.col("status") == "stale").select("user_id")
    cold = status.where(F.col("status") == "cold").select("user_id")
    lists = (hybrid_recs(layout, collab, affinity, warm, per_strategy, k, seen)
             .unionByName(stale_recs(collab, stale, k, seen))
             .unionByName(cold_recs(cold, users, location_lists)))
    return lists.join(products.select("product_id", *DETAIL_COLUMNS), "product_id").select(
        "user_id", "rank", "product_id", "score", "recommendation_source", *DETAIL_COLUMNS)


def _lists_sql(unseen: bool) -> str:
    """Dense statement of the routed lists over users x catalog (a check, not a plan)."""
    from basketry.operators.cold_start import DEMOGRAPHIC_RECS_SQL
    from basketry.operators.collaborative import COLLABORATIVE_SCORES_SQL
    from basketry.operators.events import USER_STATUS_SQL
    from basketry.operators.recency import WARM_USERS_SQL, _recency_sql, _window_sql
    seen_cte = ("seen AS (SELECT DISTINCT user_id, product_id FROM interactions WHERE user_id IS NOT NULL "
                "AND product_id IS NOT NULL AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'),")
    not_seen = ("AND NOT EXISTS (SELECT 1 FROM seen x WHERE x.user_id = {t}.user_id AND x.product_id = {t}.product_id)"
                if unseen else "")
    body = _recency_sql(WARM_USERS_SQL, _window_sql(30 * 86400, "saturating"), False)
    return body.rstrip() + f""",
st AS ({USER_STATUS_SQL}), cs AS ({COLLABORATIVE_SCORES_SQL}), {seen_cte if unseen else ''}
ca AS (SELECT g.user_id, g.product_id, COALESCE(cs.score, 0) AS score
       FROM g LEFT JOIN cs ON cs.user_id = g.user_id AND cs.product_id = g.product_id
       WHERE TRUE {not_seen.format(t='g')}),
a AS (SELECT * FROM ca QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id) <= 10),
r AS (SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.user_id = s.user_id AND a.product_id = s.product_id)
      {not_seen.format(t='s')}
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id) <= 10),
m AS (SELECT user_id, product_id, score, 'collaborative' AS recommendation_source FROM a
      UNION ALL SELECT user_id, product_id, score, 'recency' FROM r),
warm AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC,
                CASE recommendation_source WHEN 'collaborative' THEN 0 ELSE 1 END, product_id) AS INTEGER) AS rank,
                product_id, score, recommendation_source FROM m
         QUALIFY rank <= 20),
stale AS (SELECT cs.user_id, CAST(row_number() OVER (PARTITION BY cs.user_id ORDER BY round(cs.score, 9) DESC, cs.product_id) AS INTEGER) AS rank,
                 cs.product_id, cs.score, 'collaborative' AS recommendation_source
          FROM cs JOIN st ON st.user_id = cs.user_id AND st.status = 'stale'
          WHERE TRUE {not_seen.format(t='cs')}
          QUALIFY rank <= 20),
cold AS (SELECT st.user_id, d.rank, d.product_id, CAST(NULL AS DOUBLE) AS score, 'demographic' AS recommendation_source
         FROM st JOIN users us ON us.user_id = st.user_id JOIN ({DEMOGRAPHIC_RECS_SQL}) d ON d.location = us.location
         WHERE st.status = 'cold'),
lists AS (SELECT * FROM warm UNION ALL SELECT * FROM stale UNION ALL SELECT * FROM cold)
"""


HYBRID_RECS_SQL = _lists_sql(False) + "SELECT user_id, rank, product_id, score, recommendation_source FROM warm\n"
RECOMMEND_SQL = _lists_sql(False) + """
SELECT l.user_id, l.rank, l.product_id, l.score, l.recommendation_source, p.product_name, p.category, p.brand, p.price
FROM lists l JOIN products p USING (product_id)
"""
RECOMMEND_UNSEEN_SQL = _lists_sql(True) + """
SELECT l.user_id, l.rank, l.product_id, l.score, l.recommendation_source, p.product_name, p.category, p.brand, p.price
FROM lists l JOIN products p USING (product_id)
"""
