"""Recommendation jobs over a folder of shop tables.

Each job takes ``(spark, data_dir)`` plus optional parameters, reads the
tables it needs with their declared schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import DEFAULT_AS_OF, LIST_SIZE, NOVELTY_WINDOW, PER_STRATEGY
from basketry.operators import cold_start, collaborative, events, exploration, hybrid, neighbor_search, ranking, recency
from basketry.plans.storage import table_location, write_table
from basketry.session import configure, materialize
from basketry.sources.tables import ShopTables


class Recommender:
    """Shared intermediate results of one recommendation run over one data folder.

    Built lazily; the weight matrix, neighbours and catalog layout are
    computed once and reused by every strategy that needs them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                 extra_events: DataFrame | None = None, targets: DataFrame | None = None):
        configure(spark)
        self.spark = spark
        self.t = ShopTables(spark, data_dir)
        self.as_of = as_of
        self.targets = targets
        self.interactions = self.t.interactions
        if extra_events is not None:
            self.interactions = self.interactions.unionByName(
                extra_events.select(*self.interactions.columns))
        self._memo: dict[str, object] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def weights(self) -> DataFrame:
        return self._get("weights", lambda: materialize(events.user_item_weights(self.interactions, self.as_of)))

    @property
    def similarity(self) -> DataFrame:
        return self._get("similarity", lambda: collaborative.user_similarity(self.weights,
                                                                            targets=self.targets))

    @property
    def neighbors(self) -> DataFrame:
        return self._get("neighbors", lambda: materialize(collaborative.user_neighbors(
            self.weights, targets=self.targets)))

    def collab_top(self, k: int, seen: DataFrame | None = None) -> DataFrame:
        return self._get(f"collab_top{k}{seen is not None}", lambda: materialize(collaborative.collaborative_scores(
            self.neighbors, self.weights, self.t.products, k, seen)))

    @property
    def layout(self) -> recency.CatalogLayout:
        return self._get("layout", lambda: recency.catalog_layout(self.t.products))

    @property
    def status(self) -> DataFrame:
        return self._get("status", lambda: materialize(events.user_status(
            self._users(), self.interactions, self.as_of)))

    @property
    def affinity(self) -> DataFrame:
        return self._get("affinity", lambda: materialize(events.recent_affinity(
            self.interactions, self.t.products, self.as_of)))

    @property
    def cohort(self) -> DataFrame:
        return self._get("cohort", lambda: materialize(cold_start.cohort_interactions(
            self.t.users, self.interactions, self.t.products, self.as_of)))

    def _users(self) -> DataFrame:
        users = self.t.users
        if self.targets is not None:
            users = users.join(self.targets.select("user_id"), "user_id", "left_semi")
        return users

    def location_lists(self, n_items: int = LIST_SIZE) -> DataFrame:
        shares = cold_start.location_category_share(self.cohort)
        quotas = cold_start.category_quotas(shares, n_items)
        return materialize(cold_start.demographic_recs(self.cohort, quotas))

    def warm(self) -> DataFrame:
        return self.status.where(F.col("status") == "warm").select("user_id")

    def cold(self) -> DataFrame:
        return self.status.where(F.col("status") == "cold").select("user_id")

    def recommend(self, k: int = LIST_SIZE, per_strategy: int = PER_STRATEGY,
                  unseen: bool = False) -> DataFrame:
        seen = events.seen_pairs(self.interactions, self.as_of) if unseen else None
        # Every pick comes from a user's best max(per_strategy, k) collaborative
        # scores; short users have all their positive scores in that list.
        collab = self.collab_top(max(per_strategy, k), seen)
        return hybrid.recommend(self.status, self.t.users, self.layout, collab, self.affinity,
                                self.location_lists(k), self.t.products, per_strategy, k, seen)


def weight_interactions_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return events.weight_interactions(ShopTables(spark, data_dir).interactions, as_of)


def user_item_weights_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The weight matrix, written as the stored ``user_item_weights_full`` table."""
    w = events.user_item_weights(ShopTables(spark, data_dir).interactions, as_of)
    return write_table(w, table_location(spark, data_dir, "user_item_weights_full"))


def user_status_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return events.user_status(t.users, t.interactions, as_of)


def recent_interactions_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return events.recent_interactions(ShopTables(spark, data_dir).interactions, as_of)


def time_decay_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return events.time_decay(ShopTables(spark, data_dir).interactions, as_of)


def recent_affinity_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return events.recent_affinity(t.interactions, t.products, as_of)


def seen_items_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return events.seen_items(ShopTables(spark, data_dir).interactions, as_of)


def popularity_scores_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return events.popularity_scores(t.interactions, t.products, as_of)


def max_normalize_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = events.user_item_weights(ShopTables(spark, data_dir).interactions, as_of)
    return ranking.max_normalize(w).select("user_id", "product_id", "weight", "normalized")


def top_k_job(spark, data_dir, k: int = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = events.user_item_weights(ShopTables(spark, data_dir).interactions, as_of)
    return ranking.top_k(w, k).select("user_id", F.col("rank").cast("int"), "product_id", "weight")


def attach_products_job(spark, data_dir, k: int = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ShopTables(spark, data_dir)
    ranked = ranking.top_k(events.user_item_weights(t.interactions, as_of), k)
    return ranking.attach_products(ranked, t.products).select(
        "user_id", F.col("rank").cast("int"), "product_id", "weight",
        "product_name", "category", "brand", "price")


def align_scores_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ranking.align_scores(events.user_item_weights(t.interactions, as_of), t.products)


def user_similarity_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Recommender(spark, data_dir, as_of).similarity


def user_neighbors_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Recommender(spark, data_dir, as_of).neighbors


def approx_user_neighbors_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return neighbor_search.approx_user_neighbors(Recommender(spark, data_dir, as_of).weights)


def collaborative_scores_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    r = Recommender(spark, data_dir, as_of)
    return collaborative.collaborative_scores(r.neighbors, r.weights, r.t.products)


def recency_scores_job(spark, data_dir, k: int = LIST_SIZE, as_of=DEFAULT_AS_OF) -> DataFrame:
    r = Recommender(spark, data_dir, as_of)
    return recency.recency_scores(r.layout, r.t.interactions, r.t.products, r.warm(), as_of, k)


def recency_scores_explored_job(spark, data_dir, k: int = LIST_SIZE, as_of=DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    r = Recommender(spark, data_dir, as_of)
    return exploration.explored_scores(r.layout, r.affinity, r.warm(), seed, k)


def recency_scores_novelty_job(spark, data_dir, k: int = LIST_SIZE, as_of=DEFAULT_AS_OF,
                               window=NOVELTY_WINDOW) -> DataFrame:
    r = Recommender(spark, data_dir, as_of)
    return recency.recency_scores_novelty(r.layout, r.t.interactions, r.t.products, as_of, k, window)


def cohort_interactions_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Recommender(spark, data_dir, as_of).cohort


def location_category_share_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cold_start.location_category_share(Recommender(spark, data_dir, as_of).cohort)


def category_quotas_job(spark, data_dir, n_items: int = LIST_SIZE, as_of=DEFAULT_AS_OF) -> DataFrame:
    shares = cold_start.location_category_share(Recommender(spark, data_dir, as_of).cohort)
    return cold_start.category_quotas(shares, n_items)


def demographic_recs_job(spark, data_dir, n_items: int = LIST_SIZE, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Recommender(spark, data_dir, as_of).location_lists(n_items)


def location_top_products_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return cold_start.location_top_products(t.users, t.interactions, t.products, as_of)


def demographic_scores_job(spark, data_dir, n_items: int = LIST_SIZE, k: int = LIST_SIZE,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    r = Recommender(spark, data_dir, as_of)
    return cold_start.demographic_scores(r.cohort, r.layout, n_items, k)


def context_scores_job(spark, data_dir, k: int = LIST_SIZE, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = ShopTables(spark, data_dir)
    configure(spark)
    return cold_start.context_scores(t.users, t.user_context, t.event_context, t.interactions,
                                     t.products, as_of, k)


def cold_start_blend_job(spark, data_dir, k: int = LIST_SIZE, as_of=DEFAULT_AS_OF) -> DataFrame:
    r = Recommender(spark, data_dir, as_of)
    return cold_start.cold_start_blend(r.cold(), r.t.users, r.t.user_context, r.t.event_context,
                                       r.t.interactions, r.cohort, r.layout, r.t.products, as_of, k=k)


def hybrid_recs_job(spark, data_dir, per_strategy: int = PER_STRATEGY, k: int = LIST_SIZE,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    r = Recommender(spark, data_dir, as_of)
    return hybrid.hybrid_recs(r.layout, r.collab_top(per_strategy), r.affinity, r.warm(), per_strategy, k)


def recommend_job(spark, data_dir, k: int = LIST_SIZE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The flagship list for every shopper, written as the stored ``recommendations`` table."""
    recs = Recommender(spark, data_dir, as_of).recommend(k)
    return write_table(recs, table_location(spark, data_dir, "recommendations"))


def recommend_unseen_job(spark, data_dir, k: int = LIST_SIZE, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Recommender(spark, data_dir, as_of).recommend(k, unseen=True)
