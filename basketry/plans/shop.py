"""Shop jobs over a folder of shop tables: history and profiles, ingest and
loading, catalog search, exploratory statistics, factor models and
recommendation reports. Each takes ``(spark, data_dir)`` and returns a
DataFrame; jobs that maintain stored tables write them first and return what
was stored."""

from __future__ import annotations

import logging
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import DEFAULT_AS_OF, LIST_SIZE, MF_UPDATE_CUTOFF
from basketry.operators import (events, factorization, history, ingest, insights, reports, search)
from basketry.plans.event_log import EventLog, event_log
from basketry.plans.recommendations import Recommender
from basketry.plans.storage import publish, published, read_if_present, replace_published, table_location, write_table
from basketry.session import configure
from basketry.sources.csv_files import read_csv_table
from basketry.sources.tables import SCHEMAS, ShopTables, read_table, table_path

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, data_dir: str) -> ShopTables:
    configure(spark)
    return ShopTables(spark, data_dir)


# ---------------------------------------------------------------- history and profiles

def cart_events_job(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.cart_events(t.interactions, t.products)


def order_history_job(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.order_history(t.interactions, t.products)


def cart_lines_job(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.cart_lines(history.cart_events(t.interactions, t.products))


def cart_totals_job(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.cart_totals(history.cart_lines(history.cart_events(t.interactions, t.products)))


def interaction_summary_job(spark, data_dir) -> DataFrame:
    return history.interaction_summary(_tables(spark, data_dir).interactions)


def category_preferences_job(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.category_preferences(t.interactions, t.products)


def brand_preferences_job(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.brand_preferences(t.interactions, t.products)


def recent_activity_job(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.recent_activity(t.interactions, t.products)


def user_profiles_job(spark, data_dir) -> DataFrame:
    """Profiles of every shopper, written as the stored ``user_profiles`` table."""
    t = _tables(spark, data_dir)
    profiles = history.user_profiles(t.users, t.interactions, t.products)
    return write_table(profiles, table_location(spark, data_dir, "user_profiles"))


def lookup_products_job(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.lookup_products(t.reviews, t.products)


# ---------------------------------------------------------------- loading and ingest

def coerce_ids_job(spark, data_dir) -> DataFrame:
    return ingest.coerce_ids(_tables(spark, data_dir).raw_interactions)


def coerce_timestamps_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ingest.coerce_timestamps(_tables(spark, data_dir).raw_interactions, as_of)


def load_interactions_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed rows of the raw requests, written as the stored interactions table."""
    rows = ingest.load_interactions(_tables(spark, data_dir).raw_interactions, as_of)
    return write_table(rows, table_location(spark, data_dir, "loaded_interactions"))


def load_shop_tables_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bulk load of products, users and interactions (from raw requests).

    Each input is read with its declared schema. A target is overwritten only
    when its input exists and has rows; otherwise it keeps its contents and
    the report says 0 rows, not replaced. Row counts come from the written
    files.
    """
    configure(spark)
    plan = (("products", "products", lambda df: df),
            ("users", "users", lambda df: df),
            ("interactions", "raw_interactions", lambda df: ingest.load_interactions(df, as_of)))
    report = []
    for target, source, transform in plan:
        src = read_if_present(spark, table_path(data_dir, source), SCHEMAS[source])
        if src is None:
            log.warning("input %s is missing; %s keeps its contents", source, target)
            report.append((target, 0, False))
            continue
        if src.isEmpty():
            log.warning("input %s has no rows; %s keeps its contents", source, target)
            report.append((target, 0, False))
            continue
        stored = write_table(transform(src), table_location(spark, data_dir, f"loaded_{target}"))
        report.append((target, stored.count(), True))
    return spark.createDataFrame(report, "table_name string, rows_written bigint, replaced boolean")


# Shop tables that are delivered as CSV files, and the columns of those files.
CSV_TABLES = {
    "products": None,
    "users": ["user_id", "age", "gender", "location"],
    "interactions": ["user_id", "product_id", "interaction_type", "ts"],
}


def load_shop_csv(spark: SparkSession, csv_dir: str, target_dir: str) -> DataFrame:
    """Replace the stored tables under ``target_dir`` by the CSV files ``NAME.csv`` of ``csv_dir``.

    Returns one row per table: ``table_name``, ``rows_written``, ``replaced``. A table whose file is
    missing or has no rows keeps its contents, and the others are loaded all the same. Each
    table changes in one write, so readers see the old rows or the new ones.
    """
    configure(spark)
    report = []
    for name, columns in CSV_TABLES.items():
        found = read_csv_table(spark, os.path.join(csv_dir, f"{name}.csv"), name, columns)
        if found is None or found.isEmpty():
            log.warning("%s.csv %s; the table keeps its contents", name, "is missing" if found is None else "has no rows")
            report.append((name, 0, False))
            continue
        rows = replace_published(found, os.path.join(target_dir, name)).count()
        log.info("%s: %d rows", name, rows)
        report.append((name, rows, True))
    return spark.createDataFrame(report, "table_name string, rows_written bigint, replaced boolean")


def loaded_table(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """A table that ``load_shop_csv`` stored, as it is now."""
    return spark.read.parquet(published(spark, os.path.join(target_dir, name))["version"])


def validate_interactions_job(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return ingest.validate_interactions(t.raw_interactions, t.users, t.products).select(
        "request_id", "user_id", "product_id", "interaction_type", "accepted", "reject_reason")


def _log_with_requests(t: ShopTables) -> EventLog:
    """The shop's event log after taking in all raw requests that it lacks."""
    log = event_log(t.spark, t.data_dir, t.interactions)
    log.append(ingest.validate_interactions(t.raw_interactions, t.users, t.products))
    return log


def ingest_interactions_job(spark, data_dir) -> DataFrame:
    """Validated append: accepted requests join the event log, refused ones go to
    quarantine. Requests already in the log are skipped, so a rerun appends nothing more.
    Returns the events of all given requests."""
    t = _tables(spark, data_dir)
    return _log_with_requests(t).appended().join(t.raw_interactions.select("request_id"), "request_id", "left_semi").select(
        "request_id", "interaction_id", "user_id", "product_id", "interaction_type", "ts")


def nightly_recommendations_job(spark, data_dir, as_of=DEFAULT_AS_OF, k: int = LIST_SIZE) -> DataFrame:
    """The nightly run: take the requests received into the event log, then make every
    shopper's list from the grown log.

    The lists are published as the table ``nightly_recommendations`` and as JSON lines for
    the shop front; until both are written, the lists of the last run stay current.
    """
    t = _tables(spark, data_dir)
    log = _log_with_requests(t)
    recommender = Recommender(spark, data_dir, as_of, extra_events=log.appended())
    path = table_location(spark, data_dir, "nightly_recommendations")
    run = f"{path}/{uuid.uuid4().hex}"
    lists = write_table(recommender.recommend(k), f"{run}/lists", "error")
    reports.export_recommendations_json(lists).select("json").write.text(f"{run}/json")
    publish(spark, path, {"lists": f"{run}/lists", "json": f"{run}/json"})
    return lists.select("user_id", "rank", "product_id", "score", "recommendation_source")


def sequence_ids_job(spark, data_dir) -> DataFrame:
    return ingest.sequence_ids(_tables(spark, data_dir).raw_interactions)


def surrogate_keys_job(spark, data_dir) -> DataFrame:
    """Storage keys of all shoppers. The stored one-row table ``key_report`` says in
    ``all_keys`` whether the ids of raw events have that form already."""
    t = _tables(spark, data_dir)
    write_table(ingest.event_ids_are_keys(t.raw_interactions), table_location(spark, data_dir, "key_report"))
    return ingest.surrogate_keys(t.users)


def merge_user_item_weights_job(spark, data_dir, as_of=DEFAULT_AS_OF, buckets: int = 16) -> DataFrame:
    """Upsert the stored weight matrix with the accepted raw requests.

    The matrix is kept in buckets of users. Only buckets with changed pairs are written
    anew, to new folders; then one write publishes where each bucket lies together with the
    log batches that it covers. So no stop counts a batch twice or loses one. If the loaded
    event table has changed, the matrix is built anew.
    """
    t = _tables(spark, data_dir)
    log = _log_with_requests(t)
    path = table_location(spark, data_dir, _at("user_item_weights", as_of))
    batches, loaded = set(log.batches()), _extent(t.interactions)
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")
    state = published(spark, path)
    if state is None or state["loaded"] != loaded or len(state["folders"]) != buckets:
        state = {"batches": [], "folders": {}}
        changed, kept = events.user_item_weights(log.interactions(), as_of).withColumn("bucket", bucket), range(buckets)
    else:
        new = log.appended(sorted(batches - set(state["batches"])))
        delta = events.user_item_weights(new, as_of).withColumn("bucket", bucket).persist()
        kept = [r.bucket for r in delta.select("bucket").distinct().collect()]
        changed = ingest.merge_weights(_buckets(spark, state, kept), delta.drop("bucket")).withColumn("bucket", bucket)
    if batches != set(state["batches"]) or not state["folders"]:
        version = f"{path}/{uuid.uuid4().hex}"
        changed.repartition("bucket").write.partitionBy("bucket").parquet(version)
        state = {"loaded": loaded, "batches": sorted(batches),
                 "folders": state["folders"] | {str(b): version for b in kept}}
        publish(spark, path, state)
    return _buckets(spark, state, range(buckets))


def _buckets(spark: SparkSession, state: dict, buckets) -> DataFrame:
    """The rows of some buckets of the stored matrix, each read from its newest folder."""
    schema = "user_id long, product_id long, weight long"
    found = spark.createDataFrame([], schema)
    for folder in sorted({state["folders"][str(b)] for b in buckets}):
        here = [b for b in buckets if state["folders"][str(b)] == folder]
        found = found.union(spark.read.schema(f"{schema}, bucket int").parquet(folder).where(F.col("bucket").isin(here)).drop("bucket"))
    return found


def _extent(interactions: DataFrame) -> list[int]:
    """Row count and largest id of an event table: both grow with it."""
    return list(interactions.agg(F.count(F.lit(1)), F.coalesce(F.max("interaction_id"), F.lit(0))).first())


# ---------------------------------------------------------------- search

def filter_products_job(spark, data_dir, category="garden", brand="NORVIK") -> DataFrame:
    return search.filter_products(_tables(spark, data_dir).products, category, brand)


def catalog_facets_job(spark, data_dir) -> DataFrame:
    return search.catalog_facets(_tables(spark, data_dir).products)


def keyword_match_products_job(spark, data_dir, query="red widget") -> DataFrame:
    return search.keyword_match_products(_tables(spark, data_dir).products, query)


def search_products_job(spark, data_dir, query="red widget", category=None, brand=None) -> DataFrame:
    return search.search_products(_tables(spark, data_dir).products, query, category, brand)


# ---------------------------------------------------------------- exploratory statistics

def _enriched(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return insights.enrich_interactions(t.interactions, t.event_context, t.users, t.products)


def search_products_ranked_job(spark, data_dir, query="red widgets", category=None, brand=None) -> DataFrame:
    return search.search_products_ranked(_tables(spark, data_dir).products, query, category, brand)


def enrich_interactions_job(spark, data_dir) -> DataFrame:
    return _enriched(spark, data_dir)


def value_counts_job(spark, data_dir) -> DataFrame:
    t = _tables(spark, data_dir)
    return insights.value_counts({name: getattr(t, name) for name in
                                  ("event_context", "interactions", "products", "users", "reviews")})


def describe_age_job(spark, data_dir) -> DataFrame:
    return insights.describe_age(_tables(spark, data_dir).users)


def type_mix_by_location_job(spark, data_dir) -> DataFrame:
    return insights.type_mix_by_location(_enriched(spark, data_dir))


def category_by_location_job(spark, data_dir) -> DataFrame:
    return insights.count_by_location(_enriched(spark, data_dir), "category")


def brand_by_location_job(spark, data_dir) -> DataFrame:
    return insights.count_by_location(_enriched(spark, data_dir), "brand")


def price_by_location_job(spark, data_dir) -> DataFrame:
    return insights.price_by_location(_enriched(spark, data_dir))


def approx_price_quartiles_by_location_job(spark, data_dir) -> DataFrame:
    return insights.approx_price_quartiles_by_location(_enriched(spark, data_dir))


# ---------------------------------------------------------------- factor models

def dense_id_map_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return factorization.dense_id_map(_tables(spark, data_dir).interactions, as_of)


def mf_train_steps_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return factorization.mf_train_steps(_tables(spark, data_dir).interactions, as_of)


def _at(name: str, as_of) -> str:
    """Name of a stored table that holds what was known at ``as_of``."""
    return f"{name}_{re.sub('[^0-9]', '', str(as_of))}"


def _factors_path(spark, data_dir, as_of) -> str:
    """Where factors of the event table as it is now are kept."""
    rows, last = _extent(_tables(spark, data_dir).interactions)
    return table_location(spark, data_dir, f"{_at('factors', as_of)}_{rows}_{last}")


def mf_train_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Trained factors, stored as the ``factors`` table."""
    factors = factorization.mf_train(_tables(spark, data_dir).interactions, as_of)
    return write_table(factors, _factors_path(spark, data_dir, as_of))


def trained_factors(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The stored factors of ``mf_train_job``, training them when the event table is new or has grown."""
    stored = read_if_present(spark, _factors_path(spark, data_dir, as_of))
    return stored if stored is not None else mf_train_job(spark, data_dir, as_of)


def mf_recommend_job(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, data_dir)
    seen = events.seen_items(t.interactions, as_of)
    return factorization.mf_recommend(trained_factors(spark, data_dir, as_of), t.products, seen)


def mf_update_job(spark, data_dir, cutoff=MF_UPDATE_CUTOFF, as_of=DEFAULT_AS_OF) -> DataFrame:
    return factorization.mf_update(_tables(spark, data_dir).interactions, cutoff, as_of)


# ---------------------------------------------------------------- recommendation reports

def export_recommendations_json_job(spark, data_dir) -> DataFrame:
    """Shop-front JSON of every recommendation, also written as JSON-lines files."""
    out = reports.export_recommendations_json(Recommender(spark, data_dir).recommend())
    out.select("json").write.mode("overwrite").text(table_location(spark, data_dir, "recommendations_json"))
    return out


def rec_category_counts_job(spark, data_dir) -> DataFrame:
    return reports.rec_category_counts(Recommender(spark, data_dir).recommend())


def rec_price_bands_job(spark, data_dir) -> DataFrame:
    return reports.rec_price_bands(Recommender(spark, data_dir).recommend())


def rec_stability_job(spark, data_dir, before_as_of=MF_UPDATE_CUTOFF, after_as_of=DEFAULT_AS_OF) -> DataFrame:
    before = Recommender(spark, data_dir, before_as_of).recommend()
    after = Recommender(spark, data_dir, after_as_of).recommend()
    return reports.rec_stability(_tables(spark, data_dir).users, before, after)
