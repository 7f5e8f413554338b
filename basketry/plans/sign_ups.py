"""Taking in new shoppers, and what they see on their first visit.

Sign-ups that were answered are stored batch by batch, each with its new shopper number or the
reason why it was refused. A batch counts once it is published, so a stop leaves the whole batch or nothing,
and a request that comes again keeps its answer. One process takes in sign-ups at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import DEFAULT_AS_OF, LIST_SIZE
from basketry.operators import cold_start, ingest
from basketry.plans.recommendations import Recommender
from basketry.plans.storage import publish, published, replace_published, table_location
from basketry.session import configure
from basketry.sources.tables import SCHEMAS, ShopTables

ANSWERS = ("request_id long, user_id long, email string, location string, created_at timestamp, "
           "preferences map<string,string>, reject_reason string")


def answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sign-ups answered so far; ``reject_reason`` is null for new shoppers."""
    state = published(spark, table_location(spark, data_dir, "sign_ups"))
    return spark.read.schema(ANSWERS).parquet(*state["batches"]) if state else spark.createDataFrame([], ANSWERS)


def all_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table as it is now: the loaded shoppers and those who signed up since."""
    columns = SCHEMAS["users"].fieldNames()
    new = answered(spark, data_dir).where("reject_reason IS NULL").drop("request_id", "reject_reason")
    return ShopTables(spark, data_dir).users.select(*columns).unionByName(new, allowMissingColumns=True)


def take_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the sign-ups that have no answer yet, and return the answers of all given ones."""
    configure(spark)
    signups = ShopTables(spark, data_dir).signups
    path = table_location(spark, data_dir, "sign_ups")
    new = signups.join(answered(spark, data_dir), "request_id", "left_anti")
    if not new.isEmpty():
        batch = f"{path}/{uuid.uuid4().hex}"
        ingest.register_users(new, all_shoppers(spark, data_dir)).write.parquet(batch)
        publish(spark, path, {"batches": (published(spark, path) or {"batches": []})["batches"] + [batch]})
    return answered(spark, data_dir).join(signups.select("request_id"), "request_id", "left_semi")


def register_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups as new shoppers, who join the users table once; refused ones are kept with their reason."""
    return take_in(spark, data_dir).where("reject_reason IS NULL").drop("reject_reason")


def onboard_shoppers_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n_items: int = LIST_SIZE) -> DataFrame:
    """Take in the sign-ups and give every new shopper the list of their location, or an empty one.

    The lists come from the loaded shoppers, so new ones change none. They are stored as the
    table ``first_lists``.
    """
    new = register_users_job(spark, data_dir)
    lists = (Recommender(spark, data_dir, as_of).location_lists(n_items).groupBy("location")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "product_id"))).alias("listed")))
    first = new.join(lists, "location", "left").select(
        "request_id", "user_id", "location",
        F.coalesce("listed.product_id", F.expr("CAST(array() AS array<bigint>)")).alias("product_ids"))
    return replace_published(first, table_location(spark, data_dir, "first_lists"))


ONBOARD_SHOPPERS_SQL = """
WITH n AS ({new}), l AS (SELECT location, list(product_id ORDER BY rank) AS product_ids FROM ({lists}) GROUP BY 1)
SELECT request_id, user_id, n.location, COALESCE(product_ids, CAST([] AS BIGINT[])) AS product_ids
FROM n LEFT JOIN l ON l.location = n.location
""".format(new=ingest.REGISTER_USERS_SQL, lists=cold_start.DEMOGRAPHIC_RECS_SQL)
