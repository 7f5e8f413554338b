"""Ingest edge rules, storage keys, bulk load reporting and the shop-front JSON."""

import json
import os
import re
import tempfile
from pyspark.sql import functions as F

from basketry.operators import ingest
from basketry.plans import shop
from basketry.plans.recommendations import Recommender
from basketry.sources.tables import SCHEMAS


def test_id_and_time_rules(spark):
    # Made-up request rows covering each text form of an id and a time.
    rows = [(1, " 42 ", "+7", "view", "2024-01-05 10:11:12"), (2, "abc", "1", "view", "2024-01-05T10:11:12Z"),
            (3, "123.5", "1", "view", "05/01/2024 10:11"), (4, "", "1", "view", "not-a-time"),
            (5, "0", "-3", "view", ""), (6, None, "99999999999999999999", "view", None),
            (7, "   ", "1", "view", "2024-02-30 00:00:00")]
    df = spark.createDataFrame(rows, "request_id bigint, user_id string, product_id string, "
                                     "interaction_type string, timestamp string")
    ids = {r.request_id: (r.user_id, r.product_id) for r in ingest.coerce_ids(df).collect()}
    assert ids == {1: (42, 7), 2: (None, 1), 3: (None, 1), 4: (None, 1), 5: (0, -3), 6: (None, None),
                   7: (None, 1)}
    ts = {r.request_id: r.parsed for r in ingest.coerce_timestamps(df).collect()}
    assert ts == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False, 7: False}


def test_validation_reasons_in_order(spark):
    users = spark.createDataFrame([(1,)], "user_id bigint")
    products = spark.createDataFrame([(10,)], "product_id bigint")
    # Made-up requests, one per reason plus an accepted one.
    rows = [(1, "1", "10", "view"), (2, "", "10", "view"), (3, "1", "10", "View"), (4, "x", "10", "view"),
            (5, "2", "10", "purchase"), (6, "1", "11", "add_to_cart"), (7, "0", "10", None)]
    raw = spark.createDataFrame(rows, "request_id bigint, user_id string, product_id string, interaction_type string") \
        .withColumn("received_at", F.current_timestamp())
    got = {r.request_id: r.reject_reason for r in ingest.validate_interactions(raw, users, products).collect()}
    assert got == {1: None, 2: "missing_field", 3: "invalid_type", 4: "non_integer_id", 5: "unknown_user",
                   6: "unknown_product", 7: "missing_field"}


def test_register_users_numbering_and_rejects(spark):
    users = spark.createDataFrame([(5, "a@x.io")], "user_id bigint, email string")
    # Made-up sign-up requests.
    rows = [(1, "b@x.io", "Oslo", None), (2, "a@x.io", "Oslo", None), (3, "b@x.io", "Rome", None),
            (4, "B@x.io", "Rome", {"k": "v"}), (5, "", "Rome", None), (6, "c@x.io", "", None),
            (7, "d@x.io", " ", None)]
    signups = spark.createDataFrame(rows, "request_id bigint, email string, location string, "
                                          "preferences map<string,string>") \
        .withColumn("requested_at", F.current_timestamp())
    got = {r.request_id: (r.user_id, r.reject_reason) for r in ingest.register_users(signups, users).collect()}
    assert got == {1: (6, None), 2: (None, "email_exists"), 3: (None, "email_exists"), 4: (7, None),
                   5: (None, "missing_field"), 6: (None, "missing_field"), 7: (8, None)}


def test_surrogate_keys(spark, root):
    keys = shop.surrogate_keys_job(spark, os.path.join(root, "sf0.001")).collect()
    assert all(re.fullmatch(r"[0-9a-f]{24}", r.user_key) for r in keys)
    assert len({r.user_key for r in keys}) == len(keys)
    again = {r.user_id: r.user_key for r in shop.surrogate_keys_job(spark, os.path.join(root, "sf0.001")).collect()}
    assert again == {r.user_id: r.user_key for r in keys}


def test_load_shop_tables_keeps_targets_without_input(spark, root):
    partial = tempfile.mkdtemp(prefix="partial-", dir="/tmp")
    src = os.path.join(root, "sf0.001")
    spark.read.parquet(os.path.join(src, "products.parquet")).write.parquet(os.path.join(partial, "products.parquet"))
    spark.createDataFrame([], SCHEMAS["users"]).write.parquet(os.path.join(partial, "users.parquet"))
    report = {r.table_name: (r.rows_written, r.replaced) for r in shop.load_shop_tables_job(spark, partial).collect()}
    n = spark.read.parquet(os.path.join(src, "products.parquet")).count()
    assert report == {"products": (n, True), "users": (0, False), "interactions": (0, False)}
