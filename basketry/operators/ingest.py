"""Ingest: coerce raw text requests into typed rows, validate them, number
them, register new shoppers and derive storage keys.

Every rule works row by row inside one expression, so a bad value in one
row never changes another row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.config import EVENT_WEIGHTS, VALID_TYPES
from basketry.functions.expressions import mapped_weight, parse_client_time, parse_id, ts_lit
from basketry.operators.ranking import dense_positions


def coerce_ids(raw: DataFrame) -> DataFrame:
    """Text ids to 64-bit integers (null when not an integer); ids_ok when both parse."""
    return raw.select("request_id", parse_id("user_id").alias("user_id"),
                      parse_id("product_id").alias("product_id")) \
        .withColumn("ids_ok", F.col("user_id").isNotNull() & F.col("product_id").isNotNull())


COERCE_IDS_SQL = """
WITH t AS (SELECT request_id, trim(user_id, ' ') AS u, trim(product_id, ' ') AS p FROM raw_interactions),
c AS (SELECT request_id,
             CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
             CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS product_id
      FROM t)
SELECT request_id, user_id, product_id, user_id IS NOT NULL AND product_id IS NOT NULL AS ids_ok FROM c
"""


def coerce_timestamps(raw: DataFrame, as_of=None) -> DataFrame:
    """Client time in one of the two accepted layouts, else as_of; parsed says which."""
    parsed = parse_client_time("timestamp")
    return raw.select("request_id", F.coalesce(parsed, ts_lit(as_of)).alias("ts"),
                      parsed.isNotNull().alias("parsed"))


COERCE_TIMESTAMPS_SQL = """
WITH t AS (SELECT request_id,
                  CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                         THEN TRY_STRPTIME("timestamp", '%Y-%m-%d %H:%M:%S')
                       WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                         THEN TRY_STRPTIME("timestamp", '%Y-%m-%dT%H:%M:%SZ') END AS parsed_ts
           FROM raw_interactions)
SELECT request_id,
       COALESCE(timezone('UTC', parsed_ts), TIMESTAMPTZ '2024-04-01 00:00:00+00') AS ts,
       parsed_ts IS NOT NULL AS parsed
FROM t
"""


def load_interactions(raw: DataFrame, as_of=None) -> DataFrame:
    """Typed event-log rows from raw requests, without checking users or products."""
    parsed = parse_client_time("timestamp")
    return raw.select(F.col("request_id").alias("interaction_id"),
                      parse_id("user_id").alias("user_id"), parse_id("product_id").alias("product_id"),
                      "interaction_type", F.coalesce(parsed, ts_lit(as_of)).alias("ts"))


LOAD_INTERACTIONS_SQL = """
SELECT r.request_id AS interaction_id, i.user_id, i.product_id, r.interaction_type, t.ts
FROM raw_interactions r JOIN (""" + COERCE_IDS_SQL + """) i USING (request_id)
JOIN (""" + COERCE_TIMESTAMPS_SQL + """) t USING (request_id)
"""


def validate_interactions(raw: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Accept or reject each request with the first failing reason.

    missing_field, invalid_type, non_integer_id, unknown_user, unknown_product.
    Known ids are looked up with two left joins against the distinct key sets.
    """
    uid, pid = parse_id("user_id"), parse_id("product_id")
    typed = raw.select("request_id", F.col("user_id").alias("_u"), F.col("product_id").alias("_p"),
                       "interaction_type", "received_at",
                       uid.alias("user_id"), pid.alias("product_id"))
    known_u = users.select("user_id").distinct().withColumn("_ku", F.lit(True))
    known_p = products.select("product_id").distinct().withColumn("_kp", F.lit(True))
    j = typed.join(known_u, "user_id", "left").join(known_p, "product_id", "left")

    def missing(c: str):
        return F.col(c).isNull() | (F.col(c) == "")

    reason = (F.when(missing("_u") | missing("_p") | missing("interaction_type"), "missing_field")
              .when(~F.col("interaction_type").isin(*VALID_TYPES), "invalid_type")
              .when(F.col("user_id").isNull() | F.col("product_id").isNull(), "non_integer_id")
              .when(F.col("_ku").isNull(), "unknown_user")
              .when(F.col("_kp").isNull(), "unknown_product"))
    return j.select("request_id", "user_id", "product_id", "interaction_type", "received_at",
                    reason.alias("reject_reason")) \
        .withColumn("accepted", F.col("reject_reason").isNull())


VALIDATE_INTERACTIONS_SQL = """
WITH i AS (""" + COERCE_IDS_SQL + """),
j AS (SELECT r.request_id, r.user_id AS u, r.product_id AS p, r.interaction_type, i.user_id, i.product_id,
             i.user_id IN (SELECT user_id FROM users) AS ku,
             i.product_id IN (SELECT product_id FROM products) AS kp
      FROM raw_interactions r JOIN i USING (request_id)),
v AS (SELECT *, CASE WHEN u IS NULL OR u = '' OR p IS NULL OR p = '' OR interaction_type IS NULL OR interaction_type = '' THEN 'missing_field'
                     WHEN interaction_type NOT IN ('view', 'add_to_cart', 'purchase') THEN 'invalid_type'
                     WHEN user_id IS NULL OR product_id IS NULL THEN 'non_integer_id'
                     WHEN NOT COALESCE(ku, false) THEN 'unknown_user'
                     WHEN NOT COALESCE(kp, false) THEN 'unknown_product' END AS reject_reason FROM j)
SELECT request_id, user_id, product_id, interaction_type, reject_reason IS NULL AS accepted, reject_reason FROM v
"""


def id_offset(interactions: DataFrame):
    """Scalar: the largest interaction_id of the loaded log (rows not created by
    ingest), 0 when empty. New ids are offset + request_id, so they are unique,
    exceed every loaded id, and do not change when ingest is rerun."""
    log = interactions
    if "request_id" in interactions.columns:
        log = log.where(F.col("request_id").isNull())
    return log.agg(F.coalesce(F.max("interaction_id"), F.lit(0))).scalar()


def accepted_events(validated: DataFrame, interactions: DataFrame) -> DataFrame:
    """Accepted requests as new log rows: ts = arrival time, ids after the log's."""
    ok = validated.where(F.col("accepted"))
    return ok.select("request_id", (id_offset(interactions) + F.col("request_id")).alias("interaction_id"),
                     "user_id", "product_id", "interaction_type", F.col("received_at").alias("ts"))


def rejected_requests(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("accepted")).select("request_id", "reject_reason")


def new_event_weights(validated: DataFrame, as_of=None) -> DataFrame:
    """Summed 1/3/5 weight per pair of accepted requests arriving by as_of."""
    ok = validated.where(F.col("accepted") & (F.col("received_at") <= ts_lit(as_of)))
    return ok.groupBy("user_id", "product_id").agg(
        F.sum(mapped_weight("interaction_type", EVENT_WEIGHTS)).cast("long").alias("weight"))


def merge_weights(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Stored matrix plus new weights; positive cells only."""
    return (stored.select("user_id", "product_id", "weight").unionByName(delta)
            .groupBy("user_id", "product_id").agg(F.sum("weight").cast("long").alias("weight"))
            .where(F.col("weight") > 0))


def sequence_ids(raw: DataFrame) -> DataFrame:
    """0-based arrival position of every request (received_at, then request_id)."""
    return dense_positions(raw.select("request_id", "received_at"), ["received_at", "request_id"]) \
        .select("request_id", "position")


SEQUENCE_IDS_SQL = """
SELECT request_id, row_number() OVER (ORDER BY received_at, request_id) - 1 AS position FROM raw_interactions
"""


def register_users(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted sign-ups as new shopper rows, numbered after the largest user id.

    Rejected: a null or empty email or location, or an email already held by a
    shopper or by an earlier accepted request (case-sensitive). Returns all
    requests with ``reject_reason`` (null when accepted) and, for accepted
    ones, the new ``user_id``.
    """
    def missing(c: str):
        return F.col(c).isNull() | (F.col(c) == "")

    known = users.where(F.col("email").isNotNull()).select("email").distinct().withColumn("_known", F.lit(True))
    s = signups.join(known, "email", "left")
    s = s.withColumn("reject_reason", F.when(missing("email") | missing("location"), "missing_field")
                     .when(F.col("_known"), "email_exists"))
    # Among valid requests, the first per email is accepted; later ones repeat it.
    first = (s.where(F.col("reject_reason").isNull())
             .groupBy("email").agg(F.min("request_id").alias("_first")))
    s = s.join(first, "email", "left").withColumn(
        "reject_reason", F.when(F.col("reject_reason").isNull() & (F.col("request_id") != F.col("_first")),
                                "email_exists").otherwise(F.col("reject_reason")))
    top = users.agg(F.coalesce(F.max("user_id"), F.lit(0))).scalar()
    accepted = dense_positions(s.where(F.col("reject_reason").isNull()), ["request_id"], out="_pos")
    accepted = accepted.select("request_id", (top + 1 + F.col("_pos")).alias("user_id"))
    return (s.join(accepted, "request_id", "left")
            .select("request_id", "user_id", "email", "location", F.col("requested_at").alias("created_at"),
                    F.coalesce("preferences", F.create_map().cast("map<string,string>")).alias("preferences"),
                    "reject_reason"))


REGISTER_USERS_SQL = """
WITH s AS (SELECT s.*, CASE WHEN email IS NULL OR email = '' OR location IS NULL OR location = '' THEN 'missing_field'
                            WHEN email IN (SELECT email FROM users WHERE email IS NOT NULL) THEN 'email_exists' END AS r0
           FROM signups s),
f AS (SELECT email, MIN(request_id) AS first_id FROM s WHERE r0 IS NULL GROUP BY email),
a AS (SELECT s.* FROM s JOIN f ON f.email = s.email AND f.first_id = s.request_id WHERE s.r0 IS NULL)
SELECT request_id,
       (SELECT COALESCE(MAX(user_id), 0) FROM users) + row_number() OVER (ORDER BY request_id) AS user_id,
       email, location, requested_at AS created_at, COALESCE(preferences, MAP {}) AS preferences
FROM a
"""


def surrogate_keys(users: DataFrame) -> DataFrame:
    """A 24-hex-digit storage key per shopper: 8 hex digits of md5(id) then the
    id itself as 16 hex digits, so keys are repeatable and never collide."""
    hex_id = F.lpad(F.lower(F.hex(F.col("user_id"))), 16, "0")
    return users.select("user_id", F.concat(F.substring(F.md5(F.col("user_id").cast("string")), 1, 8),
                                            hex_id).alias("user_key"))


def event_ids_are_keys(raw: DataFrame) -> DataFrame:
    """One row: true only if every non-null raw user id already is a 24-hex key."""
    return raw.where(F.col("user_id").isNotNull()).agg(
        F.coalesce(F.bool_and(F.col("user_id").rlike(r"^[0-9a-f]{24}\z")), F.lit(True)).alias("all_keys"))
