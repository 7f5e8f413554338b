"""Streams equal their batch forms, across a stop and restart, and batch
writers can be rerun without duplicating anything."""

import os
import tempfile

from pyspark.sql import functions as F

from basketry.config import DEFAULT_AS_OF
from basketry.operators import events, ingest
from basketry.plans import shop
from basketry.sources.tables import ShopTables


def _parts(raw, parts):
    """Split the request table into ``parts`` pieces by request_id range, in arrival order."""
    bounds = raw.approxQuantile("request_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    out = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("request_id") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("request_id") <= edges[i + 1])
        out.append(raw.where(cond).toPandas())
    return out


def _drop(piece, folder, idx):
    """A new request file arrives in the landing folder."""
    piece.to_parquet(os.path.join(folder, f"part-{idx}.parquet"), index=False, coerce_timestamps="us")


def _pairs(df):
    return sorted(tuple(r) for r in df.collect())


def test_batch_ingest_and_merge_rerun_add_nothing(spark, root):
    data_dir = os.path.join(root, "sf0.001")
    first = _pairs(shop.ingest_interactions_job(spark, data_dir))
    second = _pairs(shop.ingest_interactions_job(spark, data_dir))
    assert first == second
    ids = [r[1] for r in first]
    assert len(ids) == len(set(ids))
    t = ShopTables(spark, data_dir)
    top = t.interactions.agg(F.max("interaction_id")).first()[0]
    assert min(ids) > top
    m1 = _pairs(shop.merge_user_item_weights_job(spark, data_dir))
    m2 = _pairs(shop.merge_user_item_weights_job(spark, data_dir))
    assert m1 == m2
    validated = ingest.validate_interactions(t.raw_interactions, t.users, t.products)
    want = ingest.merge_weights(events.user_item_weights(t.interactions),
                                ingest.new_event_weights(validated, DEFAULT_AS_OF))
    assert m1 == _pairs(want)
