"""The event log grows by whole batches, once each, and lists follow it."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketry.operators import events, ingest
from basketry.plans import shop
from basketry.plans.recommendations import Recommender
from basketry.plans.storage import read_if_present
from basketry.sources.tables import ShopTables


@pytest.fixture
def tables(spark, root):
    return ShopTables(spark, os.path.join(root, "sf0.001"))


def _rows(df):
    """All rows in one order; sums of floats may differ in their last digits."""
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect()), key=repr)


def _judged(tables):
    return ingest.validate_interactions(tables.raw_interactions, tables.users, tables.products)


def test_nightly_lists_follow_the_grown_log(spark, root, tables):
    data_dir = os.path.join(root, "sf0.001")
    night = shop.nightly_recommendations_job(spark, data_dir)
    added = ingest.accepted_events(_judged(tables), tables.interactions)
    grown = Recommender(spark, data_dir, extra_events=added).recommend().select(*night.columns)
    lists = _rows(night)
    assert lists == _rows(grown)
    assert lists != _rows(Recommender(spark, data_dir).recommend().select(*night.columns))
    assert _rows(shop.nightly_recommendations_job(spark, data_dir)) == lists


def test_weights_are_merged_in_whatever_pieces_the_log_grew(spark, root, tables):
    """Also if a merge stops before its result is published."""
    data_dir = tempfile.mkdtemp(prefix="shop-", dir="/tmp")
    for name in ("users", "products", "interactions"):
        os.symlink(os.path.join(root, "sf0.001", f"{name}.parquet"), os.path.join(data_dir, f"{name}.parquet"))
    raw = os.path.join(data_dir, "raw_interactions.parquet")
    for part in range(3):
        tables.raw_interactions.where(F.col("request_id") % 3 == part).write.mode("append").parquet(raw)
        if part == 1:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(shop, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
                with pytest.raises(KeyboardInterrupt):
                    shop.merge_user_item_weights_job(spark, data_dir)
        merged = shop.merge_user_item_weights_job(spark, data_dir)
        t = ShopTables(spark, data_dir)
        whole = t.interactions.unionByName(ingest.accepted_events(_judged(t), t.interactions).select(*t.interactions.columns))
        assert _rows(merged) == _rows(events.user_item_weights(whole))
    assert read_if_present(spark, os.path.join(data_dir, "missing")) is None
