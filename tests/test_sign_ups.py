"""New shoppers join the users table once, however their requests arrive."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from basketry.plans import sign_ups
from basketry.sources.tables import ShopTables


def _answers(df):
    return {r.request_id: (r.user_id, r.email, r.reject_reason) for r in df.collect()}


def test_requests_keep_their_answers_when_more_arrive(spark, root):
    source = os.path.join(root, "sf0.001")
    data_dir = tempfile.mkdtemp(prefix="shop-", dir="/tmp")
    os.symlink(os.path.join(source, "users.parquet"), os.path.join(data_dir, "users.parquet"))
    signups, inbox = ShopTables(spark, source).signups, os.path.join(data_dir, "signups.parquet")
    signups.where(F.col("request_id") % 2 == 1).write.parquet(inbox)
    first = _answers(sign_ups.take_in(spark, data_dir))
    signups.where(F.col("request_id") % 2 == 0).write.mode("append").parquet(inbox)
    with pytest.MonkeyPatch.context() as patch:  # a stop after the answers are written, before they count
        patch.setattr(sign_ups, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            sign_ups.take_in(spark, data_dir)
    assert _answers(sign_ups.answered(spark, data_dir)) == first
    both = _answers(sign_ups.take_in(spark, data_dir))
    assert first and first.items() < both.items() and len(both) == signups.count()
    assert _answers(sign_ups.take_in(spark, data_dir)) == both
    new = [user for user, _, reason in both.values() if reason is None]
    users = sign_ups.all_shoppers(spark, data_dir)
    before = ShopTables(spark, data_dir).users
    top = before.agg(F.max("user_id")).first()[0]
    assert sorted(new) == list(range(top + 1, top + 1 + len(new)))
    assert users.columns == before.columns and users.count() == before.count() + len(new)
    emails = [email for _, email, reason in both.values() if reason is None]
    assert len(set(emails)) == len(emails)
