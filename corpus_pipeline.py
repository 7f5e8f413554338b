"""Prepare a corpus for training: one stage after another over all documents.

Every stage takes ``(spark, docs, data_dir)`` with the columns of the ``documents``
table and returns what it keeps. Its result is written and read again before the next
stage, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import stages
from basketry.llm.common import stored, table

STAGES = [
    ("quality", stages.keep_good_documents),
    ("near_duplicates", stages.drop_near_duplicates),
    ("personal_data", stages.redact_personal_data),
    ("mixture", stages.mix_sources),
    ("tokens", stages.encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
