"""The stages of the corpus pipeline, each one operator applied to what came before.

All take ``(spark, docs, data_dir)`` with the columns of the ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import bpe, mixing, pii, quality, simhash
from basketry.llm.common import table, word_count
from basketry.llm.queries import RANK_FILE, WEIGHTS


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules learned from the folder's labels."""
    return quality.keep_good(docs, table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a label in the place of personal data; ``n_chars`` follows the new text."""
    clean = pii.redact(pii.find(docs, out="_spans"), spans="_spans")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources nearer to their weights by repeating documents of those that fall short.

    The mix has one and a half times the words. Every document stays at least once and comes
    at most twice, so weighting the sources costs no clean text.
    """
    return mixing.mix(docs, word_count(F.col("text")), WEIGHTS, epochs=1.5, at_least=1.0, at_most=2.0)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, ready to be packed into training sequences."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = bpe.encode(docs, ranks)
    return encoded.select("doc_id", "source", "lang", F.size("ids").cast("long").alias("n_tokens"), "ids")
