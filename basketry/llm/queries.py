"""Corpus jobs over the tables of a data folder, one function per job.

Each takes ``(spark, data_dir)``, hands whole tables to its operator, and adds the
digest columns by which a result can be compared with another implementation's.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (bpe, chat, divergence, imatch, mixing, passages, phrases, pii, quality, sharding, simhash, urls,
                          warc)
from basketry.session import checkpoint_root
from basketry.llm.common import stored, table, word_count

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Weights of the sources in their order, repeating.
WEIGHTS = "element_at(array(5, 2, 1), place % 3 + 1)"

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def encode_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    ranks = bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.ids_text(F.col("ids")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decoded_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document by its three-word shingles and name its group of near copies."""
    return simhash.group(table(spark, data_dir, "documents"), id_column="doc_id").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate personal data in every document, with counts and a digest of the basic kinds."""
    basic = ["email", "ip", "card", "phone"]
    found = pii.find(table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = "array_join(transform(filter(spans, s -> {}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS LONG)").alias(f"n_{k}") for k in basic),
        F.sha2(F.expr(listed.format(f"s.kind IN {tuple(basic)}")).cast("binary"), 256).alias("base_sha256"),
        F.expr(listed.format("true")).alias("spans"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.judge(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, sources weighing 5, 2, 1 in turn."""
    return mixing.take(table(spark, data_dir, "documents"), word_count(F.col("text")), WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes."""
    return sharding.deal(table(spark, data_dir, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def format_chats(rows: DataFrame) -> DataFrame:
    """Format chats given by turn, and give digests of what is read back from the result."""
    chats = chat.render(chat.canonical_turns(chat.gather(rows)))
    text = chats.withColumn("formatted", chat.formatted(F.col("segments"))).withColumn(
        "turns", chat.read_turns(F.col("formatted")))
    learned = F.transform(F.filter("segments", lambda s: s.loss), lambda s: chat.unescape(s.text))
    said = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return text.withColumn("_learned", F.array_join(learned, "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("_learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def archive_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write every page into web archives, then read all records back.

    The archives go to ``folder``, or to a new one in the shared checkpoint folder.
    """
    folder = folder or f"{checkpoint_root(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    return warc.read(warc.write(table(spark, data_dir, "pages"), folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the rules above and by what its host links to."""
    return urls.judge(table(spark, data_dir, "pages"), URL_RULES)


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most telling phrases of two or three words in each language."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of any two sources differ, and which words each source favours."""
    return divergence.audit(table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document holds, with a digest of the rest."""
    return passages.remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def fingerprint_edits(docs: DataFrame, edit: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Fingerprint documents and their edited versions, and compare them.

    ``edit`` gets documents with ``n_chars`` and ``fingerprint``. It returns these columns with
    ``edited_text`` and ``next_fingerprint``, that of another document to compare with. So
    fingerprints travel with the texts that an edit moves, and need no joins of their own.
    """
    lexicons = imatch.lexicon(docs)
    marked = docs.select("doc_id", "text", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                         imatch.fingerprint(F.col("text"), lexicons).alias("fingerprint"))
    found = edit(marked).withColumn("edited_fingerprint", imatch.fingerprint(F.col("edited_text"), lexicons))
    return found.select(
        "doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        *(F.lower(F.hex(c)).alias(c) for c in ("fingerprint", "edited_fingerprint")),
        imatch.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        imatch.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
