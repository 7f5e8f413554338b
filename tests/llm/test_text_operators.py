"""Encoding, personal data and quality statistics against plain versions, text by text."""

import base64
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from basketry.llm import bpe, pii, quality, queries
from tests.llm.odd_rows import SCHEMA, TEXTS, rows

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def sample(spark, root):
    """The made-up rows and the documents of the smallest tables."""
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet").selectExpr(
        "doc_id + 1000 AS doc_id", "text", "source", "'clash' AS t", "1 AS a")
    return spark.createDataFrame(rows(), SCHEMA).union(docs).cache()


@pytest.fixture(scope="module")
def texts(sample):
    return {r.doc_id: r.text or "" for r in sample.collect()}


def test_token_ids_equal_the_rank_based_encoder(sample, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    raw = bpe.read_ranks(path)
    encoded = bpe.encode(sample, raw, offsets=True)
    found = encoded.select("doc_id", "ids", "ids_offsets", bpe.decoded_bytes(encoded.ids, raw).alias("back"),
                           bpe.ids_text(encoded.ids).alias("listed")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.ids == known.encode_ordinary(texts[r.doc_id]), texts[r.doc_id][:80]
        assert bytes(r.back).decode() == texts[r.doc_id]
        assert r.listed == ",".join(map(str, r.ids))
        assert len(r.ids_offsets) == len(r.ids)
        for token, at in zip(r.ids, r.ids_offsets):
            assert known.decode_single_token_bytes(token) in texts[r.doc_id][at.start:at.end].encode()


def test_quality_statistics(sample, texts):
    found = quality.text_statistics(sample.selectExpr("doc_id", "text", "-1 AS n_words")).collect()
    assert len(found) == len(texts)
    for r in found:
        text, words = texts[r.doc_id], WORD.findall(texts[r.doc_id])
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len(inside), text[:80]


def test_rules_find_what_the_labels_mark(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{root}/sf0.01/labels.parquet")
    half = "pmod(xxhash64(doc_id, 7), 2) = 0"
    judged = quality.judge(docs, labels.where(half)).join(labels.where(f"NOT {half}"), "doc_id").where("NOT base_failed")
    found = Counter((r.quality, r.kept) for r in judged.collect())
    assert found[1, False] <= 0.02 * (found[1, False] + found[1, True])
    assert found[0, False] >= 0.5 * (found[0, False] + found[0, True])


def test_verdicts_can_be_filtered(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    judged = quality.judge(docs, spark.read.parquet(f"{root}/sf0.01/labels.parquet"))
    every = judged.collect()
    assert judged.where("kept").count() == sum(r.kept for r in every)
    assert judged.where("n_repeat_words > 9 AND NOT base_failed").count() == sum(r.n_repeat_words > 9 and not r.base_failed for r in every)


def test_rules_without_labels_and_from_one_threshold(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    none = quality.judge(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.kept == (not r.base_failed) for r in none.collect()} == {True} and none.count() == len(TEXTS)
    values = np.arange(900) % 100 / 1.0
    (rule,) = quality.learn({"symbols_per_word": values}, values > 80)
    assert (quality._covers({"symbols_per_word": values}, rule) == (values > 80)).mean() > 0.97


def test_rules_go_on_after_one_that_falls_short():
    some = np.random.default_rng(5)
    columns = {"symbols_per_word": some.random(9000), "repeated_line_share": some.random(9000)}
    blurred, clear = columns["symbols_per_word"] > 0.7, columns["repeated_line_share"] > 0.95
    bad = clear | blurred & (some.random(9000) < 0.8)  # a fifth of the larger kind is labelled good
    rules = quality.learn(columns, bad)
    marked = np.logical_or.reduce([quality._covers(columns, r) for r in rules])
    assert marked[clear].mean() > 0.9 and marked[~bad].mean() < 0.02


# Made-up personal data; no address, number or account is real.
PRIVATE = [
    "write to a.b@c-d.example.org, or x@y or q@w.e.r.t..", "a@b.com_c@d.com @ @x.y a@.b", "é👍 mail é@b.co 10.0.0.255 10.0.0.256",
    "1.2.3.4.5.6.7.8 001.02.3.4 0.0.0.0 1.2.3", "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 1111 1111",
    "call +1 (555) 010-9999 or +44 20 7946 0958x +1 2 +", "iban GB82 WEST 1234 5698 7654 32. DE89370400440532013000 GB83WEST12345698765432",
    "ssn 078-05-1120 but 078-05-1121", "078-05-1122, 078-05-1123 (SSN)", "078-05-1124" + " " * 40 + "ssn",
    "AT611904300234573201 BIC BKAUATWW, BE68 5390 0754 7034 EUR 100, NO93 8601 1117 947 A1", "9" * 3000, "1" + ".1" * 3000, "a@b" + ".c" * 3000, "a" * 3000 + "@", "+1" + " (" * 3000,
]
KINDS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        odd, even = digits[-1::-2], digits[-2::-2]
        return 16 <= len(digits) <= 19 and (sum(odd) + sum(sum(divmod(2 * d, 10)) for d in even)) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_spans_and_redaction(spark, root):
    docs = spark.createDataFrame(rows(PRIVATE + TEXTS), SCHEMA).union(
        spark.read.parquet(f"{root}/sf0.01/documents.parquet").selectExpr("doc_id + 1000", "text", "source", "'' AS t", "1"))
    found = pii.find(docs)
    assert found.columns == [*docs.columns, "spans"]
    clean = {r.doc_id: r.text for r in pii.redact(found).collect()}
    more = []
    for r in found.collect():
        text = r.text or ""
        base = [(k, m.start(), m.end()) for k, p in KINDS.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [s[:3] for s in map(tuple, r.spans) if s[0] in KINDS] == base, text[:80]
        more += [(s.kind, text[s.start:s.end]) for s in r.spans if s.kind not in KINDS and r.doc_id < 1000]
        pieces, end = [], 0
        for start, stop, kind in sorted((s.start, s.end, s.kind) for s in r.spans):
            if start >= end:
                pieces += [text[end:start], f"[{kind.upper()}]"]
            end = max(end, stop)
        assert (clean[r.doc_id] or "") == "".join(pieces) + text[end:]
    assert sorted(more) == [("iban", "AT611904300234573201"), ("iban", "BE68 5390 0754 7034"), ("iban", "DE89370400440532013000"),
                            ("iban", "GB82 WEST 1234 5698 7654 32"), ("iban", "NO93 8601 1117 947"),
                            *(("national_id", f"078-05-112{i}") for i in range(4))]


def test_personal_data_leaves_other_columns_alone(spark):
    docs = spark.createDataFrame([(1, "a@b.de", "own", 7, "k")], "doc_id long, text string, t string, _matches_email int, a string")
    found = pii.find(docs)
    assert tuple(found.first())[:5] == tuple(docs.first())
    assert tuple(pii.redact(found).first()) == (1, "[EMAIL]", "own", 7, "k")


@pytest.mark.parametrize("n", [249, 250, 251, 40_000])
def test_texts_full_of_addresses(spark, n):
    """Made-up mail addresses, as in a long log file; time must not grow with their square."""
    text = "".join(f"x{i % 10}@y.example to " for i in range(n))
    found = pii.find(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    (row,), (clean,) = found.collect(), pii.redact(found).collect()
    assert [(s.start, s.end) for s in row.spans] == [(16 * i, 16 * i + 12) for i in range(n)]
    assert clean.text == "[EMAIL] to " * n


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert pii.redact(pii.find(none)).count() == 0
    assert quality.text_statistics(none).count() == 0
    assert hashlib.sha256(b"").hexdigest() == none.selectExpr("sha2(CAST('' AS BINARY), 256) h").union(
        spark.sql("SELECT sha2(CAST('' AS BINARY), 256)")).first().h
