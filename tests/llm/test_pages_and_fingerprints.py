"""Archives, url verdicts and term fingerprints on made-up rows."""

import hashlib
import os
import struct

import pytest
import zstandard
from pyspark.sql import functions as F

from basketry.llm import imatch, urls, warc
from tests.llm.odd_rows import SCHEMA, rows

PAGE = "page_id long, url string, html string"


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 5000)
    long, other = "é" * 700, "x\r\n\r\n" * 300
    html = [None, "", "short", "short", long, long, other, long, None]
    made = [(i, f"http://a.example/{i} é" if i else None, h) for i, h in enumerate(html)]
    index = warc.write(spark.createDataFrame(made, PAGE).repartition(2), f"file://{tmp_path}/archives")
    found = {r.page_id: r for r in warc.read(index).collect()}
    assert sorted(found) == list(range(len(html)))
    for i, h in enumerate(html):
        payload, r = (h or "").encode(), found[i]
        refers = {4: 7, 5: 7}.get(i)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == ("revisit" if refers else "response", refers)
        assert r.payload is None if refers else bytes(r.payload) == payload
    assert warc.read(index.where("page_id = 6")).first().payload_bytes == len(other)
    name = next(str(p) for p in (tmp_path / "archives").glob("*.zst"))
    with open(name, "rb") as f:  # an ordinary reader skips the seek table
        assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read(9) == b"WARC/1.1\r"
    frames = [(r.frame_start, r.frame_bytes) for r in index.where(F.col("bundle").endswith(os.path.basename(name))).select(
        "frame_start", "frame_bytes").distinct().orderBy("frame_start").collect()]
    with open(name, "rb") as f:
        data = f.read()
    n, flags, magic = struct.unpack("<IBI", data[-9:])
    sizes = [struct.unpack_from("<II", data, len(data) - 9 - 8 * (n - i)) for i in range(n)]
    assert (flags, magic) == (0, 0x8F92EAB1) and [s for s, _ in sizes] == [size for _, size in frames]
    assert [sum(s for s, _ in sizes[:i]) for i in range(n)] == [start for start, _ in frames]
    for (start, size), (_, full) in zip(frames, sizes):
        assert len(zstandard.ZstdDecompressor().decompress(data[start:start + size])) == full
    assert warc.read(warc.write(spark.createDataFrame([], PAGE), f"file://{tmp_path}/none")).count() == 0


def test_urls_rules_and_links(spark):
    made = [(1, "http://WWW.Good.org/x?y", '<a href="http://friend.net/a">'), (2, "https://friend.net/a#b", None),
            (3, "http://bad.com/de/1", ""), (4, "http://spam.net?q=/de/", "<A HREF='//bad.com/x'>"), (5, None, None),
            (6, "no host", None), (7, "http://lonely.net/", None), (8, "http://bad.com/x", None)]
    rules = {"org/": "allow", "com/de/": "block"}
    found = {r.page_id: tuple(r)[1:] for r in urls.judge(spark.createDataFrame(made, PAGE), rules).collect()}
    assert found == {
        1: ("www.good.org", "/x", "org/", "allow"), 2: ("friend.net", "/a", None, "allow"),
        3: ("bad.com", "/de/1", "com/de/", "block"), 4: ("spam.net", "", None, "block"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("lonely.net", "/", None, "allow"), 8: ("bad.com", "/x", None, "block")}
    assert urls.judge(spark.createDataFrame([], PAGE), rules).count() == 0


def test_distrust_reaches_hosts_far_from_a_blocked_one(spark):
    made = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">') for i in range(20)]
    made += [(20, "http://h20.net/", '<a href="http://bad.com/">'), (21, "http://bad.com/de/", None), (22, "http://apart.net/", None)]
    found = {r.page_id: r.verdict for r in urls.judge(spark.createDataFrame(made, PAGE), {"com/de/": "block"}).collect()}
    assert found == {i: "allow" if i == 22 else "block" for i in range(23)}


@pytest.mark.parametrize("block_links", [100_000, 1])
def test_ranks_settle(spark, monkeypatch, block_links):
    """Whether all hosts share a block or hardly any two do."""
    monkeypatch.setattr(urls, "BLOCK_LINKS", block_links)
    links = [("a", "b", 1), ("b", "a", 1), ("b", "c", 3), ("c", "a", 1)]
    ranks = urls.propagate(spark.createDataFrame(links, "source string, target string, n long"),
                           spark.createDataFrame([("a", 1, 0), ("c", 0, 2)], "host string, trust long, distrust long"))
    found = {r.host: (r.trust, r.distrust) for r in ranks.collect()}
    d = urls.DAMPING
    for host, given, back in (("a", 0.15 + d * (found["b"][0] / 4 + found["c"][0]), d * found["b"][1]),
                              ("b", d * found["a"][0], d * (found["a"][1] / 2 + found["c"][1])),
                              ("c", d * found["b"][0] * 3 / 4, 0.15 + d * found["a"][1] / 2)):
        assert abs(found[host][0] - given) < 1e-6 and abs(found[host][1] - back) < 1e-6


def test_fingerprints_tell_edits_from_other_texts(spark, root):
    docs = spark.createDataFrame(rows(), SCHEMA).union(spark.read.parquet(f"{root}/sf0.01/documents.parquet").selectExpr(
        "doc_id + 1000", "text", "source", "''", "1"))
    band = imatch.lexicon(docs)
    half = F.expr("substring(text, 1, CAST(length(text) / 2 AS INT))")
    prints = docs.select("doc_id", "text", imatch.fingerprint(F.col("text"), band).alias("own"),
                         imatch.fingerprint(half, band).alias("half")).cache()
    by_text = {}
    for r in prints.collect():
        assert by_text.setdefault(r.text or "", r.own) == r.own
    other = prints.selectExpr("doc_id + 1 AS doc_id", "own AS other")
    near = prints.where("length(text) > 300").join(other, "doc_id").agg(
        F.avg(imatch.likeness(F.col("own"), F.col("half"))), F.avg(imatch.likeness(F.col("own"), F.col("other"))),
        F.min(imatch.likeness(F.col("own"), F.col("own")))).first()
    print(near)
    assert near[0] > 0.3 and near[1] < 0.1 and near[2] == 1


def test_an_added_word_changes_little(spark):
    """Whether the word, or all others, lie in the band, below it, or above it."""
    corpus = [" ".join(f"all{i} often{(d + i) % 40}x{i}" for i in range(150)) for d in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(corpus)], "doc_id long, text string")
    lexicons = imatch.lexicon(docs)
    rare = " ".join(f"new{i}" for i in range(200))
    made = [(rare, rare + " often3x0"), (rare, rare + " another"), (corpus[0], corpus[0] + " another"), (corpus[0], corpus[0] + " often3x0")]
    prints = spark.createDataFrame(made, "a string, b string").select(
        imatch.fingerprint(F.col("a"), lexicons).alias("a"), imatch.fingerprint(F.col("b"), lexicons).alias("b"))
    assert all(r.near > 0.6 for r in prints.select(imatch.likeness(F.col("a"), F.col("b")).alias("near")).collect())


def test_likeness_equals_a_plain_count(spark):
    import random
    rng = random.Random(1)
    n = sum(size for *_, size in imatch.LEXICONS)
    pairs = []
    for _ in range(60):
        a = [rng.choice([b"\0\0", b"ab", b"\0a"]) for _ in range(n)]
        pairs.append((b"".join(a), b"".join(rng.choice([x, x, b"cd", b"\0\0"]) for x in a)))
    got = [r.near for r in spark.createDataFrame(pairs, "a binary, b binary").coalesce(1).select(
        imatch.likeness(F.col("a"), F.col("b")).alias("near")).collect()]
    for (a, b), near in zip(pairs, got):
        shares, at = [], 0
        for *_, size in imatch.LEXICONS:
            used = [(a[i:i + 2], b[i:i + 2]) for i in range(2 * at, 2 * (at + size), 2) if a[i:i + 2] + b[i:i + 2] != bytes(4)]
            shares.append(sum(x == y for x, y in used) / max(len(used), imatch.FEWEST))
            at += size
        assert abs(near - (1 if a == b else max(shares))) < 1e-12
