"""SimHash groups against all pairs, on real texts and on crowded fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from basketry.llm import simhash
from tests.llm.odd_rows import SCHEMA, rows


def fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values):
    """Smallest reachable position for each fingerprint, by comparing all pairs."""
    root = list(range(len(values)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    array = np.array(values, "u8")
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(array[:i] ^ array[i]) <= 3):
            a, b = top(i), top(int(j))
            root[max(a, b)] = min(a, b)
    return [top(i) for i in range(len(values))]


def test_groups_equal_all_pairs(spark, root):
    docs = spark.createDataFrame(rows(), SCHEMA).union(spark.read.parquet(f"{root}/sf0.01/documents.parquet").selectExpr(
        "doc_id + 1000", "text", "source", "''", "1"))
    texts = sorted((r.doc_id, r.text) for r in docs.collect())
    prints = [fingerprint(t) for _, t in texts]
    expected = {i: (p, texts[c][0]) for (i, _), p, c in zip(texts, prints, components(prints))}
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.group(docs).collect()}
    assert found == expected


@pytest.mark.parametrize("block", [4096, 8])
def test_links_between_crowded_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block)
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(60)]
    values = {draw.choice(centres[:6]) ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(5))) & (1 << 64) - 1
              for _ in range(400)} | set(centres)
    array = np.array(sorted(values), "u8")
    near = {(int(a), int(b)) for i, a in enumerate(array.view("i8"))
            for b in array.view("i8")[np.bitwise_count(array ^ array[i]) <= 3] if a < b}
    df = spark.createDataFrame([(int(v),) for v in array.view("i8")], "fingerprint long")
    assert {tuple(r) for r in simhash.links(df).collect()} == near


def test_plans_keep_the_pigeonhole_sum():
    draw = np.random.default_rng(3)
    sample = draw.integers(0, 1 << 63, 500, dtype="u8")
    for total in (0, 10, 10**6, 10**11):
        plan = simhash.plan_search(sample, total, 3)
        assert sum(e + 1 for _, e in plan) == 4
        assert not any(a & b for a, _ in plan for b, _ in plan if a != b)
    assert len(simhash.plan_search(sample, 10**11, 3)) < len(simhash.plan_search(sample, 10**6, 3))


def test_no_rows(spark):
    assert simhash.group(spark.createDataFrame([], SCHEMA)).count() == 0
