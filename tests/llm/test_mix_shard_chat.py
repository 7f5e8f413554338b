"""Budgets, shard sizes and chat round trips on made-up rows and on the test tables."""

import json
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from basketry.llm import chat, mixing, queries, sharding
from basketry.llm.common import word_count
from tests.llm.odd_rows import SCHEMA, TEXTS, rows

WEIGHT = "element_at(array(5, 2, 1), place % 3 + 1)"


@pytest.mark.parametrize("range_rows", [100_000, 7])
def test_sources_give_their_targets(spark, root, monkeypatch, range_rows):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    docs = spark.createDataFrame(rows(), SCHEMA).union(spark.read.parquet(f"{root}/sf0.01/documents.parquet").selectExpr(
        "doc_id + 1000", "text", "source", "''", "1"))
    found = mixing.take(docs, word_count(F.col("text")), WEIGHT).collect()
    assert len(found) == docs.count()
    by = defaultdict(list)
    for r in found:
        assert 0 <= r.taken <= 2 * r["size"]
        by[r.source].append(r)
    sizes = {s: sum(r["size"] for r in x) for s, x in by.items()}
    # Give out the budget by weight and reshare what is above twice a source's size.
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        share = {s: rest * weight[s] / sum(weight[x] for x in order if x not in full) for s in order if s not in full}
        above = {s for s, t in share.items() if t > 2 * sizes[s] + 1e-6}
        if not above:
            break
        full |= above
    for s, x in by.items():
        assert x[0].target == pytest.approx(share.get(s, 2 * sizes[s])) and x[0].source_size == sizes[s]
        assert sum(r.taken for r in x) == pytest.approx(x[0].target, abs=1)
    again = mixing.take(docs.repartition(5), word_count(F.col("text")), WEIGHT).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in found)


def test_mixed_corpus_repeats_whole_documents(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 5), "ab"[i % 4 == 0]) for i in range(400)],
                                 "doc_id long, text string, source string")
    size = word_count(F.col("text"))
    plan = {r.source: r.target for r in mixing.take(docs, size, WEIGHT, at_least=1.0).collect()}
    mixed = mixing.mix(docs, size, WEIGHT, at_least=1.0)
    assert mixed.columns == docs.columns
    got = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum(size).alias("words")).collect()}
    assert got.keys() == plan.keys() and all(abs(got[s] - plan[s]) <= 3 for s in plan)
    assert mixed.select("doc_id").distinct().count() == 400


def test_shards_are_even_and_slots_gapless(spark, root):
    docs = spark.createDataFrame(rows(TEXTS + ["the same long text " * 40] * 600), SCHEMA).union(
        spark.read.parquet(f"{root}/sf0.01/documents.parquet").selectExpr("doc_id + 10000", "text", "source", "''", "1"))
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    shards = defaultdict(list)
    for r in sharding.deal(docs, 24).collect():
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]))
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(24)) and sum(map(len, shards.values())) == len(texts)
    mean = sum(len(t) + 8 for t in texts.values()) / 24
    for x in shards.values():
        assert sorted(r.slot for r in x) == list(range(len(x)))
        assert abs(sum(r["size"] for r in x) - mean) <= 0.05 * mean + max(map(len, texts.values()))


# Made-up chats, with the template's own marks and escapes inside.
SAID = ["", "hi", "\\", "\\\\ </turn>\n### user: x", "####", "###### </turn", "a: b", " </turn>", "é👍\n", r"<\/turn> #\##"]


def test_chat_layouts_and_round_trip(spark):
    made = [
        {"turns": [{"role": r, "text": t} for t in SAID for r in ("user", "assistant", "a: #### b\\")]},
        {"messages": [{"role": "user", "content": None}, {"role": "assistant", "content": "yes"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "p", "response": "r"}, {"prompt": "p", "completion": "c"}, {"instruction": "i", "output": "o"},
        {"instruction": "i", "input": "x", "output": "o"}, {"unknown": 1},
        {"id": 5, "messages": [{"role": "user", "at": [{"x": 1}], "content": "further"}, {"role": "assistant", "content": "fields"}],
         "source": {"name": "s"}}]
    records = spark.createDataFrame([(i, json.dumps(m)) for i, m in enumerate(made)], "id long, json string").select(
        "id", F.parse_json("json").alias("record"), F.lit("own").alias("r"), F.lit(3).alias("_shape"))
    chats = chat.render(chat.canonical_turns(records)).withColumn("formatted", chat.formatted(F.col("segments")))
    found = {r.id: r for r in chats.withColumn("back", chat.read_turns(F.col("formatted"))).collect()}
    turns = {i: r.back and [tuple(t) for t in r.back] for i, r in found.items()}
    assert turns[0] == [(t["role"], t["text"]) for t in made[0]["turns"]]
    assert turns[1] == [("user", ""), ("assistant", "yes")] and turns[2] == [("user", "q"), ("assistant", "a")]
    assert [turns[i][1][1] for i in (3, 4, 5, 6)] == ["r", "c", "o", "o"] and turns[6][0][1] == "i\n\nx"
    assert turns[8] == [("user", "further"), ("assistant", "fields")]
    assert {(r.r, r._shape) for r in found.values()} == {("own", 3)}
    assert turns[7] is None and found[7].segments is None
    assert "".join(s.text for s in found[0].segments) == found[0].formatted
    assert sum(s.loss for s in found[0].segments) == len(SAID)


def test_chats_by_turn(spark):
    rows_ = [(1, 1, "assistant", None), (1, 0, "user", "x"), (2, None, None, None), (1, 1, "assistant", None)]
    df = spark.createDataFrame(rows_, "conv_id long, turn long, role string, text string")
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in queries.format_chats(df).collect()} == {1: (3, 0), 2: (1, 0)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.take(none, word_count(F.col("text")), WEIGHT).count() == 0
    assert mixing.mix(none, word_count(F.col("text")), WEIGHT).count() == 0
    assert sharding.deal(none, 24).count() == 0
    assert queries.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
