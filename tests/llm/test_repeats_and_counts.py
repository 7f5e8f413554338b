"""Repeated passages, collocations and source comparison against plain versions."""

import random
import re
from collections import Counter, defaultdict

import pytest

from basketry.llm import divergence, passages, phrases
from tests.llm.odd_rows import TEXTS

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, id string, n long, term string, phrase string"


def documents(extra=(), seed=3):
    """Odd texts, and texts made up of few words that share passages of many lengths."""
    rng = random.Random(seed)
    words = ["Tea", "cup", "of", "the", "green", "hill,", "и", "чай.", "x", "y;"]
    shared = [" ".join(rng.choices(words, k=k)) for k in (12, 13, 14, 19, 60)]
    mixed = [" ".join(rng.choices(words, k=rng.randint(0, 30))) + " " + rng.choice(shared) + "\n" + rng.choice(words)
             for _ in range(80)]
    texts = [*TEXTS, *mixed, *extra]
    return [(i * 3, t, (None, "en", "en", "fr")[i % 4], (None, "", "a", "b", "c")[i % 5], "clash", 1, "t", "p")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("window", [7, 13])
def test_repeated_windows_are_cut_from_later_documents(docs, window):
    split = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in docs.collect()}
    first = {}
    for doc_id, words in sorted(split.items()):
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i:i + window]), doc_id)
    expected = {}
    for doc_id, words in split.items():
        gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < doc_id for j in range(i, i + window)}
        expected[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = passages.remove_repeats(docs, window=window)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found.collect()} == expected
    assert any(gone for _, gone, _ in expected.values())


def test_repeats_within_a_document_and_rows_without_id_stay(spark):
    text = " ".join(f"w{i % 20}" for i in range(100))
    rows = spark.createDataFrame([(5, text), (None, text), (None, text)], "doc_id long, text string")
    assert {(r.n_words, r.n_removed) for r in passages.remove_repeats(rows).collect()} == {(100, 0)}


def test_every_shift_meets_the_cover():
    cover = set(passages.COVER)
    for i in range(passages.PERIOD):
        for j in range(passages.PERIOD):
            assert any((i + s) % passages.PERIOD in cover and (j + s) % passages.PERIOD in cover for s in range(passages.PERIOD))


def plain_collocations(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, n in counts.items():
        phrases_ = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in phrases_.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= phrases_[q]}
        scored = []
        for p, a in phrases_.items():
            if p not in inside:
                score, _, left, right = min((10 ** 6 * a * a // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("full, burst", [(phrases.FULL, phrases.BURST), (40, 4)])
def test_collocations_equal_a_plain_count(docs, monkeypatch, full, burst):
    """Also where tries are so small that containers burst and subtrees leave all the time."""
    rows = documents()
    assert sorted(map(tuple, phrases.collocations(docs, least=3, top=40).collect())) == plain_collocations(rows, 3, 40)
    monkeypatch.setattr(phrases, "FULL", full)
    monkeypatch.setattr(phrases, "BURST", burst)
    monkeypatch.setattr(phrases, "BLOCK", 500)
    import pyarrow as pa
    batch = pa.record_batch({"lang": [r[2] or "und" for r in rows], "text": [r[1] or "" for r in rows]})
    counted = Counter()
    for run in phrases._runs(iter([batch]), 3):
        table = pa.ipc.open_stream(run["run"][0].as_buffer()).read_all()
        for lang, phrase, n in zip(*(c.to_pylist() for c in table.columns)):
            counted[lang, phrase] += n
    expected = Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            expected.update((lang or "und", " ".join(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    assert counted == expected


def plain_audit(rows, least, top):
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [t.translate(LOWER) for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        held[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]
        sources = [s for one, s in counts if one == lang]

        def shares(n):
            total = sum(n[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (n[t] + 5) // total for t in kept}

        share = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            apart = sorted((-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            more = sorted((whole[t] - share[s][t], t.encode()) for t in kept if counts[lang, s][t] and share[s][t] > whole[t])
            for part, ranked in (("pair", apart), ("term", more[:top])):
                found += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(found)


@pytest.mark.parametrize("least, top", [(2, 5), (30, 50), (10_000, 5)])
def test_sources_compare_as_in_a_plain_version(docs, least, top):
    assert sorted(map(tuple, divergence.audit(docs, least, top).collect())) == plain_audit(documents(), least, top)


def test_empty_tables_give_no_rows(none):
    assert passages.remove_repeats(none).collect() == []
    assert phrases.collocations(none).collect() == []
    assert divergence.audit(none).collect() == []
