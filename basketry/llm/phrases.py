"""Collocations: phrases whose words stand together far more often than by chance.

Every phrase of a corpus is counted. In each task the counts lie in a shallow trie over
word numbers whose ends are hash containers; one that outgrows its limit bursts into
containers a word deeper. When the trie is full, its largest subtrees leave as sorted runs,
cut by phrase prefix, and each prefix partition's runs are merged into the corpus counts.
Sorted text packs well, so runs take a fraction of the space of single rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import stored, text_or_empty
from basketry.operators.ranking import rank_within

# Phrases end at these characters; words, at spaces and tabs.
ENDS = b".,;:!?\n\x0b\x0c\r"
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"." * len(ENDS))
# A phrase is one number: the numbers of up to three words, of so many bits each.
BITS, LONGEST = 20, 3
WORD = (1 << BITS) - 1
BRANCHES = 64
# Phrases that a container, and a whole trie, hold at most before they are divided or leave.
BURST, FULL = 1 << 15, 800_000
# Text bytes taken at once, and those whose phrases one merging task gets.
BLOCK, SHARE = 1 << 19, 1 << 22


class _Numbers(dict):
    """Numbers for the words of one language, given out as they appear."""

    def __init__(self, lang: int, words: list[bytes], langs: list[int]):
        super().__init__({b".": 0})
        self.lang, self.words, self.langs = lang, words, langs

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        self.langs.append(self.lang)
        return number


class PhraseTrie:
    """Counts of packed phrases below branches for their first and, once burst, second word."""

    def __init__(self):
        self.root: dict[int, Counter | dict] = {}

    def add(self, phrases: np.ndarray) -> None:
        self._add(self.root, phrases, LONGEST - 1)

    def _add(self, node: dict, phrases: np.ndarray, place: int) -> None:
        for branch, part in _branches(phrases, place):
            below = node.setdefault(branch, Counter())
            if isinstance(below, Counter):
                below.update(part.tolist())
                if len(below) > BURST and place > LONGEST - 2:
                    keys, counts = _arrays(below)
                    order = np.argsort(keys)
                    keys, counts = keys[order], counts[order]
                    node[branch] = {b: Counter(dict(zip(p.tolist(), counts[np.searchsorted(keys, p)].tolist())))
                                    for b, p in _branches(keys, place - 1)}
            else:
                self._add(below, part, place - 1)

    def size(self, node: dict | None = None) -> int:
        return sum(len(n) if isinstance(n, Counter) else self.size(n) for n in (self.root if node is None else node).values())

    def take(self, most_left: int) -> tuple[np.ndarray, np.ndarray]:
        """Remove the largest subtrees until ``most_left`` phrases are left; give their counts."""
        sizes = {b: len(n) if isinstance(n, Counter) else self.size(n) for b, n in self.root.items()}
        left, taken = sum(sizes.values()), [(np.empty(0, "i8"), np.empty(0, "i8"))]
        for branch in sorted(sizes, key=sizes.get, reverse=True):
            if left <= most_left:
                break
            node = self.root.pop(branch)
            taken += map(_arrays, [node] if isinstance(node, Counter) else node.values())
            left -= sizes[branch]
        return tuple(map(np.concatenate, zip(*taken)))


def _arrays(counts: Counter) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(counts.keys(), "i8", len(counts)), np.fromiter(counts.values(), "i8", len(counts))


def _branches(phrases: np.ndarray, place: int) -> Iterator[tuple[int, np.ndarray]]:
    """The phrases by the branch of one of their words."""
    branch = ((phrases >> (BITS * place)) & WORD) % BRANCHES
    order = np.argsort(branch.astype("u1"), kind="stable")
    ends = np.cumsum(np.bincount(branch, minlength=BRANCHES))
    for b, part in enumerate(np.split(phrases[order], ends[:-1])):
        if len(part):
            yield b, part


def _runs(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Count the phrases of texts; give (part, run) rows, a run being a table in Arrow's format."""
    import xxhash

    def start():
        return PhraseTrie(), [b""], [-1], {}, np.zeros(1, "i8")

    def leave(most_left: int) -> Iterator[pa.RecordBatch]:
        keys, counts = trie.take(most_left)
        if most_left == 0:  # the counts of single words leave with the last phrases
            used = np.flatnonzero(seen)
            keys, counts = np.concatenate([keys, used << (2 * BITS)]), np.concatenate([counts, seen[used]])
        if not len(keys):
            return
        names = pa.array(words, pa.binary())
        rank = np.empty(len(words), "i8")
        rank[pc.sort_indices(names).to_numpy()] = np.arange(len(words))
        numbers = [(keys >> (BITS * place)) & WORD for place in (2, 1, 0)]
        hashed = np.fromiter(map(xxhash.xxh32_intdigest, words), "u8", len(words))
        part = (hashed[numbers[0]] * np.uint64(31) + hashed[numbers[1]]) % np.uint64(parts)
        order = np.lexsort((rank[numbers[2]], rank[numbers[1]], rank[numbers[0]], part))
        texts = [pa.array(n[order], mask=n[order] == 0) for n in numbers]
        phrase = pc.binary_join_element_wise(*(names.take(t) for t in texts), b" ", null_handling="skip")
        table = pa.table({"lang": pa.array(np.array(langs)[numbers[0][order]].astype("i4")),
                          "phrase": phrase.cast(pa.string()), "n": counts[order]})
        table = table.set_column(0, "lang", pa.array(list(numbering), pa.string()).take(table["lang"]))
        ends = np.flatnonzero(np.diff(part[order], append=np.uint64(parts)))
        for first, last in zip(np.append(0, ends[:-1] + 1).tolist(), ends.tolist()):
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(table.slice(first, last - first + 1))
            yield pa.record_batch({"part": pa.array([part[order[first]]], pa.int32()),
                                   "run": pa.array([out.getvalue().to_pybytes()], pa.binary())})

    trie, words, langs, numbering, seen = start()
    for lang, text in _blocks(batches):
        known = numbering.setdefault(lang, _Numbers(len(numbering), words, langs))
        tokens = text.replace(b".", b" . ").split()
        a = np.fromiter(map(known.__getitem__, tokens), "i8", len(tokens))
        del tokens
        seen = np.pad(seen, (0, len(words) - len(seen)))
        seen += np.bincount(a, minlength=len(words))
        seen[0] = 0
        pairs = (a[:-1] << (2 * BITS)) | (a[1:] << BITS)
        whole = (a[:-1] > 0) & (a[1:] > 0)
        trie.add(pairs[whole])
        trie.add((pairs[:-1] | a[2:])[whole[:-1] & whole[1:]])
        if len(words) > WORD - BLOCK:
            yield from leave(0)
            trie, words, langs, numbering, seen = start()
        elif trie.size() > FULL:
            yield from leave(FULL // 2)
    yield from leave(0)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language, cleaned and joined to blocks of moderate size."""
    waiting: dict[str, list[bytes]] = {}
    sizes: Counter = Counter()
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            lang, text = lang.as_py(), text.as_py().encode().translate(_CLEAN)
            for piece in (text[i:j] for i, j in _cuts(text)):
                waiting.setdefault(lang, []).append(piece)
                sizes[lang] += len(piece)
                if sizes[lang] >= BLOCK or len(sizes) > 1000:
                    yield lang, b".".join(waiting.pop(lang))
                    del sizes[lang]
    for lang, texts in waiting.items():
        yield lang, b".".join(texts)


def _cuts(text: bytes) -> Iterator[tuple[int, int]]:
    """Divide a very long text where a phrase ends anyway."""
    start = 0
    while len(text) - start > BLOCK and (end := text.find(b".", start + BLOCK)) >= 0:
        yield start, end
        start = end
    yield start, len(text)


def frequent(docs: DataFrame, least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """Words and phrases of up to three words that occur ``least`` times or more in a language.

    Columns ``lang``, ``phrase`` and ``n``. The row with an empty phrase counts all words. A
    null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), text_or_empty(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    parts = 1 + (size or 0) // SHARE
    runs = texts.mapInArrow(lambda batches: _runs(batches, parts), "part int, run binary")

    def merge(table: pa.Table) -> pa.Table:
        merged = pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        waiting, rows = [merged], 0
        for i, run in enumerate(table["run"]):
            waiting.append(pa.ipc.open_stream(run.as_buffer()).read_all())
            rows += len(waiting[-1])
            # Runs are merged as they come, so that memory holds each phrase about once.
            if rows > 2 * len(waiting[0]) + FULL or i == len(table) - 1:
                total = pa.concat_tables(waiting).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
                waiting, rows = [total.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])], 0
        merged = waiting[0]
        single = merged.filter(pc.invert(pc.match_substring(merged["phrase"], " ")))
        words = single.group_by("lang").aggregate([("n", "sum")])
        words = pa.table({"lang": words["lang"], "phrase": pa.array([""] * len(words), pa.string()), "n": words["n_sum"]})
        return pa.concat_tables([merged.filter(pc.greater_equal(merged["n"], least)), words])

    counted = stored(runs.groupBy("part").applyInArrow(merge, "lang string, phrase string, n long"))
    totals = counted.where("phrase = ''").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where("phrase <> ''").unionByName(totals)


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, absorbed: int = 50, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two or three words for each language.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the weakest cut, ``n`` all words.
    ``score`` is a million times a*a / (l*r), rounded down: 1,000,000 if the parts only ever
    occur together. A phrase that is in at least ``absorbed`` per cent of cases part of one
    and the same longer phrase is left out. Null and empty texts hold no phrases; a language
    without phrases has no rows. Ties go to the more frequent phrase, then by text.
    """
    counts = stored(frequent(docs, least, text, lang))
    phrases = counts.where("phrase LIKE '% %'").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.expr("""
        transform(sequence(1, size(w) - 1), k -> struct(k, array_join(slice(w, 1, k), ' ') AS left,
            array_join(slice(w, k + 1, size(w)), ' ') AS right))""")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", F.expr(
        "(CAST(a AS DECIMAL(16, 0)) * CAST(a AS DECIMAL(16, 0)) * 1000000BD) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.where("size(w) > 2").select("lang", F.col("a").alias("longer"), F.explode(F.expr(
        "array(array_join(slice(w, 1, 2), ' '), array_join(slice(w, 2, 2), ' '))")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))
    best = rank_within(kept, ["lang"], [F.desc("cut.score"), F.desc("a"), F.asc("phrase")], top)
    words = counts.where("phrase = ''").select("lang", "n")
    return best.join(words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n",
                                           F.col("cut.score").alias("score"))
