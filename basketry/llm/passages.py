"""Removal of passages that an earlier document holds already.

Comparing every window of words would ship one row a word. Instead, shorter windows are
hashed only where their position modulo ``PERIOD`` lies in a difference cover: for any two
positions some shift below the period puts both on the cover, so any long enough match
holds an anchor at the same place in both texts. Only around anchors that two documents
share are the full windows formed and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.common import stored, text_or_empty

# Every number modulo 7 is a difference of two of these positions.
PERIOD, COVER = 7, (1, 2, 4)
WINDOW = 13
# Word hashes that a task remembers, and documents whose rows it sends at once.
KNOWN, SLICE = 500_000, 200


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= KNOWN:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str) -> np.ndarray:
        words = text.encode().split()  # at ASCII white space alone
        return np.fromiter(map(self.__getitem__, words), "u8", len(words))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _windows(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    found = np.zeros(max(len(words) - length + 1, 0), "u8")
    for i in range(length if len(found) else 0):
        found = found * np.uint64(0xD6E8FEB86659FD93) + words[i:i + len(found)]
    return _mixed(found)


def _cover(n: int) -> np.ndarray:
    """The positions below ``n`` that lie on the cover."""
    places = (np.arange(0, n, PERIOD)[:, None] + np.array(COVER)).ravel()
    return places[places < n]


def _rows(batches: Iterator[pa.RecordBatch], names: list[str], columns) -> Iterator[pa.RecordBatch]:
    """Rows with the id of each document beside the arrays that ``columns`` gives for it."""
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            docs = batch.slice(start, SLICE)
            found = [columns(*values) for values in zip(*(docs[c].to_pylist() for c in docs.schema.names[1:]))]
            row = np.repeat(np.arange(len(docs)), [len(f[0]) for f in found])
            yield pa.record_batch([docs["id"].take(pa.array(row)), *(pa.array(np.concatenate(c)) for c in zip(*found))],
                                  ["id", *names])


def _runs(numbers: Column) -> Column:
    """Sorted numbers as runs of neighbours: (first, last)."""
    @F.arrow_udf("array<struct<first:int,last:int>>")
    def runs(lists: pa.Array) -> pa.Array:
        found = []
        for one in lists:
            n = np.unique(one.values.to_numpy())
            ends = np.flatnonzero(np.diff(n, append=n[-1] + 2) != 1)
            found.append([{"first": f, "last": t} for f, t in zip(n[np.append(0, ends[:-1] + 1)].tolist(), n[ends].tolist())])
        return pa.array(found, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))

    return runs(numbers)


def _marked(runs: list[dict], n: int, longer: int = 0) -> np.ndarray:
    """Which of ``n`` places lie in a run, each run reaching ``longer`` places further."""
    steps = np.zeros(n + 1, "i4")
    for run in runs:
        steps[run["first"]] += 1
        steps[min(run["last"] + longer + 1, n)] -= 1
    return np.cumsum(steps[:-1]) > 0


def repeated_windows(docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Where in each document windows start that also start in one with a smaller id.

    Columns ``id`` and ``starts``, runs of word positions; documents without any have no row.
    Hashes have 128 bits where they decide. Rows without an id are left out. A document sends
    one row for each anchor at most, and a group of equal anchors is sorted and read through,
    with its rows on disk where they don't fit memory.
    """
    if window < PERIOD:
        raise ValueError(f"windows have at least {PERIOD} words")
    length = window - PERIOD + 1
    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text).alias("text")).where("id IS NOT NULL")
    kind = texts.schema["id"].dataType.simpleString()

    def anchors(batches):
        known = _WordHashes()

        def of(text):
            found = _windows(known.of(text), length)
            found = found[_cover(len(found))]
            return found.view("i8"), np.arange(len(found), dtype="i4")

        return _rows(batches, ["anchor", "place"], of)

    equal = Window.partitionBy("anchor")
    shared = (texts.mapInArrow(anchors, f"id {kind}, anchor long, place int")
              .select("id", "place", (F.min("id").over(equal) < F.max("id").over(equal)).alias("shared")).where("shared"))
    spots = stored(shared.groupBy("id").agg(F.collect_list("place").alias("places")).select("id", _runs(F.col("places")).alias("spots")))

    def candidates(batches):
        known = _WordHashes()

        def of(text, spots):
            words = known.of(text)
            cover = _cover(max(len(words) - length + 1, 0))
            anchored = np.zeros(len(words) + PERIOD, bool)
            for place in cover[_marked(spots, len(cover))]:
                anchored[max(place - PERIOD + 1, 0):place + 1] = True
            starts = np.flatnonzero(anchored[:max(len(words) - window + 1, 0)])
            return (_windows(words, window)[starts].view("i8"), _windows(_mixed(words), window)[starts].view("i8"),
                    starts.astype("i4"))

        return _rows(batches, ["a", "b", "start"], of)

    same = Window.partitionBy("a", "b")
    later = (texts.join(spots, "id").select("id", "text", "spots").mapInArrow(candidates, f"id {kind}, a long, b long, start int")
             .select("id", "start", (F.min("id").over(same) < F.col("id")).alias("later")).where("later"))
    return stored(later.groupBy("id").agg(F.collect_list("start").alias("places")).select("id", _runs(F.col("places")).alias("starts")))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Each document without the words of windows that start in a document with a smaller id.

    Columns: the id, ``n_words``, ``n_removed`` and ``kept``, the other words joined by single
    spaces. Words lie between ASCII white space. All windows are judged on the texts as given,
    and repeats within one document stay. A null text has no words, and a text shorter than a
    window stays whole, as does one without an id. Equal rows count as one document.
    """
    starts = repeated_windows(docs, id_column, text, window)
    fields = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        found = []
        for text, runs in zip(texts, starts):
            words = text.as_py().encode().split()
            gone = _marked(runs.as_py() or [], len(words), window - 1)
            kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
            found.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode()})
        return pa.array(found, fields)

    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text).alias("text"))
    return texts.join(starts, "id", "left").select(F.col("id").alias(id_column), cut("text", "starts").alias("cut")).select(
        id_column, "cut.*")
