"""I-Match fingerprints: hashes of a document's telling terms under several random lexicons.

Terms that nearly every document has say nothing, and those that hardly any other has are
typos and names; what counts most is a band of document frequencies between. Each lexicon
keeps a random part of the band, so a changed word spoils only the hashes of lexicons that
hold it. Further lexicons hold the rarer terms, for texts that have few in the band.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import SPACES, text_or_empty

# A term's share of all documents. The lower bound also bounds the lexicon, whatever the
# corpus: at most (distinct terms of a mean document) / LEAST terms reach it.
LEAST, MOST = 0.002, 0.1
# Groups of lexicons: (over the band, keeps one term in so many (a power of two), how many).
# Sparse ones match long texts, dense ones short.
LEXICONS = ((True, 8, 16), (True, 32, 16), (True, 128, 24), (True, 512, 24), (False, 32, 8), (False, 256, 8))
FEWEST = 4
PART = 2  # bytes per lexicon
# Bits of a hash by which documents of a term are counted: enough to tell terms apart, and
# fewer to send.
COUNTED = (1 << 40) - 1
EMPTY = bytes(PART)


def lexicon(docs: DataFrame, text: str = "text", least: float = LEAST, most: float = MOST) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the terms that lie in the band, and of those that lie above it, counted
    over all documents.

    Terms are words between ASCII white space with A-Z in lower case.
    """
    spaced = F.translate(text_or_empty(text), SPACES[1:] + "ABCDEFGHIJKLMNOPQRSTUVWXYZ", " " * 5 + "abcdefghijklmnopqrstuvwxyz")
    terms = docs.select(F.explode(F.array_distinct(F.split(spaced, " "))).alias("term")).where("term <> ''")
    total = docs.count()
    common = terms.groupBy(F.xxhash64("term").bitwiseAND(F.lit(COUNTED)).alias("term")).agg(F.count("*").alias("n")).where(
        F.col("n") >= max(2, least * total)).select("term", (F.col("n") <= most * total).alias("telling")).collect()
    return tuple(np.sort(np.array([r.term for r in common if r.telling == telling], "i8")) for telling in (True, False))


def _partitions() -> list[tuple[int, bool, int, int, int]]:
    """Random divisions of the terms into lexicons: first lexicon, whether over the band, number
    of equal parts, how many of them serve as lexicons, and which bits of a hash tell the part."""
    found, start, shift = [], 0, 0
    for telling, one_in, n in LEXICONS:
        for first in range(0, n, one_in):
            found.append((start + first, telling, one_in, min(one_in, n - first), shift))
            shift += one_in.bit_length() - 1
        start += n
    return found


def fingerprint(text: Column, lexicons: tuple[np.ndarray, np.ndarray]) -> Column:
    """One hash of two bytes per lexicon, joined; zeros where a text has no term of the lexicon.

    Each hash is over the distinct terms of the text that the lexicon holds, in order. A text
    that has only terms above the band is fingerprinted by these. A null text is empty, and an
    empty text has only zeros. Equal texts have equal fingerprints.
    """
    import xxhash

    from basketry.llm.simhash import LOWER

    known = np.concatenate(lexicons)
    order = np.argsort(known)
    known, in_band = known[order], order < len(lexicons[0])
    partitions, size = _partitions(), sum(n for *_, n in LEXICONS)

    def one(words: set[bytes]) -> bytes:
        terms = np.sort(np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), "u8", len(words)))
        telling, rare = np.zeros(len(terms), bool), np.ones(len(terms), bool)
        if len(known):
            counted = (terms & np.uint64(COUNTED)).view("i8")
            at = np.minimum(np.searchsorted(known, counted), len(known) - 1)
            rare = known[at] != counted
            telling = ~rare & in_band[at]
        if not telling.any() and not rare.any():
            telling = rare = ~telling
        mixed = terms * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        sides = {True: (terms[telling], mixed[telling]), False: (terms[rare], mixed[rare])}
        holders, held = [], []
        for first, over_band, parts, used, shift in partitions:
            those, bits = sides[over_band]
            part = (bits >> np.uint64(shift)) & np.uint64(parts - 1)
            inside = part < used
            holders.append(part[inside].astype("i8") + first)
            held.append(those[inside])
        holder = np.concatenate(holders)
        data = np.concatenate(held)[np.argsort(holder, kind="stable")].tobytes()
        out, start = bytearray(PART * size), 0
        for number, n in enumerate(np.bincount(holder, minlength=size).tolist()):
            if n:
                digest = xxhash.xxh64_intdigest(data[start:start + 8 * n], number) % (256 ** PART - 1) + 1
                out[PART * number:PART * (number + 1)] = digest.to_bytes(PART)
                start += 8 * n
        return bytes(out)

    @F.arrow_udf("binary")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([one(set((t or "").encode().translate(LOWER).split())) for t in texts.to_pylist()], pa.binary())

    return hashed(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    For lexicons of one group it is the share of equal hashes among those that hold a term
    of either text. The highest share counts, since the density that suits a text depends on
    its length; with fewer than ``FEWEST`` such lexicons a group counts in proportion.
    """
    def halves(i: Column) -> Column:
        return F.struct(F.substring(a, i * PART + 1, F.lit(PART)).alias("a"), F.substring(b, i * PART + 1, F.lit(PART)).alias("b"))

    shares, start = [], 0
    for *_, n in LEXICONS:
        used = F.filter(F.transform(F.sequence(F.lit(start), F.lit(start + n - 1)), halves),
                        lambda p: (p.a != F.lit(EMPTY)) | (p.b != F.lit(EMPTY)))
        shares.append(F.aggregate(used, F.struct(F.lit(0).alias("same"), F.lit(0).alias("all")), lambda x, p: F.struct(
            (x.same + (p.a == p.b).cast("int")).alias("same"), (x.all + 1).alias("all")),
            lambda x: x.same / F.greatest(x.all, F.lit(FEWEST))))
        start += n
    return F.when(a == b, 1.0).otherwise(F.greatest(*shares))
