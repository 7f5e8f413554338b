"""Near-duplicate groups by SimHash fingerprints and a generalised pigeonhole search.

Two 64-bit fingerprints that differ in at most ``t`` bits must agree well in some
part of their bits: if the bits are dealt into parts and part ``i`` may differ in
``e_i`` bits, every such pair is found as long as the ``e_i + 1`` add up to ``t + 1``.
Bits that vary together go into the same part, and the allowances ``e_i`` are chosen
by dynamic programming so that the fewest candidates have to be compared. Candidates
are then checked on all 64 bits, so the plan changes the cost but never the result.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import maybe_broadcast, stored
from basketry.llm.components import connected_components

BITS = 64
LOWER = bytes(range(256)).replace(bytes(range(65, 91)), bytes(range(97, 123)))
# Fingerprints on which the search is planned.
PLAN_SAMPLE = 4096
# What writing and shuffling one key costs, in compared candidate pairs.
KEY_COST = 20
# Fingerprints that share a key are compared in blocks of about this many.
BLOCK_ROWS = 4096
# Shingles hashed at once, which bounds the memory that a very long text takes.
CHUNK = 1 << 18


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased and words are runs of characters other than ASCII white
    space. Every occurrence of a shingle counts. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes (seed 42). A text with fewer words than a
    shingle is one shingle; a null text or one without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash((t or "").encode(), shingle_words) for t in texts.to_pylist()], pa.int64())

    return hashed(text)


def simhash(text: bytes, shingle_words: int) -> int:
    words = text.translate(LOWER).split()  # bytes split on exactly the ASCII white space
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(BITS, "i8")
    for start in range(0, n, CHUNK):
        stop = min(n, start + CHUNK)
        if n == 1:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(words[start + k:stop + k] for k in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", stop - start)
        votes += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def plan_search(sample: np.ndarray, total: int, max_distance: int) -> list[tuple[int, int]]:
    """Deal the 64 bits into parts and allow each some differing bits.

    Returns (bit mask, differing bits) per part that is probed. Costs are estimated
    from all pairs of the sampled fingerprints, and for agreements too rare for the
    sample from how often each bit is set.
    """
    total = max(total, 1000)  # for fewer the costs say nothing
    bits = np.unpackbits(sample.astype("<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little").astype("f8")
    share = bits.mean(0) if len(sample) else np.full(BITS, 0.5)
    spread = bits - share
    scale = np.sqrt((spread ** 2).sum(0)) + 1e-9
    alike = np.abs(spread.T @ spread) / np.outer(scale, scale)
    differ = np.clip(2 * share * (1 - share), 1e-6, 1)
    a, b = np.triu_indices(len(sample), 1)
    apart = sample[a] ^ sample[b]
    grow = (total / max(len(sample), 2)) ** 2
    best: tuple[float, list[tuple[int, int]]] = (float("inf"), [])
    for parts in range(1, max_distance + 2):
        masks = [sum(1 << int(i) for i in group) for group in _group_bits(alike, parts)]
        costs = []
        for mask in masks:
            inside = [i for i in range(BITS) if mask >> i & 1]
            seen = np.bincount(np.bitwise_count(apart & np.uint64(mask)), minlength=BITS + 1).cumsum() * grow
            chance = np.array([1.0])
            for i in inside:
                chance = np.convolve(chance, [1 - differ[i], differ[i]])
            rare = chance.cumsum() * total * total / 2
            # Nothing, or up to max_distance differing bits, which take one key per choice of bits.
            costs.append([0.0] + [KEY_COST * total * comb(len(inside), e) + max(seen[e], rare[e])
                                  for e in range(max_distance + 1)])
        table = {0: (0.0, [])}  # allowances given out so far: cost, parts
        for mask, cost in zip(masks, costs):
            step: dict[int, tuple[float, list[tuple[int, int]]]] = {}
            for given, (so_far, chosen) in table.items():
                for units in range(max_distance + 2 - given):
                    option = (so_far + cost[units], chosen + [(mask, units - 1)] * (units > 0))
                    if option[0] < step.get(given + units, (float("inf"),))[0]:
                        step[given + units] = option
            table = step
        best = min(best, table[max_distance + 1], key=lambda x: x[0])
    return best[1]


def _group_bits(alike: np.ndarray, parts: int) -> list[list[int]]:
    """Parts of equal width; each takes the free bit most correlated with those it has."""
    free, groups = set(range(BITS)), []
    for k in range(parts):
        group = [min(free)]
        free.discard(group[0])
        while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            nearest = max(sorted(free), key=lambda i: alike[i, group].sum())
            group.append(nearest)
            free.discard(nearest)
        groups.append(group)
    return groups


def links(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints that differ in at most ``max_distance`` bits.

    ``fingerprints`` has one distinct value per row in column ``fingerprint``. Each is
    filed under one key per part (and choice of ignored bits), and those under the same
    key are compared. Keys with many fingerprints are split into blocks, and each pair
    of blocks is a join key of its own, so no task compares a whole large group.
    """
    total = fingerprints.count()
    rate = min(1.0, PLAN_SAMPLE / max(total, 1))
    drawn = (fingerprints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(rate * (1 << 20)) + 1)
             .limit(2 * PLAN_SAMPLE).collect())
    sample = np.array([r[0] for r in drawn], "i8").view("u8")
    keys = []
    for mask, differing in plan_search(sample, total, max_distance):
        inside = [i for i in range(BITS) if mask >> i & 1]
        keys += [mask & ~sum(1 << i for i in left_out) for left_out in combinations(inside, differing)]
    signed = [m - (1 << 64) if m >> 63 else m for m in keys]
    value = F.col("fingerprint")
    filed = fingerprints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), value.bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(signed)
    ])).alias("key")).select("fingerprint", "key.part", "key.value")
    crowded = stored(filed.groupBy("part", "value").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS)
                     .select("part", "value", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    dealt = (filed.join(maybe_broadcast(crowded, crowded.count()), ["part", "value"], "left")
             .select("part", "value", "fingerprint", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")))
    left = dealt.select("part", "value", F.col("fingerprint").alias("a"),
                        F.col("own").alias("block_a"), F.col("other").alias("block_b"))
    right = dealt.select("part", "value", F.col("fingerprint").alias("b"),
                         F.col("own").alias("block_b"), F.col("other").alias("block_a"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return (left.join(right, ["part", "value", "block_a", "block_b"]).where((F.col("a") < F.col("b")) & near)
            .select("a", "b").distinct())


def group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3,
          max_distance: int = 3) -> DataFrame:
    """Add each row's ``fingerprint`` and ``component_id``, the smallest id that can be
    reached over links between fingerprints at most ``max_distance`` bits apart.

    Returns the id and these two columns, one row per input row. Equal fingerprints are
    merged before the search, so thousands of copies cost no more than one text. Texts
    without words share fingerprint 0 and so one group. Rows with a null id get the group
    of their fingerprint, whose id is null only if no row of the group has one.
    """
    prints = stored(docs.select(F.col(id_column), fingerprint(F.col(text), shingle_words).alias("fingerprint")))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_column).alias("least")))
    roots = connected_components(links(distinct.select("fingerprint"), max_distance))
    placed = distinct.join(roots.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left")
    placed = stored(placed.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    smallest = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")


def keep_one(docs: DataFrame, text: str = "text", **search: int) -> DataFrame:
    """One row of each group of near copies, the one with the smallest first column.

    Rows are told apart by their first column and a hash of all, so null and repeated ids
    are safe; of rows that are equal throughout one stays. Only the rows to remove are
    looked up, and texts are shuffled only if these are too many to broadcast.
    """
    key = F.struct(F.col(docs.columns[0]).alias("id"), F.xxhash64(*docs.columns).alias("hash"))
    keyed = docs.withColumn("_key", key)
    groups = stored(group(keyed, "_key", text, **search))
    removed = stored(groups.where("_key <> component_id").select("_key").distinct())
    kept = keyed.join(maybe_broadcast(removed, removed.count()), "_key", "left_anti")
    repeated = stored(groups.where("_key = component_id").groupBy("_key").count().where("count > 1").select("_key"))
    n = repeated.count()
    if n:
        single = kept.join(maybe_broadcast(repeated, n), "_key", "left_semi").dropDuplicates(["_key"])
        kept = kept.join(maybe_broadcast(repeated, n), "_key", "left_anti").union(single)
    return kept.select(docs.columns)
