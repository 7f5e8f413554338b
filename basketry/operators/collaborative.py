"""User-based collaborative filtering on the sparse weight matrix.

sim(u, v)  = sum_p w(u,p) w(v,p) / sqrt(sum_p w(u,p)^2 * sum_p w(v,p)^2)
raw(u, p)  = sum over u's 5 nearest v of sim(u, v) * w(v, p)
score(u,p) = raw(u, p) / max_p raw(u, p)

The matrix is never pivoted. Similarities of all pairs are a self-join of
(user, product, weight) on product, summed per user pair. The nearest users are
found block by block instead, so that no pair is ever a row. Dot products and
squared norms are exact integers; only the final division is floating point.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.config import NEIGHBOURS, SCORE_DECIMALS
from basketry.operators.ranking import rank_within
from basketry.operators.skew import DEFAULT_HOT_ROWS, split_hot_join
from basketry.functions.expressions import score_key
from basketry.operators.events import USER_ITEM_WEIGHTS_SQL
from basketry.session import materialize

# Entries of the weight matrix that a block of users holds, about, and the least number of blocks.
BLOCK_ENTRIES, LEAST_BLOCKS = 8_000_000, 6
# Weights of neighbours that are summed up in one block of users.
SCORED_ENTRIES = 5_000_000
# Similarities that are looked at together for the best ones.
STRIP = 64
# A product held by more than this part of a block's users is kept as a full column.
WIDE = 1 / 8
NEIGHBOR_COLUMNS = pa.schema([("user_id", pa.int64()), ("other_user_id", pa.int64()), ("similarity", pa.float64())])


def _norms(weights: DataFrame) -> DataFrame:
    return weights.groupBy("user_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("sq"))


def pair_dots(weights: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """sum_p w(u,p) w(v,p) for every pair u < v sharing a product.

    Only one orientation of each pair is produced, halving the join output;
    popular products are split across tasks (see ``split_hot_join``).
    """
    left = weights.select("product_id", "user_id", F.col("weight").alias("w1"))
    right = weights.select("product_id", F.col("user_id").alias("other_user_id"),
                           F.col("weight").alias("w2"))
    joined = split_hot_join(left, right, ["product_id"], ["user_id"], hot_rows)
    return (joined.where(F.col("user_id") < F.col("other_user_id"))
            .groupBy("user_id", "other_user_id")
            .agg(F.sum(F.col("w1") * F.col("w2")).alias("dot")))


def target_dots(weights: DataFrame, targets: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """sum_p w(u,p) w(v,p) for target users u and every other user v."""
    left = (weights.join(targets.select("user_id"), "user_id", "left_semi")
            .select("product_id", "user_id", F.col("weight").alias("w1")))
    right = weights.select("product_id", F.col("user_id").alias("other_user_id"), F.col("weight").alias("w2"))
    joined = split_hot_join(left, right, ["product_id"], ["user_id"], hot_rows)
    return (joined.where(F.col("user_id") != F.col("other_user_id"))
            .groupBy("user_id", "other_user_id").agg(F.sum(F.col("w1") * F.col("w2")).alias("dot")))


def user_similarity(weights: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS,
                    targets: DataFrame | None = None) -> DataFrame:
    """Cosine similarity of every ordered pair of users sharing a product.

    With ``targets`` only pairs whose first user is a target are produced.
    """
    norms = _norms(weights)
    if targets is not None:
        return (target_dots(weights, targets, hot_rows)
                .join(norms, "user_id")
                .join(norms.select(F.col("user_id").alias("other_user_id"), F.col("sq").alias("sq2")),
                      "other_user_id")
                .select("user_id", "other_user_id",
                        (F.col("dot") / F.sqrt(F.col("sq").cast("double") * F.col("sq2").cast("double")))
                        .alias("similarity")))
    half = (pair_dots(weights, hot_rows)
            .join(norms, "user_id")
            .join(norms.select(F.col("user_id").alias("other_user_id"), F.col("sq").alias("sq2")),
                  "other_user_id")
            .select("user_id", "other_user_id",
                    (F.col("dot") / F.sqrt(F.col("sq").cast("double") * F.col("sq2").cast("double")))
                    .alias("similarity")))
    # Both orientations from one pass: a union with a mirrored copy would run
    # the pair join twice.
    both = F.explode(F.array(
        F.struct(F.col("user_id").alias("u"), F.col("other_user_id").alias("v"), "similarity"),
        F.struct(F.col("other_user_id").alias("u"), F.col("user_id").alias("v"), "similarity")))
    return half.select(both.alias("p")).select(F.col("p.u").alias("user_id"), F.col("p.v").alias("other_user_id"),
                                               F.col("p.similarity").alias("similarity"))


def user_neighbors(weights: DataFrame, n: int = NEIGHBOURS, targets: DataFrame | None = None,
                   block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """The n most similar other users, similarity rounded to 9 places, ties by id.

    Users are dealt into blocks of about ``block_entries`` weights, and every two blocks meet in
    one task, which keeps the n best others of each user. So what is shuffled are vectors, once
    per block, and never the pairs of users, whose number grows with the square of a product's
    users. With ``targets`` only their neighbours are found.
    """
    vectors = materialize(weights.groupBy("user_id").agg(F.collect_list(F.struct("product_id", "weight")).alias("v"))
                          .select("user_id", F.col("v.product_id").alias("products"), F.col("v.weight").alias("weights")))
    wanted = vectors if targets is None else vectors.join(targets.select("user_id").distinct(), "user_id", "left_semi")

    def blocks_of(users: DataFrame) -> int:
        entries = users.agg(F.sum(F.size("products"))).first()[0] or 0
        return max(LEAST_BLOCKS, -(-entries // block_entries))

    def block(user: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(user), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    blocks, other_blocks = blocks_of(wanted), blocks_of(vectors)
    own = wanted.select("*", block("user_id", blocks).alias("block"), every(other_blocks).alias("other_block"))
    others = vectors.toDF("other_user_id", "other_products", "other_weights").select(
        "*", every(blocks).alias("block"), block("other_user_id", other_blocks).alias("other_block"))
    # More partitions than pairs of blocks, so that few of them share a task.
    parts, meet = 2 * blocks * other_blocks, ("block", "other_block")
    best = (own.repartition(parts, *meet).groupBy(*meet).cogroup(others.repartition(parts, *meet).groupBy(*meet))
            .applyInArrow(lambda own, others: _nearest(own, others, n), "user_id long, other_user_id long, similarity double"))
    ranked = rank_within(best, ["user_id"], [score_key("similarity").desc(), F.col("other_user_id").asc()], n)
    return ranked.select("user_id", F.col("rank").cast("int"), "other_user_id", "similarity")


def _unpacked(vectors: pa.Table) -> tuple[np.ndarray, ...]:
    """User ids, entries per user, and the products and weights of all entries."""
    products, weights = (vectors[c].combine_chunks() for c in (1, 2))
    return (vectors[0].to_numpy(), products.value_lengths().to_numpy(), products.flatten().to_numpy(),
            weights.flatten().to_numpy().astype("f8"))


def _nearest(own: pa.Table, others: pa.Table, n: int) -> pa.Table:
    """The n best of ``others`` for each user of ``own``."""
    if not len(own) or not len(others):
        return NEIGHBOR_COLUMNS.empty_table()
    ids, sizes, products, weights = _unpacked(own)
    other_ids, other_sizes, other_products, other_weights = _unpacked(others)
    # Other users count by id, so that the first of equally near ones has the lowest.
    rows = np.repeat(np.argsort(np.argsort(other_ids)), other_sizes)
    other_ids = np.sort(other_ids)
    squares = np.bincount(rows, other_weights ** 2, len(other_ids))
    # Those of each product lie side by side.
    order = np.argsort(other_products, kind="stable")
    holders, held = rows[order], other_weights[order]
    known, begins, counts = np.unique(other_products[order], return_index=True, return_counts=True)
    strips = -(-len(other_ids) // STRIP)
    wide = np.flatnonzero(counts > WIDE * len(other_ids))
    columns = {p: np.bincount(holders[b:b + c], held[b:b + c], strips * STRIP)
               for p, b, c in zip(known[wide].tolist(), begins[wide].tolist(), counts[wide].tolist())}
    counts[wide] = 0
    at = np.minimum(np.searchsorted(known, products), len(known) - 1)
    is_wide = np.isin(products, known[wide])
    begins, counts = begins[at], np.where(known[at] == products, counts[at], 0)
    scale = np.zeros(strips * STRIP)
    scale[:len(other_ids)] = 1 / np.sqrt(squares)
    where = {user: row for row, user in enumerate(other_ids.tolist())}
    closeness = np.zeros((STRIP, strips))
    found = []
    ends = np.cumsum(sizes)
    for user, end, size in zip(ids.tolist(), ends.tolist(), sizes.tolist()):
        mine = slice(end - size, end)
        many = counts[mine]
        rows = np.arange(many.sum()) + np.repeat(begins[mine] - np.cumsum(many) + many, many)
        dots = np.bincount(holders[rows], held[rows] * np.repeat(weights[mine], many), strips * STRIP).astype("f8", copy=False)
        for i in np.flatnonzero(is_wide[mine]) + end - size:
            dots += weights[i] * columns[products[i]]
        if user in where:
            dots[where[user]] = 0
        np.multiply(dots, scale, out=closeness.reshape(-1))
        # n strips reach the n-th largest of the strips' maxima, so n users do. The slack is for rounding.
        peaks = closeness.max(axis=0)
        square = float(weights[mine] @ weights[mine])
        least = np.partition(peaks, -n)[-n] - 2e-9 * np.sqrt(square) if strips >= n else 0
        high = np.flatnonzero((peaks >= least) & (peaks > 0))
        row, strip = np.nonzero((closeness[:, high] >= least) & (closeness[:, high] > 0))
        near = row * strips + high[strip]
        if not len(near):
            continue
        similarity = dots[near] / np.sqrt(square * squares[near])
        rounded = similarity.round(SCORE_DECIMALS)
        if len(near) > n:
            last = np.partition(rounded, -n)[-n]
            kept = np.sort(np.concatenate([np.flatnonzero(rounded > last), np.flatnonzero(rounded == last)[:n]]))
            near, similarity, rounded = near[kept], similarity[kept], rounded[kept]
        first = np.argsort(-rounded, kind="stable")[:n]
        found.append((np.full(len(first), user), other_ids[near[first]], similarity[first]))
    return pa.table([np.concatenate(c) for c in zip(*found)], NEIGHBOR_COLUMNS) if found else NEIGHBOR_COLUMNS.empty_table()


def collaborative_scores(neighbors: DataFrame, weights: DataFrame, products: DataFrame, k: int | None = None,
                         seen: DataFrame | None = None, block_entries: int = SCORED_ENTRIES) -> DataFrame:
    """Similarity-weighted neighbour weights on catalog products, over each user's max.

    With ``k`` only each user's k best scores, ties to the lower id; with ``seen`` (user_id,
    product_id) without the products a user has seen, which still count for the maximum.

    A heavy user (a shared account, say) can be the neighbour of many. Users are dealt into
    blocks with about ``block_entries`` neighbour weights, and a neighbour's weights travel once
    to each block that needs them.
    """
    vectors = materialize(weights.join(products.select("product_id"), "product_id", "left_semi")
                          .groupBy("user_id").agg(F.collect_list(F.struct("product_id", "weight")).alias("v"))
                          .select(F.col("user_id").alias("neighbor_id"), F.col("v.product_id").alias("products"),
                                  F.col("v.weight").alias("weights")))
    links = neighbors.select("user_id", F.col("other_user_id").alias("neighbor_id"), "similarity")
    entries = links.join(vectors.select("neighbor_id", F.size("products").alias("n")), "neighbor_id").agg(F.sum("n")).first()[0] or 0
    blocks = max(LEAST_BLOCKS ** 2, -(-entries // block_entries))
    links = links.withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(blocks)))
    needed = links.select("block", "neighbor_id").distinct().join(vectors, "neighbor_id")
    users = links.groupBy("block", "user_id").agg(F.collect_list("neighbor_id").alias("near"), F.collect_list("similarity").alias("similarity"))
    if seen is None:
        users = users.withColumn("seen", F.lit(None).cast("array<bigint>"))
    else:
        users = users.join(seen.groupBy("user_id").agg(F.collect_list("product_id").alias("seen")), "user_id", "left")
    users = users.select("block", "user_id", "near", "similarity", "seen")
    needed = needed.select("block", "neighbor_id", "products", "weights").toDF("block", "neighbor_id", "products", "weights")
    return (users.repartition(2 * blocks, "block").groupBy("block").cogroup(needed.repartition(2 * blocks, "block").groupBy("block"))
            .applyInArrow(lambda users, vectors: _scores(users, vectors, k), "user_id long, product_id long, score double"))


def _scores(users: pa.Table, vectors: pa.Table, k: int | None) -> pa.Table:
    """Scores of a block's users from the vectors of their neighbours."""
    schema = pa.schema([("user_id", pa.int64()), ("product_id", pa.int64()), ("score", pa.float64())])
    if not len(users) or not len(vectors):
        return schema.empty_table()
    ids, sizes, products, weights = _unpacked(vectors.select(["neighbor_id", "products", "weights"]))
    ends = np.cumsum(sizes)
    held = {user: slice(end - size, end) for user, end, size in zip(ids.tolist(), ends.tolist(), sizes.tolist())}
    found = []
    for user, near, similarity, seen in zip(*(users[c] for c in ("user_id", "near", "similarity", "seen"))):
        parts = [(held[v], s) for v, s in zip(near.as_py(), similarity.as_py()) if v in held]
        if not parts:
            continue
        items, at = np.unique(np.concatenate([products[p] for p, _ in parts]), return_inverse=True)
        scores = np.bincount(at, np.concatenate([s * weights[p] for p, s in parts]), len(items))
        scores /= scores.max()
        if seen.is_valid:
            new = ~np.isin(items, seen.values.to_numpy())
            items, scores = items[new], scores[new]
        if k is not None:
            first = np.argsort(-scores.round(SCORE_DECIMALS), kind="stable")[:k]
            items, scores = items[first], scores[first]
        found.append((np.full(len(items), user.as_py()), items, scores))
    return pa.table([np.concatenate(c) for c in zip(*found)], schema) if found else schema.empty_table()


USER_SIMILARITY_SQL = """
WITH w AS ({uiw}),
n AS (SELECT user_id, SUM(weight * weight) AS sq FROM w GROUP BY user_id),
d AS (SELECT a.user_id, b.user_id AS other_user_id, SUM(a.weight * b.weight) AS dot
      FROM w a JOIN w b ON a.product_id = b.product_id AND a.user_id <> b.user_id
      GROUP BY 1, 2)
SELECT d.user_id, d.other_user_id, dot / sqrt(CAST(n1.sq AS DOUBLE) * CAST(n2.sq AS DOUBLE)) AS similarity
FROM d JOIN n n1 ON n1.user_id = d.user_id JOIN n n2 ON n2.user_id = d.other_user_id
""".format(uiw=USER_ITEM_WEIGHTS_SQL)

USER_NEIGHBORS_SQL = """
SELECT user_id, rank, other_user_id, similarity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 9) DESC, other_user_id) AS INTEGER) AS rank
  FROM ({sim}) WHERE similarity > 0) WHERE rank <= 5
""".format(sim=USER_SIMILARITY_SQL)

COLLABORATIVE_SCORES_SQL = """
WITH nb AS ({nb}), w AS ({uiw}),
r AS (SELECT nb.user_id, w.product_id, SUM(nb.similarity * w.weight) AS raw
      FROM nb JOIN w ON w.user_id = nb.other_user_id
      WHERE w.product_id IN (SELECT product_id FROM products)
      GROUP BY 1, 2)
SELECT user_id, product_id, raw / MAX(raw) OVER (PARTITION BY user_id) AS score FROM r WHERE raw > 0
""".format(nb=USER_NEIGHBORS_SQL, uiw=USER_ITEM_WEIGHTS_SQL)
