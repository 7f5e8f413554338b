"""Nearest shoppers: equal to comparing everybody, also over several blocks, and in bounded time."""

import numpy as np
from pyspark.sql import functions as F

from basketry.operators.collaborative import collaborative_scores, user_neighbors


def test_blocks_find_the_same_neighbours_as_comparing_everybody(spark):
    rng = np.random.default_rng(5)
    matrix = rng.integers(1, 6, (150, 40)) * (rng.random((150, 40)) < 0.1)
    matrix[20:30] = matrix[40]  # equal shoppers tie
    users, products = np.nonzero(matrix)
    rows = [(int(u), int(p), int(matrix[u, p])) for u, p in zip(users, products)]
    weights = spark.createDataFrame(rows, "user_id long, product_id long, weight long")

    squares = (matrix ** 2).sum(axis=1)
    similarity = (matrix @ matrix.T) / np.sqrt(np.maximum(np.outer(squares, squares), 1))
    np.fill_diagonal(similarity, 0)
    want = set()
    for user, row in enumerate(similarity):
        order = np.lexsort((np.arange(len(row)), -row.round(9)))[:5]
        want |= {(user, rank + 1, int(other)) for rank, other in enumerate(order) if row[other] > 0}

    found = user_neighbors(weights, block_entries=60).collect()
    assert {(r.user_id, r.rank, r.other_user_id) for r in found} == want
    assert all(abs(r.similarity - similarity[r.user_id, r.other_user_id]) < 1e-12 for r in found)

    some = spark.createDataFrame([(21,), (3,), (999,)], "user_id long")
    found = user_neighbors(weights, targets=some, block_entries=60).collect()
    assert {(r.user_id, r.rank, r.other_user_id) for r in found} == {w for w in want if w[0] in (3, 21)}


def test_a_product_of_everybody_makes_no_row_per_pair(spark):
    weights = spark.range(20_000).selectExpr("id AS user_id", "0L AS product_id", "1L AS weight")
    found = user_neighbors(weights)
    assert found.count() == 100_000
    assert [r.other_user_id for r in found.where("user_id = 2").orderBy("rank").collect()] == [0, 1, 3, 4, 5]


def test_a_shared_account_near_many_shoppers_leaves_only_their_best_products(spark):
    account = spark.range(3_000).selectExpr("0L AS user_id", "id AS product_id", "1 + id % 7 AS weight")
    other = spark.createDataFrame([(1, 5, 2), (1, 8, 9)], "user_id long, product_id long, weight long")
    near = spark.range(10, 310).selectExpr("id AS user_id", "explode(array(0L, 1L)) AS other_user_id", "0.5D AS similarity")
    args = near, account.union(other), spark.range(2_990).toDF("product_id")

    scores = collaborative_scores(*args, block_entries=50_000)
    assert scores.count() == 300 * 2_990
    best = collaborative_scores(*args, k=3, block_entries=50_000)
    assert best.count() == 900
    assert [(r.product_id, r.score) for r in best.where("user_id = 10").orderBy(F.desc("score"), "product_id").collect()] == [
        (8, 1.0), (5, 8 / 11), (6, 7 / 11)]
    seen = spark.createDataFrame([(10, 8), (10, 6)], "user_id long, product_id long")
    unseen = collaborative_scores(*args, k=3, seen=seen, block_entries=50_000).where("user_id = 10")
    assert [(r.product_id, r.score) for r in unseen.orderBy(F.desc("score"), "product_id").collect()] == [
        (5, 8 / 11), (13, 7 / 11), (20, 7 / 11)]
