"""Catalog search on a few made-up products: word forms, exclusions, phrases, scores."""

import math

import pytest

from basketry.operators import search

ROWS = [(1, "Red widget", "a fine widget", "Toys", "Acme", 1.0), (2, "Blue widgets", None, "Toys", "Acme", 2.0),
        (3, "Red glass", "not reduced", "Home", "Bolt", 3.0), (4, "Widget red glass", "", None, None, None)]


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(ROWS, "product_id long, product_name string, description string, category string, "
                                       "brand string, price double")


@pytest.mark.parametrize("query, ids", [
    ("widgets", {1, 2, 4}), ("widget", {1, 2, 4}), ("-red", {2}), ('widget -"red glass"', {1, 2}), ('widget -"red"', {2}),
    ('"red glass"', {3, 4}), ("", {1, 2, 3, 4}), ("glass -home", {4}), ("glas", set())])
def test_matches(products, query, ids):
    assert {r.product_id for r in search.search_products(products, query).collect()} == ids


def test_scores_by_hand(products):
    found = {r.product_id: r for r in search.search_products_ranked(products, "RED widgets").collect()}
    lengths, tf = {1: 7, 2: 4, 3: 6, 4: 3}, {"red": {1: 1, 3: 1, 4: 1}, "widget": {1: 2, 2: 1, 4: 1}}
    mean = sum(lengths.values()) / 4
    want = {i: sum(math.log(1 + (4 - len(t) + 0.5) / (len(t) + 0.5)) * 2.2 * t[i]
                   / (t[i] + 1.2 * (0.25 + 0.75 * n / mean)) for t in tf.values() if i in t) for i, n in lengths.items()}
    assert {i: r.score for i, r in found.items()} == pytest.approx(want)
    assert [i for i in sorted(found, key=lambda i: found[i].rank)] == sorted(want, key=lambda i: (-round(want[i], 9), i))
    assert sorted(r.rank for r in found.values()) == [1, 2, 3, 4]
