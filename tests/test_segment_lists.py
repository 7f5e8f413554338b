"""Lists of segments from scores that are added up inside blocks of products."""

from collections import defaultdict

from basketry.operators import cold_start
from basketry.operators.recency import catalog_layout


def test_segments_get_their_best_products(spark, monkeypatch):
    monkeypatch.setattr(cold_start, "BLOCK_PRODUCTS", 20)
    products = [(p, None if p % 7 == 0 else f"c{p % 3}", f"b{p % 4}") for p in range(1, 101)]
    layout = catalog_layout(spark.createDataFrame(products, "product_id long, category string, brand string"))
    v = {("x", p): float(p % 5) for p in range(1, 101, 3)}
    c = {("now", p): (p % 10) / 9 for p in range(1, 101, 2)}
    parts = (spark.createDataFrame([(*at, s) for at, s in v.items()], "location string, product_id long, v double"),
             spark.createDataFrame([("x", "c1", 2.0)], "location string, category string, boost double"),
             spark.createDataFrame([("x", "b2", 3.0)], "location string, brand string, boost double"),
             spark.createDataFrame([("x", 9.0)], "location string, M double"))
    contexts = spark.createDataFrame([(*at, s) for at, s in c.items()], "context string, product_id long, score double")
    segments = [("x", "now"), ("x", "never"), (None, "now"), ("elsewhere", "never")]
    found = defaultdict(list)
    for r in cold_start.best_products(layout, spark.createDataFrame(segments, "location string, context string"), parts, contexts,
                                      15, (0.7, 0.3)).orderBy("rank").collect():
        found[r.location, r.context].append((r.product_id, round(r.score, 9), r.in_context))
    for location, context in segments:
        scores = []
        for p, category, brand in products:
            d = (v.get((location, p), 0) + 2 * (category == "c1") + 3 * (brand == "b2")) / 9 if location == "x" else 0
            own = c.get((context, p), 0)
            scores.append((p, round(0.7 * d + 0.3 * own, 9), own > d))
        assert found[location, context] == sorted(scores, key=lambda s: (-s[1], s[0]))[:15]
