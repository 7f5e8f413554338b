"""CSV files keep every character of their texts, and bad deliveries leave tables alone."""

import csv
import os
import tempfile

from basketry.plans.shop import load_shop_csv, loaded_table

# Texts made up to be hard for CSV.
TEXTS = ['a,b', 'say "hi"', '"', '\\', 'back\\"slash\\', 'two\nlines', 'win\r\ndows', '  spaces  ', 'é ß 中 🙂', '', None, "'", '""', ',', 'x' * 50_000]


def _write(folder, name, header, rows):
    with open(os.path.join(folder, f"{name}.csv"), "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, lineterminator="\n")
        writer.writerow(header)
        writer.writerows(rows)


def test_texts_numbers_and_times_survive_in_any_column_order(spark):
    folder, target = (tempfile.mkdtemp(prefix="csv-", dir="/tmp") for _ in range(2))
    header = ["description", "stock", "price", "product_id", "brand", "category", "image_url", "product_name", "extra"]
    rows = [[t, i - 3, 0.1 * i, i, t, t, "u", t, "?"] for i, t in enumerate(TEXTS)]
    _write(folder, "products", header, rows + rows[:1])
    _write(folder, "interactions", ["ts", "user_id", "product_id", "interaction_type"],
           [["2024-03-01 10:00:00.123456+00:00", 1, 2, "view"], ["2024-03-01 10:00:00.123456+00:00", "", 2, ""]])
    report = {r.table_name: tuple(r)[1:] for r in load_shop_csv(spark, folder, target).collect()}
    assert report == {"products": (len(TEXTS) + 1, True), "users": (0, False), "interactions": (2, True)}
    found = sorted((r.product_id, r.price, r.stock, r.product_name, r.description, r.brand) for r in
                   loaded_table(spark, target, "products").distinct().collect())
    assert found == [(i, 0.1 * i, i - 3, t or None, t or None, t or None) for i, t in enumerate(TEXTS)]
    events = loaded_table(spark, target, "interactions").selectExpr("user_id", "interaction_type", "unix_micros(ts)").collect()
    assert sorted(map(tuple, events), key=str) == [(1, "view", 1709287200123456), (None, None, 1709287200123456)]
    _write(folder, "products", header, [])  # a delivery without rows
    assert not load_shop_csv(spark, folder, target).where("table_name = 'products' AND replaced").count()
    assert loaded_table(spark, target, "products").count() == len(TEXTS) + 1
