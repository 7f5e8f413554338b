from basketry.operators import recency


def test_only_the_best_cells_of_a_user_become_rows(spark):
    rows = [(c * 100 + b * 4 + n, f"c{c}", f"b{b}") for c in range(12) for b in range(12) for n in range(4)]
    layout = recency.catalog_layout(spark.createDataFrame(rows, "product_id long, category string, brand string"))
    # One user knows every category and brand; c3 and b5 are the favourites, and their cell has one product taken.
    categories, brands = [f"c{c}" for c in range(12)], [f"b{b}" for b in range(12)]
    terms = spark.createDataFrame(
        [(1, 0.5, categories, [0.9 if c == "c3" else 0.1 for c in categories], brands, [0.8 if b == "b5" else 0.2 for b in brands], [320], [1]),
         (2, 0.5, None, None, None, None, None, None)],
        "user_id long, base double, categories array<string>, a array<double>, brands array<string>, b array<double>, "
        "taken_cells array<long>, taken array<long>")
    found = recency.best_cells(layout, terms, 3).collect()
    assert [(r.user_id, r.cell_id, r["size"], round(r.raw, 9)) for r in found if r.cell_id is not None] == [(1, 320, 4, 2.2)]
    assert {r.user_id: round(r.raw, 9) for r in found if r.cell_id is None} == {1: 2.2, 2: 0.5}
