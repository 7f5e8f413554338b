"""The dense users x catalog view: complete, and made after everything that moves rows."""

from basketry.operators.ranking import align_scores


def test_dense_rows_are_complete_and_never_shuffled(spark, capsys):
    weights = spark.createDataFrame([(1, 5, 3), (1, 2400, 1), (2, 5, 7), (3, 9999, 2)], "user_id long, product_id long, weight long")
    dense = align_scores(weights, spark.range(2_500).toDF("product_id"))
    dense.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate explode(_products") < min(plan.index("Exchange"), plan.index("Join"))

    assert dense.count() == dense.select("user_id", "product_id").distinct().count() == 3 * 2_500
    assert {tuple(r) for r in dense.where("weight <> 0").collect()} == {(1, 5, 3), (1, 2400, 1), (2, 5, 7)}
