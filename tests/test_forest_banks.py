from cohortflow.models import ensembles
from cohortflow.models.ensembles import Forest
from tests.support import assert_close


def test_deep_forest_limits_trees_per_bank_on_large_input_without_changing_predictions(
    spark, monkeypatch
):
    max_bank_sizes, original_grow = [], ensembles.grow

    def spy_grow(session, blocks, banks, *args):
        max_bank_sizes.append(max(len(bank.seed) for bank in banks))
        return original_grow(session, blocks, banks, *args)

    def fit_predict():
        model = Forest(features=["x", "z"], label="y", trees=9, per_split=1).fit(df)
        return [row.prediction for row in sorted(model.transform(df).collect())]

    monkeypatch.setattr(ensembles, "grow", spy_grow)
    df = spark.range(300).selectExpr(
        "id", "double(id % 20) AS x", "double(id % 7) AS z", "x + id % 3 AS y"
    )
    expected = fit_predict()
    monkeypatch.setattr(ensembles, "MANY_ROWS", 200, raising=False)
    assert_close(fit_predict(), expected)
    assert max_bank_sizes == [9, 4]
