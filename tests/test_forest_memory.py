from pyspark import RDD

from cohortflow.models.ensembles import Forest, feature_importances


def test_deep_forest_does_not_use_rdd_group_by_key(spark, monkeypatch):
    monkeypatch.delattr(RDD, "groupByKey")
    df = spark.range(400).selectExpr(
        "id", "double(id % 20) AS x", "double(id % 7) AS noise", "id % 20 AS y"
    )
    importances = feature_importances(
        Forest(features=["x", "noise"], label="y", trees=3).fit(df)
    )
    assert importances["x"] > 0.99
