from collections import Counter

from cohortflow.operators.sampling import stratified_split


def test_stratified_split_does_not_broadcast_rows_or_offsets(spark):
    split_df = stratified_split(
        spark.range(300).selectExpr("id", "id % 3 AS age"), "id", ["age"], 0.2, 0
    )
    assert Counter(row.age for row in split_df.collect() if row.split == "test") == {
        0: 20,
        1: 20,
        2: 20,
    }
    assert "Broadcast" not in split_df._jdf.queryExecution().executedPlan().toString()
