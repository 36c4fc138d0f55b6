import numpy as np
import pyarrow as pa
from pyspark import RDD

from cohortflow.operators.iterative_imputation import IterativeImputer
from tests.support import assert_close


def test_each_pass_merges_partial_sums_before_collecting(spark, monkeypatch):
    collected_keys = []
    original_collect = RDD.collect
    rng = np.random.default_rng(0)
    names = list("abcdefghijkl")

    def spy_collect(rdd):
        items = original_collect(rdd)
        collected_keys.append([key for key, _ in items if isinstance(key, tuple)])
        return items

    values = rng.normal(size=600) + rng.normal(size=(len(names), 600))
    columns = [
        pa.array(column, mask=rng.random(len(column)) < 0.1) for column in values
    ]
    df = spark.createDataFrame(pa.table(columns, names)).repartition(4)
    _, expected = IterativeImputer(names, 1).fit(df).chains[0]
    monkeypatch.setattr(RDD, "collect", spy_collect)
    _, steps = IterativeImputer(names, 1, task_cells=0).fit(df).chains[0]
    assert_close(
        np.stack([weights for _, weights in steps]),
        np.stack([weights for _, weights in expected]),
        1e-6,
    )
    assert any(collected_keys) and all(
        len(keys) == len(set(keys)) for keys in collected_keys
    )
