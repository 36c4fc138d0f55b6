import numpy as np
from pyspark import cloudpickle

from cohortflow.models import ensembles, trees
from cohortflow.models.ensembles import GradientBoosting
from cohortflow.models.learner import fit_models
from tests.support import assert_close


def test_trees_are_not_serialized_in_scoring_closure(spark, monkeypatch):
    closure_sizes, map_rows = [], ensembles.map_rows

    def record_closure_size(func, *args):
        closure_sizes.append(len(cloudpickle.dumps(func)))
        return map_rows(func, *args)

    monkeypatch.setattr(ensembles, "map_rows", record_closure_size)
    monkeypatch.setattr(trees, "JOIN_EVERY", 2, raising=False)
    df = spark.range(512).selectExpr(
        "id", "int(id % 2) AS fold", "double(id div 2 % 16) AS x", "x + fold AS y"
    )
    rates = np.linspace(0.1, 1, 30)
    params = {"features": ["x"], "label": "y", "trees": 4, "depth": 4}
    grid = {
        f"rate{i}": GradientBoosting(**params, rate=rate)
        for i, rate in enumerate(rates)
    }
    models = fit_models(grid, df, "fold")
    models.select({"one": grid["rate0"]}).transform(df)
    scored = models.transform(df).toPandas()
    residuals = np.outer(scored.x - 7.5, (1 - rates) ** 4)
    assert_close(
        scored[list(grid)].to_numpy(), scored.y.to_numpy()[:, None] - residuals
    )
    assert closure_sizes[1] < closure_sizes[0] + 100
