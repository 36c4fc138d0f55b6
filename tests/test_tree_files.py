"""Tests that a boosting grid with many nodes spills to disk and matches the in-memory models."""

import pickle

from cohortflow.models import trees
from cohortflow.models.ensembles import (
    AdaptiveBoosting,
    GradientBoosting,
    feature_importances,
    get_tree_contributions,
)
from cohortflow.models.learner import fit_models
from tests.support import assert_close


def test_large_grid_spills_trees_from_driver_to_disk(spark, monkeypatch):
    exprs = (
        "id",
        "int(id % 2) AS fold",
        "double(id % 31) AS x",
        "double(id % 29) AS z",
        "sin(x) * z + fold AS y",
    )
    df = spark.range(2000).selectExpr(*exprs)
    params = {"features": ["x", "z"], "label": "y"}
    grid = {
        f"rate{n}": GradientBoosting(**params, trees=5, depth=4, rate=n / 20)
        for n in range(1, 21)
    }
    grid |= {
        "short": GradientBoosting(**params, trees=1),
        "adaptive": AdaptiveBoosting(**params, trees=2),
    }
    in_memory = fit_models(grid, df, "fold")
    monkeypatch.setattr(trees, "HELD_NODES", 2000, raising=False)
    on_disk = fit_models(grid, df, "fold")

    def get_pickled_size(models):
        return len(
            pickle.dumps(
                [
                    part.trees
                    for [(_, fit)] in models.fits.values()
                    for part in fit.parts.values()
                ]
            )
        )

    assert get_pickled_size(on_disk) < get_pickled_size(in_memory) / 10
    assert_close(
        *(
            models.transform(df).toPandas()[list(grid)]
            for models in (on_disk, in_memory)
        )
    )
    selected = [models.pick("rate18", 1) for models in (on_disk, in_memory)]
    assert_close(*(list(feature_importances(model).values()) for model in selected))
    assert get_tree_contributions(selected[0]).weights == [0.9] * 5
    for name in ("nodes", "trees"):
        assert_close(
            *(
                grid["rate18"].to_tables(model.only_fit(), 1)[name].to_pandas()
                for model in selected
            )
        )
