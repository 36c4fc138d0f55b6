import gc
import weakref

from cohortflow.models import trees
from cohortflow.models.ensembles import GradientBoosting


def test_boosting_releases_nodes_from_earlier_stages(spark, monkeypatch):
    node_refs = []
    live_counts = []
    original_apply = trees._Passes.apply

    def spy_apply(passes, finished):
        node_refs.extend(weakref.ref(nodes) for nodes, _ in finished.values())
        original_apply(passes, finished)
        gc.collect()
        live_counts.append(sum(ref() is not None for ref in node_refs))

    monkeypatch.setattr(trees._Passes, "apply", spy_apply)
    df = spark.range(200).selectExpr("id", "double(id % 20) AS x", "id % 20 AS y")
    GradientBoosting(features=["x"], label="y", trees=7, depth=1).fit(df)
    assert len(live_counts) == 6 and max(live_counts) <= 2
