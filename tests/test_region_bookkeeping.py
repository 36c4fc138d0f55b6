from cohortflow.operators import regions
from cohortflow.operators.region_index import RegionIndex


def test_descend_runs_one_bookkeeping_action(spark, monkeypatch):
    donors_df = spark.range(200).selectExpr(
        "0L AS region", "id AS key", "array(double(id)) AS point", "id"
    )
    index = RegionIndex(
        donors_df, spark.sql("SELECT 0L AS region, 200L AS size"), 200, 150
    )
    queries_df = donors_df.selectExpr(
        "region", "binary(string(id)) AS search", "point", "array(0D) AS radii"
    )
    actions = []

    def record_calls(action):
        return lambda df: actions.append(action) or action(df)

    for name in ("checkpoint", "count"):
        monkeypatch.setattr(
            type(donors_df), name, record_calls(getattr(type(donors_df), name))
        )
    routed_df = index.descend(
        queries_df, regions.SearchSpec(1, False, 1, 0), scouting=False
    )
    assert len(index.levels) == len(actions) == 1
    assert sorted(routed_df.select("point", "region").collect()) == sorted(
        index.donors.select("point", "region").collect()
    )
