import numpy as np
from pyspark.sql import functions as F
from cohortflow.operators import region_index


def test_regions_are_not_replicated_when_parallelism_is_sufficient(spark, monkeypatch):
    monkeypatch.setattr(region_index, "MIN_PAIRS_PER_TASK", 1)
    num_donors = 50 * spark.sparkContext.defaultParallelism
    donors_df = spark.range(num_donors).selectExpr(
        "0L AS region", "id AS key", "array(double(id)) AS point", "id"
    )
    index = region_index.RegionIndex(
        donors_df,
        spark.sql(f"SELECT 0L AS region, {num_donors}L AS size"),
        num_donors,
        45,
    )
    counts_df = index.visit(
        index.donors.select("region", "point"),
        lambda _, donors: [[len(donors)]],
        "donors long",
    )
    assert counts_df.agg(F.sum("donors")).first()[0] == num_donors
