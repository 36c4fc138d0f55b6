import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortflow.operators.quantile_rollup import rollup_quantiles
from tests.support import to_pandas

QUANTILE_PROBABILITIES = {
    "p1": 0.01,
    "q1": 0.25,
    "third": 1 / 3,
    "median": 0.5,
    "p99": 0.99,
}


@pytest.fixture(scope="module")
def rows():
    """Return groups with skewed sizes, different value ranges and one null key. One column has ties and nulls."""
    rng = np.random.default_rng(3)
    group_sizes = np.r_[20_000, 3000, rng.integers(1, 150, 300)]
    group_ids = np.arange(len(group_sizes)).repeat(group_sizes)
    skewed = rng.lognormal(group_ids % 7, 1)
    tied = np.where(
        (group_ids % 5 == 4) | (rng.random(len(group_ids)) < 0.2),
        np.nan,
        rng.poisson(2, len(group_ids)),
    )
    return pd.DataFrame(
        {
            "site": pd.Series(group_ids.astype(str)).where(group_ids != 5),
            "value": skewed,
            "a.b": tied,
        }
    )


@pytest.mark.parametrize("points, lanes", [(400, 256), (40, 3)])
def test_quantiles_are_input_values_within_rank_error_bound(spark, rows, points, lanes):
    df = spark.createDataFrame(pa.Table.from_pandas(rows)).repartition(7)
    columns = ["value", "a.b"]
    actual = to_pandas(
        rollup_quantiles(
            df, columns, "site", QUANTILE_PROBABILITIES, points=points, lanes=lanes
        )
    )
    actual = actual.fillna({"site": "unnamed"}).set_index(["site", "column_name"])
    groups = {"all": rows, **dict(list(rows.groupby(rows.site.fillna("unnamed"))))}
    expected = {
        (site, name): np.sort(group[name].dropna())
        for site, group in groups.items()
        for name in columns
    }
    assert sorted(actual.index) == sorted(
        key for key, values in expected.items() if len(values)
    )
    for key, row in actual.iterrows():
        values = expected[key]
        assert (row.n, row.minimum, row.maximum) == (len(values), values[0], values[-1])
        for name, probability in QUANTILE_PROBABILITIES.items():
            rank_error = np.abs(
                np.flatnonzero(values == row[name]) + 1 - np.ceil(probability * row.n)
            ).min()
            assert rank_error <= (0 if row.n <= points else 3 * row.n / points)


def test_group_named_all_is_counted_once_and_empty_input_returns_no_rows(spark):
    df = spark.createDataFrame(
        [("all", 1), ("b", 2), ("c", None)], "site string, x int"
    )
    actual = rollup_quantiles(df, ["x"], "site", {"median": 0.5}).collect()
    assert sorted(map(tuple, actual)) == [
        ("all", "x", 1, 1, 1, 1),
        ("all", "x", 2, 1, 1, 2),
        ("b", "x", 1, 2, 2, 2),
    ]
    assert rollup_quantiles(df.limit(0), ["x"], "site", {"median": 0.5}).collect() == []
