"""Test helpers: Spark-free table loaders, brute-force reference implementations, and result assertions."""

import hashlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cohortflow import study


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    with duckdb.connect() as conn:
        for table in study.SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table().to_pandas()


def load_cohort(data_dir: str, table: str = "participants") -> pd.DataFrame:
    """Load participants, deduplicated, indexed and sorted by id."""
    return (
        pd.read_parquet(f"{data_dir}/{table}.parquet")
        .drop_duplicates("id")
        .set_index("id")
        .sort_index()
    )


def read_csv_folder(folder: Path) -> pd.DataFrame:
    """Read a directory of CSV part files with headers into pandas, without Spark."""
    parts = (
        pd.read_csv(file, dtype={"id": str}, float_precision="round_trip")
        for file in folder.glob("part-*")
    )
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def assert_close(actual, expected, tolerance: float = 1e-7) -> None:
    actual, expected = (
        np.asarray(values, dtype=float) for values in (actual, expected)
    )
    np.testing.assert_allclose(actual, expected, rtol=tolerance, atol=tolerance)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert that columns and rows match in any order, allowing for floating-point summation error."""
    assert sorted(actual.columns) == sorted(expected.columns)
    assert len(actual) == len(expected)
    tz_cols = actual.select_dtypes("datetimetz").columns
    actual = actual.assign(
        **{name: actual[name].dt.tz_localize(None) for name in tz_cols}
    )
    array_cols = [
        name
        for name in actual
        if any(isinstance(value, np.ndarray) for value in actual[name].head(50))
    ]
    float_cols = list(actual.select_dtypes("float").columns)
    exact_cols = [name for name in actual if name not in array_cols + float_cols]
    actual, expected = (
        pdf.sort_values(exact_cols + float_cols) for pdf in (actual, expected)
    )
    for name in exact_cols:
        assert actual[name].tolist() == expected[name].tolist(), name
    for name in float_cols:
        np.testing.assert_allclose(
            actual[name],
            expected[name].astype(float),
            rtol=1e-8,
            atol=1e-8,
            err_msg=name,
        )
    for name in array_cols:
        assert_close(np.stack(actual[name]), np.stack(expected[name]))


def make_series_table(
    participant_id: str, bouts: list[tuple], non_wear: float = 0.0
) -> pa.Table:
    """Build synthetic actigraphy samples from (bout index, sample count, enmo, anglez) tuples."""
    samples = [
        {
            "enmo": enmo,
            "anglez": anglez,
            "relative_date_pciat": bout // 288,
            "time_of_day": (bout % 288 * 300 + 5 * sample_idx) * 10**9,
        }
        for bout, count, enmo, anglez in bouts
        for sample_idx in range(count)
    ]
    constants = {
        "id": participant_id,
        "non_wear_flag": non_wear,
        "weekday": 1,
        "quarter": 1,
    }
    return pa.Table.from_pylist(
        [constants | row | {"step": n} for n, row in enumerate(samples)],
        to_arrow_schema(study.SERIES_SCHEMA),
    )


def md5_folds(keys, num_folds: int = 5) -> np.ndarray:
    return np.array(
        [int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % num_folds for key in keys]
    )


def kappa(y_true, y_pred) -> float:
    labels = np.union1d(y_true, y_pred)
    i = np.searchsorted(labels, y_true)
    j = np.searchsorted(labels, y_pred)
    return 1 - np.mean((i - j) ** 2) / (i.var() + j.var() + (i.mean() - j.mean()) ** 2)


def linear_fit(x, y, ridge: float = 0.0):
    """Fit least squares on row-level data with an unpenalised intercept and return a prediction function."""
    x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
    design = np.vstack([x - x.mean(axis=0), np.sqrt(ridge) * np.eye(x.shape[1])])
    coef = np.linalg.lstsq(
        design, np.r_[y - y.mean(), np.zeros(x.shape[1])], rcond=1e-12
    )[0]
    return (
        lambda rows: (np.asarray(rows, dtype=float) - x.mean(axis=0)) @ coef + y.mean()
    )


def rank_donors_by_distance(
    point: np.ndarray, donors: np.ndarray, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return donor indices, nearest first, and their scaled mean squared differences from the point.

    Donors with no observed feature in common with the point are excluded.
    """
    squared_diffs = np.square(donors - point)
    shared_counts = (~np.isnan(squared_diffs)).sum(axis=1)
    distances = np.nansum(squared_diffs, axis=1) * scale / np.maximum(shared_counts, 1)
    order = np.argsort(distances.round(9), kind="stable")
    order = order[shared_counts[order] > 0]
    return order, distances[order]


def reference_knn_impute(
    points: np.ndarray, donors: np.ndarray, k: int = 5
) -> np.ndarray:
    imputed = points.copy()
    for row in np.flatnonzero(np.isnan(points).any(axis=1)):
        order, _ = rank_donors_by_distance(points[row], donors, 1)
        for column in np.flatnonzero(np.isnan(points[row])):
            values = donors[order, column]
            values = values[~np.isnan(values)][:k]
            imputed[row, column] = (
                values.mean() if len(values) else pd.Series(donors[:, column]).mean()
            )
    return imputed
