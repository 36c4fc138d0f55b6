import numpy as np
import pandas as pd
import pytest

from cohortflow import study
from cohortflow.plans import get_equivalent_sql
from cohortflow.plans.preparation import jobs, steps
from tests.support import (
    assert_close,
    load_cohort,
    reference_knn_impute,
    run_sql,
    to_pandas,
)


def clean_with_pandas(data_dir):
    cohort = load_cohort(data_dir).join(
        run_sql(data_dir, get_equivalent_sql("activity_features")).set_index("id")
    )
    cohort["fgc_sr"] = cohort[["fgc_srl", "fgc_srr"]].mean(axis=1)
    cohort["fgc_sr_zone"] = np.heaviside(cohort.fgc_sr - 8 - cohort.sex, 1)
    cohort["paq_total"] = cohort.paq_c_total.fillna(cohort.paq_a_total)
    cohort["paq_zone"] = np.heaviside(
        cohort.paq_total - np.where(cohort.paq_c_total.isna(), 2.75, 2.73), 1
    )
    cohort["endurance_total_sec"] = (
        60 * cohort.endurance_time_mins + cohort.endurance_time_sec
    )
    numeric = (
        cohort.drop(columns="sii").select_dtypes("float").filter(study.CLEANED_COLUMNS)
    )
    numeric = numeric.where(
        (numeric > 0) | (numeric.eq(0) & ~numeric.columns.str.startswith("physical_"))
    )
    for sign in (1, -1):
        numeric = numeric.mask(sign * (numeric - numeric.mean()) / numeric.std() > 5)
    return numeric.join(cohort[["age", "sex", "sii"]])


def score_with_numpy(cohort):
    items = cohort[study.ITEMS].dropna(how="all")
    imputed = pd.DataFrame(
        reference_knn_impute(items.to_numpy(), items.to_numpy()),
        items.index,
        items.columns,
    )
    total = imputed.sum(axis=1).round(9)
    return imputed.assign(
        items_filled=items.isna().sum(axis=1),
        pciat_total=total,
        sii=np.where(total < 100, np.digitize(total, [30, 49, 79]), np.nan),
    )


def test_reduce_columns_reports_missing_column(spark):
    with pytest.raises(ValueError, match="bia_bmr"):
        steps.reduce_columns(spark.range(1))


def test_preparation_resumes_after_partially_written_stage(spark, odd_dir, tmp_path):
    jobs.prepare_study_tables(spark, odd_dir, str(tmp_path), stage="cleaned")
    partial_dir = tmp_path / "scored" / "attempt.0" / "train"
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-0.csv").write_text("id,enroll")
    # The raw tables are not read again, so a missing input directory proves that completed stages are reused.
    actual = (
        to_pandas(jobs.prepare_study_tables(spark, f"{tmp_path}/absent", str(tmp_path)))
        .set_index("id")
        .sort_index()
    )
    expected = clean_with_pandas(odd_dir)
    outcome_cols = ["pciat_total", "sii"]
    scored = score_with_numpy(expected[actual.destination != "test"])
    expected.loc[scored.index, outcome_cols] = scored[outcome_cols]
    assert (
        actual.query("destination == 'train'").index.tolist() == scored.index.tolist()
    )
    assert_close(
        actual.drop(columns="destination"), expected[[*study.PREDICTORS, *outcome_cols]]
    )
