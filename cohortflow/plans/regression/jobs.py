"""Validation, regularization and dimensionality reduction for linear models of the PCIAT total score."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from cohortflow import study
from cohortflow.functions.columns import columns_by_name
from cohortflow.functions.hashing import md5_bucket
from cohortflow.functions.rowwise import row_sum
from cohortflow.models.components import PrincipalComponents
from cohortflow.models.ensembles import Forest
from cohortflow.models.likeliest import MostLikelyValueClassifier
from cohortflow.models.linear import Linear
from cohortflow.models.polynomial import fit_lasso_polynomials
from cohortflow.operators import metrics
from cohortflow.operators.activity import ActivityRules, activity_features
from cohortflow.operators.relational import asc_score, position, union_tables
from cohortflow.operators.summaries import summarize
from cohortflow.plans.preparation import steps
from cohortflow.runtime import (
    checkpoint,
    run_concurrently,
    resolve_output_dir,
    create_small_df,
)
from cohortflow.selection import linear_validation, penalties
from cohortflow.selection.block_subsets import subset_errors
from cohortflow.sources.delimited import write_csv
from cohortflow.sources.tables import read_cohort, read_table

TOTAL = "pciat_total"
ALPHA_EXPONENTS = range(-5, 4)
COMPONENTS = 3
LASSO_REPORT_SCHEMA = (
    "feature string, alpha double, coefficient double, selected boolean"
)

WAIST = "physical_waist_circumference"
PHYSICAL_MEASURES = [name for name in study.INSTRUMENTS["physical"] if name != WAIST]
FITNESS_TESTS = ["fgc_cu", "fgc_pu", "fgc_srl", "fgc_srr", "fgc_tl"]
BLOCKS = {
    "physical": PHYSICAL_MEASURES,
    "fitness": [*FITNESS_TESTS, "zone_total"],
    "bia": columns_by_name(study.INSTRUMENTS["bia"], suffix="_num", invert=True),
}

# Feature blocks for the subset search, in bitmask order.
SUBSET_BLOCKS = [
    PHYSICAL_MEASURES,
    [WAIST],
    columns_by_name(study.INSTRUMENTS["fgc"], prefix="fgc_gs"),
    columns_by_name(study.INSTRUMENTS["fgc"], prefix="fgc_gs", invert=True),
    study.INSTRUMENTS["bia"],
    ["paq_total"],
    study.INSTRUMENTS["sds"],
    study.INSTRUMENTS["endurance"],
    ["age", "sex"],
    study.ACTIVITY_FEATURES,
    study.INSTRUMENTS["internet"],
]

# Candidate features for lasso selection: one from each group of highly correlated features.
LASSO_CANDIDATES = [
    *(
        "age",
        "sex",
        "cgas_score",
        *PHYSICAL_MEASURES,
        "fgc_cu",
        "fgc_pu",
        "fgc_srl",
        "fgc_tl",
    ),
    *(
        "bia_activity_level_num",
        "bia_bmc",
        "bia_dee",
        "bia_frame_num",
        "sds_total_raw",
        "internet_hours",
    ),
]


def _fold_column() -> Column:
    return md5_bucket("id", study.FOLDS)


def _read_complete_cases(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read participants with no nulls in ``columns``. ``zone_total`` requires and sums all five fitness zones."""
    if "zone_total" not in columns:
        return read_cohort(spark, data_dir, [], having=columns)
    zone_cols = [f"{test}_zone" for test in FITNESS_TESTS]
    source_cols = [name for name in columns if name != "zone_total"]
    return _read_complete_cases(spark, data_dir, [*source_cols, *zone_cols]).withColumn(
        "zone_total", row_sum(zone_cols)
    )


def _run_per_block[T](
    spark: SparkSession, block_fn: Callable[[str, list[str]], T]
) -> list[T]:
    return run_concurrently(
        spark,
        [partial(block_fn, block, features) for block, features in BLOCKS.items()],
    )


def _with_best_flag(report: DataFrame, error_col: str, tie_break_col: str) -> DataFrame:
    is_top_ranked = position(asc_score(error_col, 6), tie_break_col, by=["block"]) == 1
    return report.withColumn("is_best", is_top_ranked & col(error_col).isNotNull())


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold OLS errors for screen time alone, screen time with age and sex, and the key features."""
    feature_sets = {
        "single": ["internet_hours"],
        "basic": ["age", "sex", "internet_hours"],
        "key": study.CLINIC_FEATURES,
    }
    models = {
        name: Linear(features=features, label=TOTAL)
        for name, features in feature_sets.items()
    }
    cohort = read_cohort(
        spark, data_dir, ["sex", *study.CLINIC_FEATURES], having=[TOTAL]
    )
    return linear_validation.fold_errors(cohort, models, _fold_column())


def linear_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold linear prediction and residual for each labelled participant."""
    cohort = read_cohort(
        spark, data_dir, study.CLINIC_FEATURES, having=[TOTAL]
    ).withColumn("fold", _fold_column())
    model = Linear(features=study.CLINIC_FEATURES, label=TOTAL)
    predictions = linear_validation.out_of_fold_predictions(
        cohort, model, "predicted_total"
    )
    return predictions.selectExpr(
        "id", "fold", TOTAL, "predicted_total", f"{TOTAL} - predicted_total AS residual"
    )


def incremental_feature_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a linear model's holdout error as features are added one at a time, to find any that increase it."""
    cohort = read_cohort(spark, data_dir, study.RAW_PREDICTORS, having=[TOTAL])
    return linear_validation.incremental_feature_errors(
        cohort, study.RAW_PREDICTORS, TOTAL, _fold_column() == 0
    )


def block_subset_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated error and complete-case count for each subset of the eleven instrument blocks."""
    cohort = read_cohort(spark, data_dir, study.RAW_PREDICTORS, having=[TOTAL])
    activity_df = activity_features(
        read_table(spark, data_dir, "actigraphy"), ActivityRules()
    )
    joined_df = cohort.withColumn(
        "paq_total", coalesce("paq_c_total", "paq_a_total")
    ).join(activity_df, "id", "left")
    return subset_errors(
        joined_df, SUBSET_BLOCKS, TOTAL, _fold_column(), study.FOLDS
    ).withColumn("rows_per_mse", try_divide("n", "mean_mse"))


def repeated_holdout(
    spark: SparkSession, data_dir: str, *, repeats: int = 100
) -> DataFrame:
    """Compute mean train and test scores for OLS, ridge and lasso regression over repeated random splits."""
    make_model = partial(Linear, features=study.CLINIC_FEATURES, label=TOTAL)
    models = {
        "linear": make_model(),
        "ridge": make_model(ridge=1.0),
        "lasso": make_model(lasso=1.0),
    }
    cohort = _read_complete_cases(spark, data_dir, [*study.CLINIC_FEATURES, TOTAL])
    return linear_validation.repeated_split_scores(cohort, "id", models, repeats)


def ridge_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated ridge RMSE of each instrument block for nine alpha values."""

    def evaluate_block(block, features):
        cohort = _read_complete_cases(spark, data_dir, [*features, TOTAL])
        alphas = [10.0**exponent for exponent in ALPHA_EXPONENTS]
        count, errors = penalties.ridge_fold_errors(
            cohort, features, TOTAL, alphas, _fold_column()
        )
        return [
            (block, exponent, count, error)
            for exponent, error in zip(ALPHA_EXPONENTS, errors)
        ]

    report = create_small_df(
        spark,
        chain(*_run_per_block(spark, evaluate_block)),
        "block string, alpha_exponent int, n long, mean_rmse double",
    )
    return _with_best_flag(report, "mean_rmse", "alpha_exponent")


def ridge_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out ridge RMSE of each instrument block for 100 alpha values."""
    alphas = (np.logspace(10, -2, 100) / 2).tolist()

    def evaluate_block(block, features):
        cohort = _read_complete_cases(spark, data_dir, [*features, TOTAL])
        count, errors = penalties.ridge_leave_one_out_errors(
            cohort, features, TOTAL, alphas
        )
        return [
            (block, index, alphas[index], count, error)
            for index, error in enumerate(errors)
        ]

    schema = "block string, alpha_index int, alpha double, n long, loo_rmse double"
    return _with_best_flag(
        create_small_df(spark, chain(*_run_per_block(spark, evaluate_block)), schema),
        "loo_rmse",
        "alpha_index",
    )


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso regularization path: the key features' standardized coefficients at each alpha."""
    features = study.CLINIC_FEATURES
    records = []
    for summary in summarize(
        _read_complete_cases(spark, data_dir, [*features, TOTAL]), [*features, TOTAL]
    ).values():
        for exponent in ALPHA_EXPONENTS:
            fit = Linear(
                features=features, label=TOTAL, lasso=10.0**exponent, standardize=True
            ).solve(summary)
            rmse = fit.mse(summary, TOTAL) ** 0.5
            records += [
                (exponent, name, coef, rmse)
                for name, coef in zip(features, fit.slopes * summary.scales(features))
            ]
    return create_small_df(
        spark,
        records,
        "alpha_exponent int, feature string, coefficient double, rmse double",
    )


def lasso_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features have a nonzero lasso coefficient at the cross-validated alpha."""
    selector = penalties.fit_lasso_cv(
        _read_complete_cases(spark, data_dir, [*LASSO_CANDIDATES, TOTAL]),
        LASSO_CANDIDATES,
        TOTAL,
        _fold_column(),
    )
    return create_small_df(
        spark, selector.report() if selector else [], LASSO_REPORT_SCHEMA
    )


def lasso_selected_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    depth: int | None = None,
) -> DataFrame:
    """Predict the most likely holdout totals with a random forest, using features lasso selects on the training set.

    Writes the lasso ``coefficients`` and the holdout ``class_report`` as CSV.
    """
    output_path = resolve_output_dir(spark, output_dir, "lasso-forest")
    cohort = checkpoint(
        _read_complete_cases(spark, data_dir, [*LASSO_CANDIDATES, TOTAL])
    )
    train = cohort.where(_fold_column() != 0)
    test = cohort.where(_fold_column() == 0)
    inner_fold = md5_bucket("id", study.FOLDS, start=9)
    selector = penalties.fit_lasso_cv(
        train, LASSO_CANDIDATES, TOTAL, inner_fold, min_folds=2
    )
    if selector is None:
        schema = f"id string, {TOTAL} double, alpha double, features array<string>, predicted_total double"
        return create_small_df(spark, [], schema)

    forest = Forest(
        features=selector.selected,
        label=TOTAL,
        depth=depth,
        per_split="sqrt",
        seed=study.SEED,
    )
    predictions = checkpoint(
        Pipeline(stages=[selector, MostLikelyValueClassifier(forest)])
        .fit(train)
        .transform(test)
    )
    write_csv(
        create_small_df(spark, selector.report(), LASSO_REPORT_SCHEMA).coalesce(1),
        f"{output_path}/coefficients",
    )
    label_pairs = predictions.groupBy(
        col(TOTAL).alias("true_label"), col("prediction").alias("predicted_label")
    )
    write_csv(
        metrics.class_report(label_pairs.agg(F.count("*").alias("n"))),
        f"{output_path}/class_report",
    )
    return predictions.select(
        "id",
        TOTAL,
        lit(selector.alpha).alias("alpha"),
        lit(selector.selected).cast("array<string>").alias("features"),
        col("prediction").alias("predicted_total"),
    )


def polynomial_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = tuple(study.KEY_FEATURES),
    degree: int = 10,
    alpha_exponents: Sequence[int] = ALPHA_EXPONENTS,
) -> DataFrame:
    """Fit a univariate polynomial lasso of the total score for each feature and alpha, and report the coefficients."""
    cleaned_df = checkpoint(
        steps.read_cleaned(spark, data_dir).select(*features, TOTAL)
    )
    exponent_by_alpha = {10.0**exponent: exponent for exponent in alpha_exponents}
    records = []
    for (feature, alpha), fit in fit_lasso_polynomials(
        cleaned_df, features, TOTAL, degree, list(exponent_by_alpha)
    ).items():
        _, intercept, coefs = fit.line
        objective = fit.mse / 2 + alpha * np.abs(coefs).sum()
        records.append(
            (
                feature,
                exponent_by_alpha[alpha],
                fit.rows,
                intercept,
                coefs.tolist(),
                objective,
                fit.mse**0.5,
            )
        )
    fit_schema = (
        "intercept double, coefficients array<double>, objective double, rmse double"
    )
    return create_small_df(
        spark, records, f"feature string, alpha_exponent int, n long, {fit_schema}"
    )


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the explained variance, weights and loadings of each instrument block's top three principal components."""

    def fit_block(block, features):
        summary = summarize(
            _read_complete_cases(spark, data_dir, features), features
        ).get(0)
        if summary is None or summary.count <= COMPONENTS:
            return []
        pca = PrincipalComponents.fit(summary, features, COMPONENTS)
        return [
            (
                block,
                index + 1,
                name,
                summary.count,
                eigenvalue,
                pca.total_variance,
                weight,
                loading,
            )
            for index, eigenvalue in enumerate(pca.eigenvalues)
            for name, weight, loading in zip(
                features, pca.weights[index], pca.loadings[index]
            )
        ]

    schema = (
        "block string, component int, feature string, n long,"
        " eigenvalue double, total double, weight double, loading double"
    )
    return create_small_df(
        spark, chain(*_run_per_block(spark, fit_block)), schema
    ).selectExpr(
        "block",
        "component",
        "feature",
        "n",
        "eigenvalue",
        "try_divide(eigenvalue, total) AS variance_share",
        "weight",
        "loading",
    )


def principal_component_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's top three principal component scores per block, and the total predicted from them."""
    empty_df = create_small_df(
        spark,
        [],
        "id string, pc1 double, pc2 double, pc3 double, predicted_total double, rmse double",
    )

    def fit_block(_, features):
        cohort = _read_complete_cases(spark, data_dir, [*features, TOTAL])
        summary = summarize(cohort, [*features, TOTAL]).get(0)
        if summary is None or summary.count <= COMPONENTS:
            return empty_df
        pca = PrincipalComponents.fit(summary, features, COMPONENTS)
        fit = pca.regress(TOTAL)
        prediction_cols = {
            "predicted_total": expr(fit.sql()),
            "rmse": lit(fit.mse(summary, TOTAL) ** 0.5),
        }
        return (
            pca.projection()
            .transform(cohort)
            .withColumns(prediction_cols)
            .select(*empty_df.columns)
        )

    return union_tables(dict(zip(BLOCKS, _run_per_block(spark, fit_block))), "block")
