"""Model comparison, hyperparameter search and feature ranking jobs.

Jobs that read the modelling tables accept ``stage_dir`` to reuse the output of ``prepare_study_tables``. Grid searches
refit the best candidate on all rows and save it as ``model`` in the output directory. Untuned forests are grown to full
depth unless ``forest_depth`` is set.
"""

import json
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from cohortflow import study
from cohortflow.functions.hashing import md5_bucket
from cohortflow.functions.rowwise import holds
from cohortflow.models.ensembles import Forest, feature_importances
from cohortflow.models.linear import Linear
from cohortflow.operators import metrics
from cohortflow.operators.correlation import pairwise_correlations
from cohortflow.operators.imputation import MeanImputer, NeighbourImputer
from cohortflow.operators.iterative_imputation import IterativeImputer
from cohortflow.operators.relational import desc_score, position, union_tables
from cohortflow.operators.sampling import replicate_rows, synthetic_rows
from cohortflow.operators.stages import (
    ScoreBucketizer,
    ResampledEstimator,
    group_lookup_sql,
)
from cohortflow.plans.preparation import model_inputs, steps
from cohortflow.plans.preparation.stages import modelling_tables
from cohortflow.plans.tuning import candidates, final_selection
from cohortflow.runtime import (
    checkpoint,
    run_concurrently,
    resolve_output_dir,
    create_small_df,
)
from cohortflow.selection import cross_validation as cv
from cohortflow.selection.cutpoints import search_cuts
from cohortflow.selection.linear_validation import out_of_fold_predictions
from cohortflow.selection.neighbour_count import search_neighbour_count
from cohortflow.sources.model_files import save_model
from cohortflow.sources.tables import nan_as_null, read_cohort

TOTAL = "pciat_total"


def _load_labelled_train(
    spark: SparkSession, data_dir: str, stage_dir: str | None
) -> DataFrame:
    return modelling_tables(spark, data_dir, stage_dir)["train"].where(
        "sii IS NOT NULL"
    )


def _compare_candidates(train: DataFrame, models: dict[str, cv.Contender]) -> DataFrame:
    folds_df, _ = model_inputs.ready_folds(
        train, fill_sides_apart=True, oversample=True, refit=False
    )
    return cv.compare_decodings(models, candidates.CUTS, folds_df, "sii", study.FOLDS)


def _run_grid_search(
    df: DataFrame,
    grid: cv.Grid,
    metric: metrics.Metric,
    output_dir: str | None,
    *,
    oversample: bool,
) -> DataFrame:
    spark = df.sparkSession
    folds_df, preprocessor = model_inputs.ready_folds(
        df, fill_sides_apart=False, oversample=oversample, refit=True
    )
    search = cv.grid_search(grid, folds_df, metric)
    save_model(
        spark,
        PipelineModel([preprocessor, search.model]),
        f"{resolve_output_dir(spark, output_dir, 'search')}/model",
    )
    return search.report


def _forest_importances(
    df: DataFrame, features: list[str], depth: int | None
) -> dict[str, float]:
    forest = Forest(
        features=features,
        label=TOTAL,
        trees=300,
        depth=depth,
        per_split="sqrt",
        seed=study.SEED,
    )
    return feature_importances(forest.fit(df))


def compare_models(
    spark: SparkSession,
    data_dir: str,
    *,
    forest_depth: int | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Compute cross-validated kappa for twelve untuned models under three severity class decoding strategies."""
    return _compare_candidates(
        _load_labelled_train(spark, data_dir, stage_dir),
        candidates.untuned_models(forest_depth),
    )


def compare_tuned_models(
    spark: SparkSession,
    data_dir: str,
    *,
    forest_depth: int | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Compute cross-validated kappa for the tuned candidates and the top untuned models, and flag the best."""
    train = _load_labelled_train(spark, data_dir, stage_dir)
    return final_selection.with_best(
        _compare_candidates(train, candidates.tuned_models(forest_depth))
    )


def compare_oversampling(
    spark: SparkSession, data_dir: str, *, factor: int = 4
) -> DataFrame:
    """Compare out-of-fold kappa and RMSE with no oversampling, replicated minority rows and synthetic minority rows."""
    features = study.CLINIC_FEATURES
    is_rare_class = col("sii") == study.RARE_CLASS
    cohort = read_cohort(spark, data_dir, features, having=[TOTAL, "sii"])
    cohort = checkpoint(cohort.withColumn("fold", md5_bucket("id", study.FOLDS)))
    smote_kwargs = {
        "key": "id",
        "columns": [*features, TOTAL],
        "label": "sii",
        "factors": {study.RARE_CLASS: factor},
    }
    samplers = {
        "none": lambda df: df,
        "copies": partial(replicate_rows, condition=is_rare_class, copies=factor - 1),
        "synthetic": partial(synthetic_rows, **smote_kwargs, seed=study.SEED),
    }

    def evaluate_sampler(name):
        model = ResampledEstimator(
            samplers[name], Linear(features=features, label=TOTAL)
        )
        pipeline = Pipeline(
            stages=[
                MeanImputer(features),
                model,
                ScoreBucketizer(edges=study.STANDARD_EDGES),
            ]
        )
        predictions = checkpoint(cv.out_of_fold(pipeline, cohort, study.FOLDS))
        kappa = metrics.MetricEvaluator(
            metrics.nearest_class_kappa, "sii", "predicted_class"
        ).evaluate(predictions)
        errors = (
            metrics.regression_errors(df, TOTAL, "prediction")
            for df in (predictions, predictions.where(is_rare_class))
        )
        return name, kappa, *(report.first().rmse for report in errors)

    schema = "oversampling string, kappa double, rmse double, rare_class_rmse double"
    return nan_as_null(create_small_df(spark, map(evaluate_sampler, samplers), schema))


def compare_imputers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare imputation strategies by the holdout error of the same linear model."""
    features = study.CLINIC_FEATURES
    cohort = checkpoint(read_cohort(spark, data_dir, features, having=[TOTAL]))
    is_holdout = md5_bucket("id", study.FOLDS) == 0
    imputers = {
        "mean": MeanImputer(features),
        "iterative": IterativeImputer(features),
        "neighbours": NeighbourImputer([features], standardize=True),
    }

    def evaluate_imputer(imputer):
        model = Pipeline(stages=[imputer, Linear(features=features, label=TOTAL)]).fit(
            cohort.where(~is_holdout)
        )
        return metrics.regression_errors(
            model.transform(cohort.where(is_holdout)), TOTAL, "prediction"
        )

    reports = run_concurrently(
        spark, [partial(evaluate_imputer, imputer) for imputer in imputers.values()]
    )
    return union_tables(dict(zip(imputers, reports)), "filling")


def tune_cutpoints(
    spark: SparkSession, data_dir: str, *, steps_down: int = 15, top_k: int = 20
) -> DataFrame:
    """Grid-search lower values for the three class cutpoints by cross-validated kappa, preferring near-standard ones."""
    cohort = read_cohort(spark, data_dir, study.CLINIC_FEATURES, having=[TOTAL, "sii"])
    model = Linear(features=study.CLINIC_FEATURES, label=TOTAL)
    predictions = out_of_fold_predictions(
        cohort.withColumn("fold", md5_bucket("id", study.FOLDS)), model
    )
    return search_cuts(
        predictions, "sii", "prediction", study.STANDARD_EDGES, steps_down, top_k
    )


def tune_forest_total(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grid: candidates.Values = candidates.FOREST_TOTAL_GRID,
    stage_dir: str | None = None,
) -> DataFrame:
    """Grid-search a random forest for the total score by R squared, and report overfitting per candidate."""
    train = modelling_tables(spark, data_dir, stage_dir)["train"]
    report = _run_grid_search(
        train,
        candidates.forest_grid(grid, TOTAL),
        metrics.r_squared,
        output_dir,
        oversample=False,
    )
    return cv.with_overfitting(report)


def tune_forest_class(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grid: candidates.Values = candidates.FOREST_CLASS_GRID,
    metric: metrics.Metric = metrics.nearest_class_kappa,
    stage_dir: str | None = None,
) -> DataFrame:
    """Grid-search a random forest for the class with per-fold oversampling, and report overfitting per candidate."""
    train = _load_labelled_train(spark, data_dir, stage_dir)
    return cv.with_overfitting(
        _run_grid_search(
            train,
            candidates.forest_grid(grid, "sii"),
            metric,
            output_dir,
            oversample=True,
        )
    )


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grid: candidates.Values = candidates.BOOSTING_GRID,
    target: str = TOTAL,
    metric: metrics.Metric = metrics.r_squared,
    oversample: bool = False,
) -> DataFrame:
    """Grid-search boosted trees on the full labelled cohort, and report overfitting per candidate."""
    labelled_df = steps.score_items(
        steps.reduce_columns(steps.read_cleaned(spark, data_dir))
    ).dropna(subset=target)
    return cv.with_overfitting(
        _run_grid_search(
            labelled_df,
            candidates.boosting_grid(grid, target),
            metric,
            output_dir,
            oversample=oversample,
        )
    )


def tune_boosted_class(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grid: candidates.Values = candidates.BOOSTING_CLASS_GRID,
    metric: metrics.Metric = metrics.nearest_class_kappa,
    stage_dir: str | None = None,
) -> DataFrame:
    """Grid-search boosted trees for the class with per-fold oversampling, and report overfitting per candidate."""
    train = _load_labelled_train(spark, data_dir, stage_dir)
    boosting_grid = candidates.boosting_grid(grid, "sii")
    return cv.with_overfitting(
        _run_grid_search(train, boosting_grid, metric, output_dir, oversample=True)
    )


def tune_ordinal_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grid: candidates.Values = candidates.LOGISTIC_GRID,
    stage_dir: str | None = None,
) -> DataFrame:
    """Tune the regularization strength of an ordinal logistic classifier by cross-validated kappa."""
    train = _load_labelled_train(spark, data_dir, stage_dir)
    return _run_grid_search(
        train,
        candidates.logistic_grid(grid),
        metrics.nearest_class_kappa,
        output_dir,
        oversample=True,
    )


def tune_neighbour_count(
    spark: SparkSession, data_dir: str, *, max_k: int = 24, folds: int = 10
) -> DataFrame:
    """Tune k for a k-nearest neighbours classifier by cross-validated balanced accuracy."""
    features = study.CLINIC_FEATURES
    cohort = read_cohort(spark, data_dir, features, having=["sii"]).withColumn(
        "fold", md5_bucket("id", folds)
    )
    folds_df = cv.expand_folds(checkpoint(cohort), folds)
    imputed_df = (
        MeanImputer(features, "fold")
        .fit(folds_df.where("NOT held_out"))
        .transform(folds_df)
    )
    return search_neighbour_count(imputed_df, "id", features, "sii", max_k)


def select_final_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    boosting_grid: candidates.Values = candidates.BOOSTING_GRID,
    forest_depth: int | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Run model selection: compare models, tune cutpoints and hyperparameters, check overfitting and compare again.

    Returns one row per result of each ``step``. The best model is saved as ``model`` and scored once on the test split.
    """
    splits = {
        split: df.where("sii IS NOT NULL")
        for split, df in modelling_tables(spark, data_dir, stage_dir).items()
    }
    selection = final_selection.select_model(
        splits["train"], boosting_grid, forest_depth
    )
    save_model(
        spark,
        selection.winner,
        f"{resolve_output_dir(spark, output_dir, 'selection')}/model",
    )

    def get_best_result(search):
        best_df = (
            cv.with_overfitting(search.report)
            .where("is_best")
            .withColumn("settings", lit(json.dumps(search.settings)))
        )
        return best_df.selectExpr(
            "settings", "mean_test AS score", "ratio", "ratio_outlier"
        )

    edges_json = lit(json.dumps({"edges": selection.edges}))
    test_result = metrics.nearest_class_kappa(
        selection.winner.transform(splits["test"]), "sii", "predicted_sii", []
    ).first()
    step_results = {
        "untuned": selection.untuned.where("fold_kappas IS NOT NULL").selectExpr(
            "model", "decoding", "mean_kappa AS score"
        ),
        "cuts": selection.cuts.where("chosen").selectExpr(
            "'linear_key' AS model", "'tuned' AS decoding", "mean_kappa AS score"
        ),
        "parameters": union_tables(
            {
                name: get_best_result(search)
                for name, search in selection.searches.items()
            },
            "model",
        ),
        "tuned": selection.tuned.where("fold_kappas IS NOT NULL").selectExpr(
            "model", "decoding", "mean_kappa AS score"
        ),
        "winner": selection.tuned.where("is_best").select(
            "model", "decoding", lit(test_result.score).cast("double").alias("score")
        ),
    }
    settings = (
        when(col("decoding") == "tuned", edges_json)
        .otherwise(col("settings"))
        .alias("settings")
    )
    return union_tables(step_results, "step").select(
        "step", "model", "decoding", settings, "score", "ratio", "ratio_outlier"
    )


def rank_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    filling: str = "iterative",
    stage_dir: str | None = None,
) -> DataFrame:
    """Rank features by random forest importance and flag the key ones.

    ``filling`` selects the imputation strategy: ``iterative`` regression or nearest ``neighbours``.
    """
    imputers = {
        "iterative": IterativeImputer(model_inputs.IMPUTED),
        "neighbours": NeighbourImputer([model_inputs.IMPUTED]),
    }
    if filling not in imputers:
        raise ValueError(
            f"Unknown filling {filling!r}; use one of {', '.join(imputers)}."
        )
    splits = modelling_tables(
        spark, data_dir, resolve_output_dir(spark, stage_dir, "stages")
    )
    train = checkpoint(splits["train"].selectExpr(*model_inputs.MODEL_COLUMNS))
    imputed_df = checkpoint(
        model_inputs.completing(imputers[filling].fit(train)).transform(train)
    )
    importances = _forest_importances(imputed_df, study.PREDICTORS, depth=5)
    return create_small_df(
        spark, importances.items(), "feature string, importance double"
    ).withColumns(
        {
            "position": position(desc_score("importance"), "feature"),
            "is_key": col("importance") >= 0.05,
        }
    )


def interaction_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    min_importance: float = 0.1,
    min_correlation: float = 0.5,
    depth: int | None = None,
) -> DataFrame:
    """Flag interaction term candidates: correlated feature pairs where both have high random forest importance."""
    features = study.CLINIC_FEATURES
    cohort = checkpoint(read_cohort(spark, data_dir, [], having=[*features, TOTAL]))
    importances = _forest_importances(cohort, features, depth)
    pairs = pairwise_correlations(cohort, features).selectExpr(
        *("column_a AS feature_a", "column_b AS feature_b", "r"),
        *(
            f"{group_lookup_sql(f'column_{suffix}', importances)} AS importance_{suffix}"
            for suffix in "ab"
        ),
    )
    is_candidate = (least("importance_a", "importance_b") > min_importance) & (
        F.abs("r") > min_correlation
    )
    return pairs.withColumn("is_candidate", holds(is_candidate))
