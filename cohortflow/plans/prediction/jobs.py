"""Severity prediction for new participants and holdout evaluation of individual models."""

from collections.abc import Mapping

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    transform,
)

from cohortflow import study
from cohortflow.functions.classes import digitize, ordinal_scores
from cohortflow.functions.hashing import md5_bucket
from cohortflow.functions.rowwise import array_sum, row_argmax, null_count
from cohortflow.models.bagging import Bagging
from cohortflow.models.ensembles import (
    AdaptiveBoosting,
    Forest,
    GradientBoosting,
    get_tree_contributions,
)
from cohortflow.models.learner import Learner, fit_models
from cohortflow.models.linear import Linear
from cohortflow.models.logistic import Logistic, MultinomialLogistic
from cohortflow.models.mllib import SparkClassifier, SparkLearner
from cohortflow.models.neighbours import Neighbours, TrainingNeighbours, class_shares
from cohortflow.models.ordinal import Ordinal
from cohortflow.operators import metrics
from cohortflow.operators.activity import ActivityRules, activity_features
from cohortflow.operators.imputation import MeanImputer
from cohortflow.operators.neighbours import NeighbourSearch
from cohortflow.operators.relational import union_tables
from cohortflow.plans.preparation import steps
from cohortflow.plans.preparation.model_inputs import (
    IMPUTED,
    ready_sides,
    self_completed,
)
from cohortflow.plans.preparation.stages import modelling_tables
from cohortflow.plans.tuning import candidates, final_selection
from cohortflow.plans.tuning.jobs import compare_tuned_models
from cohortflow.runtime import checkpoint, resolve_output_dir
from cohortflow.selection.cross_validation import expand_folds
from cohortflow.sources.delimited import write_and_reload_csv, write_csv
from cohortflow.sources.delivery import read_delivery
from cohortflow.sources.model_files import load_model, save_model
from cohortflow.sources.tables import read_cohort

TOTAL = "pciat_total"
FEATURES = study.CLINIC_FEATURES
VALID_CLASS_FILTER = f"sii BETWEEN {study.CLASSES[0]} AND {study.CLASSES[-1]}"


def _build_final_model() -> GradientBoosting:
    return GradientBoosting(
        features=study.PREDICTORS_WITHOUT_ENDURANCE,
        label=TOTAL,
        **candidates.FINAL_BOOSTING,
    )


def _build_whole_cohort_model() -> GradientBoosting:
    return GradientBoosting(
        features=study.PREDICTORS, label=TOTAL, **candidates.WHOLE_COHORT_BOOSTING
    )


def _prepare_train_test(
    spark: SparkSession, data_dir: str, stage_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test splits, filtered to valid classes and imputed independently."""
    tables = modelling_tables(spark, data_dir, stage_dir)
    return ready_sides(
        tables["train"].where(VALID_CLASS_FILTER),
        tables["test"].where(VALID_CLASS_FILTER),
    )


def _read_reduced_cohort(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return steps.reduce_columns(
        steps.read_cleaned(spark, data_dir, table, clean_outcomes=False)
    )


def _prepare_cohorts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the full labelled cohort and the new cohort, cleaned and imputed independently.

    They run sequentially because planning and compiling such wide queries concurrently increases driver heap usage.
    """
    labelled = steps.score_items(
        _read_reduced_cohort(spark, data_dir, "participants"), study.CLOSED_EDGES
    )
    return ready_sides(
        labelled, _read_reduced_cohort(spark, data_dir, "new_participants")
    )


def _predict_new_cohort(
    train: DataFrame, new_cohort: DataFrame, model: Learner, output_dir: str | None
) -> DataFrame:
    output_path = resolve_output_dir(train.sparkSession, output_dir, "severity")
    totals = (
        model.fit(train)
        .transform(new_cohort)
        .withColumnRenamed("prediction", "predicted_total")
    )
    predictions = totals.withColumn(
        "sii", digitize("predicted_total", study.TUNED_EDGES)
    )
    write_csv(predictions.select("id", "sii"), f"{output_path}/predictions")
    return predictions


def _split_holdout(cohort: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into four training folds and one holdout fold, imputing null features with the training means."""
    split_df = checkpoint(
        cohort.withColumn("held_out", md5_bucket("id", study.FOLDS) == 0)
    )
    imputed = (
        MeanImputer(FEATURES).fit(split_df.where("NOT held_out")).transform(split_df)
    )
    return imputed.where("NOT held_out"), imputed.where("held_out")


def predict_severity_boosted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict new participants' totals and classes from raw data with boosted trees, and write the classes to CSV."""
    predictions = _predict_new_cohort(
        *_prepare_cohorts(spark, data_dir), _build_whole_cohort_model(), output_dir
    )
    return predictions.select("id", "predicted_total", "sii")


def predict_severity_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict new participants' totals and classes from raw data with a linear model, and write the classes to CSV."""
    model = Linear(features=study.KEY_FEATURES, label=TOTAL)
    predictions = _predict_new_cohort(
        *_prepare_cohorts(spark, data_dir), model, output_dir
    )
    return predictions.select("id", *study.KEY_FEATURES, "predicted_total", "sii")


def predict_from_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: Mapping[str, str] | None = None,
    headers: Mapping[str, str] = study.SOURCE_COLUMN_NAMES,
) -> DataFrame:
    """Score new participants from a raw delivery (cohort CSVs, per-participant sensor folders); write classes to CSV.

    Uses the same pipeline as ``predict_severity_boosted``. ``files`` overrides table paths relative to ``data_dir``,
    and ``headers`` gives the column name mapping. Nothing is written if a file is missing a column.
    The result also includes each participant's sensor features and the number of predictors that needed imputation.
    """
    tables = read_delivery(
        spark,
        data_dir,
        study.COHORT_FILES | study.SERIES_FOLDERS | dict(files or {}),
        headers,
    )

    def clean_and_reduce(table_name):
        features = checkpoint(
            activity_features(
                tables[study.SERIES_TABLE_BY_COHORT[table_name]], ActivityRules()
            )
        )
        cleaned = steps.clean_cohort(
            tables[table_name].distinct(), features, clean_outcomes=False
        )
        return steps.reduce_columns(cleaned), features

    train = steps.score_items(clean_and_reduce("participants")[0], study.CLOSED_EDGES)
    new_cohort, features = clean_and_reduce("new_participants")
    predictions = _predict_new_cohort(
        *ready_sides(train, new_cohort), _build_whole_cohort_model(), output_dir
    )
    inputs = new_cohort.select(
        "id", null_count(IMPUTED).alias("predictors_missing")
    ).join(features, "id", "left")
    return inputs.join(predictions.select("id", "predicted_total", "sii"), "id").select(
        "id", *study.ACTIVITY_FEATURES, "predictors_missing", "predicted_total", "sii"
    )


def predict_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Predict new participants' classes with a saved best model of any type and decoding, and write them to CSV.

    If ``model_dir`` points to a ``model`` saved by ``select_final_model``, no labelled data is read. Otherwise the
    best model from ``compare_tuned_models`` is first refitted on the full labelled cohort and saved.
    """
    output_path = resolve_output_dir(spark, output_dir, "severity")
    if model_dir:
        new_cohort = self_completed(
            _read_reduced_cohort(spark, data_dir, "new_participants")
        )
    else:
        comparison = compare_tuned_models(spark, data_dir, stage_dir=stage_dir)
        best = comparison.where("is_best").first()
        model_dir = f"{output_path}/model"
        train, new_cohort = _prepare_cohorts(spark, data_dir)
        learner = candidates.tuned_models()[best.model].learner_for(best.decoding)
        fitted = learner.fit(train.dropna(subset=learner.label))
        save_model(
            spark,
            final_selection.winner(
                [fitted], best.model, best.decoding, candidates.CUTS
            ),
            model_dir,
        )
    scored = (
        load_model(spark, model_dir)
        .transform(new_cohort)
        .withColumn("sii", col("predicted_sii"))
    )
    predictions = checkpoint(
        scored.select("id", "model", "decoding", "edges", "prediction", "sii")
    )
    write_csv(predictions.select("id", "sii"), f"{output_path}/predictions")
    return predictions


def evaluate_final_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stage_dir: str | None = None,
) -> DataFrame:
    """Compute the final model's confusion matrix and kappa on the test split, and write them to CSV.

    ``stage_dir`` reuses the output of ``prepare_study_tables``.
    """
    output_path = resolve_output_dir(spark, output_dir, "evaluation")
    train, test = _prepare_train_test(
        spark, data_dir, stage_dir or f"{output_path}/stages"
    )
    scored = _build_final_model().fit(train).transform(test)
    pair_counts = checkpoint(
        metrics.count_label_pairs(
            scored, "sii", digitize("prediction", study.TUNED_EDGES)
        )
    )
    kappa = lit(metrics.kappa_from_pairs(pair_counts).first().kappa).cast("double")
    matrix = metrics.build_confusion_matrix(
        pair_counts, study.CLASSES, range(-1, len(study.CLASSES) + 1)
    )
    return write_and_reload_csv(
        matrix.toDF("sii", "predicted_sii", "n").withColumn("kappa", kappa),
        f"{output_path}/confusion",
    )


def fit_final_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stage_dir: str | None = None,
) -> DataFrame:
    """Fit the final boosted model on the train split and return predictions with per-tree contributions.

    Returns one row per participant in either split and per synthetic training row. A prediction is ``start_total``
    (the training mean) plus the ``contributions`` of the row's ``leaves``. The model is saved as ``model``.
    """
    train, test = _prepare_train_test(spark, data_dir, stage_dir)
    model = _build_final_model().fit(train)
    save_model(
        spark, model, f"{resolve_output_dir(spark, output_dir, 'final-model')}/model"
    )
    trees = get_tree_contributions(model)
    return model.transform(
        union_tables({"train": train, "test": test}, "split")
    ).select(
        *("id", col("copy_no").cast("int"), "split", TOTAL, "sii"),
        lit(trees.mean).cast("double").alias("start_total"),
        trees.leaves.alias("leaves"),
        transform(trees.values, lambda value: value * _build_final_model().rate).alias(
            "contributions"
        ),
        col("prediction").alias("predicted_total"),
        digitize("prediction", study.TUNED_EDGES).alias("predicted_sii"),
    )


def logistic_extreme_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold probabilities of the most severe and the unaffected class, with per-fold accuracy."""
    features = ["age", "sex", "internet_hours"]
    targets = {"severe": "sii > 2", "none": "sii < 1"}
    cohort = read_cohort(spark, data_dir, features, having=["sii"]).withColumn(
        "fold", md5_bucket("id", study.FOLDS)
    )
    folds_df = expand_folds(checkpoint(cohort), study.FOLDS)
    folds_df = (
        MeanImputer(features, "fold")
        .fit(folds_df.where("NOT held_out"))
        .transform(folds_df)
    )
    learners = {
        name: Logistic(features=features, label=label)
        for name, label in targets.items()
    }
    probabilities = fit_models(
        learners, folds_df.where("NOT held_out"), "fold"
    ).predictions(folds_df.where("held_out"), ["id", "fold", "sii"])

    label_expr = f"int(CASE model {' '.join(f'WHEN {name!r} THEN {condition}' for name, condition in targets.items())} END) AS label"
    predictions = checkpoint(
        probabilities.selectExpr(
            "model AS target",
            "id",
            "fold",
            label_expr,
            "prediction AS probability",
            "int(prediction > 0.5) AS predicted",
        )
    )
    # Small enough to broadcast: one row per target and fold.
    accuracy = predictions.groupBy("target", "fold").agg(
        expr("avg(int(predicted = label)) AS fold_accuracy")
    )
    return predictions.join(broadcast(accuracy), ["target", "fold"]).select(
        *predictions.columns, "fold_accuracy"
    )


def logistic_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each participant's severity class probabilities from age and screen time."""
    features = ["age", "internet_hours"]
    cohort = checkpoint(read_cohort(spark, data_dir, features, having=["sii"]))
    imputed = MeanImputer(features).fit(cohort).transform(cohort)
    scored = (
        MultinomialLogistic(features=features, label="sii")
        .fit(imputed)
        .transform(imputed)
    )
    probabilities = scored.select(
        "id",
        "sii",
        "classes",
        row_argmax("probabilities").alias("best"),
        posexplode("probabilities"),
    )
    return probabilities.selectExpr(
        "id",
        "classes[pos] AS candidate_sii",
        "sii",
        "col AS probability",
        "pos = best AS is_predicted",
    )


def neighbour_predictions(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Predict new participants' totals and classes (by vote and by ordinal scores) with k-nearest neighbours."""
    labelled = checkpoint(
        read_cohort(spark, data_dir, FEATURES, having=[TOTAL, "sii"]).where(
            VALID_CLASS_FILTER
        )
    )
    imputer = MeanImputer(FEATURES).fit(labelled)
    index = TrainingNeighbours(
        imputer.transform(labelled),
        "id",
        FEATURES,
        [TOTAL, "sii"],
        NeighbourSearch(count),
        standardize=True,
    )
    new_cohort = index.attach(
        imputer.transform(
            read_cohort(spark, data_dir, FEATURES, table="new_participants")
        )
    )
    shares = class_shares(index.values("sii"), study.CLASSES).alias("class_shares")
    probs_above = [
        array_sum(F.slice("class_shares", boundary + 2, len(study.CLASSES)))
        for boundary in study.CLASSES[:-1]
    ]
    product_scores = transform(
        ordinal_scores(probs_above, "product"), lambda score: F.round(score, 9)
    )
    return new_cohort.select(
        "id", index.mean(TOTAL).alias("predicted_total"), shares
    ).withColumns(
        {
            "vote_sii": row_argmax("class_shares"),
            "product_sii": row_argmax(product_scores),
        }
    )


def forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout totals with a random forest."""
    train, test = _split_holdout(read_cohort(spark, data_dir, FEATURES, having=[TOTAL]))
    forest = RandomForestRegressor(
        numTrees=300, maxDepth=5, featureSubsetStrategy="sqrt", seed=study.SEED
    )
    model = SparkLearner(estimator=forest, features=FEATURES, label=TOTAL).fit(train)
    return model.transform(test).selectExpr(
        "id", TOTAL, "prediction AS predicted_total"
    )


def full_forest_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trees: int = 100,
) -> DataFrame:
    """Predict holdout totals with a fully grown forest, which is saved as ``model`` and reloaded for scoring."""
    train, test = _split_holdout(read_cohort(spark, data_dir, FEATURES, having=[TOTAL]))
    forest = Forest(
        features=FEATURES, label=TOTAL, trees=trees, per_split="third", seed=study.SEED
    )
    save_model(
        spark,
        forest.fit(train),
        path := f"{resolve_output_dir(spark, output_dir, 'full-forest')}/model",
    )
    return (
        load_model(spark, path)
        .transform(test)
        .selectExpr("id", TOTAL, "prediction AS predicted_total")
    )


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout class probabilities and the most likely class with a random forest."""
    train, test = _split_holdout(
        read_cohort(spark, data_dir, FEATURES, having=["sii"]).where(VALID_CLASS_FILTER)
    )
    forest = RandomForestClassifier(
        numTrees=500, maxDepth=5, featureSubsetStrategy="sqrt", seed=study.SEED
    )
    model = SparkClassifier(
        estimator=forest, features=FEATURES, label="sii", classes=len(study.CLASSES)
    ).fit(train)
    return model.transform(test).selectExpr(
        "id", "sii", "probabilities", "prediction AS predicted_sii"
    )


def adaptive_boosting_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout totals with AdaBoost, taking the weighted median of the tree predictions."""
    train, test = _split_holdout(read_cohort(spark, data_dir, FEATURES, having=[TOTAL]))
    model = AdaptiveBoosting(features=FEATURES, label=TOTAL, trees=50, depth=3).fit(
        train
    )
    _, outputs, weights, _ = get_tree_contributions(model)
    tree_columns = [
        outputs.alias("tree_predictions"),
        lit(weights).cast("array<double>").alias("tree_weights"),
    ]
    return model.transform(test).select(
        "id", TOTAL, *tree_columns, col("prediction").alias("predicted_total")
    )


def ordinal_classifiers(
    spark: SparkSession, data_dir: str, *, bases: Mapping[str, Learner] | None = None
) -> DataFrame:
    """Predict holdout classes for each base learner, using one binary classifier per class boundary.

    ``bases`` accepts any named learners of ``sii`` that output probabilities.
    """
    common_params = {"features": FEATURES, "label": "sii"}
    bases = bases or {
        "logistic": Logistic(**common_params),
        "neighbours": Neighbours(**common_params),
        "forest": Forest(**common_params, trees=100, per_split="sqrt"),
        "adaptive": AdaptiveBoosting(**common_params, trees=50, depth=1, classify=True),
        "boosted": GradientBoosting(
            **common_params, trees=100, depth=3, rate=0.1, classify=True
        ),
    }
    train, test = _split_holdout(read_cohort(spark, data_dir, FEATURES, having=["sii"]))
    fitted = fit_models(
        {name: Ordinal(base, study.CLASSES) for name, base in bases.items()}, train
    )
    scored, outputs = fitted.member_outputs(test)
    base_outputs = array(
        *(
            struct(lit(name).alias("base"), array(*probs_above).alias("above"))
            for name, probs_above in outputs.items()
        )
    )
    scores = ordinal_scores([col("above")[boundary] for boundary in study.CLASSES[:-1]])
    long_df = scored.select("id", "sii", inline(base_outputs)).withColumn(
        "scores", scores
    )
    return long_df.select(
        "base",
        "id",
        "sii",
        "above",
        "scores",
        row_argmax("scores").alias("predicted_sii"),
    )


def bagged_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    base: Learner | None = None,
    members: int = 10,
    share: float = 0.1,
) -> DataFrame:
    """Predict holdout totals by averaging base models (linear by default) fitted on random samples."""
    train, test = _split_holdout(read_cohort(spark, data_dir, FEATURES, having=[TOTAL]))
    model = Bagging(
        base or Linear(features=FEATURES, label=TOTAL), members, share, study.SEED
    ).fit(train)
    return model.transform(test).selectExpr(
        "id", TOTAL, "member_predictions", "prediction AS predicted_total"
    )
