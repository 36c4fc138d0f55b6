"""Jobs that evaluate reported screen time and constant baselines as predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cohortflow import study
from cohortflow.functions.classes import round_to_class
from cohortflow.functions.rowwise import count_non_null
from cohortflow.models.baseline import Baseline
from cohortflow.operators import metrics
from cohortflow.operators.relational import union_tables
from cohortflow.runtime import checkpoint, run_concurrently
from cohortflow.sources.tables import read_cohort

LABELS = ["sii", "internet_hours"]


def _count_severity_screen_time_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_label_pairs(
        read_cohort(spark, data_dir, [], having=LABELS),
        "sii",
        round_to_class("internet_hours").cast("int"),
    )


def quadratic_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kappa and four accuracy metrics between screen time and severity class, per age and for ``all``."""
    cohort = read_cohort(spark, data_dir, ["age", *study.ITEMS], having=LABELS)
    grouped = cohort.withColumns(
        {
            "answers": count_non_null(study.ITEMS),
            "age_group": expr("explode(array(string(age), 'all'))"),
        }
    )
    scores = metrics.compute_agreement_metrics(
        grouped,
        "sii",
        round_to_class("internet_hours"),
        ["age_group"],
        weight=col("answers"),
    )
    return scores.withColumnRenamed("within_tolerance", "within_one")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of severity class against screen time, with the frequency of each signed error."""
    return metrics.with_signed_errors(
        metrics.build_confusion_matrix(
            _count_severity_screen_time_pairs(spark, data_dir)
        )
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 per severity class, with their averages, using screen time as the prediction."""
    return metrics.class_report(_count_severity_screen_time_pairs(spark, data_dir))


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE of constant baselines: the most frequent class, and the mean and median total score."""
    cohort = checkpoint(read_cohort(spark, data_dir, ["sii", "pciat_total"]))
    targets = {"mode": "sii", "mean": "pciat_total", "median": "pciat_total"}

    def evaluate(strategy, target):
        model = Baseline(target, strategy).fit(cohort)
        errors = metrics.regression_errors(
            model.transform(cohort), target, "prediction"
        )
        return model.transform(errors).select(
            lit(target).alias("target"), "n", "prediction", "mse"
        )

    return union_tables(
        dict(
            zip(
                targets,
                run_concurrently(
                    spark, [partial(evaluate, *item) for item in targets.items()]
                ),
            )
        ),
        "strategy",
    )
