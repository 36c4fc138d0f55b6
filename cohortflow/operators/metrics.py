"""Evaluation metrics for predictions, computed for any number of groups at once.

Classification metrics first aggregate the rows to one count per group, true label and predicted label.
Rows where either label is null are ignored.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from cohortflow.functions.classes import round_to_class
from cohortflow.functions.columns import as_column
from cohortflow.operators.relational import filter_without_pushdown
from cohortflow.operators.stages import DataclassStage

# A metric takes (predictions, label column, prediction column, group columns) and returns a ``score`` per group.
Metric = Callable[[DataFrame, str, str, Sequence[str]], DataFrame]


def count_label_pairs(
    df: DataFrame,
    truth: Column | str,
    predicted: Column | str,
    by: Sequence[str] = (),
    *extra_aggs: Column,
) -> DataFrame:
    """Return the count ``n`` and any extra aggregates for each observed (``true_label``, ``predicted_label``) pair."""
    labelled = df.withColumns(
        {"true_label": as_column(truth), "predicted_label": as_column(predicted)}
    )
    non_null = filter_without_pushdown(
        labelled, expr("true_label IS NOT NULL AND predicted_label IS NOT NULL")
    )
    return non_null.groupBy(*by, "true_label", "predicted_label").agg(
        count("*").alias("n"), *extra_aggs
    )


def _observed_labels() -> Column:
    return sort_array(
        array_union(collect_set("true_label"), collect_set("predicted_label"))
    )


def kappa_from_pairs(
    pair_counts: DataFrame, by: Sequence[str] = (), labels: Sequence[int] | None = None
) -> DataFrame:
    """Compute quadratic weighted ``kappa`` (Cohen, 1968) per group, or null if the expected disagreement is zero.

    Disagreement is the distance between positions in ``labels``, which defaults to the group's sorted observed labels.
    """
    pair_counts = pair_counts.where("n > 0")
    if labels is None:
        cells = collect_list(struct("true_label", "predicted_label", "n"))
        grouped = pair_counts.groupBy(*by).agg(
            _observed_labels().alias("labels"), cells.alias("cells")
        )
        pair_counts = grouped.select(*by, "labels", inline("cells"))
    else:
        pair_counts = pair_counts.withColumn("labels", lit(list(labels)))
    indexed = pair_counts.selectExpr(
        *by,
        "double(n) AS n",
        "array_position(labels, true_label) - 1 AS i",
        "array_position(labels, predicted_label) - 1 AS j",
    ).where("i >= 0 AND j >= 0")
    expected_sql = (
        "sum(n * i * i) + sum(n * j * j) - 2 * sum(n * i) * sum(n * j) / sum(n)"
    )
    return indexed.groupBy(*by).agg(
        expr(f"1 - try_divide(sum(n * (i - j) * (i - j)), {expected_sql}) AS kappa")
    )


def compute_agreement_metrics(
    df: DataFrame,
    truth: Column | str,
    predicted: Column | str,
    by: Sequence[str],
    weight: Column | None = None,
    tolerance: float = 1,
) -> DataFrame:
    """Compute ``n``, ``kappa``, and overall, within-tolerance, balanced and weighted accuracy per group."""
    pair_counts = count_label_pairs(
        df,
        truth,
        predicted,
        by,
        F.sum(lit(1) if weight is None else weight).alias("weight"),
    )
    is_correct = "true_label = predicted_label"
    class_counts = pair_counts.groupBy(*by, "true_label").agg(
        F.sum("n").alias("n"),
        F.sum("weight").alias("weight"),
        expr(f"sum(if({is_correct}, n, 0)) AS hits"),
        expr(f"sum(if({is_correct}, weight, 0)) AS weighted_hits"),
        expr(
            f"sum(if(abs(true_label - predicted_label) <= {tolerance}, n, 0)) AS near"
        ),
    )
    accuracies = class_counts.groupBy(*by).agg(
        F.sum("n").alias("n"),
        expr("sum(hits) / sum(n) AS accuracy"),
        expr("sum(near) / sum(n) AS within_tolerance"),
        expr("avg(hits / n) AS balanced_accuracy"),
        expr("try_divide(sum(weighted_hits), sum(weight)) AS weighted_accuracy"),
    )
    combined = accuracies.unionByName(
        kappa_from_pairs(pair_counts, by), allowMissingColumns=True
    )
    metric_names = [
        "n",
        "kappa",
        "accuracy",
        "within_tolerance",
        "balanced_accuracy",
        "weighted_accuracy",
    ]
    return combined.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in metric_names)
    )


def build_confusion_matrix(
    pair_counts: DataFrame,
    true_labels: Sequence[int] | None = None,
    predicted_labels: Sequence[int] | None = None,
) -> DataFrame:
    """Build a confusion matrix including zero-count cells. Each axis defaults to all labels seen in either column."""
    cell_key = struct(
        col("true_label").cast("long").alias("row"),
        col("predicted_label").cast("long").alias("column"),
    )
    counts = map_from_entries(collect_list(struct(cell_key, "n")))
    grid = pair_counts.agg(_observed_labels().alias("labels"), counts.alias("counts"))
    for name, labels in (
        ("true_label", true_labels),
        ("predicted_label", predicted_labels),
    ):
        grid = grid.withColumn(
            name, explode("labels" if labels is None else lit(list(labels)))
        )
    return grid.select(
        "true_label",
        "predicted_label",
        coalesce(try_element_at("counts", cell_key), lit(0)).alias("n"),
    )


def with_signed_errors(confusion_matrix: DataFrame) -> DataFrame:
    """Add each cell's ``signed_error`` and ``error_rows``, the total count across all cells with the same error."""
    with_errors = confusion_matrix.withColumn(
        "signed_error", col("predicted_label") - col("true_label")
    )
    return with_errors.withColumn(
        "error_rows", F.sum("n").over(Window.partitionBy("signed_error"))
    )


def class_report(pair_counts: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per ``label``, plus ``macro`` and ``weighted`` averages.

    Undefined scores are reported as 0.
    """
    label_counts = pair_counts.selectExpr(
        "stack(2, array(true_label, predicted_label)[0], n, 0L, if(true_label = predicted_label, n, 0),"
        " array(true_label, predicted_label)[1], 0L, n, 0L) AS (label, support, predictions, hits)"
    )
    label_scores = label_counts.groupBy("label").agg(
        expr("coalesce(try_divide(sum(hits), sum(predictions)), 0) AS precision_score"),
        expr("coalesce(try_divide(sum(hits), sum(support)), 0) AS recall_score"),
        expr(
            "coalesce(try_divide(2 * sum(hits), sum(predictions) + sum(support)), 0) AS f1_score"
        ),
        F.sum("support").alias("support"),
    )
    report_rows = label_scores.selectExpr(
        "*",
        "stack(3, string(label), 1L, 'macro', 1L, 'weighted', support) AS (line, weight)",
    )
    weighted_means = [
        expr(f"sum(weight * {name}) / sum(weight) AS {name}")
        for name in ("precision_score", "recall_score", "f1_score")
    ]
    return report_rows.groupBy(col("line").alias("label")).agg(
        *weighted_means, F.sum("support").alias("support")
    )


def regression_errors(
    df: DataFrame, truth: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mse``, ``rmse`` and ``r2`` per group. ``r2`` is null if the target is constant."""
    mse = avg(F.pow(as_column(truth) - as_column(predicted), 2))
    target = when(as_column(predicted).isNotNull(), as_column(truth))
    r2 = when(F.min(target) < F.max(target), 1 - try_divide(mse, var_pop(target)))
    return df.groupBy(*by).agg(
        count(target).alias("n"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        r2.alias("r2"),
    )


def r_squared(
    df: DataFrame, truth: str, predicted: str, by: Sequence[str]
) -> DataFrame:
    """Score predicted totals by R-squared, the fraction of target variance explained by the predictions."""
    return regression_errors(df, truth, predicted, by).select(
        *by, col("r2").alias("score")
    )


def nearest_class_kappa(
    df: DataFrame, truth: str, predicted: str, by: Sequence[str]
) -> DataFrame:
    """Score class predictions by quadratic weighted kappa after rounding each to the nearest class."""
    return kappa_from_pairs(
        count_label_pairs(df, truth, round_to_class(predicted), by), by
    ).withColumnRenamed("kappa", "score")


@dataclass(eq=False)
class MetricEvaluator(DataclassStage, Evaluator):
    """Wraps a ``Metric`` as an evaluator for MLlib's ``CrossValidator``. Higher scores are better."""

    metric: Metric
    truth: str
    predicted: str = "prediction"

    def _evaluate(self, dataset: DataFrame) -> float:
        score = self.metric(dataset, self.truth, self.predicted, []).first().score
        return float("nan") if score is None else score
