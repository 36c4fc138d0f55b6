"""Single-feature polynomial regression: scaling, polynomial expansion and a linear model, fitted as one pipeline."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortflow.functions.columns import melt
from cohortflow.models.linear import LinearFit
from cohortflow.operators.encoding import Standardizer, polynomial_columns
from cohortflow.operators.stages import SQLProjection, group_lookup_sql
from cohortflow.operators.summaries import summarize
from cohortflow.selection.penalties import fit_lasso_path


@dataclass(frozen=True)
class PolynomialFit:
    """A linear fit (``line``) on the powers of a standardized feature. ``model`` adds a ``prediction`` column."""

    rows: int
    line: LinearFit
    mse: float
    model: PipelineModel


def fit_lasso_polynomials(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    degree: int,
    alphas: Sequence[float],
) -> Mapping[tuple[str, float], PolynomialFit]:
    """Fit a lasso polynomial per feature and alpha in two passes, skipping rows missing that feature or the target."""
    labelled_df = df.dropna(subset=target)
    scaler = Standardizer(features).fit(labelled_df)
    powers = polynomial_columns(["value"], degree)
    long_df = SQLProjection(powers).transform(
        melt(scaler.transform(labelled_df), features, [target])
    )
    feature_index_col = expr(
        group_lookup_sql(
            "column_name", {name: index for index, name in enumerate(features)}
        )
    )

    fits = {}
    descending_alphas = sorted(alphas, reverse=True)
    for index, summary in summarize(
        long_df, [*powers, target], feature_index_col
    ).items():
        feature = features[index]
        scaled = {f"{feature}_scaled": scaler.getOrDefault(scaler.expressions)[feature]}
        terms = polynomial_columns(list(scaled), degree)
        for alpha, linear_fit in zip(
            descending_alphas,
            fit_lasso_path(summary, list(powers), target, descending_alphas),
            strict=True,
        ):
            renamed_fit = linear_fit._replace(features=tuple(terms))
            pipeline = PipelineModel(
                [
                    SQLProjection(scaled),
                    SQLProjection(terms),
                    SQLProjection({"prediction": renamed_fit.sql()}),
                ]
            )
            fits[feature, alpha] = PolynomialFit(
                summary.count, renamed_fit, linear_fit.mse(summary, target), pipeline
            )
    return fits
