"""Impute missing values using constants, column statistics, group statistics or k-nearest neighbours."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    map_from_entries,
    struct,
)

from cohortflow.functions.columns import as_column, literal, melt, quote, with_sql
from cohortflow.functions.rowwise import null_count
from cohortflow.operators import statistics
from cohortflow.operators.neighbours import NeighbourSearch
from cohortflow.operators.relational import fill_nulls_from
from cohortflow.operators.stages import DataclassStage, SQLProjection, group_lookup_sql
from cohortflow.runtime import broadcast_if_small, collect_small


@dataclass(eq=False)
class SimpleImputer(DataclassStage, Estimator):
    """Imputes each listed column with its mean, exact median, most frequent value or a constant.

    All-null columns are filled with ``default`` if it is set, and otherwise remain null.
    """

    mean: Sequence[str] = ()
    median: Sequence[str] = ()
    most_frequent: Sequence[str] = ()
    constant: Mapping[str, float | str] = field(default_factory=dict)
    default: float | None = None

    def fill_values(self, dataset: DataFrame) -> dict[str, float | str | None]:
        """Compute the fill value for each column."""
        values = dict.fromkeys(
            [*self.mean, *self.median, *self.most_frequent], self.default
        ) | dict(self.constant)
        means = statistics.column_stats(dataset, self.mean, mean=statistics.MEAN_SQL)
        values.update((name, row.mean) for name, row in means.items())
        if self.median:
            medians_df = statistics.exact_quantiles(
                melt(dataset, self.median), ["column_name"], {"median": 0.5}
            )
            values.update(collect_small(medians_df))
        for name in self.most_frequent:
            values.update(
                collect_small(
                    statistics.most_frequent(melt(dataset, [name]), ["column_name"])
                )
            )
        return values

    def _fit(self, dataset: DataFrame) -> SQLProjection:
        values = self.fill_values(dataset)
        return SQLProjection(
            {
                name: f"coalesce({quote(name)}, {literal(value)})"
                for name, value in values.items()
            }
        )


@dataclass(eq=False)
class MeanImputer(DataclassStage, Estimator):
    """Imputes model features with their means (0 if undefined), computed separately for each fold in ``by``."""

    columns: Sequence[str]
    by: str | None = None

    def _fit(self, dataset: DataFrame) -> SQLProjection:
        means = {name: {} for name in self.columns}
        for row in statistics.column_stats(
            dataset, self.columns, self.by, mean=statistics.MEAN_SQL
        ).values():
            means[row.column_name][row[self.by] if self.by else None] = row.mean
        return SQLProjection(
            {
                name: f"coalesce({quote(name)}, {group_lookup_sql(self.by, means[name])}, 0D)"
                for name in means
            }
        )


@dataclass(eq=False)
class GroupImputer(DataclassStage, Estimator):
    """Imputes ``target`` with its group's ``mean`` or exact ``median``. Nulls in unseen groups remain null."""

    groups: Sequence[str]
    target: str
    statistic: str = "mean"
    output: str | None = None

    def _fit(self, dataset: DataFrame) -> "GroupImputerModel":
        if self.statistic not in ("mean", "median"):
            raise ValueError(
                f"Unknown statistic {self.statistic!r}; use 'mean' or 'median'."
            )
        if not dataset.where(null_count(self.groups) > 0).isEmpty():
            raise ValueError(
                f"Cannot learn group values: {', '.join(self.groups)} must not hold nulls."
            )
        long_df = melt(dataset, [self.target], self.groups)
        if self.statistic == "mean":
            fill_values_df = long_df.groupBy(*self.groups).agg(
                avg("value").alias("_fill")
            )
        else:
            fill_values_df = statistics.exact_quantiles(
                long_df, self.groups, {"_fill": 0.5}
            )
        return GroupImputerModel(self, broadcast_if_small(fill_values_df))


@dataclass(eq=False)
class GroupImputerModel(DataclassStage, Model):
    """Fitted group imputer. Fill values are stored in a DataFrame because group keys can have high cardinality."""

    settings: GroupImputer
    fills: DataFrame

    def _transform(self, dataset: DataFrame) -> DataFrame:
        target_column = self.settings.target
        output_column = self.settings.output or target_column
        joined_df = dataset.join(self.fills, list(self.settings.groups), "left")
        imputed_df = joined_df.withColumn(
            output_column, coalesce(as_column(target_column), "_fill")
        )
        return imputed_df.selectExpr(
            *map(quote, dict.fromkeys([*dataset.columns, output_column]))
        )


@dataclass(eq=False)
class NeighbourImputer(DataclassStage, Estimator):
    """Imputes missing values using k-nearest neighbours (Troyanskaya et al., 2001).

    Each null is replaced with the mean over the nearest training rows where that column is non-null, or with the
    column mean if there are no neighbours. Each block of columns is imputed independently. Distance is the mean
    squared difference over the block's columns and ``anchors`` that are non-null in both rows.
    """

    blocks: Sequence[Sequence[str]]
    anchors: Sequence[str] = ()
    standardize: bool = False
    search: NeighbourSearch = NeighbourSearch(5)
    key: str = "id"

    def _fit(self, dataset: DataFrame) -> "NeighbourImputerModel":
        columns = [*self.anchors, *(name for block in self.blocks for name in block)]
        stats = statistics.column_stats(
            dataset, columns, mean=statistics.MEAN_SQL, sd=statistics.POPULATION_SD_SQL
        )
        scales = {
            name: stats[name].sd or 1.0 if self.standardize else 1.0 for name in columns
        }
        return NeighbourImputerModel(
            self, dataset, {name: stats[name].mean for name in columns}, scales
        )


@dataclass(eq=False)
class NeighbourImputerModel(DataclassStage, Model):
    """Fitted KNN imputer. Holds the donor rows as a distributed DataFrame, plus their column means and scales."""

    settings: NeighbourImputer
    donors: DataFrame
    means: Mapping[str, float | None]
    scales: Mapping[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        blocks = self.settings.blocks
        key = self.settings.key
        block_width = max(map(len, blocks))
        incomplete_df = self._points(dataset, block_width).where("incomplete")
        neighbour_means_df = self.settings.search.column_means(
            incomplete_df, self._points(self.donors, block_width)
        )
        map_entry = struct(col("part") * block_width + col("place"), "mean")
        fill_values_df = neighbour_means_df.groupBy(col("key").alias(key)).agg(
            map_from_entries(collect_list(map_entry)).alias("_fills")
        )

        fill_exprs = {
            name: f"try_element_at(_fills, {block_idx * block_width + col_idx}) * {literal(self.scales[name])}"
            for block_idx, block in enumerate(blocks)
            for col_idx, name in enumerate(block)
        }
        imputed_df = fill_nulls_from(
            dataset, with_sql(fill_values_df, fill_exprs), key, list(fill_exprs)
        )
        return with_sql(
            imputed_df,
            {
                name: f"coalesce({quote(name)}, {literal(self.means[name])})"
                for name in fill_exprs
            },
        )

    def _points(self, df: DataFrame, block_width: int) -> DataFrame:
        """Build one feature vector per row and block. Shorter blocks are padded with nulls, which distances ignore."""

        def build_point_sql(block_idx, block):
            names = [
                *block,
                *[None] * (block_width - len(block)),
                *self.settings.anchors,
            ]
            values_sql = ", ".join(
                f"{quote(name)} / {literal(self.scales[name])}" if name else "NULL"
                for name in names
            )
            has_nulls_sql = " OR ".join(f"{quote(name)} IS NULL" for name in block)
            return f"struct({block_idx} AS part, array({values_sql}) AS point, {has_nulls_sql} AS incomplete)"

        points_sql = ", ".join(
            build_point_sql(block_idx, block)
            for block_idx, block in enumerate(self.settings.blocks)
        )
        return df.selectExpr(
            f"{quote(self.settings.key)} AS key", f"inline(array({points_sql}))"
        )
