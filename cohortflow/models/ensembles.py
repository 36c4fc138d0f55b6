"""Random forest, gradient boosting and AdaBoost learners that share data passes and fitted trees.

Candidates that differ only in their number of trees use a prefix of one ensemble. Shallow forests are also shared
across ``depth`` and ``min_split``, since a smaller tree is a pruned version of a larger one. For a deep forest, a fit
holds only the top levels in memory; the lower levels are stored in a table (see ``subtrees``). A large boosting grid
is stored in files (see ``tree_files``).
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    zip_with,
)

from cohortflow.functions.columns import to_double_array
from cohortflow.functions.hashing import seeded_uniform
from cohortflow.models import subtrees, weighting
from cohortflow.models.binning import compute_bin_edges, bin_features, feature_quantiles
from cohortflow.models.learner import (
    FittedModels,
    Learner,
    Tables,
    get_input_columns,
    training_blocks,
)
from cohortflow.models.splitting import LEAF, UNLIMITED, Bank, Trees
from cohortflow.models.tree_files import FiledTrees, read_trees
from cohortflow.models.trees import grow
from cohortflow.operators import statistics
from cohortflow.operators.matrices import map_rows, group_indices_by_label, to_matrix
from cohortflow.runtime import TaskLibrary, checkpoint, collect_small, run_concurrently

TREES_PER_BANK = 16
# A task assigns a block's rows to nodes in all trees of a bank (a Bank) at once, so a deep forest on more rows
# than this uses smaller banks.
MANY_ROWS, TREES_PER_SMALL_BANK = 50_000, 4
SCORED_CELLS = 100_000
BATCHES_PER_BLOCK = 5

_NODE_COLUMNS = {
    "feature": "i2",
    "cut": "i2",
    "left": "i4",
    "value": "f8",
    "gain": "f4",
    "subtree": "i8",
    "rows": "i4",
}
_VISIT_SCHEMA = (
    "_row long, tree long, value double, parcel long, slot long, bins array<short>"
)


class _TreeSequence(NamedTuple):
    """Settings for a sequence of trees, one per stage. Sequences that match up to ``stages`` can share a bank."""

    rule: type
    depth: int
    per_split: int
    stages: int
    seed: int
    min_leaf: float = 0.0
    min_split: int = 2
    rate: float = 1.0


class _Ensemble(NamedTuple):
    """One part's trees, which learners may share, with the label mean, bin edges and optional subtree table."""

    trees: Trees | FiledTrees
    baseline: float
    edges: Sequence[np.ndarray]
    subtrees: DataFrame | None = None


class _FitSpec(NamedTuple):
    features: Sequence[str]
    parts: Mapping[int, _Ensemble]
    # Factory that takes the trees and baseline and returns a function from leaf indices to predictions.
    reader: Callable
    # For a forest, the equivalent SQL aggregate over the ``value`` of each ``tree``, without its FILTER clause.
    verdict: str
    trees: int


@dataclass(eq=False, kw_only=True)
class _TreeLearner(Learner):
    """Base tree learner. Splits use at most ``bins`` bins per feature, computed from all training rows of each part."""

    trees: int = 100
    depth: int | None = 3
    bins: int = 32
    seed: int = 0

    classes = 0

    def _shared_by(self) -> tuple:
        """Return the key on which learners with the same class, features and label share their trees."""
        raise NotImplementedError

    def _lanes(self, trees: int, depth: int) -> list[_TreeSequence]:
        """Return the tree sequences to train for an ensemble of this type and the given size."""
        raise NotImplementedError

    def _reader(self) -> Callable:
        raise NotImplementedError

    def _as_fit(
        self, features: Sequence[str], parts: Mapping[int, _Ensemble]
    ) -> _FitSpec:
        return _FitSpec(
            features,
            parts,
            self._reader(),
            "mode(value, true)" if self.classes else "avg(value)",
            self.trees,
        )

    @staticmethod
    def fit_together(
        learners: Sequence["_TreeLearner"], rows: DataFrame
    ) -> list[_FitSpec]:
        features, labels = get_input_columns(learners)
        label_stats = partial(
            statistics.column_stats,
            rows,
            labels,
            "_part",
            n="count(*)",
            mean=statistics.MEAN_SQL,
        )
        feature_stats = partial(feature_quantiles, rows, features, "_part")
        stats, quantiles = run_concurrently(
            rows.sparkSession, [label_stats, feature_stats]
        )
        sizes = {part: part_stats.n for (part, _), part_stats in sorted(stats.items())}
        baselines = {
            part: np.array([stats[part, name].mean for name in labels])
            for part in sizes
        }
        ensembles = {}
        for bins in {learner.bins for learner in learners} if sizes else ():
            edges = {
                part: [compute_bin_edges(values, bins) for values in quantiles[part]]
                for part in sizes
            }
            matching_learners = [
                learner for learner in learners if learner.bins == bins
            ]
            ensembles |= _fit_ensembles(
                matching_learners, rows, features, labels, sizes, baselines, edges
            )
        return [
            learner._as_fit(features, ensembles.get(learner, {}))
            for learner in learners
        ]

    @staticmethod
    def score_together(
        fits: Sequence[_FitSpec], rows: DataFrame, output: str
    ) -> DataFrame:
        shallow_col = _build_prediction_column(
            [fit._replace(parts={}) if _is_deep(fit) else fit for fit in fits],
            len(fits),
            "_part",
        )
        if not any(map(_is_deep, fits)):
            return rows.withColumn(output, shallow_col)
        indexed_df = checkpoint(
            rows.withColumns(
                {output: shallow_col, "_row": monotonically_increasing_id()}
            )
        )
        scored_df = indexed_df.join(
            _predict_deep_forests(fits, indexed_df), "_row", "left"
        )
        merged_col = zip_with(
            output,
            coalesce("_verdicts", output),
            lambda shallow, deep: coalesce(shallow, deep),
        )
        return scored_df.withColumn(output, merged_col).drop("_row", "_verdicts")

    def to_tables(self, fit: _FitSpec, part: int) -> Tables:
        if part not in fit.parts:
            return {}
        shared_trees, baseline, edges, subtrees_df = fit.parts[part]
        trees = _ensure_loaded(shared_trees).only(slice(self.trees)).compact()
        return {
            "nodes": pa.table(
                {
                    name: getattr(trees, name).astype(dtype)
                    for name, dtype in _NODE_COLUMNS.items()
                }
            ),
            "trees": pa.table(
                {
                    "root": trees.root,
                    "say": trees.say,
                    "baseline": np.full(len(trees.say), baseline),
                }
            ),
            "edges": pa.table(
                {
                    "feature": fit.features,
                    "edges": pa.array(edges, pa.list_(pa.float64())),
                }
            ),
        } | (
            {}
            if subtrees_df is None
            else {"subtrees": subtrees.filter_reachable_subtrees(trees, subtrees_df)}
        )

    def from_tables(self, tables: Tables) -> _FitSpec:
        if not tables:
            return self._as_fit(self.features, {})
        roots, weights, baseline = (
            column.to_numpy() for column in tables["trees"].columns
        )
        trees = Trees(
            *(tables["nodes"][name].to_numpy() for name in _NODE_COLUMNS),
            roots,
            weights,
        )
        features, edges = (column.to_pylist() for column in tables["edges"].columns)
        return self._as_fit(
            features,
            {0: _Ensemble(trees, float(baseline[0]), edges, tables.get("subtrees"))},
        )


@dataclass(eq=False, kw_only=True)
class Forest(_TreeLearner):
    """A random forest whose trees are fully grown unless ``depth`` is set.

    ``per_split`` is the number of candidate features per split: an integer, ``all``, ``third`` or ``sqrt``. Nodes with
    fewer than ``min_split`` distinct rows are never split. If ``classes`` is set, the label is a class index below
    that value, and the prediction is the class with the most votes, with ties going to the lower index.
    """

    depth: int | None = None
    per_split: int | str = "all"
    min_split: int = 2
    classes: int = 0

    @property
    def _is_deep(self) -> bool:
        return (self.depth or UNLIMITED) > subtrees.TOP_DEPTH

    def _shared_by(self):
        return (
            self.per_split,
            self.seed,
            self.classes,
            self._is_deep and (self.depth, self.min_split),
        )

    def _lanes(self, trees, depth):
        num_features = len(self.features)
        subset_sizes = {
            "all": num_features,
            "third": math.ceil(num_features / 3),
            "sqrt": math.isqrt(num_features),
        }
        per_split = (
            subset_sizes[self.per_split]
            if isinstance(self.per_split, str)
            else self.per_split
        )
        rule = weighting.ClassBootstrap if self.classes else weighting.Bootstrap
        make_sequence = partial(
            _TreeSequence,
            rule,
            depth,
            per_split,
            1,
            min_split=self.min_split if self._is_deep else 2,
        )
        return [make_sequence(self.seed << 32 | tree_idx) for tree_idx in range(trees)]

    def _reader(self):
        return partial(
            _make_forest_predictor,
            self.trees,
            self.depth or UNLIMITED,
            self.min_split,
            self.classes,
        )


@dataclass(eq=False, kw_only=True)
class GradientBoosting(_TreeLearner):
    """Gradient-boosted trees using squared error, or log loss on a binary label if ``classify`` is set.

    The prediction is initialized to the label mean. Every tree, including the first, adds ``rate`` times its leaf value.
    """

    rate: float = 0.1
    per_split: int | None = None
    min_leaf: int = 1
    min_split: int = 2
    classify: bool = False

    @property
    def _rule(self) -> type:
        return weighting.LogLoss if self.classify else weighting.SquaredLoss

    @property
    def _smallest_parent(self) -> int:
        return max(self.min_split, 2 * self.min_leaf)

    def _shared_by(self):
        return (
            self.classify,
            self.depth,
            self.rate,
            self.per_split,
            self.min_leaf,
            self._smallest_parent,
            self.seed,
        )

    def _lanes(self, trees, depth):
        per_split = self.per_split or len(self.features)
        return [
            _TreeSequence(
                self._rule,
                depth,
                per_split,
                trees,
                self.seed,
                self.min_leaf,
                self._smallest_parent,
                self.rate,
            )
        ]

    def _reader(self):
        return partial(_make_boosted_sum_predictor, self.trees, self._rule)


@dataclass(eq=False, kw_only=True)
class AdaptiveBoosting(_TreeLearner):
    """AdaBoost with up to ``trees`` trees, combined by weighted median, or by weighted vote if ``classify`` is set.

    The vote margin estimates the log odds (Friedman et al., 2000), so a sigmoid converts it to a probability.
    """

    trees: int = 50
    classify: bool = False

    def _shared_by(self):
        return self.classify, self.depth

    def _lanes(self, trees, depth):
        rule = weighting.AdaBoostSAMME if self.classify else weighting.AdaBoostR2
        return [_TreeSequence(rule, depth, len(self.features), trees, self.seed)]

    def _reader(self):
        return partial(
            (
                _make_weighted_vote_predictor
                if self.classify
                else _make_weighted_median_predictor
            ),
            self.trees,
        )


class TreeContributions(NamedTuple):
    """Array columns of a row's leaf index and leaf value in each tree, plus the tree weights and the label mean."""

    leaves: Column
    values: Column
    weights: list[float]
    mean: float | None


def get_tree_contributions(model: FittedModels) -> TreeContributions:
    """Return the per-tree breakdown of the prediction of a single boosted model or shallow forest."""
    fit = model.only_fit()
    if _is_deep(fit):
        raise ValueError(
            "A deep forest is not held whole, so it cannot be read tree by tree."
        )
    ensemble = fit.parts.get(model.part)
    weights, mean = (
        (_ensure_loaded(ensemble.trees).say.tolist(), float(ensemble.baseline))
        if ensemble
        else ([], None)
    )

    def build_column(extract):
        return _build_prediction_column(
            [fit._replace(reader=lambda trees, _: partial(extract, trees))],
            len(weights),
            lit(model.part),
        )

    leaves, values = build_column(lambda _, leaves: leaves.T), build_column(
        lambda trees, leaves: trees.value.take(leaves).T
    )
    return TreeContributions(leaves.cast("array<int>"), values, weights, mean)


def feature_importances(model: FittedModels) -> dict[str, float]:
    """Return each feature's share of a single tree model's squared error reduction; all 0 if there are no splits."""
    fit = model.only_fit()
    gains = np.zeros(len(fit.features))
    if ensemble := fit.parts.get(model.part):
        top_levels = _ensure_loaded(ensemble.trees).compact()
        np.add.at(gains, top_levels.feature, top_levels.gain)
        if ensemble.subtrees is not None:
            nodes_df = subtrees.filter_reachable_subtrees(
                top_levels, ensemble.subtrees
            ).select(inline(arrays_zip("feature", "gain")))
            for feature, gain in collect_small(nodes_df.groupBy("feature").sum("gain")):
                gains[feature] += gain
    return dict(zip(fit.features, (gains / (gains.sum() or 1)).tolist(), strict=True))


def _fit_ensembles(
    learners: Sequence[_TreeLearner],
    rows: DataFrame,
    features: list[str],
    labels: list[str],
    sizes: Mapping[int, int],
    baselines: Mapping[int, np.ndarray],
    edges: Mapping[int, list[np.ndarray]],
) -> dict[_TreeLearner, dict[int, _Ensemble]]:
    """Train the ensembles for learners with the same bins. Learners that share trees get the same mapping object."""

    def prepare_blocks(batches):
        for part, part_batches in groupby(
            sorted(batches, key=itemgetter(0)), itemgetter(0)
        ):
            for matrices in batched(
                map(itemgetter(1), part_batches), BATCHES_PER_BLOCK
            ):
                inputs, targets, draws = np.split(
                    np.concatenate(matrices), [len(features), -1], axis=1
                )
                yield part, (
                    bin_features(inputs, edges[part]),
                    targets.T.copy(),
                    (draws[:, 0] * 2**53).astype(np.uint64),
                )

    learner_groups = {}
    for learner in learners:
        learner_groups.setdefault(
            (
                type(learner),
                tuple(learner.features),
                learner.label,
                *learner._shared_by(),
            ),
            [],
        ).append(learner)
    banks, assignments = _assign_sequences_to_banks(
        list(learner_groups.values()), features, labels, max(sizes.values())
    )
    key = learners[0].key
    work_per_row = sum(len(bank.seed) * bank.per_split for bank in banks)
    training_df = rows.withColumn(
        "_draw", seeded_uniform("rows", key, to_double_array(features))
    )
    blocks = training_blocks(
        training_df, [*features, *labels, "_draw"], key, sizes, work_per_row, np.asarray
    )
    fitted_trees, subtrees_df = grow(
        rows.sparkSession, blocks.mapPartitions(prepare_blocks), banks, baselines, sizes
    )

    def select_bank_trees(part, positions):
        for bank_idx, bank_positions in groupby(positions, itemgetter(0)):
            trees = fitted_trees[part, bank_idx]
            sequence_ids = np.arange(len(trees.say)) % len(banks[bank_idx].seed)
            yield trees.only(
                np.isin(sequence_ids, [tree_idx for _, tree_idx in bank_positions])
                & (trees.say > 0)
            )

    def get_trees(part, positions):
        bank_idx, tree_idx = positions[0]
        if isinstance(fitted_trees[part, bank_idx], FiledTrees):
            return fitted_trees[part, bank_idx]._replace(
                chosen=slice(tree_idx, None, len(banks[bank_idx].seed))
            )
        return Trees.join([*select_bank_trees(part, positions)])

    ensembles = {}
    for group, positions in zip(learner_groups.values(), assignments):
        label_idx, table = labels.index(group[0].label), (
            subtrees_df if subtrees.is_deep_forest(banks[positions[0][0]]) else None
        )
        parts = {
            p: _Ensemble(
                get_trees(p, positions), baselines[p][label_idx], edges[p], table
            )
            for p in sizes
        }
        ensembles |= dict.fromkeys(group, parts)
    return ensembles


def _assign_sequences_to_banks(
    ensembles: list[list[_TreeLearner]],
    features: list[str],
    labels: list[str],
    rows: int,
) -> tuple[list[Bank], list]:
    """Return banks for parts of up to ``rows`` rows, and the (bank index, tree index) of each ensemble's sequences."""
    by_shape = {}
    for ensemble_idx, learners in enumerate(ensembles):
        first, depth = learners[0], max(
            learner.depth or UNLIMITED for learner in learners
        )
        columns = tuple(features.index(name) for name in first.features)
        label_idx = labels.index(first.label)
        for seq in first._lanes(max(learner.trees for learner in learners), depth):
            if seq.depth == UNLIMITED and not seq.rule.bagged:
                raise ValueError("Boosted trees need a depth.")
            sizes = (
                seq.depth,
                min(seq.per_split, len(columns)),
                seq.stages,
                first.bins,
                first.classes,
            )
            by_shape.setdefault((seq.rule, columns, label_idx, *sizes), []).append(
                (ensemble_idx, seq)
            )
    banks, assignments = [], [[] for _ in ensembles]
    for (rule, columns, label_idx, depth, *sizes), sequences in by_shape.items():
        use_small_banks = (
            rule.bagged and depth > subtrees.TOP_DEPTH and rows > MANY_ROWS
        )
        for batch in batched(
            sequences, TREES_PER_SMALL_BANK if use_small_banks else TREES_PER_BANK
        ):
            for tree_idx, (ensemble_idx, _) in enumerate(batch):
                assignments[ensemble_idx].append((len(banks), tree_idx))
            settings = zip(
                *((seq.seed, seq.min_leaf, seq.min_split, seq.rate) for _, seq in batch)
            )
            banks.append(
                Bank(
                    rule,
                    np.array(columns),
                    label_idx,
                    depth,
                    *sizes,
                    *map(np.array, settings),
                )
            )
    return banks, assignments


def _ensure_loaded(trees: Trees | FiledTrees, loader: Callable = read_trees) -> Trees:
    return trees.load(loader) if isinstance(trees, FiledTrees) else trees


def _build_prediction_column(
    fits: Sequence[_FitSpec], width: int, part: Column | str
) -> Column:
    """Build an array column of the fits' outputs, broadcasting per part only the data needed for prediction.

    Capturing a whole grid's trees in the closure would copy them several times while building the query plan.
    """
    fit_groups = {}
    by_part = {}
    sc = SparkContext.getOrCreate()
    for fit_idx, fit in enumerate(fits):
        fit_groups.setdefault(id(fit.parts), (fit.parts, {}))[1][fit_idx] = fit.reader
    for parts, factories in fit_groups.values():
        for part_id, (trees, baseline, edges, _) in parts.items():
            scoring_trees = (
                trees
                if isinstance(trees, FiledTrees)
                else trees._replace(gain=None, subtree=None)
            )
            by_part.setdefault(part_id, []).append(
                (scoring_trees, baseline, edges, factories)
            )
    predictors = {
        part_id: TaskLibrary(
            sc, {"predict": partial(_predict, ensembles, len(fits), width)}
        ).call("predict")
        for part_id, ensembles in by_part.items()
    }

    def predict(part_id, matrix):
        return predictors[part_id](matrix) if part_id in predictors else None

    return map_rows(predict, to_double_array(fits[0].features), width, part)


def _predict(
    ensembles: Sequence[tuple], fits: int, width: int, matrix: np.ndarray
) -> np.ndarray:
    """Traverse each shared ensemble once per batch of rows and compute every fit's output from the leaf indices."""
    outputs = np.full((len(matrix), fits, width // fits), np.nan)
    cached_loader = lru_cache(1)(read_trees)
    for tree_source, baseline, edges, factories in sorted(
        ensembles, key=lambda entry: getattr(entry[0], "paths", ())
    ):
        trees = _ensure_loaded(tree_source, cached_loader)
        predictors = {
            fit_idx: factory(trees, baseline) for fit_idx, factory in factories.items()
        }
        batch_size = max(SCORED_CELLS // len(trees.say), 1)
        for rows in (
            slice(start, start + batch_size)
            for start in range(0, len(matrix), batch_size)
        ):
            leaves = trees.descend(bin_features(matrix[rows], edges))
            for fit_idx, predict in predictors.items():
                outputs[rows, fit_idx] = predict(leaves).reshape(leaves.shape[1], -1)
    return outputs.reshape(len(matrix), width)


def _is_deep(fit: _FitSpec) -> bool:
    return any(ensemble.subtrees is not None for ensemble in fit.parts.values())


def _predict_deep_forests(fits: Sequence[_FitSpec], rows: DataFrame) -> DataFrame:
    """Return a ``_verdicts`` array of predictions per ``_row``, with null for fits that are not deep forests."""
    forests = list({id(fit.parts): fit.parts for fit in fits if _is_deep(fit)}.values())
    features_df = rows.select(
        "_row", "_part", to_double_array(fits[0].features).alias("point")
    )

    def get_leaf_values(forest_idx, parts):
        top_levels = {
            part: (ensemble.trees, ensemble.edges) for part, ensemble in parts.items()
        }
        visits_df = features_df.mapInArrow(
            partial(_traverse_top_levels, top_levels), _VISIT_SCHEMA
        )
        deep_df = subtrees.lookup_leaf_values(
            visits_df.where("parcel > 0").drop("value"),
            next(iter(parts.values())).subtrees,
        )
        return deep_df.union(
            visits_df.where("parcel = 0").select(*deep_df.columns)
        ).withColumn("forest", lit(forest_idx))

    def build_aggregate_sql(fit):
        forest_idx = list(map(id, forests)).index(id(fit.parts))
        return (
            f"{fit.verdict} FILTER (WHERE forest = {forest_idx} AND tree < {fit.trees})"
        )

    aggregates_sql = ", ".join(
        build_aggregate_sql(fit) if _is_deep(fit) else "NULL" for fit in fits
    )
    leaf_values_df = reduce(
        DataFrame.union, (get_leaf_values(*forest) for forest in enumerate(forests))
    )
    return leaf_values_df.groupBy("_row").agg(
        expr(f"array({aggregates_sql}) AS _verdicts")
    )


def _traverse_top_levels(
    tops: Mapping[int, tuple], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one record per row and tree: either a leaf value, or a subtree reference with the row's binned features."""
    for batch in batches:
        for part, indices in group_indices_by_label(batch["_part"].to_numpy()):
            if part not in tops:
                continue
            trees, edges = tops[part]
            chunk_size = max(SCORED_CELLS // len(trees.say), 1)
            for chunk in (
                batch.take(indices[start : start + chunk_size])
                for start in range(0, len(indices), chunk_size)
            ):
                bins = bin_features(to_matrix(chunk["point"]), edges)
                leaves = trees.descend(bins).ravel()
                tree_idx, row_idx = np.divmod(np.arange(len(leaves)), len(chunk))
                bin_lists = pa.FixedSizeListArray.from_arrays(
                    bins.T[row_idx].ravel(), len(bins)
                ).cast(pa.list_(pa.int16()))
                columns = [
                    chunk["_row"].take(row_idx),
                    tree_idx,
                    trees.value[leaves],
                    *subtrees.decode_subtree_id(trees.subtree[leaves]),
                ]
                yield pa.record_batch(
                    [*columns, bin_lists],
                    ["_row", "tree", "value", "parcel", "slot", "bins"],
                )


def _make_forest_predictor(
    count: int, depth: int, min_split: int, classes: int, trees: Trees, baseline: float
) -> Callable:
    """Build a predictor pruned to ``depth`` and ``min_split``: descendants of a pruned node inherit its value."""
    value = trees.value.copy()
    for level, nodes in enumerate(trees.only(slice(count)).levels()):
        pruned = nodes[
            (trees.cut[nodes] != LEAF)
            & ((trees.rows[nodes] < min_split) | (level >= depth))
        ]
        value[trees.left[pruned]] = value[trees.left[pruned] + 1] = value[pruned]
    if classes:
        return (
            lambda leaves: (value.take(leaves[:count, :, None]) == np.arange(classes))
            .sum(axis=0)
            .argmax(axis=1)
        )
    return lambda leaves: value.take(leaves[:count]).mean(axis=0)


def _make_boosted_sum_predictor(
    count: int, rule: type, trees: Trees, baseline: float
) -> Callable:
    return lambda leaves: rule.prediction(
        trees.say[:count] @ trees.value.take(leaves[:count]), baseline
    )


def _make_weighted_vote_predictor(
    count: int, trees: Trees, baseline: float
) -> Callable:
    return lambda leaves: weighting.sigmoid(
        trees.say[:count] @ (2 * trees.value.take(leaves[:count]) - 1)
    )


def _make_weighted_median_predictor(
    count: int, trees: Trees, baseline: float
) -> Callable:
    def predict(leaves):
        outputs = trees.value.take(leaves[:count])
        order = outputs.argsort(axis=0)
        cumulative_weights = trees.say[order].cumsum(axis=0)
        rows = np.arange(outputs.shape[1])
        return outputs[
            order[
                (cumulative_weights >= cumulative_weights[-1] / 2).argmax(axis=0), rows
            ],
            rows,
        ]

    return predict
