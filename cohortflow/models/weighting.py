"""Row weighting, leaf value and stage update rules for each type of tree ensemble.

The state holds one value per tree and row. Splits are chosen from two sums, the weight and the weighted target; any
additional statistic only affects leaf values. A rule that is not ``weighted`` omits the weight, which is implicitly 1.
"""

import math

import numpy as np

from cohortflow.functions.hashing import mix64
from cohortflow.models.splitting import Bank

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])

# Ensemble weight of a tree with zero error, large enough to outvote all others.
_PERFECT_TREE_WEIGHT = 1000.0


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, default: float
) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full(numerator.shape, default),
        where=denominator > 1e-150,
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class Bootstrap:
    """Random forests (Breiman, 2001): a single stage in which each tree uses Poisson bootstrap row weights."""

    bagged = True
    reviews = False
    weighted = True

    @staticmethod
    def start(group: Bank, draws: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            _POISSON_CDF, mix64(group.seed[:, None], draws) / 2.0**64
        ).astype(np.uint8)

    @staticmethod
    def statistics(state: np.ndarray, label: np.ndarray, baseline: float) -> tuple:
        return state.astype(float, copy=False), state * label

    @staticmethod
    def node_value(sums: np.ndarray, baseline: float) -> np.ndarray:
        return _safe_divide(sums[1], sums[0], baseline)

    @staticmethod
    def judge(
        group: Bank, error_stats: np.ndarray | None, stage: int
    ) -> tuple[np.ndarray | float, bool]:
        """Return the ensemble weights of the stage's trees and whether to continue training."""
        return group.rate, True


class ClassBootstrap(Bootstrap):
    """Random forest classifier. Per-class squared errors sum to Gini impurity; leaves predict the weighted majority."""

    @staticmethod
    def statistics(state, label, baseline):
        return np.broadcast_arrays(state.astype(float), label)

    @staticmethod
    def node_value(sums, baseline):
        return sums[1:].argmax(axis=0)


class SquaredLoss(Bootstrap):
    """Gradient boosting (Friedman, 2001): the state is the cumulative tree output that is added to the label mean."""

    bagged = False
    weighted = False

    @staticmethod
    def start(group, draws):
        return np.zeros((len(group.seed), len(draws)))

    @staticmethod
    def statistics(state, label, baseline):
        return (label - baseline - state,)

    @staticmethod
    def node_value(sums, baseline):
        return _safe_divide(sums[1], sums[0], 0.0)

    @staticmethod
    def advance(
        group: Bank,
        state: np.ndarray,
        label: np.ndarray,
        outputs: np.ndarray,
        error_stats,
    ) -> np.ndarray:
        return state + group.rate[:, None] * outputs

    @staticmethod
    def prediction(cumulative_output: np.ndarray, baseline: float) -> np.ndarray:
        return baseline + cumulative_output


class LogLoss(SquaredLoss):
    """Gradient boosting on the log odds of the positive class, with one Newton step per leaf."""

    @classmethod
    def statistics(cls, state, label, baseline):
        probability = cls.prediction(state.astype(float), baseline)
        return label - probability, probability * (1 - probability)

    @staticmethod
    def node_value(sums, baseline):
        return _safe_divide(sums[1], np.where(sums[2] > 1e-12, sums[2], 0.0), 0.0)

    @staticmethod
    def prediction(cumulative_output, baseline):
        if baseline in (0, 1):
            return np.full(cumulative_output.shape, baseline)
        return sigmoid(math.log(baseline / (1 - baseline)) + cumulative_output)


class AdaBoostR2(Bootstrap):
    """AdaBoost.R2 with linear loss (Drucker, 1997): the state is the row weight. Each tree group holds one tree."""

    bagged = False
    reviews = True

    @staticmethod
    def start(group, draws):
        return np.ones((len(group.seed), len(draws)))

    @staticmethod
    def judge(group, error_stats, stage):
        _, weight, error, max_error = error_stats[:, 0]
        if error <= 1e-12 * weight:
            return _PERFECT_TREE_WEIGHT, False
        loss = error / weight / max_error
        if loss >= 0.5 - 1e-12:
            return float(stage == 1), False
        return math.log((1 - loss) / loss), True

    @staticmethod
    def advance(group, state, label, outputs, error_stats):
        num_rows, weight, error, max_error = error_stats[:, 0]
        loss = error / weight / max_error
        return (
            state
            * (num_rows / weight)
            * (loss / (1 - loss)) ** (1 - np.abs(outputs - label) / max_error)
        )


class AdaBoostSAMME(AdaBoostR2):
    """Two-class SAMME (Zhu et al., 2009): the same reweighting as AdaBoost.R2, with leaves that predict 0 or 1."""

    @staticmethod
    def node_value(sums, baseline):
        return _safe_divide(sums[1], sums[0], baseline) > 0.5
