"""Conversions between scores and ordinal classes."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import array, ceil, greatest, lit, rint, when

from cohortflow.functions.columns import as_column


def digitize(
    score: Column | str, edges: Sequence[float], *, clip: bool = False
) -> Column:
    """Return the score's bin index: the number of edges at or below it, minus 1.

    Out-of-range scores get -1 or ``len(edges) - 1``, unless ``clip`` clamps them to the nearest valid bin.
    """
    score = as_column(score)
    bin_index = sum((score >= edge).cast("int") for edge in edges) - 1
    max_index = len(edges) - 2
    return (
        when(bin_index < 0, 0)
        .when(bin_index > max_index, max_index)
        .otherwise(bin_index)
        if clip
        else bin_index
    )


def cut(score: Column | str, edges: Sequence[float]) -> Column:
    """Return the index of the left-closed bin containing the score, or null if it is out of range."""
    score = as_column(score)
    return when((score >= edges[0]) & (score < edges[-1]), digitize(score, edges))


def round_to_class(score: Column | str) -> Column:
    """Round the score to the nearest integer class (half to even), without clipping."""
    return rint(as_column(score)).cast("long")


def class_to_midpoint(label: Column | str, num_classes: int) -> Column:
    """Map a class label to the midpoint of its equal-width bin in [0, 1]."""
    return (as_column(label) + 0.5) / num_classes


def score_to_class(score: Column | str, num_classes: int) -> Column:
    """Map a score to its equal-width bin in [0, 1], or -1 if out of range. Boundary values take the lower class."""
    score = as_column(score)
    class_index = greatest(ceil(score * num_classes) - 1, lit(0))
    return (
        when(score.between(0, 1), class_index).when(score.isNotNull(), -1).cast("int")
    )


def ordinal_scores(
    exceedance_probs: Sequence[Column], rule: str = "difference"
) -> Column:
    """Compute per-class scores from the probabilities of exceeding each class boundary (Frank and Hall, 2001).

    A middle class is scored by the ``difference`` of its two boundary probabilities, which can be negative,
    or by the ``product`` of the probabilities of exceeding the lower boundary and not exceeding the upper.
    """
    if rule not in ("difference", "product"):
        raise ValueError(f"Unknown rule {rule!r}; use 'difference' or 'product'.")
    middle_scores = [
        low - high if rule == "difference" else low * (1 - high)
        for low, high in pairwise(exceedance_probs)
    ]
    return array(1 - exceedance_probs[0], *middle_scores, exceedance_probs[-1])
