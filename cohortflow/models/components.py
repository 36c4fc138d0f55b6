"""PCA on standardized columns and principal component regression, computed from summary statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cohortflow.models.linear import LinearFit, fit_intercept, ridge_slopes
from cohortflow.operators.stages import SQLProjection
from cohortflow.operators.summaries import Summary


@dataclass(frozen=True)
class PrincipalComponents:
    """The top principal components, one per row of ``weights``, signed so the largest-magnitude entry is positive."""

    rows: Summary
    features: tuple[str, ...]
    weights: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, summary: Summary, features: Sequence[str], num_components: int
    ) -> "PrincipalComponents":
        """Decompose the sample covariance of complete rows, scaling features by their population standard deviation."""
        _, singular_values, components = np.linalg.svd(
            summary.centred(features) / summary.scales(features), full_matrices=False
        )
        largest = np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
        eigenvalues = np.square(singular_values) / (summary.count - 1)
        return cls(
            summary,
            tuple(features),
            (components * np.sign(largest))[:num_components],
            eigenvalues[:num_components],
            eigenvalues.sum(),
        )

    @property
    def loadings(self) -> np.ndarray:
        return self.weights * np.sqrt(self.eigenvalues)[:, None]

    def projection(self) -> SQLProjection:
        """Return a stage that adds the component score columns ``pc1``, ``pc2`` and so on."""
        means = self.rows.means(self.features)
        linear_fits = [
            LinearFit(self.features, float(-means @ coefs), coefs)
            for coefs in self._slopes()
        ]
        return SQLProjection(
            {
                f"pc{index}": linear_fit.sql()
                for index, linear_fit in enumerate(linear_fits, 1)
            }
        )

    def regress(self, target: str) -> LinearFit:
        """Fit ``target`` on the component scores by least squares, expressed in terms of the original features."""
        scores = self.rows.centred(self.features) @ self._slopes().T
        score_coefs = ridge_slopes(scores, self.rows.centred([target])[:, 0])
        return fit_intercept(
            self.rows, self.features, target, score_coefs @ self._slopes()
        )

    def _slopes(self) -> np.ndarray:
        return self.weights / self.rows.scales(self.features)
