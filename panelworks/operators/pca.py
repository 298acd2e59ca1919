"""Principal component analysis (PCA) of a DataFrame of vectors."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, transform

from panelworks.functions import vectors
from panelworks.functions.numeric import TOLERANCE, snap_to_zero
from panelworks.kernels.moments import partial_products


@dataclass(frozen=True)
class PrincipalAxes:
    """The leading components, one per row of ``loadings``, in descending order of sample variance.

    A component that does not exist or has no variance is all zeros.
    """

    n_points: int
    mean: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    def scores(self) -> list[Column]:
        """Return the score of the ``vector`` column on each component."""
        return [
            vectors.dot("vector", vectors.vector_literal(axis))
            - float(axis @ self.mean)
            for axis in self.loadings
        ]

    def project(self) -> Column:
        """Return the scores as one array column, with near-zero values snapped to 0."""
        return transform(array(*self.scores()), lambda score: snap_to_zero(score))

    def share(self, variance: float) -> float | None:
        """Return the explained variance ratio over all components, not just the leading ones."""
        return float(variance / self.total_variance) if self.total_variance else None


def fit_pca(points_df: DataFrame, n_features: int, n_components: int) -> PrincipalAxes:
    """Fit PCA on the roughly centred ``vector`` column. A component's largest loading is positive.

    The covariance matrix is aggregated in one pass, and its size depends only on ``n_features``.
    MLlib's ``PCA`` takes three passes, and fails to converge after two fits start concurrently.
    """
    partials_df = points_df.select("vector").mapInArrow(
        partial_products, "entry long, product double"
    )
    products = np.zeros((n_features + 1, n_features + 1))
    for flat_index, product in partials_df.groupBy("entry").sum("product").collect():
        products.flat[flat_index] = product
    n_points = int(products[0, 0])
    sums = products[0, 1:]
    mean = sums / max(n_points, 1)
    covariance = (products[1:, 1:] - np.outer(sums, mean)) / max(n_points - 1, 1)

    loadings = np.zeros((n_components, n_features))
    variances = np.zeros(n_components)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    for i, variance, axis in zip(
        range(n_components), eigenvalues[::-1], eigenvectors.T[::-1]
    ):
        if variance > TOLERANCE:
            max_index = np.argmax(np.abs(axis) >= np.abs(axis).max() - TOLERANCE)
            loadings[i], variances[i] = axis * np.sign(axis[max_index]), variance
    return PrincipalAxes(n_points, mean, loadings, variances, float(covariance.trace()))
