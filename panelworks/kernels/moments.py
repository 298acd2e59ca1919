"""Sums and cross-product sums over a batch of points."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from panelworks.kernels.arrays import matrix


def partial_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's Gram matrix X'X in row-major order, where X is a column of ones plus the vectors."""
    for batch in batches:
        design_matrix = np.insert(matrix(batch, "vector"), 0, 1.0, axis=1)
        products = (design_matrix.T @ design_matrix).ravel()
        yield pa.record_batch({"entry": np.arange(len(products)), "product": products})
