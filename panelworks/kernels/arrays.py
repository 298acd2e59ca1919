"""Conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def column(batch: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def matrix(batch: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a column of equal-length lists to a 2-D array with one row per list."""
    values = pc.list_flatten(batch.column(name)).to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1)


def lists(values: np.ndarray) -> pa.ListArray:
    """Convert a 2-D array to an Arrow list array with one list per row."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def table(names: str, chunks: list[tuple[np.ndarray, ...]]) -> pa.Table:
    """Concatenate chunks of one array per column into a table. ``names`` is space-separated."""
    return pa.table(
        [np.concatenate(arrays) for arrays in zip(*chunks)], names=names.split()
    )


def deduplicate_by_key(batch: pa.RecordBatch, key_col: str) -> pa.RecordBatch:
    """Keep the first row for each value of a numeric key column."""
    return batch.take(np.unique(column(batch, key_col), return_index=True)[1])


def group_equal_rows(
    code_arrays: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by zero-based codes. Return each group's first row and each row's group index."""
    composite_key, cardinality = 0, 1
    for codes in code_arrays:
        n_codes = int(codes.max(initial=0)) + 1
        if cardinality * n_codes >= 2**63:
            composite_key = np.unique(composite_key, return_inverse=True)[1]
            cardinality = len(codes)
        composite_key = composite_key * n_codes + codes
        cardinality = cardinality * n_codes
    downcast_key = composite_key.astype(np.min_scalar_type(cardinality - 1))
    return np.unique(downcast_key, return_index=True, return_inverse=True)[1:]
