"""Blocks of training rows covering consecutive slots, packed with each tree's bootstrap counts.

A tree samples the same slots at every level and in every replicate, so the counts are computed
once. Rows that fall into the same bins are then aggregated, for all trees at once, before any of
them is routed through a tree.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelworks.kernels.arrays import column, matrix
from panelworks.kernels.bags import BootstrapSampler

ROW_BLOCK_SCHEMA = "values binary, labels binary, bounds binary, times binary"

# Maximum rows per segment (see ``SampledRows.heaps``), segments per chunk and rows per chunk.
_HEAP_ROWS = 32
_CHUNK_HEAPS = 320
_CHUNK_ROWS = 2048


class SampledRows(NamedTuple):
    """The rows of a row block that were sampled in one replicate.

    The per-tree sample counts of row ``i`` are ``running[bounds[i + 1]] - running[bounds[i]]``.
    """

    values: np.ndarray
    labels: np.ndarray
    bounds: np.ndarray
    running: np.ndarray

    def heaps(self, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split each ``group`` of rows into segments and yield chunks of equal-length segments.

        Yields row indices shaped (length, segments) and sample counts shaped (length, segments, trees).
        """
        order = group.astype(np.min_scalar_type(group.max())).argsort(kind="stable")
        group_sizes = np.bincount(group)
        rank_in_group = np.arange(len(order)) - np.repeat(
            group_sizes.cumsum() - group_sizes, group_sizes
        )
        starts = np.flatnonzero(rank_in_group % _HEAP_ROWS == 0)
        lengths = np.diff(starts, append=len(order))
        for length in np.unique(lengths):
            segment_starts = starts[lengths == length]
            chunk_size = min(_CHUNK_HEAPS, _CHUNK_ROWS // length)
            for offset in range(0, len(segment_starts), chunk_size):
                rows = order[
                    segment_starts[offset : offset + chunk_size]
                    + np.arange(length)[:, None]
                ]
                counts = self.running.take(self.bounds[rows + 1], axis=0)
                counts -= self.running.take(self.bounds[rows], axis=0)
                yield rows, counts


def pack(rows: pa.Table, sampler: BootstrapSampler, n_trees: int) -> pa.Table:
    """Serialize rows with contiguous slot ranges into a single row block."""
    rows = rows.sort_by("first_slot")
    bounds = np.append(column(rows, "first_slot"), column(rows, "end_slot")[-1])
    counts = sampler.times_drawn(*_with_margin(bounds, sampler), n_trees)
    arrays = {
        "values": matrix(rows, "vector"),
        "labels": column(rows, "label"),
        "bounds": bounds,
    }
    packed = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table(
        packed | {"times": [pa.compress(counts.ravel(), "zstd", asbytes=True)]}
    )


def unpack_row_block(
    row_block: dict,
    sampler: BootstrapSampler,
    n_trees: int,
    replicate_ids: Sequence[int],
) -> Iterator[tuple[int, SampledRows]]:
    """Yield the index in ``replicate_ids`` and the sampled rows of each non-empty replicate."""
    labels = np.frombuffer(row_block["labels"])
    bounds = np.frombuffer(row_block["bounds"], np.int64)
    values = np.frombuffer(row_block["values"]).reshape(len(labels), -1)
    bounds_by_replicate = [
        sampler.moved(bounds, replicate_id) for replicate_id in replicate_ids
    ]
    start = min(b[0] for b in bounds_by_replicate)
    end = max(b[-1] for b in bounds_by_replicate)
    max_span = max(int(np.diff(b).max()) for b in bounds_by_replicate)

    def get_sample_counts() -> np.ndarray:
        low, high = _with_margin(bounds, sampler)
        if start < low or end > high:
            return sampler.times_drawn(start, end, n_trees)
        stored = pa.decompress(
            row_block["times"], (high - low) * n_trees, "zstd", asbytes=True
        )
        return np.frombuffer(stored, np.uint8).reshape(-1, n_trees)[
            start - low : end - low
        ]

    cumulative_counts = _prefix_sums(get_sample_counts(), max_span)
    for index, replicate_bounds in enumerate(bounds_by_replicate):
        if len(sampled := np.flatnonzero(np.diff(replicate_bounds))):
            sampled_bounds = (
                np.append(replicate_bounds[sampled], replicate_bounds[-1]) - start
            )
            yield index, SampledRows(
                values.take(sampled, axis=0),
                labels[sampled],
                sampled_bounds,
                cumulative_counts,
            )


def _with_margin(bounds: np.ndarray, sampler: BootstrapSampler) -> tuple[int, int]:
    """Return the stored slot range, padded each side by six standard deviations of a replicate's shift."""
    margin = 3 * math.isqrt(sampler.n_slots)
    return max(int(bounds[0]) - margin, 0), min(
        int(bounds[-1]) + margin, sampler.n_slots
    )


def _prefix_sums(times: np.ndarray, longest: int) -> np.ndarray:
    """Return the exclusive prefix sums of the rows, followed by the total.

    The sums may wrap around, but differences over up to ``longest`` rows are exact. Adding whole rows
    within blocks and then across blocks is several times faster than ``cumsum`` down the columns.
    """
    dtype = np.min_scalar_type(longest * int(times.max(initial=0)))
    n_rows = len(times) + 1
    block_size = math.isqrt(n_rows)
    sums = np.zeros((n_rows + -n_rows % block_size, times.shape[1]), dtype)
    sums[1:n_rows] = times
    blocks = sums.reshape(-1, block_size, times.shape[1])
    for i in range(1, block_size):
        blocks[:, i] += blocks[:, i - 1]
    blocks[1:] += blocks[:-1, -1].cumsum(axis=0, dtype=dtype)[:, None]
    return sums
