"""Pairwise correlation of the time series in one tile of an aggregate's members."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelworks.kernels.arrays import column, matrix

_PAIRS_PER_BATCH = 20_000


def correlate_tile(tile: pa.Table) -> pa.Table:
    """Correlate pairs from the tile's two blocks, skipping those that share an earlier aggregate."""
    tile = tile.sort_by("geo")
    block = column(tile, "block")
    series = matrix(tile, "observed")
    block_masks = [block == tile[name][0].as_py() for name in ("block_a", "block_b")]
    a, b = np.nonzero(
        np.triu(np.outer(*block_masks), 1) & ~_have_common_item(tile["earlier"])
    )
    batches = np.array_split(np.arange(len(a)), 1 + len(a) // _PAIRS_PER_BATCH)
    n, r = map(
        np.concatenate,
        zip(*[_pearson(series[a[idx]], series[b[idx]]) for idx in batches]),
    )
    geo_columns = {"geo_a": tile["geo"].take(a), "geo_b": tile["geo"].take(b)}
    return pa.table(geo_columns | {"n_years": n, "r": pa.array(r, mask=np.isnan(r))})


def _have_common_item(item_lists: pa.ChunkedArray) -> np.ndarray:
    item_lists = item_lists.combine_chunks()
    items = item_lists.flatten().dictionary_encode()
    membership = np.zeros((len(item_lists), len(items.dictionary)), np.float32)
    membership[
        pc.list_parent_indices(item_lists).to_numpy(), items.indices.to_numpy()
    ] = 1
    return membership @ membership.T > 0


def _pearson(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's shared-year count and Pearson's r over those years (NaN if either is constant)."""
    shared = ~np.isnan(a + b)
    n = shared.sum(axis=1)
    first = shared.argmax(axis=1, keepdims=True)
    # Subtract the value in the first shared year so that a constant series is exactly 0 throughout.
    a, b = (
        np.where(shared, x - np.take_along_axis(x, first, axis=1), 0) for x in (a, b)
    )
    aa, bb, ab = (
        n * (x * y).sum(axis=1) - x.sum(axis=1) * y.sum(axis=1)
        for x, y in [(a, a), (b, b), (a, b)]
    )
    return n, ab / np.sqrt(np.where(aa * bb > 0, aa * bb, np.nan))
