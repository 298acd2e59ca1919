"""A distributed table of numeric rows with 64-bit keys, aggregated from and queried by text blocks.

The key space is range-partitioned into stripes. All data from one block to one stripe is shuffled
as a single packed row ``(stripe, block, keys, values)``, which is several times cheaper than one
Spark row per key. Hot keys are salted across lanes, so no task handles more than one lane's blocks.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, pmod, sequence, xxhash64

from panelworks.llm.frames import map_cogroups, map_groups, map_slices, materialize
from panelworks.llm.kernels import ragged

STRIPE_SCHEMA = "stripe long, keys binary, values binary"
MESSAGE_SCHEMA = f"block long, {STRIPE_SCHEMA}"

# Target number of keys per stripe (summed over all blocks), and of blocks per lane.
KEYS_PER_STRIPE = 1 << 18
LANE_BLOCKS = 1 << 16


class StripeLayout(NamedTuple):
    n_stripes: int
    n_lanes: int

    def lane(self) -> Column:
        return pmod(xxhash64("block"), lit(self.n_lanes))

    def messages(self, block: int, keys: np.ndarray, values: np.ndarray) -> dict:
        """Split a block's ascending ``keys`` and their rows of ``values`` into one message per stripe."""
        stripes = ((keys >> 32) * self.n_stripes >> 32).astype(np.int64)
        offsets = np.append(np.flatnonzero(ragged.run_start_mask(stripes)), len(keys))
        return pack(block, stripes[offsets[:-1]], keys, values, offsets)


def plan_stripe_layout(blocks: DataFrame) -> StripeLayout:
    """Choose the number of stripes and lanes from the ``(block, n_keys)`` rows of ``blocks``."""
    n_blocks, n_keys = blocks.select(count("*"), F.sum("n_keys")).first()
    n_tasks = blocks.sparkSession.sparkContext.defaultParallelism
    n_stripes = max(math.ceil((n_keys or 0) / KEYS_PER_STRIPE), n_tasks)
    return StripeLayout(n_stripes, max(math.ceil(n_blocks / LANE_BLOCKS), 1))


def pack(
    block: int,
    stripes: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
) -> dict:
    return {
        "block": np.full(len(stripes), block),
        "stripe": stripes,
        "keys": ragged.as_binary(keys, offsets),
        "values": ragged.as_binary(values.ravel(), offsets * values.shape[1]),
    }


def unpack_keys(rows: pa.Table) -> np.ndarray:
    return ragged.from_binary(rows["keys"], np.uint64)[0]


class RowType(NamedTuple):
    """The type of the value stored for each key: ``width`` numbers of one ``dtype``."""

    dtype: type
    width: int

    def values_of(self, rows: pa.Table) -> np.ndarray:
        return ragged.from_binary(rows["values"], self.dtype)[0].reshape(-1, self.width)

    def answered(self, responses: pa.Table, order: np.ndarray) -> np.ndarray:
        """Return a block's lookup results in original key order; ``order`` is the keys' argsort."""
        values = np.empty((len(order), self.width), self.dtype)
        offset = 0
        for response_idx in np.argsort(responses["stripe"].to_numpy()):
            stripe_values = self.values_of(responses.slice(response_idx, 1))
            values[order[offset : offset + len(stripe_values)]] = stripe_values
            offset += len(stripe_values)
        return values


class StripedTable(NamedTuple):
    """A table whose ``rows`` hold one packed row per non-empty stripe, with keys sorted ascending."""

    rows: DataFrame
    row_type: RowType
    n_stripes: int

    def look_up(self, blocks: DataFrame, n_lanes: int) -> DataFrame:
        """Look up the distinct ``keys`` of each ``block``, returning ``(block, stripe, values)`` rows.

        Use ``RowType.answered`` to align the results with the keys. Missing keys return zeros.
        """
        layout = StripeLayout(self.n_stripes, n_lanes)
        row_type = self.row_type

        def build_requests(block: pa.Array, keys: pa.Array) -> dict:
            keys = np.sort(ragged.from_binary(keys, np.uint64)[0])
            return layout.messages(block[0].as_py(), keys, np.empty((len(keys), 0)))

        def serve_requests(requests: pa.Table, stripe: pa.Table) -> dict:
            requested_keys, offsets = ragged.from_binary(requests["keys"], np.uint64)
            keys = unpack_keys(stripe)
            values = np.pad(row_type.values_of(stripe), ((0, 1), (0, 0)))
            key_idx = np.searchsorted(keys, requested_keys)
            key_idx[np.pad(keys, (0, 1))[key_idx] != requested_keys] = len(keys)
            values = values.take(key_idx, axis=0)
            packed = ragged.as_binary(values.ravel(), offsets * row_type.width)
            return {
                "block": requests["block"],
                "stripe": requests["stripe"],
                "values": packed,
            }

        request_schema = "block long, stripe long, keys binary"
        requests = map_slices(
            blocks.select("block", "keys"),
            build_requests,
            request_schema,
            by="keys",
            slice_bytes=1,
        )
        lanes = explode(sequence(lit(0).cast("long"), lit(n_lanes - 1)))
        return map_cogroups(
            requests.withColumn("lane", layout.lane()),
            self.rows.select("stripe", "keys", "values", lanes.alias("lane")),
            ["stripe", "lane"],
            serve_requests,
            "block long, stripe long, values binary",
        )


def sum_by_key(
    messages: DataFrame, row_type: RowType, layout: StripeLayout, name: str
) -> StripedTable:
    """Sum the values in ``messages`` by key and materialize the result as a striped table."""

    def sum_group(group: pa.Table) -> dict:
        keys, key_idx = np.unique(unpack_keys(group), return_inverse=True)
        columns = [
            np.bincount(key_idx, column, len(keys))
            for column in row_type.values_of(group).T
        ]
        values = np.column_stack(columns).astype(row_type.dtype)
        stripe = group["stripe"].to_numpy()[:1]
        return {
            "stripe": stripe,
            "keys": [keys.tobytes()],
            "values": [values.tobytes()],
        }

    sums = map_groups(
        messages.withColumn("lane", layout.lane()),
        ["stripe", "lane"],
        sum_group,
        STRIPE_SCHEMA,
    )
    if layout.n_lanes > 1:
        sums = map_groups(sums, ["stripe"], sum_group, STRIPE_SCHEMA)
    return StripedTable(materialize(sums, name), row_type, layout.n_stripes)
