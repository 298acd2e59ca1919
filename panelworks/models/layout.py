"""The physical layout of the training data, shared by all trees, levels and refits.

Rows are deduplicated with a count, then bucketed and sorted by a hash of their content. Each
distinct row covers a range of slots, one per original row. Whether a bootstrap sample includes a
row is determined by that range alone, so samples are never materialized or shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate
from threading import Lock
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    flatten,
    floor,
    least,
    lit,
    posexplode,
    size,
    when,
)

from panelworks.functions import draws
from panelworks.functions.numeric import is_finite
from panelworks.kernels.arrays import column, lists, matrix
from panelworks.kernels.bags import ORIGINAL_SAMPLE_NO, BootstrapSampler
from panelworks.kernels.parcels import ROW_BLOCK_SCHEMA, pack
from panelworks.kernels.splits import (
    SplitRule,
    all_bin_edges,
    bin_edges,
    fixed_point_step,
)
from panelworks.models.specs import ModelSpec
from panelworks.workspace import materialize, create_literal_table

# Small datasets use a few small buckets; large datasets use as many full-size buckets as needed.
_SMALL_BUCKET_ROWS = 16_000
_MAX_SMALL_BUCKETS = 8
_BUCKET_ROWS = 250_000

# Maximum number of (slot, tree) pairs per row block.
_PARCEL_PAIRS = 2**25

# Number of evenly spaced slots sampled to compute bin edges.
_BINNING_SLOTS = 10_000


class TrainingSample(NamedTuple):
    """The original training data or a bootstrap replicate, with its split rule and target range."""

    replicate_no: int
    rule: SplitRule
    target_range: tuple[float, float]


@dataclass(frozen=True)
class TrainingLayout:
    """Deduplicated training ``rows``: ``vector``, ``label``, ``first_slot`` and ``end_slot``."""

    spec: ModelSpec
    rows: DataFrame
    n_rows: int
    n_buckets: int
    _packing: Lock = field(default_factory=Lock, repr=False, compare=False)
    _packed: dict[int, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def arrange(cls, spec: ModelSpec, train_df: DataFrame) -> Self:
        """Build the layout from the rows whose target is a finite number or a known class."""
        labeled_df = train_df.select(
            spec.vector().alias("vector"), spec.encode(spec.target).alias("label")
        )
        labeled_df = labeled_df.filter(
            col("label") >= 0 if spec.classes else is_finite(col("label"))
        )
        counts_df = materialize(labeled_df.groupBy("vector", "label").count())
        n_rows = counts_df.agg(F.sum("count")).first()[0] or 0
        n_small_buckets = min(n_rows // _SMALL_BUCKET_ROWS, _MAX_SMALL_BUCKETS)
        n_buckets = max(n_small_buckets, math.ceil(n_rows / _BUCKET_ROWS), 1)
        row_hash = draws.uniform_random(0, "layout", "vector", "label")
        bucket = (
            least(floor(row_hash * n_buckets), lit(n_buckets - 1))
            .cast("int")
            .alias("bucket")
        )

        bucketed_df = counts_df.select("*", bucket, row_hash.alias("lot"))
        end_slot = F.sum("count").over(
            Window.partitionBy("bucket").orderBy("lot", "vector", "label")
        )
        if n_buckets > 1:
            bucket_ids, sizes = zip(
                *sorted(counts_df.groupBy(bucket).sum("count").collect())
            )
            offsets = zip(bucket_ids, accumulate(sizes, initial=0))
            offsets = create_literal_table(
                train_df.sparkSession, offsets, "bucket int, start long"
            )
            bucketed_df = bucketed_df.join(broadcast(offsets), "bucket")
            end_slot = col("start") + end_slot
        rows = (
            bucketed_df.repartitionById(n_buckets, "bucket")
            .withColumn("end_slot", end_slot)
            .selectExpr("vector", "label", "end_slot - count AS first_slot", "end_slot")
        )
        return cls(spec, materialize(rows), n_rows, n_buckets)

    def resized(self, n_trees: int, max_depth: int | None) -> Self:
        """Return a layout for a different forest size, reusing the materialized rows and row blocks."""
        return replace(
            self, spec=replace(self.spec, n_trees=n_trees, max_depth=max_depth)
        )

    @property
    def lottery(self) -> BootstrapSampler:
        return BootstrapSampler(self.n_rows, self.spec.seed)

    @property
    def n_parcels(self) -> int:
        min_blocks = math.ceil(self.n_rows * self.spec.n_trees / _PARCEL_PAIRS)
        return max(min_blocks, min(self.n_buckets, _MAX_SMALL_BUCKETS))

    def parcels(self) -> DataFrame:
        """Return the rows packed into blocks of equal slot count, cached across levels and replicates."""
        with self._packing:
            if self.spec.n_trees not in self._packed:
                self._packed[self.spec.n_trees] = self._pack()
            return self._packed[self.spec.n_trees]

    def _pack(self) -> DataFrame:
        sampler, n_trees = self.lottery, self.spec.n_trees
        block_size = math.ceil(self.n_rows / self.n_parcels)
        block_expr = f"explode(sequence(first_slot div {block_size}, (end_slot - 1) div {block_size})) AS parcel"
        segments_df = self.rows.selectExpr("*", block_expr).selectExpr(
            "int(parcel) AS parcel_no",
            "vector",
            "label",
            f"greatest(first_slot, parcel * {block_size}) AS first_slot",
            f"least(end_slot, (parcel + 1) * {block_size}) AS end_slot",
        )
        by_block = segments_df.repartitionById(self.n_parcels, "parcel_no").groupBy(
            "parcel_no"
        )
        return materialize(
            by_block.applyInArrow(lambda x: pack(x, sampler, n_trees), ROW_BLOCK_SCHEMA)
        )

    def drawn(self, replicate_no: int) -> DataFrame:
        """Return each ``vector`` and ``label`` sampled by a replicate, with its count in ``times``."""
        if replicate_no == ORIGINAL_SAMPLE_NO:
            return self.rows.selectExpr(
                "vector", "label", "end_slot - first_slot AS times"
            )
        sampler = self.lottery

        def count_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = np.diff(
                    sampler.resample(get_slot_ranges(batch), replicate_no)
                ).ravel()
                with_counts = batch.select(["vector", "label"]).append_column(
                    "times", pa.array(counts)
                )
                yield with_counts.filter(counts > 0)

        return self.rows.mapInArrow(
            count_draws, "vector array<double>, label double, times long"
        )

    def drawn_cells(self, sample: TrainingSample) -> DataFrame:
        """Like ``drawn``, with bin indices as ``vector``. For regression, ``label`` is the cell mean.

        Each task pre-aggregates its rows on the bin grid and emits only the non-empty cells.
        """
        sampler, (replicate_no, rule, _) = self.lottery, sample

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((rule.n_sums, math.prod(rule.grid)), np.int64)
            for batch in batches:
                counts = np.diff(
                    sampler.resample(get_slot_ranges(batch), replicate_no)
                ).ravel()
                cell = np.ravel_multi_index(
                    rule.codes(matrix(batch, "vector")), rule.grid
                )
                labels = rule.grid_labels(column(batch, "label"))
                for total, increments in zip(sums, rule.sums(labels, counts)):
                    np.add.at(total, cell, increments)
            if len(nonempty := np.flatnonzero(rule.n_draws(sums))):
                bins = np.column_stack(np.unravel_index(nonempty, rule.grid)).astype(
                    float
                )
                yield pa.record_batch(
                    {"vector": lists(bins), "sums": lists(sums.T[nonempty])}
                )

        partial_sums_df = self.rows.mapInArrow(
            aggregate_partition, "vector array<double>, sums array<long>"
        )
        sums = [col("sums")[i] for i in range(rule.n_sums)]
        cells_df = partial_sums_df.groupBy("vector").agg(
            array(*map(F.sum, sums)).alias("sums")
        )
        if rule.class_weights:
            class_counts_df = cells_df.select("vector", posexplode("sums")).filter(
                "col > 0"
            )
            return class_counts_df.selectExpr(
                "vector", "double(pos) AS label", "col AS times"
            )
        mean = sums[1] / sums[0] * rule.target_unit
        return cells_df.select("vector", mean.alias("label"), sums[0].alias("times"))

    def samples(self, replicate_nos: Sequence[int]) -> list[TrainingSample]:
        """Compute each replicate's split rule and target range from its own rows, in a single pass."""
        sampler = self.lottery
        stride = math.ceil(self.n_rows / _BINNING_SLOTS)

        def compute_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, replicate_no in (
                (batch, n) for batch in batches for n in replicate_nos
            ):
                slot_ranges = sampler.resample(get_slot_ranges(batch), replicate_no)
                labels = column(batch, "label")[slot_ranges[:, 0] < slot_ranges[:, 1]]
                binning_sample = matrix(batch, "vector").repeat(
                    np.diff(slot_ranges // stride).ravel(), axis=0
                )
                if len(labels):
                    stats = (
                        [replicate_no],
                        [labels.min()],
                        [labels.max()],
                        [binning_sample.ravel()],
                    )
                    yield pa.record_batch(
                        list(stats), ["number", "low", "high", "picked"]
                    )

        binning_sample = flatten(collect_list(when(size("picked") > 0, col("picked"))))
        schema = "number long, low double, high double, picked array<double>"
        replicate_stats = (
            self.rows.mapInArrow(compute_stats, schema)
            .groupBy("number")
            .agg(F.min("low"), F.max("high"), binning_sample)
            .toArrow()
            .sort_by("number")
        )
        return [
            self._sample(*row)
            for row in zip(*[x.to_numpy() for x in replicate_stats.columns])
        ]

    def _sample(
        self, replicate_no: int, low: float, high: float, binning_sample: np.ndarray
    ) -> TrainingSample:
        spec = self.spec
        cardinalities = dict(self.spec.categories)
        compute_edges = bin_edges if spec.is_forest else all_bin_edges
        edges = spec.max_bins and tuple(
            (
                np.arange(cardinalities[name] - 1) + 0.5
                if name in cardinalities
                else compute_edges(x, spec.max_bins)
            )
            for name, x in zip(
                spec.features, binning_sample.reshape(-1, len(spec.features)).T
            )
        )
        rule = SplitRule(
            class_weights=tuple(map(float, spec.class_weights))
            or (1.0,) * len(spec.classes),
            target_unit=(
                1.0 if spec.classes else fixed_point_step(max(-low, high), self.n_rows)
            ),
            is_category=spec.is_category,
            edges=edges,
            features_per_split=spec.features_per_split,
            max_depth=math.inf if spec.max_depth is None else spec.max_depth,
        )
        return TrainingSample(int(replicate_no), rule, (float(low), float(high)))


def get_slot_ranges(rows: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([column(rows, "first_slot"), column(rows, "end_slot")])
