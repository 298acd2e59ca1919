"""Exact k-means over quantized embeddings, using zone maps to prune candidate centroids.

Vectors are sorted once along a Hilbert curve and stored in blocks with their bounding boxes. In
each iteration, a block's bounding box prunes the centroids that cannot be nearest to any of its
points, and the points are compared with the rest. Tasks emit only per-cluster partial aggregates.
All arithmetic is integer, so the result is independent of partitioning, curve and block size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    concat_ws,
    floor,
    forall,
    greatest,
    least,
    lit,
    sha2,
    transform,
)

from panelworks.kernels.arrays import lists, matrix
from panelworks.llm.frames import map_slices, materialize
from panelworks.llm.kernels import ragged
from panelworks.llm.kernels.hilbert import fit_hilbert_curve
from panelworks.llm.kernels.zones import Zone

BLOCK_POINTS = 256

# Number of points used to fit the Hilbert curve. Only affects how points are grouped into blocks.
CURVE_SAMPLE_SIZE = 1024

# Quantized components are clamped to this magnitude so that per-block sums fit in 64 bits.
MAX_QUANTIZED_VALUE = 2**53

_BLOCKS_SCHEMA = "vec_ids array<long>, low array<long>, high array<long>, packed binary"
_CLUSTER_SUMS_SCHEMA = "cluster int, axis int, n_points long, total decimal(38)"


@dataclass(frozen=True)
class KMeansResult:
    """The fitted ``centroids``, one per row, and the materialized ``blocks`` of input points."""

    centroids: np.ndarray
    blocks: DataFrame

    def assignments(self) -> DataFrame:
        """Return each ``vec_id`` with its nearest ``cluster`` and the squared ``distance`` to it.

        Ties go to the lowest cluster index. A distance that overflows 64 bits is null.
        """
        centroids = self.centroids

        def assign_clusters(vec_ids: pa.Array, *zone_columns: pa.Array) -> dict:
            nearest = zip(
                *[zone.nearest(centroids) for zone in _iter_zones(*zone_columns)]
            )
            clusters, distances = map(np.concatenate, nearest)
            overflow = distances > np.iinfo(np.int64).max
            nullable_distances = pa.array(
                np.where(overflow, 0, distances).astype(np.int64), mask=overflow
            )
            return {
                "vec_id": vec_ids.flatten(),
                "cluster": clusters,
                "distance": nullable_distances,
            }

        return map_slices(
            self.blocks,
            assign_clusters,
            "vec_id long, cluster int, distance long",
            "packed",
        )


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int = 1024
) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``point`` using ``floor(scale * x)``.

    Embeddings that are null, have the wrong length, or contain a null or non-finite component are
    dropped. Null and duplicate ``vec_id`` values are kept. Other columns are ignored.
    """
    embedding = col("embedding").cast("array<double>")
    limit = lit(float(MAX_QUANTIZED_VALUE))
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    point = transform(
        embedding, lambda x: floor(least(greatest(x * scale, -limit), limit))
    )
    valid_df = embeddings.filter((array_size(embedding) == dimensions) & is_finite)
    return valid_df.select(
        col("vec_id").cast("long").alias("vec_id"), point.alias("point")
    )


def fit_kmeans(
    points: DataFrame, k: int, iterations: int, seed: int = 0
) -> KMeansResult:
    """Fit ``k`` centroids to the output of ``quantize_embeddings`` in up to ``iterations`` steps.

    Centroids are initialized to the points with the smallest SHA-256 of ``<seed>:<vec_id>``, in
    hash order. Each step sets a centroid to the floored mean of its cluster, or leaves it unchanged
    if the cluster is empty. Duplicate rows are all counted. With fewer than ``k`` points there is
    one centroid per point, so an empty input yields none.
    """
    sample = _sample_by_hash(points, max(k, CURVE_SAMPLE_SIZE), seed)
    centroids = sample[:k]
    blocks = _build_zone_blocks(points, sample)
    for _ in range(iterations):
        centroids, previous_centroids = _update_centroids(centroids, blocks), centroids
        if np.array_equal(centroids, previous_centroids):
            break
    return KMeansResult(centroids, blocks)


def _sample_by_hash(points: DataFrame, size: int, seed: int) -> np.ndarray:
    """Return the ``size`` points with the smallest seeded id hashes.

    Rows are prefiltered by a hash threshold, which is raised if too few rows pass.
    """
    id_hash = sha2(concat_ws(":", lit(seed), "vec_id"), 256)
    fraction = 2 * size / max(points.count(), 1)
    while True:
        candidates = (
            points
            if fraction >= 1
            else points.filter(id_hash < f"{int(fraction * 2**64):016x}")
        )
        sample = candidates.orderBy(id_hash, "point").limit(size).toArrow()
        if len(sample) == size or fraction >= 1:
            return (
                matrix(sample, "point") if len(sample) else np.empty((0, 0), np.int64)
            )
        fraction *= 16


def _build_zone_blocks(points: DataFrame, sample: np.ndarray) -> DataFrame:
    """Sort the points by Hilbert index and materialize them in blocks with bounding boxes.

    The range partition key includes ``vec_id`` so that identical points are spread across tasks.
    """
    curve = fit_hilbert_curve(sample) if len(sample) else None
    block_points = BLOCK_POINTS

    @arrow_udf("long")
    def hilbert_index(points: pa.Array) -> pa.Array:
        return pa.array(curve.index(_as_matrix(points)))

    def pack_blocks(vec_ids: pa.Array, points: pa.Array) -> dict:
        offsets = np.append(np.arange(0, len(points), block_points), len(points))
        low, high, packed = zip(
            *map(Zone.around, np.split(_as_matrix(points), offsets[1:-1]))
        )
        bounding_boxes = {"low": lists(np.array(low)), "high": lists(np.array(high))}
        return {
            "vec_ids": ragged.as_lists(vec_ids, offsets),
            "packed": packed,
        } | bounding_boxes

    sorted_points = (
        points.withColumn("place", hilbert_index("point"))
        .repartitionByRange("place", "vec_id")
        .sortWithinPartitions("place")
        .select("vec_id", "point")
    )
    return materialize(
        map_slices(sorted_points, pack_blocks, _BLOCKS_SCHEMA, by="point"), "zones"
    )


def _update_centroids(centroids: np.ndarray, blocks: DataFrame) -> np.ndarray:
    def compute_partial_sums(*zone_columns: pa.Array) -> dict:
        counts = np.zeros(len(centroids), np.int64)
        totals = np.zeros(centroids.shape, object)
        for zone in _iter_zones(*zone_columns):
            clusters, _ = zone.nearest(centroids)
            order = np.argsort(clusters)
            run_starts = np.flatnonzero(ragged.run_start_mask(clusters[order]))
            sums = np.add.reduceat(zone.points()[order], run_starts)
            totals[clusters[order[run_starts]]] += sums.astype(object)
            np.add.at(counts, clusters, 1)
        cluster, axis = np.nonzero(np.broadcast_to(counts[:, None], totals.shape))
        total = pa.array(totals[cluster, axis], pa.decimal128(38))
        return {
            "cluster": cluster,
            "axis": axis,
            "n_points": counts[cluster],
            "total": total,
        }

    means = (
        map_slices(
            blocks.drop("vec_ids"),
            compute_partial_sums,
            _CLUSTER_SUMS_SCHEMA,
            by="packed",
        )
        .groupBy("cluster", "axis")
        .agg(F.sum("total").alias("total"), F.sum("n_points").alias("n"))
        .selectExpr("cluster", "axis", "(total - pmod(total, n)) div n")
    )
    cluster, axis, mean = (column.to_numpy() for column in means.toArrow().columns)
    new_centroids = centroids.copy()
    new_centroids[cluster, axis] = mean
    return new_centroids


def _iter_zones(low: pa.Array, high: pa.Array, packed: pa.Array) -> Iterator[Zone]:
    return map(Zone, _as_matrix(low), _as_matrix(high), packed.to_pylist())


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
