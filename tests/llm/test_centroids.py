"""Test k-means with zone map pruning against an exhaustive nearest-centroid search."""

import hashlib
import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelworks.llm import centroids, jobs
from panelworks.llm.kernels.hilbert import hilbert_index
from panelworks.llm.kernels.zones import Zone
from tests.compare import collect_sorted_rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_clusters(table: pa.Table, dimensions: int = 64, k: int = 8) -> Counter:
    """Compute the clustering job's expected rows using arbitrary-precision integers."""
    valid_rows = sorted(
        (
            sha256("3" if i is None else f"3:{i}"),
            [math.floor(1024 * x) for x in vector],
            i,
        )
        for i, vector in zip(
            table["vec_id"].to_pylist(), table["embedding"].to_pylist()
        )
        if vector and len(vector) == dimensions
        if all(x is not None and math.isfinite(x) for x in vector)
    )
    if not valid_rows:
        return Counter()
    points = np.array([point for _, point, _ in valid_rows], dtype=object)
    centers = points[:k].copy()
    for iterations_left in range(10, -1, -1):
        sq_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
        labels, distances = sq_distances.argmin(axis=1), sq_distances.min(axis=1)
        for cluster in set(labels) if iterations_left else ():
            members = points[labels == cluster]
            centers[cluster] = members.sum(axis=0) // len(members)

    def build_row(vec_id: int, cluster: int, distance: int) -> tuple:
        costs = distance, distances[labels == cluster].sum(), distances.sum()
        digest = sha256(",".join(map(str, centers[cluster])))
        return vec_id, cluster, *[x if x < 2**63 else None for x in costs], digest

    return Counter(map(build_row, [i for _, _, i in valid_rows], labels, distances))


def embeddings(vectors, ids=None) -> pa.Table:
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    conflicting_cols = dict.fromkeys(
        ["point", "place", "cluster", "distance"], pa.repeat("x", len(ids))
    )
    embedding_array = pa.array(vectors, pa.list_(pa.float32()))
    return pa.table({"vec_id": ids, "embedding": embedding_array} | conflicting_cols)


RNG = np.random.default_rng(12)
RANDOM_VECTORS = RNG.normal(size=(90, 3)).tolist()
INVALID_VECTORS = [
    None,
    [],
    [1, 2],
    [1] * 5000,
    [1, None, 3],
    [1, math.nan, 3],
    [1, -math.inf, 3],
]

TABLES = {
    "odd rows": embeddings(
        [*RANDOM_VECTORS, *INVALID_VECTORS, RANDOM_VECTORS[1]],
        [None, *range(-3, 93), -3],
    ),
    "ties": embeddings((RNG.integers(-1, 2, size=(300, 3)) / 1024).tolist()),
    "one hot vector": embeddings([RANDOM_VECTORS[0]] * 2000 + RANDOM_VECTORS),
    "one hot id": embeddings(RANDOM_VECTORS * 40, [7] * 3600),
    "fewer than k": embeddings(RANDOM_VECTORS[:3]),
    "beyond doubles": embeddings((RNG.normal(size=(40, 3)) * 1e5).tolist()),
    "beyond 64 bits": embeddings(
        [*RANDOM_VECTORS, *(RNG.normal(size=(30, 3)) * 1e9).tolist()]
    ),
    "nothing usable": embeddings(INVALID_VECTORS),
    "empty": embeddings([]),
}


def test_clusters_match_reference_on_supplied_embeddings(spark, supplied_dir):
    expected = reference_clusters(pq.read_table(f"{supplied_dir}/embeddings.parquet"))
    assert (
        Counter(collect_sorted_rows(jobs.embedding_clusters(spark, supplied_dir)))
        == expected
    )


@pytest.mark.parametrize("name", TABLES)
def test_clusters_match_reference_on_edge_cases(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(centroids, "BLOCK_POINTS", 8)
    pq.write_table(TABLES[name], tmp_path / "embeddings.parquet")
    clusters_df = jobs.embedding_clusters(spark, str(tmp_path), dimensions=3)
    assert Counter(collect_sorted_rows(clusters_df)) == reference_clusters(
        TABLES[name], dimensions=3
    )


def test_quantization_clamps_extreme_values(spark):
    points = centroids.quantize_embeddings(
        spark.createDataFrame(embeddings([[3e38, -3e38, -0.0001]])), 3
    )
    assert collect_sorted_rows(points) == [
        (0, [centroids.MAX_QUANTIZED_VALUE, -centroids.MAX_QUANTIZED_VALUE, -1])
    ]


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=n_axes)))
    indices = hilbert_index(cells.T, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_zone_candidates_include_all_nearest_centroids_and_ties():
    rng = np.random.default_rng(1)
    for _ in range(200):
        centers = rng.integers(-6, 7, (12, 2))
        corner = rng.integers(-6, 4, 2)
        points = corner + np.array(list(product(range(3), repeat=2)))
        sq_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
        nearest = np.nonzero(sq_distances == sq_distances.min(axis=1, keepdims=True))[1]
        assert set(nearest) <= set(Zone.around(points).candidates(centers))


def test_zone_maps_prune_most_centroids_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    true_centers = rng.normal(size=(16, 64))[rng.integers(16, size=20_000)]
    vectors = embeddings(
        list(true_centers + 0.05 * rng.normal(size=true_centers.shape))
    )
    points = centroids.quantize_embeddings(spark.createDataFrame(vectors), 64)
    clustering = centroids.fit_kmeans(points, k=64, iterations=1)
    zones = [
        Zone(np.array(x.low), np.array(x.high), x.packed)
        for x in clustering.blocks.collect()
    ]
    assert np.mean([len(zone.candidates(clustering.centroids)) for zone in zones]) < 32
