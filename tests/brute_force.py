"""Brute-force (quadratic) reference implementations of the library's distributed algorithms."""

import numpy as np
import pandas as pd


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(points - point, axis=1) for point in points])


def principal_components(
    points: np.ndarray, n_components: int = 3
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading principal components as rows, and every component's variance."""
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return (axes * signs[:, None])[:n_components], singular_values**2 / (
        len(points) - 1
    )


def silhouette_scores(distances: np.ndarray, labels: np.ndarray) -> np.ndarray:
    clusters, cluster_idx, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    sums = np.stack(
        [distances[:, labels == cluster].sum(axis=1) for cluster in clusters], axis=1
    )
    is_member = cluster_idx[:, None] == np.arange(len(clusters))
    a = sums[is_member] / np.maximum(sizes[cluster_idx] - 1, 1)
    b = np.where(is_member, np.inf, sums / sizes).min(axis=1)
    return np.where(
        sizes[cluster_idx] > 1, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0.0
    )


def cluster_validity_metrics(
    points: np.ndarray, labels: np.ndarray
) -> dict[str, float]:
    clusters = [points[labels == label] for label in np.unique(labels)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    intra_dists = [
        np.linalg.norm(cluster - centroid, axis=1)
        for cluster, centroid in zip(clusters, centroids)
    ]
    within_ss = sum((dist**2).sum() for dist in intra_dists)
    between_ss = ((points - points.mean(axis=0)) ** 2).sum() - within_ss
    scatter = np.array([dist.mean() for dist in intra_dists])
    centroid_dists = pairwise_distances(centroids)
    similarity = (scatter[:, None] + scatter) / np.where(
        centroid_dists > 0, centroid_dists, np.inf
    )
    return {
        "within_ss": within_ss,
        "between_ss": between_ss,
        "calinski_harabasz": between_ss
        / (len(clusters) - 1)
        / (within_ss / (len(points) - len(clusters))),
        "davies_bouldin": similarity.max(axis=1).mean(),
    }


def dbscan(
    distances: np.ndarray, eps: float, min_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return DBSCAN cluster labels and the core point mask, visiting points in input order."""
    is_neighbor = distances <= eps + 1e-9
    is_core = is_neighbor.sum(axis=1) >= min_samples
    labels = np.full(len(distances), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            cluster_id = labels.max() + 1
            frontier = np.array([start])
            while len(frontier):
                labels[frontier] = cluster_id
                frontier = np.flatnonzero(
                    is_neighbor[frontier[is_core[frontier]]].any(axis=0) & (labels < 0)
                )
    return labels, is_core


def nearest_centroid_agreement(points: np.ndarray, labels: np.ndarray) -> float:
    centroids = [
        points[labels == label].mean(axis=0) for label in range(labels.max() + 1)
    ]
    distances = np.stack(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids], axis=1
    )
    return np.mean(
        distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 1e-12
    )


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def weighted_f1(actual, predicted) -> float:
    actual, predicted = np.broadcast_arrays(np.asarray(actual), np.asarray(predicted))
    class_masks = [(actual == label, predicted == label) for label in set(actual)]
    return sum(
        a.mean() * 2 * (a & p).sum() / (a.sum() + p.sum()) for a, p in class_masks
    )


def cost_complexity_pruning_path(
    cost: dict[str, float],
) -> list[tuple[float, set[str]]]:
    """Return each pruning step's alpha and leaves, rescoring every internal node at each step."""
    leaves = {path for path in cost if path + "L" not in cost}
    steps = [(0.0, leaves)]
    while len(leaves) > 1:
        leaf_costs = {}
        for leaf in leaves:
            for length in range(1, len(leaf)):
                leaf_costs.setdefault(leaf[:length], []).append(cost[leaf])
        alphas = {
            x: (cost[x] - sum(costs)) / (len(costs) - 1)
            for x, costs in leaf_costs.items()
        }
        alpha = min(alphas.values())
        weakest_links = [
            path for path in alphas if alphas[path] <= alpha * (1 + 1e-10) + 1e-15
        ]
        leaves = {
            min((x for x in weakest_links if y.startswith(x)), key=len, default=y)
            for y in leaves
        }
        steps.append((alpha, leaves))
    return steps


def rows_by_node(nodes: pd.DataFrame, pdf: pd.DataFrame) -> dict[str, np.ndarray]:
    """Return the positional indices of the rows that reach each node, keyed by ``node_path``."""
    node_rows = {"N": np.arange(len(pdf))}
    values = {name: pdf[name].to_numpy() for name in pdf}
    for node in nodes.dropna(subset="split_feature").sort_index().itertuples():
        indices = node_rows[node.Index]
        left_mask = values[node.split_feature][indices] <= node.threshold
        node_rows |= {
            node.Index + "L": indices[left_mask],
            node.Index + "R": indices[~left_mask],
        }
    return node_rows
