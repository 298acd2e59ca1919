"""Tests comparing clustering jobs with brute-force results on the reference SQL matrix."""

import numpy as np
import pandas as pd
import pytest

from panelworks.plans import clustering, exploration
from tests import brute_force
from tests.runs import AWKWARD, SUPPLIED, runs


def matrix(run, value_col: str = "z_score") -> pd.DataFrame:
    return run.expected("scaled_matrix").pivot(
        index="geo", columns="time_period", values=value_col
    )


def scores(profiles: pd.DataFrame) -> pd.DataFrame:
    components, _ = brute_force.principal_components(profiles.to_numpy())
    return profiles @ components.T


def index_by_geo(run) -> pd.DataFrame:
    return run.rows.set_index("geo").sort_index()


def lookup_countries(run, geos: pd.Index) -> pd.DataFrame:
    country_codes = pd.read_parquet(f"{run.data_dir}/country_codes.parquet").set_index(
        "alpha2"
    )
    return country_codes.reindex(geos.str[:2].str.upper()).set_index(geos)


def get_points_and_zones(run) -> tuple[np.ndarray, pd.Series]:
    points = scores(matrix(run))
    zones = lookup_countries(run, points.index).macro_zone.dropna()
    return points.loc[zones.index].to_numpy(), zones


def assert_kmeans_converged(points: pd.DataFrame, clusters: pd.Series):
    assert list(clusters.index) == list(points.index)
    assert sorted(clusters.unique()) == list(range(clusters.max() + 1))
    assert (
        brute_force.nearest_centroid_agreement(points.to_numpy(), clusters.to_numpy())
        >= 0.99
    )


@runs(clustering.pca_scores)
def test_pca_scores_match_svd(run):
    np.testing.assert_allclose(index_by_geo(run), scores(matrix(run)), atol=1e-8)


@runs(clustering.pca_loadings)
def test_pca_loadings_match_svd(run):
    loadings = run.rows.pivot(
        index="component_no", columns="time_period", values="loading"
    )
    components, _ = brute_force.principal_components(matrix(run).to_numpy())
    np.testing.assert_allclose(loadings, components, atol=1e-9)


@runs(clustering.explained_variance)
def test_explained_variance_ratio_uses_total_variance(run):
    _, variances = brute_force.principal_components(matrix(run).to_numpy())
    np.testing.assert_allclose(run.rows.eigenvalue, variances[:3])
    np.testing.assert_allclose(
        run.rows.cumulative_share, variances.cumsum()[:3] / variances.sum()
    )


@runs(clustering.kmeans_clusters)
def test_kmeans_returns_four_clusters_with_centroid_distances(run):
    result = index_by_geo(run)
    points = scores(matrix(run))
    assert_kmeans_converged(points, result.cluster)
    offsets = points - points.groupby(result.cluster).transform("mean")
    np.testing.assert_allclose(
        result.centre_distance, np.linalg.norm(offsets, axis=1), atol=1e-8
    )
    assert result.cluster.nunique() == 4
    assert (result.centre_distance**2).sum() < (points**2).to_numpy().sum() / 2


@runs(clustering.kmeans_sweep)
def test_kmeans_sweep_metrics_match_written_clusters(run):
    result = run.rows.sort_values("k")
    points = scores(matrix(run))
    clusters = run.written_table("clusters").set_index("geo").sort_index().cluster
    assert_kmeans_converged(points, clusters)
    (best,) = result[result.is_best].itertuples()
    assert list(result.k) == list(range(2, 11))
    assert (best.k, best.silhouette) == (clusters.nunique(), result.silhouette.max())
    exact_scores = brute_force.silhouette_scores(
        brute_force.pairwise_distances(points.to_numpy()), clusters.to_numpy()
    )
    assert best.silhouette == pytest.approx(exact_scores.mean(), abs=0.015)
    expected_metrics = brute_force.cluster_validity_metrics(
        points.to_numpy(), clusters.to_numpy()
    )
    actual_metrics = (
        best.wcss,
        best.total_ss - best.wcss,
        best.calinski_harabasz,
        best.davies_bouldin,
    )
    assert actual_metrics == pytest.approx(tuple(expected_metrics.values()))


@runs(clustering.cluster_trajectories)
def test_trajectory_totals_match_matrix(run):
    result = run.rows
    value_matrix = matrix(run, "cell_value")
    totals = (
        result.assign(total=result.mean_value * result.n_geos)
        .groupby("time_period")
        .sum()
    )
    np.testing.assert_allclose(totals.total, value_matrix.sum(), atol=1e-6)
    np.testing.assert_allclose(
        result.year_mean, value_matrix.mean()[result.time_period], atol=1e-9
    )
    assert list(totals.n_imputed) == list(matrix(run, "imputed").sum())
    assert result.groupby("cluster").n_geos.max().is_monotonic_decreasing


@runs(clustering.cluster_export, on=(AWKWARD,))
def test_wide_export_contains_unscaled_matrix(run):
    value_matrix = matrix(run, "cell_value")
    wide_export = run.written_csv(clustering.CLUSTERS_CSV).set_index("geo").sort_index()
    assert list(wide_export.columns) == [*map(str, value_matrix.columns), "cluster"]
    np.testing.assert_allclose(wide_export.drop(columns="cluster"), value_matrix)
    assert run.rows.pivot(
        index="geo", columns="time_period", values="cell_value"
    ).equals(value_matrix)
    assert_kmeans_converged(scores(matrix(run)), wide_export.cluster)
    assert run.report("cluster_metrics")["k"] == wide_export.cluster.nunique()


@runs(clustering.cluster_map, on=(AWKWARD,))
def test_cluster_map_contains_only_areas_of_known_countries(run):
    expected_iso_codes = lookup_countries(run, matrix(run).index).alpha3.dropna()
    assert index_by_geo(run).iso_alpha.to_dict() == expected_iso_codes.to_dict()


@runs(clustering.outlier_effect_clustering)
def test_variant_with_outliers_clusters_all_expanded_rows(run):
    result = run.rows.set_index("variant")
    assert result.n_rows["removed"] == len(run.expected("clean_panel"))
    assert result.n_rows["kept"] == len(run.expected("ingest_and_expand"))
    clusters = run.written_table("clusters").groupby("variant").cluster
    assert clusters.nunique().to_dict() == result.best_k.to_dict()


@runs(clustering.zone_silhouette, on=(SUPPLIED, AWKWARD))
def test_exact_silhouettes_match_brute_force(run):
    points, zones = get_points_and_zones(run)
    exact_scores = brute_force.silhouette_scores(
        brute_force.pairwise_distances(points), zones.to_numpy()
    )
    assert index_by_geo(run).macro_zone.equals(zones)
    np.testing.assert_allclose(index_by_geo(run).silhouette, exact_scores, atol=1e-9)


@runs(clustering.zone_silhouette_approx)
def test_approximate_silhouettes_are_within_tolerance(run):
    points, zones = get_points_and_zones(run)
    exact_scores = pd.Series(
        brute_force.silhouette_scores(
            brute_force.pairwise_distances(points), zones.to_numpy()
        )
    )
    result = run.rows.sort_values("macro_zone")
    scores_by_zone = exact_scores.groupby(zones.to_numpy())
    assert list(result.n_geos) == list(scores_by_zone.size())
    np.testing.assert_allclose(
        result.mean_silhouette, scores_by_zone.mean(), atol=0.015
    )


@runs(clustering.zone_validity_indices)
def test_zone_validity_indices_match_brute_force(run):
    points, zones = get_points_and_zones(run)
    counts = {"n_geos": len(zones), "n_zones": zones.nunique()}
    expected = counts | brute_force.cluster_validity_metrics(points, zones.to_numpy())
    assert run.table.to_pylist() == [pytest.approx(expected)]


@runs(exploration.most_correlated_areas, on=(SUPPLIED, AWKWARD))
def test_most_correlated_areas_match_brute_force(run):
    value_matrix = matrix(run, "cell_value")
    value_matrix = value_matrix[value_matrix.nunique(axis=1) > 1]
    corr_matrix = np.corrcoef(value_matrix)
    result = run.rows.sort_values(["geo", "peer_no"])
    np.fill_diagonal(corr_matrix, -np.inf)
    pair_indices = value_matrix.index.get_indexer(
        result.geo
    ), value_matrix.index.get_indexer(result.peer_geo)
    np.testing.assert_allclose(result.correlation, corr_matrix[pair_indices], atol=1e-9)
    np.testing.assert_allclose(
        result.correlation, -np.sort(-corr_matrix)[:, :5].ravel(), atol=1e-9
    )
    assert not result.duplicated(["geo", "peer_geo"]).any()


def reference_grid_search(distances: np.ndarray) -> pd.DataFrame:
    rows = []
    for eps in np.arange(1, 8.5, 0.5):
        for min_samples in range(5, 10):
            labels, _ = brute_force.dbscan(distances, eps, min_samples)
            is_clustered, score = labels >= 0, np.nan
            if labels.max() > 0:
                score = brute_force.silhouette_scores(
                    distances[np.ix_(is_clustered, is_clustered)], labels[is_clustered]
                ).mean()
            rows.append(
                (eps, min_samples, labels.max() + 1, (~is_clustered).sum(), score)
            )
    grid = pd.DataFrame(
        rows, columns=["eps", "min_samples", "n_clusters", "n_noise", "silhouette"]
    )
    is_near_best = grid.silhouette >= grid.silhouette.max() - 1e-9
    is_fallback = (grid.eps == 7.5) & (grid.min_samples == 8)
    chosen_index = (is_near_best if is_near_best.any() else is_fallback).idxmax()
    return grid.assign(is_chosen=grid.index == chosen_index)
