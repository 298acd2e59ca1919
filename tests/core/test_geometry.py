"""Compare blocked distance computations with brute force, using blocks of only a few points."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from panelworks import settings
from panelworks.kernels import links
from panelworks.kernels.arrays import lists
from panelworks.operators.blocks import build_blocks
from panelworks.operators.components import connected_components, nested_components
from panelworks.workspace import create_literal_table
from tests import brute_force
from tests.compare import collect_sorted_rows


def make_points_df(spark, points, labels=None):
    labels = [0] * len(points) if labels is None else np.asarray(labels).tolist()
    rows = zip(range(len(points)), np.asarray(points, dtype=float).tolist(), labels)
    return create_literal_table(
        spark, rows, "id long, vector array<double>, label long"
    )


@pytest.fixture(scope="module")
def points():
    """Return blobs, a long chain, duplicates of one point (a third of all rows) and a far outlier."""
    rng = np.random.default_rng(3)
    blobs = rng.normal(size=(130, 6)) + 5 * np.eye(6)[rng.integers(4, size=130)]
    chain = np.outer(np.arange(40), [0.9, 0, 0, 0, 0, 0.3]) - 12
    duplicates = np.repeat(blobs[:1], 85, axis=0)
    return rng.permutation(np.vstack([blobs, chain, duplicates, np.full((1, 6), 1e7)]))


def test_points_are_routed_only_to_nearby_blocks(cramped):
    blocks = build_blocks(
        make_points_df(cramped, np.random.default_rng(1).random((1600, 2))), 2
    )
    routed_df = blocks.route(blocks.points.selectExpr("*", "0.01D AS reach"))
    assert routed_df.count() < 0.03 * 1600 * 200


def with_block_points(spark, block_points: int):
    session = spark.newSession()
    session.conf.set(settings.BLOCK_POINTS.key, block_points)
    return session


def test_fraction_of_pairs_compared_decreases_with_point_count_in_high_dimensions(
    spark,
):
    session = with_block_points(spark, 50)
    rng = np.random.default_rng(7)
    centers = 3 * rng.normal(size=(200, 40))

    def compute_pair_fraction(n_points: int) -> float:
        points = centers[rng.integers(200, size=n_points)] + 0.3 * rng.normal(
            size=(n_points, 40)
        )
        blocks = build_blocks(make_points_df(session, points), 40)
        sizes_df = blocks.points.selectExpr("block AS host").groupBy("host").count()
        routed_df = blocks.route(blocks.points.selectExpr("*", "3D AS reach"))
        return (
            routed_df.join(sizes_df, "host").selectExpr("sum(count)").first()[0]
            / n_points**2
        )

    assert compute_pair_fraction(8000) < min(0.1, compute_pair_fraction(1000) / 2)


def test_only_minority_and_unconnected_majority_components_search_a_distant_block():
    radii = np.array([1.0, 2.0])
    block_points = pa.table(
        {"block": [5, 5, 5], "components": [[7, 1], [7, 1], [8, 1]]}
    )
    components = [[7, 1], [3, 1], [3, 1], [-1, 4], [-1, 1], [8, 1]]
    minority_radii = [-np.inf, -np.inf, -np.inf, 2.0, -np.inf, 1.0]
    queries = pa.table(
        dict(block=[2, 3, 9, 9, 3, 5], components=components, strays_to=minority_radii)
    )
    search_radii = links.make_search_radius_fn(block_points, radii, slack=0.0)(queries)
    assert search_radii.tolist() == [-np.inf, 1.0, -np.inf, 2.0, -np.inf, -np.inf]


def test_components_at_every_level_of_a_random_graph(cramped):
    rng = np.random.default_rng(11)
    edges = np.column_stack([rng.integers(70, size=(80, 2)), rng.integers(4, size=80)])
    result_df = nested_components(
        create_literal_table(cramped, edges.tolist(), "a long, b long, level long"), 4
    )
    nodes, components = map(np.array, zip(*collect_sorted_rows(result_df)))
    for level, component_ids in enumerate(components.T):
        distances = 1 - np.eye(70)
        for a, b, _ in edges[edges[:, 2] <= level]:
            distances[a, b] = distances[b, a] = 0
        expected, _ = brute_force.dbscan(distances, 0.5, 1)
        assert np.array_equal(expected[component_ids], expected[nodes])
        assert len(set(component_ids)) == len(set(expected[nodes]))


def test_components_of_a_long_chain_and_a_star(cramped):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(900, 1000)]
        + [(-5, -6)]
    )
    components_df = connected_components(
        create_literal_table(cramped, edges, "a long, b long")
    )
    groups = {}
    for node, component in collect_sorted_rows(components_df):
        groups.setdefault(component, []).append(node)
    assert list(groups.values()) == [[-6, -5], list(range(151)), list(range(900, 1001))]


def test_components_that_all_contract_in_one_step(cramped):
    edges_df = cramped.range(60).selectExpr("id AS a", "id + 100 AS b")
    components = dict(collect_sorted_rows(connected_components(edges_df)))
    assert all(components[n] == components[n + 100] in (n, n + 100) for n in range(60))
