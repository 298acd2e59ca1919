"""Tests for the distance prefilter and point lookup used in partitioned neighbor search."""

import numpy as np
import pytest
from panelworks.kernels.distances import may_have_neighbor
from panelworks.operators import blocks
from panelworks.workspace import create_literal_table
from tests.compare import collect_sorted_rows


def make_points_df(spark, points):
    return create_literal_table(
        spark, enumerate(np.array(points).tolist()), "id long, vector array<double>"
    )


@pytest.mark.parametrize("scale, shift", [(1, 0), (1e-25, 0), (1e25, 0), (1, 1e7)])
def test_prefilter_keeps_targets_at_the_radius_and_skips_those_beyond(scale, shift):
    points, targets = np.random.default_rng(2).normal(size=(2, 300, 40)) * scale + shift
    min_distances = np.linalg.norm(points[:, None] - targets, axis=2).min(axis=1)
    assert may_have_neighbor(points, targets, min_distances).all()
    assert may_have_neighbor(targets, targets, np.zeros(300)).all()
    assert not may_have_neighbor(points, targets, 0.99 * min_distances).any()


def test_point_lookup_treats_signed_zeros_as_equal(spark):
    df = make_points_df(spark, [[0.0, 1.0], [-0.0, 1.0], [1.0, 0.0], [1.0, 5e-324]])
    _, point_ids = zip(
        *collect_sorted_rows(blocks.build_blocks(df, 2).locate(df), "id", "point")
    )
    assert (
        len(point_ids) == 4
        and point_ids[0] == point_ids[1]
        and len(set(point_ids)) == 3
    )
