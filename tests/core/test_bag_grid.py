"""Tests for computing a node's histograms as marginal sums over its region of the bin grid."""

import numpy as np
import pytest

from panelworks.kernels.bag_sums import BagSums
from panelworks.kernels.nodes import (
    TreeBuilder,
    TreeRouter,
    grow_subtrees,
    create_root_nodes,
)
from panelworks.kernels.parcels import SampledRows
from panelworks.kernels.splits import SplitRule
from panelworks.models import forestry
from panelworks.models.layout import TrainingSample
from panelworks.models.levels import make_histogram_split_finder


class FailingRouter(TreeRouter):
    def leaves(self, *_):
        raise AssertionError("cells were sent down the tree")


@pytest.mark.parametrize("class_weights", [(), (1.0, 2.0, 0.5)], ids=["costs", "calls"])
def test_histogram_tree_matches_row_based_tree_without_routing_cells(class_weights):
    rng = np.random.default_rng(3)
    edges = tuple(np.arange(n) + 0.5 for n in (6, 1, 0, 4))
    rule = SplitRule(class_weights, 1.0, (False,) * 4, edges, 2, 6)
    values = rng.integers([7, 2, 1, 5], size=(300, 4)).astype(float)
    labels = np.where(values[:, 0] < 3, 1, rng.integers(3, size=300))
    counts = rng.integers(1, 4, size=300)
    sums = BagSums(rule, 1, 1000)
    sums.count(
        SampledRows(values, labels, np.arange(301), np.r_[0, counts.cumsum()][:, None])
    )

    tree_top = forestry._TreeTop(
        TrainingSample(0, rule, (0, 2)), range(1), seed=5, branch_draws=1
    )
    find_splits = make_histogram_split_finder(sums)
    while tree_top.is_open().any():
        frontier = tree_top.front()
        tree_top.split(
            find_splits(frontier._replace(router=FailingRouter(*frontier.router)))
        )

    expected = TreeBuilder(rule, create_root_nodes(rule, range(1), seed=5))
    grow_subtrees(
        expected,
        np.zeros(300, int),
        values,
        rule.sums(labels, counts),
        (labels, labels),
    )
    assert len(tree_top.nodes()) > 20 and np.array_equal(
        tree_top.nodes(), expected.nodes()
    )
