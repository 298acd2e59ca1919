"""Tests for training shallow forests with categorical features from per-bag histograms."""

from dataclasses import replace

import pytest

from panelworks.models import forestry
from panelworks.models.layout import TrainingLayout
from tests.core.test_forests import (
    CLASSIFICATION_SPEC,
    REGRESSION_SPEC,
    make_noisy_rows,
)


@pytest.mark.parametrize(
    "spec", [REGRESSION_SPEC, CLASSIFICATION_SPEC], ids=["costs", "calls"]
)
@pytest.mark.parametrize("n_known", [4, 3], ids=["all known", "one unknown"])
def test_known_categories_skip_level_wise_passes(spark, monkeypatch, spec, n_known):
    spec = replace(spec, n_trees=13, categories=(("c", 2), ("d", n_known))).with_limits(
        5, 4
    )
    layout = TrainingLayout.arrange(spec, spark.createDataFrame(make_noisy_rows(300)))
    samples = layout.samples([1])
    original = forestry.tallied_cuts
    calls = []
    monkeypatch.setattr(
        forestry, "tallied_cuts", lambda *args: calls.append(args[0]) or original(*args)
    )
    (forest,) = forestry.train_shallow_forests(layout, samples)
    assert any(called_layout is layout for called_layout in calls) == (n_known < 4)
    (nodes,) = forestry._train_level_wise(layout, samples)
    assert forest.table == forestry._build_node_table(
        nodes, samples[0].rule, 0, forestry.TREE_TOP_PART
    )


def test_flushing_histograms_early_produces_same_trees(spark, monkeypatch):
    monkeypatch.setattr("panelworks.models.layout._PARCEL_PAIRS", 13 * 60)
    spec = replace(REGRESSION_SPEC, n_trees=13).with_limits(5, 4)
    layout = TrainingLayout.arrange(spec, spark.createDataFrame(make_noisy_rows(300)))
    samples = layout.samples(range(4))
    expected = [
        nodes.tobytes() for nodes in forestry._train_from_histograms(layout, samples, 2)
    ]
    monkeypatch.setattr(forestry, "HELD_SUM_BYTES", 0)
    assert [
        nodes.tobytes() for nodes in forestry._train_from_histograms(layout, samples, 2)
    ] == expected
