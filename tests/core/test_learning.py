"""Tests for metrics, pruning, model persistence and resampling on small synthetic datasets."""

from dataclasses import replace

import numpy as np
import pytest

from panelworks.kernels.splits import all_bin_edges
from panelworks.models import evaluation
from panelworks.models.estimators import Model, fit
from panelworks.models.specs import (
    DIRECTION_FOREST,
    DIRECTION_TREE,
    REGRESSION_TREE,
)
from panelworks.operators import metrics
from panelworks.workspace import create_literal_table
from tests.compare import collect_sorted_rows

SYNTHETIC_FEATURES = ("a", "b", "c", "d")


def make_synthetic_df(spark, n_rows: int, seed: int, noise: float = 0.0):
    """Generate rows whose target and label depend on two of the four features."""
    rng = np.random.default_rng(seed)
    features = rng.integers(5, size=(n_rows, 4)).astype(float)
    targets = 3.0 * (features[:, 0] > 1) + features[:, 1] + rng.normal(0, noise, n_rows)
    labels = np.where(targets > 3.5, "aumento", "stabile")
    return create_literal_table(
        spark,
        zip(*features.T.tolist(), targets.tolist(), labels.tolist()),
        "a double, b double, c double, d double, target_cost double, label_variation string",
    )


def test_regression_metrics_match_hand_computed_values(spark):
    df = create_literal_table(
        spark, [(1, 1), (2, 2), (3, 4), (4, 6)], "y double, p double"
    )
    actual = metrics.regression_metrics(df, "y", "p").first()
    assert tuple(actual) == pytest.approx((4, 1.25, 1.25**0.5, 0.75, 0))


@pytest.mark.parametrize("undefined", [0, 1])
def test_class_scores_match_hand_computed_values(spark, undefined):
    df = create_literal_table(spark, zip("aaabbc", "aabbab"), "y string, p string")
    counts_df = metrics.confusion_counts(df, "y", "p")
    scores_df = metrics.compute_class_scores(counts_df, undefined=undefined)
    assert collect_sorted_rows(
        scores_df, "class_label", "precision_score", "recall_score"
    ) == [
        ("a", 2 / 3, 2 / 3),
        ("b", 1 / 3, 1 / 2),
        ("c", undefined, 0),
    ]
    overall = metrics.classifier_metrics(counts_df).first()
    assert tuple(overall) == pytest.approx((6, 1 / 2, 7 / 18, 7 / 15))


def test_predictions_are_unchanged_by_repartitioning_or_save_and_load(spark, tmp_path):
    spec = replace(
        DIRECTION_FOREST, features=SYNTHETIC_FEATURES, n_trees=5, max_depth=3
    )
    train_df = make_synthetic_df(spark, 300, seed=1, noise=1)
    test_df = make_synthetic_df(spark, 50, seed=2)
    model = fit(spec, train_df)
    model.save(spark, str(tmp_path))
    expected = collect_sorted_rows(model.score(test_df))
    assert (
        collect_sorted_rows(Model.load(spark, str(tmp_path)).score(test_df)) == expected
    )
    assert (
        collect_sorted_rows(fit(spec, train_df.repartition(5)).score(test_df))
        == expected
    )
    assert set(collect_sorted_rows(model.score(test_df), "prob_diminuzione")) == {(0,)}


@pytest.mark.parametrize("spec", [REGRESSION_TREE, DIRECTION_TREE], ids=["mse", "gini"])
def test_refitted_trees_learn_a_noiseless_target_exactly(spark, spec):
    spec = replace(spec, features=SYNTHETIC_FEATURES)
    train_df = make_synthetic_df(spark, 2000, seed=1)
    test_df = make_synthetic_df(spark, 200, seed=2)
    decomposition = evaluation.decompose_bias_variance(
        spec, train_df, test_df, replicates=4
    ).first()
    assert (decomposition.n_test, decomposition.loss, decomposition.pred_variance) == (
        200,
        0,
        0,
    )


def test_frequent_value_does_not_reduce_bin_count():
    edges = all_bin_edges(np.r_[np.zeros(500), 1:501], max_bins=32)
    assert len(set(edges)) == 31 and edges[0] == 0.5
