"""Tests for random forest experiments: cluster features, tree depth and walk-forward backtests."""

import numpy as np
import pandas as pd
import pytest

from panelworks.plans import experiments, forests
from tests.brute_force import rmse, weighted_f1
from tests.compare import assert_same_rows
from tests.jobs.test_models import (
    FEATURES,
    KEY,
    PROBABILITY_COLUMNS,
    assert_beats_majority_baseline,
    assert_beats_mean_baseline,
    align_to_feature_rows,
    likeliest,
    split,
)
from tests.runs import runs


def group_by_variant(run) -> dict[str, pd.DataFrame]:
    return dict(list(run.rows.set_index(KEY).sort_index().groupby("variant")))


@runs(experiments.cluster_feature_study)
def test_cluster_feature_changes_predictions_and_beats_baselines(run):
    (train, test), variants = split(run), group_by_variant(run)
    for predictions in variants.values():
        assert predictions.index.equals(test.index)
        assert predictions.groupby("geo").cluster.nunique().max() == 1
        assert_beats_mean_baseline(predictions.pred_cost, train, test)
        assert_beats_majority_baseline(predictions.pred_label, train, test)
    assert (variants["base"].pred_cost != variants["clustered"].pred_cost).any()
    clustered_features = run.written_table("clustered_features")
    train_geos = set(run.expected("clean_panel").query("time_period <= 2016").geo)
    assert (
        (clustered_features.cluster >= 0) == clustered_features.geo.isin(train_geos)
    ).all()
    assert [row["variant"] for row in run.report("variant_metrics")] == [
        "base",
        "clustered",
    ]


@runs(experiments.forest_depth_study)
def test_full_depth_trees_have_lower_training_error(run):
    (train, test), variants = split(run), group_by_variant(run)
    features = pd.concat([train, test]).sort_index()
    for predictions in variants.values():
        assert predictions.index.equals(features.index)
        np.testing.assert_allclose(predictions[PROBABILITY_COLUMNS].sum(axis=1), 1)
        assert (predictions.pred_label == likeliest(predictions)).all()
        assert predictions.pred_cost.between(
            train.target_cost.min(), train.target_cost.max()
        ).all()
        assert (
            predictions.join(features[FEATURES])
            .groupby(FEATURES)
            .pred_cost.nunique()
            .max()
            == 1
        )
    full_metrics, limited_metrics = (
        row for row in run.report("variant_metrics") if row["split_name"] == "train"
    )
    train_predictions = variants["full"].pred_cost[train.index]
    assert full_metrics["rmse"] == pytest.approx(
        rmse(train.target_cost, train_predictions)
    )
    assert (
        full_metrics["rmse"] < limited_metrics["rmse"]
        and full_metrics["accuracy"] > limited_metrics["accuracy"]
    )
    max_depths = run.report("greatest_depths")
    assert max(max_depths["limited"].values()) == 5 < min(max_depths["full"].values())


@runs(forests.deep_forest_export)
def test_deep_forests_fit_training_data_and_reproduce_predictions_after_reload(
    run, spark
):
    train, test = split(run)
    predictions = align_to_feature_rows(run, pd.concat([train, test]))
    assert_beats_mean_baseline(predictions.pred_cost, train, test)
    np.testing.assert_allclose(predictions[PROBABILITY_COLUMNS].sum(axis=1), 1)
    assert (predictions.pred_label == likeliest(predictions)).all()
    assert predictions.query("split_name == 'train'").index.equals(train.index)

    unique_train = predictions.loc[train.drop_duplicates(FEATURES, keep=False).index]
    test_rmse = rmse(test.target_cost, predictions.pred_cost[test.index])
    assert (unique_train.pred_label == unique_train.label_variation).mean() >= 0.99
    assert rmse(unique_train.target_cost, unique_train.pred_cost) < test_rmse / 2
    assert run.report("metrics")["regression"]["rmse"] == pytest.approx(test_rmse)
    assert len(run.written_csv("predictions/classification")) == len(predictions)
    rescored_df = forests.deep_forest_export(
        spark, run.data_dir, models_dir=str(run.out_dir / "models")
    )
    assert_same_rows(rescored_df.toArrow(), run.table)


@runs(experiments.walk_forward_backtest)
def test_walk_forward_backtest_trains_on_prior_years(run):
    train, test = split(run)
    predictions = align_to_feature_rows(run, test)
    features = pd.concat([train, test])
    for year, year_predictions in predictions.groupby("time_period"):
        prior_targets = features.target_cost[features.time_period < year]
        assert set(year_predictions.n_train) == {len(prior_targets)}
        np.testing.assert_allclose(year_predictions.train_mean, prior_targets.mean())
    backtest_rmse = rmse(predictions.target_cost, predictions.pred_cost)
    assert backtest_rmse < rmse(predictions.target_cost, predictions.train_mean)
    assert run.report("backtest_metrics")["overall"]["rmse"] == pytest.approx(
        backtest_rmse
    )
