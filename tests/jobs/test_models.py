"""Tests for modelling jobs: held-out accuracy and metrics recomputed from job outputs."""

import numpy as np
import pandas as pd
import pytest

from panelworks.functions.direction import LABELS
from panelworks.operators.features import MODEL_FEATURES
from panelworks.plans import forests, stability, streams
from tests.brute_force import rmse, weighted_f1
from tests.compare import assert_same_rows
from tests.runs import runs

KEY = ["geo", "row_id"]
FEATURES = list(MODEL_FEATURES)
PROBABILITY_COLUMNS = [f"prob_{label}" for label in LABELS]


def split(run, query_name: str = "feature_table") -> tuple[pd.DataFrame, pd.DataFrame]:
    features = run.expected(query_name).set_index(KEY).sort_index()
    return features[features.time_period <= 2016], features[features.time_period > 2016]


def align_to_feature_rows(run, expected: pd.DataFrame) -> pd.DataFrame:
    """Return the result sorted by key, asserting that shared columns match the feature rows."""
    result = run.rows.set_index(KEY).sort_index()
    shared_cols = result.columns.intersection(expected.columns)
    pd.testing.assert_frame_equal(
        result[shared_cols], expected.sort_index()[shared_cols]
    )
    return result


def assert_beats_mean_baseline(
    predicted: pd.Series, train: pd.DataFrame, test: pd.DataFrame
):
    assert predicted.between(train.target_cost.min(), train.target_cost.max()).all()
    baseline = rmse(test.target_cost, train.target_cost.mean())
    assert rmse(test.target_cost, predicted[test.index]) < baseline


def assert_beats_majority_baseline(predicted, train: pd.DataFrame, test: pd.DataFrame):
    actual = test.label_variation
    assert (actual == predicted).mean() > (
        actual == train.label_variation.mode()[0]
    ).mean()


def likeliest(predictions: pd.DataFrame) -> np.ndarray:
    return np.array(LABELS)[predictions[PROBABILITY_COLUMNS].to_numpy().argmax(axis=1)]


@runs(forests.regression_export)
def test_regression_export(run):
    train, test = split(run)
    predictions = align_to_feature_rows(run, pd.concat([train, test]))
    assert_beats_mean_baseline(predictions.pred_cost, train, test)
    assert predictions.pred_cost.equals(predictions.pred_cost.round(1))
    exported = run.written_csv(forests.REGRESSION_CSV)
    assert (tuple(exported.columns), len(exported)) == (
        forests.REGRESSION_CSV_COLUMNS,
        len(predictions),
    )


@runs(forests.classification_export)
def test_classification_export(run):
    train, test = split(run)
    predictions = align_to_feature_rows(run, test)
    assert_beats_majority_baseline(likeliest(predictions), train, test)
    assert (
        predictions[PROBABILITY_COLUMNS]
        .sum(axis=1)
        .round(9)
        .isin([0.9, 1.0, 1.1])
        .all()
    )


@runs(forests.batch_score, streams.stream_score)
def test_scoring_with_saved_forests(run):
    train, test = split(run)
    predictions = align_to_feature_rows(run, test)
    assert_beats_mean_baseline(predictions.pred_cost, train, test)
    assert_beats_majority_baseline(predictions.pred_label, train, test)
    assert list(predictions.pred_label) == list(likeliest(predictions))
    np.testing.assert_allclose(predictions[PROBABILITY_COLUMNS].sum(axis=1), 1)


@runs(streams.stream_score)
def test_batch_scoring_matches_streaming_with_same_models(run, spark):
    scored_df = forests.batch_score(
        spark, run.data_dir, models_dir=str(run.out_dir / "models")
    )
    assert_same_rows(scored_df.select(run.table.column_names).toArrow(), run.table)


@runs(forests.next_year_forecast)
def test_next_year_forecast_uses_latest_row_per_area(run):
    features = run.expected("feature_table_script").sort_values(
        ["time_period", "row_id"]
    )
    latest = features.groupby("geo").last()
    forecasts = run.rows.set_index("geo").sort_index()
    assert forecasts.obs_value.equals(latest.obs_value)
    assert forecasts.forecast_period.equals(latest.time_period + 1)
    assert forecasts.pred_cost.corr(forecasts.obs_value) > 0


@runs(forests.forest_forecast_by_area)
def test_forecast_horizon_is_one_year(run):
    features = run.expected("feature_table")
    forecasts = run.rows.dropna(subset="forecast")
    expected = set(zip(features.geo, features.time_period + 1))
    assert set(zip(forecasts.geo, forecasts.time_period)) == expected
    assert forecasts.forecast.corr(forecasts.observed) > 0.5


@runs(forests.smote_training_set)
def test_smote_interpolates_between_same_class_neighbours(run):
    train, _ = split(run)
    result = run.rows
    assert set(result.label_variation.value_counts()) == {
        train.label_variation.value_counts().max()
    }
    assert sorted(result[result.copy_no == 0].set_index(KEY).index) == list(train.index)
    assert (
        result.groupby(KEY)
        .copy_no.max()
        .equals(result.groupby(KEY).size().astype("int32") - 1)
    )
    for label, synthetic in result[result.copy_no > 0].groupby("label_variation"):
        class_features = train[train.label_variation == label][FEATURES]
        base_points = class_features.loc[
            list(zip(synthetic.geo, synthetic.row_id))
        ].to_numpy()
        neighbours = class_features.loc[
            list(zip(synthetic.neighbour_geo, synthetic.neighbour_row_id))
        ].to_numpy()
        interpolated = base_points + synthetic.mix.to_numpy()[:, None] * (
            neighbours - base_points
        )
        np.testing.assert_allclose(synthetic[FEATURES], interpolated, atol=1e-12)
        fifth_neighbour_distances = [
            np.sort(np.linalg.norm(class_features.to_numpy() - point, axis=1))[5]
            for point in base_points
        ]
        assert (
            np.linalg.norm(neighbours - base_points, axis=1)
            <= np.add(fifth_neighbour_distances, 1e-9)
        ).all()
        assert (
            (synthetic.geo != synthetic.neighbour_geo)
            | (synthetic.row_id != synthetic.neighbour_row_id)
        ).all()
    assert result.mix.mean() == pytest.approx(0.5, abs=0.1)


@runs(forests.compare_balancing)
def test_balancing_variants_use_same_test_set(run):
    support = split(run)[1].label_variation.value_counts().sort_index()
    assert set(run.rows.variant) == {"base", "smote", "weighted"}
    for _, metrics in run.rows.sort_values("label_variation").groupby("variant"):
        confusion_matrix = metrics[[f"n_{label}" for label in LABELS]].to_numpy()
        assert (
            list(metrics.support) == list(confusion_matrix.sum(axis=1)) == list(support)
        )
        np.testing.assert_allclose(
            metrics.class_precision,
            confusion_matrix.diagonal() / confusion_matrix.sum(axis=0),
        )
        np.testing.assert_allclose(
            metrics.balanced_accuracy, (confusion_matrix.diagonal() / support).mean()
        )
        assert (metrics.balanced_accuracy > 0.5).all()


@runs(forests.feature_importance, forests.regression_feature_importance)
def test_feature_importances_are_ranked_and_sum_to_one(run):
    for _, importances in run.rows.groupby(run.rows.index // len(FEATURES)):
        assert sorted(importances.feature) == sorted(FEATURES)
        assert list(importances.importance_rank) == [1, 2, 3, 4]
        assert (
            importances.importance.is_monotonic_decreasing
            and importances.importance.min() > 0
        )
        assert importances.importance.sum() == pytest.approx(1)


@runs(forests.tune_forest)
def test_tuning_validates_on_last_training_years(run):
    (train, test), result = split(run), run.rows
    fit_set = train[train.time_period <= 2012]
    holdout = train[train.time_period > 2012]
    (best,) = result[result.is_best].itertuples()
    assert (len(result), best.n_fit, best.n_holdout) == (9, len(fit_set), len(holdout))
    assert best.baseline_rmse == pytest.approx(
        rmse(holdout.target_cost, fit_set.target_cost.mean())
    )
    assert result.rmse.min() == best.rmse < best.baseline_rmse
    assert run.report("best_forest_metrics")["n_rows"] == len(test)


@runs(forests.outlier_effect_models)
def test_removing_outliers_lowers_rmse(run):
    (train, test), result = split(run), run.rows.set_index(["variant", "model_name"])
    forest_metrics = result.loc["removed", "forest"]
    assert (len(result.dropna()), forest_metrics.n_train, forest_metrics.n_test) == (
        4,
        len(train),
        len(test),
    )
    assert forest_metrics.rmse < min(
        forest_metrics.baseline_rmse, result.rmse["kept", "forest"]
    )


@runs(stability.bootstrap_sample)
def test_bootstrap_samples_match_theoretical_distribution(run):
    targets = split(run)[0].target_cost
    replicates = run.rows
    n = len(targets)
    standard_error = targets.std(ddof=0) / np.sqrt(len(targets))
    assert sorted(replicates.replicate_no) == list(range(1, 201)) and set(
        replicates.n_draws
    ) == {n}
    np.testing.assert_allclose(
        replicates.n_distinct, n * (1 - (1 - 1 / n) ** n), atol=2 * np.sqrt(n)
    )
    np.testing.assert_allclose(
        replicates.mean_target, targets.mean(), atol=6 * standard_error
    )
    assert 0.7 * standard_error < replicates.mean_target.std() < 1.3 * standard_error


@runs(stability.bootstrap_rmse, stability.bootstrap_f1)
def test_bootstrap_intervals(run):
    (train, test), replicates = split(run), run.rows
    if "rmse" in replicates:
        scores = replicates.rmse
        baseline = rmse(test.target_cost, train.target_cost.mean())
        assert scores.median() < baseline
    else:
        scores = replicates.weighted_f1
        baseline = weighted_f1(test.label_variation, train.label_variation.mode()[0])
        assert scores.median() > baseline
    assert (
        sorted(replicates.replicate_no) == list(range(1, 201))
        and scores.nunique() > 100
    )
    (summary,) = (
        replicates.drop(columns=["replicate_no", scores.name])
        .drop_duplicates()
        .to_numpy()
    )
    interval = np.percentile(scores, [2.5, 97.5])
    np.testing.assert_allclose(summary, [len(train), len(test), baseline, *interval])
    histogram = run.written_csv("score_histogram")
    assert (len(histogram), histogram.n_rows.sum()) == (20, 200)


@runs(stability.bias_variance_mse, stability.bias_variance_01)
def test_forest_has_lower_variance_than_single_tree(run):
    result = run.rows.set_index("model_name")
    assert set(result.n_test) == {len(split(run)[1])}
    assert 0 < result.pred_variance["forest"] < result.pred_variance["tree"]
    bias = result.bias if "bias" in result else result.bias_sq
    assert (abs(result.loss - bias) <= result.pred_variance + 1e-9).all()
    assert "noise" not in result or (result.noise == 0).all()


def assert_manifest_counts(run, **sources: pd.DataFrame):
    manifest = run.rows.set_index("output_name")
    for name, source in sources.items():
        expected_counts = len(source), source.reset_index().geo.nunique()
        assert (manifest.n_rows[name], manifest.n_geos[name]) == expected_counts
    assert list(manifest.index[manifest.score.isna()]) == ["dataset_for_models"]
