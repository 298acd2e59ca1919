"""Tests for error bounds of approximate statistics, normal Q-Q tables and outlier triage."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd

from panelworks.plans import backtests, quality
from tests.runs import AWKWARD, CRAMPED, SUPPLIED, runs


def observations(run) -> pd.DataFrame:
    return pd.read_parquet(f"{run.data_dir}/observations.parquet")


@runs(quality.iqr_fences_approx, on=(SUPPLIED, AWKWARD))
def test_approximate_quartiles_are_within_rank_error(run):
    raw = observations(run)
    result = run.rows.set_index(["indic_bt", "unit"])
    groups = raw[np.isfinite(raw.obs_value)].groupby(["indic_bt", "unit"]).obs_value
    assert len(result) == groups.ngroups
    for group_key, values in groups:
        row = result.loc[group_key]
        values = np.sort(values)
        for quartile, p in ((row.q1, 0.25), (row.q3, 0.75)):
            rank_bounds = math.floor((p - 0.001) * len(values)) - 1, math.ceil(
                (p + 0.001) * len(values)
            )
            low, high = values.take(rank_bounds, mode="clip")
            assert low <= quartile <= high
        is_outlier = (values < row.lower_fence - 1e-9) | (
            values > row.upper_fence + 1e-9
        )
        assert (row.n_rows, row.n_outliers) == (len(values), is_outlier.sum())


@runs(quality.year_coverage_approx, on=(SUPPLIED, AWKWARD))
def test_approximate_distinct_counts_are_within_tolerance(run):
    result = run.rows.set_index("time_period")
    for year, year_rows in (
        observations(run).dropna(subset="geo").groupby("time_period")
    ):
        row = result.loc[year]
        series_keys = year_rows[["indic_bt", "cpa2_1", "unit", "geo"]]
        assert (row.n_rows, row.n_missing) == (
            len(year_rows),
            (~np.isfinite(year_rows.obs_value)).sum(),
        )
        exact_counts = np.array(
            [year_rows.geo.nunique(), len(series_keys.drop_duplicates())]
        )
        assert (
            abs([row.n_geos, row.n_series] - exact_counts)
            <= np.maximum(0.05 * exact_counts, 2)
        ).all()


@runs(backtests.residual_normal_qq, on=(SUPPLIED, CRAMPED))
def test_qq_table_pairs_sorted_residuals_with_normal_quantiles(run):
    result_groups = run.rows.sort_values("rank_no").groupby(["model_name", "round_no"])
    for group_key, forecasts in run.expected("usable_forecasts").groupby(
        ["model_name", "round_no"]
    ):
        qq_table = result_groups.get_group(group_key)
        n = len(forecasts)
        plotting_positions = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
        plotting_positions[[0, -1]] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
        quantiles = [NormalDist().inv_cdf(p) for p in plotting_positions]
        assert list(qq_table.rank_no) == list(range(1, n + 1))
        assert list(qq_table.residual) == sorted(forecasts.residual)
        np.testing.assert_allclose(qq_table.normal_quantile, quantiles, atol=1e-12)
        coefficients = (
            np.polyfit(quantiles, qq_table.residual, 1) if n > 1 else [np.nan, np.nan]
        )
        np.testing.assert_allclose(
            qq_table[["line_slope", "line_intercept"]], [coefficients] * n, atol=1e-9
        )


@runs(quality.triage_outliers, on=(SUPPLIED, AWKWARD))
def test_triage_assigns_one_decision_per_outlier(run):
    summary = run.expected("outlier_summary")
    result = run.rows
    assert (
        len(result)
        == result.row_id.nunique()
        == summary[summary.scope == "geo"].n_outliers.sum()
    )
    retained = result[result.decision == "keep"]
    imputed = result[result.decision == "impute"]
    assert retained.resolved_value.equals(retained.obs_value)
    fences = imputed.lower_fence - 1e-9, imputed.upper_fence + 1e-9
    assert imputed.resolved_value.between(*fences).all()
    assert result.resolved_value.isna().equals(result.decision == "drop")
