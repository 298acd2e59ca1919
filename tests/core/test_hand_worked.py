"""Run jobs on small inputs and compare the results with hand-computed values."""

from datetime import datetime

import pytest

from panelworks.operators import outliers, statistics
from panelworks.plans import backtests, exploration, quality, releases
from panelworks.workspace import create_literal_table
from tests.awkward import write_tables
from tests.compare import collect_sorted_rows

MAY = datetime(2025, 5, 1)
JUNE = datetime(2025, 6, 1)

SERIES = {
    "AA": [(2000, 1), (2001, 2), (2002, 3)],
    "BB": [(2000, 1), (2001, 3), (2002, 2)],
    "AGG": [(2000, 2), (2001, 2)],
    "CC": [
        (2000, 1),
        (2001, 2),
        (2001, 2),
        (2005, 4),
        (2007, 100),
        (2008, None),
        (None, 7),
    ],
}

# Each tuple is (case, refit, actual, prediction). The residuals are -1, -3, 1 and 1.
FORECASTS = [(1, 1, 0.0, 1.0), (1, 2, 0.0, 3.0), (2, 1, 5.0, 4.0), (2, 2, 5.0, 4.0)]
DIRECTION_PREDICTIONS = [
    (1, 1, "a", "a"),
    (1, 2, "a", "b"),
    (2, 1, "b", "a"),
    (2, 2, "b", "a"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    observations = [(geo, *obs) for geo, series in SERIES.items() for obs in series]
    key = ("COST", "P", "PCH_SM", "AA", 2000)
    tables = {
        "observations": [
            (row_id, "D", None, "A", "COST", "P", "NSA", "PCH_SM", *obs, None, None)
            for row_id, obs in enumerate(observations)
        ],
        "memberships": [
            ("AGG", "AA", 1),
            ("AGG", "BB", 1),
            ("TOP", "AA", 2),
            ("TOP", "BB", 2),
        ],
        "revisions": [
            (1, JUNE, JUNE, "withdraw", *key, None, None, None),
            *[(2, MAY, JUNE, "set", *key, 9.0, None, None)] * 2,
        ],
        "cost_backtests": [
            (case, "m", refit, "AA", 2016 + case, 10.0 * case, *values)
            for case, refit, *values in FORECASTS
        ],
        "direction_backtests": [
            (case, "m", refit, "AA", 2017, *labels)
            for case, refit, *labels in DIRECTION_PREDICTIONS
        ],
    }
    return write_tables(tmp_path_factory.mktemp("hand_worked"), tables)


def assert_rows(df, *expected):
    assert collect_sorted_rows(df) == [pytest.approx(row) for row in expected]


def test_quality_audit(spark, data_dir):
    audit_df = quality.quality_audit(spark, data_dir).filter("geo = 'CC'")
    assert_rows(
        audit_df, ("COST", "P", "PCH_SM", "CC", 7, 1, 1, 1, 5, 1, 2000, 2008, 4, 3)
    )


def test_outlier_summary(spark, data_dir):
    summary_df = quality.outlier_summary(spark, data_dir).filter("geo IN ('CC', '*')")
    assert_rows(
        summary_df,
        ("all", "*", 13, 2, 3, 0.5, 4.5, 1, 1 / 13),
        ("geo", "CC", 5, 2, 4, -1, 7, 1, 0.2),
    )


def test_box_plot_and_summary_statistics(spark):
    df = create_literal_table(
        spark, [("a", x) for x in (-4, 2, 3, 4, 7)], "geo string, x double"
    )
    with_fences_df = outliers.with_fences(df, ["geo"], "x").rows
    assert_rows(
        outliers.compute_box_plot_stats(with_fences_df, ["geo"], "x"),
        ("a", 5, 2, 3, 4, 2, 7, 1, 0),
    )
    assert_rows(
        statistics.describe(df, ["x"]), ("x", 5, 2.4, 16.3**0.5, -4, 2, 3, 4, 7)
    )


def test_area_correlation(spark, data_dir):
    assert_rows(exploration.area_correlation(spark, data_dir), ("AA", "BB", 3, 0.5))


def test_aggregate_fill_error(spark, data_dir):
    assert_rows(
        quality.aggregate_fill_error(spark, data_dir),
        ("AGG", 2, 4, 0.25, 0.75, 0.75**0.5),
    )


def test_residual_histogram_and_density(spark, data_dir):
    nonempty_bins_df = backtests.residual_histogram(spark, data_dir).filter(
        "round_no = 2 AND n_rows > 0"
    )
    assert_rows(nonempty_bins_df, ("m", 2, 1, -3, -2.8, 1), ("m", 2, 20, 0.8, 1, 1))
    density_df = backtests.residual_density(spark, data_dir).filter(
        "round_no = 1 AND point_no = 1"
    )
    assert density_df.first()[3:] == pytest.approx((-1, 1.23114, 0.20532), rel=1e-4)


def test_align_forecast(spark, data_dir):
    aligned_df = backtests.align_forecast(spark, data_dir).drop("model_name", "geo")
    assert_rows(aligned_df, (2017, 10, None), (2018, 20, 2), (2019, None, 4))


def test_observation_versions(spark, data_dir):
    history_df = releases.observation_versions(spark, data_dir).filter("geo = 'AA'")
    assert [
        row[5:] for row in collect_sorted_rows(history_df.filter("time_period = 2000"))
    ] == [
        (0, None, 1, False, None, MAY),
        (1, 2, 9, False, MAY, JUNE),
        (2, 1, None, True, JUNE, None),
    ]


def test_bias_variance_and_intervals_of_stored_refits(spark, data_dir):
    assert_rows(
        backtests.backtest_bias_variance_mse(spark, data_dir), ("m", 2, 4, 3, 2.5, 0.5)
    )
    assert_rows(
        backtests.backtest_bias_variance_01(spark, data_dir),
        ("m", 2, 4, 0.75, 0.5, 0.25),
    )
    rmse_range = 5**0.5 - 1
    assert_rows(
        backtests.backtest_score_intervals(spark, data_dir),
        (
            "rmse",
            "m",
            2,
            1 + rmse_range / 2,
            1 + 0.025 * rmse_range,
            1 + 0.975 * rmse_range,
        ),
        ("weighted_f1", "m", 2, 1 / 6, 0.025 / 3, 0.975 / 3),
    )
