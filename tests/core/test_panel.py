"""Hand-computed test cases for expansion, cleaning, features and the matrix."""

from dataclasses import replace

import pytest

from panelworks.operators import cleaning, expansion, outliers, quality, selection
from panelworks.operators.features import build_features
from panelworks.operators.matrix import build_matrix
from panelworks.operators.triage import triage_outliers
from panelworks.rules import NOTEBOOK_RULES, SCRIPT_RULES
from panelworks.workspace import create_literal_table
from tests.compare import collect_sorted_rows

MEMBERSHIPS_SCHEMA = "agg_code string, member_geo string, src_order int"


def make_panel_df(spark, **series):
    observations = [
        (geo, *entry)
        for geo, values in series.items()
        for entry in enumerate(values, 1)
    ]
    rows = [(row_id, *obs) for row_id, obs in enumerate(observations)]
    return create_literal_table(
        spark, rows, "row_id long, geo string, time_period int, obs_value double"
    )


def test_observed_row_overrides_expanded_rows_even_when_null(spark):
    panel_df = make_panel_df(spark, A=[1], B=[2], x=[None])
    memberships = [
        ("A", "x", 1),
        ("A", "y", 1),
        ("B", "x", 2),
        ("B", "y", 2),
        ("B", "z", 2),
    ]
    candidates_df = expansion.expand_to_members(
        panel_df, create_literal_table(spark, memberships * 2, MEMBERSHIPS_SCHEMA)
    )
    expanded_df = expansion.prefer_observed(candidates_df).rows
    assert collect_sorted_rows(expanded_df, "geo", "obs_value") == [
        ("x", None),
        ("y", 1),
        ("y", 2),
        ("z", 2),
    ]


def test_outlier_filter_also_drops_nulls(spark):
    panel_df = make_panel_df(
        spark, x=[1, 2, 3, 4, 5, 100, None], on_fence=[1, 2, 3, 4, 5, 8.5]
    )
    filtered_df = outliers.remove_outliers(panel_df, ["geo"], "obs_value").rows
    assert collect_sorted_rows(filtered_df.groupBy("geo").count()) == [
        ("on_fence", 6),
        ("x", 5),
    ]


def test_default_features(spark):
    features_df = build_features(make_panel_df(spark, x=[2, 0, 0, -2, 5, 5.8, 6]))
    assert collect_sorted_rows(
        features_df.drop("row_id", "geo", "prev_cost", "rolling_mean_5")
    ) == [
        (2, 0, 0, -100, "diminuzione", 0, 0, 0, 0, 0),
        (4, -2, 5, 100, "diminuzione", -1, 1.4, 0, 1, 0),
        (5, 5, 5.8, -350, "diminuzione", 1, 3.6, 0, 0, 2.5),
        (6, 5.8, 6, 16, "aumento", 2.9, 4.3, 0, 1, 3.9),
    ]


def test_script_features(spark):
    features_df = build_features(
        make_panel_df(spark, x=[2, 0, 0, -2, 5, 5.8, 6]), SCRIPT_RULES
    )
    columns = [
        "time_period",
        "target_cost",
        "label_variation",
        "grew_last_year",
        "pct_change_3",
    ]
    assert collect_sorted_rows(features_df, *columns) == [
        (2, 0, "diminuzione", 0, 0),
        (4, 5, "stabile", 0, 0),
        (5, 5.8, "diminuzione", 0, 0),
        (6, 6, "stabile", 1, 0),
        (7, None, "stabile", 1, -4),
    ]


def test_features_support_any_entity_table_with_custom_rules(spark):
    readings = [(7, day, kwh, day) for day, kwh in enumerate([10.0, 10.6, 10.7, 9.0])]
    df = create_literal_table(
        spark, readings, "meter int, day long, kwh double, reading_no long"
    )
    panel_df = selection.to_panel(df, "meter", "day", "kwh", tie_break="reading_no")
    features_df = build_features(
        panel_df, replace(SCRIPT_RULES, label_threshold=5, mean_windows=(2,))
    )
    _, labels, means = zip(
        *collect_sorted_rows(features_df, "row_id", "label_variation", "rolling_mean_2")
    )
    assert labels == ("aumento", "stabile", "diminuzione")
    assert means == pytest.approx((10.6, 10.65, 9.85))


def test_matrix_averages_duplicates_and_imputes_gaps_with_the_area_mean(spark):
    observations = [("x", 1, 1.0), ("x", 1, 3.0), ("x", 2, 8.0), ("y", 3, 5.0)]
    panel_df = create_literal_table(
        spark, observations, "geo string, time_period int, obs_value double"
    )
    assert collect_sorted_rows(
        build_matrix(panel_df, NOTEBOOK_RULES.precision).cells()
    ) == [
        ("x", 1, 2, False, -1),
        ("x", 2, 8, False, 1),
        ("x", 3, 5, True, 0),
        ("y", 1, 5, True, 1),
        ("y", 2, 5, True, -1),
        ("y", 3, 5, False, 0),
    ]


def test_values_below_min_value_do_not_count_toward_coverage(spark):
    panel_df = make_panel_df(spark, thin=[1, -1, -2], covered=[1, -1, 2, None])
    filtered_df = cleaning.filter_by_coverage(panel_df, min_years=2, min_value=0).rows
    assert collect_sorted_rows(filtered_df, "geo", "obs_value") == [
        ("covered", x) for x in (None, 1, 2)
    ]


def test_coverage_estimates_are_independent_of_duplicates_and_partitioning(spark):
    def estimate_coverage(n_copies: int):
        df = spark.range(0, 60_000 * n_copies, numPartitions=n_copies**2).selectExpr(
            "'COST' indic_bt",
            "string(id % 60000) cpa2_1",
            "string(NULL) unit",
            "string(id % 20000) geo",
            "2020 time_period",
            "1D obs_value",
        )
        return quality.estimate_year_coverage(df).select("n_geos", "n_series").first()

    assert (
        estimate_coverage(1)
        == estimate_coverage(3)
        == pytest.approx((20_000, 60_000), rel=0.03)
    )


def test_triage_distinguishes_shocks_from_data_errors(spark):
    baseline = [1.0, 2.0, 1.5, 2.5, 1.0, 2.0, 1.5, 2.5, 1.0, 2.0, 1.5, 2.5]
    panel_df = make_panel_df(
        spark,
        shared=[*baseline, 9],
        fellow=[*baseline, 8],
        typo=[*baseline, 8.5 * 100],
        lasting=[*baseline, 9, 8],
        lone=[*baseline, 9, 1.5],
        cut_off=[*baseline, None, 9],
    )
    memberships = [
        ("A", "shared", 1),
        ("A", "fellow", 1),
        ("B", "fellow", 1),
        ("B", "typo", 1),
    ]
    triaged_df = triage_outliers(
        panel_df.dropna(), create_literal_table(spark, memberships, MEMBERSHIPS_SCHEMA)
    )
    assert collect_sorted_rows(triaged_df, "geo", "decision", "resolved_value") == [
        ("cut_off", "drop", None),
        ("fellow", "keep", 8),
        ("lasting", "keep", 8),
        ("lasting", "keep", 9),
        ("lone", "impute", 2),
        ("shared", "keep", 9),
        ("typo", "impute", 2.5),
    ]
