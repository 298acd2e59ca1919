"""Tests that skew handling preserves results and spreads hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lag,
    lead,
    lit,
    percentile,
    pmod,
    row_number,
    spark_partition_id,
)

from panelworks.operators import ordering, quality, quantiles, skew
from panelworks.workspace import materialize, create_literal_table
from tests.compare import assert_same_rows, collect_sorted_rows

N_ROWS = 3000


@pytest.fixture(scope="module")
def skewed(cramped):
    """Return many small groups and two hot keys (one null) with a third of the rows each."""
    group_key = expr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 200) END"
    )
    value = pmod(F.hash("id"), lit(500)) / 10
    return materialize(
        cramped.range(N_ROWS).select("id", group_key.alias("g"), value.alias("x"))
    )


def test_split_by_skew_isolates_only_hot_keys(skewed):
    groups = skew.split_by_skew(skewed, ["g"])
    assert collect_sorted_rows(groups.heavy.groupBy("g").count()) == [
        (None, N_ROWS / 3),
        ("hot", N_ROWS / 3),
    ]
    assert groups.light.count() == N_ROWS / 3


def test_window_partitions_stay_below_twice_task_row_limit(skewed):
    def add_partition_size(df, windows):
        def build_size_column(window):
            unbounded_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return {"size": count("*").over(unbounded_window)}

        return windows.look_around(df, build_size_column)

    sizes_df = ordering.apply_ordered_windows(
        skewed, ["g"], ["x", "id"], add_partition_size
    )
    task_row_limit = skew.task_rows(skewed.sparkSession, skewed.count())
    assert sizes_df.agg(F.max("size")).first()[0] < 2 * task_row_limit


@pytest.mark.parametrize("group", [["g"], []])
def test_ranks_match_native_window(skewed, group):
    window = Window.partitionBy(*group)
    expected_df = skewed.select(
        "id", row_number().over(window.orderBy("x", "id")), count("*").over(window)
    )
    ranked_df = ordering.with_rank(skewed, group, ["x", "id"], "rank", "size")
    assert collect_sorted_rows(ranked_df, "id", "rank", "size") == collect_sorted_rows(
        expected_df
    )


def test_lag_and_lead_span_slices_emptied_by_filter(skewed):
    def build_offset_columns(window):
        return {"back": lag("x", 4).over(window), "ahead": lead("x", 2).over(window)}

    def filter_and_add_offsets(df, windows):
        filtered_df = df.where("id < 100 OR id > 2800 OR id % 900 < 2")
        return windows.look_around(filtered_df, build_offset_columns, before=4, after=2)

    expected_df = filter_and_add_offsets(skewed, ordering.WindowOps(["g"], ["id"]))
    assert collect_sorted_rows(
        ordering.apply_ordered_windows(skewed, ["g"], ["id"], filter_and_add_offsets)
    ) == collect_sorted_rows(expected_df)


def test_quantiles_match_exact_percentiles(skewed):
    levels = {"least": 0.0, "low": 0.025, "q3": 0.75, "most": 1.0}
    expected_df = skewed.groupBy("g").agg(
        *[percentile("x", p).alias(name) for name, p in levels.items()]
    )
    actual_df = quantiles.compute_group_quantiles(skewed, ["g"], "x", levels)
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_unsalted_join(cramped, skewed, how):
    high_fanout_rows = [(key, y) for key in ("8", None) for y in range(100)]
    lookup_df = create_literal_table(
        cramped,
        [("hot", 1), ("hot", 2), ("5", 3), *high_fanout_rows],
        "g string, y int",
    )
    joined_df = skew.skew_safe_join(skewed, lookup_df, ["g"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "g", how)
    )


def test_repeat_rows_numbers_copies_consecutively(cramped):
    df = create_literal_table(
        cramped, [("none", 0), ("one", 1), ("many", 121)], "name string, times long"
    )
    copies = collect_sorted_rows(skew.repeat_rows(df, "times", "copy"), "name", "copy")
    assert copies == [("many", copy_no) for copy_no in range(1, 122)] + [("one", 1)]


def test_audit_partition_count_scales_with_input_size(cramped):
    geo_expr = "IF(id % 4 = 0, NULL, string(id div 8)) AS geo"
    df = cramped.range(32_000).selectExpr(
        "id AS row_id", geo_expr, "int(id % 4 * 2) AS time_period", "1D AS obs_value"
    )
    audit_df = quality.audit_series(df, ["geo"]).withColumn(
        "task", spark_partition_id()
    )
    audit_pdf = audit_df.toPandas()
    assert audit_pdf.groupby("task").size().max() < 120
    metric_counts = audit_pdf.value_counts(
        ["n_rows", "n_repeated_rows", "n_years", "n_gap_years"]
    )
    assert metric_counts.to_dict() == {(6, 3, 3, 2): 4000, (8000, 7999, 1, 0): 1}
