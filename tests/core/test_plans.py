"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

from panelworks import settings
from panelworks.operators import expansion
from panelworks.operators.skew import skew_safe_join
from panelworks.plans import preparation
from panelworks.sources.tables import REQUIRED_COLUMNS, InputTables


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_areas_are_shuffled_and_sorted_once_from_expansion_to_features(
    spark, awkward_dir, capsys
):
    plan = get_query_plan(preparation.feature_table_script(spark, awkward_dir), capsys)
    assert (count("Exchange", plan), count("Sort", plan)) == (1, 1)
    assert "Python" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, capsys):
    tables = InputTables(spark, awkward_dir)
    candidates_df = expansion.build_panel_candidates(
        tables.read("observations"), tables.read("memberships")
    )
    plan = get_query_plan(candidates_df, capsys)
    assert re.search(r"PushedFilters: .*EqualTo\(indic_bt,COST\)", plan)
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == list(REQUIRED_COLUMNS)


def test_selected_area_filter_is_pushed_down_to_the_scan(spark, awkward_dir, capsys):
    plan = get_query_plan(
        preparation.selected_area_features(spark, awkward_dir), capsys
    )
    assert re.search(r"PushedFilters: .*In\(geo, ", plan)


def test_lookup_is_broadcast_only_within_the_size_threshold(spark, capsys):
    limited_session = spark.newSession()
    limited_session.conf.set(settings.BROADCAST_BYTES.key, 1000)
    small_join_df, large_join_df = (
        skew_safe_join(limited_session.range(9), limited_session.range(size), ["id"])
        for size in (100, 200)
    )
    assert count("BroadcastExchange", get_query_plan(small_join_df, capsys)) == 1
    assert count("BroadcastExchange", get_query_plan(large_join_df, capsys)) == 0
