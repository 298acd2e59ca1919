"""Tests for isolating skewed areas without rejoining the full dataset."""

from collections import Counter

import pytest

from panelworks import settings
from panelworks.operators import expansion
from panelworks.operators.skew import make_group_filter, split_by_skew_uncached
from panelworks.workspace import materialize, create_literal_table


@pytest.fixture(scope="module")
def limited(spark):
    session = spark.newSession()
    session.conf.set(settings.TASK_ROWS.key, 40)
    return session


def test_a_few_skewed_groups_are_isolated_without_a_join(limited, capsys):
    # The second key is synthetic: a byte that is not valid UTF-8.
    key_expr = "CASE id % 3 WHEN 1 THEN string(X'FF') WHEN 2 THEN string(id) END AS geo"
    groups = split_by_skew_uncached(
        limited.range(300).selectExpr("id", key_expr), ["geo"]
    )
    groups.light.explain()
    assert "Join" not in capsys.readouterr().out
    assert (groups.light.count(), groups.heavy.count()) == (100, 200)


@pytest.mark.parametrize("n_groups", [0, 3, 50])
def test_group_filter_is_consistent_for_short_and_long_key_lists(spark, n_groups):
    filter_groups = make_group_filter(materialize(spark.range(n_groups)), ["id"])
    df = spark.range(60)
    assert sorted(row.id for row in filter_groups(df, "semi").collect()) == list(
        range(n_groups)
    )
    assert sorted(row.id for row in filter_groups(df, "anti").collect()) == list(
        range(n_groups, 60)
    )


def test_area_skewed_by_aggregate_expansion_keeps_all_rows(limited):
    sizes = {"A": 20, "B": 3, "EAST": 25, "WEST": 25, "X": 50, None: 60}
    rows = [(geo, n) for geo, size in sizes.items() for n in range(size)]
    rows = create_literal_table(limited, rows, "geo string, n int")
    memberships = [
        ("EAST", "A", 1),
        ("EAST", "A", 1),
        ("EAST", "B", 1),
        ("WEST", "A", 2),
    ]
    memberships_df = create_literal_table(
        limited, memberships, "agg_code string, member_geo string, src_order int"
    )

    def filter_areas(expanded_df):
        return expanded_df.filter("NOT geo <=> 'X'")

    areas = expansion.expand_and_split_by_area(rows, memberships_df, filter_areas)
    expected = filter_areas(expansion.expand_to_members(rows, memberships_df)).collect()
    assert Counter(areas.rows.collect()) == Counter(expected) and areas.n_rows == len(
        expected
    )
    assert Counter(row.geo for row in areas.heavy.collect()) == {"A": 70, None: 60}
