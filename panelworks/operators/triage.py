"""Classify outliers as genuine shocks or data errors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from panelworks.functions.numeric import as_column
from panelworks.operators.expansion import deduplicate_memberships
from panelworks.operators.geography import country_letters
from panelworks.operators.outliers import with_fences
from panelworks.operators.selection import PANEL_COLUMNS
from panelworks.operators.skew import skew_safe_join
from panelworks.workspace import materialize

KEEP, IMPUTE, DROP = "keep", "impute", "drop"

_AREA_YEAR_KEY = ["geo", "time_period"]


def triage_outliers(
    changes: DataFrame,
    memberships: DataFrame,
    min_peer_share: float = 0.5,
    max_excess: float = 3.0,
) -> DataFrame:
    """Decide whether to keep, impute or drop each value outside its area's outlier fences.

    A genuine shock also appears in other data. An outlier is *corroborated* if it ``persists``,
    meaning that an adjacent year of its area is an outlier on the same side, or if its
    ``peer_share`` (the fraction of related areas beyond their own quartile on that side) is at
    least ``min_peer_share``.

    - ``keep``: corroborated, and its deviation from the area's median is at most ``max_excess``
      times the largest deviation among its fence, the adjacent years and the peer average. A
      misplaced decimal point in a crisis year is therefore still treated as an error.
    - ``impute``: otherwise, if the area has non-outlier values in the same or an adjacent year.
      Their mean becomes the ``resolved_value``.
    - ``drop``: there are no values to impute from.
    """
    flagged = with_fences(changes, ["geo"], "obs_value")
    area_years = materialize(
        flagged.map(lambda df: _with_adjacent_years(_aggregate_area_years(df))).rows
    )
    evidence = area_years.filter("has_outlier").join(
        _compute_peer_stats(area_years, memberships), _AREA_YEAR_KEY
    )

    def select_by_side(high: Column | str, low: Column | str) -> Column:
        return when(col("side") > 0, as_column(high)).otherwise(as_column(low))

    side, median = col("side"), col("q2")
    persists = select_by_side("adjacent_high", "adjacent_low")
    peer_share = try_divide(select_by_side("peers_high", "peers_low"), "n_peers")
    reference_deviation = greatest(
        side * (select_by_side("upper_fence", "lower_fence") - median),
        side * select_by_side("adjacent_top", "adjacent_bottom"),
        side * try_divide("peers_swing", "n_peers"),
    )
    is_shock = (persists | (peer_share >= min_peer_share)) & (
        side * (col("obs_value") - median) <= max_excess * reference_deviation
    )
    decision = (
        when(is_shock, KEEP).when(isnotnull("ordinary_mean"), IMPUTE).otherwise(DROP)
    )
    resolved_value = when(is_shock, col("obs_value")).otherwise(col("ordinary_mean"))
    return skew_safe_join(
        flagged.rows.filter(side != 0), evidence, _AREA_YEAR_KEY
    ).select(
        *PANEL_COLUMNS,
        "lower_fence",
        "upper_fence",
        persists.alias("persists"),
        "n_peers",
        peer_share.alias("peer_share"),
        decision.alias("decision"),
        resolved_value.alias("resolved_value"),
    )


def _aggregate_area_years(flagged: DataFrame) -> DataFrame:
    """Aggregate by area and year. ``swing`` is the yearly mean minus the area's median."""
    mean = avg("obs_value")
    inlier_value = when(col("side") == 0, col("obs_value"))
    return flagged.groupBy(*_AREA_YEAR_KEY).agg(
        (mean - F.max("q2")).alias("swing"),
        (mean > F.max("q3")).cast("int").alias("leans_high"),
        (mean < F.max("q1")).cast("int").alias("leans_low"),
        avg("side").alias("mean_side"),
        bool_or(col("side") != 0).alias("has_outlier"),
        F.sum(inlier_value).alias("ordinary_sum"),
        count(inlier_value).alias("n_ordinary"),
    )


def _with_adjacent_years(area_years: DataFrame) -> DataFrame:
    """Add statistics from adjacent calendar years. Each window partition has one row per year."""
    window = Window.partitionBy("geo").orderBy("time_period")

    def get_adjacent_values(name: str) -> list[Column]:
        return [
            lit(0),
            *(
                F.max(name).over(window.rangeBetween(offset, offset))
                for offset in (-1, 1)
            ),
        ]

    inlier_totals = [
        F.sum(name).over(window.rangeBetween(-1, 1))
        for name in ("ordinary_sum", "n_ordinary")
    ]
    return area_years.withColumns(
        {
            "adjacent_high": greatest(*get_adjacent_values("mean_side")) > 0.5,
            "adjacent_low": least(*get_adjacent_values("mean_side")) < -0.5,
            "adjacent_top": greatest(*get_adjacent_values("swing")),
            "adjacent_bottom": least(*get_adjacent_values("swing")),
            "ordinary_mean": try_divide(*inlier_totals),
        }
    ).drop("mean_side", "ordinary_sum", "n_ordinary")


def _compute_peer_stats(area_years: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute leave-one-out peer statistics for each area and year that has an outlier.

    A peer group (``circle``) is either an aggregate and its members, or a country's areas that
    belong to no aggregate. Each area's contribution is subtracted from its groups' totals, which
    avoids a pairwise self-join. A peer is counted once per shared group.
    """
    group_members = deduplicate_memberships(memberships).select(
        "agg_code", explode(array("member_geo", "agg_code")).alias("geo")
    )
    member_years = skew_safe_join(
        area_years, group_members.distinct(), ["geo"], "left"
    ).withColumns(
        {
            "circle": coalesce("agg_code", country_letters("geo")),
            "is_country": isnull("agg_code"),
        }
    )
    group_year_key = ["circle", "is_country", "time_period"]
    contributions = {
        "n_peers": lit(1),
        "peers_high": col("leans_high"),
        "peers_low": col("leans_low"),
        "peers_swing": col("swing"),
    }
    totals = member_years.groupBy(*group_year_key).agg(
        *[F.sum(value).alias(name) for name, value in contributions.items()]
    )
    return (
        skew_safe_join(member_years.filter("has_outlier"), totals, group_year_key)
        .groupBy(*_AREA_YEAR_KEY)
        .agg(
            *[
                F.sum(col(name) - own_value).alias(name)
                for name, own_value in contributions.items()
            ]
        )
    )
