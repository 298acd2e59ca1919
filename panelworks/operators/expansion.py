"""Fill an area's missing years with the values of the aggregates it belongs to."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    shiftright,
    sqrt,
    struct,
)

from panelworks.functions.numeric import finite_or_null, snap_to_zero
from panelworks.operators.selection import (
    drop_metadata,
    exclude_codes,
    select_areas,
    select_measure,
)
from panelworks.operators.skew import (
    SkewSplit,
    Step,
    skew_safe_join,
    make_group_filter,
    join_skewed_lookup,
    split_by_skew_from_counts,
    split_by_skew,
    split_by_skew_uncached,
)
from panelworks.rules import NOTEBOOK_RULES, PanelRules
from panelworks.workspace import materialize

EXPANDED_COLUMNS = (
    "row_id",
    "geo",
    "time_period",
    "obs_value",
    "source_geo",
    "src_order",
)


def deduplicate_memberships(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("agg_code", "member_geo").agg(
        F.min("src_order").alias("src_order")
    )


def expand_to_members(df: DataFrame, memberships: DataFrame) -> DataFrame:
    """Replace each row of an aggregate with one copy per member, keeping all other rows.

    Adds ``source_geo``, ``is_copy`` and ``src_order``, which is 0 for an area's original rows. The
    value is copied, not apportioned, and the expansion is not recursive.
    """
    return _join_members(df, _group_members_by_aggregate(memberships))


def _group_members_by_aggregate(memberships: DataFrame) -> SkewSplit:
    members = deduplicate_memberships(memberships).withColumnRenamed("agg_code", "geo")
    return split_by_skew(members, ["geo"])


def _join_members(df: DataFrame, members: SkewSplit) -> DataFrame:
    return (
        skew_safe_join(df, members, ["geo"], "left")
        .withColumn("source_geo", col("geo"))
        .withColumns(
            {
                "geo": coalesce("member_geo", "geo"),
                "src_order": coalesce("src_order", lit(0)),
                "is_copy": col("member_geo").isNotNull(),
            }
        )
        .drop("member_geo")
    )


def expand_and_split_by_area(
    df: DataFrame, memberships: DataFrame, area_filter: Step
) -> SkewSplit:
    """Expand like ``expand_to_members``, apply ``area_filter`` on ``geo``, and split by skew.

    Only the non-skewed areas require a join over all rows. Each area's row count is derived from
    the counts of its sources, and skewed areas are built from their source rows only.
    """
    members = _group_members_by_aggregate(memberships)

    def expand_and_filter(sources: DataFrame) -> DataFrame:
        return area_filter(_join_members(sources, members))

    def expand_for_areas(areas: DataFrame) -> DataFrame:
        parent_aggregates = join_skewed_lookup(
            members.rows, areas.toDF("member_geo"), ["member_geo"], "semi"
        )
        source_keys = materialize(
            areas.union(parent_aggregates.select("geo")).distinct()
        )
        return expand_and_filter(make_group_filter(source_keys, ["geo"])(df, "semi"))

    row_counts = (
        expand_and_filter(df.groupBy("geo").count())
        .groupBy("geo")
        .agg(F.sum("count").alias("count"))
    )
    return split_by_skew_from_counts(
        expand_and_filter(df), ["geo"], row_counts, expand_for_areas
    )


def with_is_observed(copies: DataFrame, originals: DataFrame) -> DataFrame:
    """Add ``is_observed``: whether ``originals`` has a row for the copy's area and year.

    Each area's years are packed into a bitmask, 64 per row, which keeps the lookup table as small
    as the list of areas.
    """
    year_bucket = shiftright("time_period", 6).alias("_era")
    year_bit = expr("shiftleft(1L, time_period & 63)")
    year_masks = originals.groupBy("geo", year_bucket).agg(
        bit_or(year_bit).alias("_observed")
    )
    is_observed = coalesce("_observed", lit(0)).bitwiseAND(year_bit) != 0
    joined = skew_safe_join(
        copies.select("*", year_bucket), year_masks, ["geo", "_era"], "left"
    )
    return joined.select(*copies.columns, is_observed.alias("is_observed"))


def prefer_observed(
    candidates: DataFrame | SkewSplit,
    order_cols: Sequence[str] = ("time_period", "row_id"),
) -> SkewSplit:
    """Drop copies where the member has an original row for the year, even one with a null value.

    Copies from overlapping aggregates are not deduplicated. Non-skewed areas are shuffled and
    sorted by ``order_cols`` once, here; outlier removal, feature generation and the area matrix
    all reuse that partitioning and sort order.
    """
    is_original = ~col("is_copy")

    def filter_with_window(df: DataFrame) -> DataFrame:
        has_original = bool_or(is_original).over(
            Window.partitionBy("geo", "time_period")
        )
        return (
            df.repartition("geo")
            .sortWithinPartitions("geo", *order_cols)
            .withColumn("_stays", is_original | ~has_original)
            .filter("_stays")
            .drop("_stays")
        )

    def filter_with_join(df: DataFrame) -> DataFrame:
        originals = df.filter(is_original)
        copies = with_is_observed(df.filter(~is_original), originals).filter(
            ~col("is_observed")
        )
        return originals.unionByName(materialize(copies.drop("is_observed")))

    area_split = (
        candidates
        if isinstance(candidates, SkewSplit)
        else split_by_skew_uncached(candidates, ["geo"])
    )
    return area_split.map(filter_with_window, filter_with_join)


def build_panel_candidates(
    observations: DataFrame, memberships: DataFrame, rules: PanelRules = NOTEBOOK_RULES
) -> DataFrame:
    """Return the original rows and all candidate copies for the configured measure and areas."""
    candidates = expand_to_members(
        _select_clean_measure(observations, rules), memberships
    )
    return exclude_codes(candidates, "geo", rules.excluded_areas)


def _select_clean_measure(observations: DataFrame, rules: PanelRules) -> DataFrame:
    measure = drop_metadata(select_measure(observations, rules))
    return measure.withColumn("obs_value", finite_or_null("obs_value"))


def build_candidates_for_areas(
    areas: Sequence[str],
    observations: DataFrame,
    memberships: DataFrame,
    rules: PanelRules = NOTEBOOK_RULES,
) -> DataFrame:
    """Run ``build_panel_candidates`` for a few areas, scanning only them and their aggregates."""
    # Aggregates must not be treated as areas, so keep the memberships of any listed in ``areas``.
    relevant_memberships = memberships.filter(
        col("member_geo").isin(*areas) | col("agg_code").isin(*areas)
    )
    aggregates = [
        code for (code,) in relevant_memberships.select("agg_code").distinct().collect()
    ]
    sources = select_areas(observations, [*areas, *aggregates])
    return select_areas(
        build_panel_candidates(sources, relevant_memberships, rules), areas
    )


def expand_panel(
    observations: DataFrame, memberships: DataFrame, rules: PanelRules = NOTEBOOK_RULES
) -> SkewSplit:
    """Build a panel from raw observations, filling members' missing years from their aggregates."""

    def drop_excluded_areas(df: DataFrame) -> DataFrame:
        return exclude_codes(df, "geo", rules.excluded_areas)

    return prefer_observed(
        expand_and_split_by_area(
            _select_clean_measure(observations, rules), memberships, drop_excluded_areas
        )
    )


def keep_closest_copy(expanded: DataFrame) -> DataFrame:
    """Deduplicate copies per area and year, keeping the one from the most specific aggregate.

    Ties go to the lowest ``row_id``. ``n_candidates`` is the number of copies before deduplication,
    and is 0 for original rows, which are all kept.
    """
    closest = F.min(struct("src_order", "row_id", "obs_value", "source_geo"))
    copies = (
        expanded.filter("is_copy")
        .groupBy("geo", "time_period")
        .agg(closest.alias("closest"), count("*").alias("n_candidates"))
        .select("geo", "time_period", "closest.*", "n_candidates")
    )
    originals = expanded.filter(~col("is_copy")).select(
        *EXPANDED_COLUMNS, lit(0).cast("long").alias("n_candidates")
    )
    return originals.unionByName(copies)


def compute_fill_errors(observations: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute each aggregate's error against its members' values, over the years both reported.

    A positive ``mean_error`` means that filling from the aggregate overestimates.
    """
    yearly_means = materialize(
        observations.groupBy("geo", "time_period").agg(avg("obs_value").alias("cell"))
    )
    members = materialize(deduplicate_memberships(memberships))
    member_values = skew_safe_join(
        yearly_means.withColumnRenamed("geo", "member_geo"), members, ["member_geo"]
    )
    aggregate_values = skew_safe_join(
        yearly_means.withColumnsRenamed({"geo": "agg_code", "cell": "aggregate_cell"}),
        members.select("agg_code").distinct(),
        ["agg_code"],
        "semi",
    )
    error = col("aggregate_cell") - col("cell")
    return (
        skew_safe_join(member_values, aggregate_values, ["agg_code", "time_period"])
        .groupBy("agg_code")
        .agg(
            count_distinct("member_geo").alias("n_members"),
            count("*").alias("n_cells"),
            snap_to_zero(avg(error)).alias("mean_error"),
            snap_to_zero(avg(F.abs(error))).alias("mae"),
            snap_to_zero(sqrt(avg(error * error))).alias("rmse"),
        )
    )
