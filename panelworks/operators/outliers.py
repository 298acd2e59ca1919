"""Per-group outlier detection using the interquartile range (IQR) rule, or Tukey's fences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from panelworks.functions.numeric import TOLERANCE, UNROUNDED, Precision, snap_to_zero
from panelworks.operators.quantiles import QUARTILES, with_quantiles
from panelworks.operators.skew import SkewSplit, skew_safe_join, split_by_skew

FENCE_FACTOR = 1.5
FENCE_COLUMNS = ("q1", "q3", "lower_fence", "upper_fence")


def _fence_columns(factor: float) -> dict[str, Column]:
    margin = (col("q3") - col("q1")) * factor
    return {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}


def _outlier_side(value: Column) -> Column:
    return (
        when(col("lower_fence") - value > TOLERANCE, -1)
        .when(value - col("upper_fence") > TOLERANCE, 1)
        .when(value.isNotNull(), 0)
    )


def with_fences(
    df: DataFrame | SkewSplit,
    group_cols: Sequence[str],
    value_col: str,
    factor: float = FENCE_FACTOR,
    precision: Precision = UNROUNDED,
) -> SkewSplit:
    """Add the group's quartiles and fences, and the row's ``side``: -1 below, 1 above, 0 inside.

    The fences are inclusive. For rounded values, ``precision`` makes that comparison exact.
    """
    scaled_value = precision.to_units(value_col)
    fences = _fence_columns(factor)
    side = _outlier_side(scaled_value)
    rescaled = {name: col(name) / precision.scale for name in (*QUARTILES, *fences)}
    return with_quantiles(split_by_skew(df, group_cols), scaled_value, QUARTILES).map(
        lambda part_df: part_df.withColumns(fences).withColumns(
            {"side": side} | rescaled
        )
    )


def remove_outliers(
    df: DataFrame | SkewSplit,
    group_cols: Sequence[str],
    value_col: str,
    factor: float = FENCE_FACTOR,
    precision: Precision = UNROUNDED,
) -> SkewSplit:
    """Drop rows outside their group's fences, and rows with a null value or group key."""
    return with_fences(df, group_cols, value_col, factor, precision).map(
        lambda flagged_df: flagged_df.filter("side = 0")
        .dropna(subset=list(group_cols))
        .select(*df.columns)
    )


def summarize_fences(flagged_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's quartiles and fences, with its outlier count and share."""
    return (
        flagged_df.groupBy(*group_cols)
        .agg(
            count("side").alias("n_rows"),
            *[snap_to_zero(F.max(name)).alias(name) for name in FENCE_COLUMNS],
            count_if(col("side") != 0).alias("n_outliers"),
        )
        .withColumn("outlier_share", try_divide("n_outliers", "n_rows"))
    )


def with_approximate_fences(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    factor: float = FENCE_FACTOR,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Like ``with_fences``, but use approximate quartiles to avoid shuffling or sorting rows."""
    quartiles = percentile_approx(value_col, [0.25, 0.75], round(1 / rank_error))
    quartiles_df = df.groupBy(*group_cols).agg(
        quartiles[0].alias("q1"), quartiles[1].alias("q3")
    )
    joined_df = skew_safe_join(
        df, quartiles_df.withColumns(_fence_columns(factor)), group_cols
    )
    return joined_df.withColumn("side", _outlier_side(col(value_col)))


def compute_box_plot_stats(
    flagged_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute box plot statistics. Whiskers end at the most extreme values inside the fences."""
    inlier_value = when(col("side") == 0, col(value_col))
    return flagged_df.groupBy(*group_cols).agg(
        count("side").alias("n_rows"),
        *[F.max(name).alias(name) for name in QUARTILES],
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        count_if(col("side") < 0).alias("n_below"),
        count_if(col("side") > 0).alias("n_above"),
    )


def count_outliers_by_year(flagged_df: DataFrame) -> DataFrame:
    """Count outliers and affected areas per year, and report the highest outlier and its area."""
    is_high = col("side") > 0
    is_low = col("side") < 0
    # Non-outliers share a null area, so they pre-aggregate to one row per year before the shuffle.
    per_area_df = flagged_df.groupBy(
        "time_period", when(is_high | is_low, col("geo")).alias("geo")
    ).agg(
        count("*").alias("n_rows"),
        count_if(is_high).alias("n_high"),
        count_if(is_low).alias("n_low"),
        F.max(when(is_high, col("obs_value"))).alias("peak"),
    )
    peak_sort_key = when(col("peak").isNotNull(), struct(-col("peak"), "geo"))
    return per_area_df.groupBy("time_period").agg(
        *[F.sum(name).alias(name) for name in ("n_rows", "n_high", "n_low")],
        count("geo").alias("n_geos_hit"),
        F.max("peak").alias("peak_value"),
        F.min(peak_sort_key)["geo"].alias("peak_geo"),
    )
