"""Exact quantiles, interpolated linearly at position (n - 1) * p of a group's sorted values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile, when

from panelworks.functions.numeric import as_column
from panelworks.operators.ordering import with_running_total
from panelworks.operators.skew import SkewSplit, join_skewed_lookup
from panelworks.workspace import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def compute_group_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: Column | str,
    quantiles: dict[str, float],
) -> DataFrame:
    """Return one row per group with non-null values, with a column for each named quantile.

    Spark's ``percentile`` collects all of a group's distinct values in one task. This instead
    counts each value and finds the target ranks in the cumulative count, so groups can be any size.
    """
    counts_df = (
        df.select(*group_cols, (as_column(value_col) + 0.0).alias("_value"))
        .filter(col("_value").isNotNull())
        .groupBy(*group_cols, "_value")
        .agg(count("*").alias("_count"))
    )
    ranked_df = with_running_total(
        counts_df, group_cols, ["_value"], col("_count"), "_through", "_size"
    )
    quantile_cols = [
        _interpolate(probability).alias(name) for name, probability in quantiles.items()
    ]
    return ranked_df.groupBy(*group_cols).agg(*quantile_cols)


def _interpolate(probability: float) -> Column:
    position = (col("_size") - 1) * probability
    lower, upper = (
        F.min(when(col("_through") > rank, col("_value")))
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))


def with_quantiles(
    split: SkewSplit, value_col: Column | str, quantiles: dict[str, float]
) -> SkewSplit:
    """Add each group's named quantiles to all of its rows.

    Non-skewed groups need one shuffle and no join. Skewed groups get their quantiles through a
    broadcast join, so their rows are not shuffled.
    """
    keys = split.keys
    percentiles = percentile(as_column(value_col) + 0.0, list(quantiles.values()))

    def add_via_window(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_quantiles", percentiles.over(Window.partitionBy(*keys)))
            .withColumns(
                {name: col("_quantiles")[i] for i, name in enumerate(quantiles)}
            )
            .drop("_quantiles")
        )

    def add_via_join(df: DataFrame) -> DataFrame:
        quantiles_df = materialize(
            compute_group_quantiles(df, keys, value_col, quantiles)
        )
        return join_skewed_lookup(df, quantiles_df, keys, "left")

    return split.map(add_via_window, add_via_join)


def interval_bounds(level: float = 0.95) -> dict[str, float]:
    """Return the ``ci_low`` and ``ci_high`` probabilities of a central percentile interval."""
    return {"ci_low": (1 - level) / 2, "ci_high": (1 + level) / 2}


def percentile_interval(
    scores_df: DataFrame, group_cols: Sequence[str], value_col: str, level: float = 0.95
) -> DataFrame:
    """Compute the central interval that covers the fraction ``level`` of each group's scores."""
    return compute_group_quantiles(
        scores_df, group_cols, value_col, interval_bounds(level)
    )
