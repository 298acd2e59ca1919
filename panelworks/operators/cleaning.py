"""Clean raw observations into a panel without missing values or outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    size,
    when,
)

from panelworks.functions.numeric import finite_or_null
from panelworks.operators.expansion import expand_panel
from panelworks.operators.outliers import remove_outliers
from panelworks.operators.skew import SkewSplit, Step, skew_safe_join, split_by_skew
from panelworks.rules import NOTEBOOK_RULES, PanelRules


def make_mean_imputer(source: DataFrame, columns: Sequence[str]) -> Step:
    """Return a transform that imputes missing values with each column's mean in ``source``.

    Non-finite values count as missing. If a column has no finite value in ``source``, its missing
    values stay null.
    """
    means = source.agg(
        *[avg(finite_or_null(name)).alias(name) for name in columns]
    ).first()
    imputed_cols = {
        name: coalesce(finite_or_null(name), lit(means[name])) for name in columns
    }
    return lambda df: df.withColumns(imputed_cols)


def clean_values(
    panel: DataFrame | SkewSplit,
    rules: PanelRules = NOTEBOOK_RULES,
    mean_from: DataFrame | None = None,
) -> SkewSplit:
    """Impute or drop missing values, round, and remove each area's outliers, in that order.

    Adds an ``imputed`` flag for rows filled with the mean of ``mean_from`` (default: the panel).
    """
    area_split = split_by_skew(panel, ["geo"])
    area_split = area_split.map(
        lambda df: df.withColumn("imputed", isnull("obs_value"))
    )
    if rules.impute_missing:
        source = area_split.rows if mean_from is None else mean_from
        area_split = area_split.map(make_mean_imputer(source, ["obs_value"]))
    rounded = rules.precision.round("obs_value")
    area_split = area_split.map(
        lambda df: df.dropna(subset="obs_value").withColumn("obs_value", rounded)
    )
    if rules.fence_factor is None:
        return area_split
    return remove_outliers(
        area_split, ["geo"], "obs_value", rules.fence_factor, rules.precision
    )


def clean_panel(
    observations: DataFrame, memberships: DataFrame, rules: PanelRules = NOTEBOOK_RULES
) -> SkewSplit:
    """Expand and clean an extract. Imputation uses the mean of the whole extract, across all units."""
    return clean_values(
        expand_panel(observations, memberships, rules), rules, observations
    )


def filter_by_coverage(
    panel: DataFrame | SkewSplit, min_years: int, min_value: float | None = None
) -> SkewSplit:
    """Keep the areas with a value in at least ``min_years`` years, adding the count as ``n_years``.

    Values below ``min_value`` are dropped first and do not count.
    """
    value = col("obs_value")
    area_split = split_by_skew(panel, ["geo"])
    if min_value is not None:
        area_split = area_split.map(
            lambda df: df.filter(value.isNull() | (value >= min_value))
        )
    years = collect_set(when(value.isNotNull(), col("time_period")))

    def count_with_window(df: DataFrame) -> DataFrame:
        return df.withColumn("n_years", size(years.over(Window.partitionBy("geo"))))

    def count_with_join(df: DataFrame) -> DataFrame:
        return skew_safe_join(
            df, df.groupBy("geo").agg(size(years).alias("n_years")), ["geo"]
        )

    n_years = col("n_years").cast("long")
    return area_split.map(count_with_window, count_with_join).map(
        lambda df: df.filter(n_years >= min_years).withColumn("n_years", n_years)
    )
