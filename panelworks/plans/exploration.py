"""Exploratory analysis of the feature table and of correlations between areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelworks.functions.direction import INCREASE
from panelworks.operators import correlation, outliers, statistics
from panelworks.operators.features import (
    CANDIDATE_FEATURES,
    LABEL,
    TARGET,
    build_features,
    list_derived_columns,
)
from panelworks.rules import NOTEBOOK_RULES
from panelworks.sources.outputs import Outputs
from panelworks.study import Study
from panelworks.workspace import materialize


def _build_lazy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table lazily, so single-pass queries compute only the columns they read."""
    return build_features(Study.open(spark, data_dir).panel)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric column of the feature table, with exact quartiles."""
    derived_cols = [name for name in list_derived_columns() if name != LABEL]
    return statistics.describe(
        _build_lazy_features(spark, data_dir),
        ["time_period", "obs_value", *derived_cols],
    )


def label_threshold_counts(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (10, 15, 20)
) -> DataFrame:
    """Count the rows in each direction class at each labelling threshold."""
    return statistics.threshold_sensitivity(
        _build_lazy_features(spark, data_dir), thresholds, NOTEBOOK_RULES
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute correlation between each pair of candidate features."""
    matrix = statistics.correlation_matrix(
        _build_lazy_features(spark, data_dir), CANDIDATE_FEATURES
    )
    return matrix.withColumn("abs_corr", F.abs("correlation")).drop("correlation")


def select_uncorrelated(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, limit: float = 0.8
) -> DataFrame:
    """Drop highly correlated features and write the reduced feature table."""
    features = Study.open(spark, data_dir).features
    decisions = statistics.select_uncorrelated(features, CANDIDATE_FEATURES, limit)
    selected_cols = [
        decision.feature for decision in decisions.filter("kept").collect()
    ]
    reduced_df = features.select(
        "row_id", "geo", "time_period", TARGET, LABEL, *selected_cols
    )
    Outputs(spark, out_dir).table("reduced_features", reduced_df)
    return decisions


def box_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature: str = "pct_change_3",
) -> DataFrame:
    """Compute box plot statistics per area and write the rows beyond the whiskers to a table."""
    values = _build_lazy_features(spark, data_dir).select(
        "row_id", "geo", "time_period", feature
    )
    flagged_split = outliers.with_fences(
        values, ["geo"], feature, precision=NOTEBOOK_RULES.precision
    )
    flagged_df = materialize(flagged_split.rows)
    outlier_df = flagged_df.filter(col("side") != 0).select(*values.columns, "side")
    Outputs(spark, out_dir).table("beyond_whiskers", outlier_df)
    return outliers.compute_box_plot_stats(flagged_df, ["geo"], feature)


def rule_confidence(
    spark: SparkSession,
    data_dir: str,
    min_change: float = 0.15,
    min_volatility: float = 5.0,
) -> DataFrame:
    """Measure how often rows with a high three-row change and high volatility are increases."""
    condition = (col("pct_change_3") >= min_change) & (
        col("rolling_std_3") >= min_volatility
    )
    return statistics.rule_confidence(
        _build_lazy_features(spark, data_dir), condition, col(LABEL) == INCREASE
    )


def area_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the cost series of areas that belong to the same aggregate."""
    study = Study.open(spark, data_dir)
    return correlation.correlate_within_aggregates(study.matrix, study.memberships)


def most_correlated_areas(
    spark: SparkSession, data_dir: str, n_peers: int = 5
) -> DataFrame:
    """Find each area's ``n_peers`` most correlated areas by cost history, across all areas."""
    return correlation.find_most_correlated(Study.open(spark, data_dir).matrix, n_peers)
