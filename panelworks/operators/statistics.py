"""Descriptive statistics for the feature table."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    grouping,
    inline,
    lit,
    posexplode,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from panelworks.functions.direction import LABELS
from panelworks.functions.numeric import as_column, finite_or_null, snap_to_zero
from panelworks.operators.features import LABEL, direction_label
from panelworks.operators.quantiles import QUARTILES, compute_group_quantiles
from panelworks.rules import PanelRules
from panelworks.workspace import materialize, create_literal_table

# Placeholder ``geo`` value for rows aggregated over all areas.
ALL_AREAS = "*"


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles, one row per column."""
    values = materialize(
        df.select(*[finite_or_null(col(c).cast("double")).alias(c) for c in columns])
    )
    summaries = [
        struct(
            lit(column_idx).alias("pos"),
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            snap_to_zero(avg(name)).alias("mean_value"),
            snap_to_zero(stddev_samp(name)).alias("std_value"),
            snap_to_zero(F.min(name)).alias("min_value"),
            snap_to_zero(F.max(name)).alias("max_value"),
        )
        for column_idx, name in enumerate(columns)
    ]
    stats_df = values.agg(array(*summaries).alias("columns")).select(inline("columns"))
    long_df = values.select(posexplode(array(*columns)))
    return stats_df.join(
        compute_group_quantiles(long_df, ["pos"], "col", QUARTILES), "pos", "left"
    ).select(
        "column_name",
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *[snap_to_zero(name).alias(name) for name in QUARTILES],
        "max_value",
    )


def pearson(left: Column | str, right: Column | str) -> Column:
    """Return an aggregate expression for the Pearson correlation over non-null pairs.

    The result is null if either column is constant, whereas Spark's ``corr`` raises an error in
    ANSI mode.
    """
    left, right = as_column(left), as_column(right)
    denominator = sqrt(regr_sxx(left, right) * regr_syy(left, right))
    return snap_correlation(try_divide(regr_sxy(left, right), denominator))


def snap_correlation(value: Column) -> Column:
    """Remove floating-point noise by clamping to [-1, 1] and snapping near-zero values to 0."""
    return when(F.abs(value) > 1, signum(value)).otherwise(snap_to_zero(value))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``correlation`` and sample size (``n_rows``) of every ordered pair of columns."""
    # Unpivot to one narrow row per pair to keep the aggregation small enough for codegen.
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{idx}, double(`{a}`), double(`{b}`)" for idx, (a, b) in enumerate(pairs)
    )
    correlations = (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair_no, a, b)")
        .groupBy("pair_no")
        .agg(
            regr_count("a", "b").alias("n_rows"), pearson("a", "b").alias("correlation")
        )
    )
    ordered_pairs = {
        (idx, *ordering)
        for idx, pair in enumerate(pairs)
        for ordering in (pair, pair[::-1])
    }
    pair_names = create_literal_table(
        df.sparkSession,
        sorted(ordered_pairs),
        "pair_no int, feature_a string, feature_b string",
    )
    return (
        pair_names.join(correlations, "pair_no", "left")
        .drop("pair_no")
        .fillna({"n_rows": 0})
    )


def select_uncorrelated(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.8
) -> DataFrame:
    """Greedily select columns whose absolute correlation with prior selections is below ``threshold``."""
    abs_corr = {
        (pair.feature_a, pair.feature_b): abs(pair.correlation)
        for pair in correlation_matrix(df, columns).dropna().collect()
    }
    selected, decisions = [], []
    for feature_no, name in enumerate(columns, start=1):
        max_abs_corr = max(
            (abs_corr[name, other] for other in selected if (name, other) in abs_corr),
            default=None,
        )
        if max_abs_corr is None or max_abs_corr < threshold:
            selected.append(name)
        decisions.append((name, feature_no, name in selected, max_abs_corr))
    schema = "feature string, feature_no int, kept boolean, max_abs_corr double"
    return create_literal_table(df.sparkSession, decisions, schema)


def threshold_sensitivity(
    features: DataFrame, thresholds: Sequence[int], rules: PanelRules
) -> DataFrame:
    """Count the rows in each direction class at each threshold, and how many changed label."""
    counts = (
        features.withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy(
            "threshold",
            direction_label(rules, col("threshold")).alias("relabelled"),
            LABEL,
        )
        .count()
    )
    # Add zero-count rows so that every class appears at every threshold.
    zero_counts = create_literal_table(
        features.sparkSession,
        [
            (threshold, label, label, 0)
            for threshold, label in product(thresholds, LABELS)
        ],
        f"threshold int, relabelled string, {LABEL} string, count bigint",
    )
    changed_count = when(col("relabelled") != col(LABEL), col("count")).otherwise(0)
    return (
        counts.unionByName(zero_counts)
        .groupBy("threshold", "relabelled")
        .agg(F.sum("count").alias("n_rows"), F.sum(changed_count).alias("n_changed"))
        .select(
            "threshold",
            col("relabelled").alias(LABEL),
            "n_rows",
            expr("try_divide(n_rows, sum(n_rows) OVER (PARTITION BY threshold))").alias(
                "share"
            ),
            "n_changed",
        )
    )


def rule_confidence(df: DataFrame, condition: Column, outcome: Column) -> DataFrame:
    """Return the rate of ``outcome`` given ``condition`` and its base rate, per area and overall."""
    is_grand_total = grouping("geo") == 1
    return (
        df.groupBy("geo")
        .agg(
            count("*").alias("n_rows"),
            count_if(condition).alias("n_matches"),
            count_if(condition & outcome).alias("n_hits"),
            count_if(outcome).alias("n_outcomes"),
        )
        .rollup("geo")
        .agg(
            when(is_grand_total, "all").otherwise("geo").alias("scope"),
            *[
                F.sum(name).alias(name)
                for name in ("n_rows", "n_matches", "n_hits", "n_outcomes")
            ],
        )
        .select(
            "scope",
            when(col("scope") == "all", ALL_AREAS).otherwise(col("geo")).alias("geo"),
            "n_rows",
            "n_matches",
            "n_hits",
            try_divide("n_hits", "n_matches").alias("confidence"),
            try_divide("n_outcomes", "n_rows").alias("base_rate"),
        )
    )
