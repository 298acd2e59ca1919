"""Bias-variance decomposition from the predictions of refitted models (Domingos 2000).

A test case is identified by ``case_cols`` together with its actual value, and may have any number
of predictions. The optional ``weight_col`` holds frequency weights: a case with weight n counts as
n identical cases.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct, var_pop, when

from panelworks.functions.numeric import snap_to_zero


def _aggregate_cases(
    cases: DataFrame, group_cols: Sequence[str], metrics: dict[str, Column]
) -> DataFrame:
    weight = col("_weight")

    def weighted_mean(metric: Column) -> Column:
        return F.sum(metric * weight) / F.sum(when(metric.isNotNull(), weight))

    return cases.groupBy(*group_cols).agg(
        coalesce(F.sum(weight), lit(0)).alias("n_cases"),
        F.sum(col("_predictions") * weight).alias("n_predictions"),
        *[
            snap_to_zero(weighted_mean(metric)).alias(name)
            for name, metric in metrics.items()
        ],
    )


def _weight(weight_col: str | None) -> Column:
    return (col(weight_col) if weight_col else lit(1)).cast("long").alias("_weight")


def decompose_squared_error(
    predictions: DataFrame,
    group_cols: Sequence[str],
    case_cols: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Decompose the squared error of ``predicted`` vs. ``actual`` into bias_sq + pred_variance."""
    error = col("predicted") - col("actual")
    cases = predictions.groupBy(
        *group_cols, *case_cols, "actual", _weight(weight_col)
    ).agg(
        count("*").alias("_predictions"),
        avg(error * error).alias("loss"),
        (avg(error) ** 2).alias("bias_sq"),
        var_pop("predicted").alias("pred_variance"),
    )
    return _aggregate_cases(
        cases, group_cols, {x: col(x) for x in ("loss", "bias_sq", "pred_variance")}
    )


def decompose_error_rate(
    predictions: DataFrame,
    group_cols: Sequence[str],
    case_cols: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Decompose the error rate of ``pred_label`` vs. ``true_label`` into bias and variance.

    A case's main prediction is its most frequent label, with ties broken by code point order.
    ``bias`` is the fraction of incorrect main predictions, and ``pred_variance`` is the fraction of
    predictions that differ from the main prediction.
    """
    votes = predictions.groupBy(
        *group_cols, *case_cols, "true_label", "pred_label", _weight(weight_col)
    ).agg(count("*").alias("votes"))
    incorrect_votes = when(
        col("pred_label") != col("true_label"), col("votes")
    ).otherwise(0)
    cases = votes.groupBy(*group_cols, *case_cols, "true_label", "_weight").agg(
        F.sum("votes").alias("_predictions"),
        F.sum(incorrect_votes).alias("n_wrong"),
        F.max("votes").alias("n_main"),
        F.min(struct(-col("votes"), "pred_label"))["pred_label"].alias("main_label"),
    )
    metrics = {
        "loss": col("n_wrong") / col("_predictions"),
        "bias": (col("main_label") != col("true_label")).cast("double"),
        "pred_variance": 1 - col("n_main") / col("_predictions"),
    }
    return _aggregate_cases(cases, group_cols, metrics)
