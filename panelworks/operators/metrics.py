"""Evaluation metrics. Each groups on ``by``, so one pass evaluates every model and run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from panelworks.functions.numeric import TOLERANCE, snap_to_zero
from panelworks.workspace import materialize

# The ``class_label`` of report rows that aggregate over all classes.
ALL_CLASSES = "*"

_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def regression_metrics(
    predictions_df: DataFrame,
    actual_col: str,
    predicted_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows``, ``mse``, ``rmse``, ``mae`` and ``r2`` (null for a constant target)."""
    error = col(actual_col) - col(predicted_col)
    mse = avg(error * error)
    has_variance = F.max(actual_col) > F.min(actual_col)
    return predictions_df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        when(
            has_variance, snap_to_zero(1 - try_divide(mse, var_pop(actual_col)))
        ).alias("r2"),
    )


def confusion_counts(
    predictions_df: DataFrame,
    actual_col: str,
    predicted_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count ``n_rows`` for each observed pair of ``true_label`` and ``pred_label``.

    All classification metrics are derived from this small table.
    """
    labels = col(actual_col).alias("true_label"), col(predicted_col).alias("pred_label")
    return predictions_df.groupBy(*by, *labels).agg(count("*").alias("n_rows"))


def compute_class_scores(
    counts_df: DataFrame, by: Sequence[str] = (), undefined: float = 1.0
) -> DataFrame:
    """Compute precision, recall, F1, ``support`` and ``n_correct`` per true or predicted class.

    A ratio with a zero denominator is set to ``undefined``.
    """
    n_rows = col("n_rows")
    zero = lit(0).cast("long")
    n_correct = when(col("true_label") == col("pred_label"), n_rows).otherwise(zero)
    field_names = ("class_label", "support", "n_predicted", "n_correct")
    count_structs = [
        struct(*[value.alias(name) for name, value in zip(field_names, field_values)])
        for field_values in [
            (col("true_label"), n_rows, zero, n_correct),
            (col("pred_label"), zero, n_rows, zero),
        ]
    ]

    def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(float(undefined)))

    return (
        counts_df.select(*by, inline(array(*count_structs)))
        .groupBy(*by, "class_label")
        .agg(*[F.sum(name).alias(name) for name in field_names[1:]])
        .withColumns(
            {
                "precision_score": safe_divide("n_correct", "n_predicted"),
                "recall_score": safe_divide("n_correct", "support"),
                "f1_score": safe_divide(
                    2 * col("n_correct"), col("support") + col("n_predicted")
                ),
            }
        )
    )


def _support_weighted_mean(score: str) -> Column:
    return try_divide(F.sum(col(score) * col("support")), F.sum("support"))


def _accuracy() -> Column:
    return try_divide(F.sum("n_correct"), F.sum("support"))


def classifier_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``accuracy``, ``balanced_accuracy`` (mean recall) and ``weighted_f1``."""
    return (
        compute_class_scores(counts_df, by)
        .filter(col("support") > 0)
        .groupBy(*by)
        .agg(
            coalesce(F.sum("support"), lit(0)).alias("n_rows"),
            _accuracy().alias("accuracy"),
            avg("recall_score").alias("balanced_accuracy"),
            _support_weighted_mean("f1_score").alias("weighted_f1"),
        )
    )


def classification_report(
    counts_df: DataFrame, by: Sequence[str] = (), undefined: float = 1.0
) -> DataFrame:
    """Return one ``class`` row per class, plus ``macro``, ``weighted`` and ``accuracy`` rows."""
    class_scores_df = materialize(compute_class_scores(counts_df, by, undefined))
    agg_funcs = {
        "macro": avg,
        "weighted": _support_weighted_mean,
        "accuracy": lambda _: _accuracy(),
    }
    summary_rows = [
        struct(
            lit(row_kind).alias("row_kind"),
            lit(ALL_CLASSES).alias("class_label"),
            *[agg_func(score).alias(score) for score in _SCORE_COLUMNS],
            F.sum("support").alias("support"),
        )
        for row_kind, agg_func in agg_funcs.items()
    ]
    summary_df = class_scores_df.groupBy(*by).agg(array(*summary_rows).alias("rows"))
    return class_scores_df.select(
        *by, lit("class").alias("row_kind"), "class_label", *_SCORE_COLUMNS, "support"
    ).unionByName(summary_df.select(*by, inline("rows")).dropna(subset="support"))


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every confusion matrix cell per group, with its percentage of the true class."""
    classes_df = (
        counts_df.select(*by, explode(array("true_label", "pred_label")).alias("label"))
        .groupBy(*by)
        .agg(collect_set("label").alias("classes"))
    )
    zero_counts_df = classes_df.withColumn("true_label", explode("classes")).select(
        *by,
        "true_label",
        explode("classes").alias("pred_label"),
        lit(0).alias("n_rows"),
    )
    true_class_total = F.sum("n_rows").over(Window.partitionBy(*by, "true_label"))
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy(*by, "true_label", "pred_label")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("row_percent", try_divide(100 * col("n_rows"), true_class_total))
    )


def mark_best(
    candidates_df: DataFrame,
    loss: Column,
    tie_break_cols: Sequence[str],
    by: Sequence[str] = (),
    tolerance: float = TOLERANCE,
    output_col: str = "is_best",
) -> DataFrame:
    """Flag the candidate with the lowest ``loss`` in each group, unless all losses are null.

    Losses within ``tolerance`` of the minimum are ties, broken by ascending ``tie_break_cols``.
    Each group is expected to have one row per model or parameter setting.
    """
    window = Window.partitionBy(*by or [lit(True)])
    sort_key = struct(*tie_break_cols)
    best_key = F.min(when(col("_near_best"), sort_key)).over(window)
    flagged_df = (
        candidates_df.withColumn(
            "_near_best", loss <= F.min(loss).over(window) + tolerance
        )
        .withColumn(output_col, sort_key.eqNullSafe(best_key))
        .drop("_near_best")
    )
    return flagged_df if by else materialize(flagged_df)
