"""Evaluate stored predictions from external models. A run is one fit: a model and ``round_no``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, lit

from panelworks.operators import decomposition, distributions, forecasts, metrics
from panelworks.operators.quantiles import percentile_interval
from panelworks.operators.skew import union_all
from panelworks.sources.tables import InputTables
from panelworks.workspace import materialize

RUN_KEY = ("model_name", "round_no")

# A model's main fit has ``round_no`` 0. Higher numbers are refits on resampled data.
_IS_REFIT = "round_no > 0"


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    backtests = InputTables(spark, data_dir).read("cost_backtests")
    return forecasts.with_residuals(
        backtests.select("case_id", *RUN_KEY, "actual", "predicted")
    )


def _read_label_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    backtests = InputTables(spark, data_dir).read("direction_backtests")
    return backtests.filter(isnotnull("true_label") & isnotnull("pred_label"))


def _count_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        _read_label_predictions(spark, data_dir), "true_label", "pred_label", RUN_KEY
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each forecasting run and flag the model with the lowest MSE per ``round_no``."""
    scores = metrics.regression_metrics(
        _read_forecasts(spark, data_dir), "actual", "predicted", RUN_KEY
    )
    return metrics.mark_best(scores, col("mse"), ["model_name"], by=["round_no"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support for each direction run, with averages."""
    return metrics.classification_report(_count_label_pairs(spark, data_dir), RUN_KEY)


def classifier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each direction run and flag the model with the best weighted F1 per ``round_no``."""
    scores = metrics.classifier_metrics(_count_label_pairs(spark, data_dir), RUN_KEY)
    return metrics.mark_best(
        scores, -col("weighted_f1"), ["model_name"], by=["round_no"]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix for each direction run, including zero-count cells."""
    return metrics.confusion_matrix(
        materialize(_count_label_pairs(spark, data_dir)), RUN_KEY
    )


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast with its residual and its run's minimum and maximum actual values."""
    forecast_df = _read_forecasts(spark, data_dir)
    return forecasts.with_actual_range(forecast_df, RUN_KEY).select(
        *forecast_df.columns, "actual_min", "actual_max"
    )


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram of each run's residuals."""
    return distributions.histogram(
        _read_forecasts(spark, data_dir), "residual", RUN_KEY, bins
    )


def residual_density(
    spark: SparkSession, data_dir: str, n_points: int = 200
) -> DataFrame:
    """Compute a kernel density estimate of each run's residuals."""
    return distributions.kernel_density(
        _read_forecasts(spark, data_dir), "residual", RUN_KEY, n_points
    )


def residual_normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Q-Q plot points to check each run's residuals for normality."""
    return distributions.normal_qq(
        _read_forecasts(spark, data_dir), "residual", RUN_KEY
    )


def align_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each model's forecasts with each area's observed series."""
    backtests = InputTables(spark, data_dir).read("cost_backtests")
    return forecasts.align_forecasts(backtests, "predicted", by=["model_name"])


def backtest_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% percentile interval for each model's score across its refits."""
    forecast_df = _read_forecasts(spark, data_dir)
    scores_by_metric = {
        "rmse": metrics.regression_metrics(forecast_df, "actual", "predicted", RUN_KEY),
        "weighted_f1": metrics.classifier_metrics(
            _count_label_pairs(spark, data_dir), RUN_KEY
        ),
    }
    scores = materialize(
        union_all(
            run_scores.filter(_IS_REFIT).select(
                lit(metric).alias("metric"), "model_name", col(metric).alias("score")
            )
            for metric, run_scores in scores_by_metric.items()
        )
    )
    group_keys = ["metric", "model_name"]
    return (
        scores.groupBy(*group_keys)
        .agg(count("*").alias("n_rounds"), avg("score").alias("mean_score"))
        .join(percentile_interval(scores, group_keys, "score"), group_keys)
    )


def backtest_bias_variance_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each forecasting model's squared error into bias and variance across refits."""
    refits = _read_forecasts(spark, data_dir).filter(_IS_REFIT)
    return decomposition.decompose_squared_error(refits, ["model_name"], ["case_id"])


def backtest_bias_variance_01(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each direction model's 0-1 loss into bias and variance across refits."""
    refits = _read_label_predictions(spark, data_dir).filter(_IS_REFIT)
    return decomposition.decompose_error_rate(refits, ["model_name"], ["case_id"])
