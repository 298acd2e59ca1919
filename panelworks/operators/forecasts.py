"""Compare forecasts with actual values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, struct

from panelworks.functions.numeric import finite_or_null, is_finite, snap_to_zero
from panelworks.operators.skew import skew_safe_join


def with_residuals(
    forecasts: DataFrame, actual_col: str = "actual", predicted_col: str = "predicted"
) -> DataFrame:
    """Keep rows with a finite actual and prediction, and add ``residual`` (actual - predicted)."""
    valid_df = forecasts.filter(is_finite(actual_col) & is_finite(predicted_col))
    return valid_df.withColumn("residual", col(actual_col) - col(predicted_col))


def with_actual_range(
    forecasts: DataFrame, by: Sequence[str], actual_col: str = "actual"
) -> DataFrame:
    """Add each group's minimum and maximum actual value, the endpoints of a plot's identity line."""
    ranges = forecasts.groupBy(*by).agg(
        F.min(actual_col).alias("actual_min"), F.max(actual_col).alias("actual_max")
    )
    return skew_safe_join(forecasts, ranges, by)


def align_forecasts(
    forecasts: DataFrame, predicted_col: str, by: Sequence[str] = (), horizon: int = 1
) -> DataFrame:
    """Return the mean ``observed`` and ``forecast`` values for each area and year that has either.

    Predictions are shifted forward by ``horizon`` calendar years to their target year.
    """
    year = col("time_period")
    null_value = lit(None).cast("double")
    entries = [
        struct(
            period.alias("time_period"),
            observed.alias("observed"),
            forecast.alias("forecast"),
        )
        for period, observed, forecast in [
            (year, finite_or_null("obs_value"), null_value),
            (year + horizon, null_value, finite_or_null(predicted_col)),
        ]
    ]
    return (
        forecasts.filter(col("geo").isNotNull() & year.isNotNull())
        .select(*by, "geo", inline(array(*entries)))
        .dropna("all", subset=["observed", "forecast"])
        .groupBy(*by, "geo", "time_period")
        .agg(
            *[snap_to_zero(avg(name)).alias(name) for name in ("observed", "forecast")]
        )
    )
