"""Trend metrics over an ordered window. Frames are row-based, so missing years are skipped."""

from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lead, lit, stddev_samp

from panelworks.functions.numeric import UNROUNDED, Precision


def next_value(value: Column, window: WindowSpec) -> Column:
    return lead(value).over(window)


def previous_value(value: Column, window: WindowSpec, lag: int = 1) -> Column:
    return F.lag(value, lag).over(window) if lag else value


def rolling_mean(value: Column, window: WindowSpec, window_size: int) -> Column:
    """Return the mean of up to ``window_size`` rows, ending at the current row."""
    return avg(value).over(window.rowsBetween(1 - window_size, 0))


def rolling_std(value: Column, window: WindowSpec, window_size: int) -> Column:
    """Return the sample standard deviation of up to ``window_size`` rows; 0 for a single row."""
    return coalesce(
        stddev_samp(value).over(window.rowsBetween(1 - window_size, 0)), lit(0.0)
    )


def fractional_change(
    value: Column, window: WindowSpec, lag: int, precision: Precision = UNROUNDED
) -> Column:
    """Return the fractional change from ``lag`` rows earlier; 0 if that value is missing or 0."""
    base = previous_value(value, window, lag)
    return coalesce(precision.ratio(value - base, base), lit(0.0))


def rolling_slope(value: Column, window: WindowSpec, window_size: int) -> Column:
    """Return the least-squares slope of the last ``window_size`` rows; 0 if there are fewer."""
    return least_squares_slope(
        [previous_value(value, window, lag) for lag in reversed(range(window_size))]
    )


def least_squares_slope(values: Sequence[Column]) -> Column:
    """Return the least-squares slope of equally spaced values, oldest first; 0 if any is null."""
    offsets = [i - (len(values) - 1) / 2 for i in range(len(values))]
    weighted_sum = sum(value * offset for value, offset in zip(values, offsets))
    return coalesce(weighted_sum / sum(offset**2 for offset in offsets), lit(0.0))
