"""Magnitude and direction of the change between consecutive values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, signum, try_divide, when

from panelworks.functions.numeric import TOLERANCE

# Direction labels, in Italian and in alphabetical order: increase, decrease, stable.
INCREASE, DECREASE, STABLE = LABELS = ("aumento", "diminuzione", "stabile")


def percent_change(
    value: Column, previous: Column, absolute_base: bool = False
) -> Column:
    """Return the percent change from the previous value, or null if the previous value is 0.

    Unless ``absolute_base`` is set, a negative previous value flips the sign.
    """
    return try_divide(
        (value - previous) * 100, F.abs(previous) if absolute_base else previous
    )


def label_variation(variation: Column, threshold: Column | float) -> Column:
    """Map a variation to a direction label. Values at the threshold are stable; null stays null."""
    limit = threshold + TOLERANCE
    return (
        when(variation > limit, INCREASE)
        .when(variation < -limit, DECREASE)
        .when(variation.isNotNull(), STABLE)
    )


def classify_direction(
    value: Column,
    previous: Column,
    threshold: Column | float,
    zero_base_by_sign: bool = True,
    absolute_base: bool = False,
) -> Column:
    """Label the direction of a change, including from zero, where percent change is undefined."""
    zero_base_label = (
        label_variation(signum(value), 0) if zero_base_by_sign else lit(STABLE)
    )
    variation = percent_change(value, previous, absolute_base)
    return when(previous == 0, zero_base_label).otherwise(
        label_variation(variation, threshold)
    )


def growth_flag(variation: Column) -> Column:
    """Return 1 if the variation is positive and 0 if it is not."""
    return (variation > 0).cast("int")
