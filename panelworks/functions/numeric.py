"""Missing values, tolerances and rounding."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, rint, try_divide, when

# Differences up to this size are treated as floating-point error.
TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite, or null for null. Spark orders NaN above infinity."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def replace_non_finite(
    value: Column | str, infinite: float | None = None, missing: float | None = None
) -> Column:
    """Replace both infinities with ``infinite``, and null and NaN with ``missing``."""
    return coalesce(
        finite_or_null(value),
        when(F.abs(value) == math.inf, infinite).otherwise(missing).cast("double"),
    )


def snap_to_zero(value: Column | str, tolerance: Column | float = TOLERANCE) -> Column:
    """Replace values within ``tolerance`` of zero with exactly 0."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(as_column(value))


def round_half_even(value: Column | str, decimals: int = 1) -> Column:
    """Scale, round half to even, and scale back. Negative zero is normalized to 0.

    ``round`` and ``bround`` use the decimal string representation of a double, so they give
    different results for values such as 1.6500000000000001.
    """
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale + 0.0


@dataclass(frozen=True)
class Precision:
    """Fixed-point arithmetic with ``decimals`` places, or plain floating point if that is None.

    Rounded values are represented as integer multiples of the last decimal place ("units"). Doubles
    add these exactly and divide them with a single correct rounding, so results never depend on
    summation order and ties are always detected.
    """

    decimals: int | None

    @property
    def scale(self) -> float:
        return 10.0 ** (self.decimals or 0)

    def to_units(self, value: Column | str) -> Column:
        value = as_column(value)
        return value if self.decimals is None else rint(value * self.scale)

    def from_units(self, units: Column) -> Column:
        """Convert a possibly fractional number of units to a value at this precision."""
        return (
            snap_to_zero(units)
            if self.decimals is None
            else rint(units) / self.scale + 0.0
        )

    def round(self, value: Column | str) -> Column:
        return (
            as_column(value)
            if self.decimals is None
            else round_half_even(value, self.decimals)
        )

    def ratio(self, numerator: Column, denominator: Column) -> Column:
        """Divide two values given in units, at this precision; null if the denominator is 0."""
        return self.from_units(try_divide(numerator * self.scale, denominator))


UNROUNDED = Precision(decimals=None)
ONE_DECIMAL = Precision(decimals=1)
