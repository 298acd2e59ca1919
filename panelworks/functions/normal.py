"""Column expressions for the standard normal distribution."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, log, signum, sqrt, when

# Numerator and denominator coefficients, constant term first, of the three rational functions of
# Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_COEFFS = (
    (3.3871328727963666080e0, 1.0),
    (1.3314166789178437745e2, 4.2313330701600911252e1),
    (1.9715909503065514427e3, 6.8718700749205790830e2),
    (1.3731693765509461125e4, 5.3941960214247511077e3),
    (4.5921953931549871457e4, 2.1213794301586595867e4),
    (6.7265770927008700853e4, 3.9307895800092710610e4),
    (3.3430575583588128105e4, 2.8729085735721942674e4),
    (2.5090809287301226727e3, 5.2264952788528545610e3),
)
_TAIL_COEFFS = (
    (1.42343711074968357734e0, 1.0),
    (4.63033784615654529590e0, 2.05319162663775882187e0),
    (5.76949722146069140550e0, 1.67638483018380384940e0),
    (3.64784832476320460504e0, 6.89767334985100004550e-1),
    (1.27045825245236838258e0, 1.48103976427480074590e-1),
    (2.41780725177450611770e-1, 1.51986665636164571966e-2),
    (2.27238449892691845833e-2, 5.47593808499534494600e-4),
    (7.74545014278341407640e-4, 1.05075007164441684324e-9),
)
_FAR_TAIL_COEFFS = (
    (6.65790464350110377720e0, 1.0),
    (5.46378491116411436990e0, 5.99832206555887937690e-1),
    (1.78482653991729133580e0, 1.36929880922735805310e-1),
    (2.96560571828504891230e-1, 1.48753612908506148525e-2),
    (2.65321895265761230930e-2, 7.86869131145613259100e-4),
    (1.24266094738807843860e-3, 1.84631831751005468180e-5),
    (2.71155556874348757815e-5, 1.42151175831644588870e-7),
    (2.01033439929228813265e-7, 2.04426310338993978564e-15),
)


def _evaluate_rational(
    x: Column, coefficients: Sequence[tuple[float, float]]
) -> Column:
    numerator, denominator = (
        reduce(lambda acc, coeff: x * acc + coeff, reversed(poly_coeffs))
        for poly_coeffs in zip(*coefficients)
    )
    return numerator / denominator


def normal_density(z: Column) -> Column:
    return exp(z * z / -2) / math.sqrt(2 * math.pi)


def tail_depth(probability: Column) -> Column:
    """Return ``sqrt(-log(min(p, 1 - p)))``, the input to the AS 241 tail approximations."""
    return sqrt(-log(least(probability, 1 - probability)))


def normal_quantile(probability: Column, depth: Column | None = None) -> Column:
    """Return the inverse CDF of the standard normal distribution, accurate to about 1e-16.

    The expression references ``tail_depth`` thirty times. For large inputs, precompute it as a
    column and pass it as ``depth``.
    """
    offset = probability - 0.5
    depth = tail_depth(probability) if depth is None else depth
    return (
        when(
            F.abs(offset) <= 0.425,
            offset * _evaluate_rational(0.425**2 - offset * offset, _CENTRAL_COEFFS),
        )
        .when(
            depth <= 5, signum(offset) * _evaluate_rational(depth - 1.6, _TAIL_COEFFS)
        )
        .otherwise(signum(offset) * _evaluate_rational(depth - 5, _FAR_TAIL_COEFFS))
    )
