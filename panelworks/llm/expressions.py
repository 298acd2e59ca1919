"""Array expressions for the scanners, which run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array under ``merge``, in log2(n) doubling passes."""

    def scan_pass(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, merge(get(acc, i - stride), x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        max_exponent = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_pass)

    return let(values, scan)


def listing(values: Column) -> Column:
    """Return the distinct non-null values as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(values)), ",")
