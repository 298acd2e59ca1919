"""Arithmetic on ``array<double>`` columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    expr,
    greatest,
    lit,
    rint,
    sqrt,
    var_pop,
    when,
    zip_with,
)


def vector_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal from finite numbers."""
    return expr(
        f"CAST(array({', '.join(f'{float(v)!r}D' for v in values)}) AS array<double>)"
    )


def total(vector: Column | str) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    return total(zip_with(left, right, lambda a, b: a * b))


def subtract(left: Column | str, right: Column | str) -> Column:
    return zip_with(left, right, lambda a, b: a - b)


def squared_distance(left: Column | str, right: Column | str) -> Column:
    return total(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def distance(left: Column | str, right: Column | str) -> Column:
    return sqrt(squared_distance(left, right))


def centroid(vector_col: str, n_dims: int) -> Column:
    """Aggregate function: return the mean vector of a group."""
    return array(*[avg(col(vector_col)[dim]) for dim in range(n_dims)])


def scatter(vector_col: str, n_dims: int) -> Column:
    """Aggregate function: return the mean squared distance to the group's centroid."""
    return sum(var_pop(col(vector_col)[dim]) for dim in range(n_dims))


def pooled_vector_aggregates(
    vector_col: str, n_dims: int, weight_col: str
) -> list[Column]:
    """Return aggregates for the total weight, centroid and ``scatter`` of weighted vectors."""
    components = [col(vector_col)[dim] for dim in range(n_dims)]
    total_weight = F.sum(weight_col)
    means = [F.sum(col(weight_col) * x) / total_weight for x in components]
    mean_square = F.sum(col(weight_col) * sum(x * x for x in components)) / total_weight
    return [
        total_weight.alias(weight_col),
        array(*means).alias(vector_col),
        greatest(mean_square - sum(mean * mean for mean in means), lit(0.0)).alias(
            "scatter"
        ),
    ]


def grid_cell(vector_col: str, n_dims: int, width: Column | float) -> Column:
    """Quantize a vector to a grid cell of side ``width``. Width 0 returns the vector unchanged."""
    cell_coords = [rint(col(vector_col)[dim] / width) for dim in range(n_dims)]
    return when(lit(width) > 0, array(*cell_coords)).otherwise(col(vector_col))
