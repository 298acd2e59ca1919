"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from panelworks import settings
from panelworks.kernels import links
from panelworks.operators.skew import skew_safe_join
from panelworks.workspace import (
    select_materialized,
    materialize,
    materialize_as_table,
    get_table_size,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of the edges ``(a, b)`` a ``component``, identified by one of its nodes.

    Each iteration merges every node into the neighbour with the smallest random priority, which
    shrinks even a long chain by a constant factor. Once the remaining edges fit in a single task,
    that task computes their components locally. Nodes with only a self-loop are omitted.
    """
    parent_mappings = []
    edges = materialize(_normalize_edges(edges))
    while get_table_size(edges).rows > settings.TASK_ROWS.get(edges.sparkSession):
        parent_mappings.append(_choose_parents(edges, step=len(parent_mappings)))
        for endpoint in ("a", "b"):
            parents = parent_mappings[-1].withColumnRenamed("node", endpoint)
            edges = (
                skew_safe_join(edges, parents, [endpoint])
                .withColumn(endpoint, col("parent"))
                .drop("parent")
            )
        edges = materialize_as_table(_normalize_edges(edges))

    components = edges.groupBy(lit(True)).applyInArrow(
        links.components, "node long, component long"
    )
    for parents in reversed(parent_mappings):
        parent_components = components.withColumnRenamed("node", "parent")
        components = skew_safe_join(
            parents, parent_components, ["parent"], "left"
        ).select("node", coalesce("component", "parent").alias("component"))
    return components


def nested_components(edges: DataFrame, n_levels: int) -> DataFrame:
    """Return the ``components`` of each ``node`` of the edges ``(a, b, level)``, by level from 0.

    Each level includes all edges up to that level. All levels share one contraction, in which a
    node may merge only along one of its minimum-level edges, as in Borůvka's algorithm. Below that
    edge's level the node is a singleton; from that level on it inherits its parent's component.
    """
    parent_mappings = []
    edges = materialize(_keep_min_level_edges(edges))
    while get_table_size(edges).rows > settings.TASK_ROWS.get(edges.sparkSession):
        parent_mappings.append(
            _choose_parents(edges, len(parent_mappings), lowest_of=["level"])
        )
        for endpoint in ("a", "b"):
            parents = select_materialized(
                parent_mappings[-1], col("node").alias(endpoint), "parent"
            )
            edges = (
                skew_safe_join(edges, parents, [endpoint])
                .withColumn(endpoint, col("parent"))
                .drop("parent")
            )
        edges = materialize_as_table(_keep_min_level_edges(edges))

    assignments = edges.groupBy(lit(True)).applyInArrow(
        lambda edge_table: links.connected_components_by_level(edge_table, n_levels),
        "node long, components array<long>",
    )

    def resolve_component(level: Column) -> Column:
        parent_component = coalesce(col("components")[level], "parent")
        return when(level >= col("level"), parent_component).otherwise(col("node"))

    components = transform(sequence(lit(0), lit(n_levels - 1)), resolve_component)
    for parents in reversed(parent_mappings):
        joined = skew_safe_join(
            parents, assignments.withColumnRenamed("node", "parent"), ["parent"], "left"
        )
        assignments = joined.select("node", components.alias("components"))
    return assignments


def _keep_min_level_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter("a != b").groupBy(*endpoints).agg(F.min("level").alias("level"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _choose_parents(
    edges: DataFrame, step: int, lowest_of: Sequence[str] = ()
) -> DataFrame:
    priority_a, priority_b = (xxhash64(lit(step), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(priority_a <= priority_b, col("a")).otherwise(col("b")).alias("parent"),
        least(priority_a, priority_b).alias("lot"),
        *lowest_of,
    )
    parent = min_by("parent", struct(*lowest_of, "lot") if lowest_of else "lot")
    min_exprs = [F.min(name).alias(name) for name in lowest_of]
    return materialize(
        candidates.groupBy("node").agg(parent.alias("parent"), *min_exprs)
    )
