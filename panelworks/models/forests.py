"""Fitted forests stored as node tables, and prediction by averaging over their trees.

Trees are stored in numbered groups (``grove``). Each group is divided into parts: one for its tree
top and the rest for subtrees. A node is identified by its ``node_no`` within its ``part``. An
internal node has a ``feature`` index, a ``threshold``, the ``gain`` of that split, and children
numbered from ``left_no``. A tree-top leaf with a non-negative ``branch_part`` points to node
``left_no`` of that part. ``outcome`` holds the class probabilities, or the mean target, of the
``n_draws`` bootstrap samples in the node.

Votes are summed as integers, so identical rows get exactly the same prediction in any batch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit, when

from panelworks import settings
from panelworks.kernels.arrays import column, lists, matrix
from panelworks.kernels.nodes import TreeRouter
from panelworks.kernels.splits import fixed_point_step
from panelworks.models.specs import ModelSpec
from panelworks.operators.skew import skew_safe_join, salted_cogroup, union_all
from panelworks.workspace import materialize

TREE_TOP_PART = -1
NODE_SCHEMA = (
    "grove int, part int, node_no int, tree_no int, depth int, feature int, left_no int, "
    "branch_part int, threshold double, gain double, n_draws long, outcome array<double>"
)

# Maximum number of cells in a forest's threshold grid for which a task caches predictions.
_MAX_CACHED_CELLS = 2**20


class Forest:
    """Base class for fitted forests, with statistics derived from the ``nodes`` table."""

    spec: ModelSpec
    nodes: DataFrame

    def with_outcome(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array column with the class probabilities, or the target, averaged over the trees."""
        raise NotImplementedError

    def greatest_depth(self) -> int:
        return self.nodes.agg(F.max("depth")).first()[0]

    def importances(self) -> list[float]:
        """Return each feature's share of a tree's impurity decrease, averaged over trees that split."""
        gains_df = (
            self.nodes.filter("gain > 0")
            .groupBy("tree_no", "feature")
            .agg(F.sum("gain"))
        )
        share = col("gain") / F.sum("gain").over(Window.partitionBy("tree_no"))
        per_tree_df = gains_df.toDF("tree_no", "feature", "gain").withColumn(
            "share", share
        )
        shares = dict(per_tree_df.groupBy("feature").sum("share").collect())
        total = sum(shares.values()) or 1.0
        return [shares.get(i, 0.0) / total for i in range(len(self.spec.features))]


class EnsemblePredictor:
    """Serializable predictor over complete trees. Tasks cache predictions by cell across batches."""

    def __init__(self, spec: ModelSpec, nodes: pa.Table):
        outcomes = matrix(nodes, "outcome")
        self.n_trees = spec.n_trees
        self.router = TreeRouter.of(nodes, spec.is_category)
        self.unit = fixed_point_step(np.abs(outcomes).max(), spec.n_trees)
        self.votes = np.rint(outcomes.T / self.unit).astype(np.int64, order="C")
        self.stops = self.router.stops(len(spec.features))
        self._known = None

    def outcomes(self, values: np.ndarray) -> np.ndarray:
        grid_shape = [len(thresholds) + 1 for thresholds in self.stops]
        if math.prod(grid_shape) > _MAX_CACHED_CELLS:
            return self._voted(values)
        if self._known is None:
            self._known = np.full((math.prod(grid_shape), len(self.votes)), np.nan)
        cell = 0
        for size, thresholds, feature_values in zip(grid_shape, self.stops, values.T):
            cell = cell * size + thresholds.searchsorted(feature_values)
        if len(cache_misses := np.flatnonzero(np.isnan(self._known[cell, 0]))):
            self._known[cell[cache_misses]] = self._voted(values[cache_misses])
        return self._known.take(cell, axis=0)

    def _voted(self, values: np.ndarray) -> np.ndarray:
        distinct, inverse = self.router.alike(values)
        sums = [
            self.votes.take(leaves, axis=1).sum(axis=1)
            for _, leaves in self.router.through_all(self.n_trees, distinct)
        ]
        return (np.hstack(sums).T / self.n_trees * self.unit)[inverse]


@dataclass(frozen=True)
class ShallowForest(Forest):
    """A forest whose size is bounded by its spec. It is sent to the tasks to avoid shuffling rows."""

    spec: ModelSpec
    spark: SparkSession
    table: pa.Table

    @property
    def nodes(self) -> DataFrame:
        return self.spark.createDataFrame(self.table).coalesce(1)

    def with_outcome(self, df: DataFrame, output_col: str) -> DataFrame:
        predictor = EnsemblePredictor(self.spec, self.table)

        @arrow_udf("array<double>")
        def predict(vectors: pa.Array) -> pa.Array:
            return lists(
                predictor.outcomes(
                    vectors.flatten().to_numpy().reshape(len(vectors), -1)
                )
            )

        return df.withColumn(output_col, predict(self.spec.vector()))


@dataclass(frozen=True)
class DeepForest(Forest):
    """A forest whose size scales with its training data. ``largest`` bounds the absolute target.

    The driver collects only one tree top at a time. It routes each distinct row to a subtree of
    each tree, and the rows are then shuffled to the parts that hold those subtrees.
    """

    spec: ModelSpec
    nodes: DataFrame
    largest: float

    def with_outcome(self, df: DataFrame, output_col: str) -> DataFrame:
        spec = self.spec
        keyed_df = df.withColumn("_vector", self._point())
        unit = fixed_point_step(1.0 if spec.classes else self.largest, spec.n_trees)
        vectors_df = keyed_df.select(col("_vector").alias("vector")).distinct()
        vectors_df = materialize(
            vectors_df.repartition(
                settings.get_shuffle_parallelism(df.sparkSession), "vector"
            )
        )
        tree_groups = (
            self.nodes.filter(col("part") == TREE_TOP_PART)
            .select("grove")
            .distinct()
            .collect()
        )
        sums = [F.sum(col("votes")[i]) for i in range(len(spec.classes) or 1)]

        def sum_votes(group_no: int) -> DataFrame:
            votes_df = self._votes(
                vectors_df, self.nodes.filter(col("grove") == group_no), unit
            )
            return materialize(
                votes_df.groupBy("vector").agg(array(*sums).alias("votes"))
            )

        means = array(*[total / spec.n_trees * unit for total in sums])
        predictions_df = (
            union_all(sum_votes(group_no) for (group_no,) in tree_groups)
            .groupBy("vector")
            .agg(means)
        )
        return skew_safe_join(
            keyed_df, predictions_df.toDF("_vector", output_col), ["_vector"]
        ).drop("_vector")

    def _point(self) -> Column:
        """Return the feature vector to route. With binning, rows between the same thresholds share it."""
        if not self.spec.max_bins:
            return self.spec.vector()
        splits = self.nodes.select("feature", "threshold").dropna().distinct().collect()

        def round_up(value: Column, thresholds: list[float]) -> Column:
            if not (mid := len(thresholds) // 2):
                return lit(thresholds[0])
            low = round_up(value, thresholds[:mid])
            high = round_up(value, thresholds[mid:])
            return when(value <= thresholds[mid - 1], low).otherwise(high)

        values = [self.spec.vector()[i] for i in range(len(self.spec.features))]
        for i, is_category in enumerate(self.spec.is_category):
            thresholds = sorted(
                threshold for feature, threshold in splits if feature == i
            )
            if not is_category:
                values[i] = round_up(values[i], [*thresholds, np.inf])
        return array(*values)

    def _votes(self, vectors_df: DataFrame, nodes: DataFrame, unit: float) -> DataFrame:
        """Return one row of ``votes`` per feature vector and tree, for a single tree group."""
        is_category = self.spec.is_category
        nodes = nodes.drop("grove", "tree_no", "gain", "n_draws")
        tree_top = (
            nodes.filter(col("part") == TREE_TOP_PART)
            .drop("outcome")
            .toArrow()
            .sort_by("node_no")
        )
        router = TreeRouter.of(tree_top, is_category)
        n_trees = np.sum(column(tree_top, "depth") == 0)
        part = column(tree_top, "branch_part")
        entry_node = np.where(
            part == TREE_TOP_PART,
            column(tree_top, "node_no"),
            column(tree_top, "left_no"),
        )

        def route_to_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for values, leaves in router.through_all(
                    n_trees, matrix(batch, "vector")
                ):
                    destinations = part[leaves.ravel()], entry_node[leaves.ravel()]
                    vectors = lists(np.tile(values, (n_trees, 1)))
                    yield pa.record_batch(
                        [*destinations, vectors], ["part", "entry", "vector"]
                    )

        def compute_votes(routed_rows: pa.Table, part_nodes: pa.Table) -> pa.Table:
            if not routed_rows.num_rows:
                return pa.table({})
            part_nodes = part_nodes.sort_by("node_no")
            values = matrix(routed_rows, "vector")
            start_nodes = column(routed_rows, "entry").astype(np.int64)
            leaves = TreeRouter.of(part_nodes, is_category).leaves(
                start_nodes, values, np.arange(len(values))
            )
            votes = np.rint(matrix(part_nodes, "outcome")[leaves] / unit).astype(
                np.int64
            )
            return pa.table({"vector": lists(values), "votes": lists(votes)})

        routed_df = vectors_df.mapInArrow(
            route_to_subtrees, "part int, entry int, vector array<double>"
        )
        rows_per_salt = 10 * settings.TASK_ROWS.get(vectors_df.sparkSession)
        cogrouped = salted_cogroup(
            routed_df, nodes.drop("branch_part"), "part", "vector", rows_per_salt
        )
        return cogrouped.applyInArrow(
            compute_votes, "vector array<double>, votes array<long>"
        )
