"""Fit, save and apply decision trees and random forests with plain input and output columns.

Single trees use MLlib. MLlib's forests are not used because they merge leaves of the same class
(which distorts the probabilities), are limited to 30 levels, split only on bin boundaries and are
held in driver memory.

MLlib shuffles per-node statistics from every partition at every tree level. Large training sets
are therefore pre-aggregated into grid cells (combinations of feature bins), which no split can
divide, and MLlib is trained on the weighted cells.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.base import PredictionModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, greatest, least, lit

from panelworks.kernels.arrays import lists
from panelworks.kernels.bags import ORIGINAL_SAMPLE_NO
from panelworks.models.forestry import (
    MAX_GRID_CELLS,
    train_deep_forest,
    train_shallow_forests,
)
from panelworks.models.forests import NODE_SCHEMA, DeepForest, Forest, ShallowForest
from panelworks.models.layout import TrainingLayout, TrainingSample
from panelworks.models.specs import ModelSpec
from panelworks.sources import files
from panelworks.workspace import materialize, get_table_size

# Row count above which a single tree is fitted on grid cells, and the number of cells per task.
MAX_UNWEIGHTED_ROWS = 2_000_000
_CELLS_PER_TASK = 100_000

BinEdges = tuple[tuple[float, ...], ...]


@dataclass(frozen=True)
class Model:
    """A fitted tree or forest. With no training rows, ``fitted`` is None and no rows are scored.

    Regression predictions are clipped to ``target_range``, the range of the training targets,
    because rounding errors could otherwise push them outside it. A single tree fitted on grid cells
    splits on bin indices, and ``edges`` holds each feature's bin edges.
    """

    spec: ModelSpec
    fitted: PredictionModel | Forest | None
    target_range: tuple[float, ...] = ()
    edges: BinEdges = ()

    def score(self, df: DataFrame) -> DataFrame:
        """Add the prediction and, for a classifier, the probability of each class."""
        spec, outcome = self.spec, col("_outcome")
        if spec.classes:
            output_cols = {spec.prediction: spec.likeliest(outcome)}
            output_cols |= {
                name: outcome[class_index]
                for class_index, name in enumerate(spec.probabilities)
            }
        else:
            lower_bound, upper_bound = map(lit, self.target_range or (None, None))
            output_cols = {
                spec.prediction: least(greatest(outcome[0], lower_bound), upper_bound)
            }
        return self._with_outcome(df).withColumns(output_cols).drop("_outcome")

    def _with_outcome(self, df: DataFrame) -> DataFrame:
        if self.fitted is None:
            return df.filter("false").withColumn(
                "_outcome", lit(None).cast("array<double>")
            )
        if self.spec.is_forest:
            return self.fitted.with_outcome(df, "_outcome")
        outcome = (
            vector_to_array("probability") if self.spec.classes else array("prediction")
        )
        return self._through_tree(df).select(*df.columns, outcome.alias("_outcome"))

    def with_leaf(self, df: DataFrame) -> DataFrame:
        """Add ``leaf_no``, each row's leaf index in a single tree, from 0 left to right."""
        if self.fitted is None:
            return df.filter("false").withColumn("leaf_no", lit(0))
        transformed_df = self._through_tree(df, {self.fitted.leafCol: "leaf_no"})
        return transformed_df.select(*df.columns, col("leaf_no").cast("int"))

    def threshold(self, feature: int, split_value: float) -> float:
        """Return a single tree's split threshold on the feature's original scale."""
        return self.edges[feature][int(split_value)] if self.edges else split_value

    def _through_tree(self, df: DataFrame, params: dict | None = None) -> DataFrame:
        vector = (
            _bin_features(self.spec.vector(), self.edges)
            if self.edges
            else self.spec.vector()
        )
        features_df = df.withColumn("features", array_to_vector(vector))
        return self.fitted.transform(features_df, params)

    def greatest_depth(self) -> int:
        """Return the depth of the forest's deepest tree."""
        return 0 if self.fitted is None else self.fitted.greatest_depth()

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the forest's impurity decrease, in descending order."""
        importances = [] if self.fitted is None else self.fitted.importances()
        return dict(
            sorted(zip(self.spec.features, importances), key=lambda item: -item[1])
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model along with its feature and class order."""
        if isinstance(self.fitted, Forest):
            path = files.claim(spark, f"{folder}/forest")
            self.fitted.nodes.write.parquet(path, mode="overwrite")
        elif self.fitted is not None:
            self.fitted.write().overwrite().save(files.claim(spark, f"{folder}/mllib"))
        metadata = {
            "spec": asdict(self.spec),
            "is_fitted": self.fitted is not None,
            "target_range": self.target_range,
        }
        metadata |= {"edges": self.edges} if self.edges else {}
        files.write_text(spark, f"{folder}/model.json", json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model. A deep forest's nodes are read lazily rather than collected."""
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        spec = ModelSpec(
            **{
                name: _lists_to_tuples(value)
                for name, value in metadata["spec"].items()
            }
        )
        target_range = tuple(metadata["target_range"])
        if not metadata["is_fitted"]:
            return cls(spec, None)
        if not spec.is_forest:
            model_cls = (
                DecisionTreeClassificationModel
                if spec.classes
                else DecisionTreeRegressionModel
            )
            edges = _lists_to_tuples(metadata.get("edges", []))
            return cls(spec, model_cls.load(f"{folder}/mllib"), target_range, edges)
        nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{folder}/forest")
        if spec.is_deep:
            return cls(
                spec, DeepForest(spec, nodes, max(map(abs, target_range))), target_range
            )
        node_table = nodes.toArrow().sort_by("node_no")
        return cls(spec, ShallowForest(spec, spark, node_table), target_range)


def fit(spec: ModelSpec, train: DataFrame) -> Model:
    """Fit on the labelled rows of ``train``, independently of row order and partitioning."""
    return fit_from_layout(TrainingLayout.arrange(spec, train))


def fit_from_layout(layout: TrainingLayout) -> Model:
    """Like ``fit``, but for an existing ``TrainingLayout``."""
    (model,) = fit_replicates(layout, [ORIGINAL_SAMPLE_NO])
    return model


def fit_replicates(layout: TrainingLayout, replicate_nos: Sequence[int]) -> list[Model]:
    """Fit one model per replicate, as ``fit`` would on its rows, in ascending replicate order."""
    spec = layout.spec
    if not layout.n_rows:
        return [Model(spec, None) for _ in replicate_nos]
    samples = layout.samples(replicate_nos)
    if not spec.is_forest:
        return [_fit_tree(layout, sample) for sample in samples]
    if spec.is_deep:
        forests = [train_deep_forest(layout, sample) for sample in samples]
    else:
        forests = train_shallow_forests(layout, samples)
    return [
        Model(spec, forest, sample.target_range)
        for forest, sample in zip(forests, samples)
    ]


def _fit_tree(layout: TrainingLayout, sample: TrainingSample) -> Model:
    spec = layout.spec
    has_small_grid = (
        not spec.categories and math.prod(sample.rule.grid) <= MAX_GRID_CELLS
    )
    if layout.n_rows <= MAX_UNWEIGHTED_ROWS or not has_small_grid:
        sample_df = layout.drawn(sample.replicate_no)
        return Model(
            spec, _train_mllib_tree(spec, sample_df, spec.max_bins), sample.target_range
        )

    edges = tuple(tuple(feature_edges.tolist()) for feature_edges in sample.rule.edges)
    cells = materialize(layout.drawn_cells(sample))
    n_cells = get_table_size(cells).rows
    cells = cells.repartition(math.ceil(n_cells / _CELLS_PER_TASK), "vector")
    # MLlib samples maxBins squared rows to pick thresholds. It must see all cells to find every bin.
    max_bins = max(math.isqrt(n_cells) + 1, spec.max_bins)
    tree = _train_mllib_tree(
        spec, cells.sortWithinPartitions("vector", "label"), max_bins
    )
    return Model(spec, tree, sample.target_range, edges)


def _bin_features(vector: Column, edges: BinEdges) -> Column:
    """Map each value to its bin index: the number of its feature's edges that lie below it."""

    @arrow_udf("array<double>")
    def to_bin_indices(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy().reshape(-1, len(edges))
        return lists(
            np.column_stack([*map(np.searchsorted, edges, values.T)]).astype(float)
        )

    return to_bin_indices(vector)


def _train_mllib_tree(
    spec: ModelSpec, sample_df: DataFrame, max_bins: int
) -> PredictionModel:
    """Train an MLlib tree on rows of ``vector`` and ``label``, weighted by ``times``."""
    cardinalities = dict(spec.categories)
    weight = col("times").cast("double")
    nominal_attrs = [
        {"idx": i, "num_vals": cardinalities[x]}
        for i, x in enumerate(spec.features)
        if x in cardinalities
    ]
    feature_metadata = {
        "ml_attr": {
            "attrs": {"nominal": nominal_attrs},
            "num_attrs": len(spec.features),
        }
    }
    # Declaring the class count reserves an index for any class missing from the training rows.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(spec.classes)}}
    if spec.class_weights:
        weight *= lit(list(spec.class_weights))[col("label").cast("int")]
    train_df = sample_df.select(
        array_to_vector("vector").alias(
            "features", metadata=feature_metadata if nominal_attrs else {}
        ),
        col("label").alias("label", metadata=label_metadata if spec.classes else {}),
        weight.alias("weight"),
    )
    # Caching each row's node id avoids sending a deep tree to the executors at every level.
    estimator = (DecisionTreeClassifier if spec.classes else DecisionTreeRegressor)(
        weightCol="weight",
        cacheNodeIds=spec.is_deep,
        maxDepth=spec.max_depth,
        maxBins=max_bins,
        seed=spec.seed,
    )
    return estimator.fit(train_df)


def _lists_to_tuples(value):
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
