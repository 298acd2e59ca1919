"""Specifications and hyperparameters for decision tree and random forest models."""

import math
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, col, expr, lit

from panelworks.functions.direction import LABELS
from panelworks.operators.features import LABEL, MODEL_FEATURES, TARGET
from panelworks.rules import SEED

# The maximum tree depth that MLlib supports.
FULL_DEPTH = 30
FOREST_DEPTH = 5
MAX_BINS = 32

# Maximum histogram bins per feature that a task aggregates in one pass, over all nodes of a level.
MAX_HISTOGRAM_BINS = 2**20


@dataclass(frozen=True)
class ModelSpec:
    """Model configuration. If ``classes`` is set (sorted alphabetically), ``target`` is a label.

    A single tree is trained on all rows and features. A forest trains each tree on a bootstrap
    sample and, for classification, considers sqrt(number of features) features at each split.
    ``categories`` lists the categorical features (unordered, 0-indexed) with their cardinality.

    ``max_depth`` and ``max_bins`` may be None only for a forest. Without binning, every midpoint
    between two adjacent values of a node is a candidate threshold.
    """

    target: str
    classes: tuple[str, ...] = ()
    n_trees: int = 1
    max_depth: int | None = FULL_DEPTH
    features: tuple[str, ...] = MODEL_FEATURES
    max_bins: int | None = MAX_BINS
    seed: int = SEED
    categories: tuple[tuple[str, int], ...] = ()
    class_weights: tuple[float, ...] = ()

    def with_limits(
        self, max_depth: int | None, max_bins: int | None = MAX_BINS
    ) -> Self:
        return replace(self, max_depth=max_depth, max_bins=max_bins)

    @property
    def is_forest(self) -> bool:
        return self.n_trees > 1

    @property
    def widest_level(self) -> float:
        """Upper bound on the total number of bins per feature across the nodes of one level."""
        if self.max_depth is None or self.max_bins is None:
            return math.inf
        return self.n_trees * self.max_bins * 2 ** max(self.max_depth - 1, 0)

    @property
    def is_deep(self) -> bool:
        """Whether the number of nodes is bounded only by the number of training rows."""
        return self.widest_level > MAX_HISTOGRAM_BINS

    @property
    def is_category(self) -> tuple[bool, ...]:
        return tuple(name in dict(self.categories) for name in self.features)

    @property
    def features_per_split(self) -> int:
        subsample_features = self.classes and self.is_forest
        return (
            math.isqrt(len(self.features)) if subsample_features else len(self.features)
        )

    @property
    def prediction(self) -> str:
        """Name of the prediction column added by scoring."""
        return "pred_label" if self.classes else "pred_cost"

    @property
    def probabilities(self) -> list[str]:
        """Names of the class probability columns added when scoring with a classifier."""
        return [f"prob_{name}" for name in self.classes]

    def vector(self) -> Column:
        """Assemble the features into an array column. Missing values become positive infinity."""
        feature_exprs = (f"least(`{x}` + 0D, double('inf'))" for x in self.features)
        return expr(f"array({', '.join(feature_exprs)})")

    def encode(self, column: str) -> Column:
        """Encode a target or prediction as a double. Labels map to their index in ``classes``."""
        if not self.classes:
            return col(column).cast("double")
        return (array_position(lit(list(self.classes)), col(column)) - 1).cast("double")

    def decode(self, encoded: Column) -> Column:
        """Invert ``encode``, mapping class indices back to labels."""
        return lit(list(self.classes))[encoded.cast("int")] if self.classes else encoded

    def likeliest(self, class_scores: Column) -> Column:
        """Return the class with the highest score (argmax). Ties go to the first class."""
        return self.decode(array_position(class_scores, array_max(class_scores)) - 1)


REGRESSION_TREE = ModelSpec(TARGET)
REGRESSION_FOREST = ModelSpec(TARGET, n_trees=100, max_depth=FOREST_DEPTH)
DIRECTION_TREE = ModelSpec(LABEL, LABELS)
DIRECTION_FOREST = ModelSpec(LABEL, LABELS, n_trees=100, max_depth=FOREST_DEPTH)
