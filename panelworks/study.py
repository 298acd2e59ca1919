"""Upstream pipeline stages shared by most jobs."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from panelworks.operators.cleaning import clean_panel
from panelworks.operators.features import build_features
from panelworks.operators.matrix import AreaMatrix, build_matrix
from panelworks.operators.pca import PrincipalAxes, fit_pca
from panelworks.operators.selection import PANEL_COLUMNS, temporal_split
from panelworks.operators.skew import SkewSplit
from panelworks.rules import NOTEBOOK_RULES, PanelRules
from panelworks.sources.ledger import StepCheckpoints
from panelworks.sources.tables import InputTables
from panelworks.workspace import materialize, materialize_as_table

# Number of principal components used for k-means clustering of areas.
N_COMPONENTS = 3


@dataclass(frozen=True)
class Study:
    """The pipeline for one extract and rule set. Each stage is computed lazily and cached.

    If ``ledger`` is set, the feature table is checkpointed there and reused after a restart.
    """

    observations: DataFrame
    memberships: DataFrame
    rules: PanelRules = NOTEBOOK_RULES
    ledger: StepCheckpoints | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, rules: PanelRules = NOTEBOOK_RULES
    ) -> Self:
        tables = InputTables(spark, data_dir)
        return cls(tables.read("observations"), tables.read("memberships"), rules)

    @property
    def spark(self) -> SparkSession:
        return self.observations.sparkSession

    def outlier_variants(self) -> dict[str, Self]:
        """Return this study as ``removed`` and a copy without outlier filtering as ``kept``."""
        unfiltered_rules = replace(self.rules, fence_factor=None)
        return {
            "removed": self,
            "kept": replace(self, rules=unfiltered_rules, ledger=None),
        }

    @cached_property
    def panel(self) -> SkewSplit:
        return clean_panel(self.observations, self.memberships, self.rules).select(
            *PANEL_COLUMNS
        )

    @cached_property
    def features(self) -> DataFrame:
        if self.ledger:
            return self.ledger.table(
                "features", lambda: build_features(self.panel, self.rules)
            )
        return materialize_as_table(build_features(self.panel, self.rules))

    def split(self) -> tuple[DataFrame, DataFrame]:
        """Split ``features`` by time into training and test sets."""
        return temporal_split(self.features)

    @cached_property
    def matrix(self) -> AreaMatrix:
        return build_matrix(self.panel, self.rules.precision)

    @cached_property
    def profiles(self) -> DataFrame:
        """One row per ``geo``, with its standardised time series in ``vector``."""
        return materialize(self.matrix.profiles)

    @property
    def n_years(self) -> int:
        return len(self.matrix.years)

    @cached_property
    def axes(self) -> PrincipalAxes:
        return fit_pca(self.profiles, self.n_years, N_COMPONENTS)

    @cached_property
    def scores(self) -> DataFrame:
        """One row per ``geo``, with its principal component scores in ``vector``."""
        return materialize(self.profiles.withColumn("vector", self.axes.project()))
