"""Incremental updates to stored observations and features as revisions are published."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from panelworks.operators import revisions
from panelworks.operators.selection import select_measure
from panelworks.operators.skew import skew_safe_join
from panelworks.rules import SCRIPT_RULES, PanelRules
from panelworks.sources import extracts
from panelworks.sources.deliveries import read_delivery
from panelworks.sources.incremental import IncrementalTable, check_input_digest
from panelworks.sources.outputs import Outputs
from panelworks.sources.tables import InputTables
from panelworks.workspace import run_concurrently, materialize, get_table_size


class ObservationStore:
    """Stores the current state of every observation: a base extract plus merged revisions."""

    def __init__(self, spark: SparkSession, path: str):
        self.states = IncrementalTable(spark, path, revisions.KEY, bucket_by="geo")

    def load(self, observations: DataFrame) -> None:
        """Load the base extract idempotently. A different extract raises ``ChangedInputError``."""
        digest_input = observations.select(
            "row_id", *revisions.KEY, "obs_value", "obs_flag"
        )
        check_input_digest(digest_input, self.states.folder, "observations")
        self.states.append(0, revisions.base_states(observations))

    def merge(self, batch: DataFrame) -> None:
        """Upsert revisions that are newer than the stored state. Replaying a batch is a no-op."""
        updates = materialize(
            revisions.newer_states(self.states.read(near=batch), batch)
        )
        if get_table_size(updates).rows:
            self.states.upsert(self.states.next_batch_no(), updates)

    def current(self, areas: DataFrame | None = None) -> DataFrame:
        """Return the current observations, optionally limited to ``areas`` (prunes partitions)."""
        current = revisions.current_observations(self.states.read(near=areas))
        return (
            current
            if areas is None
            else skew_safe_join(current, areas, ["geo"], "semi")
        )


class FeatureStore:
    """A persisted feature table that is recomputed only for areas affected by a revision batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        memberships: DataFrame,
        rules: PanelRules = SCRIPT_RULES,
    ):
        self.observations = ObservationStore(spark, f"{path}/observations")
        self.features = IncrementalTable(spark, f"{path}/features", key=["geo"])
        self.memberships = memberships
        self.rules = rules

    def load(self, observations: DataFrame) -> None:
        """Load the observations for the configured measure and their features, idempotently.

        Raises ``ChangedInputError`` if an earlier load used different observations or memberships.
        """
        check_input_digest(self.memberships, self.features.folder, "memberships")
        self.observations.load(select_measure(observations, self.rules))
        if self.features.next_batch_no() == 0:
            self.features.append(0, self._derive())

    def refresh(self, batch: DataFrame) -> None:
        """Merge a batch of revisions and overwrite the features of every area it can affect.

        Affected areas are derived from the batch, not from the rows the merge changed. If the job
        fails between the two table writes, replaying the batch still repairs the features.
        """
        self.observations.merge(select_measure(batch, self.rules))
        areas = materialize(
            revisions.affected_areas(batch, self.memberships, self.rules)
        )
        if get_table_size(areas).rows:
            self.features.replace(
                self.features.next_batch_no(), areas, self._derive(areas)
            )

    def _derive(self, areas: DataFrame | None = None) -> DataFrame:
        source_areas = areas and materialize(
            revisions.source_areas(areas, self.memberships)
        )
        current = self.observations.current(source_areas)
        return revisions.keyed_features(current, self.memberships, self.rules, areas)


def merge_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Merge the revision feed into the stored extract in batches, in arrival order.

    Invalid rows from either table are quarantined with a rejection reason.
    """
    tables = InputTables(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    observations = tables.read("observations")
    feed = tables.read("revisions")
    store = ObservationStore(spark, outputs.path("observations"))
    invalid_observations = revisions.faulty(observations, revisions.observation_fault())
    invalid_revisions = revisions.faulty(feed, revisions.revision_fault())
    batches, *_ = run_concurrently(
        spark,
        lambda: revisions.arrival_batches(feed, n_batches),
        lambda: store.load(observations),
        lambda: outputs.table("quarantine/observations", invalid_observations),
        lambda: outputs.table("quarantine/revisions", invalid_revisions),
    )
    for batch in batches:
        store.merge(batch)
    return store.current()


def delivery_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the file or directory at ``data_dir`` and report the status of every file.

    Regardless of its name, each file is either ``read`` in full, with line counts by status, or
    ``unreadable``. Writes valid lines to the ``observations`` table, and invalid lines and
    unreadable files to ``quarantine``.
    """
    outputs = Outputs(spark, out_dir)
    delivery = read_delivery(spark, data_dir)
    parsed = extracts.parse_delivery(delivery, outputs)
    outputs.table("observations", extracts.accepted(parsed))
    return extracts.inventory(delivery, parsed)


def reconcile_delivery(
    spark: SparkSession,
    data_dir: str,
    files_dir: str,
    out_dir: str | None = None,
    file_id_pattern: str | None = None,
) -> DataFrame:
    """Diff the CSV files in ``files_dir`` against the stored extract: added, changed, missing rows.

    Files may be nested, compressed and arbitrarily named. Later files override earlier ones,
    ordered by path or by the number that the regex ``file_id_pattern`` captures from the path.
    Writes the ``comparison`` and ``quarantine`` tables; the latter also lists unreadable files.
    """
    outputs = Outputs(spark, out_dir)
    parsed = extracts.parse_files(files_dir, outputs)
    if file_id_pattern:
        file_id = regexp_extract("file_path", file_id_pattern, 1)
        parsed = parsed.withColumn("file_id", file_id.cast("long"))
    stored = InputTables(spark, data_dir).read("observations")
    comparison = revisions.compare_delivery(stored, extracts.accepted(parsed))
    return outputs.table("comparison", comparison)


def observation_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every published version of each observation with its validity interval (SCD type 2)."""
    tables = InputTables(spark, data_dir)
    history = revisions.version_history(
        tables.read("observations"), tables.read("revisions")
    )
    return Outputs(spark, out_dir).table("observation_versions", history)


def features_as_of(
    spark: SparkSession, data_dir: str, time: str = "2025-10-01"
) -> DataFrame:
    """Rebuild the feature table from a point-in-time snapshot, using the script rules."""
    tables = InputTables(spark, data_dir)
    history = revisions.version_history(
        select_measure(tables.read("observations"), SCRIPT_RULES),
        select_measure(tables.read("revisions"), SCRIPT_RULES),
    )
    snapshot = revisions.as_of(history, datetime.fromisoformat(time))
    return revisions.keyed_features(snapshot, tables.read("memberships"), SCRIPT_RULES)


def refresh_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Build the feature table from the extract, then refresh it for each batch of revisions."""
    tables = InputTables(spark, data_dir)
    store = FeatureStore(
        spark, Outputs(spark, out_dir).folder, tables.read("memberships")
    )
    store.load(tables.read("observations"))
    for batch in revisions.arrival_batches(tables.read("revisions"), n_batches):
        store.refresh(batch)
    return store.features.read()
