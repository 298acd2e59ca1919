"""Streaming jobs for the revisions feed.

Both jobs deduplicate and aggregate with Spark's built-in stateful operators. Their state grows with
the feed, so it is stored off-heap in RocksDB unless the session configures another state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from panelworks.functions.numeric import finite_or_null
from panelworks.kernels.arrays import deduplicate_by_key
from panelworks.operators import revisions
from panelworks.streaming.base import StreamJob
from panelworks.workspace import materialize

# A revision is late if it is received more than this long after its publication.
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's state changes instead of a full snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate by ``revision_id``, starting map-side so that duplicates do not cause skew."""
    locally_deduped_df = messages_df.mapInArrow(
        lambda batches: (deduplicate_by_key(batch, "revision_id") for batch in batches),
        messages_df.schema,
    )
    return locally_deduped_df.dropDuplicates(["revision_id"])


class _UpsertJob(StreamJob):
    """Upserts the rows updated by a streaming aggregation."""

    output_mode = "update"
    table_name: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rows = self.table(self.table_name, self.key)
        for name, value in STATE_STORE_CONF.items():
            spark.conf.set(name, spark.conf.get(name, value))

    def store(self, batch_df, batch_no):
        # Materialize even if the table already has this batch: running it commits the state store.
        self.rows.upsert(batch_no, materialize(batch_df))

    def result(self):
        return self.rows.read()


class LatestValues(_UpsertJob):
    """Maintains the latest published state and revision count for each observation."""

    table_name = "latest_values"
    key = revisions.KEY

    def prepare(self, stream_df):
        states_df = _deduplicate_messages(revisions.revised_states(stream_df))
        return revisions.latest_states(states_df).select(
            *self.key,
            "revision_id",
            "published_at",
            "withdrawn",
            "obs_value",
            col("n_states").alias("n_revisions"),
        )


class ReleaseAudit(_UpsertJob):
    """Counts total, withdrawn, missing-value and late revisions per publication day."""

    table_name = "release_days"
    key = ("release_day",)

    def prepare(self, stream_df):
        change_kind = col("change_kind")
        is_missing = (change_kind == revisions.SET) & finite_or_null(
            "obs_value"
        ).isNull()
        is_late = col("received_at") > col("published_at") + expr(LATENESS_THRESHOLD)
        return (
            _deduplicate_messages(
                stream_df.dropna(subset="published_at").drop(*revisions.KEY)
            )
            .groupBy(col("published_at").cast("date").alias("release_day"))
            .agg(
                count("*").alias("n_revisions"),
                count_if(change_kind == revisions.WITHDRAW).alias("n_withdrawn"),
                count_if(is_missing).alias("n_missing"),
                count_if(is_late).alias("n_late"),
            )
        )
