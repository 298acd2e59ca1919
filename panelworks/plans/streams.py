"""Backfills that replay the stored tables through the streaming jobs in multiple batches."""

from pyspark.sql import DataFrame, SparkSession

from panelworks.operators.features import LABEL, MODEL_FEATURES, TARGET
from panelworks.plans.forests import load_forests, save_forests
from panelworks.sources.incremental import check_input_digest
from panelworks.sources.outputs import Outputs
from panelworks.sources.tables import REQUIRED_COLUMNS, InputTables
from panelworks.streaming.inbox import backfill
from panelworks.streaming.observations import ExtractLoader, PanelExpander, TrendTracker
from panelworks.streaming.releases import LatestValues, ReleaseAudit
from panelworks.streaming.scoring import Scorer
from panelworks.study import Study


def stream_extract_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest CSV files as they arrive and maintain a per-file ingestion log."""
    job = ExtractLoader(spark, Outputs(spark, out_dir).folder)
    return backfill(
        job, InputTables(spark, data_dir).read("extract_lines"), together=["file_id"]
    )


def stream_ingest_and_expand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the expanded panel, retracting a filled row once the area reports its own value."""
    tables = InputTables(spark, data_dir)
    job = PanelExpander(
        spark, Outputs(spark, out_dir).folder, tables.read("memberships")
    )
    return backfill(job, tables.read("observations").select(*REQUIRED_COLUMNS))


def stream_series_trends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each area's current rolling means, volatility and slope."""
    job = TrendTracker(spark, Outputs(spark, out_dir).folder)
    observations = (
        InputTables(spark, data_dir).read("observations").select(*REQUIRED_COLUMNS)
    )
    return backfill(job, observations)


def stream_latest_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each observation's latest published state, handling late and duplicate messages."""
    job = LatestValues(spark, Outputs(spark, out_dir).folder)
    feed = InputTables(spark, data_dir).read("revisions").drop("remark")
    return backfill(job, feed)


def stream_release_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count withdrawn, empty and late revisions per publication day."""
    job = ReleaseAudit(spark, Outputs(spark, out_dir).folder)
    feed = InputTables(spark, data_dir).read("revisions").drop("remark")
    return backfill(job, feed)


def stream_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score streamed test rows with the forests in ``models_dir``, or fit new ones if unset."""
    outputs = Outputs(spark, out_dir)
    train, test = Study.open(spark, data_dir).split()
    if models_dir is None:
        check_input_digest(
            train.select(*MODEL_FEATURES, TARGET, LABEL), outputs.folder, "features"
        )
        save_forests(train, outputs)
    job = Scorer(
        spark, outputs.folder, load_forests(spark, models_dir or outputs.path("models"))
    )
    input_df = test.select(
        "row_id", "geo", "time_period", TARGET, LABEL, *MODEL_FEATURES
    )
    return backfill(job, input_df).drop(*MODEL_FEATURES)
