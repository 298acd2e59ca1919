"""Tests for late and duplicate messages, and failures between table and stream commits."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from panelworks.plans.releases import FeatureStore, ObservationStore
from panelworks.sources.incremental import ChangedInputError
from panelworks.sources.ledger import StepCheckpoints
from panelworks.sources.outputs import Outputs
from panelworks.sources.tables import SCHEMAS, InputTables
from panelworks.streaming.inbox import backfill, read_inbox
from panelworks.streaming.observations import ExtractLoader, TrendTracker
from panelworks.streaming.releases import LatestValues, ReleaseAudit
from panelworks.workspace import create_literal_table
from tests.compare import assert_same_rows, collect_sorted_rows, run_reference_sql


def make_input_df(spark, name: str, rows: list[tuple]):
    return create_literal_table(
        spark, rows, ", ".join(map(" ".join, SCHEMAS[name].items()))
    )


def make_revision_df(spark, revision_id: int, day: int, kind: str):
    timestamp = datetime(2025, 5, day)
    key = ("COST", "P", "PCH_SM", "IT", 2020)
    return make_input_df(
        spark,
        "revisions",
        [(revision_id, timestamp, timestamp, kind, *key, 1.5, None, None)],
    )


@pytest.mark.parametrize(
    ("job_type", "table", "definition"),
    [
        (TrendTracker, "observations", "series_trends"),
        (ReleaseAudit, "revisions", "release_audit"),
    ],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, awkward_dir, tmp_path, job_type, table, definition
):
    class FailingJob(job_type):
        def store(self, batch_df, batch_no):
            super().store(batch_df, batch_no)
            raise RuntimeError("stopped before the stream's own commit")

    input_df = InputTables(spark, awkward_dir).read(table)
    with pytest.raises(StreamingQueryException, match="stopped"):
        backfill(
            FailingJob(spark, str(tmp_path)),
            input_df,
            input_df.columns[:1],
            deliveries=2,
        )
    result_df = backfill(
        job_type(spark, str(tmp_path)), input_df, input_df.columns[:1], deliveries=2
    )
    assert_same_rows(result_df.toArrow(), run_reference_sql(definition, awkward_dir))


def test_backfill_rerun_ingests_new_rows_and_rejects_changed_input(
    spark, awkward_dir, tmp_path
):
    input_df = InputTables(spark, awkward_dir).read("observations")
    subset_df = input_df.filter("row_id % 2 = 0")
    job = TrendTracker(spark, str(tmp_path))
    backfill(job, subset_df, deliveries=1)
    result_df = backfill(job, input_df, deliveries=1)
    assert_same_rows(
        result_df.toArrow(), run_reference_sql("series_trends", awkward_dir)
    )
    with pytest.raises(ChangedInputError):
        backfill(job, subset_df)


def test_backfill_rejects_new_lines_in_ingested_file(spark, tmp_path):
    lines = [(1, 1, 1, "geo,TIME_PERIOD"), (2, 1, 2, "IT,2020")]
    job = ExtractLoader(spark, str(tmp_path))
    backfill(job, make_input_df(spark, "extract_lines", lines[:1]), ["file_id"])
    with pytest.raises(ChangedInputError, match="file_id"):
        backfill(job, make_input_df(spark, "extract_lines", lines), ["file_id"])


def test_observation_store_rejects_different_extract(spark, awkward_dir, tmp_path):
    observations_df = InputTables(spark, awkward_dir).read("observations")
    store = ObservationStore(spark, str(tmp_path))
    store.load(observations_df)
    store.load(observations_df.repartition(3))
    with pytest.raises(ChangedInputError):
        store.load(observations_df.filter("row_id % 2 = 0"))


def test_step_reruns_unless_inputs_and_outputs_are_unchanged(spark, tmp_path):
    def step_executes(input_df, *parameters) -> bool:
        outputs, calls = Outputs(spark, str(tmp_path)), []

        def write_report(step_outputs: Outputs) -> int:
            calls.append(step_outputs.report("figures", {}))
            return 7

        assert (
            StepCheckpoints(outputs, [input_df], *parameters).step(
                "report", write_report
            )
            == 7
        )
        assert [entry["file"] for entry in outputs.written] == ["figures.json"]
        return bool(calls)

    df = spark.range(5)
    assert step_executes(df) and not step_executes(df.repartition(3))
    assert (
        step_executes(df, "other parameter")
        and step_executes(df.union(df))
        and step_executes(df)
    )
    Outputs(spark, str(tmp_path)).report("figures", {"from": "another job"})
    assert step_executes(df) and not step_executes(df)
    checkpoint_path = tmp_path / "steps" / "report.json"
    checkpoint_path.write_text(checkpoint_path.read_text()[:20])
    assert step_executes(df)


def test_deduplicates_redelivered_messages_across_batches(spark, tmp_path):
    job = LatestValues(spark, str(tmp_path))
    inbox_dir = str(tmp_path / "inbox")
    withdrawal_df = make_revision_df(spark, 1, 20, "withdraw")
    older_revision_df = make_revision_df(spark, 2, 10, "set")
    for batch_df in (withdrawal_df, withdrawal_df.union(older_revision_df)):
        batch_df.write.parquet(inbox_dir, mode="append")
        job.catch_up(read_inbox(spark, inbox_dir, batch_df.schema))
    assert collect_sorted_rows(
        job.result(), "revision_id", "withdrawn", "n_revisions"
    ) == [(1, True, 2)]
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()


def test_late_older_revision_does_not_undo_withdrawal(spark, tmp_path):
    store = ObservationStore(spark, str(tmp_path))
    store.load(make_input_df(spark, "observations", []))
    withdrawal_df = make_revision_df(spark, 1, 20, "withdraw")
    for release_df in (
        withdrawal_df,
        make_revision_df(spark, 2, 10, "set"),
        withdrawal_df,
    ):
        store.merge(release_df)
    assert store.current().isEmpty()
    assert store.states.next_batch_no() == 2

    store.merge(make_revision_df(spark, 3, 20, "set"))
    assert collect_sorted_rows(store.current(), "obs_value", "revision_id") == [
        (1.5, 3)
    ]


def test_refresh_repairs_stale_features_after_interruption(
    spark, awkward_dir, tmp_path
):
    tables = InputTables(spark, awkward_dir)
    store = FeatureStore(spark, str(tmp_path), tables.read("memberships"))
    release_df = tables.read("revisions")
    store.load(tables.read("observations"))
    store.observations.merge(release_df)

    store.load(tables.read("observations"))
    store.refresh(release_df)
    expected = run_reference_sql("refresh_features", awkward_dir)
    assert_same_rows(store.features.read().toArrow(), expected)
