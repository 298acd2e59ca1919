"""Tests comparing each job that can be expressed in SQL with its reference query."""

from panelworks.plans import (
    backtests,
    exploration,
    preparation,
    quality,
    releases,
    streams,
)
from tests.compare import assert_same_rows, run_reference_sql
from tests.runs import AWKWARD, CRAMPED, EMPTY, SUPPLIED, runs

STREAM_REFERENCE_QUERIES = {
    streams.stream_extract_files: "file_ledger",
    streams.stream_ingest_and_expand: "ingest_and_expand",
    streams.stream_latest_values: "latest_values",
    streams.stream_release_audit: "release_audit",
    streams.stream_series_trends: "series_trends",
}


def check(run):
    query_name = STREAM_REFERENCE_QUERIES.get(run.case.job, run.case.job.__name__)
    assert_same_rows(run.table, run_reference_sql(query_name, run.data_dir))


@runs(preparation.feature_table, on=(SUPPLIED, AWKWARD, CRAMPED, EMPTY))
def test_feature_table_matches_reference_sql(run):
    check(run)


@runs(
    preparation.feature_table_script,
    preparation.one_hot_categories,
    quality.outlier_summary,
    quality.aggregate_fill_error,
    exploration.area_correlation,
    backtests.residual_diagnostics,
    backtests.residual_histogram,
    releases.observation_versions,
    on=(CRAMPED,),
)
def test_edge_cases_with_skew_handling_match_reference_sql(run):
    check(run)


@runs(
    preparation.temporal_split,
    quality.column_profile,
    exploration.describe_features,
    exploration.label_threshold_counts,
    releases.merge_revisions,
    streams.stream_series_trends,
    on=(EMPTY,),
)
def test_empty_input_matches_reference_sql(run):
    check(run)
