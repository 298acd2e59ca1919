"""Tests for side outputs written by the preparation jobs."""

import numpy as np

from panelworks.operators.features import CANDIDATE_FEATURES
from panelworks.plans import exploration, preparation, releases
from tests.awkward import EDGE_CASE_AREAS
from tests.runs import AWKWARD, CRAMPED, runs


@runs(preparation.feature_table, on=(AWKWARD,))
def test_feature_csv_uses_standard_format_and_preserves_geo_codes(run):
    exported = run.written_csv(preparation.FEATURES_CSV)
    assert list(exported.columns) == run.table.column_names
    assert sorted(zip(exported.geo, exported.row_id)) == sorted(
        zip(run.rows.geo, run.rows.row_id)
    )
    assert set(EDGE_CASE_AREAS) <= set(exported.geo)


@runs(preparation.read_extract_files, on=(AWKWARD,))
def test_every_data_line_is_parsed_or_quarantined(run):
    status = run.rows.set_index("line_id").status
    quarantine = run.written_table("quarantine").set_index("line_id")
    assert sorted(run.written_table("observations").row_id) == sorted(
        status.index[status == "ok"]
    )
    assert quarantine.reason.to_dict() == status[status != "ok"].to_dict()
    assert list(quarantine.columns) == ["file_id", "line_no", "line_text", "reason"]


@runs(releases.merge_revisions, on=(AWKWARD,))
def test_invalid_rows_are_quarantined_with_reason(run):
    assert len(run.written_table("quarantine/observations")) == 6
    reasons = set(run.written_table("quarantine/revisions").reason)
    assert reasons == {"incomplete_key", "not_published", "unknown_kind"}


@runs(preparation.one_hot_categories, on=(CRAMPED,))
def test_one_hot_indices_are_contiguous(run):
    slots = run.written_table("slots").sort_values("slot")
    assert list(slots.slot) == list(range(run.rows.vector_size[0]))
    assert tuple(slots.column_name.unique()) == preparation.CATEGORY_COLUMNS


@runs(preparation.label_codes_and_weights, on=(AWKWARD,))
def test_label_encoding_is_saved(run):
    label_codes = run.written_table("label_codes").sort_values("label_code")
    assert list(label_codes.label_variation) == ["aumento", "diminuzione", "stabile"]
    assert run.report("unseen_labels") == {}


@runs(exploration.box_stats, on=(AWKWARD,))
def test_box_plot_outliers_are_saved(run):
    assert (
        len(run.written_table("beyond_whiskers"))
        == (run.rows.n_below + run.rows.n_above).sum()
    )


@runs(exploration.select_uncorrelated)
def test_feature_selection_drops_highly_correlated_features(run):
    abs_corr = (
        run.expected("feature_correlation")
        .set_index(["feature_a", "feature_b"])
        .abs_corr
    )
    selected_features = []
    for name, decision in zip(CANDIDATE_FEATURES, run.rows.itertuples(), strict=True):
        max_abs_corr = max(
            (abs_corr[name, selected] for selected in selected_features), default=np.nan
        )
        np.testing.assert_allclose(decision.max_abs_corr, max_abs_corr)
        assert (decision.feature, decision.kept) == (name, not max_abs_corr >= 0.8)
        selected_features += [name] * decision.kept
    assert len(selected_features) < len(CANDIDATE_FEATURES)
    assert list(run.written_table("reduced_features").columns[5:]) == selected_features
