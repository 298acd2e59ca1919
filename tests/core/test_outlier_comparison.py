"""Tests for the data shared by models that are compared with and without outliers."""

from types import SimpleNamespace

import pytest

from panelworks.operators.selection import temporal_split
from panelworks.plans import forests
from panelworks.study import Study
from tests.compare import collect_sorted_rows
from tests.core.arranged import record_layout_specs, make_modelling_df


def test_tree_and_forest_with_the_same_target_share_a_layout(spark, monkeypatch):
    session = spark.newSession()
    original_open = Study.open
    variant = SimpleNamespace(split=lambda: temporal_split(make_modelling_df(session)))
    study = SimpleNamespace(outlier_variants=lambda: {"kept": variant})
    monkeypatch.setattr(
        Study,
        "open",
        lambda *args: study if args[0] is session else original_open(*args),
    )
    specs = record_layout_specs(session, monkeypatch)
    actual = collect_sorted_rows(
        forests.outlier_effect_models(session, ""), "model_name", "rmse", "weighted_f1"
    )
    assert actual == [
        (name, pytest.approx(0), pytest.approx(1)) for name in ("forest", "tree")
    ]
    assert sorted(spec.target for spec in specs) == ["label_variation", "target_cost"]


def test_modelling_table_scan_prunes_columns(spark, awkward_dir, capsys):
    Study.open(spark, awkward_dir).features.select("target_cost").explain("formatted")
    assert "ReadSchema: struct<target_cost:double>" in capsys.readouterr().out
