"""Tests for the direction forest with and without class weights."""

from panelworks.models.estimators import fit
from panelworks.plans import forests
from tests.core.arranged import record_layout_specs, make_modelling_df


def test_unweighted_and_weighted_forests_share_layout(spark, monkeypatch):
    session = spark.newSession()
    df = make_modelling_df(session)
    specs = record_layout_specs(session, monkeypatch)
    base, weighted = forests._fit_direction_forests(df, ["base", "weighted"]).values()
    assert (
        len(specs) == 1 and weighted.spec.class_weights and not base.spec.class_weights
    )
    assert (
        base.fitted.table
        != weighted.fitted.table
        == fit(weighted.spec, df).fitted.table
    )
