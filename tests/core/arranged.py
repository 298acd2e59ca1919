"""Counting how often training rows are laid out."""

from panelworks.models.layout import TrainingLayout
from panelworks.models.specs import ModelSpec


def record_layout_specs(session, monkeypatch) -> list[ModelSpec]:
    """A list that gains the spec of every layout arranged in this session from now on."""
    specs, arrange = [], TrainingLayout.arrange

    def counted(spec, train):
        if train.sparkSession is session:
            specs.append(spec)
        return arrange(spec, train)

    monkeypatch.setattr(TrainingLayout, "arrange", counted)
    return specs


def make_modelling_df(session):
    """Ninety rows whose target and label follow from ``obs_value``."""
    return session.range(0, 90, 1, 1).selectExpr(
        "int(2000 + id % 23) AS time_period",
        "double(id % 3) AS obs_value",
        "0D AS pct_change_3",
        "0D AS rolling_std_3",
        "0 AS grew_last_year",
        "double(id % 3) AS target_cost",
        "if(id % 3 = 0, 'aumento', 'stabile') AS label_variation",
    )
