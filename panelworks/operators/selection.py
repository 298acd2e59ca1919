"""Row filters and column projections. All are pushed down to the scan of a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from panelworks.functions.numeric import finite_or_null, is_finite
from panelworks.rules import (
    LAST_TRAINING_YEAR,
    NOTEBOOK_RULES,
    SCRIPT_RULES,
    PanelRules,
)
from panelworks.sources.tables import EXTRACT_COLUMNS

PANEL_COLUMNS = ("row_id", "geo", "time_period", "obs_value")


def to_panel(
    df: DataFrame, entity_col: str, period_col: str, value_col: str, tie_break: str
) -> DataFrame:
    """Map any table of entities observed over integer periods to the panel schema.

    ``tie_break`` must be unique within each entity.
    """
    return df.select(
        col(tie_break).alias("row_id"),
        col(entity_col).cast("string").alias("geo"),
        col(period_col).cast("int").alias("time_period"),
        finite_or_null(col(value_col).cast("double")).alias("obs_value"),
    ).filter(col("geo").isNotNull() & col("time_period").isNotNull())


def exclude_codes(df: DataFrame, column: str, codes: Sequence[str]) -> DataFrame:
    """Drop rows whose ``column`` is in ``codes``. Rows with a null code are kept."""
    return df.filter(col(column).isNull() | ~col(column).isin(list(codes)))


def select_areas(df: DataFrame, areas: Sequence[str]) -> DataFrame:
    return df.filter(col("geo").isin(list(areas)))


def select_measure(
    observations: DataFrame, rules: PanelRules = NOTEBOOK_RULES
) -> DataFrame:
    """Filter to the indicator and units in ``rules``, dropping rows with a null area or year."""
    filtered_df = observations.filter(
        (col("indic_bt") == rules.indicator)
        & col("geo").isNotNull()
        & col("time_period").isNotNull()
    )
    if rules.unit is not None:
        return filtered_df.filter(col("unit") == rules.unit)
    return exclude_codes(filtered_df, "unit", rules.excluded_units)


def select_reported_changes(observations: DataFrame) -> DataFrame:
    """Select the finite yearly cost changes as published, with no expansion or exclusions."""
    return (
        select_measure(observations, SCRIPT_RULES)
        .filter(is_finite("obs_value"))
        .select(*PANEL_COLUMNS)
    )


def drop_metadata(observations: DataFrame) -> DataFrame:
    """Drop the extract's nine metadata columns, if present."""
    return observations.drop(
        *[name for name in EXTRACT_COLUMNS if name not in PANEL_COLUMNS]
    )


def temporal_split(
    df: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows (up to and including ``last_training_year``) and later test rows."""
    year = col("time_period")
    return df.filter(year <= last_training_year), df.filter(year > last_training_year)


def with_split_name(
    df: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Add ``split_name``, which is ``train`` or ``test``."""
    is_training = col("time_period") <= last_training_year
    return df.withColumn("split_name", when(is_training, "train").otherwise("test"))
