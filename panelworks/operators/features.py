"""Build the feature table: target, direction label and trend features for every panel row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from panelworks.functions import direction, rolling
from panelworks.operators.ordering import WindowOps, apply_ordered_windows
from panelworks.operators.skew import SkewSplit
from panelworks.rules import NOTEBOOK_RULES, PanelRules

ROW_KEY = ("geo", "row_id")
SERIES_ORDER = ("time_period", "row_id")

# Model input features, regression target and classification label.
MODEL_FEATURES = ("obs_value", "pct_change_3", "rolling_std_3", "grew_last_year")
TARGET = "target_cost"
LABEL = "label_variation"

# The features considered for the models, in order of preference.
CANDIDATE_FEATURES = (
    "obs_value",
    "rolling_mean_3",
    "rolling_std_3",
    "grew_last_year",
    "pct_change_3",
    "rolling_mean_5",
    "slope_3",
)

_TREND_WINDOW_ROWS = 3


def list_derived_columns(rules: PanelRules = NOTEBOOK_RULES) -> list[str]:
    """Return the names of the columns that ``build_features`` adds, in schema order."""
    mean_cols = [f"rolling_mean_{window_size}" for window_size in rules.mean_windows]
    trend_cols = ["rolling_std_3", "pct_change_3", "grew_last_year", "slope_3"]
    return [TARGET, "prev_cost", "var_perc", LABEL, *mean_cols, *trend_cols]


def build_features(
    panel: DataFrame | SkewSplit,
    rules: PanelRules = NOTEBOOK_RULES,
    order_cols: Sequence[str] = SERIES_ORDER,
) -> DataFrame:
    """Build the feature table from a cleaned panel, preserving its existing columns.

    Each area's rows are ordered by ``order_cols``. Rows without a valid transition are dropped
    first: the first row, a zero following a zero and, unless ``rules.keep_last_row`` is set, the
    last row. The trend features are then computed over the remaining rows.
    """
    value = col("obs_value")
    previous = col("prev_cost")
    is_valid_transition = previous.isNotNull() & ((value != 0) | (previous != 0))
    if not rules.keep_last_row:
        is_valid_transition &= col(TARGET).isNotNull()
    lookback = max(
        [_TREND_WINDOW_ROWS, *(window_size - 1 for window_size in rules.mean_windows)]
    )

    def add_window_features(df: DataFrame, window_ops: WindowOps) -> DataFrame:
        valid_df = window_ops.look_around(
            df, _lag_lead_columns, before=1, after=1
        ).filter(is_valid_transition)
        return window_ops.look_around(
            valid_df, lambda series: _trend_columns(series, rules), before=lookback
        )

    return (
        apply_ordered_windows(panel, ["geo"], order_cols, add_window_features)
        .withColumns(_variation_columns(rules))
        .select(*panel.columns, *list_derived_columns(rules))
    )


def _lag_lead_columns(series: WindowSpec) -> dict[str, Column]:
    value = col("obs_value")
    return {
        TARGET: rolling.next_value(value, series),
        "prev_cost": rolling.previous_value(value, series),
    }


def _trend_columns(series: WindowSpec, rules: PanelRules) -> dict[str, Column]:
    precision = rules.precision
    scaled_value = precision.to_units("obs_value")
    rolling_means = {
        f"rolling_mean_{window_size}": precision.from_units(
            rolling.rolling_mean(scaled_value, series, window_size)
        )
        for window_size in rules.mean_windows
    }
    return rolling_means | {
        "rolling_std_3": precision.from_units(
            rolling.rolling_std(scaled_value, series, _TREND_WINDOW_ROWS)
        ),
        "pct_change_3": rolling.fractional_change(
            scaled_value, series, _TREND_WINDOW_ROWS, precision
        ),
        "slope_3": precision.from_units(
            rolling.rolling_slope(scaled_value, series, _TREND_WINDOW_ROWS)
        ),
    }


def _variation_columns(rules: PanelRules) -> dict[str, Column]:
    value = rules.precision.to_units("obs_value")
    previous = rules.precision.to_units("prev_cost")
    base = F.abs(previous) if rules.absolute_base else previous
    pct_change = coalesce(
        rules.precision.ratio((value - previous) * 100, base),
        lit(rules.zero_base_variation),
    )
    return {
        "var_perc": pct_change,
        LABEL: direction_label(rules, rules.label_threshold),
        "grew_last_year": direction.growth_flag(pct_change),
    }


def direction_label(rules: PanelRules, threshold: Column | float) -> Column:
    """Classify a feature row's direction at ``threshold``, using its unrounded percentage change."""
    value = rules.precision.to_units("obs_value")
    previous = rules.precision.to_units("prev_cost")
    return direction.classify_direction(
        value, previous, threshold, rules.zero_base_by_sign, rules.absolute_base
    )
