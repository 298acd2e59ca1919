"""The notebook and script rule sets, and their shared constants."""

from dataclasses import dataclass

from panelworks.functions.numeric import ONE_DECIMAL, UNROUNDED, Precision

# Countries excluded from the study.
EXCLUDED_AREAS = ("UA", "TR", "ME", "RS", "RO")

# Unit codes in the extract: yearly percentage change and index levels.
YEARLY_CHANGE_UNIT = "PCH_SM"
INDEX_UNITS = ("I15", "I21")

# Models are trained on years up to and including this one, and tested on later years.
LAST_TRAINING_YEAR = 2016

SEED = 42


@dataclass(frozen=True)
class PanelRules:
    """Configuration for building the panel and feature table from observations.

    Derive variants with ``dataclasses.replace(NOTEBOOK_RULES, label_threshold=10)``.

    Attributes:
        indicator: The ``indic_bt`` value to select.
        unit: The single unit to keep, or None to keep all units except ``excluded_units``.
        excluded_units: Units to drop. Does not match rows with a null unit.
        excluded_areas: Areas to drop, including the rows they would inherit from aggregates.
        impute_missing: Impute missing values with the extract's mean instead of dropping them.
        fence_factor: IQR multiplier for the per-area outlier fences. None disables outlier
            removal.
        precision: Rounding precision for values and features.
        label_threshold: The percentage change beyond which a row is no longer labelled stable.
        zero_base_variation: The percentage change to report when a value moves away from zero.
        zero_base_by_sign: Label a change from zero by the sign of the new value, not as stable.
        absolute_base: Divide a change by the absolute value of its base, so that a rise from a
            negative value counts as an increase.
        keep_last_row: Keep each area's last row, which has no target.
        mean_windows: Window sizes, in rows, for the rolling means.
    """

    indicator: str = "COST"
    unit: str | None = None
    excluded_units: tuple[str, ...] = INDEX_UNITS
    excluded_areas: tuple[str, ...] = EXCLUDED_AREAS
    impute_missing: bool = True
    fence_factor: float | None = 1.5
    precision: Precision = ONE_DECIMAL
    label_threshold: float = 15
    zero_base_variation: float = 100.0
    zero_base_by_sign: bool = True
    absolute_base: bool = False
    keep_last_row: bool = False
    mean_windows: tuple[int, ...] = (3, 5)


# The default, for interactive work: impute missing values and round to one decimal place.
NOTEBOOK_RULES = PanelRules()

# For unattended batch runs: a single unit, no imputation and no rounding.
SCRIPT_RULES = PanelRules(
    unit=YEARLY_CHANGE_UNIT,
    impute_missing=False,
    precision=UNROUNDED,
    label_threshold=20,
    zero_base_variation=0.0,
    zero_base_by_sign=False,
    keep_last_row=True,
    mean_windows=(3,),
)
