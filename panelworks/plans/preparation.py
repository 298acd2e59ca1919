"""Data preparation jobs: build the panel, matrix and feature table from raw files and tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from panelworks.operators import cleaning, encoding, expansion
from panelworks.operators.features import LABEL, MODEL_FEATURES, TARGET, build_features
from panelworks.operators.matrix import compute_cell_means, pivot_years
from panelworks.operators.ordering import preview
from panelworks.operators.selection import PANEL_COLUMNS
from panelworks.operators.skew import SkewSplit, union_all
from panelworks.rules import NOTEBOOK_RULES, SCRIPT_RULES
from panelworks.sources import extracts
from panelworks.sources.outputs import Outputs
from panelworks.sources.tables import EXTRACT_COLUMNS, InputTables
from panelworks.study import Study
from panelworks.workspace import materialize

FEATURES_CSV = "dataset_for_models"

# The largest economies in the study, and the years the study covers.
FOCUS_AREAS = ("IT", "DE", "FR", "ES", "PL")
STUDY_YEARS = range(1985, 2025)

CATEGORY_COLUMNS = ("geo", "indic_bt", "cpa2_1", "unit")


def _read_raw_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    tables = InputTables(spark, data_dir)
    return tables.read("observations"), tables.read("memberships")


def _load_expanded_panel(spark: SparkSession, data_dir: str) -> SkewSplit:
    return expansion.expand_panel(*_read_raw_inputs(spark, data_dir))


def _parse_deliveries(
    spark: SparkSession, data_dir: str, files_dir: str | None, outputs: Outputs
) -> DataFrame:
    if files_dir:
        return extracts.parse_files(files_dir, outputs)
    return extracts.parse_with_quarantine(
        InputTables(spark, data_dir).read("extract_lines"), outputs
    )


def read_extract_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Parse and validate every data line in ``files_dir``, or in ``extract_lines`` if it is unset.

    Writes valid lines to the ``observations`` table and invalid lines to ``quarantine``.
    """
    outputs = Outputs(spark, out_dir)
    parsed = _parse_deliveries(spark, data_dir, files_dir, outputs)
    outputs.table("observations", extracts.accepted(parsed))
    data_lines = parsed.filter(col("status") != extracts.SKIPPED)
    return data_lines.select("line_id", "file_id", "status", *EXTRACT_COLUMNS)


def ingest_and_expand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the yearly cost changes and fill each area's missing years from its aggregates."""
    expanded = _load_expanded_panel(spark, data_dir).select(*expansion.EXPANDED_COLUMNS)
    return Outputs(spark, out_dir).table("expanded_panel", expanded.rows)


def fill_from_first_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing years from the narrowest aggregate only, so overlaps add no duplicate years."""
    return _load_expanded_panel(spark, data_dir).map(expansion.keep_closest_copy).rows


def coverage_filter(
    spark: SparkSession,
    data_dir: str,
    min_years: int = 10,
    min_value: float | None = None,
) -> DataFrame:
    """Drop areas whose expanded series has values in fewer than ``min_years`` years."""
    filtered = cleaning.filter_by_coverage(
        _load_expanded_panel(spark, data_dir), min_years, min_value
    )
    return filtered.rows.select(*PANEL_COLUMNS, "n_years")


def clean_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the default panel: impute missing values, round, and remove outliers per area."""
    panel = cleaning.clean_panel(
        *_read_raw_inputs(spark, data_dir), NOTEBOOK_RULES
    ).rows
    return Outputs(spark, out_dir).table(
        "clean_panel", panel.select(*PANEL_COLUMNS, "imputed")
    )


def clean_panel_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel with the script rules: single unit, missing values dropped, no rounding."""
    panel = cleaning.clean_panel(*_read_raw_inputs(spark, data_dir), SCRIPT_RULES).rows
    return panel.select(*PANEL_COLUMNS, "source_geo")


def sorted_panel_preview(
    spark: SparkSession, data_dir: str, n_rows: int = 10
) -> DataFrame:
    """Return the first ``n_rows`` rows of the default panel, sorted by area and year."""
    return preview(
        Study.open(spark, data_dir).panel.rows, ["geo", "time_period", "row_id"], n_rows
    )


def pivot_by_year(
    spark: SparkSession, data_dir: str, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """Pivot the default panel to one row per area and one column per year, leaving gaps null."""
    panel = Study.open(spark, data_dir).panel
    return panel.map(
        lambda df: pivot_years(compute_cell_means(df, NOTEBOOK_RULES.precision), years)
    ).rows


def scaled_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute gaps in the area-by-year matrix with the area's mean and standardise each year."""
    matrix = Study.open(spark, data_dir).matrix
    return Outputs(spark, out_dir).table("scaled_matrix", matrix.cells())


def feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the feature table from raw observations and write it as CSV."""
    features = build_features(Study.open(spark, data_dir).panel)
    return Outputs(spark, out_dir).csv(FEATURES_CSV, features)


def feature_table_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with the script rules: label threshold 20, last rows kept."""
    return build_features(Study.open(spark, data_dir, SCRIPT_RULES).panel, SCRIPT_RULES)


def extract_to_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Build the feature table from delivered CSV lines, quarantining invalid lines."""
    outputs = Outputs(spark, out_dir)
    observations = extracts.accepted(
        _parse_deliveries(spark, data_dir, files_dir, outputs)
    )
    study = Study(
        observations.drop("file_id"), InputTables(spark, data_dir).read("memberships")
    )
    return outputs.csv(FEATURES_CSV, build_features(study.panel))


def selected_area_features(
    spark: SparkSession, data_dir: str, areas: Sequence[str] = FOCUS_AREAS
) -> DataFrame:
    """Build features for the given areas only, without cleaning or sorting the other areas."""
    observations, memberships = _read_raw_inputs(spark, data_dir)
    expanded = expansion.prefer_observed(
        expansion.build_candidates_for_areas(areas, observations, memberships)
    )
    panel = cleaning.clean_values(expanded, mean_from=observations).select(
        *PANEL_COLUMNS
    )
    trend_cols = [name for name in MODEL_FEATURES if name not in PANEL_COLUMNS]
    return build_features(panel).select(*PANEL_COLUMNS, TARGET, *trend_cols, LABEL)


def temporal_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the feature table by year, write the train and test sets, and summarise each."""
    outputs = Outputs(spark, out_dir)
    columns = ["geo", "time_period", "row_id", *MODEL_FEATURES, TARGET, LABEL]
    return union_all(
        outputs.table(name, split_df.select(*columns)).agg(
            lit(name).alias("split_name"),
            count("*").alias("n_rows"),
            count_distinct("geo").alias("n_geos"),
            F.min("time_period").alias("first_year"),
            F.max("time_period").alias("last_year"),
        )
        for name, split_df in zip(
            ("train", "test"), Study.open(spark, data_dir).split()
        )
    )


def label_codes_and_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add a label code and class weight to every feature row, both fitted on the training set.

    Writes the ``label_codes`` table and reports labels that are not in the training set.
    """
    outputs = Outputs(spark, out_dir)
    study = Study.open(spark, data_dir)
    train, _ = study.split()
    codes = outputs.table("label_codes", encoding.fit_label_codes(train, LABEL))
    encoded = encoding.encode_labels(study.features, codes, LABEL)
    unseen_counts = encoding.label_counts(
        encoded.filter(col("label_code").isNull()), LABEL
    )
    outputs.report("unseen_labels", dict(unseen_counts.collect()))
    return encoded.select(
        "row_id", "geo", "time_period", LABEL, "label_code", "class_weight"
    )


def one_hot_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical columns as a sparse vector and write the index mapping."""
    observations = (
        InputTables(spark, data_dir)
        .read("observations")
        .select("row_id", *CATEGORY_COLUMNS)
    )
    category_index = materialize(
        encoding.category_slots(observations, CATEGORY_COLUMNS)
    )
    Outputs(spark, out_dir).table("slots", category_index)
    return encoding.one_hot(observations, CATEGORY_COLUMNS, category_index).drop(
        *CATEGORY_COLUMNS
    )
