"""Data quality checks on the raw extract: completeness, outliers and aggregate fill error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from panelworks.functions.numeric import is_finite
from panelworks.operators import expansion, outliers, quality, triage
from panelworks.operators.selection import select_reported_changes
from panelworks.operators.skew import union_all
from panelworks.operators.statistics import ALL_AREAS
from panelworks.sources.tables import InputTables
from panelworks.workspace import run_concurrently, materialize


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("observations")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column and flag the uninformative ones."""
    return quality.profile_columns(_read_observations(spark, data_dir))


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, duplicate years, missing values and gaps in each raw series."""
    return quality.audit_series(_read_observations(spark, data_dir))


def year_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct areas and series per year in a single scan."""
    return quality.estimate_year_coverage(_read_observations(spark, data_dir))


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, IQR fences and the outlier rate of cost changes, per area and overall."""
    changes = select_reported_changes(_read_observations(spark, data_dir))
    values = materialize(
        changes.select("geo", lit(ALL_AREAS).alias("all"), "obs_value")
    )

    def summarize(group_col: str) -> DataFrame:
        values_with_fences = outliers.with_fences(values, [group_col], "obs_value")
        summary = values_with_fences.map(
            lambda df: outliers.summarize_fences(df, [group_col])
        ).rows
        return summary.withColumnRenamed(group_col, "geo").select(
            lit(group_col).alias("scope"), "*"
        )

    return union_all(
        run_concurrently(spark, lambda: summarize("geo"), lambda: summarize("all"))
    )


def outliers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cost change outliers per year and identify each year's most affected area."""
    changes = select_reported_changes(_read_observations(spark, data_dir)).drop(
        "row_id"
    )
    return outliers.count_outliers_by_year(
        outliers.with_fences(changes, ["geo"], "obs_value").rows
    )


def iqr_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outliers per indicator and unit, using approximate quartiles and exact counts."""
    group_cols = ["indic_bt", "unit"]
    values = _read_observations(spark, data_dir).select(*group_cols, "obs_value")
    values = values.filter(
        isnotnull("indic_bt") & isnotnull("unit") & is_finite("obs_value")
    )
    values_with_fences = outliers.with_approximate_fences(
        values, group_cols, "obs_value"
    )
    return outliers.summarize_fences(values_with_fences, group_cols).drop(
        "outlier_share"
    )


def triage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cost change outlier as a real shock, a value to impute, or a row to drop."""
    changes = select_reported_changes(_read_observations(spark, data_dir))
    return triage.triage_outliers(
        changes, InputTables(spark, data_dir).read("memberships")
    )


def aggregate_fill_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error between each aggregate's values and those reported by its members."""
    changes = select_reported_changes(_read_observations(spark, data_dir))
    return expansion.compute_fill_errors(
        changes, InputTables(spark, data_dir).read("memberships")
    )
