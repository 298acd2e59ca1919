"""Data quality checks on a raw extract: column profiling and series completeness."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from panelworks import settings
from panelworks.functions.numeric import finite_or_null
from panelworks.operators.skew import split_by_skew_uncached
from panelworks.workspace import create_literal_table

# The composite key that identifies a series in the extract.
SERIES_KEY = ("indic_bt", "cpa2_1", "unit", "geo")

# The theta sketch keeps the 2 ** 14 smallest hashes. Its estimate has a standard error of 0.8%,
# and is independent of row order, partitioning and duplicates.
_SKETCH_BITS = 14

# Target rows per audit task, as a multiple of the maximum size of a non-skewed group.
_AUDITED_GROUPS = 4


def _normalize_floats(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, and -0.0 with 0.0, in all floating-point columns."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: finite_or_null(name) + 0.0 for name in float_cols})


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, non-null count and exact distinct count, in a single scan.

    A column is ``uninformative`` if it has at most one distinct value or is more than half null.
    """
    normalized_df = _normalize_floats(df)
    # Unpivot to one row per cell, storing the value in the slot column for its data type.
    dtypes = sorted({dtype for _, dtype in normalized_df.dtypes})
    cell_structs = [
        struct(
            lit(column_no).alias("column_no"),
            isnotnull(name).alias("is_filled"),
            *[
                (col(name) if dtype == column_dtype else lit(None).cast(dtype)).alias(
                    f"slot_{slot}"
                )
                for slot, dtype in enumerate(dtypes)
            ],
        )
        for column_no, (name, column_dtype) in enumerate(normalized_df.dtypes)
    ]
    long_df = normalized_df.select(inline(array(*cell_structs)))
    counts_df = (
        long_df.groupBy(*long_df.columns)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(col("is_filled"), col("count"))).alias("n_filled"),
            count_if("is_filled").alias("n_distinct"),
        )
    )
    schema_df = create_literal_table(
        df.sparkSession,
        [(column_no, *column) for column_no, column in enumerate(df.dtypes)],
        "column_no int, column_name string, data_type string",
    )
    is_mostly_null = col("n_filled") * 2 < col("n_rows")
    return (
        schema_df.join(counts_df, "column_no", "left")
        .fillna(0)
        .withColumn("uninformative", (col("n_distinct") <= 1) | is_mostly_null)
        .drop("column_no")
    )


def audit_series(
    observations: DataFrame, key_cols: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Count duplicate rows, duplicate years, missing values and gaps in every series.

    Rows are duplicates if they match on all columns except ``row_id``. Most rows are distinct, so
    a task holds its entire input. Series are therefore repartitioned by key, with the partition
    count scaled to the row count. A skewed series is aggregated across tasks instead, and only its
    per-year aggregates are sorted.
    """
    spark = observations.sparkSession
    split = split_by_skew_uncached(_normalize_floats(observations), key_cols)
    min_partitions = math.ceil(
        split.n_rows / (_AUDITED_GROUPS * settings.TASK_ROWS.get(spark))
    )
    n_partitions = max(min_partitions, settings.get_core_count(spark))
    return split.map(
        lambda non_skewed_df: _compute_audit_counts(
            non_skewed_df.repartition(n_partitions, *key_cols), key_cols
        ),
        lambda skewed_df: _compute_audit_counts(skewed_df, key_cols),
    ).rows


def _compute_audit_counts(
    observations: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    data_df = observations.drop("row_id")
    year = col("time_period")
    yearly_df = (
        data_df.groupBy(*data_df.columns)
        .count()
        .groupBy(*key_cols, year)
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("distinct_rows"),
            _sum_where(col("obs_value").isNull(), "count").alias("missing"),
        )
    )
    year_diff = year.cast("long") - lag(year).over(
        Window.partitionBy(*reversed(key_cols)).orderBy(year)
    )
    return (
        yearly_df.withColumn("gap", coalesce(year_diff - 1, lit(0)))
        .groupBy(*key_cols)
        .agg(
            F.sum("rows").alias("n_rows"),
            (F.sum("rows") - F.sum("distinct_rows")).alias("n_repeated_rows"),
            F.sum("missing").alias("n_missing_values"),
            _sum_where(year.isNull(), "rows").alias("n_undated"),
            count(year).alias("n_years"),
            count_if(year.isNotNull() & (col("rows") > 1)).alias("n_repeated_years"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.sum("gap").alias("n_gap_years"),
            F.max("gap").alias("longest_gap"),
        )
    )


def _sum_where(condition: Column, value_col: str) -> Column:
    return F.sum(when(condition, col(value_col)).otherwise(0))


def estimate_year_coverage(observations: DataFrame) -> DataFrame:
    """Count rows and missing values per year, and estimate the distinct areas and series."""

    def estimate_distinct(columns: Sequence[str]) -> Column:
        # xxhash64 skips nulls, so add null flags to distinguish (null, x) from (x, null).
        key_hash = xxhash64(*columns, *[isnull(name) for name in columns])
        return theta_sketch_estimate(theta_sketch_agg(key_hash, _SKETCH_BITS))

    return (
        observations.filter(col("geo").isNotNull() & col("time_period").isNotNull())
        .groupBy("time_period")
        .agg(
            count("*").alias("n_rows"),
            count_if(finite_or_null("obs_value").isNull()).alias("n_missing"),
            estimate_distinct(["geo"]).alias("n_geos"),
            estimate_distinct(SERIES_KEY).alias("n_series"),
        )
    )
