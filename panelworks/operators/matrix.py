"""The area-by-year matrix: one row per area, with its yearly values stored as arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    ifnull,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    posexplode,
    stddev_pop,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from panelworks.functions import vectors
from panelworks.functions.numeric import TOLERANCE, Precision, snap_to_zero
from panelworks.operators.skew import SkewSplit, split_by_skew
from panelworks.workspace import materialize


def compute_cell_means(panel: DataFrame, precision: Precision) -> DataFrame:
    """Return the mean value of each area and year in the panel as ``cell_value``."""
    mean = precision.from_units(avg(precision.to_units("obs_value")))
    return panel.groupBy("geo", "time_period").agg(mean.alias("cell_value"))


def pivot_years(
    cells_df: DataFrame, years: Sequence[int], prefix: str = "y"
) -> DataFrame:
    """Pivot to one row per area and one column per listed year. Missing cells are null."""
    if not years:
        return cells_df.select("geo").distinct()
    wide_df = (
        cells_df.groupBy("geo")
        .pivot("time_period", list(years))
        .agg(F.max("cell_value"))
    )
    return wide_df.toDF("geo", *[f"{prefix}{year}" for year in years])


@dataclass(frozen=True)
class ScalingStats:
    """Per-year mean and population standard deviation across areas (0 for a constant year)."""

    years: list[int]
    means: list[float]
    deviations: list[float]

    def standardize(self, values_col: str, years: Sequence[int]) -> Column:
        """Return z-scores for the fitted years from an array column aligned with ``years``.

        A year that has zero standard deviation or is missing from ``years`` gets a z-score of 0.
        """
        aligned: Column | str = values_col
        if list(years) != self.years:
            by_year = map_from_arrays(year_array(years), values_col)
            aligned = transform(
                year_array(self.years), lambda x: try_element_at(by_year, x)
            )
        factors = vectors.vector_literal(
            1 / stddev if stddev else 0 for stddev in self.deviations
        )
        centred = vectors.subtract(aligned, vectors.vector_literal(self.means))
        return zip_with(
            centred,
            factors,
            lambda x, factor: snap_to_zero(ifnull(x, lit(0.0)) * factor),
        )


@dataclass(frozen=True)
class AreaMatrix:
    """A dense matrix stored as one row per area, with three arrays aligned with ``years``.

    ``observed`` holds the area's cell values, with null for missing years. ``filled`` imputes those
    with the area's mean. ``vector``, the area's profile, is ``filled`` standardised per year.
    """

    rows: DataFrame
    scaling: ScalingStats

    @property
    def years(self) -> list[int]:
        return self.scaling.years

    @property
    def profiles(self) -> DataFrame:
        return self.rows.select("geo", "vector")

    def with_labels(self, labels_df: DataFrame) -> "AreaMatrix":
        """Left-join ``labels_df``, which must have one row per ``geo``, onto the matrix."""
        return AreaMatrix(self.rows.join(labels_df, "geo", "left"), self.scaling)

    def cells(self, *extra_cols: str) -> DataFrame:
        """Return the long format, one row per area and year, including ``extra_cols``."""
        cell = arrays_zip(
            year_array(self.years).alias("time_period"),
            col("filled").alias("cell_value"),
            transform("observed", lambda value: value.isNull()).alias("imputed"),
            col("vector").alias("z_score"),
        )
        return self.rows.select("geo", inline(cell), *extra_cols)

    def wide(self, *extra_cols: str) -> DataFrame:
        """Return the imputed, unscaled values in wide format, with one column per year."""
        year_cols = [
            col("filled")[i].alias(str(year)) for i, year in enumerate(self.years)
        ]
        return self.rows.select("geo", *year_cols, *extra_cols)


def build_matrix(panel: DataFrame | SkewSplit, precision: Precision) -> AreaMatrix:
    """Average duplicate years, impute gaps with the area's mean and standardise each year."""
    by_year = map_from_entries(collect_list(struct("time_period", "cell_value")))
    area_mean = precision.from_units(avg(precision.to_units("cell_value")))

    def to_series(df: DataFrame) -> DataFrame:
        by_area = compute_cell_means(df, precision).groupBy("geo")
        return by_area.agg(by_year.alias("by_year"), area_mean.alias("area_mean"))

    series_df = materialize(split_by_skew(panel, ["geo"]).map(to_series).rows)
    years = _collect_years(series_df)
    observed = transform(
        year_array(years), lambda year: try_element_at("by_year", year)
    )
    filled = transform("observed", lambda value: coalesce(value, "area_mean"))
    df = series_df.withColumn("observed", observed).select(
        "geo", "observed", filled.alias("filled")
    )
    scaling = _fit_scaling(df, years)
    return AreaMatrix(
        df.withColumn("vector", scaling.standardize("filled", years)), scaling
    )


def year_array(years: Sequence[int]) -> Column:
    return vectors.vector_literal(years).cast("array<int>")


def _collect_years(series_df: DataFrame) -> list[int]:
    years_df = series_df.select(explode(map_keys("by_year"))).distinct()
    return sorted(year for (year,) in years_df.collect())


def _fit_scaling(df: DataFrame, years: list[int]) -> ScalingStats:
    moments_df = (
        df.select(posexplode("filled"))
        .groupBy("pos")
        .agg(
            avg("col").alias("mean"),
            stddev_pop("col").alias("deviation"),
            (F.max("col") - F.min("col") > TOLERANCE).alias("varies"),
        )
    )
    year_stats = sorted(moments_df.collect())
    deviations = [row.deviation if row.varies else 0.0 for row in year_stats]
    return ScalingStats(years, [row.mean for row in year_stats], deviations)
