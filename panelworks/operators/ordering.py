"""Skew-safe ranks, running totals and lag windows over groups of any size.

A plain window sorts a whole group in one task. Non-skewed groups still use that cheapest plan,
while a skewed group is range-partitioned into slices. Each slice is sorted independently and only
needs the cumulative total of the preceding slices, or the boundary rows of its neighbours.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from panelworks.operators.skew import (
    SkewSplit,
    join_skewed_lookup,
    sample_rate,
    split_by_skew,
)
from panelworks.workspace import materialize

WindowColumns = Callable[[WindowSpec], dict[str, Column]]

# Slices are hash-partitioned, so several small ones per task balance better than one large one.
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class WindowOps:
    """Window operations for groups that each fit in a single task."""

    group: Sequence[str]
    order: Sequence[str]

    def look_around(
        self,
        df: DataFrame,
        build_columns: WindowColumns,
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add new window columns using at most ``before`` preceding, ``after`` following rows."""
        return df.withColumns(
            build_columns(Window.partitionBy(*self.group).orderBy(*self.order))
        )

    def accumulate(
        self,
        df: DataFrame,
        amount: Column,
        output_col: str,
        total_col: str | None = None,
    ) -> DataFrame:
        """Add the inclusive running sum of ``amount`` and, optionally, its group total."""
        window = Window.partitionBy(*self.group).orderBy(*self.order)
        sums = {
            output_col: F.sum(amount).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
        }
        if total_col:
            full_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            sums[total_col] = F.sum(amount).over(full_window)
        return df.withColumns(sums)


class _SlicedWindowOps(WindowOps):
    """Window operations for skewed groups, whose rows have a ``_slice`` ID."""

    @property
    def _within_slice(self) -> WindowOps:
        return WindowOps([*self.group, "_slice"], self.order)

    def look_around(self, df, build_columns, before=0, after=0):
        # Only rows near a slice boundary have an incomplete window frame. Recompute them using
        # just the few rows around all the slice boundaries of their group.
        numbered_df = self._within_slice.accumulate(df, lit(1), "_place", "_slice_size")
        local_df = materialize(
            self._within_slice.look_around(numbered_df, build_columns)
        )
        rows_before = col("_place") - 1
        rows_after = col("_slice_size") - col("_place")
        has_full_frame = (rows_before >= before) & (rows_after >= after)
        boundary_df = local_df.filter(least(rows_before, rows_after) < before + after)
        recomputed_df = (
            super()
            .look_around(boundary_df.select(*numbered_df.columns), build_columns)
            .filter(~has_full_frame)
        )
        return (
            local_df.filter(has_full_frame)
            .unionByName(recomputed_df)
            .drop("_place", "_slice_size")
        )

    def accumulate(self, df, amount, output_col, total_col=None):
        slice_keys = self._within_slice.group
        slice_sums_df = df.groupBy(*slice_keys).agg(F.sum(amount).alias("_in_slice"))
        slice_sums_df = WindowOps(self.group, ["_slice"]).accumulate(
            slice_sums_df, col("_in_slice"), "_through_slice", total_col
        )
        local_df = self._within_slice.accumulate(df, amount, output_col)
        return (
            join_skewed_lookup(local_df, slice_sums_df, slice_keys, "inner")
            .withColumn(
                output_col, col("_through_slice") - col("_in_slice") + col(output_col)
            )
            .drop("_in_slice", "_through_slice")
        )


def apply_ordered_windows(
    df: DataFrame | SkewSplit,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    compute: Callable[[DataFrame, WindowOps], DataFrame],
) -> DataFrame:
    """Run ``compute`` over every group, sorted ascending by ``order_cols``.

    ``order_cols`` must be unique within a group. ``compute`` may add columns and filter rows, and
    must use the ``WindowOps`` it is passed. Empty ``group_cols`` orders the whole table.
    """
    if not group_cols:
        single_group_df = df.withColumn("_whole", lit(True))
        return apply_ordered_windows(
            single_group_df, ["_whole"], order_cols, compute
        ).drop("_whole")
    split = split_by_skew(df, group_cols)

    def compute_in_slices(skewed_df: DataFrame) -> DataFrame:
        slice_rows = math.ceil(split.task_rows / _SLICES_PER_TASK)
        sliced_df = _with_slice_ids(
            skewed_df, group_cols, order_cols, slice_rows, split.n_rows
        )
        return compute(sliced_df, _SlicedWindowOps(group_cols, order_cols)).drop(
            "_slice"
        )

    return split.map(
        lambda non_skewed_df: compute(non_skewed_df, WindowOps(group_cols, order_cols)),
        compute_in_slices,
    ).rows


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amount: Column,
    output_col: str,
    total_col: str | None = None,
) -> DataFrame:
    """Add each group's running sum of ``amount`` as ``output_col``, its total as ``total_col``."""
    return apply_ordered_windows(
        df,
        group_cols,
        order_cols,
        lambda part_df, ops: ops.accumulate(part_df, amount, output_col, total_col),
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    total_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col`` and the group size as ``total_col``."""
    return with_running_total(df, group_cols, order_cols, lit(1), output_col, total_col)


def preview(df: DataFrame, order_cols: Sequence[str], n_rows: int = 10) -> DataFrame:
    """Return the first ``n_rows`` in order, numbered as ``row_no``, using a per-partition top-N."""
    other_cols = [name for name in df.columns if name not in order_cols]
    top_df = df.orderBy(*order_cols).limit(n_rows)
    array_df = top_df.agg(
        sort_array(collect_list(struct(*order_cols, *other_cols))).alias("rows")
    )
    return array_df.select(posexplode("rows")).select(
        (col("pos") + 1).alias("row_no"), *[f"col.{name}" for name in df.columns]
    )


def _with_slice_ids(
    skewed_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    slice_rows: int,
    max_rows: int,
) -> DataFrame:
    """Add a ``_slice`` ID that increases with ``order_cols`` about every ``slice_rows`` rows."""
    sort_key = struct(*order_cols)
    rate = sample_rate(slice_rows)
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    sample_df = skewed_df.sample(rate, seed=1).withColumn(
        "_is_cut", row_number % round(rate * slice_rows) == 0
    )
    boundaries_df = materialize(
        sample_df.groupBy(*group_cols).agg(
            sort_array(collect_list(when(col("_is_cut"), sort_key))).alias("_cuts")
        )
    )
    # Binary search for the number of boundaries <= the sort key, unrolled to stay within codegen.
    sliced_df = join_skewed_lookup(
        skewed_df, boundaries_df, group_cols, "inner"
    ).withColumn("_slice", lit(0))
    for power in reversed(range(math.ceil(2 * max_rows / slice_rows).bit_length())):
        candidate = col("_slice") + 2**power
        sliced_df = sliced_df.withColumn(
            "_slice",
            when(get("_cuts", candidate - 1) <= sort_key, candidate).otherwise(
                col("_slice")
            ),
        )
    return sliced_df.drop("_cuts")
