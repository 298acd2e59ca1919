"""Utilities for handling data skew in joins and grouped operations.

A single area, file or model may account for a third of a table. These helpers detect skewed groups
and distribute them across tasks. No rows are dropped: sampling only decides how a group is
processed.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from panelworks import settings
from panelworks.workspace import materialize, get_table_size

# Number of rows to sample per task-sized batch of rows when detecting skewed groups.
SAMPLES_PER_TASK = 64

# Skewed groups within these count and size limits, with keys of these types, are selected with a
# literal filter instead of a join.
_LISTED_GROUPS, _LISTED_BYTES = 32, 8192
_LITERAL_KEY_TYPES = {"boolean", "int", "bigint", "string"}

Step = Callable[[DataFrame], DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def spread(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if there are too few for expensive per-row work."""
    n_cores = settings.get_core_count(df.sparkSession)
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores / 2 else df


def task_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the maximum number of rows from one group that a single task should process.

    The limit scales with the table, so there are at most about two skewed groups per shuffle task.
    This bounds the size of any broadcast table of skewed groups or their slices.
    """
    scaled_limit = n_rows // (2 * settings.get_shuffle_parallelism(spark))
    return max(settings.TASK_ROWS.get(spark), scaled_limit)


def sample_rate(max_task_rows: int) -> float:
    return min(1.0, SAMPLES_PER_TASK / max_task_rows)


def find_skewed_groups(
    materialized_df: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return groups too large for one task with their salt count (``_lanes``), or None if all fit."""
    max_task_rows = task_rows(
        materialized_df.sparkSession, get_table_size(materialized_df).rows
    )
    if get_table_size(materialized_df).rows <= max_task_rows:
        return None
    fraction = sample_rate(max_task_rows)
    skewed_groups = materialize(
        materialized_df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / (fraction * max_task_rows)).cast("int").alias("_lanes"))
        .where(col("_lanes") > 1)
    )
    return skewed_groups if get_table_size(skewed_groups).rows else None


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Null-safe join ``df`` to a lookup table with one row per skewed group or slice.

    The lookup is broadcast unless very long keys push it over the broadcast threshold.
    """
    lookup = materialize(lookup)
    aliases = {key: f"_heavy_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    hinted_lookup = lookup.withColumnsRenamed(aliases).hint(
        "broadcast" if _is_broadcastable(lookup) else "merge"
    )
    return df.join(hinted_lookup, join_conditions, how).drop(*aliases.values())


def _is_broadcastable(materialized_df: DataFrame) -> bool:
    return get_table_size(materialized_df).bytes <= settings.BROADCAST_BYTES.get(
        materialized_df.sparkSession
    )


@dataclass(frozen=True)
class SkewSplit:
    """A table split by group size, so that chained transformations detect skew only once.

    ``light`` holds the groups that fit in one task, so all windows and aggregations over them can
    share one shuffle. ``heavy`` holds the skewed groups, if any. ``n_rows`` is the table's row
    count at the time of the split.
    """

    keys: list[str]
    light: DataFrame
    heavy: DataFrame | None
    task_rows: int
    n_rows: int

    def map(self, transform: Step, heavy_transform: Step | None = None) -> Self:
        """Apply a per-group transformation, using ``heavy_transform`` for skewed groups if given."""
        heavy = (
            None if self.heavy is None else (heavy_transform or transform)(self.heavy)
        )
        return replace(self, light=transform(self.light), heavy=heavy)

    def select(self, *columns: str) -> Self:
        return self.map(lambda df: df.select(*columns))

    @property
    def columns(self) -> list[str]:
        return self.light.columns

    @property
    def rows(self) -> DataFrame:
        """The full table: the union of ``light`` and ``heavy``."""
        return self.light if self.heavy is None else self.light.unionByName(self.heavy)


def split_by_skew(data: DataFrame | SkewSplit, keys: Sequence[str]) -> SkewSplit:
    """Separate groups too large for one task, reusing an existing split on the same keys."""
    if isinstance(data, SkewSplit):
        return data if data.keys == list(keys) else split_by_skew(data.rows, keys)
    materialized_df = materialize(data)
    return _build_skew_split(
        materialized_df,
        keys,
        get_table_size(materialized_df).rows,
        find_skewed_groups(materialized_df, keys),
    )


def split_by_skew_uncached(df: DataFrame, keys: Sequence[str]) -> SkewSplit:
    """Like ``split_by_skew``, for input that is cheaper to rescan than to materialize.

    Group sizes are computed from the key columns alone, and only the rows of skewed groups are
    materialized.
    """
    return split_by_skew_from_counts(df, keys, df.groupBy(*keys).count())


def split_by_skew_from_counts(
    df: DataFrame,
    keys: Sequence[str],
    group_counts: DataFrame,
    prefilter: Step | None = None,
) -> SkewSplit:
    """Like ``split_by_skew_uncached``, for when the per-group ``count`` has a cheaper source.

    The optional ``prefilter`` takes the keys of the skewed groups and returns a subset of ``df``
    that contains all of their rows.
    """
    spark = df.sparkSession
    group_size = col("count")
    observation = Observation()
    group_counts = group_counts.observe(observation, F.sum(group_size).alias("n_rows"))
    skewed_groups = materialize(
        group_counts.where(group_size > settings.TASK_ROWS.get(spark))
    )
    n_rows = observation.get["n_rows"] or 0
    if get_table_size(skewed_groups).rows and task_rows(
        spark, n_rows
    ) > settings.TASK_ROWS.get(spark):
        skewed_groups = materialize(
            skewed_groups.where(group_size > task_rows(spark, n_rows))
        )
    return _build_skew_split(
        df,
        keys,
        n_rows,
        skewed_groups if get_table_size(skewed_groups).rows else None,
        prefilter,
    )


def _build_skew_split(
    df: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    skewed_groups: DataFrame | None,
    prefilter: Step | None = None,
) -> SkewSplit:
    split = SkewSplit(list(keys), df, None, task_rows(df.sparkSession, n_rows), n_rows)
    if skewed_groups is None:
        return split
    filter_groups = make_group_filter(skewed_groups, keys)
    skewed_df = filter_groups(
        prefilter(skewed_groups.select(*keys)) if prefilter else df, "semi"
    )
    return replace(split, light=filter_groups(df, "anti"), heavy=materialize(skewed_df))


def make_group_filter(
    groups: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that ``semi`` or ``anti`` joins a DataFrame to the materialized ``groups``.

    It behaves like ``join_skewed_lookup``, but a short list of groups becomes a literal filter,
    which avoids a per-row lookup and can be pushed down to the scan.
    """
    size = get_table_size(groups)
    group_keys = groups.select(*keys)
    is_small = size.rows <= _LISTED_GROUPS and size.bytes <= _LISTED_BYTES
    if not is_small or any(
        dtype not in _LITERAL_KEY_TYPES for _, dtype in group_keys.dtypes
    ):
        return lambda df, how: join_skewed_lookup(df, groups, keys, how)

    # Collect strings as binary so that invalid UTF-8 survives the round trip through the driver.
    dtypes = [dtype for _, dtype in group_keys.dtypes]
    key_cols = [
        col(key).cast("binary" if dtype == "string" else dtype)
        for key, dtype in zip(keys, dtypes)
    ]

    def matches_group(values: Sequence) -> Column:
        literals = [lit(value).cast(dtype) for value, dtype in zip(values, dtypes)]
        return reduce(
            and_, [col(key).eqNullSafe(literal) for key, literal in zip(keys, literals)]
        )

    in_groups = reduce(
        or_, map(matches_group, group_keys.select(*key_cols).collect()), lit(False)
    )
    return lambda df, how: df.where(in_groups if how == "semi" else ~in_groups)


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame | SkewSplit,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup`` to ``df``, handling skewed join keys on either side.

    The lookup is broadcast if its measured size is small enough. Otherwise each hot key is salted,
    and only that key's lookup rows are replicated across its salt buckets. For a key that is
    skewed in the lookup, such as an aggregate with a third of all members, the two sides swap
    roles. ``how`` is ``inner``, ``left`` or ``semi``.
    """
    keys = list(keys)
    lookup_split = split_by_skew(lookup, keys)
    if lookup_split.heavy is None:
        return _join_with_salting(df, lookup_split.light, keys, how)
    df = materialize(df)
    hot_keys = materialize(lookup_split.heavy.select(*keys).dropna().distinct())
    regular_df, hot_df = (
        join_skewed_lookup(df, hot_keys, keys, join_type)
        for join_type in ("anti", "semi")
    )
    hot_lookup = lookup_split.heavy.repartition(
        settings.get_shuffle_parallelism(df.sparkSession)
    )
    return _join_with_salting(regular_df, lookup_split.light, keys, how).unionByName(
        hot_df
        if how == "semi"
        else _join_with_salting(hot_lookup, hot_df, keys, "inner")
    )


def _join_with_salting(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    lookup = materialize(lookup)
    if _is_broadcastable(lookup):
        return df.join(broadcast(lookup), keys, how)

    df = materialize(df)
    skewed_groups = find_skewed_groups(df, keys)
    if skewed_groups is None:
        return df.join(lookup.hint("merge"), keys, how)
    n_buckets = coalesce("_lanes", lit(1))
    salted_df = (
        join_skewed_lookup(
            df.withColumn("_lane", monotonically_increasing_id()),
            skewed_groups,
            keys,
            "left",
        )
        .withColumn("_lane", pmod(F.hash("_lane"), n_buckets))
        .drop("_lanes")
    )
    salted_lookup = (
        join_skewed_lookup(lookup, skewed_groups, keys, "left")
        .withColumn("_lane", explode(sequence(lit(0), n_buckets - 1)))
        .drop("_lanes")
    )
    return salted_df.join(salted_lookup.hint("merge"), [*keys, "_lane"], how).drop(
        "_lane"
    )


def salted_cogroup(
    probe_df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_col: str,
    rows_per_bucket: int,
) -> PandasCogroupedOps:
    """Cogroup ``probe_df`` with ``lookup`` by key, about ``rows_per_bucket`` probe rows at a time.

    Probe rows are assigned to salt buckets by a hash of ``salt_col``, and each key's lookup rows
    are replicated to all of its buckets. Keys with no probe rows produce no group.
    """
    n_buckets = ceil(count("*") / rows_per_bucket).alias("_n_filled")
    bucket_counts = materialize(probe_df.groupBy(key).agg(n_buckets))
    hashed_salt = pmod(xxhash64(salt_col), "_n_filled")
    exploded_salt = explode(sequence(lit(0).cast("long"), col("_n_filled") - 1))
    # Both sides may derive from the same table; re-aliasing avoids ambiguous column references.
    left, right = (
        skew_safe_join(df, bucket_counts, [key])
        .select(*df.columns, salt)
        .toDF(*df.columns, "_lane")
        for df, salt in ((probe_df, hashed_salt), (lookup, exploded_salt))
    )
    return left.groupBy(key, "_lane").cogroup(right.groupBy(key, "_lane"))


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Rows with very large counts are first split into chunks that are rebalanced across tasks.
    """
    chunk_size = settings.TASK_ROWS.get(df.sparkSession)
    chunk_start = col("_first_copy")
    return (
        df.where(col(count_col) > 0)
        .withColumn(
            "_first_copy", explode(sequence(lit(1), col(count_col), lit(chunk_size)))
        )
        .hint("rebalance")
        .withColumn(
            index_col,
            explode(
                sequence(
                    chunk_start, least(chunk_start + chunk_size - 1, col(count_col))
                )
            ),
        )
        .drop("_first_copy")
    )
