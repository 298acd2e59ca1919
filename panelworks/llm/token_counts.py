"""Exact token statistics from a histogram of encoded lengths."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from panelworks.llm.frames import materialize

# Bucket width for the suffix sums. A text is under 2 GiB, so there are at most 2**19 buckets.
LENGTH_BUCKET_WIDTH = 4096
QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999)


def build_length_histogram(token_counts: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, with the suffix sums the other statistics use.

    Columns: ``length``, ``n_docs``, ``shorter_length`` (the next smaller length, or -1),
    ``docs_from`` and ``tokens_from`` (over documents of this length or more), ``total_docs`` and
    ``total_tokens``. A null count is treated as length 0, duplicate rows are all counted, other
    columns are ignored, and empty input yields no rows.
    """
    length = coalesce(col("n_tokens").cast("long"), lit(0)).alias("length")
    doc_counts = (
        token_counts.select(length).groupBy("length").agg(count("*").alias("n_docs"))
    )
    lengths = materialize(doc_counts, "lengths").withColumns(
        {
            "band": expr(f"length div {LENGTH_BUCKET_WIDTH}"),
            "tokens": col("length") * col("n_docs"),
        }
    )

    bucket_window = Window.orderBy("band")
    following_window = bucket_window.rowsBetween(1, Window.unboundedFollowing)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = lengths.groupBy("band").agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("tokens").alias("tokens"),
        F.max("length").alias("top"),
    )
    bucket_offsets = bucket_totals.select(
        "band",
        lag("top", 1, -1).over(bucket_window).alias("top_below"),
        coalesce(F.sum("n_docs").over(following_window), lit(0)).alias("docs_above"),
        coalesce(F.sum("tokens").over(following_window), lit(0)).alias("tokens_above"),
        F.sum("n_docs").over(full_window).alias("total_docs"),
        F.sum("tokens").over(full_window).alias("total_tokens"),
    )

    desc_window = Window.partitionBy("band").orderBy(desc("length"))
    return lengths.join(broadcast(bucket_offsets), "band").select(
        "length",
        "n_docs",
        coalesce(lead("length").over(desc_window), "top_below").alias("shorter_length"),
        (F.sum("n_docs").over(desc_window) + col("docs_above")).alias("docs_from"),
        (F.sum("tokens").over(desc_window) + col("tokens_above")).alias("tokens_from"),
        "total_docs",
        "total_tokens",
    )


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Return, for each ``quantile``, the smallest ``length`` covering that share of documents."""
    return histogram.select(
        explode(_quantiles_at_length(quantiles)).alias("quantile"), "length"
    )


def compute_truncation_stats(
    histogram: DataFrame,
    limits: Sequence[int] | None = None,
    quantiles: Sequence[float] = QUANTILES,
) -> DataFrame:
    """Return truncation statistics per ``context_limit``, by default for all up to the max length.

    ``n_docs`` counts documents of exactly that length and ``n_truncated`` counts longer ones.
    ``kept_tokens`` is the sum of ``min(length, limit)``, and ``quantiles`` lists the quantiles
    whose length equals the limit.
    """
    length = col("length")
    prev_length = col("shorter_length")
    limit = col("context_limit")
    if limits is None:
        chunk_starts = sequence(prev_length + 1, length, lit(LENGTH_BUCKET_WIDTH))
        chunks = histogram.withColumn("step", explode(chunk_starts))
        row_limits = sequence(
            "step", least(col("step") + LENGTH_BUCKET_WIDTH - 1, length)
        )
    else:
        chunks = histogram
        is_longest = col("docs_from") == col("n_docs")
        requested_limits = lit(sorted(set(limits))).cast("array<long>")
        row_limits = F.filter(
            requested_limits, lambda x: (x > prev_length) & ((x <= length) | is_longest)
        )

    lost_tokens = greatest(col("tokens_from") - limit * col("docs_from"), lit(0))
    n_within_limit = when(limit >= length, col("n_docs")).otherwise(0)
    return chunks.withColumn("context_limit", explode(row_limits)).select(
        "context_limit",
        when(limit == length, col("n_docs")).otherwise(0).alias("n_docs"),
        (col("docs_from") - n_within_limit).alias("n_truncated"),
        (col("total_tokens") - lost_tokens).alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
        when(limit == length, _quantiles_at_length(quantiles))
        .otherwise(array())
        .alias("quantiles"),
        "total_docs",
        "total_tokens",
    )


def _quantiles_at_length(quantiles: Sequence[float]) -> Column:
    """Return the quantiles whose rank falls at this row's length, using integer arithmetic."""
    n_shorter = col("total_docs") - col("docs_from")

    def match_quantile(quantile: float) -> Column:
        numerator, denominator = (
            Fraction(quantile).limit_denominator(10**6).as_integer_ratio()
        )
        rank = expr(
            f"greatest((total_docs * {numerator} + {denominator - 1}) div {denominator}, 1)"
        )
        return when(
            rank.between(n_shorter + 1, n_shorter + col("n_docs")), lit(float(quantile))
        )

    return array_compact(array(*map(match_quantile, quantiles)).cast("array<double>"))
