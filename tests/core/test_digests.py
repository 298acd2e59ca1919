"""Tests for the digests that identify a job's input on restart."""

import pytest
from pyspark.sql.functions import isnull, xxhash64

from panelworks.sources.incremental import digest_of


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_digest_is_row_count_and_exact_sum_of_row_hashes(spark, n_rows):
    df = spark.range(n_rows).selectExpr("nullif(id % 7, 3) AS x")
    hashes = [
        row_hash for (row_hash,) in df.select(xxhash64("x", isnull("x"))).collect()
    ]
    assert digest_of(df) == f"{n_rows} {sum(hashes) if hashes else None}"


def test_digest_aggregates_use_bigint(spark, monkeypatch):
    input_df = spark.newSession().range(5)
    calls, original_first = [], type(input_df).first
    monkeypatch.setattr(
        type(input_df), "first", lambda df: calls.append(df) or original_first(df)
    )
    digest_of(input_df)
    (agg_df,) = [df for df in calls if df.sparkSession is input_df.sparkSession]
    assert {dtype for _, dtype in agg_df.dtypes} == {"bigint"}
