"""Tests for how much data a quality classifier training pass collects to the driver."""

import numpy as np

from panelworks.llm import quality_classifier
from panelworks.llm.kernels.logistic import SparseRows
from panelworks.llm.quality_classifier import N_FEATURES


def test_collected_bytes_do_not_grow_with_partition_count(spark, monkeypatch):
    columns = np.r_[np.arange(20), np.arange(2000, N_FEATURES)]
    features = SparseRows(columns * 0, columns, np.ones(len(columns)), (1, N_FEATURES))
    shard = quality_classifier._run_length_encode_features(features) | {
        "labels": np.ones(1)
    }
    session, collected_bytes = spark.newSession(), []
    dataframe_cls = type(session.range(0))
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        rows = original_collect(df)
        if df.sparkSession is session:
            collected_bytes.append(sum(len(value) for row in rows for value in row))
        return rows

    def run_pass(n_partitions):
        rows = [[array.tobytes() for array in shard.values()]] * n_partitions
        shards = session.createDataFrame(
            rows, ", ".join(f"`{name}` binary" for name in shard)
        )
        return quality_classifier._summed(
            shards.repartition(n_partitions), np.zeros(N_FEATURES)
        )

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    assert np.allclose(8 * run_pass(1).flat(), run_pass(8).flat(), rtol=1e-12, atol=0)
    assert collected_bytes[0] == collected_bytes[1] > 0
