"""Tests for how much pack data a worker holds in memory at once during a cross join."""

from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql.functions import col, repeat

from panelworks.operators import packs


def test_large_packs_are_sent_to_a_worker_one_at_a_time(spark, monkeypatch):
    def measure_buffer_sizes(_, right_packs):
        for right_pack in right_packs:
            buffer = right_pack["filler"].chunk(0).buffers()[-1]
            while buffer.parent is not None:
                buffer = buffer.parent
            yield pa.record_batch({"n_bytes": [buffer.size]})

    monkeypatch.setattr(packs, "settings", SimpleNamespace(cores=lambda _: 1))
    session = spark.newSession()
    pack_bytes = 5_000_000
    original_limit = session.conf.get(packs._BATCH_LIMIT)
    df = session.range(8).withColumn(
        "filler", repeat(col("id").cast("string"), pack_bytes)
    )
    left_packs = packs.pack_rows(session.range(1), col("id"), 1, "id")
    sizes_df = packs.cross_join_packs(
        left_packs,
        packs.pack_rows(df, col("id"), 8, "id"),
        measure_buffer_sizes,
        "n_bytes long",
    )
    assert [row.n_bytes // pack_bytes for row in sizes_df.collect()] == [1] * 8
    assert session.conf.get(packs._BATCH_LIMIT) == original_limit
