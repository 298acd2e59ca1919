"""Tests for unbucketed incremental tables."""

from pyspark.sql import DataFrameWriter

from panelworks.sources.incremental import IncrementalTable
from tests.compare import collect_sorted_rows


def test_unbucketed_table_writes_without_partitioning(spark, tmp_path, monkeypatch):
    options_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def record_parquet_write(writer, path, **options):
        options_by_path[path] = options
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_parquet_write)
    table = IncrementalTable(spark, str(tmp_path), ["id"])
    df = spark.range(3)
    table.append(0, df)
    table.replace(1, df.filter("id = 1"), df.limit(0))
    assert collect_sorted_rows(table.read()) == [(0,), (2,)]
    assert [
        options for path, options in options_by_path.items() if str(tmp_path) in path
    ] == [{}, {}]
