"""Tests for storage reads and writes, including reruns and failure recovery."""

import gzip
import re

import pytest
from pyspark import TaskContext
from panelworks.sources import files
from panelworks.sources.incremental import IncrementalTable
from panelworks.sources.outputs import Outputs, OutputVersions
from panelworks.workspace import (
    materialize,
    get_checkpoint_dir,
    get_table_size,
    create_literal_table,
)
from tests.compare import collect_sorted_rows


def test_materialize_uses_configured_checkpoint_dir_and_records_size(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)
    materialized_df = materialize(
        spark.range(10).selectExpr("repeat('x', 1000) AS text")
    )
    assert materialize(materialized_df) is materialized_df
    assert get_table_size(materialized_df) == pytest.approx((10, 10_000), rel=0.05)


def test_task_retry_does_not_duplicate_or_double_count_rows(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up failure")

    df = spark.range(30_000, numPartitions=2)
    materialized_df = materialize(df.mapInArrow(fail_on_first_attempt, "id long"))
    assert (
        get_table_size(materialized_df).rows
        == materialized_df.count()
        == materialized_df.distinct().count()
        == 30_000
    )


def test_csv_round_trip_overwrites_previous_output(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    texts = [None, "", " a ", 'q"q', "a,b", "a\nb", "\\"]
    df = create_literal_table(
        spark, [(text, 0.1 + 0.2) for text in texts], "text string, x double"
    )
    outputs.csv("rows", df.limit(2))
    assert collect_sorted_rows(outputs.csv("rows", df)) == collect_sorted_rows(df)


def test_output_store_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    unmanaged_file = tmp_path / "rows" / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        Outputs(spark, str(tmp_path)).table("rows", spark.range(1))
    assert unmanaged_file.exists()


def test_incomplete_version_is_not_current_and_is_resumed(spark, tmp_path):
    versions = OutputVersions(spark, str(tmp_path))
    first = versions.begin()
    versions.complete(first)
    interrupted = versions.begin()
    interrupted.report("metrics", {})
    assert versions.current() == first.folder

    resumed = versions.begin()
    versions.complete(resumed)
    assert versions.current() == resumed.folder == interrupted.folder
    assert versions.completed() == [1, 2]


@pytest.mark.parametrize("compact_every", [2, 32])
def test_incremental_table(spark, tmp_path, monkeypatch, compact_every):
    def make_df(*pairs):
        return create_literal_table(spark, pairs, "key string, x int")

    table = IncrementalTable(spark, str(tmp_path), ["key"], compact_every)
    assert table.read() is None
    table.append(0, make_df(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.upsert(1, make_df(("a", 5), ("d", 6)))
    table.upsert(1, make_df(("a", 99)))
    with monkeypatch.context() as skip_commit_marker:
        skip_commit_marker.setattr(files, "write_text", lambda *_: None)
        table.upsert(2, make_df(("c", 99)))
    table.replace(2, keys=make_df(("b", 0)), rows=make_df(("d", 7)))

    assert collect_sorted_rows(table.read()) == [("a", 5), ("c", 4), ("d", 6), ("d", 7)]
    assert collect_sorted_rows(table.read(before=2)) == [
        ("a", 5),
        ("b", 3),
        ("c", 4),
        ("d", 6),
    ]
    assert collect_sorted_rows(table.added_by(2)) == [("d", 7)]


def test_single_area_lookup_prunes_to_one_partition(spark, tmp_path, capsys):
    areas_df = spark.range(200).selectExpr("string(id) AS geo", "id AS x")
    table = IncrementalTable(spark, str(tmp_path), ["geo"], bucket_by="geo")
    table.append(0, areas_df)
    table.upsert(1, areas_df.filter("x = 7").selectExpr("geo", "-x AS x"))
    pruned_df = table.read(near=areas_df.filter("x = 7"))
    pruned_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*_bucket#\d+ = \d+", capsys.readouterr().out)
    values_by_geo = dict(collect_sorted_rows(pruned_df))
    assert values_by_geo["7"] == -7 and len(values_by_geo) < 40
