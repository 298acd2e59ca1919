"""Tests that every delivered file is read or reported, whatever its name. All data is synthetic."""

import bz2
import gzip
import lzma
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs
from panelworks.plans.releases import delivery_inventory, reconcile_delivery
from tests.awkward import write_tables
from tests.compare import collect_sorted_rows

HEADER = b"indic_bt,cpa2_1,unit,geo,TIME_PERIOD,OBS_VALUE\n"
COMPRESSORS = {
    "gzip": gzip.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstd": lambda content: pa.compress(content, "zstd", asbytes=True),
}


def make_extract_csv(*records: tuple) -> bytes:
    return (
        HEADER
        + "".join("COST,P,PCH_SM,%s,%s,%s\n" % record for record in records).encode()
    )


def truncate_to_half(content: bytes) -> bytes:
    return content[: len(content) // 2]


def write_delivery_files(delivery_dir: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (delivery_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (delivery_dir / name).write_bytes(content)
    return str(delivery_dir)


def test_inventory_reports_every_file(spark, tmp_path):
    valid_csv = make_extract_csv(("IT", 2020, 1.5))
    out_dir = str(tmp_path / "out")
    large_gzip = gzip.compress(
        make_extract_csv(*[("IT", 2020, value) for value in range(100_000)])
    )
    files = {
        "_a.csv": valid_csv + HEADER + b"\nbroken\nCOST,P,PCH_SM,IT,2021,:",
        "_late/.b": valid_csv,
        "new batch/[c]{*}%20é.gz": valid_csv.replace(b"IT", b"I\rT\xff"),
        "k=v/12:30.dat": gzip.compress(valid_csv) + gzip.compress(b"broken\n"),
        "d.part": truncate_to_half(large_gzip),
        "empty": b"",
    }
    delivery_dir = write_delivery_files(tmp_path / "_in [box]", files)
    delivery_inventory(spark, f"{delivery_dir}/_late", out_dir)
    assert collect_sorted_rows(delivery_inventory(spark, delivery_dir, out_dir)) == [
        ("_a.csv", "none", "read", 6, 3, 2, 1, 1),
        ("_late/.b", "none", "read", 2, 1, 1, 0, 0),
        ("d.part", "gzip", "unreadable", None, None, None, None, None),
        ("empty", "none", "read", 0, 0, 0, 0, 0),
        ("k=v/12:30.dat", "gzip", "read", 3, 1, 1, 1, 0),
        ("new batch/[c]{*}%20é.gz", "none", "read", 2, 1, 1, 0, 0),
    ]
    areas = [
        geo
        for (geo,) in collect_sorted_rows(
            spark.read.parquet(f"{out_dir}/observations"), "geo"
        )
    ]
    assert areas == ["I\rT\N{REPLACEMENT CHARACTER}", *["IT"] * 4]
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine")
    assert collect_sorted_rows(
        quarantine_df.selectExpr("file_path", "line_no", "left(reason, 24)")
    ) == [
        ("_a.csv", 5, "bad_fields"),
        ("d.part", None, "unreadable: damaged gzip"),
        ("k=v/12:30.dat", 3, "bad_fields"),
    ]


def test_reconciliation_matches_hand_computed_result(spark, tmp_path):
    stored_records = [
        ("IT", 2019, 1.0),
        ("IT", 2020, 2.0),
        ("IT", 2021, 3.0),
        ("DE", 2020, 9.0),
    ]
    rows = [
        (row_id, None, None, None, "COST", "P", None, "PCH_SM", *record, None, None)
        for row_id, record in enumerate(stored_records)
    ]
    files = {
        ".first": make_extract_csv(("IT", 2019, 1.0), ("IT", 2020, 2.0)),
        "_late/second.csv": make_extract_csv(("IT", 2022, 4.0)),
        "third.dat": gzip.compress(make_extract_csv(("IT", 2020, 2.5))),
        "third.part": truncate_to_half(
            gzip.compress(make_extract_csv(("IT", 2021, 3.0)))
        ),
    }
    data_dir = write_tables(tmp_path, {"observations": rows})
    result_df = reconcile_delivery(
        spark, data_dir, write_delivery_files(tmp_path / "in", files)
    )
    columns = "time_period", "outcome", "stored_value", "delivered_value", "n_lines"
    assert collect_sorted_rows(result_df, *columns) == [
        (2019, "unchanged", 1.0, 1.0, 1),
        (2020, "changed", 2.0, 2.5, 2),
        (2021, "omitted", 3.0, None, 0),
        (2022, "added", None, 4.0, 1),
    ]
