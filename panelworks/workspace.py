"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

MAX_CONCURRENT_JOBS = 8


class TableSize(NamedTuple):
    """The exact row count and estimated in-memory size of a materialized DataFrame."""

    rows: int
    bytes: int


_table_sizes: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()
_applied_checkpoint_dirs: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        if configured_dir and _applied_checkpoint_dirs.get(sc) != configured_dir:
            sc.setCheckpointDir(configured_dir)
            _applied_checkpoint_dirs[sc] = configured_dir
        elif sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelworks-"))
        return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint and record its size in the same pass.

    The result has a truncated lineage and a fixed row order, and ``get_table_size`` returns its
    size without running another job. An already materialized DataFrame is returned unchanged.
    """
    if rows in _table_sizes:
        return rows
    get_checkpoint_dir(rows.sparkSession)
    return _store_and_measure(rows, lambda observed_df: observed_df.checkpoint())


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, for results that are read often or used iteratively.

    Every checkpoint read deserializes all rows in full, one at a time. Parquet is compressed and
    supports column pruning.

    A checkpoint also inherits Spark's size estimate, which every join multiplies. After a dozen
    iterations the estimate has millions of digits and query planning stalls. A Parquet table
    reports its actual size.
    """
    spark = rows.sparkSession
    path = new_checkpoint_path(rows.sparkSession, "table")

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return _store_and_measure(rows, write_and_reload)


def _store_and_measure(
    rows: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    size_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    observation = Observation()
    materialized_df = store(
        rows.observe(
            observation,
            F.expr("count(1) AS n_rows"),
            F.expr(f"sum({size_sql}) AS n_bytes"),
        )
    )
    metrics = observation.get
    _table_sizes[materialized_df] = TableSize(
        metrics["n_rows"], metrics["n_bytes"] or 0
    )
    return materialized_df


def get_table_size(materialized_df: DataFrame) -> TableSize:
    """Return the recorded size of a DataFrame produced by ``materialize``."""
    return _table_sizes[materialized_df]


def select_materialized(
    materialized_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select columns and register the projection as materialized, with its source's full size."""
    projected_df = materialized_df.select(*columns)
    _table_sizes[projected_df] = get_table_size(materialized_df)
    return projected_df


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size within a row, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType):
        if isinstance(data_type.elementType, (NumericType, BooleanType)):
            return f"24L + 8L * coalesce(array_size({expr}), 0)"
        item_size = _byte_size_sql("item", data_type.elementType)
        return f"24L + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size}), 0)"
    return "8L"


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame embedded in the query plan, for parameters or model structure."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so that their Spark jobs share the executors."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
