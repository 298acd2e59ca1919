"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from panelworks.llm.kernels.words import SLICE_BYTES, iter_slices
from panelworks.workspace import new_checkpoint_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Takes one Arrow array per input column and returns the output columns by name.
Kernel = Callable[..., dict]

_staging_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    Expanding through a generator prevents a downstream filter from re-evaluating the struct.
    """
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    passthrough_columns = [
        name for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*map(_quoted_column, passthrough_columns), fields)


def apply_preserving_columns(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    uses: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply a row-wise ``transform`` to the columns in ``uses``, returning only the input columns.

    The remaining columns are packed into a struct so that the transform cannot overwrite them.
    """
    passthrough = struct(
        *[_quoted_column(name) for name in docs.columns if name not in uses]
    )
    result = transform(docs.select(*uses, passthrough.alias("others")))
    return result.select(
        *[x if x in uses else col("others")[x].alias(x) for x in docs.columns]
    )


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Add the columns computed by a row-wise ``kernel``. Slices are sized by the first input."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(*columns: pa.Array) -> pa.Array:
        batches = _run_kernel(kernel, columns, columns[0], arrow_schema, slice_bytes)
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return with_struct_fields(df, arrow_udf(apply, spark_schema)(*inputs))


def map_slices(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each slice of ``df``. Slices are sized by the column named ``by``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _run_kernel(
                kernel, batch.columns, batch[by], arrow_schema, slice_bytes
            )

    return df.mapInArrow(apply, spark_schema)


def map_groups(
    df: DataFrame, keys: list[str], kernel: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each group. The caller must ensure that groups fit in memory."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(kernel(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(apply, spark_schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    kernel: Callable[[pa.Table, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``keys``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(kernel(left_group, right_group), arrow_schema)

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(apply, spark_schema)
    )


def _run_kernel(
    kernel, columns, sizing_column, arrow_schema, slice_bytes
) -> Iterator[pa.RecordBatch]:
    for row_slice in iter_slices(sizing_column, slice_bytes):
        yield pa.RecordBatch.from_pydict(
            kernel(*[column[row_slice] for column in columns]), arrow_schema
        )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each enclosed action as soon as it finishes.

    The setting is session-wide. Queries started concurrently by other threads are also cleaned up,
    and must recompute their shuffles if they are run again.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = new_checkpoint_path(df.sparkSession, name)
    with releasing_shuffles(spark):
        df.write.option("parquet.block.size", 16 * 1024 * 1024).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _staging_dirs[materialized_df] = path
    return materialized_df


def delete_materialized(df: DataFrame) -> None:
    """Delete the directory that ``materialize`` wrote for ``df``.

    Raises ``ValueError`` for any other DataFrame.
    """
    if df not in _staging_dirs:
        raise ValueError("only a table that was staged in this run can be discarded")
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_staging_dirs.pop(df))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` is in ``excluded_df``, using a null-safe anti join.

    The ids are materialized first so that Spark knows their size and shuffles the document text
    only when necessary.
    """
    ids = materialize(excluded_df.select("doc_id"), "dropped")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")


def bounded_sample(docs: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` documents by ``doc_id`` hash, independently of partitioning."""
    normalized_hash = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    candidates = docs.where(normalized_hash < size / max(docs.count(), 1))
    sampled_ids = (
        candidates.select("doc_id")
        .distinct()
        .orderBy(normalized_hash, "doc_id")
        .limit(size)
    )
    return candidates.join(broadcast(sampled_ids), "doc_id", "left_semi")
