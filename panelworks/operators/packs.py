"""Block nested-loop cross joins over Arrow-serialised blocks of rows.

Each block is shuffled and materialised once, as a single row in its own partition: a *pack*. The
cross join re-reads the packs for every pair instead of shuffling copies of them. Packs can
therefore stay small however large the tables grow, and a task holds only its current pair.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from panelworks import settings
from panelworks.workspace import materialize, get_table_size

# Takes one left (``guest``) pack and an iterator over some of its right (``host``) packs.
PackKernel = Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.RecordBatch]]

# Maximum number of pack pairs processed by one task.
PAIRS_PER_TASK = 64

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def pack_rows(rows: DataFrame, pack_id: Column, n_packs: int, order: str) -> DataFrame:
    """Materialise one pack per ``pack_id`` (below ``n_packs``), with rows sorted by ``order``."""

    def serialize_pack(table: pa.Table) -> pa.Table:
        content = table.drop_columns("pack").sort_by(order)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, content.schema) as stream:
            stream.write_table(content)
        return pa.table(
            {"pack": table["pack"][:1], "content": [memoryview(sink.getvalue())]}
        )

    partitioned_df = rows.withColumn("pack", pack_id.cast("int")).repartitionById(
        n_packs, "pack"
    )
    return materialize(
        partitioned_df.groupBy("pack").applyInArrow(
            serialize_pack, "pack int, content binary"
        )
    )


def cross_join_packs(
    left_df: DataFrame, right_df: DataFrame, kernel: PackKernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to every pair of left and right packs and materialise the result.

    For a given left pack, the right packs may arrive in any order and across several kernel calls.
    """
    return _apply_kernel_to_pairs(
        _build_pack_pairs(left_df, right_df),
        get_table_size(left_df).rows * get_table_size(right_df).rows,
        kernel,
        schema,
    )


def self_join_packs(packs_df: DataFrame, kernel: PackKernel, schema: str) -> DataFrame:
    """Like ``cross_join_packs`` on one table, with each unordered pair and self-pair once."""
    # Alternate which pack of a pair is on the left, to balance the number of pairs per left pack.
    pairs_df = _build_pack_pairs(packs_df, packs_df).filter(
        "(guest < host) = ((guest + host) % 2 = 1)"
    )
    return _apply_kernel_to_pairs(
        pairs_df, get_table_size(packs_df).rows ** 2, kernel, schema
    )


def _build_pack_pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    right_df = right_df.toDF("host", "hosts").hint("shuffle_replicate_nl")
    return left_df.toDF("guest", "guests").crossJoin(right_df)


def _apply_kernel_to_pairs(
    pairs_df: DataFrame, n_pairs: int, kernel: PackKernel, schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for _, group_rows in groupby(rows, key=lambda row: row[0].as_py()):
            _, left_pack, first_right_pack = next(group_rows)
            right_packs = chain([first_right_pack], (row[2] for row in group_rows))
            yield from kernel(
                _deserialize_pack(left_pack), map(_deserialize_pack, right_packs)
            )

    n_cores = settings.get_core_count(pairs_df.sparkSession)
    n_tasks = n_cores * max(math.ceil(n_pairs / PAIRS_PER_TASK / n_cores), 2)
    with _single_row_arrow_batches(pairs_df.sparkSession):
        coalesced_df = pairs_df.select("guest", "guests", "hosts").coalesce(n_tasks)
        return materialize(coalesced_df.mapInArrow(process_partition, schema))


def _deserialize_pack(content: pa.BinaryScalar) -> pa.Table:
    # Arrow's pool would otherwise retain memory freed by earlier packs for the worker's lifetime.
    pa.default_memory_pool().release_unused()
    return pa.ipc.open_stream(content.as_buffer()).read_all()


@contextmanager
def _single_row_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size so that large rows are sent to Python one at a time.

    The setting is session-wide, so it also affects queries that other threads start meanwhile.
    """
    previous_limit = spark.conf.get(_BATCH_LIMIT)
    spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
    try:
        yield
    finally:
        if previous_limit != _BATCH_BYTES:
            spark.conf.set(_BATCH_LIMIT, previous_limit)
