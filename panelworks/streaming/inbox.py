"""Streaming source for deliveries: Parquet folders moved into an inbox once fully written."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from panelworks.operators.skew import repeat_rows
from panelworks.sources import files
from panelworks.sources.incremental import ChangedInputError
from panelworks.streaming.base import StreamJob
from panelworks.workspace import materialize

BACKFILL_BATCHES = 3


def read_inbox(spark: SparkSession, inbox: str, schema: StructType) -> DataFrame:
    return spark.readStream.schema(schema).parquet(inbox, recursiveFileLookup=True)


def backfill(
    job: StreamJob,
    df: DataFrame,
    together: Sequence[str] = (),
    deliveries: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay a static table through a streaming job in several deliveries and return the result.

    Rows with the same values in the ``together`` columns go in the same delivery. Without it, even
    duplicate rows may be split across deliveries. The job resumes from its checkpoint for each
    delivery. A rerun, after an interruption or on a table with new rows, delivers only the rows
    missing from the inbox. Raises ``ChangedInputError`` if a delivered row is no longer in ``df``,
    or if a new row shares its ``together`` values with delivered rows.
    """
    spark = job.spark
    inbox = f"{job.folder}/inbox"
    run_id = uuid.uuid4().hex[:8]
    staging = f"{job.folder}/staging-{run_id}"
    is_rerun = bool(files.list_names(spark, inbox))
    pending_df = _find_undelivered_rows(df, inbox, together) if is_rerun else df
    partition_hash = xxhash64(*(together or [monotonically_increasing_id()]))
    staged_df = pending_df.withColumn("delivery", pmod(partition_hash, lit(deliveries)))
    staged_df.write.parquet(staging, partitionBy="delivery")
    partitions = [
        name
        for name in files.list_names(spark, staging)
        if name.startswith("delivery=")
    ]
    if not partitions:
        # An empty delivery still initialises the table schemas and completes any interrupted batch.
        partitions = ["delivery=0"]
        df.limit(0).write.parquet(f"{staging}/{partitions[0]}")

    files.make_folder(spark, inbox)
    for name in partitions:
        files.move(spark, f"{staging}/{name}", f"{inbox}/{name}-{run_id}")
        job.catch_up(read_inbox(spark, inbox, df.schema))
    return job.result()


def _find_undelivered_rows(
    df: DataFrame, inbox: str, together: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` that are not yet in the inbox, preserving duplicates."""
    inbox_df = df.sparkSession.read.schema(df.schema).parquet(
        inbox, recursiveFileLookup=True
    )
    diff_df = materialize(
        df.withColumn("_due", lit(1))
        .unionByName(inbox_df.withColumn("_due", lit(-1)))
        .groupBy(*df.columns)
        .agg(F.sum("_due").alias("_due"))
        .filter("_due != 0")
    )
    if not diff_df.filter("_due < 0").isEmpty():
        raise ChangedInputError(
            f"rows delivered to {inbox} have changed; start in a new folder"
        )
    if (
        together
        and not diff_df.join(
            inbox_df.select(*together).distinct(), [*together]
        ).isEmpty()
    ):
        raise ChangedInputError(
            f"new rows have the {', '.join(together)} of rows in {inbox}"
        )
    return repeat_rows(diff_df, "_due", "_copy_no").select(*df.columns)
