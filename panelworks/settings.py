"""Tuning settings that affect partitioning but never results. Override them in the Spark conf."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the Spark conf, with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with at most this many rows are always processed by a single task.
TASK_ROWS = Setting("spark.panelworks.taskRows", 50_000)

# Maximum size of a broadcast lookup table. Larger tables use a salted shuffle join.
BROADCAST_BYTES = Setting("spark.panelworks.broadcastBytes", 64 * 1024 * 1024)

# Target number of points per block in distance computations. A task compares a few blocks at once.
BLOCK_POINTS = Setting("spark.panelworks.blockPoints", 1024)

# In a deep forest, nodes with at most this many samples are split further without another shuffle.
MAX_SUBTREE_SAMPLES = Setting("spark.panelworks.branchDraws", 10_000)

# Bytes of an input file read per task. Does not apply to compressed files.
CHUNK_BYTES = Setting("spark.panelworks.pieceBytes", 32 * 1024 * 1024)

# Number of buckets in a new incremental table. A batch reads only the buckets it touches.
STORE_BUCKETS = Setting("spark.panelworks.storeBuckets", 16)


def get_core_count(spark: SparkSession) -> int:
    """Return the number of concurrent tasks, used to size work that replicates input per task."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of shuffle tasks for this session."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_core_count(spark)
    )
