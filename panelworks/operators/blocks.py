"""A block-partitioned distance join that never materializes point pairs.

Identical points are deduplicated into one weighted point, so duplicates add no search cost. Each
distinct point is assigned to the cell of its nearest pivot, and each cell is split into blocks
along a space-filling curve. A query point is routed only to the cells within its search radius,
measured in all dimensions, and then only to the blocks whose bounding box is also within that
radius. Each task handles a bounded number of queries for one block and emits a few rows per query.

In high dimensions, a large fraction of all cells falls within the search radius. Cells other than
the nearby ones are therefore searched with a block nested loop join: each task holds one partition
of query points (a lane) and streams the partitions of reference points (districts).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from panelworks import settings
from panelworks.functions import draws
from panelworks.kernels.arrays import column, matrix
from panelworks.kernels.cells import (
    AXES,
    NEARBY_CELLS,
    POSITION,
    Cells,
    fit_cells,
    single_cell,
)
from panelworks.kernels.districts import BOX_MARGIN, Lane, Reach, TileKernel, own_reach
from panelworks.operators.ordering import with_rank
from panelworks.operators.packs import pack_rows, cross_join_packs
from panelworks.operators.skew import skew_safe_join, salted_cogroup
from panelworks.workspace import materialize, get_table_size

_LOW, _HIGH = ([f"{name}_{axis}" for axis in range(AXES)] for name in ("low", "high"))

# Pivots are fitted on about SAMPLE_PER_CELL sampled points each. They affect only performance.
MAX_CELLS = 1024
SAMPLE_PER_CELL = 64

# Child boxes per parent bounding box. Also the number of queries per task, measured in blocks.
FAN_OUT = 16

# Maximum average size, in blocks, of a task's query and reference partitions in a nested loop join.
LANE_BLOCKS, DISTRICT_BLOCKS = 16, 12


@dataclass(frozen=True)
class PointBlocks:
    """A spatial index of distinct points, partitioned into blocks.

    ``points`` has the IDs ``point`` and ``block``, ``weight``, ``vector``, its projected position
    and its ``nearby`` cells. ``box_levels`` is the bounding box hierarchy, from the coarsest level
    down to the blocks. A cell's n-th point, block or box has the ID ``n * n_cells + cell``.
    """

    points: DataFrame
    cells: Cells
    box_levels: list[DataFrame]

    @property
    def n_points(self) -> int:
        return get_table_size(self.points).rows

    @property
    def has_far_cells(self) -> bool:
        """Whether there are enough cells to justify a separate pass over the nearby ones."""
        return _has_many_cells(self.cells)

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the ``point`` ID of the matching vector to each of the original rows.

        The join key is a 128-bit hash, which avoids shuffling or sorting the vectors.
        """
        hash_cols = {
            f"_mark_{seed}": xxhash64(lit(seed), "vector") for seed in range(2)
        }
        points = self.points.withColumns(hash_cols).select(*hash_cols, "point")
        return skew_safe_join(
            df.withColumns(hash_cols), materialize(points), list(hash_cols)
        ).drop(*hash_cols)

    def route(
        self,
        queries: DataFrame,
        max_distance_ratio: float = 1.0,
        only_nearby: bool = False,
    ) -> DataFrame:
        """Return one row per query and ``host`` block that may have a point within radius ``reach``.

        ``stretch`` is the minimum distance to the block as a fraction of the search radius. A
        ``max_distance_ratio`` below 1 skips the outermost blocks, and ``only_nearby`` restricts
        the search to the ``nearby`` cells.
        """
        cells = self.cells
        n_cells = len(self.cells.pivots)
        host = col("host")
        radius = col("reach") + BOX_MARGIN
        max_distance = radius * max_distance_ratio if max_distance_ratio else lit(0.0)

        @arrow_udf("array<struct<host: long, gap: double>>")
        def find_candidate_cells(
            vectors: pa.Array, radii: pa.Array, nearby: pa.Array
        ) -> pa.Array:
            return cells.within_reach(vectors, radii, nearby if only_nearby else None)

        candidate_cells = inline(find_candidate_cells("vector", max_distance, "nearby"))
        routed = queries.select("*", candidate_cells).drop("nearby")
        first_child = (host - host % n_cells) * FAN_OUT + host % n_cells
        children = sequence(
            first_child, first_child + (FAN_OUT - 1) * n_cells, lit(n_cells)
        )
        for boxes in self.box_levels:
            routed = (
                skew_safe_join(
                    routed.withColumn("host", explode(children)), boxes, ["host"]
                )
                .withColumn("gap", greatest("gap", _distance_to_box()))
                .filter(col("gap") <= max_distance)
                .drop(*_LOW, *_HIGH)
            )
        return routed.withColumn("stretch", col("gap") / radius).drop("gap", *POSITION)

    def meet(
        self,
        routed_queries: DataFrame,
        references: DataFrame,
        kernel: TileKernel,
        schema: str,
    ) -> DataFrame:
        """Cogroup by block and apply ``kernel(queries, references)``, salting skewed blocks.

        Either side of a tile may be empty.
        """
        sides = routed_queries, references.withColumnRenamed("block", "host")
        queries_per_task = FAN_OUT * settings.BLOCK_POINTS.get(
            routed_queries.sparkSession
        )
        if self.n_points > queries_per_task:
            tiles = salted_cogroup(*sides, "host", "point", queries_per_task)
        else:
            # Both sides share a lineage, so re-alias the columns to avoid self-join ambiguity.
            left, right = (side.toDF(*side.columns).groupBy("host") for side in sides)
            tiles = left.cogroup(right)
        return tiles.applyInArrow(kernel, schema)

    def tour(
        self,
        queries: DataFrame,
        references: DataFrame,
        kernel: TileKernel,
        schema: str,
        radius_fn: Reach = own_reach,
    ) -> DataFrame:
        """Apply ``kernel`` to the candidate blocks outside each query's nearby cells.

        Works like ``route`` followed by ``meet``, without producing a row per query and block.
        """

        def apply_kernel(
            query_partition: Lane, reference_partitions: Iterator[pa.Table]
        ) -> Iterator[pa.Table]:
            return (
                kernel(*tile)
                for tile in query_partition.tiles(reference_partitions, radius_fn)
            )

        return self.ask_districts(queries, references, apply_kernel, schema)

    def ask_districts(
        self,
        queries: DataFrame,
        references: DataFrame,
        search_fn: Callable[[Lane, Iterator[pa.Table]], Iterator[pa.Table]],
        schema: str,
    ) -> DataFrame:
        """Run ``search_fn`` on each query partition against all reference partitions.

        Each task holds one query partition and streams the reference partitions. Each side is
        shuffled once, and partition sizes stay bounded as the number of points grows. The result
        is materialized.
        """
        cells = self.cells
        spark = queries.sparkSession
        n_cells = len(self.cells.pivots)
        block_size = settings.BLOCK_POINTS.get(spark)
        n_query_blocks = queries.count() / block_size
        n_query_partitions = math.ceil(
            max(
                n_query_blocks / LANE_BLOCKS,
                min(n_query_blocks, settings.get_core_count(spark)),
                1,
            )
        )
        n_reference_partitions = max(
            math.ceil(self.n_points / (DISTRICT_BLOCKS * block_size)), 1
        )

        def search_partition(
            query_table: pa.Table, reference_partitions: Iterator[pa.Table]
        ) -> Iterator[pa.RecordBatch]:
            for result in search_fn(Lane(cells, query_table), reference_partitions):
                yield from (batch for batch in result.to_batches() if len(batch))

        query_key = pmod(xxhash64("point"), lit(n_query_partitions))
        reference_key = expr(
            f"(block % {n_cells} + block div {n_cells}) % {n_reference_partitions}"
        )
        packed_queries = pack_rows(queries, query_key, n_query_partitions, "point")
        return cross_join_packs(
            packed_queries,
            pack_rows(references, reference_key, n_reference_partitions, "block"),
            search_partition,
            schema,
        )


def deduplicate_points(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``vector`` with its row count as ``weight``."""
    return materialize(
        df.groupBy(*group_cols, "vector").agg(count("*").alias("weight"))
    )


def build_blocks(df: DataFrame, dimensions: int) -> PointBlocks:
    """Partition the vectors of ``df`` into compact blocks of at most 1.5 times the target size."""
    points = deduplicate_points(df)
    block_size = settings.BLOCK_POINTS.get(df.sparkSession)
    cells = _fit_cells_on_sample(
        points, dimensions, math.ceil(get_table_size(points).rows / block_size)
    )
    n_cells = len(cells.pivots)
    position_schema = ", ".join(f"{name} double" for name in POSITION)

    @arrow_udf(f"cell long, nearby array<long>, curve long, {position_schema}")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return cells.place(vectors)

    assigned = points.select("*", inline(array(assign_cells("vector"))))
    index_in_cell = col("rank") - 1
    cell = col("cell")
    cell_size = col("cell_size")
    n_blocks = greatest(F.round(cell_size / block_size), lit(1))
    indexed = with_rank(
        assigned, ["cell"], ["curve", "vector"], "rank", "cell_size"
    ).select(
        (index_in_cell * n_cells + cell).alias("point"),
        (floor(index_in_cell * n_blocks / cell_size) * n_cells + cell).alias("block"),
        "weight",
        "vector",
        "nearby",
        *POSITION,
    )
    observation = Observation()
    points = materialize(
        indexed.observe(observation, F.max("block").alias("last_block"))
    )
    max_blocks_per_cell = (observation.get["last_block"] or 0) // n_cells + 1
    if _has_many_cells(cells):
        cells = cells._replace(margins=_compute_cell_margins(points, cells))
    return PointBlocks(
        points, cells, _build_box_levels(points, n_cells, max_blocks_per_cell)
    )


def _fit_cells_on_sample(points: DataFrame, dimensions: int, n_blocks: int) -> Cells:
    n_cells = min(n_blocks, MAX_CELLS)
    if n_cells <= 1:
        return single_cell(dimensions)
    fraction = n_cells * SAMPLE_PER_CELL / get_table_size(points).rows
    sample = points.select("vector").filter(
        draws.uniform_random(0, "pivots", "vector") < fraction
    )
    return fit_cells(matrix(sample.toArrow(), "vector"), n_cells)


def _has_many_cells(cells: Cells) -> bool:
    return len(cells.pivots) > 3 * NEARBY_CELLS


def _compute_cell_margins(points: DataFrame, cells: Cells) -> np.ndarray:
    """Compute the exact cell margins from all points."""
    n_cells = len(cells.pivots)

    def compute_partition_margins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        margins = np.full((n_cells, n_cells), np.inf, order="F")
        for batch in batches:
            cells.lower_margins(
                margins, batch["vector"], column(batch, "point") % n_cells
            )
        pivot, cell = np.nonzero(margins < np.inf)
        yield pa.record_batch(
            {"pivot": pivot, "cell": cell, "margin": margins[pivot, cell]}
        )

    schema = "pivot long, cell long, margin double"
    partial_margins = points.select("point", "vector").mapInArrow(
        compute_partition_margins, schema
    )
    min_margins = (
        partial_margins.groupBy("pivot", "cell")
        .agg(F.min("margin").alias("margin"))
        .toArrow()
    )
    margins = np.zeros((n_cells, n_cells))
    margins[column(min_margins, "pivot"), column(min_margins, "cell")] = column(
        min_margins, "margin"
    )
    return margins


def _build_box_levels(
    points: DataFrame, n_cells: int, max_boxes_per_cell: int
) -> list[DataFrame]:
    levels, host = [], col("host")
    parent = floor(host / (n_cells * FAN_OUT)) * n_cells + host % n_cells
    boxes = points.select("block", *POSITION, *POSITION).toDF("host", *_LOW, *_HIGH)
    while max_boxes_per_cell > 1:
        levels.insert(0, materialize(_merge_bounding_boxes(boxes)))
        boxes = levels[0].withColumn("host", parent)
        max_boxes_per_cell = -(-max_boxes_per_cell // FAN_OUT)
    return levels


def _merge_bounding_boxes(boxes: DataFrame) -> DataFrame:
    return boxes.groupBy("host").agg(
        *[F.min(name).alias(name) for name in _LOW],
        *[F.max(name).alias(name) for name in _HIGH],
    )


def _distance_to_box() -> Column:
    axis_cols = zip(POSITION, _LOW, _HIGH)
    squared_distances = [
        f"pow(greatest({low} - {coord}, {coord} - {high}, 0), 2)"
        for coord, low, high in axis_cols
    ]
    return sqrt(expr(" + ".join(squared_distances)))
