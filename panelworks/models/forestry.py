"""Level-wise training of random forests (Breiman 2001), with all trees sharing each pass.

A node is split unless its sampled rows all have the same target, no candidate threshold separates
them, or it is at the depth limit. Leaves of the same class are never merged.

The levels trained in shared passes form the *tree top*, the only part collected to the driver.
A shallow forest consists entirely of its tree top. In a deep forest, once a node is small enough,
its rows are shuffled once, keyed by tree and node, and its *subtree* is trained without further
shuffles (Panda et al. 2009). Where the tree top ends does not affect the resulting trees.

If a deep forest's bins form a small grid, one shuffle aggregates each tree's bootstrap sample by
grid cell. The whole tree is then a single subtree, whose size is bounded by the grid. A shallow
forest on a small grid is also trained from such histograms, so that its rows are read once instead
of once per level.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from panelworks import settings
from panelworks.kernels.arrays import column, lists, matrix
from panelworks.kernels.bag_sums import (
    BAG_SUMS_SCHEMA,
    TREES_PER_BUNDLE,
    BagSums,
    bytes_per_tree,
)
from panelworks.kernels.grids import CELL_SUMS_SCHEMA, GridSums, compute_cell_sums
from panelworks.kernels.nodes import (
    LEAF,
    TreeBuilder,
    TreeRouter,
    grow_subtrees,
    create_root_nodes,
)
from panelworks.kernels.parcels import unpack_row_block
from panelworks.kernels.splits import SplitRule
from panelworks.models.forests import (
    TREE_TOP_PART,
    NODE_SCHEMA,
    DeepForest,
    ShallowForest,
)
from panelworks.models.layout import TrainingLayout, TrainingSample
from panelworks.models.levels import (
    Frontier,
    drawn_rows,
    find_splits_by_sorting,
    make_histogram_split_finder,
    tallied_cuts,
)
from panelworks.operators.skew import union_all
from panelworks.workspace import materialize_as_table, create_literal_table

# Approximate limit on subtrees per tree top. Trees are trained in groups to stay within it.
MAX_BRANCHES = 2**18

# Subtrees are trained and stored in parts of about this many times the maximum subtree sample count.
_SUBTREES_PER_PART = 8

# Maximum grid size for aggregating bootstrap samples by cell.
MAX_GRID_CELLS = 2**20

# Per-task limits for shallow forests: histogram bytes held in memory, and row blocks aggregated.
HELD_SUM_BYTES = 2**28
_CHUNKS_PER_TASK = 64

# Maximum number of category combinations for training a shallow forest from grid histograms.
_MAX_HISTOGRAM_CATEGORIES = 12


def train_shallow_forests(
    layout: TrainingLayout, samples: Sequence[TrainingSample]
) -> list[ShallowForest]:
    """Train one forest per sample, sharing passes over the data."""
    spec = layout.spec
    n_bytes = spec.n_trees * max(bytes_per_tree(x.rule) for x in samples)
    # A category rarely fills all cells of the other features. If it does, sums are flushed early.
    n_combinations = math.prod(n_values for _, n_values in spec.categories)
    is_small_grid = (
        n_combinations <= _MAX_HISTOGRAM_CATEGORIES
        and n_bytes <= n_combinations * HELD_SUM_BYTES
    )
    if is_small_grid and not _has_unknown_categories(layout):
        forest_nodes = _train_from_histograms(
            layout, samples, max(HELD_SUM_BYTES // n_bytes, 1)
        )
    else:
        forest_nodes = _train_level_wise(layout, samples)
    tables = [
        _build_node_table(nodes, sample.rule, 0, TREE_TOP_PART)
        for nodes, sample in zip(forest_nodes, samples)
    ]
    return [ShallowForest(spec, layout.rows.sparkSession, table) for table in tables]


def _has_unknown_categories(layout: TrainingLayout) -> bool:
    """Return whether any row has an unknown category value, which has no grid cell of its own."""
    spec, is_known = layout.spec, lit(True)
    for name, n_values in spec.categories:
        value = col("vector")[spec.features.index(name)]
        is_known &= value.isNotNull() & value.isin(*range(n_values))
    return bool(spec.categories) and not layout.rows.filter(~is_known).isEmpty()


def _train_level_wise(
    layout: TrainingLayout, samples: Sequence[TrainingSample]
) -> list[np.ndarray]:
    """Train the forests with one pass per level and return each forest's nodes."""
    spec = layout.spec
    trees = range(layout.spec.n_trees)
    tree_tops = [
        _TreeTop(sample, trees, spec.seed, branch_draws=1) for sample in samples
    ]
    while active_tops := [
        tree_top for tree_top in tree_tops if tree_top.is_open().any()
    ]:
        level_splits = tallied_cuts(
            layout, [tree_top.front() for tree_top in active_tops]
        )
        for tree_top, splits in zip(active_tops, level_splits):
            tree_top.split(splits)
    return [tree_top.nodes() for tree_top in tree_tops]


def _train_from_histograms(
    layout: TrainingLayout, samples: Sequence[TrainingSample], forests_per_pass: int
) -> list[np.ndarray]:
    """Return each forest's nodes, using one pass per ``forests_per_pass`` and one shuffle by tree."""
    spec = layout.spec
    sampler = layout.lottery
    spark = layout.rows.sparkSession
    n_passes = math.ceil(len(samples) / forests_per_pass)
    n_bundles = math.ceil(spec.n_trees / TREES_PER_BUNDLE)
    # Every task emits sums for the whole grid, so use only enough tasks to keep the cores busy.
    min_tasks = math.ceil(settings.get_core_count(spark) / len(samples))
    blocks_df = layout.parcels().coalesce(
        max(min_tasks, math.ceil(layout.n_parcels / _CHUNKS_PER_TASK), 2)
    )

    def build_histograms(sample_nos: range) -> DataFrame:
        replicate_nos = [samples[i].replicate_no for i in sample_nos]
        max_bytes = HELD_SUM_BYTES

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = [
                BagSums(samples[i].rule, spec.n_trees, sampler.n_slots)
                for i in sample_nos
            ]
            for block in (
                row.as_py() for batch in batches for row in batch.to_struct_array()
            ):
                for idx, sampled_rows in unpack_row_block(
                    block, sampler, spec.n_trees, replicate_nos
                ):
                    sums[idx].count(sampled_rows)
                    if sums[idx].n_bytes > max_bytes:
                        yield from sums[idx].bundles(sample_nos[idx])
                        sums[idx] = BagSums(
                            sums[idx].rule, spec.n_trees, sampler.n_slots
                        )
            for sample_no in sample_nos:
                yield from sums.pop(0).bundles(sample_no)

        return blocks_df.mapInArrow(aggregate_partition, BAG_SUMS_SCHEMA)

    def train_bundle(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sample_no, bundle_no = divmod(key[0].as_py(), n_bundles)
        trees = range(spec.n_trees)[bundle_no * TREES_PER_BUNDLE :][:TREES_PER_BUNDLE]
        sums = BagSums(samples[sample_no].rule, len(trees), sampler.n_slots)
        for partial_sums in (row for batch in batches for row in batch.to_pylist()):
            sums.add(partial_sums)
        tree_top = _TreeTop(samples[sample_no], trees, spec.seed, branch_draws=1)
        find_splits = make_histogram_split_finder(sums)
        while tree_top.is_open().any():
            tree_top.split(find_splits(tree_top.front()))
        yield pa.record_batch(
            {"bundle": [key[0].as_py()], "nodes": [tree_top.nodes().tobytes()]}
        )

    n_tasks = min(
        len(samples) * n_bundles, settings.get_core_count(spark), layout.n_parcels
    )
    bundle_id = expr(
        f"int(sample_no * {n_bundles} + first_tree div {TREES_PER_BUNDLE})"
    )
    trained_df = (
        union_all(
            build_histograms(range(first, len(samples), n_passes))
            for first in range(n_passes)
        )
        .withColumn("bundle", bundle_id)
        .repartitionById(n_tasks, "bundle")
        .groupBy("bundle")
        .applyInArrow(train_bundle, "bundle long, nodes binary")
    )
    bundle_bytes = trained_df.toArrow().sort_by("bundle")["nodes"].to_pylist()
    dtype = create_root_nodes(samples[0].rule, range(0), spec.seed).dtype
    forest_bytes = (
        b"".join(bundle_bytes[i : i + n_bundles])
        for i in range(0, len(bundle_bytes), n_bundles)
    )
    return [
        _renumber_by_level(np.frombuffer(buffer, dtype), spec.n_trees)
        for buffer in forest_bytes
    ]


def _renumber_by_level(nodes: np.ndarray, n_trees: int) -> np.ndarray:
    """Renumber the nodes of consecutive tree bundles as if all trees had been trained together."""
    nodes = nodes[nodes["depth"].argsort(kind="stable")]
    internal_nos = np.flatnonzero(nodes["feature"] != LEAF)
    nodes["left_no"][internal_nos] = n_trees + 2 * np.arange(len(internal_nos))
    return nodes


def train_deep_forest(layout: TrainingLayout, sample: TrainingSample) -> DeepForest:
    """Train a forest of any size and materialize it as a node table."""
    spec = layout.spec
    spark = layout.rows.sparkSession
    max_abs_target = max(map(abs, sample.target_range))
    if spec.max_bins and math.prod(sample.rule.grid) <= MAX_GRID_CELLS:
        return DeepForest(spec, _train_on_grid(layout, sample), max_abs_target)
    max_subtree_samples = max(
        settings.MAX_SUBTREE_SAMPLES.get(spark), layout.n_rows // MAX_BRANCHES
    )
    trees_per_group = max(MAX_BRANCHES * max_subtree_samples // layout.n_rows, 1)
    group_dfs = []
    for group_no, first_tree in enumerate(range(0, spec.n_trees, trees_per_group)):
        trees = range(spec.n_trees)[first_tree : first_tree + trees_per_group]
        tree_top = _TreeTop(sample, trees, spec.seed, max_subtree_samples)
        while tree_top.is_open().any():
            tree_top.split(find_splits_by_sorting(layout, trees, tree_top.front()))
        group_dfs.append(
            materialize_as_table(_train_subtrees(layout, trees, tree_top, group_no))
        )
    return DeepForest(spec, union_all(group_dfs), max_abs_target)


def _train_on_grid(layout: TrainingLayout, sample: TrainingSample) -> DataFrame:
    """Return a node table with one part per tree and a tree top that only points to those parts."""
    spec = layout.spec
    sampler = layout.lottery
    rule = sample.rule

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            for _, sampled_rows in unpack_row_block(
                block, sampler, spec.n_trees, [sample.replicate_no]
            ):
                yield from compute_cell_sums(rule, sampled_rows)

    def train_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid_sums = GridSums(rule)
        for row in (row for batch in batches for row in batch.to_pylist()):
            grid_sums.add(row)
        tree_no, (values, sums, label_bounds) = row["tree_no"], grid_sums.filled()
        roots = create_root_nodes(rule, range(tree_no, tree_no + 1), spec.seed)
        roots["sums"] = sums.sum(axis=1)
        builder = TreeBuilder(rule, roots)
        grow_subtrees(
            builder, np.zeros(len(values), np.int64), values, sums, label_bounds
        )
        yield from _build_node_table(builder.nodes(), rule, 0, tree_no).to_batches()

    n_tasks = min(
        spec.n_trees,
        max(settings.get_core_count(layout.rows.sparkSession), layout.n_parcels),
    )
    sums_df = (
        layout.parcels()
        .mapInArrow(aggregate_partition, CELL_SUMS_SCHEMA)
        .repartitionById(n_tasks, "tree_no")
    )
    subtrees_df = materialize_as_table(
        sums_df.groupBy("tree_no").applyInArrow(train_tree, NODE_SCHEMA)
    )
    pointer_cols = {
        "part": TREE_TOP_PART,
        "feature": LEAF,
        "left_no": 0,
        "threshold": None,
        "gain": 0.0,
    }
    pointer_cols = {name: lit(value) for name, value in pointer_cols.items()}
    pointer_cols |= dict.fromkeys(["node_no", "branch_part"], col("tree_no"))
    return subtrees_df.union(subtrees_df.filter("depth = 0").withColumns(pointer_cols))


class _TreeTop(TreeBuilder):
    """Builder that splits tree roots and any descendants with more than ``branch_draws`` samples."""

    def __init__(
        self, sample: TrainingSample, trees: range, seed: int, branch_draws: int
    ):
        super().__init__(sample.rule, create_root_nodes(sample.rule, trees, seed))
        self.sample = sample
        self.branch_draws = branch_draws

    def is_open(self) -> np.ndarray:
        """Return a mask of the frontier nodes to evaluate in the next pass."""
        depth = self.frontier["depth"]
        n_draws = self.rule.n_draws(self.frontier["sums"].T)
        return (depth == 0) | (
            (depth < self.rule.max_depth) & (n_draws > self.branch_draws)
        )

    def front(self) -> Frontier:
        nodes, is_open = self.nodes(), self.is_open()
        open_no = np.full(len(nodes), -1)
        open_no[len(nodes) - len(is_open) :][is_open] = np.flatnonzero(is_open)
        return Frontier(
            self.sample, TreeRouter.of(nodes, self.rule.is_category), open_no
        )

    def stems(self) -> np.ndarray:
        """Return the indices of the nodes left to be trained as subtree roots."""
        nodes = self.nodes()
        depth = nodes["depth"]
        n_draws = self.rule.n_draws(nodes["sums"].T)
        is_small = (n_draws > 1) & (n_draws <= self.branch_draws)
        return np.flatnonzero(is_small & (depth > 0) & (depth < self.rule.max_depth))


def _train_subtrees(
    layout: TrainingLayout, trees: range, tree_top: _TreeTop, grove: int
) -> DataFrame:
    """Train the subtrees below a tree top and return their nodes together with the tree top's."""
    spark = layout.rows.sparkSession
    rule = tree_top.rule
    nodes = tree_top.nodes()
    root_nos = tree_top.stems()
    roots = nodes[root_nos]
    parts = rule.n_draws(roots["sums"].T).cumsum() // (
        _SUBTREES_PER_PART * tree_top.branch_draws
    )
    subtree_no, subtree_part = np.full((2, len(nodes)), -1)
    subtree_no[root_nos], subtree_part[root_nos] = np.arange(len(root_nos)), parts
    nodes["left_no"][root_nos] = np.arange(len(root_nos)) - np.searchsorted(
        parts, parts
    )

    def train_part(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        start, end = np.searchsorted(parts, [part, part + 1])
        builder = TreeBuilder(rule, roots[start:end])
        labels = column(rows, "label")
        training_data = (
            matrix(rows, "vector"),
            rule.sums(labels, column(rows, "times")),
            (labels, labels),
        )
        grow_subtrees(builder, column(rows, "node") - start, *training_data)
        return _build_node_table(builder.nodes(), rule, grove, part)

    frontier = Frontier(
        tree_top.sample, TreeRouter.of(nodes, rule.is_category), subtree_no
    )
    part_lookup_df = create_literal_table(
        spark, enumerate(parts.tolist()), "node long, part int"
    )
    n_tasks = min(
        int(parts.max(initial=0)) + 1, 4 * settings.get_shuffle_parallelism(spark)
    )
    subtrees_df = (
        drawn_rows(layout, trees, frontier)
        .join(broadcast(part_lookup_df), "node")
        .repartitionById(n_tasks, "part")
        .groupBy("part")
        .applyInArrow(train_part, NODE_SCHEMA)
    )
    top_df = spark.createDataFrame(
        _build_node_table(nodes, rule, grove, TREE_TOP_PART, subtree_part)
    ).coalesce(1)
    return top_df.union(subtrees_df) if len(root_nos) else top_df


def _build_node_table(
    nodes: np.ndarray,
    rule: SplitRule,
    grove: int,
    part: int,
    subtree_part: np.ndarray | int = -1,
) -> pa.Table:
    sums = nodes["sums"].T
    is_leaf = nodes["feature"] == LEAF
    int_columns = {"grove": grove, "part": part, "node_no": np.arange(len(nodes))}
    int_columns |= {
        name: nodes[name] for name in ("tree_no", "depth", "feature", "left_no")
    }
    int_columns["branch_part"] = subtree_part
    return pa.table(
        {
            name: np.broadcast_to(x, len(nodes)).astype(np.int32)
            for name, x in int_columns.items()
        }
        | {
            "threshold": pa.array(nodes["threshold"].copy(), mask=is_leaf),
            "gain": nodes["gain"] * rule.target_unit**2,
            "n_draws": rule.n_draws(sums).copy(),
            "outcome": lists(np.column_stack(rule.outcome(sums)[1]) * rule.target_unit),
        }
    )
