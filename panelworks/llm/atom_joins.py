"""Similarity join for large candidate groups that avoids all-pairs comparison and the raw texts.

Shingles that occur in exactly the same documents form an *atom*, weighted by its shingle count. A
page made of a template and some boilerplate paragraphs reduces to a handful of atoms, and the total
weight of the atoms two pages share is the exact size of their intersection.

The join uses prefix filtering: with atoms sorted rarest first, two similar documents can skip only a
bounded weight before each atom they share. A large candidate list is therefore partitioned by the
next shared atom, recursively, for as long as that saves comparisons. No similar pair is lost. The
remaining lists are divided into tiles.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from panelworks.llm.frames import map_groups, map_slices, materialize
from panelworks.llm.kernels import ragged, sketches
from panelworks.llm.kernels.sketches import SimilarityConfig, WeightedSet
from panelworks.llm.kernels.words import combine_hashes

# A document with more shingles than this counts as more than one document in a block.
TYPICAL_SHINGLE_COUNT = 2048

# Cost of shuffling a block relative to comparing two, and the cost ratio a split must get below.
MOVING_COST, SPLIT_COST = 0.25, 0.75

# A member of a ``list`` may skip up to ``slack`` more weight, starting at its ``next`` atom.
_MEMBER_COLUMNS = ["row_no", "n_shingles", "component_id"]
_CHILDREN_SCHEMA = (
    "parent long, list long, next long, slack long, apart boolean, "
    "row_no long, n_shingles long, component_id long"
)


def block_fill_fraction(docs_per_block: int) -> Column:
    """Return the fraction of a block that a document occupies."""
    return greatest("n_shingles", lit(TYPICAL_SHINGLE_COUNT)) / (
        docs_per_block * TYPICAL_SHINGLE_COUNT
    )


def build_atom_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the sketch and shared ``atoms``, rarest first, of each document that could have a match.

    ``slack`` is the maximum weight of those atoms that a similar document may be missing.
    """

    def explode_shingles(row_ids: pa.Array, texts: pa.Array) -> dict:
        shingle_sets = sketches.shingle_sets(texts, similarity.shingle_words)
        rows = np.repeat(
            row_ids.to_numpy(), [len(shingles) for shingles in shingle_sets]
        )
        return {"row_no": rows, "shingle": np.concatenate(shingle_sets).view(np.int64)}

    def build_profiles(
        row_ids: pa.Array, doc_ids: pa.Array, texts: pa.Array, atom_lists: pa.Array
    ) -> dict:
        sketch_columns = sketches.sketch(texts, similarity)
        atom_structs = atom_lists.flatten()
        sizes = np.array(sketch_columns["n_shingles"])
        weights = atom_structs.field("weight").to_numpy()
        offsets = ragged.lengths_to_offsets(pc.list_value_length(atom_lists).to_numpy())
        return sketch_columns | {
            "row_no": row_ids,
            "doc_id": doc_ids,
            "atoms": ragged.as_binary(atom_structs.field("atom").to_numpy(), offsets),
            "weights": ragged.as_binary(weights.astype(np.int32), offsets),
            "slack": ragged.sums(weights, offsets)
            - (sizes * similarity.min_percent + 99) // 100,
        }

    docs = materialize(
        docs.withColumn("row_no", monotonically_increasing_id()), "unsettled"
    )
    postings = map_slices(
        docs.select("row_no", "text"), explode_shingles, "row_no long, shingle long"
    )
    atoms = (
        postings.groupBy("shingle")
        .agg(count("*").alias("n_docs"), bit_xor(xxhash64("row_no")).alias("atom"))
        .filter("n_docs > 1")
        .groupBy("n_docs", "atom")
        .agg(count("*").alias("weight"), F.min("shingle").alias("shingle"))
    )
    doc_atoms = (
        postings.join(materialize(atoms, "atoms").hint("shuffle_hash"), "shingle")
        .groupBy("row_no")
        .agg(sort_array(collect_list(struct("n_docs", "atom", "weight"))).alias("held"))
    )
    schema = (
        "row_no long, doc_id long, n_shingles long, sketch array<long>, atoms binary, "
        "weights binary, slack long"
    )
    rows = docs.join(doc_atoms, "row_no").select("row_no", "doc_id", "text", "held")
    return materialize(
        map_slices(rows, build_profiles, schema).filter("slack >= 0"), "profiles"
    )


def build_candidate_tiles(
    members: DataFrame, profiles: DataFrame, docs_per_block: int
) -> DataFrame:
    """Build tiles that pair each member flagged ``apart`` with all similar members under its ``leader``."""
    entries = members.join(profiles, "doc_id").selectExpr(
        "leader AS list", "0L AS path", "0L AS next", "slack", "apart", *_MEMBER_COLUMNS
    )
    entries = materialize(entries, "entries")
    finished = []
    while True:
        lists = materialize(
            _filter_active_lists(entries, ["list"], docs_per_block), "lists"
        )
        large_lists = lists.filter("n_blocks > 1")
        if large_lists.isEmpty():
            break
        children = materialize(
            _expand_prefixes(entries.join(large_lists, "list", "left_semi"), profiles),
            "children",
        )
        child_costs = _filter_active_lists(children, ["parent", "list"], docs_per_block)
        child_costs = child_costs.groupBy(col("parent").alias("list")).agg(
            F.sum("cost").alias("after")
        )
        reduces_cost = zeroifnull("after") < SPLIT_COST * col("cost")
        lists_to_split = materialize(
            large_lists.join(child_costs, "list", "left")
            .filter(reduces_cost)
            .select("list"),
            "split",
        )
        if lists_to_split.isEmpty():
            break
        finished.append(
            entries.join(lists.join(lists_to_split, "list", "left_anti"), "list")
        )
        deduplicated = (
            children.join(lists_to_split.toDF("parent"), "parent", "left_semi")
            .groupBy("list", "next", "slack", *_MEMBER_COLUMNS)
            .agg(F.max("apart").alias("apart"))
        )
        entries = materialize(deduplicated.withColumn("path", col("list")), "entries")
    final_entries = reduce(DataFrame.unionByName, finished, entries.join(lists, "list"))

    def assign_tiles(
        df: DataFrame,
        hash_col: str,
        hash_count_col: str,
        replica_col: str,
        replica_count_col: str,
    ) -> DataFrame:
        replicas = explode(sequence(lit(0), col(replica_count_col) - 1))
        return df.withColumn(
            hash_col, pmod(xxhash64("row_no"), hash_count_col)
        ).withColumn(replica_col, replicas)

    probes = assign_tiles(
        final_entries.filter("apart"),
        "probe_block",
        "n_probe_blocks",
        "block",
        "n_blocks",
    )
    targets = final_entries.filter("n_blocks > 1 OR NOT apart")
    targets = assign_tiles(
        targets, "block", "n_blocks", "probe_block", "n_probe_blocks"
    )
    columns = ["list", "block", "probe_block", "row_no", "component_id"]
    probes = probes.selectExpr(*columns, "true AS probes")
    return probes.union(targets.selectExpr(*columns, "false AS probes"))


def find_links_in_tiles(
    tiles: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified links ``(a, b)`` that connect each row flagged ``probes`` to all similar rows."""

    def find_tile_links(tile: pa.Table) -> dict:
        tile = tile.sort_by([("probes", "descending"), ("doc_id", "ascending")])
        atoms, offsets = ragged.from_binary(tile["atoms"], np.uint64)
        weights, _ = ragged.from_binary(tile["weights"], np.int32)
        order = np.lexsort((atoms, ragged.parent_indices(offsets)))
        atoms, weights = (
            np.split(column[order], offsets[1:-1]) for column in (atoms, weights)
        )
        bottom_k_sketches = [
            sketch.view(np.uint64) for sketch in tile["sketch"].to_numpy()
        ]
        weighted_sets = list(
            map(
                WeightedSet,
                tile["n_shingles"].to_pylist(),
                bottom_k_sketches,
                atoms,
                weights,
            )
        )
        component_ids = tile["component_id"].to_numpy()
        n_probes = pc.sum(tile["probes"]).as_py()
        pairs = sketches.find_spanning_links(
            weighted_sets, component_ids, n_probes, similarity
        )
        return dict(zip("ab", tile["doc_id"].to_numpy()[pairs.T]))

    rows = tiles.join(profiles.drop("slack"), "row_no")
    keys = ["list", "block", "probe_block"]
    return materialize(
        map_groups(rows, keys, find_tile_links, "a long, b long"), "links"
    )


def _filter_active_lists(
    entries: DataFrame, keys: list[str], docs_per_block: int
) -> DataFrame:
    """Return the lists that can still produce a link, with their block counts and tiling cost."""
    fill_fraction = block_fill_fraction(docs_per_block)
    size = F.sum(fill_fraction)
    probe_size = F.sum(when(col("apart"), fill_fraction))
    lists = entries.groupBy(*keys).agg(
        ceil(size).alias("n_blocks"),
        ceil(probe_size).alias("n_probe_blocks"),
        (size * (probe_size + MOVING_COST)).alias("cost"),
        (F.min("component_id") != F.max("component_id")).alias("is_mixed"),
    )
    return lists.filter("is_mixed AND n_probe_blocks > 0")


def _expand_prefixes(entries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Explode each member into one row per atom that could be its next shared atom.

    A member whose slack covers all its remaining atoms also gets a terminal row with no atom.
    """

    def expand(
        atoms, weights, parents, paths, next_positions, slacks, *passthrough: pa.Array
    ) -> dict:
        (atoms, offsets), slacks = (
            ragged.from_binary(atoms, np.uint64),
            slacks.to_numpy(),
        )
        cum_weights = ragged.lengths_to_offsets(
            ragged.from_binary(weights, np.int32)[0]
        )
        start = offsets[:-1] + next_positions.to_numpy()
        end = np.minimum(
            np.searchsorted(cum_weights, cum_weights[start] + slacks, "right"),
            offsets[1:] + 1,
        )
        rows = np.repeat(np.arange(len(start)), end - start)
        positions = ragged.concat_ranges(start, end - start)
        has_atom = positions < offsets[rows + 1]
        shared_atoms = np.pad(atoms, (0, 1))[positions] * has_atom
        return {
            "parent": parents.take(rows),
            "list": combine_hashes(
                paths.to_numpy().view(np.uint64)[rows], shared_atoms
            ).view(np.int64),
            "next": positions - offsets[rows] + has_atom,
            "slack": (slacks + cum_weights[start])[rows] - cum_weights[positions],
        } | {
            name: column.take(rows)
            for name, column in zip(["apart", *_MEMBER_COLUMNS], passthrough)
        }

    rows = entries.join(profiles.select("row_no", "atoms", "weights"), "row_no")
    rows = rows.select(
        "atoms", "weights", "list", "path", "next", "slack", "apart", *_MEMBER_COLUMNS
    )
    return map_slices(rows, expand, _CHILDREN_SCHEMA, by="atoms")
