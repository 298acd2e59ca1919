"""Near-duplicate detection with bottom-k sketches, verifying every link on the full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is indexed under the rarest values of its sketch (prefix filtering): enough
   values that two similar documents share a posting list, but few enough to skip most boilerplate.
3. Each posting list takes its most typical member as leader, and lists with the same leader form a
   candidate group.
4. Candidate groups are split into tiles of bounded size. Each tile estimates similarities on union
   sketches, verifies them exactly and emits a spanning forest rather than all pairs. A large
   cluster of near duplicates is linked to its leader in linear time.
5. Members of a large group that are still not connected to its leader, such as pages built from one
   template, are compared in lists partitioned by the rare parts they share (``atom_joins``).

Aggregates are materialized before they are joined back, because Spark only splits the skewed keys
of a join when both sides are plain shuffles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from panelworks.llm import atom_joins
from panelworks.llm.frames import (
    with_kernel_columns,
    select_id_and_text,
    map_groups,
    materialize,
    exclude_doc_ids,
)
from panelworks.llm.kernels import sketches
from panelworks.llm.kernels.sketches import SimilarityConfig, WeightedSet
from panelworks.operators.components import connected_components

# Target number of documents per block; blocks of long documents hold fewer.
DOCS_PER_BLOCK = 128


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on whitespace, with A to Z lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``min_percent``. The ``component_id`` is the
    smallest id in the connected component, and that document is marked as ``kept``.

    The threshold is inclusive, and long texts are never truncated. A null or blank text has no
    shingles and no links; other rows with the same id share a component regardless of their texts.
    A row with a null id is never linked and always kept. Other columns are ignored, and empty input
    produces empty output.
    """
    texts = select_id_and_text(docs)
    schema = "n_shingles long, digest binary, sketch array<long>"
    sketch_df = with_kernel_columns(
        texts, lambda x: sketches.sketch(x, similarity), schema, col("text")
    )
    sketch_df = materialize(sketch_df.drop("text"), "sketches")

    eligible_docs = sketch_df.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    representatives = materialize(
        eligible_docs.groupBy("digest").agg(F.min("doc_id").alias("doc_id")),
        "originals",
    )
    candidate_groups = _build_candidate_groups(
        sketch_df.join(representatives, ["digest", "doc_id"], "left_semi"), similarity
    )
    duplicate_ids = eligible_docs.groupBy("doc_id").count().filter("count > 1")
    duplicate_id_rows = eligible_docs.join(
        duplicate_ids, "doc_id", "left_semi"
    ).selectExpr("digest", "doc_id AS a")
    same_id_links = duplicate_id_rows.join(representatives, "digest").selectExpr(
        "a", "doc_id AS b"
    )
    components = _find_components(
        candidate_groups, same_id_links, texts, similarity, block_docs
    )

    digest_components = representatives.join(components, "doc_id", "left").select(
        "digest", coalesce("component_id", "doc_id").alias("component_id")
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("component_id", "doc_id"))
    return sketch_df.join(digest_components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, preserving all columns."""
    return exclude_doc_ids(
        docs, find_near_duplicate_groups(docs, similarity).filter(~col("kept"))
    )


def _build_candidate_groups(
    sketch_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(leader, doc_id, n_shingles)`` rows in which any two similar documents share a leader."""
    postings = sketch_df.select(
        "doc_id", "n_shingles", explode("sketch").alias("value")
    )
    doc_frequencies = (
        postings.groupBy("value").agg(count("*").alias("n_docs")).filter("n_docs > 1")
    )
    shared_values = (
        postings.join(materialize(doc_frequencies, "lists"), "value")
        .groupBy("doc_id", "n_shingles")
        .agg(sort_array(collect_set(struct("n_docs", "value"))).alias("by_rarity"))
    )

    # Prefix filter: sketches that share n values share one outside the n - 1 most frequent of either.
    n_shared = size("by_rarity")
    sketch_size = least("n_shingles", lit(similarity.sketch_size))
    min_overlap_by_size = expr(f"(n_shingles * {similarity.min_percent} + 99) div 100")
    min_overlap = least(min_overlap_by_size, lit(similarity.min_shared)).cast("int")
    # Rarity sums inverse document frequencies, so a unique value adds 1. Lower means more typical.
    rarity = aggregate(
        "by_rarity", (sketch_size - n_shared) * 1.0, lambda acc, x: acc + 1 / x.n_docs
    )
    index_entries = shared_values.filter(n_shared >= min_overlap).select(
        "doc_id",
        "n_shingles",
        (rarity / sketch_size).alias("rarity"),
        explode(F.slice(col("by_rarity.value"), 1, n_shared - min_overlap + 1)).alias(
            "value"
        ),
    )
    index_entries = materialize(index_entries, "entries")

    leader = F.min(struct("rarity", "doc_id")).doc_id.alias("leader")
    leaders = materialize(index_entries.groupBy("value").agg(leader), "leaders")
    followers = index_entries.join(leaders, "value").filter(
        col("doc_id") != col("leader")
    )
    return materialize(
        followers.select("leader", "doc_id", "n_shingles").distinct(), "circles"
    )


def _find_components(
    candidate_groups: DataFrame,
    known_links: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_docs: int,
) -> DataFrame:
    """Return the ``component_id`` of each ``doc_id`` linked in ``known_links`` or a candidate group."""
    candidate_ids = candidate_groups.select(
        explode(array("leader", "doc_id")).alias("doc_id")
    ).distinct()
    texts = materialize(
        texts.join(candidate_ids.hint("shuffle_hash"), "doc_id", "left_semi"),
        "candidates",
    )

    n_blocks = ceil(F.sum(atom_joins.block_fill_fraction(block_docs))).alias("n_blocks")
    followers = candidate_groups.join(
        materialize(candidate_groups.groupBy("leader").agg(n_blocks), "blocks"),
        "leader",
    )
    links = materialize(
        _find_links_within_blocks(followers, texts, similarity).union(known_links),
        "links",
    )
    components = _assign_component_ids(links)

    members = _filter_unresolved_groups(followers.filter("n_blocks > 1"), components)
    if members.isEmpty():
        return components
    profiles = atom_joins.build_atom_profiles(
        texts.join(members, "doc_id", "left_semi"), similarity
    )
    tiles = atom_joins.build_candidate_tiles(members, profiles, block_docs)
    extra_links = atom_joins.find_links_in_tiles(tiles, profiles, similarity)
    return (
        components
        if extra_links.isEmpty()
        else _assign_component_ids(links.union(extra_links))
    )


def _find_links_within_blocks(
    followers: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified links ``(a, b)`` connecting similar documents in each block, leader included."""

    def find_links(tile: pa.Table) -> dict:
        doc_ids = tile["doc_id"].to_numpy()
        order = np.lexsort((doc_ids, doc_ids != tile["leader"][0].as_py()))
        shingles = sketches.shingle_sets(
            tile["text"].take(order), similarity.shingle_words
        )
        weighted_sets = list(map(WeightedSet.of, shingles))
        pairs = sketches.find_spanning_links(
            weighted_sets, doc_ids[order], len(weighted_sets), similarity
        )
        return dict(zip("ab", doc_ids[order][pairs.T]))

    blocks = followers.selectExpr(
        "leader", "pmod(xxhash64(doc_id), n_blocks) AS block", "doc_id"
    )
    leaders = blocks.withColumn("doc_id", col("leader")).distinct()
    block_texts = blocks.union(leaders).join(texts, "doc_id")
    return map_groups(block_texts, ["leader", "block"], find_links, "a long, b long")


def _filter_unresolved_groups(followers: DataFrame, components: DataFrame) -> DataFrame:
    """Return all followers of groups with a follower outside the leader's component (``apart``)."""
    leader_components = components.withColumnsRenamed(
        {"doc_id": "leader", "component_id": "home"}
    )
    component_id = coalesce("component_id", "doc_id")
    is_disconnected = component_id != coalesce("home", "leader")
    members = (
        followers.join(components, "doc_id", "left")
        .join(leader_components, "leader", "left")
        .select(
            "leader",
            "doc_id",
            component_id.alias("component_id"),
            is_disconnected.alias("apart"),
        )
    )
    members = materialize(members, "members")
    return members.join(members.filter("apart").select("leader").distinct(), "leader")


def _assign_component_ids(links: DataFrame) -> DataFrame:
    nodes = materialize(connected_components(links), "nodes")
    component_ids = materialize(
        nodes.groupBy("component").agg(F.min("node").alias("component_id")), "names"
    )
    return nodes.join(component_ids, "component").select(
        col("node").alias("doc_id"), "component_id"
    )
