"""Term distribution distances between the sources of a language, and each one's distinctive terms.

A source's profile is its smoothed share of each term in its language, scaled to an integer so that
all results are exact. Profiles are sparse: only the terms a source uses are stored, and all others
default to its baseline. Distances are accumulated per source through an inverted index, which
avoids materializing a row for each pair of sources that share a term. The index is partitioned
into stripes of terms and blocks of sources, which bounds task size even for very large sources or
very frequent terms.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    stack,
    when,
    xxhash64,
)

from panelworks import settings
from panelworks.llm.frames import map_groups, materialize
from panelworks.llm.kernels.accumulation import SparseRows, compute_distance_corrections
from panelworks.llm.term_counts import count_terms
from panelworks.operators.skew import skew_safe_join

# Each task processes two blocks. These are the target sources and postings for each of them.
BLOCK_SOURCES = 256
STRIPE_POSTINGS = 250_000

_GROUP_KEYS = ["lang", "source"]


class SmoothingConfig(NamedTuple):
    """Additive smoothing over the V terms found in at least ``min_docs`` of a language's documents.

    Given N total occurrences of those terms, a term's share is
    ``1 + floor(scale * (count + pseudo_count) / (N + pseudo_count * V))``.
    """

    min_docs: int = 30
    pseudo_count: int = 5
    scale: int = 1_000_000_000

    def share(self, count: str, total: str) -> Column:
        numerator = f"CAST({count} + {self.pseudo_count} AS decimal(19)) * {self.scale}"
        denominator = f"nullif({total} + {self.pseudo_count} * n_terms, 0)"
        return expr(f"1 + coalesce({numerator} div {denominator}, 0)")


class TermProfiles(NamedTuple):
    """Sparse term profiles for every ``lang`` and ``source``.

    ``sources`` has one row per profile, with the language's vocabulary size ``n_terms``, the number
    of terms the source uses (``n_postings``), and the ``baseline`` share of unused terms.
    ``postings`` has one row per ``term`` the source uses, with its ``count``, its ``share`` and the
    language-wide ``lang_share``.
    """

    sources: DataFrame
    postings: DataFrame


def build_term_profiles(
    docs: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> TermProfiles:
    """Build term profiles from all documents. A term is a run of letters, with A to Z lowercased.

    A null ``text``, ``lang`` or ``source`` is treated as an empty string, and other columns are
    ignored. Texts are not truncated, and duplicate rows count as separate documents. A source with
    no terms still has a profile. Empty input gives no profiles.
    """
    columns = [
        make_valid_utf8(col(x).cast("string")).alias(x) for x in (*_GROUP_KEYS, "text")
    ]
    rows = docs.select(columns).fillna("")
    counts = materialize(count_terms(rows, smoothing.min_docs), "term-counts")
    total = F.sum("count")
    source_totals = counts.groupBy(_GROUP_KEYS).agg(
        total.alias("total"), F.count("*").alias("n_postings")
    )
    lang_totals = counts.groupBy("lang").agg(
        total.alias("lang_total"), count_distinct("term").alias("n_terms")
    )
    all_sources = (
        rows.select(_GROUP_KEYS).distinct().join(source_totals, _GROUP_KEYS, "left")
    )
    totals = materialize(
        skew_safe_join(all_sources, lang_totals, ["lang"], "left").fillna(0), "sources"
    )
    baseline = smoothing.share("0", "total").alias("baseline")
    return TermProfiles(
        totals.select(*_GROUP_KEYS, "n_terms", "n_postings", baseline),
        skew_safe_join(counts, totals, _GROUP_KEYS).select(
            *_GROUP_KEYS,
            "term",
            "count",
            smoothing.share("count", "total").alias("share"),
            smoothing.share("lang_count", "lang_total").alias("lang_share"),
        ),
    )


def compute_source_distances(profiles: TermProfiles) -> DataFrame:
    """Compute the L1 ``distance`` from each ``source`` to every ``peer`` in the same ``lang``.

    ``rank`` orders peers by descending distance, with ties broken by peer name. If the vocabulary
    is empty, all distances are 0. A language with a single source produces no rows.
    """
    schema = "lang string, source string, peer string, distance long"
    pair_distances = (
        map_groups(
            _build_tiles(profiles),
            ["lang", "stripe", "low", "high"],
            _compute_tile_distances,
            schema,
        )
        .groupBy(*_GROUP_KEYS, "peer")
        .agg(F.sum("distance").alias("distance"))
    )
    symmetric_pairs = stack(lit(2), "source", "peer", "peer", "source").alias(
        "source", "peer"
    )
    return _with_rank(
        pair_distances.select("lang", symmetric_pairs, "distance"), "distance", "peer"
    )


def find_distinctive_terms(profiles: TermProfiles, top_k: int = 50) -> DataFrame:
    """Return each source's ``top_k`` terms by positive ``excess`` of its share over its language's.

    ``rank`` orders terms by descending excess, with ties broken by the terms' byte order.
    """
    excess = (col("share") - col("lang_share")).alias("excess")
    overrepresented = profiles.postings.select(*_GROUP_KEYS, "term", excess).filter(
        "excess > 0"
    )
    return _with_rank(overrepresented, "excess", "term").filter(col("rank") <= top_k)


def _with_rank(rows: DataFrame, value: str, name: str) -> DataFrame:
    rank_window = Window.partitionBy(_GROUP_KEYS).orderBy(desc(value), name)
    return rows.withColumn("rank", row_number().over(rank_window))


def _build_tiles(profiles: TermProfiles) -> DataFrame:
    """Partition postings by ``stripe`` and block pair. Baselines are postings with a null term."""
    n_blocks = ceil(F.count("*") / BLOCK_SOURCES)
    max_block_postings = F.sum("n_postings") / n_blocks + F.max("n_postings")
    # A language with few blocks gets more stripes than its size requires, to keep all tasks busy.
    min_stripes = (
        settings.get_shuffle_parallelism(profiles.sources.sparkSession) / n_blocks**2
    )
    n_stripes = ceil(greatest(max_block_postings / STRIPE_POSTINGS, min_stripes))
    layout = profiles.sources.groupBy("lang").agg(
        n_blocks.alias("n_blocks"),
        n_stripes.alias("n_stripes"),
        F.max("n_terms").alias("n_terms"),
    )
    baselines = profiles.sources.select(*_GROUP_KEYS, lit(None), "baseline")
    entries = profiles.postings.select(*_GROUP_KEYS, "term", "share").union(baselines)

    def index_range(count: str) -> Column:
        return sequence(lit(0), col(count) - 1)

    term_stripe = array(pmod(xxhash64("term"), "n_stripes"))
    stripes = when(isnull("term"), index_range("n_stripes")).otherwise(term_stripe)
    return (
        skew_safe_join(entries, layout, ["lang"])
        .withColumn("block", pmod(xxhash64("source"), "n_blocks"))
        .withColumn("stripe", explode(stripes))
        .withColumn("other", explode(index_range("n_blocks")))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other", "n_blocks", "n_stripes")
    )


def _compute_tile_distances(tile: pa.Table) -> dict:
    """Compute one stripe's partial distances between two blocks. Stripe 0 adds the baseline distance."""
    key = tile.slice(0, 1).to_pylist()[0]
    terms = tile["term"].combine_chunks().dictionary_encode()
    encoded_tile = tile.drop_columns("term").append_column("term", terms.indices)
    (source_names, rows), (peer_names, peers) = (
        _extract_block(encoded_tile, key[side]) for side in ("low", "high")
    )
    distances = np.array(
        list(compute_distance_corrections(rows, peers, len(terms.dictionary))), np.int64
    )
    distances = distances.reshape(len(source_names), len(peer_names))
    if key["stripe"] == 0:
        distances += key["n_terms"] * np.abs(rows.baselines[:, None] - peers.baselines)
    pair_mask = np.ones(distances.shape, dtype=bool)
    source_idx, peer_idx = np.nonzero(
        np.triu(pair_mask, 1) if key["low"] == key["high"] else pair_mask
    )
    return {
        "lang": pa.repeat(key["lang"], len(source_idx)),
        "source": source_names.take(source_idx),
        "peer": peer_names.take(peer_idx),
        "distance": distances[source_idx, peer_idx],
    }


def _extract_block(tile: pa.Table, block: int) -> tuple[pa.ChunkedArray, SparseRows]:
    entries = tile.filter(pc.field("block") == block).sort_by("source")
    baselines = entries.filter(pc.field("term").is_null())
    postings = entries.drop_null()
    source_idx = pc.index_in(postings["source"], baselines["source"]).to_numpy()
    offsets = np.searchsorted(source_idx, np.arange(len(baselines) + 1))
    posting_arrays = (postings[name].to_numpy() for name in ("term", "share"))
    return baselines["source"], SparseRows(
        baselines["share"].to_numpy(), offsets, *posting_arrays
    )
