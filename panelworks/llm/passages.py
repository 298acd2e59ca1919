"""Remove passages that are duplicated across documents, verbatim or with small edits.

Shared k-mer seeds are joined, chained in order and aligned. A seed is joined only to its first
occurrence, so a passage found in a million documents produces a million rows, not a million
squared. Each seed is also joined to the first occurrence of its context: the ``min_words`` words
starting at the seed. This guarantees that a verbatim passage of ``min_words + window - 1`` words
(50 by default) is found, even if each part of it appeared earlier in some other document.

These seeds are sparse and find most duplicates cheaply. The text they leave uncovered is searched
again with a short seed at every word (four words by default); any passage within the edit budget
retains enough of these to be aligned. Each pair of such seeds within ``min_words`` of each other is
joined to the first document containing both. An edited passage is therefore matched to its source
no matter how many documents quote shorter parts of it. It is missed only if every pair of its
intact seeds, including the widest, also occurs in an even earlier document that is not similar.

Texts are tokenized once; all searches run on a materialized table of word hashes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    element_at,
    expr,
    floor,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    nullif,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from panelworks.llm.frames import (
    with_kernel_columns,
    select_id_and_text,
    map_slices,
    materialize,
    unique_column_name,
)
from panelworks.llm.kernels import chains, ragged
from panelworks.llm.kernels.chains import Matching, Passage
from panelworks.llm.kernels.words import split_words, window_hashes, word_bounds
from panelworks.llm.seed_joins import (
    SEED_FIELDS,
    ColumnArrays,
    SelectionPredicate,
    match_seed_pairs,
    shared_seeds,
)

# Words are stored as 32-bit hashes and fetched for alignment in tiles of TILE_WORDS words.
WORD_BYTES, TILE_WORDS = 4, 64

# Dense seeds are several times the size of the text, so they are shuffled in this many passes.
N_PASSES = 3

_PAIR_KEYS = ["doc_id", "source_id"]
_CHAINS_SCHEMA = "doc_id long, source_id long, matches array<array<int>>"
_PASSAGES_SCHEMA = "doc_id long, source_id long, " + ", ".join(
    f"{name} int" for name in Passage._fields
)


def find_duplicate_passages(
    docs: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Find the passages of each ``doc_id`` that also occur in a document with a smaller id.

    Each row has that document's ``source_id``, the word range ``[first_word, end_word)``, the
    corresponding source range, and ``n_edits``. Text is split on whitespace, with A to Z
    lowercased. Repeats within a document, or between rows with the same id, are not reported. Among
    equal passages, the one with the earliest source is returned. Null and empty texts, null ids and
    other columns are ignored, long texts are never truncated, and empty input yields no passages.
    """
    words = _hash_words(select_id_and_text(docs).filter(col("doc_id").isNotNull()))
    n_words = words.agg(F.sum("n_words")).first()[0] or 0
    words, dense_matching = words.drop("n_words"), matching.dense()

    def chain_and_align(anchors: DataFrame, matching: Matching) -> DataFrame:
        return _align_chains(
            materialize(_chain_anchors(anchors, matching), "chains"), words, matching
        )

    anchors = _find_anchors(_find_sparse_seeds(words, n_words, matching), matching)
    sparse_passages = materialize(
        _drop_nested_passages(chain_and_align(anchors, matching)), "bulk"
    )
    dense_passages = chain_and_align(
        match_seed_pairs(
            _find_dense_seeds(words, n_words, sparse_passages, dense_matching),
            dense_matching,
        ),
        dense_matching,
    )
    return materialize(
        _drop_nested_passages(sparse_passages.union(dense_passages)), "passages"
    )


def remove_duplicate_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove ``passages`` from each ``text``, keeping the first occurrence in the source document.

    Adds ``n_words`` (before removal), ``n_removed_words``, ``n_repeated_words`` (which also counts
    passages for which the document is the source) and the document's ``passages``. Whitespace after
    a removed word is removed too; everything else is preserved, and a null text stays null. Input
    columns with the same names as the added columns are overwritten.
    """
    duplicate_spans_col = unique_column_name(docs, "own")
    source_spans_col = unique_column_name(docs, "lent")
    sorted_passages = sort_array(collect_set(struct(*Passage._fields, "source_id")))
    source_spans = (
        passages.groupBy("source_id", col("source_first_word").alias("first_word"))
        .agg(F.max("source_end_word").alias("end_word"))
        .groupBy(col("source_id").alias("doc_id"))
        .agg(collect_list(struct("first_word", "end_word")).alias(source_spans_col))
    )
    spans = (
        passages.groupBy("doc_id")
        .agg(sorted_passages.alias(duplicate_spans_col))
        .join(source_spans, "doc_id", "full")
    )
    docs_with_spans = docs.join(spans.hint("shuffle_hash"), "doc_id", "left")
    schema = "text string, n_words long, n_removed_words long, n_repeated_words long"
    deduplicated = with_kernel_columns(
        docs_with_spans,
        _remove_spans,
        schema,
        make_valid_utf8("text"),
        col(duplicate_spans_col),
        col(source_spans_col),
    )
    return deduplicated.withColumn(
        "passages", coalesce(duplicate_spans_col, array())
    ).drop(duplicate_spans_col, source_spans_col)


def _hash_words(texts: DataFrame) -> DataFrame:
    def hash_batch(doc_ids: pa.Array, texts: pa.Array) -> dict:
        words = split_words(texts)
        packed_hashes = ragged.as_binary(
            words.hashes().astype(np.uint32), words.offsets
        )
        return {"doc_id": doc_ids, "words": packed_hashes, "n_words": words.counts}

    return materialize(
        map_slices(texts, hash_batch, "doc_id long, words binary, n_words long"),
        "words",
    )


def _unpack_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = ragged.from_binary(words, np.uint32)
    return hashes.astype(np.uint64), offsets


def _locate_positions(
    positions: np.ndarray, doc_ids: pa.Array, offsets: np.ndarray
) -> ColumnArrays:
    """Map ascending batch positions to a document id and a word offset within that document."""
    counts = np.diff(np.searchsorted(positions, offsets))
    starts = positions - np.repeat(offsets[:-1], counts)
    return {"doc_id": np.repeat(doc_ids.to_numpy(), counts), "start": starts}


def _find_sparse_seeds(words: DataFrame, n_words: int, matching: Matching) -> DataFrame:
    """Return the minimizer seeds shared by multiple documents, a small fraction of all seeds."""

    def extract_seeds(
        is_selected: SelectionPredicate, doc_ids: pa.Array, words: pa.Array
    ) -> ColumnArrays:
        hashes, offsets = _unpack_hashes(words)
        minimizers = chains.select_minimizers(hashes, offsets, matching)
        positions, kmers, contexts = np.compress(
            is_selected(minimizers[1]), minimizers, axis=1
        )
        seed_columns = {
            "kmer": kmers,
            "context": contexts,
            "state": np.full(len(positions), chains.OPEN),
        }
        return seed_columns | _locate_positions(positions, doc_ids, offsets)

    n_seeds = 2 * n_words // (matching.window + 1)
    seeds = shared_seeds(
        words, extract_seeds, SEED_FIELDS | {"context": "int"}, n_seeds
    )
    return seeds.withColumn("context", nullif("context", lit(0)))


def _find_anchors(seeds: DataFrame, matching: Matching) -> DataFrame:
    """Join each seed to the first occurrence of its context and, as a fallback, of its k-mer."""
    first_occurrence = expr("min(struct(doc_id AS source_id, start AS source_start))")
    first_by_context = materialize(
        seeds.groupBy("kmer", "context").agg(first_occurrence.alias("long")), "contexts"
    )
    first_by_kmer = materialize(
        first_by_context.groupBy("kmer").agg(F.min("long").alias("short")), "holders"
    )
    sources = first_by_context.join(first_by_kmer.hint("shuffle_hash"), "kmer")
    sources = sources.withColumnsRenamed({"kmer": "of", "context": "with"})
    join_condition = (col("kmer") == col("of")) & col("context").eqNullSafe(col("with"))

    def build_anchor(source_col: str, length: int, is_eligible: Column) -> Column:
        is_earlier = col(f"{source_col}.source_id") < col("doc_id")
        return when(
            is_eligible & is_earlier, col(source_col).withField("length", lit(length))
        )

    has_context = col("context").isNotNull()
    candidate_anchors = array(
        build_anchor("long", matching.min_words, has_context),
        build_anchor(
            "short", matching.seed_words, ~has_context | (col("short") != col("long"))
        ),
    )
    seeds_with_sources = seeds.join(sources.hint("shuffle_hash"), join_condition)
    return seeds_with_sources.select(
        "doc_id", "start", inline(candidate_anchors)
    ).filter(col("source_id").isNotNull())


def _find_dense_seeds(
    words: DataFrame, n_words: int, passages: DataFrame, matching: Matching
) -> DataFrame:
    """Return the positions of k-mers that a later document repeats outside the known ``passages``.

    The margins of a passage count as uncovered, so a short remainder still has seeds to pair with.
    The interior of a verbatim passage is skipped because its earlier source has the same words.
    """
    width = matching.seed_words
    margin = matching.seed_words + matching.min_seeds()

    def extract_seeds(
        is_selected: SelectionPredicate, doc_ids, words, spans, interiors
    ) -> ColumnArrays:
        hashes, offsets = _unpack_hashes(words)
        kmers = window_hashes(hashes, width).view(np.int64)
        is_seed = is_selected(kmers) & ~_coverage_mask(interiors, offsets)
        n_trailing = np.minimum(np.diff(offsets), width - 1)
        is_seed[ragged.concat_ranges(offsets[1:] - n_trailing, n_trailing)] = False
        positions = np.flatnonzero(is_seed)
        states = chains.classify_seeds(
            positions, _coverage_mask(spans, offsets), offsets, width, margin
        )
        return {"kmer": kmers[positions], "state": states} | _locate_positions(
            positions, doc_ids, offsets
        )

    start = col("first_word") + margin
    end = col("end_word") - margin
    interior = struct(start.alias("first_word"), end.alias("end_word"))
    spans = passages.groupBy("doc_id").agg(
        collect_list(struct("first_word", "end_word")).alias("spans"),
        collect_list(when((col("n_edits") == 0) & (start < end), interior)).alias(
            "insides"
        ),
    )
    words_with_spans = words.join(
        materialize(spans, "spans").hint("shuffle_hash"), "doc_id", "left"
    )
    return shared_seeds(
        words_with_spans, extract_seeds, SEED_FIELDS, n_words, N_PASSES, packed=True
    )


def _chain_anchors(anchors: DataFrame, matching: Matching) -> DataFrame:
    """Chain the anchors of each document pair. A pair has at most a few anchors per word."""
    n_seeds = matching.min_seeds()
    min_seeded_words = matching.seed_words + (n_seeds - 1) * min(
        matching.window, matching.seed_words
    )

    def build_chains(
        doc_ids: pa.Array, source_ids: pa.Array, anchor_lists: pa.Array
    ) -> dict:
        columns = [
            column.to_numpy().astype(np.int64)
            for column in anchor_lists.flatten().flatten()
        ]
        pair_indices = np.repeat(
            np.arange(len(anchor_lists)), pc.list_value_length(anchor_lists)
        )
        matches, pair_indices = chains.merge_seeds(pair_indices, *columns)
        matches_by_pair = np.split(
            matches, np.flatnonzero(ragged.run_start_mask(pair_indices))[1:]
        )
        chains_by_pair = [
            list(
                chains.select_best_chains(
                    pair_matches.tolist(), matching, min_seeded_words
                )
            )
            for pair_matches in matches_by_pair
        ]
        rows = np.repeat(
            np.arange(len(chains_by_pair)),
            [len(pair_chains) for pair_chains in chains_by_pair],
        )
        return {
            "doc_id": doc_ids.take(rows),
            "source_id": source_ids.take(rows),
            "matches": [
                chain for pair_chains in chains_by_pair for chain in pair_chains
            ],
        }

    pairs = anchors.groupBy(*_PAIR_KEYS).agg(
        collect_set(struct("start", "source_start", "length")).alias("anchors"),
        F.sum("length").alias("seeded"),
    )
    candidate_pairs = pairs.filter(col("seeded") >= min_seeded_words).drop("seeded")
    return map_slices(
        candidate_pairs, build_chains, _CHAINS_SCHEMA, by="anchors", slice_bytes=1 << 19
    )


def _align_chains(
    chains_df: DataFrame, words: DataFrame, matching: Matching
) -> DataFrame:
    """Fetch the words in and around each chain from both documents and align them.

    A chain may be extended on each side by ``min_words`` plus its edit budget.
    """

    def align(doc_ids, source_ids, matches, base_offsets, texts, sources) -> dict:
        rows = []
        passages = []
        base_offsets = base_offsets.flatten().to_numpy().reshape(-1, 2)
        runs = matches.flatten().flatten().to_numpy().reshape(-1, 3)
        n_runs = pc.list_value_length(matches).to_numpy()
        runs = (
            runs - np.repeat(np.pad(base_offsets, ((0, 0), (0, 1))), n_runs, axis=0)
        ).tolist()
        local_chains = (
            runs[start:end]
            for start, end in pairwise(ragged.lengths_to_offsets(n_runs).tolist())
        )
        for row, alignment_args in enumerate(
            zip(_concat_tiles(texts), _concat_tiles(sources), local_chains)
        ):
            for passage in chains.align_chain(*alignment_args, matching):
                rows.append(row)
                passages.append(passage)
        rows = np.array(rows, np.int64)
        columns = np.array(passages, np.int32).reshape(-1, 5).T
        columns[:4] += np.repeat(base_offsets[rows].T, 2, axis=0)
        id_columns = {"doc_id": doc_ids.take(rows), "source_id": source_ids.take(rows)}
        return id_columns | dict(zip(Passage._fields, columns))

    first_match = col("matches")[0]
    last_match = element_at("matches", -1)
    edit_budget = ceil(
        (last_match[0] + last_match[2] - first_match[0])
        / 100
        * matching.max_edit_percent
    )
    margin = matching.min_words + edit_budget

    def tile_index(position: Column) -> Column:
        return floor(greatest(position, lit(0)) / TILE_WORDS).cast("int")

    def build_tile_requests(side: int) -> Column:
        end = last_match[side] + last_match[2] + margin
        tile_indices = sequence(
            tile_index(first_match[side] - margin), tile_index(end - 1)
        )
        doc_id = col(_PAIR_KEYS[side]).alias("holder")
        return transform(
            tile_indices,
            lambda tile: struct(lit(side).alias("side"), doc_id, tile.alias("tile")),
        )

    def collect_tiles(side: int) -> Column:
        sorted_tiles = sort_array(
            collect_set(when(col("side") == side, struct("tile", "words")))
        )
        return sorted_tiles.words.alias(f"side_{side}")

    chains_df = chains_df.withColumn("chain_no", xxhash64("matches"))
    requests = chains_df.select(
        *_PAIR_KEYS,
        "chain_no",
        inline(concat(build_tile_requests(0), build_tile_requests(1))),
    )
    chain_tiles = (
        requests.join(
            _fetch_tiles(words, requests).hint("shuffle_hash"), ["holder", "tile"]
        )
        .groupBy(*_PAIR_KEYS, "chain_no")
        .agg(collect_tiles(0), collect_tiles(1))
    )
    base_offsets = array(
        *[tile_index(first_match[side] - margin) * TILE_WORDS for side in (0, 1)]
    )
    alignment_inputs = chains_df.join(chain_tiles, [*_PAIR_KEYS, "chain_no"]).select(
        *_PAIR_KEYS, "matches", base_offsets, "side_0", "side_1"
    )
    return map_slices(
        alignment_inputs, align, _PASSAGES_SCHEMA, by="side_0", slice_bytes=1 << 16
    )


def _concat_tiles(tiles: pa.Array) -> Iterator[list[int]]:
    """Concatenate each list of tiles into a single list of word hashes."""
    hashes, offsets = ragged.from_binary(tiles.flatten(), np.uint32)
    bounds = offsets[ragged.lengths_to_offsets(pc.list_value_length(tiles).to_numpy())]
    return (hashes[start:end].tolist() for start, end in pairwise(bounds.tolist()))


def _fetch_tiles(words: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``words`` of each distinct ``(holder, tile)`` in ``requests``."""

    def extract_tiles(doc_ids: pa.Array, words: pa.Array, tiles: pa.Array) -> dict:
        hashes, offsets = ragged.from_binary(words, np.uint32)
        rows = np.repeat(np.arange(len(tiles)), pc.list_value_length(tiles))
        starts = (
            offsets[rows] + tiles.flatten().to_numpy().astype(np.int64) * TILE_WORDS
        )
        lengths = np.clip(offsets[rows + 1] - starts, 0, TILE_WORDS)
        tile_hashes = hashes[ragged.concat_ranges(starts, lengths)]
        return {
            "holder": doc_ids.take(rows),
            "tile": tiles.flatten(),
            "words": ragged.as_binary(tile_hashes, ragged.lengths_to_offsets(lengths)),
        }

    tiles_by_doc = requests.groupBy("holder").agg(collect_set("tile").alias("tiles"))
    requested_docs = words.withColumnRenamed("doc_id", "holder").join(
        tiles_by_doc.hint("shuffle_hash"), "holder"
    )
    return map_slices(
        requested_docs, extract_tiles, "holder long, tile int, words binary", by="words"
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage, keeping the earliest source for equal spans."""
    doc_window = Window.partitionBy("doc_id").orderBy(
        "first_word", desc("end_word"), "source_id", "n_edits", "source_first_word"
    )
    max_previous_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    extends_coverage = col("end_word") > coalesce(max_previous_end, lit(0))
    return (
        passages.withColumn("is_new", extends_coverage).filter("is_new").drop("is_new")
    )


def _coverage_mask(spans: pa.Array, word_offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words that fall within a span of their document."""
    rows = np.repeat(np.arange(len(spans)), pc.list_value_length(spans).fill_null(0))
    starts, ends = (
        np.minimum(
            word_offsets[rows] + spans.flatten().field(name).to_numpy(),
            word_offsets[rows + 1],
        )
        for name in ("first_word", "end_word")
    )
    is_covered = np.zeros(word_offsets[-1], bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        is_covered[start:end] = True
    return is_covered


def _remove_spans(texts: pa.Array, own: pa.Array, lent: pa.Array) -> dict:
    text_bytes, offsets = ragged.from_binary(texts)
    starts, _, _ = word_bounds(text_bytes, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    is_removed = _coverage_mask(own, word_offsets)
    next_starts = np.append(starts, len(text_bytes))[1:]
    ends = np.minimum(next_starts, offsets[1:][ragged.parent_indices(word_offsets)])
    removed_lengths = np.where(is_removed, ends - starts, 0)
    remaining_bytes = np.delete(
        text_bytes,
        ragged.concat_ranges(starts[is_removed], removed_lengths[is_removed]),
    )
    cleaned_texts = ragged.as_binary(
        remaining_bytes,
        offsets - ragged.lengths_to_offsets(removed_lengths)[word_offsets],
    )
    return {
        "text": pc.if_else(texts.is_valid(), cleaned_texts.view(pa.string()), None),
        "n_words": np.diff(word_offsets),
        "n_removed_words": ragged.sums(is_removed, word_offsets),
        "n_repeated_words": ragged.sums(
            is_removed | _coverage_mask(lent, word_offsets), word_offsets
        ),
    }
