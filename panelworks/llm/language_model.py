"""A hidden Markov language model, trained with Baum-Welch on the full texts of a corpus.

Tokens are whitespace-delimited, ASCII-lowercased words, plus one end-of-text token per text. They
are identified by 64-bit hashes. Every word that occurs at least twice has its own emission
probability in each state, with no cap on vocabulary size: emissions are stored in a distributed
table, and each block of texts looks up only the rows for its own words. Singleton and unseen words
share one rare-word symbol, within which they are weighted by their add-one counts.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from panelworks.llm.frames import (
    delete_materialized,
    select_id_and_text,
    map_cogroups,
    map_slices,
    materialize,
)
from panelworks.llm.kernels import markov, ragged
from panelworks.llm.kernels.markov import Hmm
from panelworks.llm.kernels.words import (
    combine_hashes,
    hash_strings,
    iter_slices,
    split_words,
)
from panelworks.llm.striped import (
    MESSAGE_SCHEMA,
    STRIPE_SCHEMA,
    StripeLayout,
    RowType,
    StripedTable,
    unpack_keys,
    plan_stripe_layout,
    pack,
    sum_by_key,
)

# Words are never empty, so the empty string can serve as the end-of-text token.
END_KEY = hash_strings(pa.array([""]))[0]

# Target bytes of text per block. Larger blocks mean fewer lookups and count updates per word.
BLOCK_BYTES = 24 * 1024 * 1024

# Reserved stripe for aggregating the expected counts that are not keyed by word.
_HMM_PARAMS_STRIPE = -1
_COUNT_ROW_TYPE = RowType(np.int64, 1)


class VocabularyStats(NamedTuple):
    """The number of training tokens, distinct tokens and singleton words."""

    n_tokens: int
    n_distinct: int
    n_rare: int

    @property
    def weight(self) -> int:
        """The add-one smoothing denominator, including one count for unseen words."""
        return self.n_tokens + self.n_distinct + 1

    @property
    def rare_weight(self) -> int:
        """The part of ``weight`` contributed by singleton and unseen words."""
        return 2 * self.n_rare + 1


class HmmParams(NamedTuple):
    """Start and transition probabilities, plus expected rare and total token counts per state."""

    start: np.ndarray
    transitions: np.ndarray
    rare: np.ndarray
    totals: np.ndarray

    def hmm(
        self, emitted: np.ndarray, vocabulary: VocabularyStats, dtype: type = np.float64
    ) -> Hmm:
        """Build an HMM from some words' expected counts; all-zero rows use the rare-word symbol.

        A prior of one token per symbol smooths every state towards the add-one unigram model.
        """
        counts = emitted @ np.ones((len(self.start), 1), dtype)
        prior = (vocabulary.n_distinct - vocabulary.n_rare + 1) / len(self.start)
        unigram = (
            np.where(counts > 0, counts + 1, vocabulary.rare_weight) / vocabulary.weight
        )
        emissions = np.where(counts > 0, emitted, self.rare.astype(dtype))
        emissions += prior * unigram
        emissions /= (self.totals + prior).astype(dtype)
        return Hmm(self.start, self.transitions, emissions)


class LanguageModel(NamedTuple):
    """``counts`` covers all training tokens; ``emitted`` has per-state counts of non-rare ones."""

    vocabulary: VocabularyStats
    chain: HmmParams
    counts: StripedTable
    emitted: StripedTable


def fit_language_model(
    docs: DataFrame, n_states: int = 8, iterations: int = 6, seed: int = 42
) -> LanguageModel:
    """Train on every token of ``docs``. Duplicate rows all count, and null texts count as empty.

    Each text is one sequence, regardless of length. Each iteration aggregates the expected counts
    of all blocks and collects only ``n_states + 3`` rows to the driver. Partitioning affects the
    model only through floating-point rounding. Empty input gives a model with an empty vocabulary.
    Other columns are ignored.
    """
    blocks = _build_token_blocks(docs)
    layout = plan_stripe_layout(blocks)
    model = _initialize_model(_count_tokens(blocks, layout), n_states, seed)
    for _ in range(iterations if model.vocabulary.n_tokens else 0):
        prev_model = model
        model = _baum_welch_step(model, blocks, layout)
        delete_materialized(prev_model.emitted.rows)
    delete_materialized(blocks)
    word_emissions = model.emitted.rows.filter(col("stripe") != _HMM_PARAMS_STRIPE)
    return model._replace(emitted=model.emitted._replace(rows=word_emissions))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` for each row.

    ``score`` is the exact log10 probability of the full text under the model, regardless of length.
    ``unigram_score`` is the same under an add-one unigram baseline. A null or empty text consists
    of just the end-of-text token. Duplicate rows and null ids are scored like any other row, other
    columns are ignored, and empty input gives empty output.
    """
    vocabulary = model.vocabulary
    params = model.chain
    emission_row_type = model.emitted.row_type

    def score_block(block: pa.Table, lookups: pa.Table) -> dict:
        codes, offsets = _unpack_sequences(block["codes"], block["lengths"])
        order = np.argsort(unpack_keys(block))
        counts = _COUNT_ROW_TYPE.answered(lookups.filter(lookups["is_count"]), order)[
            :, 0
        ]
        emitted = emission_row_type.answered(
            lookups.filter(pc.invert(lookups["is_count"])), order
        )
        log_weights = np.log10(counts + 1)
        unigram_log_probs = log_weights - math.log10(vocabulary.weight)
        rare_log_probs = ~emitted.any(axis=1) * (
            log_weights - math.log10(vocabulary.rare_weight)
        )
        log_likelihoods = markov.log10_likelihoods(
            codes, offsets, params.hmm(emitted, vocabulary)
        )
        return {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_tokens": np.diff(offsets),
            "n_known": ragged.sums((counts > 0)[codes], offsets),
            "unigram_score": ragged.sums(unigram_log_probs[codes], offsets),
            "score": log_likelihoods + ragged.sums(rare_log_probs[codes], offsets),
        }

    blocks = _build_token_blocks(docs)
    n_lanes = plan_stripe_layout(blocks).n_lanes
    counts = model.counts.look_up(blocks, n_lanes).withColumn("is_count", lit(True))
    emitted = model.emitted.look_up(blocks, n_lanes).withColumn("is_count", lit(False))
    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    return map_cogroups(blocks, counts.union(emitted), ["block"], score_block, schema)


def initial_state_shares(keys: np.ndarray, n_states: int, seed: int) -> np.ndarray:
    """Return each word's initial distribution over states, from log-normal draws seeded by key."""
    seeds = combine_hashes(keys, np.uint64(seed))[:, None].repeat(2 * n_states, axis=1)
    hashes = combine_hashes(
        combine_hashes(seeds, np.arange(2 * n_states, dtype=np.uint64)), seeds
    )
    radius, angle = np.split(((hashes >> 12) + 0.5) / (1 << 52), 2, axis=1)
    weights = np.exp(np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * angle))
    return weights / weights.sum(axis=1, keepdims=True)


def _build_token_blocks(docs: DataFrame) -> DataFrame:
    """Build one row per block: its distinct token ``keys`` and its texts as indices into them."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_bytes = [], 0
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], slice_bytes)
        ):
            words = split_words(chunk["text"])
            hashes = np.append(hash_strings(words.vocabulary), END_KEY)
            codes = np.insert(words.codes, words.offsets[1:], len(hashes) - 1)
            pending.append(
                (pa.concat_arrays([chunk["doc_id"]]), words.counts + 1, hashes, codes)
            )
            n_bytes += chunk.nbytes
            if n_bytes >= 1.5 * BLOCK_BYTES:
                yield _pack_block(*zip(*pending))
                pending, n_bytes = [], 0
        if pending:
            yield _pack_block(*zip(*pending))

    slice_bytes = BLOCK_BYTES // 8
    n_tasks = docs.sparkSession.sparkContext.defaultParallelism
    n_bytes = (
        docs.select(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0
    )
    texts = select_id_and_text(docs).coalesce(
        max(math.ceil(n_bytes / BLOCK_BYTES), n_tasks)
    )
    schema = (
        "doc_ids array<long>, lengths binary, codes binary, keys binary, n_keys long"
    )
    blocks = texts.mapInArrow(encode_batches, schema)
    return materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "blocks"
    )


def _pack_block(
    doc_ids: tuple, lengths: tuple, hashes: tuple, codes: tuple
) -> pa.RecordBatch:
    """Merge several slices, each dictionary-encoded against its own ``hashes``, into one block.

    Frequent tokens get small codes, which compress well when split into byte planes. Texts are
    sorted by length so that sequences processed in lockstep finish at about the same time.
    """
    keys, key_indices = np.unique(np.concatenate(hashes), return_inverse=True)
    by_count = np.argsort(
        -np.bincount(key_indices, np.concatenate([np.bincount(x) for x in codes]))
    )
    code_maps = np.argsort(by_count).astype(np.uint32)[key_indices]
    code_maps = np.split(
        code_maps, np.cumsum([len(slice_hashes) for slice_hashes in hashes])
    )
    texts = [
        text
        for code_map, slice_codes, slice_lengths in zip(code_maps, codes, lengths)
        for text in np.split(code_map[slice_codes], np.cumsum(slice_lengths)[:-1])
    ]
    lengths = np.concatenate(lengths)
    by_length = np.argsort(lengths)
    byte_planes = (
        np.concatenate([texts[row] for row in by_length])
        .view(np.uint8)
        .reshape(-1, 4)
        .T
    )
    doc_ids = pa.concat_arrays(doc_ids).take(by_length)
    columns = {
        "doc_ids": ragged.as_lists(doc_ids, np.array([0, len(doc_ids)])),
        "lengths": [lengths[by_length].tobytes()],
        "codes": [pa.compress(byte_planes.ravel(), "zstd", asbytes=True)],
        "keys": [keys[by_count].tobytes()],
        "n_keys": [len(keys)],
    }
    return pa.record_batch(columns)


def _unpack_sequences(
    codes: pa.Array, lengths: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress one block into its token codes and each text's offset into them."""
    offsets = ragged.lengths_to_offsets(ragged.from_binary(lengths, np.int64)[0])
    content = pa.decompress(
        codes[0].as_buffer(), 4 * int(offsets[-1]), "zstd", asbytes=True
    )
    byte_planes = np.frombuffer(content, np.uint8).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view(np.uint32).ravel(), offsets


def _count_tokens(blocks: DataFrame, layout: StripeLayout) -> StripedTable:
    def count_block(
        block: pa.Array, keys: pa.Array, codes: pa.Array, lengths: pa.Array
    ) -> dict:
        keys = ragged.from_binary(keys, np.uint64)[0]
        counts = np.bincount(_unpack_sequences(codes, lengths)[0])
        order = np.argsort(keys)
        return layout.messages(block[0].as_py(), keys[order], counts[order, None])

    rows = blocks.select("block", "keys", "codes", "lengths")
    partial_counts = map_slices(
        rows, count_block, MESSAGE_SCHEMA, by="keys", slice_bytes=1
    )
    return sum_by_key(partial_counts, _COUNT_ROW_TYPE, layout, "tokens")


def _initialize_model(counts: StripedTable, n_states: int, seed: int) -> LanguageModel:
    """Initialize the model with high self-transition probabilities and random emissions."""

    def initialize_stripe(stripe: pa.Array, keys: pa.Array, values: pa.Array) -> dict:
        keys = ragged.from_binary(keys, np.uint64)[0]
        token_counts = ragged.from_binary(values, np.int64)[0]
        has_symbol = (token_counts > 1) | (keys == END_KEY)
        emitted = token_counts[has_symbol, None] * initial_state_shares(
            keys[has_symbol], n_states, seed
        )
        return {
            "stripe": stripe,
            "keys": [keys[has_symbol].tobytes()],
            "values": [emitted.astype(np.float32).tobytes()],
            "sizes": [[token_counts.sum(), len(token_counts), (~has_symbol).sum()]],
            "totals": [emitted.sum(axis=0)],
        }

    schema = f"{STRIPE_SCHEMA}, sizes array<long>, totals array<double>"
    emissions_df = materialize(
        map_slices(counts.rows, initialize_stripe, schema, by="keys", slice_bytes=1),
        "emissions",
    )
    sum_exprs = [
        array([zeroifnull(F.sum(col(name)[i])) for i in range(width)])
        for name, width in {
            "sizes": len(VocabularyStats._fields),
            "totals": n_states,
        }.items()
    ]
    sizes, totals = emissions_df.select(sum_exprs).first()
    vocabulary = VocabularyStats(*sizes)
    start = np.full(n_states, 1 / n_states)
    rare = vocabulary.n_rare * start
    params = HmmParams(
        start, 0.95 * np.eye(n_states) + 0.05 / n_states, rare, rare + totals
    )
    emitted = StripedTable(
        emissions_df, RowType(np.float32, n_states), counts.n_stripes
    )
    return LanguageModel(vocabulary, params, counts, emitted)


def _baum_welch_step(
    model: LanguageModel, blocks: DataFrame, layout: StripeLayout
) -> LanguageModel:
    """Run one Baum-Welch iteration: compute expected counts per block, then sum them by stripe."""
    vocabulary = model.vocabulary
    params = model.chain
    emission_row_type = model.emitted.row_type

    def compute_expected_counts(block: pa.Table, lookups: pa.Table) -> dict:
        block_id = block["block"][0].as_py()
        keys = unpack_keys(block)
        order = np.argsort(keys)
        emitted = emission_row_type.answered(lookups, order)
        has_symbol = emitted.any(axis=1)
        hmm = params.hmm(emitted, vocabulary, np.float32)
        counts = markov.expected_counts(
            *_unpack_sequences(block["codes"], block["lengths"]), hmm
        )
        emitted[:], symbol_indices = counts.emissions, order[has_symbol[order]]
        word_updates = layout.messages(
            block_id, keys[symbol_indices], emitted.take(symbol_indices, axis=0)
        )
        rare = ~has_symbol @ counts.emissions
        totals = counts.emissions.sum(axis=0)
        param_updates = np.vstack(
            [counts.start, counts.transitions, rare, totals], dtype=np.float32
        )
        keys = np.arange(len(param_updates), dtype=np.uint64)
        offsets = np.array([0, len(param_updates)])
        param_updates = pack(
            block_id, np.array([_HMM_PARAMS_STRIPE]), keys, param_updates, offsets
        )
        return {
            name: pa.chunked_array([word_updates[name], param_updates[name]])
            for name in word_updates
        }

    lookups = model.emitted.look_up(blocks, layout.n_lanes)
    messages = map_cogroups(
        blocks.drop("doc_ids"),
        lookups,
        ["block"],
        compute_expected_counts,
        MESSAGE_SCHEMA,
    )
    emitted = sum_by_key(messages, emission_row_type, layout, "emissions")
    param_counts = emission_row_type.values_of(
        emitted.rows.filter(col("stripe") == _HMM_PARAMS_STRIPE).toArrow()
    )
    transitions, (rare, totals) = np.split(param_counts.astype(np.float64), [-2])
    transitions = (transitions + 1) / (transitions + 1).sum(axis=1, keepdims=True)
    return model._replace(
        chain=HmmParams(transitions[0], transitions[1:], rare, totals), emitted=emitted
    )
