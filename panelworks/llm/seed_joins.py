"""Skew-tolerant joins on the seeds of all documents, in linear time regardless of seed frequency.

Seeds are several times the size of their texts, so they are shuffled in packed form: one row per
sender and destination, with an array for each column. Each sender first combines its keys map-side.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from panelworks.llm.frames import map_groups, map_slices, materialize
from panelworks.llm.kernels import chains, ragged
from panelworks.llm.kernels.chains import Matching
from panelworks.llm.kernels.words import combine_hashes

ColumnArrays = dict[str, np.ndarray]
SelectionPredicate = Callable[[np.ndarray], np.ndarray]

# Target seeds per bucket (for comparison) and per shard (for pairing). Shards hold whole segments.
BUCKET_SEEDS = 600_000
SHARD_SEEDS, SEGMENT_WORDS = 32_768, 4_096

# A k-mer with more occurrences than this in one slice of texts is kept without being compared.
HOT_KEY_THRESHOLD = 16

SEED_FIELDS = {"kmer": "long", "doc_id": "long", "start": "int", "state": "byte"}
_SOURCE_FIELDS = {"key": "long", "source_id": "long", "left": "int", "right": "int"}
_SHARDED_SOURCE_FIELDS = _SOURCE_FIELDS | {"shard": "int"}
_MATCH_FIELDS = {
    "doc_id": "long",
    "source_id": "long",
    "start": "int",
    "source_start": "int",
    "length": "int",
}
_DTYPES = {"long": np.int64, "int": np.int32, "byte": np.int8}


def shared_seeds(
    rows: DataFrame,
    extract_seeds: Callable[..., ColumnArrays],
    fields: dict[str, str],
    n_seeds: int,
    max_passes: int = 1,
    packed: bool = False,
) -> DataFrame:
    """Return all occurrences of k-mers that recur in a later document and are not ``COVERED`` there.

    The result may include other seeds too. ``extract_seeds`` takes a predicate that selects the
    current pass's k-mers and a slice of ``rows``, and returns the columns in ``fields``, about
    ``n_seeds`` seeds in total. These are shuffled in up to ``max_passes`` passes, each of which
    frees its shuffle files. Hot k-mers are salted: one representative occurrence goes to the
    k-mer's own bucket, and the rest are spread across all buckets. The result has one row per seed
    or, if ``packed``, one row per bucket.
    """
    n_passes = min(max_passes, n_seeds // BUCKET_SEEDS + 1)
    shuffle_fields = fields | {"crowded": "byte"}
    n_buckets = n_seeds // (n_passes * BUCKET_SEEDS) + 1

    def partition_seeds(pass_idx: int, *columns: pa.Array) -> dict:
        seeds = extract_seeds(
            lambda kmers: (kmers >> 8).astype(np.uint8) % n_passes == pass_idx, *columns
        )
        seeds = _take_rows(seeds, np.argsort(seeds["kmer"]))
        buckets = _bucket(seeds["kmer"], n_buckets)
        is_run_start = ragged.run_start_mask(seeds["kmer"])
        seeds["crowded"] = _run_lengths(is_run_start) > HOT_KEY_THRESHOLD
        salted_idx = np.flatnonzero(seeds["crowded"] & ~is_run_start)
        buckets[salted_idx] = (
            buckets[salted_idx] + seeds["doc_id"][salted_idx] + salted_idx
        ) % n_buckets
        return _pack(buckets, seeds, shuffle_fields)

    def filter_shared_seeds(bucket: pa.Table) -> dict:
        seeds = _unpack_columns(bucket, shuffle_fields)
        order = np.argsort(seeds["kmer"])
        is_repeated = _run_lengths(ragged.run_start_mask(seeds["kmer"][order])) > 1
        seeds = _take_rows(seeds, order[is_repeated | (seeds["crowded"][order] > 0)])
        is_run_start = ragged.run_start_mask(seeds["kmer"])
        run_starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1
        is_later = (
            seeds["doc_id"] > np.minimum.reduceat(seeds["doc_id"], run_starts)[run_ids]
        )
        needs_match = is_later & (seeds["state"] != chains.COVERED) | (
            seeds.pop("crowded") > 0
        )
        seeds = _take_rows(
            seeds, np.logical_or.reduceat(needs_match, run_starts)[run_ids]
        )
        return _pack(np.zeros_like(seeds["kmer"]), seeds, fields) if packed else seeds

    def run_pass(pass_idx: int) -> DataFrame:
        packed_seeds = map_slices(
            rows,
            partial(partition_seeds, pass_idx),
            _build_packed_schema(shuffle_fields),
            by="words",
        )
        schema = _build_packed_schema(fields) if packed else _build_schema(fields)
        return materialize(
            map_groups(packed_seeds, ["to"], filter_shared_seeds, schema),
            "shared-seeds",
        )

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def match_seed_pairs(seeds: DataFrame, matching: Matching) -> DataFrame:
    """Return the matching word runs that link each pair of nearby packed seeds to its source.

    The source is the earliest document that contains the pair. A single short seed is weak
    evidence: its earliest document may contain it by chance, or quote only part of the passage.
    Two seeds up to ``min_words`` apart point to a document that contains the whole span. Every
    such pair is looked up if either seed is ``OPEN``. Each shard emits one candidate source per
    distinct pair, and receives an override only if another shard has an earlier source.
    """
    n_seeds = seeds.agg(F.sum(octet_length("state"))).first()[0] or 0
    n_shards = n_seeds // SHARD_SEEDS + 1

    def assign_shards(*columns: pa.Array) -> dict:
        """Shard seeds by segment, replicating early ones for pairs that start in the previous segment."""
        local_seeds = _unpack_columns(
            pa.table(list(columns), list(SEED_FIELDS)), SEED_FIELDS
        )
        last_segment = local_seeds["start"] // SEGMENT_WORDS
        first_segment = (
            np.maximum(local_seeds["start"] - matching.min_words, 0) // SEGMENT_WORDS
        )
        local_seeds = _take_rows(
            local_seeds,
            np.repeat(np.arange(len(last_segment)), last_segment - first_segment + 1),
        )
        segments = ragged.concat_ranges(
            first_segment, last_segment - first_segment + 1
        ).view(np.uint64)
        shard_keys = combine_hashes(
            local_seeds["doc_id"].view(np.uint64), segments
        ).view(np.int64)
        return _pack(_bucket(shard_keys, n_shards), local_seeds, SEED_FIELDS)

    def build_shard_pairs(
        shard: pa.Table,
    ) -> tuple[ColumnArrays, ColumnArrays, ColumnArrays]:
        local_seeds = _unpack_columns(shard, SEED_FIELDS)
        local_seeds = _take_rows(
            local_seeds,
            np.lexsort(
                (local_seeds["kmer"], local_seeds["start"], local_seeds["doc_id"])
            ),
        )
        local_seeds = _take_rows(
            local_seeds,
            ragged.run_start_mask(
                local_seeds["doc_id"], local_seeds["start"], local_seeds["kmer"]
            ),
        )
        left, right, keys = chains.build_seed_pairs(
            local_seeds["doc_id"], local_seeds["start"], local_seeds["kmer"], matching
        )
        order = np.argsort(keys)
        key_idx = np.empty(len(keys), np.int32)
        is_run_start = ragged.run_start_mask(keys[order])
        first_idx = np.minimum.reduceat(order, np.flatnonzero(is_run_start))
        key_idx[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
        sources = {
            "key": keys[first_idx],
            "source_id": local_seeds["doc_id"][left[first_idx]],
            "left": local_seeds["start"][left[first_idx]],
            "right": local_seeds["start"][right[first_idx]],
        }
        return local_seeds, {"left": left, "right": right, "key_no": key_idx}, sources

    def emit_candidates(shard: pa.Table) -> dict:
        _, _, sources = build_shard_pairs(shard)
        sources["shard"] = np.full(len(sources["key"]), shard["to"][0].as_py())
        return _pack(_bucket(sources["key"], n_shards), sources, _SHARDED_SOURCE_FIELDS)

    def resolve_conflicts(bucket: pa.Table) -> dict:
        candidates = _unpack_columns(bucket, _SHARDED_SOURCE_FIELDS)
        order = np.argsort(candidates["key"])
        candidates = _take_rows(
            candidates,
            order[_run_lengths(ragged.run_start_mask(candidates["key"][order])) > 1],
        )
        candidates = _take_rows(
            candidates,
            np.lexsort([candidates[name] for name in reversed(_SOURCE_FIELDS)]),
        )
        is_run_start = ragged.run_start_mask(candidates["key"])
        earliest_idx = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
        return _pack(
            candidates["shard"][~is_run_start],
            _take_rows(candidates, earliest_idx[~is_run_start]),
            _SOURCE_FIELDS,
        )

    def match_shard(shard: pa.Table, overrides: pa.Table) -> pa.Table:
        (local_seeds, pairs, sources), earlier_sources = build_shard_pairs(
            shard
        ), _unpack_columns(overrides, _SOURCE_FIELDS)
        override_idx = np.searchsorted(sources["key"], earlier_sources["key"])
        for name, column in earlier_sources.items():
            sources[name][override_idx] = column
        is_open = local_seeds["state"] == chains.OPEN
        is_later = (
            local_seeds["doc_id"][pairs["left"]] > sources["source_id"][pairs["key_no"]]
        )
        pairs = _take_rows(
            pairs, is_later & (is_open[pairs["left"]] | is_open[pairs["right"]])
        )
        matches = _build_matches(
            local_seeds,
            pairs,
            _take_rows(sources, pairs["key_no"]),
            matching.seed_words,
        )
        return pa.table(
            {
                name: matches[name].astype(_DTYPES[sql_type])
                for name, sql_type in _MATCH_FIELDS.items()
            }
        )

    sharded = materialize(
        map_slices(
            seeds.select(*SEED_FIELDS),
            assign_shards,
            _build_packed_schema(SEED_FIELDS),
            "state",
        ),
        "shards",
    )
    candidates = map_groups(
        sharded, ["to"], emit_candidates, _build_packed_schema(_SHARDED_SOURCE_FIELDS)
    )
    overrides = materialize(
        map_groups(
            candidates, ["to"], resolve_conflicts, _build_packed_schema(_SOURCE_FIELDS)
        ),
        "holders",
    )
    return (
        sharded.groupBy("to")
        .cogroup(overrides.groupBy("to"))
        .applyInArrow(match_shard, _build_schema(_MATCH_FIELDS))
    )


def _build_matches(
    seeds: ColumnArrays, pairs: ColumnArrays, sources: ColumnArrays, seed_words: int
) -> ColumnArrays:
    """Align both seeds of each pair with their source positions, and merge contiguous matches."""
    seed_idx = np.append(pairs["left"], pairs["right"])
    if not len(seed_idx):
        return dict.fromkeys(_MATCH_FIELDS, seed_idx)
    doc_ids, doc_idx = np.unique(seeds["doc_id"], return_inverse=True)
    encoded_sources = pa.array(sources["source_id"]).dictionary_encode()
    source_ids = encoded_sources.dictionary.to_numpy()
    source_idx = encoded_sources.indices.to_numpy()
    anchors = [
        seed_idx,
        np.tile(source_idx, 2),
        np.append(sources["left"], sources["right"]),
    ]
    anchors = pa.table(anchors, ["place", "source_no", "source_start"])
    distinct_anchors = anchors.group_by(
        anchors.column_names, use_threads=False
    ).aggregate([])
    seed_idx, source_idx, source_starts = (
        column.to_numpy() for column in distinct_anchors.columns
    )
    runs, doc_pair_keys = chains.merge_seeds(
        doc_idx[seed_idx] << 32 | source_idx,
        seeds["start"][seed_idx],
        source_starts,
        np.full(len(seed_idx), seed_words),
    )
    return dict(
        zip(
            _MATCH_FIELDS,
            (
                doc_ids[doc_pair_keys >> 32],
                source_ids[doc_pair_keys & 0xFFFFFFFF],
                *runs.T,
            ),
        )
    )


def _bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition hashes into equal-width buckets, so sorted keys are also sorted by bucket."""
    return ((keys >> 32) + (1 << 31)) * n_buckets >> 32


def _run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    lengths = np.diff(np.append(np.flatnonzero(is_run_start), len(is_run_start)))
    return np.repeat(lengths, lengths)


def _take_rows(columns: ColumnArrays, rows: np.ndarray) -> ColumnArrays:
    return {name: column[rows] for name, column in columns.items()}


def _pack(
    destinations: np.ndarray, columns: ColumnArrays, fields: dict[str, str]
) -> dict:
    order = np.argsort(destinations, kind="stable")
    run_starts = np.flatnonzero(ragged.run_start_mask(destinations[order]))
    offsets = np.append(run_starts, len(order))
    return {"to": destinations[order[run_starts]].astype(np.int64)} | {
        name: ragged.as_binary(
            columns[name][order].astype(_DTYPES[sql_type], copy=False), offsets
        )
        for name, sql_type in fields.items()
    }


def _unpack_columns(rows: pa.Table, fields: dict[str, str]) -> ColumnArrays:
    return {
        name: ragged.from_binary(rows[name], _DTYPES[sql_type])[0]
        for name, sql_type in fields.items()
    }


def _build_schema(fields: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in fields.items())


def _build_packed_schema(fields: dict[str, str]) -> str:
    return _build_schema({"to": "long"} | dict.fromkeys(fields, "binary"))
