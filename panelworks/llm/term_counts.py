"""Per-source counts of the terms that are common in each language.

Even after deduplication, a source's terms in one slice of text amount to a third of its words,
too many to shuffle as individual rows. They are first shuffled in packed form, hashed by term into
a fixed number of buckets, and aggregated incrementally as they arrive. Larger inputs use more salt
values per bucket, which also mitigates skew from frequent terms. Only the partial aggregates of
the salted partitions are expanded into rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from panelworks.llm.frames import map_slices
from panelworks.llm.kernels import ragged
from panelworks.llm.kernels.words import (
    ALPHA_WORD_PATTERN,
    hash_strings,
    iter_slices,
    split_words,
)

N_BUCKETS = 32

# Bytes of input text per merge task, and the number of counts to buffer before aggregating.
TASK_BYTES = 32 * 1024 * 1024
PENDING_COUNTS = 250_000

_KEY_COLUMNS = ["lang", "source", "term"]
_PACKED_SCHEMA = (
    "lang string, source string, bucket int, terms binary, counts binary, n_docs binary"
)
_COUNTS_SCHEMA = "lang string, source string, term string, count long, n_docs long"


def count_terms(rows: DataFrame, min_docs: int) -> DataFrame:
    """Return each ``term``'s ``count`` by ``lang`` and ``source``, and its total ``lang_count``.

    ``rows`` must have non-null ``lang``, ``source`` and ``text`` columns. A term is dropped from a
    language if it appears in fewer than ``min_docs`` of that language's rows.
    """
    n_bytes = rows.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_salts = n_bytes // (N_BUCKETS * TASK_BYTES) + 1
    term_window = Window.partitionBy("lang", "term")
    partition_id = pmod(F.hash("terms"), lit(n_salts)) * N_BUCKETS + col("bucket")
    return (
        map_slices(rows.select("lang", "source", "text"), _pack, _PACKED_SCHEMA)
        .repartitionById(n_salts * N_BUCKETS, partition_id)
        .mapInArrow(_merge, _COUNTS_SCHEMA)
        .repartition("lang", "term")
        .groupBy(_KEY_COLUMNS)
        .agg(F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs"))
        .withColumns(
            {
                f"lang_{name}": F.sum(name).over(term_window)
                for name in ("count", "n_docs")
            }
        )
        .filter(col("lang_n_docs") >= min_docs)
        .select(*_KEY_COLUMNS, "count", "lang_count")
    )


def _pack(langs: pa.Array, sources: pa.Array, texts: pa.Array) -> dict:
    lang_codes, source_codes = (
        x.dictionary_encode().indices.to_numpy() for x in (langs, sources)
    )
    group_keys = lang_codes.astype(np.int64) << 32 | source_codes
    _, first_rows, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    words = split_words(texts, ALPHA_WORD_PATTERN)
    buckets = hash_strings(words.vocabulary) % N_BUCKETS
    bucket_order = np.argsort(buckets)
    term_ranks = np.empty_like(bucket_order)
    term_ranks[bucket_order] = np.arange(len(term_ranks))

    # A slice has at most 2**15 rows, so one 64-bit key can sort by group, bucket, term and row.
    row_indices = words.rows
    keys = np.sort(
        group_ids[row_indices] << 47 | term_ranks[words.codes] << 16 | row_indices
    )
    term_starts = np.flatnonzero(ragged.run_start_mask(keys >> 16))
    term_offsets = np.append(term_starts, len(keys))
    group_ids = keys[term_starts] >> 47
    term_ids = bucket_order[keys[term_starts] >> 16 & 0x7FFFFFFF]

    bucket_starts = np.flatnonzero(ragged.run_start_mask(group_ids, buckets[term_ids]))
    bucket_offsets = np.append(bucket_starts, len(term_ids))
    return {
        "lang": langs.take(first_rows[group_ids[bucket_starts]]),
        "source": sources.take(first_rows[group_ids[bucket_starts]]),
        "bucket": buckets[term_ids[bucket_starts]],
        "terms": pc.binary_join(
            ragged.as_lists(words.vocabulary.take(term_ids), bucket_offsets), " "
        ),
        "counts": ragged.as_binary(
            np.diff(term_offsets).astype(np.int32), bucket_offsets
        ),
        "n_docs": ragged.as_binary(
            ragged.sums(ragged.run_start_mask(keys), term_offsets).astype(np.int32),
            bucket_offsets,
        ),
    }


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = []
    for packed_batch in (
        batch[part] for batch in batches for part in iter_slices(batch["terms"])
    ):
        tables.append(_unpack_counts(packed_batch))
        if sum(map(len, tables[1:])) > max(len(tables[0]), PENDING_COUNTS):
            tables = [_summed(tables)]
    if tables:
        yield from _summed(tables).combine_chunks().to_batches()


def _unpack_counts(packed_batch: pa.RecordBatch) -> pa.Table:
    counts, offsets = ragged.from_binary(packed_batch["counts"], np.int32)
    parent_indices = ragged.parent_indices(offsets)
    return pa.table(
        {
            "lang": packed_batch["lang"].take(parent_indices),
            "source": packed_batch["source"].take(parent_indices),
            "term": pc.split_pattern(packed_batch["terms"], b" ")
            .flatten()
            .cast(pa.string()),
            "count": counts.astype(np.int64),
            "n_docs": ragged.from_binary(packed_batch["n_docs"], np.int32)[0].astype(
                np.int64
            ),
        }
    )


def _summed(tables: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(tables).group_by(_KEY_COLUMNS, use_threads=False)
    sums = groups.aggregate([("count", "sum"), ("n_docs", "sum")])
    return sums.rename_columns({"count_sum": "count", "n_docs_sum": "n_docs"})
