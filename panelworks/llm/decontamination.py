"""Detect benchmark contamination in a corpus using a positional inverted index.

The index is partitioned by document: each shard holds the postings for a few megabytes of text.
This spreads the posting lists of frequent words across all shards, lets the index be built without
a shuffle, and means a search shuffles only the posting lists of benchmark terms.
"""

import math
import uuid
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from panelworks.llm.frames import (
    select_id_and_text,
    map_groups,
    map_slices,
    materialize,
    text_or_empty,
    exclude_doc_ids,
)
from panelworks.llm.kernels import postings

SHARD_BYTES = 8 * 1024 * 1024

# Bytes of benchmark text searched per pass. The broadcast phrases are about ten times this size.
BLOCK_BYTES = 4 * 1024 * 1024

_INDEX_SCHEMA = "shard string, term string, places binary, doc_ids array<long>, doc_lengths array<long>"
_MATCHES_SCHEMA = (
    "shard string, slot int, doc_id long, item_id string, first_word long, end_word long, "
    "exact boolean"
)


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build and materialize an inverted index with one row per ``shard`` and ``term``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Each row of
    ``docs`` is identified by ``shard`` and ``slot``, so duplicate rows and null ids stay distinct.
    Null text is treated as empty. Other columns are ignored.
    """

    def build_shard(doc_ids: pa.Array, texts: pa.Array) -> dict:
        columns = postings.build_postings(doc_ids, texts)
        return columns | {"shard": pa.repeat(uuid.uuid4().hex, len(columns["term"]))}

    return materialize(
        map_slices(
            select_id_and_text(docs),
            build_shard,
            _INDEX_SCHEMA,
            slice_bytes=shard_bytes,
        ),
        "index",
    )


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the word spans ``[first_word, end_word)`` that match an n-gram of a benchmark item.

    An n-gram is ``window`` consecutive words of a benchmark ``text``, or the whole text if shorter.
    A span is either ``exact`` or contains the n-gram in order with up to ``slop`` inserted words.
    Overlapping or adjacent spans with the same item and match type are merged. Items with no words
    never match.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    n_bytes = items.select(F.sum(octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    blocks = (items.filter(block_id == i).distinct().toArrow() for i in range(n_blocks))
    return reduce(
        DataFrame.unionByName,
        [_search_index(index, block, window, slop) for block in blocks],
    )


def _search_index(
    index: DataFrame, items: pa.Table, window: int, slop: int
) -> DataFrame:
    spark = index.sparkSession
    phrases = postings.extract_phrases(
        *[column.combine_chunks() for column in items.columns], window
    )
    terms = pa.table(
        {"term": pa.concat_arrays([phrases.terms, pa.array([postings.DIRECTORY_TERM])])}
    )
    broadcast_phrases = spark.sparkContext.broadcast(tuple(phrases))

    def search_shard(shard: pa.Table) -> dict:
        spans = postings.search_phrases(
            shard, postings.Phrases(*broadcast_phrases.value), slop
        )
        return spans | {"shard": pa.repeat(shard["shard"][0], len(spans["slot"]))}

    filtered_index = index.drop("doc_lengths").join(
        broadcast(spark.createDataFrame(terms)), "term", "left_semi"
    )
    matches = materialize(
        map_groups(filtered_index, ["shard"], search_shard, _MATCHES_SCHEMA), "matches"
    )
    broadcast_phrases.unpersist()
    return matches


def compute_contamination(
    index: DataFrame, matches: DataFrame, min_percent: int = 5
) -> DataFrame:
    """Return benchmark overlap statistics, one row per indexed document.

    ``n_hit`` counts the words in an exact match and ``n_near`` those in any match. ``item_ids``
    lists the exactly matched items, sorted as strings; items with a null id count toward ``n_hit``
    but are not listed. A document is ``contaminated`` if ``n_hit`` is positive and at least
    ``min_percent`` percent of ``n_words``.
    """
    documents = index.filter(col("term") == postings.DIRECTORY_TERM).select(
        "shard",
        posexplode(arrays_zip("doc_ids", "doc_lengths")).alias("slot", "document"),
    )
    preceding_spans = (
        Window.partitionBy("shard", "slot")
        .orderBy("first_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def count_newly_covered(condition: Column) -> Column:
        end = when(condition, col("end_word"))
        return greatest(
            end - greatest("first_word", F.max(end).over(preceding_spans)), lit(0)
        )

    coverage = (
        matches.withColumn("hit", count_newly_covered(col("exact")))
        .withColumn("near", count_newly_covered(lit(True)))
        .groupBy("shard", "slot")
        .agg(
            F.sum("hit").alias("n_hit"),
            F.sum("near").alias("n_near"),
            sort_array(collect_set(when(col("exact"), col("item_id")))).alias(
                "item_ids"
            ),
        )
    )
    n_words = col("document.doc_lengths")
    n_hit = coalesce("n_hit", lit(0))
    return documents.join(coverage, ["shard", "slot"], "left").select(
        col("document.doc_ids").alias("doc_id"),
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        coalesce("n_near", lit(0)).alias("n_near"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * n_words)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop every row that shares a ``doc_id`` with a contaminated document, keeping all columns."""
    index = build_index(docs)
    report = compute_contamination(index, find_matches(index, benchmark, slop=0))
    return exclude_doc_ids(docs, report.filter("contaminated"))
