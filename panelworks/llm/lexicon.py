"""Mine a lexicon for the heuristic labellers from human-flagged documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, log, try_divide

from panelworks.llm.frames import (
    bounded_sample,
    select_id_and_text,
    map_slices,
    materialize,
)
from panelworks.llm.kernels.words import split_words, window_hashes
from panelworks.llm.labellers import MAX_MEASURED_BYTES, normalize_vocabulary


def mine_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    flag: str = "toxic",
    max_labelled_docs: int = 20_000,
    min_share: float = 0.6,
    min_evidence: float = 9.0,
) -> list[str]:
    """Return words that occur mostly in documents where ``flag`` is 1, strongest evidence first.

    Occurrences are deduplicated by context (the previous and next word), so copies of a flagged
    text add no evidence. A word qualifies if at least ``min_share`` of its occurrences are in
    flagged texts and its log-likelihood ratio against the base rate over all words is at least
    ``min_evidence``. At most ``max_labelled_docs`` labels are sampled; their full texts are used
    and every qualifying word is returned. Null labels are ignored, and the result is empty if there
    are no labels.
    """

    def extract_contexts(flags: pa.Array, texts: pa.Array) -> dict:
        words = split_words(texts)
        context_hashes = window_hashes(np.pad(words.hashes(), (1, 0)), 3)[:-1]
        interior = np.flatnonzero(
            (words.room() > 1) & (words.room() < words.counts[words.rows])
        )
        return {
            "word": normalize_vocabulary(words).take(words.codes[interior]),
            "context": (context_hashes[interior] >> np.uint64(52)).astype(np.int32),
            "flagged": flags.take(words.rows[interior]),
        }

    flags = labels.select(
        "doc_id", (col(flag) == 1).cast("int").alias("flagged")
    ).dropna()
    flags = bounded_sample(flags.distinct(), max_labelled_docs)
    labelled_docs = (
        select_id_and_text(docs)
        .join(broadcast(flags), "doc_id")
        .select("flagged", "text")
    )
    schema = "word string, context int, flagged int"
    occurrences = map_slices(
        labelled_docs, extract_contexts, schema, slice_bytes=MAX_MEASURED_BYTES
    ).distinct()
    counts = occurrences.groupBy("word").agg(
        F.sum("flagged").alias("hits"), count("*").alias("uses")
    )
    counts = materialize(counts, "lexicon")

    base_rate = counts.select(try_divide(F.sum("hits"), F.sum("uses"))).first()[0]
    if not base_rate or base_rate == 1:
        return []
    flagged_rate = col("hits") / col("uses")
    unflagged_term = coalesce(
        (1 - flagged_rate) * log((1 - flagged_rate) / (1 - base_rate)), lit(0.0)
    )
    log_likelihood_ratio = col("uses") * (
        flagged_rate * log(flagged_rate / base_rate) + unflagged_term
    )
    significant_words = counts.filter(
        (flagged_rate >= max(min_share, base_rate))
        & (log_likelihood_ratio >= min_evidence)
    )
    return [
        row.word
        for row in significant_words.orderBy(
            log_likelihood_ratio.desc(), "word"
        ).collect()
    ]
