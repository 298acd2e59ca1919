"""A quality classifier trained with weak supervision.

For each flaw (junk, abuse), heuristic labellers vote on every document, a label model converts the
votes into soft labels, and those labels train a linear scorer on hashed features. The features
include the words themselves, so the scorer can learn signals that no heuristic covers.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, spark_partition_id

from panelworks.llm import frames
from panelworks.llm.kernels import logistic, ragged
from panelworks.llm.kernels.logistic import SparseRows, Sums
from panelworks.llm.kernels.words import hash_strings, iter_slices
from panelworks.llm.label_model import LabelModel, fit_label_model
from panelworks.llm.labellers import (
    ABUSE_LABELLERS,
    JUNK_LABELLERS,
    MAX_MEASURED_BYTES,
    Labeller,
    SurfaceFeatures,
    measure,
)
from panelworks.workspace import run_concurrently

LabellersByFlaw = Mapping[str, Sequence[Labeller]]

DEFAULT_FLAW_LABELLERS: LabellersByFlaw = {
    "junk": JUNK_LABELLERS,
    "abuse": ABUSE_LABELLERS,
}

# Feature layout: the intercept, then the one-hot bins of each measure, then the word hash buckets.
BANDS_PER_MEASURE = 40
FIRST_WORD_FEATURE = 1 << 10
N_FEATURES = 1 << 15

# Target bytes of text per training shard, and the maximum number of tasks that process the shards.
SHARD_BYTES = 6 * 1024 * 1024
N_TRAINING_TASKS = 32

# Partial sums are merged in stripes: the number of sums per stripe, and the number of merge tasks.
_STRIPE_SUMS, _MERGING_TASKS = 1 << 14, 4

# Every training pass reads all entries, so runs with the same row and value are run-length encoded.
_SPARSE_FIELD_DTYPES = {
    "rows": np.int32,
    "values": np.float64,
    "lengths": np.int32,
    "columns": np.uint16,
}
_BLOCK_SUMS_OFFSET = 1 + 2 * N_FEATURES
_N_SUMS = _BLOCK_SUMS_OFFSET + FIRST_WORD_FEATURE**2


class FlawScorer(NamedTuple):
    """The label model for one flaw and the linear model trained on its posteriors."""

    label_model: LabelModel
    weights: np.ndarray


class QualityClassifier(NamedTuple):
    scorers: dict[str, FlawScorer]
    abusive_words: Sequence[str]


def fit_quality_classifier(
    docs: DataFrame,
    abusive_words: Sequence[str] = (),
    flaws: LabellersByFlaw = DEFAULT_FLAW_LABELLERS,
    max_training_docs: int = 10_000,
    penalty: float = 0.3,
) -> QualityClassifier:
    """Fit a scorer for each flaw. ``abusive_words`` extends the labellers' English word lists.

    Labeller accuracies are estimated from the votes on all documents; only a count per vote pattern
    is collected to the driver. Each scorer is a single model with an L2 ``penalty``, fitted on the
    full text of at most ``max_training_docs`` documents by summing gradients across shards.
    Duplicate rows are each counted. With no votes, as for empty input, a scorer predicts 0.5 and
    rejects nothing.
    """
    texts = frames.select_id_and_text(docs)
    label_models = _fit_label_models(texts, flaws, abusive_words)

    def featurize_and_label(texts: pa.Array, row_offset: int) -> dict[str, np.ndarray]:
        surface = measure(texts, abusive_words)
        columns = _run_length_encode_features(_extract_features(surface))
        columns["rows"] += row_offset
        for name, labellers in flaws.items():
            votes = _votes(surface, labellers)
            posteriors = label_models[name].posterior(votes)
            columns[f"{name}_labels"] = np.where(votes.any(axis=1), posteriors, np.nan)
        return columns

    def build_examples(shard: pa.Table) -> dict:
        texts = shard["text"].combine_chunks()
        batches = [
            featurize_and_label(texts[rows], rows.start)
            for rows in iter_slices(texts, MAX_MEASURED_BYTES)
        ]
        return {
            name: [b"".join(batch[name] for batch in batches)] for name in batches[0]
        }

    sample = frames.materialize(
        frames.bounded_sample(texts, max_training_docs), "sample"
    )
    n_bytes = sample.select(F.sum(octet_length("text"))).first()[0] or 1
    shard_id = pmod(F.hash("doc_id"), lit(math.ceil(n_bytes / SHARD_BYTES)))
    schema = ", ".join(
        f"`{column}` binary"
        for column in [*_SPARSE_FIELD_DTYPES, *(f"{name}_labels" for name in flaws)]
    )
    shards = frames.map_groups(
        sample.withColumn("shard", shard_id), ["shard"], build_examples, schema
    )
    shards = frames.materialize(shards, "examples").coalesce(N_TRAINING_TASKS)

    def fit_scorer(name: str) -> FlawScorer:
        compute_sums = partial(
            _summed, shards.select(*_SPARSE_FIELD_DTYPES, f"{name}_labels")
        )
        return FlawScorer(
            label_models[name], logistic.fit(compute_sums, N_FEATURES, penalty)
        )

    scorers = run_concurrently(
        docs.sparkSession, *[partial(fit_scorer, name) for name in flaws]
    )
    return QualityClassifier(dict(zip(flaws, scorers)), abusive_words)


def classify_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add a ``<flaw>_score`` probability per flaw, and ``kept`` (no score exceeds ``threshold``).

    A text with no words, including null, is scored but never kept. Rows are scored independently
    without a shuffle, so duplicate rows and null ids pass through, long texts are never truncated,
    and empty input produces empty output. Input columns with the same names as the added columns
    are overwritten.
    """

    def score_batch(texts: pa.Array) -> dict:
        surface = measure(texts, classifier.abusive_words)
        features = _extract_features(surface)
        scores = {
            f"{name}_score": logistic.probabilities(features, scorer.weights)
            for name, scorer in classifier.scorers.items()
        }
        within_threshold = np.all(
            [score <= threshold for score in scores.values()], axis=0
        )
        return scores | {"kept": within_threshold & (surface.n_words > 0)}

    schema = (
        "".join(f"{name}_score double, " for name in classifier.scorers)
        + "kept boolean"
    )
    return frames.with_kernel_columns(
        docs,
        score_batch,
        schema,
        frames.text_or_empty(),
        slice_bytes=MAX_MEASURED_BYTES,
    )


def _summed(shards: DataFrame, weights: np.ndarray) -> Sums:
    """Run one training pass over the shards, merging per-task sums by stripe before collecting.

    The driver receives each nonzero sum once, in small rows, regardless of the number of tasks.
    The Hessian block is truncated after the last observed feature, since the rest is all zeros.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, dtypes = np.zeros(_N_SUMS), [*_SPARSE_FIELD_DTYPES.values(), np.float64]
        for shard in (row for batch in batches for row in zip(*batch.columns)):
            buffers = [value.as_buffer() for value in shard]
            rows, values, lengths, columns, labels = map(np.frombuffer, buffers, dtypes)
            coo_arrays = (
                rows.astype(int).repeat(lengths),
                columns.astype(int),
                values.repeat(lengths),
            )
            features = SparseRows(*coo_arrays, (len(labels), N_FEATURES))
            total += logistic.compute_shard_sums(
                features, labels, weights, FIRST_WORD_FEATURE
            ).flat()
        indices = np.flatnonzero(total).astype(np.int32)
        stripes, starts = np.unique(indices // _STRIPE_SUMS, return_index=True)
        indices_by_stripe = np.split(indices, starts)[1:]
        packed = [x.tobytes() for x in indices_by_stripe], [
            total[x].tobytes() for x in indices_by_stripe
        ]
        if indices_by_stripe:
            yield pa.record_batch([stripes, *packed], ["stripe", "places", "sums"])

    def merge_stripe(stripe: pa.Table) -> dict:
        offset = stripe["stripe"][0].as_py() * _STRIPE_SUMS
        total = np.zeros(_STRIPE_SUMS)
        for row in stripe.sort_by("task").to_pylist():
            total[np.frombuffer(row["places"], np.int32) - offset] += np.frombuffer(
                row["sums"]
            )
        indices = np.flatnonzero(total).astype(np.int32)
        return {
            "places": [(offset + indices).tobytes()],
            "sums": [total[indices].tobytes()],
        }

    schema = "places binary, sums binary"
    partial_sums = shards.mapInArrow(sum_partition, f"stripe int, {schema}")
    partial_sums = partial_sums.withColumn("task", spark_partition_id())
    stripes = partial_sums.repartitionById(_MERGING_TASKS, "stripe")
    with frames.releasing_shuffles(shards.sparkSession):
        merged_rows = frames.map_groups(
            stripes, ["stripe"], merge_stripe, schema
        ).collect()
    indices_by_stripe = [np.frombuffer(row.places, np.int32) for row in merged_rows]
    max_index = max(
        (int(indices.max(initial=0)) for indices in indices_by_stripe), default=0
    )
    block_size = max(max_index - _BLOCK_SUMS_OFFSET, 0) // FIRST_WORD_FEATURE + 1
    total = np.zeros(_BLOCK_SUMS_OFFSET + block_size**2)
    for indices, row in zip(indices_by_stripe, merged_rows):
        block_row = np.maximum(indices - _BLOCK_SUMS_OFFSET, 0) // FIRST_WORD_FEATURE
        total[indices - block_row * (FIRST_WORD_FEATURE - block_size)] += np.frombuffer(
            row.sums
        )
    return Sums.from_flat(total, N_FEATURES, block_size)


def _run_length_encode_features(features: SparseRows) -> dict[str, np.ndarray]:
    rows, columns, values, _ = features
    starts = np.flatnonzero(ragged.run_start_mask(rows, values))
    arrays = rows[starts], values[starts], np.diff(starts, append=len(rows)), columns
    return {
        name: array.astype(dtype)
        for array, (name, dtype) in zip(arrays, _SPARSE_FIELD_DTYPES.items())
    }


def _votes(surface: SurfaceFeatures, labellers: Sequence[Labeller]) -> np.ndarray:
    return np.column_stack([labeller.vote(surface) for labeller in labellers])


def _fit_label_models(
    texts: DataFrame, flaws: LabellersByFlaw, abusive_words: Sequence[str]
) -> dict[str, LabelModel]:
    def count_vote_patterns(texts: pa.Array) -> dict:
        surface = measure(texts, abusive_words)
        columns = {"flaw": [], "votes": [], "n": []}
        for name, labellers in flaws.items():
            patterns, counts = np.unique(
                _votes(surface, labellers), axis=0, return_counts=True
            )
            columns["flaw"] += [name] * len(counts)
            columns["votes"] += patterns.tolist()
            columns["n"] += counts.tolist()
        return columns

    schema = "flaw string, votes array<int>, n long"
    partial_counts = frames.map_slices(
        texts.select("text"),
        count_vote_patterns,
        schema,
        slice_bytes=MAX_MEASURED_BYTES,
    )
    pattern_counts = sorted(
        partial_counts.groupBy("flaw", "votes").agg(F.sum("n").alias("n")).collect()
    )

    def fit(name: str) -> LabelModel:
        flaw_rows = [row for row in pattern_counts if row.flaw == name]
        patterns = np.array([row.votes for row in flaw_rows]).reshape(
            -1, len(flaws[name])
        )
        return fit_label_model(patterns, np.array([row.n for row in flaw_rows]))

    return {name: fit(name) for name in flaws}


def _extract_features(surface: SurfaceFeatures) -> SparseRows:
    """Encode each text as L2-normalized hashed distinct words plus a half-step log2 bin per measure."""
    n_texts = len(surface.n_words)
    measures = np.column_stack(list(surface.measures.values()))
    bins = np.minimum(2 * np.log2(1024 * measures + 1), BANDS_PER_MEASURE - 1).astype(
        np.int64
    )
    one_hot_indices = np.pad(
        1 + bins + BANDS_PER_MEASURE * np.arange(bins.shape[1]), ((0, 0), (1, 0))
    )
    buckets = hash_strings(surface.vocabulary) % (N_FEATURES - FIRST_WORD_FEATURE)
    return SparseRows(
        np.append(
            np.repeat(np.arange(n_texts), one_hot_indices.shape[1]), surface.rows
        ),
        np.append(
            one_hot_indices,
            FIRST_WORD_FEATURE + buckets.astype(np.int64)[surface.entries],
        ),
        np.append(
            np.ones(one_hot_indices.size),
            np.bincount(surface.rows)[surface.rows] ** -0.5,
        ),
        (n_texts, N_FEATURES),
    )
