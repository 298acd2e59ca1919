"""Test how row-wise operators and pipeline stages handle edge-case rows and extra columns."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark import TaskContext

import corpus_pipeline
from panelworks.llm import (
    decontamination,
    frames,
    licenses,
    pieces,
    quality_rules,
    secret_scan,
)
from panelworks.llm.quality_classifier import (
    N_FEATURES,
    QualityClassifier,
    FlawScorer,
    classify_quality,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import TextGenerator, documents

ZERO_RANDOMNESS_MODEL = secret_scan.RandomnessModel(
    np.zeros((secret_scan.N_CODES,) * 2)
)
PERMISSIVE_CLASSIFIER = QualityClassifier(
    {"junk": FlawScorer(None, np.zeros(N_FEATURES))}, ()
)

OPERATORS = {
    "licenses": lambda docs, _: licenses.scan_licenses(docs),
    "secrets": lambda docs, _: secret_scan.scan_secrets(docs, ZERO_RANDOMNESS_MODEL),
    "junk_score": lambda docs, _: classify_quality(docs, PERMISSIVE_CLASSIFIER),
    "n_dup_lines": lambda docs, _: quality_rules.apply_quality_rules(docs, []),
    "token_ids": pieces.encode_pieces,
    "n_tokens": pieces.count_pieces,
}


@pytest.mark.parametrize("output", OPERATORS)
def test_operator_preserves_rows_and_overwrites_conflicting_column(
    spark, piece_model, output
):
    extra_cols = {output.upper(): ["clash"] * 4, "a.b": ["mine"] * 4}
    docs = documents(
        spark, ["MIT license", "MIT license", None, ""], [1, 1, None, 2], **extra_cols
    )
    invalid_utf8_df = docs.limit(1).selectExpr(
        "3L", "string(X'61FF62')", "'clash'", "'mine'"
    )
    result = OPERATORS[output](docs.union(invalid_utf8_df), piece_model)
    null_row, row, duplicate_row, empty_row, _ = collect_sorted_rows(
        result, "doc_id", output, "`a.b`"
    )
    assert row == duplicate_row and null_row[1:] == empty_row[1:]
    assert row[1] != "clash" and row[2] == "mine"


def test_stages_preserve_schema_and_clean_rows(spark, supplied_dir):
    generator = TextGenerator(14)
    texts = [generator.prose(200) for _ in range(20)]
    extra_cols = dict.fromkeys(
        ["lang", "kept", "secrets", "others", "a.b"], [None, *texts]
    )
    docs = documents(spark, [*texts, texts[-1]], [None, *range(19), 18], **extra_cols)
    docs = docs.selectExpr("*", "bigint(NULL) AS n_chars")
    with ThreadPoolExecutor() as pool:
        stages = [stage for _, stage in corpus_pipeline.STAGES[:-1]]
        for result in pool.map(lambda stage: stage(spark, docs, supplied_dir), stages):
            assert result.dtypes == docs.dtypes
            assert collect_sorted_rows(result) == collect_sorted_rows(docs)


def test_redact_and_encode_handle_edge_case_rows_without_length_column(
    spark, supplied_dir
):
    docs = documents(spark, ["some words", "some words", None, ""], [1, 1, None, 2])
    redacted = corpus_pipeline.redact_secrets(spark, docs, supplied_dir)
    assert collect_sorted_rows(redacted) == collect_sorted_rows(docs)
    encoded = corpus_pipeline.encode(spark, redacted, supplied_dir)
    assert collect_sorted_rows(encoded, "doc_id", "n_tokens") == [
        (None, 0),
        (1, 2),
        (1, 2),
        (2, 0),
    ]


def test_task_retry_does_not_duplicate_or_drop_index_entries(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up failure")

    docs = spark.range(30_000, numPartitions=2).selectExpr(
        "id AS doc_id", "'a b' AS text"
    )
    index = decontamination.build_index(
        docs.mapInArrow(fail_on_first_attempt, docs.schema)
    )
    indexed_ids = index.selectExpr("explode(doc_ids)")
    assert indexed_ids.count() == indexed_ids.distinct().count() == 30_000


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(
            frames.bounded_sample(
                spark.range(5000, numPartitions=n).toDF("doc_id"), 200
            )
        )
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and 150 < len(samples[0]) <= 200
