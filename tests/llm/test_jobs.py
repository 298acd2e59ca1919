"""Test each job against its brute-force reference on supplied, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from panelworks.llm import jobs
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator

JOBS = [
    corpus_pipeline.run,
    jobs.deduplicated_passages,
    jobs.near_duplicate_report,
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.license_report,
    jobs.secret_report,
    jobs.encoded_documents,
    jobs.quality_rule_report,
    jobs.token_budget,
    jobs.contamination_report,
]

# Input column names that collide with columns the operators create.
CONFLICTING_COLUMNS = "kept n_words secrets detections n_tokens digest passages others value count".split()


class Corpus(NamedTuple):
    texts: dict
    items: list
    runs: dict

    def rows(self, job) -> list[dict]:
        return self.runs[job].result()

    def by_id(self, job) -> dict[int, dict]:
        assert sorted(row["doc_id"] for row in self.rows(job)) == sorted(self.texts)
        return {row["doc_id"]: row for row in self.rows(job)}

    def assert_gives(self, job, expected: dict[int, dict]) -> None:
        for doc_id, row in self.by_id(job).items():
            assert {name: row[name] for name in expected[doc_id]} == pytest.approx(
                expected[doc_id]
            )


def make_edge_case_rows() -> tuple[list, list]:
    generator = TextGenerator(1)
    question = generator.prose(40)
    passage = generator.prose(70)
    # These credentials are fake test data.
    crafted_texts = [
        f"{generator.prose(80)} {question}",
        f"{passage} {generator.prose(60)}",
        f"{generator.prose(60)}\n{passage}",
        generator.prose(40_000),
        '😀 Token=secret: abcdefghijklmnop API_KEY\' = "0123456789abcdef01" xAKIA0123456789ABCD',
        f"{generator.prose(90)} password: hunter2hunter2 {generator.prose(90)}",
        "Not under the MIT-License; the Lesser General Public\nLicense, mit license mit licenses",
        "MIT license " * 3000,
    ]
    prose = [generator.prose(120, lang) for lang in ("en", "de") for _ in range(15)]
    items = [
        (10, question),
        (9, question),
        (9, "two words"),
        (3, None),
        (4, "?!"),
        (5, "again"),
    ]
    return [*EDGE_CASE_TEXTS, *crafted_texts, *prose, prose[0], None], items


def write_tables(data_dir, texts, benchmark_items) -> str:
    ids = [(-1) ** i * i * 10**15 for i in range(len(texts))]
    strings = pa.array(
        [None if i % 3 else "en" for i in range(len(texts))], pa.string()
    )
    documents = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
        **dict.fromkeys(["lang", "source", *CONFLICTING_COLUMNS], strings),
    }
    benchmark = {
        "item_id": pa.array([item_id for item_id, _ in benchmark_items], pa.int64()),
        "text": pa.array([text for _, text in benchmark_items], pa.string()),
    }
    flags = pa.array([(0, None)[i % 2] for i in range(len(ids))], pa.int32())
    labels = {"doc_id": documents["doc_id"], "quality": flags, "toxic": flags}
    for name, table in {
        "documents": documents,
        "benchmark": benchmark,
        "labels": labels,
    }.items():
        pq.write_table(pa.table(table), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module", params=["supplied", "odd", "empty"])
def corpus(request, spark, supplied_dir, tmp_path_factory):
    data_dir = supplied_dir
    if request.param != "supplied":
        rows = make_edge_case_rows() if request.param == "odd" else ([], [])
        data_dir = write_tables(tmp_path_factory.mktemp(request.param), *rows)
    documents = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    benchmark = pq.read_table(f"{data_dir}/benchmark.parquet").to_pydict()

    def run_job(job) -> list[dict]:
        return job(spark, data_dir).toArrow().to_pylist()

    with ThreadPoolExecutor(4) as pool:
        futures = {job: pool.submit(run_job, job) for job in JOBS}
        texts = dict(zip(documents["doc_id"], documents["text"]))
        yield Corpus(texts, list(zip(benchmark["item_id"], benchmark["text"])), futures)


def map_documents(corpus, reference_fn):
    return {doc_id: reference_fn(text) for doc_id, text in corpus.texts.items()}


def test_passage_deduplication_removes_long_repeats_and_keeps_unique_text(corpus):
    must_remove = brute_force.duplicate_ngram_words(corpus.texts, 50)
    may_remove = brute_force.duplicate_ngram_words(corpus.texts, 8)
    for doc_id, row in corpus.by_id(jobs.deduplicated_passages).items():
        removed = {
            i for x in row["passages"] for i in range(x["first_word"], x["end_word"])
        }
        words = brute_force.split_on_whitespace(corpus.texts[doc_id])
        assert must_remove[doc_id] <= removed
        assert (row["n_words"], row["n_removed_words"]) == (len(words), len(removed))
        remaining = [word for i, word in enumerate(words) if i not in removed]
        assert brute_force.split_on_whitespace(row["text"]) == remaining
        if len(may_remove[doc_id]) < 16:
            assert row["text"] == corpus.texts[doc_id]


def test_license_report(corpus):
    corpus.assert_gives(
        jobs.license_report, map_documents(corpus, brute_force.license_phrases)
    )
    for row in corpus.rows(jobs.license_report):
        labels = row["labels"].split(",")
        assert labels == sorted(set(labels))
        assert set(row["base_labels"].split(",")) <= {"", *labels}
        assert 0 <= row["score"] <= 1


def test_secret_report(corpus):
    corpus.assert_gives(
        jobs.secret_report, map_documents(corpus, brute_force.known_secrets)
    )
    for row in corpus.rows(jobs.secret_report):
        known_spans = [
            span for span in row["spans"].split(",") if not span.startswith("random")
        ]
        assert brute_force.digest(known_spans) == row["base_sha256"]


def test_quality_scores(corpus):
    for doc_id, row in corpus.by_id(jobs.quality_scores).items():
        has_words = bool(brute_force.split_on_whitespace(corpus.texts[doc_id]))
        assert row["kept"] == (
            has_words and max(row["junk_score"], row["abuse_score"]) <= 0.5
        )


def test_encoded_documents(corpus, piece_library):
    for doc_id, row in corpus.by_id(jobs.encoded_documents).items():
        assert row["token_ids"] == piece_library.encode(corpus.texts[doc_id] or "")
        assert row["n_tokens"] == len(row["token_ids"])
        assert row["lossless"]


def test_language_model_scores(corpus):
    corpus.assert_gives(
        jobs.language_model_scores, brute_force.unigram_scores(corpus.texts)
    )
    held_out = [
        row for row in corpus.rows(jobs.language_model_scores) if row["held_out"]
    ]
    assert (
        sum(row["base_score"] for row in held_out)
        <= sum(row["score"] for row in held_out)
        <= 0
    )


def test_quality_rule_report(corpus):
    corpus.assert_gives(
        jobs.quality_rule_report, map_documents(corpus, brute_force.text_counts)
    )
    assert not any(
        x["kept"] and x["base_failed"] for x in corpus.rows(jobs.quality_rule_report)
    )


def test_token_budget(corpus, piece_library):
    lengths = [len(piece_library.encode(text or "")) for text in corpus.texts.values()]
    rows = sorted(corpus.rows(jobs.token_budget), key=lambda row: row["context_limit"])
    assert [row["context_limit"] for row in rows] == list(
        range(max(lengths, default=-1) + 1)
    )
    for limit, row in enumerate(rows):
        assert row["kept_tokens"] == sum(min(length, limit) for length in lengths)
        assert row["n_docs"] == lengths.count(limit)


def test_near_duplicate_report(corpus):
    corpus.assert_gives(
        jobs.near_duplicate_report, brute_force.near_duplicates(corpus.texts, 4)
    )


def test_contamination_report(corpus):
    expected = brute_force.contamination(corpus.texts, corpus.items)
    corpus.assert_gives(jobs.contamination_report, expected)


def test_pipeline_removes_duplicates_contamination_and_secrets(corpus, piece_library):
    rows = corpus.rows(corpus_pipeline.run)
    retained_texts = {row["doc_id"]: corpus.texts[row["doc_id"]] for row in rows}
    assert len(rows) == len(retained_texts) >= len(corpus.texts) // 2
    assert all(
        row["kept"] for row in brute_force.near_duplicates(retained_texts, 5).values()
    )
    overlaps = brute_force.contamination(retained_texts, corpus.items).values()
    assert not any(overlap["contaminated"] for overlap in overlaps)
    for row in rows:
        text = piece_library.decode(row["token_ids"])
        assert brute_force.known_secrets(text) == brute_force.known_secrets("")
        assert text == retained_texts[row["doc_id"]] or "[SECRET]" in text
        assert row["n_chars"] == len(text)
