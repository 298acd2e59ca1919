"""Tests comparing distances between sources with a dense reference implementation."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelworks.llm import jobs, source_divergence, term_counts
from panelworks.llm.kernels import ragged
from panelworks.llm.kernels.accumulation import SparseRows, compute_distance_corrections
from panelworks.llm.source_divergence import (
    SmoothingConfig,
    find_distinctive_terms,
    compute_source_distances,
    build_term_profiles,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents


def assert_audit_matches_reference(spark, data_dir) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(jobs.SOURCE_DIVERGENCE_SQL).to_arrow_table()
    assert_same_rows(jobs.source_audit(spark, str(data_dir)).toArrow(), expected)
    return expected


def make_edge_case_documents() -> pa.Table:
    """Build skewed, identical and empty sources, a language with no retained terms, and edge cases."""
    gen = TextGenerator(11)
    rows = [
        ("en", "hot" if n % 3 else f"s{n % 11}", gen.prose(150)) for n in range(200)
    ]
    rows += [
        ("en", source, "The the THE of")
        for source in ("twin", "Twin", "éclair", "😀", "￮")
    ]
    rows += [
        ("en", "silent", None),
        ("en", None, gen.prose(50_000)),
        ("en", "", "a1b_c the"),
    ]
    rows += [(None, f"odd{n % 2}", text) for n, text in enumerate(EDGE_CASE_TEXTS)] * 30
    rows += [("de", "first", "der die"), ("de", "second", "das"), ("fr", "alone", "le")]
    table = pa.table(dict(zip(("lang", "source", "text"), map(list, zip(*rows)))))
    for name in ("term", "count", "share", "rank"):
        table = table.append_column(name, pa.repeat("clash", len(table)))
    return table


def test_audit_matches_reference_on_supplied_documents(spark, supplied_dir):
    assert len(assert_audit_matches_reference(spark, supplied_dir)) > 0


@pytest.mark.parametrize("in_many_tiles", [False, True])
def test_audit_matches_reference_on_edge_cases(
    spark, tmp_path, monkeypatch, in_many_tiles
):
    if in_many_tiles:
        monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", 2)
        monkeypatch.setattr(source_divergence, "STRIPE_POSTINGS", 40)
        monkeypatch.setattr(term_counts, "TASK_BYTES", 15_000)
        monkeypatch.setattr(term_counts, "PENDING_COUNTS", 0)
    pq.write_table(make_edge_case_documents(), tmp_path / "documents.parquet")
    assert_audit_matches_reference(spark, tmp_path)


def test_audit_of_empty_table_returns_no_rows(spark, tmp_path):
    pq.write_table(make_edge_case_documents()[:0], tmp_path / "documents.parquet")
    assert len(assert_audit_matches_reference(spark, tmp_path)) == 0


def test_term_profiles_match_hand_computed_values(spark):
    docs = documents(
        spark, ["a a A b rare", "b", "a"], lang=["x"] * 3, source=["p", "q", "q"]
    )
    profiles = build_term_profiles(
        docs, SmoothingConfig(min_docs=2, pseudo_count=1, scale=120)
    )
    assert collect_sorted_rows(
        profiles.postings, "source", "term", "share", "lang_share"
    ) == [
        ("p", "a", 81, 76),
        ("p", "b", 41, 46),
        ("q", "a", 61, 76),
        ("q", "b", 61, 46),
    ]
    assert collect_sorted_rows(compute_source_distances(profiles)) == [
        ("x", "p", "q", 40, 1),
        ("x", "q", "p", 40, 1),
    ]
    assert collect_sorted_rows(find_distinctive_terms(profiles)) == [
        ("x", "p", "a", 5, 1),
        ("x", "q", "b", 15, 1),
    ]


def test_shares_are_exact_when_intermediate_product_exceeds_64_bits(spark):
    count, total = 7 * 10**12 + 1, 21 * 10**12 + 4
    counts_df = spark.sql(f"SELECT {count} AS count, {total} AS total, 3L AS n_terms")
    share = counts_df.select(SmoothingConfig().share("count", "total")).first()[0]
    assert share == 1 + 10**9 * (count + 5) // (total + 15)


def test_sparse_accumulation_matches_dense_l1_distances():
    rng = np.random.default_rng(0)

    def make_random_rows(n_rows: int) -> tuple[SparseRows, np.ndarray]:
        baselines = rng.integers(1, 60, n_rows)
        mask = rng.random((n_rows, 40)) < np.linspace(0, 1, n_rows)[:, None]
        dense = baselines[:, None] + mask * rng.integers(0, 80, mask.shape)
        offsets = ragged.lengths_to_offsets(mask.sum(axis=1))
        return SparseRows(baselines, offsets, np.nonzero(mask)[1], dense[mask]), dense

    (rows, left), (peers, right) = make_random_rows(9), make_random_rows(13)
    base_dist = 40 * np.abs(rows.baselines[:, None] - peers.baselines)
    expected = np.abs(left[:, None] - right).sum(axis=2)
    assert np.array_equal(
        base_dist + list(compute_distance_corrections(rows, peers, 40)), expected
    )
