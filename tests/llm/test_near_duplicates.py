"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from panelworks.llm import atom_joins
from panelworks.llm.kernels.sketches import SimilarityConfig
from panelworks.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, documents


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Build a corpus of near-duplicate edge cases.

    Includes a large cluster near the similarity threshold, a transitive chain, templated texts,
    pairs exactly at the threshold, short texts and exact duplicates.
    """
    generator = TextGenerator(12)
    base = generator.words(150)
    chain = generator.words(500)
    template = generator.words(100)
    word_lists = [
        generator.edited(base, generator.random.randint(1, 5)) for _ in range(150)
    ]
    word_lists += [chain[start : start + 120] for start in range(0, 380, 10)]
    word_lists += [
        template + generator.words(generator.random.randint(8, 70)) for _ in range(80)
    ]
    for _ in range(30):
        unique_words = generator.edited(generator.words(204), 204)
        word_lists += [unique_words, unique_words[:164], unique_words[41:]]
    word_lists += [
        generator.words(generator.random.randint(0, 2)) for _ in range(60)
    ] + word_lists[:1] * 100
    generator.random.shuffle(word_lists)
    return dict(enumerate(map(" ".join, word_lists)))


@pytest.mark.parametrize("block_docs", [8, 1000])
def test_groups_match_brute_force_regardless_of_tile_size(spark, texts, block_docs):
    groups = find_near_duplicate_groups(
        documents(spark, list(texts.values())), block_docs=block_docs
    )
    expected = brute_force.near_duplicates(texts, 5)
    assert collect_sorted_rows(groups) == [
        (doc_id, *row.values()) for doc_id, row in expected.items()
    ]


def make_templated_docs(n_docs: int, template_words: int = 120) -> list[str]:
    """Generate documents from a shared template plus four of 60 boilerplate paragraphs.

    A few of the resulting documents are near-duplicates.
    """
    generator = TextGenerator(15)
    template = generator.words(template_words)
    paragraphs = [generator.words(20 + i // 2) for i in range(60)]
    return [
        " ".join(sum(generator.random.sample(paragraphs, 4), template))
        for _ in range(n_docs)
    ]


def test_templated_doc_groups_match_brute_force(spark):
    doc_texts = make_templated_docs(1000, template_words=180)
    shingle_ids = {}
    shingles = [brute_force.ngrams(text.split(), 5) for text in doc_texts]
    encoded = [
        [shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in doc]
        for doc in shingles
    ]
    incidence = np.array(
        [np.bincount(ids, minlength=len(shingle_ids)) > 0 for ids in encoded],
        np.float32,
    )
    overlap = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    adjacency = 5 * overlap >= 4 * (sizes + sizes[:, None] - overlap)
    components = np.arange(1000)
    while (
        (min_labels := np.where(adjacency, components, 1000).min(axis=1)) < components
    ).any():
        components = min_labels
    assert 500 < len(set(components)) < 990
    groups = find_near_duplicate_groups(documents(spark, doc_texts), block_docs=16)
    assert collect_sorted_rows(groups, "doc_id", "component_id") == list(
        enumerate(components)
    )


def test_most_candidate_tiles_are_pruned_for_templated_docs(spark):
    def count_tile_rows_per_doc(n_docs: int) -> float:
        docs = documents(spark, make_templated_docs(n_docs))
        candidate_group = docs.selectExpr(
            "0L leader", "doc_id", "doc_id component_id", "true apart"
        )
        profiles = atom_joins.build_atom_profiles(docs, SimilarityConfig())
        return (
            atom_joins.build_candidate_tiles(candidate_group, profiles, 128).count()
            / n_docs
        )

    # Tiling the entire candidate group would produce 16 and 250 rows per document, respectively.
    small_ratio, large_ratio = map(count_tile_rows_per_doc, (1000, 16_000))
    assert small_ratio < 16 / 2 and large_ratio < 250 / 10


def test_shared_doc_id_merges_groups_even_for_long_texts(spark):
    generator = TextGenerator(16)
    long = generator.words(60_000)
    short = generator.prose(50)
    texts = [
        " ".join(long),
        short,
        " ".join(generator.edited(long, 500)),
        short,
        generator.prose(50),
    ]
    groups = find_near_duplicate_groups(documents(spark, texts, [1, 2, 3, 3, 4]))
    assert collect_sorted_rows(groups, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 1),
        (4, 4),
    ]


def test_deduplication_preserves_repeated_rows_null_ids_and_blank_texts(spark):
    ids = [1, 1, 2, 2, None, 3, 4]
    texts = ["same text"] * 5 + [" ", " "]
    deduplicated_df = drop_near_duplicates(documents(spark, texts, ids, kept=texts))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (None, "same text"),
        *[(1, "same text")] * 2,
        (3, " "),
        (4, " "),
    ]


def test_lower_false_negative_rate_reduces_min_shared():
    assert (
        SimilarityConfig(miss=1e-12).min_shared
        < SimilarityConfig().min_shared
        < 0.8 * 64
    )
    assert SimilarityConfig(min_percent=100).min_shared == 64
