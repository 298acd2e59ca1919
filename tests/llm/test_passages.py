"""Tests for seed matching, chaining and alignment in duplicate passage detection."""

from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelworks.llm import seed_joins
from panelworks.llm.kernels import chains
from panelworks.llm.passages import find_duplicate_passages, remove_duplicate_passages
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, documents

token_lists = st.lists(st.integers(0, 2), max_size=9)
places = st.integers(0, 60)
matches = st.lists(
    st.tuples(places, places, st.integers(1, 12)), min_size=1, max_size=15
)


@given(token_lists, token_lists, st.integers(0, 9))
def test_edit_distance(a, b, limit):
    expected = brute_force.levenshtein(a, b)
    assert chains.edit_distance(a, b, limit) == (
        expected if expected <= limit else None
    )


@given(token_lists, token_lists)
def test_max_similar_prefix_length_is_upper_bound(a, b):
    ends = product(range(1, len(a) + 1), range(1, len(b) + 1))
    matching_ends = [(x, y) for x, y in ends if a[x - 1] == b[y - 1]]
    lengths = [
        x for x, y in matching_ends if 2 * brute_force.levenshtein(a[:x], b[:y]) <= x
    ]
    assert max(lengths, default=0) <= chains.max_similar_prefix_length(a, b)


@given(matches)
def test_chain_scores_match_brute_force(seeds):
    best = {}
    for x, y, length in sorted(seeds):
        predecessor_scores = [
            score - 0.25 * (x - a - n + y - b - n)
            for (a, b, n), score in best.items()
            if a + n <= x and b + n <= y
        ]
        best[x, y, length] = length + max([0, *predecessor_scores])
    assert chains.score_chains(seeds, 0.25)[0] == pytest.approx(
        [best[match] for match in seeds]
    )


@pytest.fixture(scope="module")
def planted(spark):
    gen = TextGenerator(2)
    passage, fragmented, self_repeat, short = (gen.words(n) for n in (120, 50, 70, 30))
    fuzzy = [
        *passage[:25],
        "changed",
        *passage[26:60],
        *passage[62:90],
        "added",
        *passage[90:],
    ]

    def pad(words: list[str]) -> list[str]:
        return [*gen.edited(gen.words(30), 30), *words, *gen.edited(gen.words(30), 30)]

    words = {
        **{start - 20: pad(fragmented[start : start + 39]) for start in range(12)},
        1: pad(passage),
        2: pad(fuzzy),
        3: pad(fragmented),
        4: pad(fragmented),
        5: [*pad(self_repeat), *self_repeat],
        6: pad(short),
        7: pad(short),
        8: ["ha"] * 900,
        9: ["HA"] * 700,
        **{100 + copy: pad(passage) for copy in range(60)},
    }
    ids = [*words, 4, None]
    texts = [" ".join(doc) for doc in (*words.values(), words[4], passage)]
    docs = documents(spark, texts, ids, own=texts, n_words=texts)
    return (
        words,
        remove_duplicate_passages(docs, find_duplicate_passages(docs)).collect(),
    )


def spans(rows, doc_id) -> list[list[tuple]]:
    return [[tuple(x) for x in row.passages] for row in rows if row.doc_id == doc_id]


def test_aligns_edited_passage_end_to_end(planted):
    assert spans(planted[1], 2) == [[(30, 149, 30, 150, 4, 1)]]


def test_duplicates_reference_first_occurrence(planted):
    _, rows = planted
    assert all(
        spans(rows, 100 + copy) == [[(30, 150, 30, 150, 0, 1)]] for copy in range(60)
    )
    (first,) = (row for row in rows if row.doc_id == 1)
    assert (first.n_words, first.n_repeated_words, first.n_removed_words) == (
        180,
        120,
        0,
    )


def test_finds_passage_despite_earlier_fragments_and_duplicate_rows(planted):
    assert spans(planted[1], 4) == [[(30, 80, 30, 80, 0, 3)]] * 2


def test_ignores_short_repeats_self_repeats_and_null_ids(planted):
    assert all(
        row.text == row.own
        for row in planted[1]
        if row.doc_id in (1, 3, 5, 6, 7, 8, None)
    )


def test_fully_removes_duplicate_text_of_one_repeated_word(planted):
    assert [row.text for row in planted[1] if row.doc_id == 9] == [""]


def test_edit_distance_does_not_exceed_reported_edits(planted):
    words, rows = planted
    for row in (row for row in rows if row.doc_id in (2, 4, 9)):
        for start, end, source_start, source_end, n_edits, source_id in row.passages:
            passage = [word.lower() for word in words[row.doc_id][start:end]]
            distance = brute_force.levenshtein(
                passage, words[source_id][source_start:source_end]
            )
            assert distance <= n_edits <= (end - start) / 5


def test_finds_passages_within_edit_budget(spark):
    # The passages and their corrupted copies are synthetic.
    gen, pairs = TextGenerator(3), []
    for length, percent, _ in product((50, 60, 100), (10, 15, 20), range(20)):
        passage = gen.words(length)
        inner = gen.edited(passage[1:-1], length * percent // 100)
        pairs.append((passage, [passage[0], *inner, passage[-1]]))
    for length, kind in product((40, 50, 100), ("replaced", "inserted", "deleted")):
        passage = gen.words(length + 10 * (kind == "deleted"))
        copy, step = list(passage), {"replaced": 5, "inserted": 4, "deleted": 7}[kind]
        for pos in reversed(range(2, len(passage) - 1, step)):
            copy[pos : pos + (kind != "inserted")] = (
                [] if kind == "deleted" else ["changed"]
            )
        pairs.append((passage, copy))
    words = [pad_with_random_words(gen, doc) for pair in pairs for doc in pair]
    rows = find_duplicate_passages(
        documents(spark, [" ".join(doc) for doc in words])
    ).collect()

    assert {(x.doc_id, x.source_id) for x in rows} == {
        (i + 1, i) for i in range(0, len(words), 2)
    }
    for doc_id, source_id, start, end, source_start, source_end, n_edits in rows:
        duplicate = words[doc_id][start:end]
        source = words[source_id][source_start:source_end]
        assert (
            brute_force.levenshtein(duplicate, source) <= n_edits <= len(duplicate) / 5
        )
        assert 30 <= start <= end - 40 and end <= len(words[doc_id]) - 30
    covered = {(x.doc_id, pos) for x in rows for pos in range(x.first_word, x.end_word)}
    assert len(covered) >= 0.95 * sum(len(copy) for _, copy in pairs)


def pad_with_random_words(gen: TextGenerator, words: list[str]) -> list[str]:
    return [*gen.edited(gen.words(30), 30), *words, *gen.edited(gen.words(30), 30)]


def test_finds_edited_passage_despite_earlier_boilerplate_lines(spark):
    # The boilerplate lines and their corrupted copies are synthetic.
    gen, words, expected = TextGenerator(4), [], set()
    for n_repeats, edit_positions in product(
        (0, 6), ([26], [29], [30], [10, 20, 29, 30, 40, 50])
    ):
        lines = [gen.words(30), gen.words(30)]
        passage = lines[0] + lines[1]
        copy = [
            "changed" if pos in edit_positions else word
            for pos, word in enumerate(passage)
        ]
        source_id = len(words) + 2 + 2 * n_repeats
        words += [*lines * (1 + n_repeats), passage, *lines * n_repeats, copy]
        expected.add((len(words) - 1, source_id, 30, 90, 30, 90, len(edit_positions)))
    docs = documents(
        spark, [" ".join(pad_with_random_words(gen, doc)) for doc in words]
    )
    assert set(map(tuple, find_duplicate_passages(docs).collect())) == expected


def test_matches_all_pairs_alignment_with_frequently_quoted_fragments(
    spark, monkeypatch
):
    # The passages, their corrupted copies and the quotations are synthetic.
    for name, size in {
        "BUCKET_SEEDS": 9000,
        "SHARD_SEEDS": 4000,
        "SEGMENT_WORDS": 50,
    }.items():
        monkeypatch.setattr(seed_joins, name, size)
    gen, words = TextGenerator(5), []

    def sample_quotes(passage: list[str]) -> list[list[str]]:
        return [passage[pos : pos + 30] for pos in gen.random.choices(range(31), k=40)]

    for n_edits in (3, 6, 9, 11) * 4:
        passage = gen.edited(gen.words(60), 60)
        copy = [passage[0], *gen.edited(passage[1:-1], n_edits), passage[-1]]
        words += [*sample_quotes(passage), passage, *sample_quotes(passage), copy]
    words = [pad_with_random_words(gen, doc) for doc in words]
    rows = find_duplicate_passages(
        documents(spark, [" ".join(doc) for doc in words])
    ).collect()
    expected = brute_force.fuzzy_match_pairs(words, 40, 8)
    assert len(expected) == 16 and {(x.doc_id, x.source_id) for x in rows} == expected


def test_handles_full_edit_budget_in_one_gap_and_long_documents(spark):
    # The passages and their corrupted copies are synthetic.
    gen, words = TextGenerator(6), []
    for length, pos, n_edits in [
        (70, 28, 14),
        (70, 28, 15),
        (400, 30, 80),
        (60_000, 9_000, 700),
    ]:
        passage = gen.words(length)
        changed = gen.edited(passage[pos : pos + n_edits], n_edits)
        words += [passage, [*passage[:pos], *changed, *passage[pos + n_edits :]]]
    docs = documents(
        spark, [" ".join(pad_with_random_words(gen, doc)) for doc in words]
    )
    assert sorted(map(tuple, find_duplicate_passages(docs).collect())) == [
        (1, 0, 30, 100, 30, 100, 14),
        (5, 4, 30, 430, 30, 430, 80),
        (7, 6, 30, 60_030, 30, 60_030, 700),
    ]
