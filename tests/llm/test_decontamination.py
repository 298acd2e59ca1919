"""Test phrase and proximity search against a full scan of the corpus."""

from panelworks.llm import decontamination
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, by_id, documents


def find_sloppy_phrase_words(words: list[str], phrase: tuple, slop: int) -> set[int]:
    """Return word positions in minimal spans that contain the phrase in order, within ``slop``."""

    def has_phrase(start: int, end: int) -> bool:
        remaining = iter(words[start:end])
        return all(word in remaining for word in phrase)

    return {
        position
        for start in range(len(words))
        for end in range(start + 1, min(start + len(phrase) + slop, len(words)) + 1)
        if has_phrase(start, end)
        and not has_phrase(start + 1, end)
        and not has_phrase(start, end - 1)
        for position in range(start, end)
    }


def test_search_matches_full_scan_across_shards_and_blocks(spark):
    rng = TextGenerator(13).random

    def make_text(max_words: int) -> str:
        length = rng.randint(0, max_words)
        return " ".join(rng.choices("aAbcdef", [6, 2, 4, 3, 2, 1, 1], k=length))

    texts = {doc_id: make_text(50) for doc_id in range(120)}
    items = [(item_id, make_text(9)) for item_id in range(5, 25)]
    items = [item for item in items if len(item[1].split()) != 1] + [
        (30, "a a a a a a")
    ]
    index = decontamination.build_index(
        documents(spark, list(texts.values())), shard_bytes=1500
    )
    benchmark = documents(spark, *list(zip(*items))[::-1]).withColumnRenamed(
        "doc_id", "item_id"
    )
    matches = decontamination.find_matches(
        index, benchmark, window=5, slop=2, block_bytes=100
    )

    expected = brute_force.contamination(texts, items, window=5)
    tokenized_items = [
        words for _, item in items if (words := brute_force.normalized_words(item))
    ]
    phrases = {
        x
        for words in tokenized_items
        for x in brute_force.ngrams(words, min(5, len(words)))
    }
    rows = by_id(decontamination.compute_contamination(index, matches))
    for row, (doc_id, expected_row) in zip(rows, expected.items(), strict=True):
        item_summary = len(row.item_ids), brute_force.digest(row.item_ids)
        assert (row.n_words, row.n_hit, *item_summary, row.contaminated) == tuple(
            expected_row.values()
        )
        words = brute_force.normalized_words(texts[doc_id])
        assert row.n_near == len(
            set().union(*[find_sloppy_phrase_words(words, x, 2) for x in phrases])
        )


def test_drops_five_percent_overlap_including_duplicate_rows_and_null_ids(spark):
    ids = [1, 1, None, 2, 2, 3]
    texts = ["needle" + " hay" * 19] * 3 + ["needle" + " hay" * 20] * 2
    docs = documents(spark, [*texts, None], ids, contaminated=["mine"] * 6)
    benchmark = spark.sql("SELECT bigint(NULL) AS item_id, 'Needle!' AS text")
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert collect_sorted_rows(clean_df, "doc_id", "contaminated") == [
        (2, "mine"),
        (2, "mine"),
        (3, "mine"),
    ]
