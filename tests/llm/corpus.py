"""Small synthetic corpora for tests."""

import random

import pyarrow as pa

FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was on with as be by".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem".split(),
}
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea ti st ou".split(),
    "de": "sch ung ein ich keit ver ge ber au ie tz pf ä ö ü lich ach".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "ONE",
    "Two words",
    "two\nWORDS ",
    "É É é \N{KELVIN SIGN} İ ß\N{NO-BREAK SPACE}x 😀 梦梦梦 \x00 \x1f a\x85b \N{LINE SEPARATOR}c",
    "again " * 120,
    "line one\n\nline one\n \n \nline one \nline one",
    "#*$%&|<> ... !!",
    "x" * 3000,
]


class TextGenerator:
    """Generates reproducible prose-like text from a random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def word(self, lang: str = "en") -> str:
        if self.random.random() < 0.3:
            return self.random.choices(
                FUNCTION_WORDS[lang], [1 / n for n in range(1, 17)]
            )[0]
        return "".join(
            self.random.choices(SYLLABLES[lang], k=self.random.randint(1, 4))
        )

    def words(self, count: int, lang: str = "en") -> list[str]:
        return [self.word(lang) for _ in range(count)]

    def prose(self, count: int, lang: str = "en") -> str:
        words = self.words(count, lang)
        return " ".join(
            " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
        )

    def edited(self, words: list[str], n_edits: int) -> list[str]:
        """Return a copy of ``words`` with ``n_edits`` entries replaced by unique random tokens."""
        positions = set(self.random.sample(range(len(words)), n_edits))
        random_bits = self.random.getrandbits
        return [
            f"z{random_bits(40)}" if i in positions else word
            for i, word in enumerate(words)
        ]


def documents(spark, texts, ids=None, num_partitions: int = 3, **columns):
    ids = range(len(texts)) if ids is None else ids
    table = {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    table |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(table)).repartition(num_partitions)


def by_id(df) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
