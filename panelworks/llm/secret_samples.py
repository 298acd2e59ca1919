"""Synthetic training data for the randomness model, for users who have no labelled secrets."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    char,
    col,
    concat,
    explode,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    replace,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from panelworks.llm.expressions import let
from panelworks.llm.frames import bounded_sample, select_id_and_text

# Words that are common in source code identifiers, regardless of the corpus domain.
CODE_WORDS = """
    get set add remove create update delete find load save read write open close start stop parse
    build format convert check validate handle process send receive request response client server
    user account session config settings option default value name type index count size length
    file path folder buffer stream input output error exception message event listener handler
    manager factory provider service controller adapter context model view table column query
    result status connection timeout retry cache queue thread worker job task public private static
    abstract internal http json xml html url api lib src test docs main utils common maximum minimum
    window layout image button widget display background category product document version language
"""


def build_labelled_samples(
    docs: DataFrame, max_docs: int = 500, n_random: int = 4000
) -> DataFrame:
    """Generate ``(value, is_random)`` rows whose labels are correct by construction.

    Non-random samples are identifiers in common naming styles, built from ``CODE_WORDS`` and the
    words of at most ``max_docs`` documents, plus filler strings of one repeated character. Random
    samples are ``n_random`` hash digests in each common key encoding. Both classes are produced
    even if the corpus is empty or contains only null texts.
    """
    ids = docs.sparkSession.range(n_random, numPartitions=1)
    plain_words = regexp_extract_all(
        "text", lit(r"(?<!\S)[A-Za-z][a-z]+(?![^\s.,])"), 0
    )
    corpus_words = bounded_sample(select_id_and_text(docs), max_docs).select(
        plain_words.alias("words")
    )
    code_words = ids.filter(col("id") < max_docs).select(
        _shuffle_words(CODE_WORDS).alias("words")
    )
    triples = corpus_words.unionByName(code_words).select(
        explode(_word_triples(col("words"))).alias("parts")
    )
    identifiers = triples.select(
        explode(_generate_identifiers(col("parts"))).alias("value")
    )
    fillers = ids.select(repeat(char(col("id") % 128), 40).alias("value"))
    non_random_samples = identifiers.unionByName(fillers)
    random_samples = ids.select(
        explode(_generate_random_keys(col("id").cast("string"))).alias("value")
    )
    return non_random_samples.withColumn("is_random", lit(False)).unionByName(
        random_samples.withColumn("is_random", lit(True))
    )


def _shuffle_words(words: str) -> Column:
    word_array = split(lit(" ".join(words.split())), " ")
    hashed_words = transform(
        word_array, lambda x: struct(xxhash64("id", x), x.alias("word"))
    )
    return sort_array(hashed_words).word


def _word_triples(words: Column) -> Column:
    def split_into_triples(word_array: Column) -> Column:
        starts = sequence(lit(1), size(word_array) - 2, lit(3))
        return when(
            size(word_array) >= 3,
            transform(starts, lambda i: F.slice(word_array, i, 3)),
        )

    return let(words, split_into_triples)


def _generate_identifiers(parts: Column) -> Column:
    bucket = pmod(xxhash64(parts), lit(3000)).cast("int")
    joined = replace(array_join(parts, " "), lit(" "), lit(["_", "-", "/"])[bucket % 3])
    return array(
        array_join(transform(parts, lambda part: initcap(part)), ""),
        upper(joined),
        when(bucket % 10 == 0, concat(joined, lit("_"), pmod(F.hash(parts), lit(2100))))
        .when(bucket % 10 == 1, concat(joined, pmod(F.hash(parts), lit(65))))
        .otherwise(joined),
    )


def _generate_random_keys(seed: Column) -> Column:
    hexadecimal = sha2(seed, 256)
    base64 = F.base64(unhex(sha2(seed, 384)))
    alphanumeric = translate(base64, "+/", "")
    return array(
        hexadecimal,
        upper(left(hexadecimal, lit(32))),
        base64,
        translate(reverse(base64), "+/", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
        translate(alphanumeric, string.digits, ""),
    )
