"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Every stage takes the session, the output of the previous stage, and the input data directory. All
but the last preserve their input columns, regardless of column names. No stage truncates long
texts, and each returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from panelworks.llm import decontamination, jobs, near_duplicates, pieces, secret_scan
from panelworks.llm.frames import materialize, apply_preserving_columns
from panelworks.llm.piece_model import load_piece_model
from panelworks.llm.quality_classifier import classify_quality
from panelworks.llm.secret_samples import build_labelled_samples


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or abusive, and those that contain no words.

    Null and empty texts are therefore dropped. A score exactly at the threshold is kept. Duplicate
    rows and rows with a null id are classified like any other.
    """
    classifier = jobs.fit_corpus_classifier(docs, jobs.read_labels(spark, sf_dir))
    return apply_preserving_columns(
        docs, lambda df: classify_quality(df, classifier).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    The threshold is inclusive. Null and blank texts are kept, as are rows with a null id. Rows
    that share an id are kept or dropped together.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are kept. Rows that share an id are kept or dropped together.
    """
    return decontamination.drop_contaminated(docs, jobs.read_benchmark(spark, sf_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and update ``n_chars`` for modified texts. No document is dropped.

    ``n_chars`` may be null or absent. Null and empty texts contain no secrets.
    Duplicate rows and rows with a null id are scanned like any other.
    """
    model = secret_scan.fit_randomness_model(build_labelled_samples(docs))

    def redact(df: DataFrame) -> DataFrame:
        new_length = when(size("secrets") > 0, length("text"))
        redacted_df = secret_scan.redact_secrets(secret_scan.scan_secrets(df, model))
        return redacted_df.withColumns(
            {name: new_length.otherwise(col(name)) for name in length_cols}
        )

    length_cols = [name for name in docs.columns if name == "n_chars"]
    return apply_preserving_columns(docs, redact, uses=("text", *length_cols))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, verified by round-trip decoding.

    A null or empty text yields no tokens. Duplicate rows and null ids pass through. Input columns
    named ``token_ids``, ``n_tokens`` or ``lossless`` are overwritten.
    """
    return pieces.encode_pieces(docs, load_piece_model()).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
