"""Jobs that run the corpus operators on the tables in a data directory, mostly ``documents``."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_position,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_sum,
    when,
)

from panelworks.llm import (
    centroids,
    decontamination,
    language_model,
    licenses,
    near_duplicates,
    passages,
    pieces,
    quality_rules,
    secret_scan,
    source_divergence,
    token_counts,
)
from panelworks.llm.expressions import listing
from panelworks.llm.frames import materialize
from panelworks.llm.kernels.sketches import SimilarityConfig
from panelworks.llm.lexicon import mine_lexicon
from panelworks.llm.piece_model import load_piece_model
from panelworks.llm.quality_classifier import (
    QualityClassifier,
    classify_quality,
    fit_quality_classifier,
)
from panelworks.llm.secret_samples import build_labelled_samples
from panelworks.llm.token_ids import tokenize
from panelworks.llm.token_store import write_token_store
from panelworks.workspace import new_checkpoint_path, create_literal_table

SOURCE_DIVERGENCE_SQL = (
    resources.files(__package__).joinpath("source_divergence.sql").read_text()
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def fit_corpus_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit the weakly supervised classifier with an abuse lexicon mined from labelled documents."""
    return fit_quality_classifier(docs, mine_lexicon(docs, labels))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document, and report their sources."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return passages.remove_duplicate_passages(
        docs, passages.find_duplicate_passages(docs)
    ).select(
        "doc_id", "n_words", "n_repeated_words", "n_removed_words", "passages", "text"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document.

    The ``base`` columns cover every occurrence of the three license family phrases (MIT, Apache,
    GPL), even those overridden by a more specific rule. ``labels`` adds the resolved licenses.
    """
    phrase_matches = F.filter(
        "detections", lambda detection: detection.kind == "phrase"
    )
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches.first_word).cast("long").alias("first_word"),
        array_max(phrase_matches.first_word).cast("long").alias("last_word"),
        listing(phrase_matches.label).alias("base_labels"),
        listing(concat(phrase_matches.label, "licenses")).alias("labels"),
        col("license_score").alias("score"),
        listing(col("licenses")).alias("resolved_labels"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret locations per document as ``kind:start:end``, never the secret values.

    The counts and ``base_sha256`` cover known patterns; ``spans`` adds random-looking tokens.
    A span covers the full match, so for an assignment it starts at the variable name.
    """
    docs = read_documents(spark, data_dir)
    model = secret_scan.fit_randomness_model(build_labelled_samples(docs))

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda x: x.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def to_full_match(span: Column) -> Column:
        kinds = lit([pattern.kind for pattern in secret_scan.SECRET_PATTERNS])
        rank = array_position(kinds, span.kind).alias("rank")
        return struct(
            span.match_start.alias("start"),
            rank,
            span.end.alias("end"),
            span.kind.alias("kind"),
        )

    def format_spans(spans: Column) -> Column:
        matches = sort_array(transform(spans, to_full_match))
        formatted = transform(matches, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(formatted, ",")

    known_pattern_spans = F.filter(
        "secrets", lambda span: span.kind != secret_scan.RANDOM_KIND
    )
    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *[count_secrets(pattern.kind) for pattern in secret_scan.KNOWN_PATTERNS],
        sha2(format_spans(known_pattern_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised junk and abuse scores and its ``kept`` flag."""
    docs = read_documents(spark, data_dir)
    scored = classify_quality(
        docs, fit_corpus_classifier(docs, read_labels(spark, data_dir))
    )
    return scored.select("doc_id", "kept", "junk_score", "abuse_score")


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode losslessly to its text."""
    encoded = pieces.encode_pieces(
        read_documents(spark, data_dir), load_piece_model(model_path)
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "lossless")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with one seventh held out.

    ``base_score`` is the add-one smoothed unigram baseline, which ``score`` should beat.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = language_model.fit_language_model(docs.filter(~is_held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        F.pow(lit(10), -col("score") / col("n_tokens")).alias("perplexity"),
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, language profile distances and ``kept`` flag."""
    docs = read_documents(spark, data_dir)
    return quality_rules.apply_quality_rules(
        docs, quality_rules.fit_language_profiles(docs)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        col("guard_failed").alias("base_failed"),
        "kept",
        "nearest_lang",
        "class_distance",
        "word_distance",
        "distance",
    )


def token_budget(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report how many corpus tokens are retained and truncated at each context length."""
    counts_df = pieces.count_pieces(
        read_documents(spark, data_dir), load_piece_model(model_path)
    )
    return token_counts.compute_truncation_stats(
        token_counts.build_length_histogram(counts_df)
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on four-word shingles."""
    docs = read_documents(spark, data_dir)
    return near_duplicates.find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=4)
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap. ``n_near`` allows up to two inserted words."""
    index = decontamination.build_index(read_documents(spark, data_dir))
    matches = decontamination.find_matches(index, read_benchmark(spark, data_dir))
    return decontamination.compute_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source distances within each language, and each source's 50 most distinctive terms.

    Where ``part`` is ``pair``, ``item`` is another source and ``value`` is the distance to it.
    Where ``part`` is ``term``, ``item`` is a term and ``value`` is how much its relative frequency
    in the source exceeds that in the language overall.
    """
    profiles = source_divergence.build_term_profiles(read_documents(spark, data_dir))
    pairs = source_divergence.compute_source_distances(profiles).selectExpr(
        "lang", "source", "'pair' AS part", "peer AS item", "distance AS value", "rank"
    )
    terms = source_divergence.find_distinctive_terms(profiles)
    return pairs.union(
        terms.selectExpr("lang", "source", "'term'", "term", "excess", "rank")
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = 64,
    k: int = 8,
    iterations: int = 10,
    seed: int = 3,
) -> DataFrame:
    """Return each embedding's cluster and squared distance, with inertia and a centroid digest.

    Per-cluster and total inertia are null if the sum, or any distance in it, overflows 64 bits.
    """
    points = centroids.quantize_embeddings(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), dimensions
    )
    clustering = centroids.fit_kmeans(points, k, iterations, seed)
    assignments = materialize(clustering.assignments(), "assignments")
    distance_sum = when(count("distance") == count("*"), try_sum("distance"))
    inertia = dict(assignments.rollup("cluster").agg(distance_sum).collect())
    clusters = create_literal_table(
        spark,
        [
            (cluster, inertia.get(cluster), inertia[None], ",".join(map(str, centroid)))
            for cluster, centroid in enumerate(clustering.centroids)
        ],
        "cluster int, cluster_inertia long, inertia long, centroid string",
    )
    digest = sha2("centroid", 256).alias("centroid_sha256")
    joined_df = assignments.join(broadcast(clusters), "cluster")
    return joined_df.select(*assignments.columns, "cluster_inertia", "inertia", digest)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset, size and checksum."""
    tokens = tokenize(read_documents(spark, data_dir), tokenizer_path)
    stored_docs = write_token_store(
        tokens, store_dir or new_checkpoint_path(spark, "token-store")
    ).documents()
    return stored_docs.rows.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
