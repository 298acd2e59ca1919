"""Evaluate a model's test performance and its sensitivity to the training sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    mode,
    monotonically_increasing_id,
    percentile,
)

from panelworks.functions.numeric import snap_to_zero
from panelworks.models.estimators import Model
from panelworks.models.refits import Resamples
from panelworks.models.specs import ModelSpec
from panelworks.operators import metrics
from panelworks.operators.decomposition import (
    decompose_error_rate,
    decompose_squared_error,
)
from panelworks.operators.distributions import histogram
from panelworks.operators.quantiles import interval_bounds
from panelworks.operators.skew import union_all
from panelworks.sources.ledger import StepCheckpoints
from panelworks.workspace import materialize, materialize_as_table, create_literal_table

BOOTSTRAP_REPLICATES = 200
DECOMPOSITION_REPLICATES = 30


def get_primary_metric(spec: ModelSpec) -> str:
    """Return the name of the metric used to compare models of this type."""
    return "weighted_f1" if spec.classes else "rmse"


def compute_group_metrics(
    spec: ModelSpec, scored_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the row count and regression or classification metrics for each group."""
    if spec.classes:
        counts = metrics.confusion_counts(scored_df, spec.target, spec.prediction, by)
        return metrics.classifier_metrics(counts, by)
    return metrics.regression_metrics(scored_df, spec.target, spec.prediction, by)


def evaluate(spec: ModelSpec, scored_df: DataFrame) -> dict:
    """Compute the row count and metrics over all scored rows."""
    return compute_group_metrics(spec, scored_df, ()).first().asDict()


def collect_records(metrics_df: DataFrame) -> list[dict]:
    """Collect a per-class or per-split DataFrame as a sorted list of dicts for reporting."""
    return [row.asDict() for row in sorted(metrics_df.collect())]


def build_class_report(
    spec: ModelSpec, scored_df: DataFrame, undefined: float = 1.0
) -> list[dict]:
    """Return precision, recall, F1 and support for each of the spec's classes, plus averages."""
    counts = metrics.confusion_counts(scored_df, spec.target, spec.prediction)
    return collect_records(metrics.classification_report(counts, undefined=undefined))


def build_confusion_matrix(spec: ModelSpec, scored_df: DataFrame) -> list[dict]:
    """Return the confusion matrix cells for the spec's classes."""
    counts = metrics.confusion_counts(scored_df, spec.target, spec.prediction)
    return collect_records(metrics.confusion_matrix(counts))


def baseline_score(spec: ModelSpec, train: DataFrame, test: DataFrame) -> float | None:
    """Return the test score of always predicting the training mean or majority class."""
    baseline_expr = (
        mode(spec.target, deterministic=True) if spec.classes else avg(spec.target)
    )
    baseline = train.agg(baseline_expr).first()[0]
    if baseline is None:
        return None
    return evaluate(spec, test.withColumn(spec.prediction, lit(baseline)))[
        get_primary_metric(spec)
    ]


def _prepare_test_rows(spec: ModelSpec, test: DataFrame) -> DataFrame:
    """Select the features and target of labelled rows, rebalanced to avoid small partitions."""
    return (
        test.dropna(subset=spec.target)
        .select(*spec.features, spec.target)
        .hint("rebalance")
    )


def bootstrap_scores(
    spec: ModelSpec,
    train: DataFrame,
    test: DataFrame,
    replicates: int = BOOTSTRAP_REPLICATES,
    ledger: StepCheckpoints | None = None,
) -> DataFrame:
    """Return each replicate's test score and the overall 95% interval, ``ci_low`` to ``ci_high``.

    If a ``ledger`` for this spec and data is given, scores are checkpointed after each batch of
    replicates, and batches that are already checkpointed are not refitted.
    """
    metric, test = get_primary_metric(spec), materialize(_prepare_test_rows(spec, test))
    resamples = Resamples.draw(spec, train, replicates)

    def score_batch(batch: range) -> list[tuple[int, float]]:
        metrics_df = compute_group_metrics(
            spec, resamples.predictions(batch, test), ["replicate_no"]
        )
        return [
            tuple(row) for row in metrics_df.select("replicate_no", metric).collect()
        ]

    def load_or_score_batch(batch: range) -> list:
        return ledger.step(
            f"{metric}-replicates-{batch[0]}-{batch[-1]}", lambda _: score_batch(batch)
        )

    score_rows = [
        row
        for rows in resamples.for_each_wave(
            load_or_score_batch if ledger else score_batch
        )
        for row in rows
    ]
    scores = create_literal_table(
        train.sparkSession, score_rows, f"replicate_no int, {metric} double"
    )
    bounds = scores.agg(
        *[percentile(metric, p).alias(name) for name, p in interval_bounds().items()]
    )
    return scores.withColumns(
        {
            name: lit(bound).cast("double")
            for name, bound in bounds.first().asDict().items()
        }
    )


def score_histogram(spec: ModelSpec, scores: DataFrame, bins: int = 20) -> DataFrame:
    """Build a histogram of the scores returned by ``bootstrap_scores``."""
    metric = get_primary_metric(spec)
    scores_with_metric = materialize(scores.withColumn("metric", lit(metric)))
    return histogram(scores_with_metric, metric, ["metric"], bins)


def decompose_bias_variance(
    spec: ModelSpec,
    train: DataFrame,
    test: DataFrame,
    replicates: int = DECOMPOSITION_REPLICATES,
) -> DataFrame:
    """Decompose the mean test loss across bootstrap replicates into bias and variance.

    Returns one row, or none for empty input. For a regressor, ``noise`` is the residual loss after
    subtracting both terms. It is algebraically 0, since target noise is counted as bias, and is
    kept as a sanity check.

    Duplicate test rows get identical predictions, so they are scored once and weighted by count.
    """
    distinct_rows = test.dropna(subset=spec.target).groupBy(*spec.features, spec.target)
    distinct_rows = distinct_rows.agg(count("*").alias("n_rows"))
    test = materialize(distinct_rows.withColumn("case", monotonically_increasing_id()))
    output_cols = (
        ("true_label", "pred_label") if spec.classes else ("actual", "predicted")
    )

    def materialize_predictions(scored_df: DataFrame) -> DataFrame:
        scored_df = scored_df.select("case", "n_rows", spec.target, spec.prediction)
        return materialize_as_table(scored_df.toDF("case", "n_rows", *output_cols))

    resamples = Resamples.draw(spec, train, replicates)
    batch_dfs = resamples.for_each_wave(
        lambda batch: materialize_predictions(resamples.predictions(batch, test))
    )
    predictions = union_all(
        batch_dfs or [materialize_predictions(Model(spec, None).score(test))]
    )
    if spec.classes:
        decomposition = decompose_error_rate(predictions, (), ["case"], "n_rows")
    else:
        decomposition = decompose_squared_error(predictions, (), ["case"], "n_rows")
        residual = col("loss") - col("bias_sq") - col("pred_variance")
        decomposition = decomposition.withColumn(
            "noise", snap_to_zero(residual, 1e-6 * col("loss"))
        )
    decomposition = decomposition.drop("n_predictions").withColumnRenamed(
        "n_cases", "n_test"
    )
    return decomposition.filter(col("n_test") > 0)
