"""Model stability jobs: bootstrap confidence intervals and bias-variance decomposition."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from panelworks.models import evaluation
from panelworks.models.evaluation import BOOTSTRAP_REPLICATES, DECOMPOSITION_REPLICATES
from panelworks.models.specs import (
    DIRECTION_FOREST,
    DIRECTION_TREE,
    REGRESSION_FOREST,
    REGRESSION_TREE,
    ModelSpec,
)
from panelworks.operators.features import ROW_KEY, TARGET
from panelworks.operators.resampling import draw_rows, drawn_rows
from panelworks.operators.skew import union_all
from panelworks.sources.ledger import StepCheckpoints
from panelworks.sources.outputs import Outputs
from panelworks.study import Study
from panelworks.workspace import run_concurrently


def bootstrap_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    replicates: int = BOOTSTRAP_REPLICATES,
) -> DataFrame:
    """Draw bootstrap samples of exactly the training set's size, and summarise each.

    Writes the ``bootstrap_draws`` table: every training row with its draw count per replicate.
    """
    train, _ = Study.open(spark, data_dir).split()
    draw_counts = draw_rows(train.select(*ROW_KEY, TARGET), ROW_KEY, replicates)
    return (
        drawn_rows(Outputs(spark, out_dir).table("bootstrap_draws", draw_counts))
        .groupBy("replicate_no")
        .agg(
            F.sum("n_drawn").alias("n_draws"),
            count("*").alias("n_distinct"),
            (F.sum(col("n_drawn") * col(TARGET)) / F.sum("n_drawn")).alias(
                "mean_target"
            ),
        )
    )


def _bootstrap_score_interval(
    spec: ModelSpec, study: Study, outputs: Outputs, replicates: int, baseline_col: str
) -> DataFrame:
    """Refit and score each replicate. A rerun in the same output directory skips completed fits."""
    (train, test), checkpoints = study.split(), StepCheckpoints(
        outputs, [study.features], spec
    )
    scores, n_train, n_test, baseline = run_concurrently(
        study.spark,
        partial(
            evaluation.bootstrap_scores, spec, train, test, replicates, checkpoints
        ),
        train.count,
        test.count,
        partial(evaluation.baseline_score, spec, train, test),
    )
    outputs.csv("score_histogram", evaluation.score_histogram(spec, scores))
    return scores.select(
        "replicate_no",
        lit(n_train).cast("long").alias("n_train"),
        lit(n_test).cast("long").alias("n_test"),
        lit(baseline).cast("double").alias(baseline_col),
        evaluation.get_primary_metric(spec),
        "ci_low",
        "ci_high",
    )


def bootstrap_rmse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    replicates: int = BOOTSTRAP_REPLICATES,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the regression forest's test RMSE."""
    study = Study.open(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    return _bootstrap_score_interval(
        REGRESSION_FOREST, study, outputs, replicates, "baseline_rmse"
    )


def bootstrap_f1(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    replicates: int = BOOTSTRAP_REPLICATES,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the direction forest's weighted F1."""
    study = Study.open(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    return _bootstrap_score_interval(
        DIRECTION_FOREST, study, outputs, replicates, "baseline_f1"
    )


def _compare_bias_variance(
    study: Study, tree: ModelSpec, forest: ModelSpec, replicates: int
) -> DataFrame:
    train, test = study.split()

    def decompose(name: str, spec: ModelSpec) -> DataFrame:
        decomposition = evaluation.decompose_bias_variance(
            spec, train, test, replicates
        )
        return decomposition.select(lit(name).alias("model_name"), "*")

    tasks = partial(decompose, "tree", tree), partial(decompose, "forest", forest)
    return union_all(run_concurrently(study.spark, *tasks))


def bias_variance_mse(
    spark: SparkSession, data_dir: str, replicates: int = DECOMPOSITION_REPLICATES
) -> DataFrame:
    """Decompose the test MSE of the regression tree and forest into bias and variance."""
    return _compare_bias_variance(
        Study.open(spark, data_dir), REGRESSION_TREE, REGRESSION_FOREST, replicates
    )


def bias_variance_01(
    spark: SparkSession, data_dir: str, replicates: int = DECOMPOSITION_REPLICATES
) -> DataFrame:
    """Decompose the test 0-1 loss of the direction tree and forest into bias and variance."""
    return _compare_bias_variance(
        Study.open(spark, data_dir), DIRECTION_TREE, DIRECTION_FOREST, replicates
    )
