"""Random forest experiments: a cluster feature, depth limits and walk-forward backtesting."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from panelworks.functions.numeric import snap_to_zero
from panelworks.models.estimators import Model, fit
from panelworks.models.evaluation import collect_records, evaluate
from panelworks.models.specs import (
    DIRECTION_FOREST,
    FOREST_DEPTH,
    FULL_DEPTH,
    REGRESSION_FOREST,
)
from panelworks.operators import kmeans, metrics
from panelworks.operators.features import LABEL, MODEL_FEATURES, TARGET, build_features
from panelworks.operators.matrix import build_matrix
from panelworks.operators.pca import fit_pca
from panelworks.operators.selection import (
    PANEL_COLUMNS,
    temporal_split,
    with_split_name,
)
from panelworks.operators.skew import SkewSplit, skew_safe_join, union_all
from panelworks.plans.forests import FORESTS, PREDICTION_COLUMNS
from panelworks.plans.trees import ROW_IDENTITY
from panelworks.rules import LAST_TRAINING_YEAR, PanelRules
from panelworks.sources.outputs import Outputs
from panelworks.study import N_COMPONENTS, Study
from panelworks.workspace import run_concurrently, materialize, materialize_as_table

NO_CLUSTER = -1


def _evaluate_forests(scored: DataFrame, by: Sequence[str]) -> list[dict]:
    """Compute regression and classification metrics for each group of predictions."""
    regression_scores = metrics.regression_metrics(scored, TARGET, "pred_cost", by)
    counts = metrics.confusion_counts(scored, LABEL, "pred_label", by)
    return collect_records(
        regression_scores.join(
            metrics.classifier_metrics(counts, by).drop("n_rows"), list(by)
        )
    )


def _cluster_training_years(panel: SkewSplit, rules: PanelRules) -> kmeans.KMeansSweep:
    """Find the best clustering of areas using only training years, to avoid data leakage."""
    train_panel = panel.map(lambda df: temporal_split(df)[0])
    matrix = build_matrix(train_panel, rules.precision)
    pca = fit_pca(matrix.profiles, len(matrix.years), N_COMPONENTS)
    return kmeans.sweep_k(
        matrix.profiles.withColumn("vector", pca.project()), N_COMPONENTS
    )


def cluster_feature_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure whether adding an area's cluster as a feature improves the forests' predictions.

    Writes the ``clustered_features`` table and reports test metrics for both variants.
    """
    study = Study.open(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    panel = study.panel.map(materialize_as_table)
    sweep = _cluster_training_years(panel, study.rules)
    features = build_features(panel, study.rules)
    joined_df = skew_safe_join(
        features, sweep.clustered.select("geo", "cluster"), ["geo"], "left"
    )
    clustered_features = outputs.table(
        "clustered_features", joined_df.fillna({"cluster": NO_CLUSTER})
    )
    train, test = temporal_split(
        clustered_features.withColumn("cluster_code", col("cluster") - NO_CLUSTER)
    )
    categorical_feature = (
        "cluster_code",
        (sweep.best.k if sweep.best else 1) - NO_CLUSTER,
    )
    variants = {
        "base": {},
        "clustered": {
            "features": (*MODEL_FEATURES, "cluster_code"),
            "categories": (categorical_feature,),
        },
    }

    def fit_and_predict(variant: str) -> DataFrame:
        specs = [
            replace(spec, **variants[variant])
            for spec in (REGRESSION_FOREST, DIRECTION_FOREST)
        ]
        regressor, classifier = run_concurrently(
            spark, *[partial(fit, spec, train) for spec in specs]
        )
        columns = [*ROW_IDENTITY, "cluster", TARGET, LABEL, "pred_cost", "pred_label"]
        scored = classifier.score(regressor.score(test))
        return scored.select(lit(variant).alias("variant"), *columns)

    scored = materialize(
        union_all(
            run_concurrently(
                spark, *[partial(fit_and_predict, variant) for variant in variants]
            )
        )
    )
    outputs.report("variant_metrics", _evaluate_forests(scored, ["variant"]))
    return scored


def forest_depth_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depths: Sequence[int | None] = (FOREST_DEPTH, None),
) -> DataFrame:
    """Score all rows with both forests at each maximum depth.

    A depth of None, or of 30 or more, grows the trees fully. The variants are named ``full`` and
    ``limited``, or ``limited_<depth>`` if there are multiple limits. Reports each variant's
    training and test metrics and the tree depths it reached.
    """
    study = Study.open(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    train, _ = study.split()
    limits = {
        depth if depth is not None and depth < FULL_DEPTH else None for depth in depths
    }
    has_multiple_limits = len(limits - {None}) > 1
    variant_names = {
        limit: f"limited_{limit}" if has_multiple_limits else "limited"
        for limit in limits
    }
    variant_names, features, depths_reached = (
        variant_names | {None: "full"},
        with_split_name(study.features),
        {},
    )

    def fit_and_predict(limit: int | None) -> DataFrame:
        fit_tasks = [
            partial(fit, spec.with_limits(limit), train) for spec in FORESTS.values()
        ]
        regressor, classifier = models = run_concurrently(spark, *fit_tasks)
        depths_reached[variant_names[limit]] = {
            task: model.greatest_depth() for task, model in zip(FORESTS, models)
        }
        columns = [*ROW_IDENTITY, "split_name", TARGET, LABEL, *PREDICTION_COLUMNS]
        scored = classifier.score(regressor.score(features))
        return scored.select(lit(variant_names[limit]).alias("variant"), *columns)

    scored = materialize(
        union_all(
            run_concurrently(
                spark, *[partial(fit_and_predict, limit) for limit in limits]
            )
        )
    )
    outputs.report(
        "variant_metrics", _evaluate_forests(scored, ["variant", "split_name"])
    )
    outputs.report("greatest_depths", depths_reached)
    return scored


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Score each year after ``cutoff`` with a forest trained on all earlier years.

    Reports error metrics per year and overall.
    """
    features = Study.open(spark, data_dir).features
    year = col("time_period")

    def forecast(
        model: Model, df: DataFrame, n_train: int, train_mean: float | None
    ) -> DataFrame:
        return model.score(df).select(
            *PANEL_COLUMNS,
            TARGET,
            lit(n_train).cast("long").alias("n_train"),
            snap_to_zero(lit(train_mean).cast("double")).alias("train_mean"),
            "pred_cost",
        )

    def backtest_period(period: int) -> DataFrame:
        train = features.filter(year < period)
        n_train, train_mean = train.agg(count("*"), avg(TARGET)).first()
        model = fit(REGRESSION_FOREST, train)
        return materialize(
            forecast(model, features.filter(year == period), n_train, train_mean)
        )

    periods = features.filter(year > cutoff).select(year).distinct().collect()
    yearly_forecasts = run_concurrently(
        spark, *[partial(backtest_period, period) for (period,) in periods]
    )
    scored = union_all(
        yearly_forecasts
        or [forecast(Model(REGRESSION_FOREST, None), features, 0, None)]
    )
    yearly_metrics = metrics.regression_metrics(
        scored, TARGET, "pred_cost", ["time_period"]
    )
    backtest_metrics = {
        "overall": evaluate(REGRESSION_FOREST, scored),
        "years": collect_records(yearly_metrics),
    }
    Outputs(spark, out_dir).report("backtest_metrics", backtest_metrics)
    return scored
