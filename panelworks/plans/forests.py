"""Random forest jobs: prediction exports, model persistence, tuning and comparisons."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from panelworks.functions.direction import LABELS
from panelworks.functions.numeric import round_half_even
from panelworks.models.estimators import Model, fit, fit_from_layout
from panelworks.models.evaluation import baseline_score, build_class_report, evaluate
from panelworks.models.layout import TrainingLayout
from panelworks.models.specs import (
    DIRECTION_FOREST,
    DIRECTION_TREE,
    FOREST_DEPTH,
    MAX_BINS,
    REGRESSION_FOREST,
    REGRESSION_TREE,
    ModelSpec,
)
from panelworks.operators import encoding, forecasts, metrics
from panelworks.operators.features import (
    LABEL,
    MODEL_FEATURES,
    ROW_KEY,
    SERIES_ORDER,
    TARGET,
)
from panelworks.operators.resampling import smote
from panelworks.operators.selection import (
    PANEL_COLUMNS,
    temporal_split,
    with_split_name,
)
from panelworks.operators.skew import union_all
from panelworks.rules import SCRIPT_RULES
from panelworks.sources.outputs import Outputs
from panelworks.study import Study
from panelworks.workspace import run_concurrently, materialize, create_literal_table

REGRESSION_CSV = "regression_results"
CLASSIFICATION_CSV = "classification_results"
REGRESSION_CSV_COLUMNS = ("geo", "time_period", "obs_value", "pred_cost")

FORESTS = {"regression": REGRESSION_FOREST, "classification": DIRECTION_FOREST}
PREDICTION_COLUMNS = ("pred_cost", "pred_label", *DIRECTION_FOREST.probabilities)


def export_regression(
    study: Study, model: Model, outputs: Outputs
) -> tuple[DataFrame, dict]:
    """Write a rounded prediction for every feature row; return the rows and the test metrics."""
    scored = materialize(
        model.score(study.features).select(*PANEL_COLUMNS, TARGET, "pred_cost")
    )
    test_metrics = evaluate(model.spec, temporal_split(scored)[1])
    outputs.report("regression_metrics", test_metrics)
    rounded = scored.withColumn("pred_cost", round_half_even("pred_cost"))
    outputs.csv(REGRESSION_CSV, rounded.select(*REGRESSION_CSV_COLUMNS))
    return rounded, test_metrics


def export_classification(
    study: Study, model: Model, outputs: Outputs
) -> tuple[DataFrame, dict]:
    """Write rounded class probabilities for the test set; return the rows and the test metrics."""
    scored = materialize(model.score(study.split()[1]))
    test_metrics = evaluate(model.spec, scored)
    class_report = build_class_report(model.spec, scored)
    outputs.report("classification_metrics", test_metrics | {"classes": class_report})
    prob_cols = [round_half_even(name).alias(name) for name in model.spec.probabilities]
    return (
        outputs.csv(
            CLASSIFICATION_CSV, scored.select(*PANEL_COLUMNS, LABEL, *prob_cols)
        ),
        test_metrics,
    )


def regression_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_depth: int | None = FOREST_DEPTH,
    max_bins: int | None = MAX_BINS,
) -> DataFrame:
    """Fit the regression forest on the training set and export predictions for all rows."""
    study = Study.open(spark, data_dir)
    model = fit(REGRESSION_FOREST.with_limits(max_depth, max_bins), study.split()[0])
    predictions, _ = export_regression(study, model, Outputs(spark, out_dir))
    return predictions


def classification_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_depth: int | None = FOREST_DEPTH,
    max_bins: int | None = MAX_BINS,
) -> DataFrame:
    """Fit the direction forest on the training set and export test set class probabilities."""
    study = Study.open(spark, data_dir)
    model = fit(DIRECTION_FOREST.with_limits(max_depth, max_bins), study.split()[0])
    predictions, _ = export_classification(study, model, Outputs(spark, out_dir))
    return predictions


def save_forests(
    train: DataFrame,
    outputs: Outputs,
    max_depth: int | None = FOREST_DEPTH,
    max_bins: int | None = MAX_BINS,
) -> list[Model]:
    """Fit the regression and direction forests and save them under ``models``."""

    def fit_and_save(name: str, spec: ModelSpec) -> Model:
        model = fit(spec.with_limits(max_depth, max_bins), train)
        model.save(outputs.spark, outputs.claim(f"models/{name}"))
        outputs.record(f"models/{name}")
        return model

    return run_concurrently(
        outputs.spark, *[partial(fit_and_save, *item) for item in FORESTS.items()]
    )


def load_forests(spark: SparkSession, models_dir: str) -> list[Model]:
    return run_concurrently(
        spark, *[partial(Model.load, spark, f"{models_dir}/{name}") for name in FORESTS]
    )


def batch_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    max_depth: int | None = FOREST_DEPTH,
    max_bins: int | None = MAX_BINS,
) -> DataFrame:
    """Score the test set with the forests saved in ``models_dir``, or fit new ones if it is unset.

    Writes one CSV per model under ``predictions``, plus the test metrics and a log.
    """
    outputs = Outputs(spark, out_dir)
    train, test = Study.open(spark, data_dir).split()
    if models_dir is None:
        save_forests(train, outputs, max_depth, max_bins)
    return score_with_saved_forests(test, models_dir or outputs.path("models"), outputs)


def score_with_saved_forests(
    df: DataFrame, models_dir: str, outputs: Outputs
) -> DataFrame:
    """Score feature rows without refitting; write the predictions, test metrics and a log."""
    models = load_forests(outputs.spark, models_dir)
    for model in models:
        df = model.score(df)
    scored = materialize(df.select(*PANEL_COLUMNS, TARGET, LABEL, *PREDICTION_COLUMNS))
    test_metrics = {}
    for name, spec in zip(FORESTS, (model.spec for model in models)):
        columns = [*PANEL_COLUMNS, spec.target, spec.prediction, *spec.probabilities]
        outputs.csv(f"predictions/{name}", scored.select(*columns))
        test_metrics[name] = evaluate(spec, temporal_split(scored)[1])
    outputs.report("metrics", test_metrics)
    outputs.write_log()
    return scored


def deep_forest_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Fit both forests without depth or bin limits, save them, and score all rows.

    If ``models_dir`` is set, skips training and scores with the forests saved there. Writes one
    CSV per model under ``predictions``, plus the test metrics and a log.
    """
    study = Study.open(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    if models_dir is None:
        save_forests(study.split()[0], outputs, max_depth=None, max_bins=None)
    scored = score_with_saved_forests(
        study.features, models_dir or outputs.path("models"), outputs
    )
    base_cols = "row_id", "geo", "time_period", "split_name", "obs_value", TARGET, LABEL
    return with_split_name(scored).select(*base_cols, *PREDICTION_COLUMNS)


def next_year_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on all years and forecast each area's change one year past its latest observation."""
    features = Study.open(spark, data_dir, SCRIPT_RULES).features
    last_row = F.max(struct(*SERIES_ORDER, *MODEL_FEATURES))
    latest = features.groupBy("geo").agg(last_row.alias("row")).select("geo", "row.*")
    forecast = fit(REGRESSION_FOREST, features).score(latest)
    forecast_period = (col("time_period") + 1).alias("forecast_period")
    return Outputs(spark, out_dir).csv(
        "forecasts",
        forecast.select(
            "geo", "time_period", "obs_value", forecast_period, "pred_cost"
        ),
    )


def forest_forecast_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the regression forest's predictions with each area's observed series."""
    study = Study.open(spark, data_dir)
    scored = fit(REGRESSION_FOREST, study.split()[0]).score(study.features)
    return forecasts.align_forecasts(scored, "pred_cost")


def smote_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the direction classes in the training set with SMOTE oversampling."""
    return _oversample(Study.open(spark, data_dir).split()[0])


def _oversample(train: DataFrame) -> DataFrame:
    return smote(train, ROW_KEY, LABEL, MODEL_FEATURES)


def _fit_direction_forests(
    train: DataFrame, variants: Sequence[str]
) -> dict[str, Model]:
    """Fit one direction forest per balancing variant: base, SMOTE or class-weighted.

    Class weights change neither the rows nor the trees' bootstrap samples, so the variants
    without oversampling share one training layout.
    """
    spark = train.sparkSession
    non_smote_variants = [variant for variant in variants if variant != "smote"]

    def fit_variant(layout: TrainingLayout, variant: str) -> Model:
        if variant == "weighted":
            codes = encoding.fit_label_codes(train, LABEL)
            weight_by_label = dict(codes.select(LABEL, "class_weight").collect())
            weights = tuple(weight_by_label.get(label, 1.0) for label in LABELS)
            layout = replace(layout, spec=replace(layout.spec, class_weights=weights))
        return fit_from_layout(layout)

    def fit_without_smote() -> dict[str, Model]:
        layout = TrainingLayout.arrange(DIRECTION_FOREST, train)
        tasks = [
            partial(fit_variant, layout, variant) for variant in non_smote_variants
        ]
        return dict(zip(non_smote_variants, run_concurrently(spark, *tasks)))

    def fit_with_smote() -> dict[str, Model]:
        if "smote" not in variants:
            return {}
        return {"smote": fit(DIRECTION_FOREST, _oversample(train))}

    non_smote_models, smote_models = run_concurrently(
        spark, fit_without_smote, fit_with_smote
    )
    return {variant: (non_smote_models | smote_models)[variant] for variant in variants}


def compare_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class balancing strategies by their per-class metrics on the same test set."""
    train, test = Study.open(spark, data_dir).split()
    models = _fit_direction_forests(train, ["base", "smote", "weighted"])
    scored = union_all(
        m.score(test).withColumn("variant", lit(v)) for v, m in models.items()
    )
    counts = materialize(
        metrics.confusion_counts(scored, LABEL, "pred_label", ["variant"])
    )
    pivoted = counts.groupBy("variant", col("true_label").alias("class_label")).pivot(
        "pred_label", list(LABELS)
    )
    return (
        pivoted.sum("n_rows")
        .fillna(0)
        .join(
            metrics.compute_class_scores(counts, ["variant"]),
            ["variant", "class_label"],
        )
        .join(metrics.classifier_metrics(counts, ["variant"]), "variant")
        .select(
            "variant",
            col("class_label").alias(LABEL),
            "support",
            *[col(label).alias(f"n_{label}") for label in LABELS],
            *[
                col(f"{x}_score").alias(f"class_{x}")
                for x in ("precision", "recall", "f1")
            ],
            "accuracy",
            "balanced_accuracy",
            "weighted_f1",
        )
    )


def _rank_feature_importances(
    spark: SparkSession, models: dict[str, Model]
) -> DataFrame:
    ranked = [
        (variant, feature, importance, rank)
        for variant, model in models.items()
        for rank, (feature, importance) in enumerate(
            model.importances().items(), start=1
        )
    ]
    schema = "variant string, feature string, importance double, importance_rank int"
    return create_literal_table(spark, ranked, schema)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance in the direction forest, with and without oversampling."""
    train, _ = Study.open(spark, data_dir).split()
    return _rank_feature_importances(
        spark, _fit_direction_forests(train, ["base", "smote"])
    )


def regression_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance in the regression forest."""
    train, _ = Study.open(spark, data_dir).split()
    return _rank_feature_importances(
        spark, {"base": fit(REGRESSION_FOREST, train)}
    ).drop("variant")


def _fit_and_evaluate(spec: ModelSpec, train: DataFrame, test: DataFrame) -> dict:
    return evaluate(spec, fit(spec, train).score(test))


def _evaluate_on_shared_layout(
    specs: Sequence[ModelSpec], train: DataFrame, test: DataFrame
) -> dict[ModelSpec, dict]:
    """Return the test metrics per spec. The specs must differ only in tree count and depth."""
    layout = TrainingLayout.arrange(specs[0], train)

    def evaluate_spec(spec: ModelSpec) -> tuple[ModelSpec, dict]:
        model = fit_from_layout(layout.resized(spec.n_trees, spec.max_depth))
        return spec, evaluate(spec, model.score(test))

    return dict(
        run_concurrently(
            train.sparkSession, *[partial(evaluate_spec, spec) for spec in specs]
        )
    )


def _get_regression_metrics(model_metrics: dict) -> tuple:
    return model_metrics["rmse"], model_metrics["mae"], model_metrics["r2"]


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tree_counts: Sequence[int] = (25, 50, 100),
    depths: Sequence[int] = (3, 5, 8),
    last_fit_year: int = 2012,
) -> DataFrame:
    """Grid search the regression forest's tree count and depth.

    The last training years are held out for validation, so the test set does not influence the
    selection. The best model is refitted on the full training set and its test metrics reported.
    """
    train, test = Study.open(spark, data_dir).split()
    fit_df, holdout = temporal_split(train, last_fit_year)
    grid = [
        replace(REGRESSION_FOREST, n_trees=n_trees, max_depth=max_depth)
        for n_trees, max_depth in sorted(product(tree_counts, depths), reverse=True)
    ]
    layout = TrainingLayout.arrange(REGRESSION_FOREST, fit_df)

    def evaluate_on_holdout(spec: ModelSpec) -> dict:
        model = fit_from_layout(layout.resized(spec.n_trees, spec.max_depth))
        return evaluate(spec, model.score(holdout))

    results = run_concurrently(
        spark, *[partial(evaluate_on_holdout, spec) for spec in grid]
    )
    n_fit = fit_df.count()
    baseline = baseline_score(REGRESSION_FOREST, fit_df, holdout)
    grid_results = create_literal_table(
        spark,
        [
            (
                spec.n_trees,
                spec.max_depth,
                n_fit,
                result["n_rows"],
                baseline,
                *_get_regression_metrics(result),
            )
            for spec, result in zip(grid, results)
            if result["n_rows"]
        ],
        "n_trees int, max_depth int, n_fit long, n_holdout long, baseline_rmse double, "
        "rmse double, mae double, r2 double",
    )
    grid_results = metrics.mark_best(
        grid_results, col("rmse"), ["n_trees", "max_depth"], tolerance=0
    )
    if (
        best_params := grid_results.filter("is_best")
        .select("n_trees", "max_depth")
        .first()
    ):
        test_metrics = _fit_and_evaluate(
            replace(REGRESSION_FOREST, **best_params.asDict()), train, test
        )
        Outputs(spark, out_dir).report(
            "best_forest_metrics", best_params.asDict() | test_metrics
        )
    return grid_results


def outlier_effect_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test metrics of trees and forests with and without outlier removal."""
    model_specs = {
        "tree": (REGRESSION_TREE, DIRECTION_TREE),
        "forest": (REGRESSION_FOREST, DIRECTION_FOREST),
    }

    def evaluate_variant(variant: str, study: Study) -> list[tuple]:
        train, test = study.split()
        tasks = [
            partial(_evaluate_on_shared_layout, specs, train, test)
            for specs in zip(*model_specs.values())
        ]
        reg_results, clf_results = run_concurrently(spark, *tasks)
        results = reg_results | clf_results
        split_stats = (
            train.count(),
            test.count(),
            baseline_score(REGRESSION_FOREST, train, test),
        )
        return [
            (
                variant,
                name,
                *split_stats,
                *_get_regression_metrics(results[reg_spec]),
                results[clf_spec]["weighted_f1"],
            )
            for name, (reg_spec, clf_spec) in model_specs.items()
        ]

    variants = Study.open(spark, data_dir).outlier_variants()
    variant_results = run_concurrently(
        spark, *[partial(evaluate_variant, *variant) for variant in variants.items()]
    )
    return create_literal_table(
        spark,
        [row for rows in variant_results for row in rows],
        "variant string, model_name string, n_train long, n_test long, baseline_rmse double, "
        "rmse double, mae double, r2 double, weighted_f1 double",
    )
