"""Validate forests by recomputing every node from the bootstrap sample rows that reach it."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelworks import settings
from panelworks.functions.direction import LABELS
from panelworks.kernels import parcels
from panelworks.kernels.arrays import lists
from panelworks.kernels.bag_sums import BagSums
from panelworks.kernels.bags import BootstrapSampler
from panelworks.kernels.nodes import LEAF, TreeRouter
from panelworks.kernels.parcels import SampledRows
from panelworks.kernels.splits import SplitRule
from panelworks.models import forestry, layout
from panelworks.models.estimators import Model, fit, fit_from_layout
from panelworks.models.forests import TREE_TOP_PART, EnsemblePredictor
from panelworks.models.layout import TrainingLayout
from panelworks.models.specs import DIRECTION_FOREST, REGRESSION_FOREST
from tests.compare import collect_sorted_rows

FEATURES = ("a", "b", "c", "d")
REGRESSION_SPEC = replace(
    REGRESSION_FOREST, features=FEATURES, n_trees=3, categories=(("d", 4),)
)
CLASSIFICATION_SPEC = replace(DIRECTION_FOREST, features=FEATURES, n_trees=3)


def make_noisy_rows(n_rows: int, seed: int = 0) -> pd.DataFrame:
    """Generate rows with a weak signal and many ties; a third are duplicates of a single row."""
    rng = np.random.default_rng(seed)
    a, b, noise = rng.normal(size=(3, n_rows))
    c = rng.integers(2, size=n_rows)
    d = rng.integers(4, size=n_rows)
    cost = (a + b * c + 2 * (d == 2) + noise).round(1)
    label = np.array(LABELS)[np.digitize(cost, [0, 1.5])]
    pdf = pd.DataFrame(
        dict(a=a, b=b.round(1), c=c, d=d, target_cost=cost, label_variation=label)
    )
    return pdf.iloc[np.arange(n_rows).clip(n_rows // 3)].reset_index(drop=True)


def with_branch_draws(spark, max_samples: int):
    session = spark.newSession()
    session.conf.set(settings.MAX_SUBTREE_SAMPLES.key, max_samples)
    return session


def nodes_by_path(model: Model) -> dict[tuple[int, str], tuple]:
    """Index nodes by tree number and L/R path, following links from tree tops to subtrees."""
    nodes_by_id = {
        (x.grove, x.part, x.node_no): x for x in model.fitted.nodes.collect()
    }
    result = {}
    stack = [("", node) for node in nodes_by_id.values() if node.depth == 0]
    while stack:
        path, node = stack.pop()
        if node.branch_part != TREE_TOP_PART:
            node = nodes_by_id[node.grove, node.branch_part, node.left_no]
        result[node.tree_no, path] = node
        for offset, side in enumerate("LR" if node.feature != LEAF else ""):
            stack.append(
                (path + side, nodes_by_id[node.grove, node.part, node.left_no + offset])
            )
    return result


def left_split_mask(
    spec, feature: int, threshold: float, values: np.ndarray
) -> np.ndarray:
    column = values[..., feature]
    return column == threshold if spec.is_category[feature] else column <= threshold


def drawn_rows(spec, train_df) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the features and encoded targets of each tree's bootstrap sample."""
    train_layout = TrainingLayout.arrange(spec, train_df)
    pdf = train_layout.rows.toPandas()
    counts = np.zeros((spec.n_trees, train_layout.rows.count()), int)
    slot_ranges = pdf[["first_slot", "end_slot"]].to_numpy()
    for _, bag in train_layout.lottery.bags([slot_ranges], range(spec.n_trees)):
        counts[bag.tree, bag.row] = bag.times
    assert set(counts.sum(axis=1)) == {train_df.count()}
    values = np.stack(pdf.vector)
    labels = pdf.label.to_numpy()
    return [
        (values.repeat(repeats, axis=0), labels.repeat(repeats)) for repeats in counts
    ]


def assert_fully_grown(model: Model, train_df) -> None:
    """Assert that node statistics match their samples, splits are optimal and no leaf can split."""
    spec, nodes = model.spec, nodes_by_path(model)
    bin_edges = TrainingLayout.arrange(spec, train_df).samples([0])[0].rule.edges

    def check_subtree(
        tree: int, path: str, values: np.ndarray, labels: np.ndarray
    ) -> None:
        node, weights = nodes[tree, path], np.ones(len(labels))
        targets = np.eye(3)[labels.astype(int)] if spec.classes else labels[:, None]
        weights = targets @ spec.class_weights if spec.class_weights else weights

        def impurity(mask: np.ndarray) -> float:
            mean = np.average(targets[mask], axis=0, weights=weights[mask])
            return weights[mask] @ ((targets[mask] - mean) ** 2).sum(axis=1)

        def compute_split_costs(feature: int) -> dict[float, float]:
            thresholds = distinct = np.unique(values[:, feature])
            if not spec.is_category[feature]:
                thresholds = (
                    bin_edges[feature]
                    if bin_edges
                    else distinct[:-1] / 2 + distinct[1:] / 2
                )
            masks = {t: left_split_mask(spec, feature, t, values) for t in thresholds}
            return {
                t: impurity(x) + impurity(~x)
                for t, x in masks.items()
                if 0 < x.sum() < len(x)
            }

        assert node.n_draws == len(labels) and node.depth == len(path)
        assert node.outcome == pytest.approx(np.average(targets, 0, weights), abs=1e-9)
        split_costs = [
            compute_split_costs(feature) for feature in range(len(spec.features))
        ]
        can_split = (
            len(set(labels)) > 1 and any(split_costs) and len(path) != spec.max_depth
        )
        assert (node.feature != LEAF) == can_split
        if can_split:
            candidates = [split_costs[node.feature]] if spec.classes else split_costs
            min_cost = min(
                cost for feature_costs in candidates for cost in feature_costs.values()
            )
            assert split_costs[node.feature][node.threshold] == pytest.approx(
                min_cost, abs=1e-9
            )
            assert node.gain == pytest.approx(
                impurity(weights > 0) - min_cost, abs=1e-9
            )
            left_mask = left_split_mask(spec, node.feature, node.threshold, values)
            check_subtree(tree, path + "L", values[left_mask], labels[left_mask])
            check_subtree(tree, path + "R", values[~left_mask], labels[~left_mask])

    for tree, bag in enumerate(drawn_rows(spec, train_df)):
        check_subtree(tree, "", *bag)


def assert_predictions_equal_tree_mean(model: Model, df) -> None:
    spec = model.spec
    nodes = nodes_by_path(model)
    scored = model.score(df).toPandas()

    def predict(tree: int, values: np.ndarray, path: str = "") -> list[float]:
        while (node := nodes[tree, path]).feature != LEAF:
            path += (
                "L"
                if left_split_mask(spec, node.feature, node.threshold, values)
                else "R"
            )
        return node.outcome

    features = scored[list(spec.features)].fillna(np.inf).to_numpy()
    expected = [
        np.mean([predict(t, x) for t in range(spec.n_trees)], axis=0) for x in features
    ]
    assert len(scored) == df.count()
    np.testing.assert_allclose(
        scored[spec.probabilities or ["pred_cost"]], expected, atol=1e-9
    )


SPECS = {
    "costs": REGRESSION_SPEC,
    "weighted calls": replace(CLASSIFICATION_SPEC, class_weights=(0.5, 2.0, 1.25)),
    "full calls": CLASSIFICATION_SPEC.with_limits(None),
    "exact costs": REGRESSION_SPEC.with_limits(None, None),
    "exact limited calls": CLASSIFICATION_SPEC.with_limits(3, None),
}


@pytest.mark.parametrize("name", SPECS)
def test_trees_are_fully_grown_saved_and_averaged(spark, tmp_path, name):
    train_df = spark.createDataFrame(make_noisy_rows(240))
    test_pdf = make_noisy_rows(60, seed=1)
    test_pdf.loc[::7, "a"] = np.nan
    model = fit(SPECS[name], train_df)
    test_df = spark.createDataFrame(test_pdf)
    assert_fully_grown(model, train_df)
    assert_predictions_equal_tree_mean(model, test_df)
    model.save(spark, str(tmp_path))
    assert collect_sorted_rows(
        Model.load(spark, str(tmp_path)).score(test_df)
    ) == collect_sorted_rows(model.score(test_df))


@pytest.mark.parametrize(
    "spec", [REGRESSION_SPEC, CLASSIFICATION_SPEC], ids=["costs", "calls"]
)
def test_trees_are_independent_of_buckets_tree_groups_and_subtree_size(
    spark, monkeypatch, spec
):
    def fit_and_summarize(session) -> tuple[Model, dict]:
        model = fit(
            spec.with_limits(4, None), session.createDataFrame(make_noisy_rows(240))
        )
        nodes = nodes_by_path(model).items()
        return model, {
            key: (x.feature, x.threshold, x.gain, x.outcome) for key, x in nodes
        }

    top_only_model, expected = fit_and_summarize(with_branch_draws(spark, 1))
    assert top_only_model.fitted.nodes.where(f"part != {TREE_TOP_PART}").isEmpty()
    monkeypatch.setattr(layout, "_SMALL_BUCKET_ROWS", 70)
    monkeypatch.setattr(forestry, "MAX_BRANCHES", 4)
    limited_session = with_branch_draws(spark, 130)
    limited_session.conf.set(settings.TASK_ROWS.key, 8)
    partitioned_model, actual = fit_and_summarize(limited_session)
    assert (
        actual == expected
        and partitioned_model.fitted.nodes.select("grove").distinct().count() == 2
    )
    assert_predictions_equal_tree_mean(
        partitioned_model, limited_session.createDataFrame(make_noisy_rows(200, seed=1))
    )


def test_leaves_of_the_same_class_keep_separate_probabilities(spark):
    labels = ["stabile"] * 500 + ["aumento"] * 200 + ["stabile"] * 300
    df = spark.createDataFrame(
        pd.DataFrame({"a": np.arange(1000) // 500, CLASSIFICATION_SPEC.target: labels})
    )
    model = fit(replace(DIRECTION_FOREST, features=("a",)), df)
    scored_df = model.score(df.select("a").distinct())
    assert collect_sorted_rows(scored_df, "a", "prob_aumento") == [
        (0, 0),
        (1, pytest.approx(0.4, abs=0.01)),
    ]


@pytest.mark.parametrize("max_depth", [5, None])
def test_single_valid_row_produces_root_only_trees(spark, max_depth):
    df = spark.createDataFrame(
        make_noisy_rows(3).assign(target_cost=[np.inf, None, -2.5])
    )
    model = fit(REGRESSION_SPEC.with_limits(max_depth), df)
    assert model.greatest_depth() == 0 and set(model.importances().values()) == {0}
    assert collect_sorted_rows(model.score(df), "pred_cost") == [(-2.5,)] * 3


def test_bootstrap_samples_are_exact_size_uniform_and_consistent_across_row_subsets():
    slot_ranges = np.column_stack([np.arange(301), np.r_[1:301, 450]])

    def count_draws(slot_ranges: np.ndarray) -> np.ndarray:
        counts = np.zeros((200, len(slot_ranges)))
        for _, bag in BootstrapSampler(450, seed=1, run_slots=16).bags(
            [slot_ranges], range(200)
        ):
            counts[bag.tree, bag.row] = bag.times
        return counts

    counts = count_draws(slot_ranges)
    assert set(counts.sum(axis=1)) == {450} and counts[:, -1].mean() == pytest.approx(
        150, abs=3
    )
    assert counts[:, :-1].mean(axis=0) == pytest.approx(1, abs=5 / 200**0.5)
    assert counts[:, :-1].var() == pytest.approx(1, abs=0.03)
    assert np.array_equal(count_draws(slot_ranges[40:250:9]), counts[:, 40:250:9])


@pytest.mark.parametrize("has_margin", [True, False])
def test_row_block_has_samples_for_each_replicate_and_draws_them_once(
    monkeypatch, has_margin
):
    sampler = BootstrapSampler(9000, seed=1, run_slots=64)
    bounds = np.r_[3000:3300, 4000]
    slot_ranges = np.column_stack([bounds[:-1], bounds[1:]])
    values = np.arange(300.0)
    columns = ["vector", "label", "first_slot", "end_slot"]
    if not has_margin:
        monkeypatch.setattr(parcels, "_with_margin", lambda *_: (3000, 4000))
    row_block = parcels.pack(
        pa.table([lists(values[:, None]), values, *slot_ranges.T], columns), sampler, 5
    )
    expected, actual = np.zeros((2, 4, 300, 5), int)
    for replicate, bag in sampler.bags(
        [sampler.resample(slot_ranges, x) for x in range(4)], range(5)
    ):
        expected[replicate, bag.row, bag.tree] = bag.times
    if has_margin:
        monkeypatch.delattr(BootstrapSampler, "times_drawn")
    for replicate, sampled in parcels.unpack_row_block(
        row_block.to_pylist()[0], sampler, 5, range(4)
    ):
        row_ids = sampled.labels.astype(int)
        for indices, counts in sampled.heaps(row_ids % 3):
            assert not np.ptp(row_ids[indices] % 3, axis=0).any()
            actual[replicate, row_ids[indices]] += counts
    assert np.array_equal(actual, expected)


@pytest.mark.parametrize(
    "spec", [REGRESSION_SPEC, CLASSIFICATION_SPEC], ids=["costs", "calls"]
)
def test_heavily_duplicated_row_can_span_multiple_row_blocks(spark, monkeypatch, spec):
    monkeypatch.setattr(layout, "_PARCEL_PAIRS", 3 * 35)
    train_df = spark.createDataFrame(make_noisy_rows(240))
    assert TrainingLayout.arrange(spec, train_df).parcels().count() == 7
    assert_fully_grown(fit(spec, train_df), train_df)


def test_rows_with_identical_split_decisions_are_scored_once(spark, monkeypatch):
    model = fit(
        REGRESSION_SPEC.with_limits(2), spark.createDataFrame(make_noisy_rows(240))
    )
    predictor = EnsemblePredictor(model.spec, model.fitted.table)
    routed_counts = []
    original_leaves = TreeRouter.leaves
    values = make_noisy_rows(3000, seed=1)[list(FEATURES)].to_numpy()
    expected = np.vstack([predictor.outcomes(row[None]) for row in values[::10]])
    monkeypatch.setattr(
        TreeRouter,
        "leaves",
        lambda *args: routed_counts.append(len(args[1])) or original_leaves(*args),
    )
    assert np.array_equal(predictor.outcomes(values)[::10], expected)
    assert sum(routed_counts) < 3 * 200


@pytest.mark.parametrize(
    "spec", [REGRESSION_SPEC, CLASSIFICATION_SPEC], ids=["costs", "calls"]
)
def test_deep_binned_trees_do_not_materialize_sampled_rows(spark, monkeypatch, spec):
    spec = spec.with_limits(None, 6)
    train_df = spark.createDataFrame(make_noisy_rows(600))

    def summarize_nodes(model: Model) -> dict:
        nodes = nodes_by_path(model).items()
        return {
            key: (x.feature, x.threshold, x.gain, x.n_draws, x.outcome)
            for key, x in nodes
        }

    with monkeypatch.context() as patch:
        patch.setattr(forestry, "MAX_GRID_CELLS", 0)
        expected = summarize_nodes(fit(spec, train_df))
    monkeypatch.setattr(layout, "_PARCEL_PAIRS", 3 * 150)
    monkeypatch.delattr(forestry, "drawn_rows")
    model = fit(spec, train_df)
    assert summarize_nodes(model) == expected
    assert_predictions_equal_tree_mean(
        model, spark.createDataFrame(make_noisy_rows(200, seed=1))
    )


@pytest.mark.parametrize("n_targets", [2, 3, 1000])
@pytest.mark.parametrize("name", ["costs", "weighted calls"])
def test_shallow_forests_do_not_rescan_data_per_level(
    spark, monkeypatch, name, n_targets
):
    spec = replace(SPECS[name], n_trees=13, categories=()).with_limits(7, 4)
    pdf = make_noisy_rows(300)
    pdf["target_cost"] = (10 * pdf.target_cost).round() % n_targets / 10
    monkeypatch.setattr(layout, "_PARCEL_PAIRS", 13 * 110)
    train_layout = TrainingLayout.arrange(spec, spark.createDataFrame(pdf))
    samples = train_layout.samples(range(3))
    original_fn = forestry.tallied_cuts
    scanned = []
    monkeypatch.setattr(
        forestry,
        "tallied_cuts",
        lambda *args: scanned.append(args[0]) or original_fn(*args),
    )
    actual = forestry.train_shallow_forests(train_layout, samples)
    assert not any(source is train_layout for source in scanned)
    monkeypatch.setattr(forestry, "HELD_SUM_BYTES", 0)
    assert [x.table for x in actual] == [
        x.table for x in forestry.train_shallow_forests(train_layout, samples)
    ]


def test_cell_aggregates_match_sampled_rows_for_any_cell_size():
    rng = np.random.default_rng(2)
    rule = SplitRule((), 1.0, (False,), (np.arange(40.0),), 1, 5)
    cells = np.r_[np.zeros(300, int), np.ones(300, int), rng.integers(2, 40, size=100)]
    labels = np.where(cells == 1, 7, rng.integers(-1, 2, size=700))
    counts = rng.poisson(size=(700, 4))
    merged = BagSums(rule, 4, 10**6)
    for task_rows in np.split(rng.permutation(700), 2):
        partial_sums = BagSums(rule, 4, 10**6)
        for batch in np.split(task_rows, 2):
            cum_counts = (
                np.pad(counts[batch], ((1, 0), (0, 0))).cumsum(axis=0).astype(np.uint8)
            )
            partial_sums.count(
                SampledRows(
                    1.0 * cells[batch, None], labels[batch], np.arange(176), cum_counts
                )
            )
        for chunk in partial_sums.bundles(0):
            merged.add(chunk.to_pylist()[0])
    assert sorted(merged.keys) == sorted(set(cells))
    for cell_idx, tree in np.ndindex(len(merged.keys), 4):
        sampled_labels = labels.repeat(
            counts[:, tree] * (cells == merged.keys[cell_idx])
        )
        actual = tuple(
            x[cell_idx, tree] for x in (merged.draws, merged.totals, merged.mixed)
        )
        assert actual == (
            len(sampled_labels),
            sampled_labels.sum(),
            len(set(sampled_labels)) > 1,
        )


def test_cell_predictions_are_cached_across_batches(spark, monkeypatch):
    model = fit(REGRESSION_SPEC, spark.createDataFrame(make_noisy_rows(240)))
    predictor = EnsemblePredictor(model.spec, model.fitted.table)
    routed_counts = []
    original_leaves = TreeRouter.leaves
    values = make_noisy_rows(600, seed=1)[list(FEATURES)].to_numpy()
    expected = [
        EnsemblePredictor(model.spec, model.fitted.table).outcomes(x[None])[0]
        for x in values[::-9]
    ]
    predictor.outcomes(values)
    monkeypatch.setattr(
        TreeRouter,
        "leaves",
        lambda *args: routed_counts.append(len(args[1])) or original_leaves(*args),
    )
    assert (
        np.array_equal(predictor.outcomes(values[::-9]), expected) and not routed_counts
    )


def test_training_rows_are_read_once(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    df = spark.createDataFrame(make_noisy_rows(33_000))
    train_layout = TrainingLayout.arrange(
        REGRESSION_SPEC, df.mapInArrow(count_rows, df.schema)
    )
    assert (train_layout.n_rows, train_layout.n_buckets, n_read.value) == (
        33_000,
        2,
        33_000,
    )


@pytest.mark.parametrize("seed", [0, 42, 2**40])
def test_bootstrap_sample_is_determined_by_seed(seed):
    draws = np.random.default_rng([seed, 0, 2, 1]).integers(50, size=50)
    counts = BootstrapSampler(50, seed).times_drawn(7, 31, n_trees=3)
    assert np.array_equal(counts[:, 2], np.bincount(draws, minlength=50)[7:31])


def test_forests_of_different_sizes_share_one_layout(spark):
    train_df = spark.createDataFrame(make_noisy_rows(240))
    train_layout = TrainingLayout.arrange(REGRESSION_SPEC, train_df)
    assert train_layout.resized(3, 2).parcels() is train_layout.parcels()
    expected_model = fit(replace(REGRESSION_SPEC, n_trees=5, max_depth=2), train_df)
    assert (
        fit_from_layout(train_layout.resized(5, 2)).fitted.table
        == expected_model.fitted.table
    )
