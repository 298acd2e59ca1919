"""Tests for bias-variance decomposition: duplicate test rows and refits from binned aggregates."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from panelworks.models.layout import TrainingLayout
from panelworks.operators.decomposition import decompose_error_rate
from tests.compare import collect_sorted_rows
from tests.core.test_forests import CLASSIFICATION_SPEC, make_noisy_rows


def test_replicate_cell_counts_match_sampled_rows(spark):
    layout = TrainingLayout.arrange(
        CLASSIFICATION_SPEC.with_limits(5, 4),
        spark.createDataFrame(make_noisy_rows(200)),
    )
    (sample,), expected = layout.samples([3]), Counter()
    for features, label, count in layout.drawn(3).collect():
        expected[(*sample.rule.codes(np.array([features])).ravel(), label)] += count
    actual = [
        ((*bins, label), count)
        for bins, label, count in collect_sorted_rows(layout.drawn_cells(sample))
    ]
    assert actual == sorted(expected.items())
