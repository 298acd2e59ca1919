import math
from statistics import NormalDist

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from panelworks.functions import direction, numeric, rolling
from panelworks.functions.normal import normal_quantile
from panelworks.workspace import create_literal_table


def evaluate(spark, expression, values):
    df = create_literal_table(spark, [(value,) for value in values], "x double")
    return [result for (result,) in df.select(expression).collect()]


def test_rounds_half_to_even_and_normalizes_negative_zero(spark):
    values = [0.25, 0.45, 1.6500000000000001, 3.3499999999999996, -0.04, None]
    rounded = evaluate(spark, numeric.round_half_even("x"), values)
    assert list(map(str, rounded)) == ["0.2", "0.4", "1.6", "3.4", "0.0", "None"]


@settings(max_examples=10, deadline=None, database=None)
@given(twentieths=st.lists(st.integers(-(10**9), 10**9), min_size=20, max_size=200))
def test_rounding_matches_numpy(spark, twentieths):
    values = [number / 20 for number in twentieths]
    assert (
        evaluate(spark, numeric.round_half_even("x"), values)
        == np.round(values, 1).tolist()
    )


def test_non_finite_values(spark):
    values = [1.5, math.inf, -math.inf, math.nan, None]
    assert evaluate(spark, numeric.finite_or_null("x"), values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    replaced = numeric.replace_non_finite("x", infinite=100, missing=0)
    assert evaluate(spark, replaced, values) == [1.5, 100, 100, 0, 0]


def test_variation_at_threshold_is_labeled_stable(spark):
    values = [15.000000000000002, 15.01, -15.0, -15.01, None]
    labels = evaluate(spark, direction.label_variation(col("x"), 15), values)
    assert labels == ["stabile", "aumento", "stabile", "diminuzione", None]


@pytest.mark.parametrize(
    ("absolute_base", "label"), [(False, "diminuzione"), (True, "aumento")]
)
def test_classifies_increase_from_negative_base(spark, absolute_base, label):
    label_col = direction.classify_direction(
        col("x"), lit(-0.8), 15, absolute_base=absolute_base
    )
    assert evaluate(spark, label_col, [8.5]) == [label]


def test_slope_matches_least_squares_fit(spark):
    values = [2.0, -1.0, 4.5, 3.0, 9.0]
    (slope,) = evaluate(
        spark, rolling.least_squares_slope([lit(value) for value in values]), [0.0]
    )
    assert slope == pytest.approx(np.polyfit(range(5), values, 1)[0])


def test_normal_quantile_is_accurate_in_extreme_tails(spark):
    probabilities = [1e-300, 1e-13, 1e-5, 0.07, 0.075, 0.3, 0.5, 0.93, 1 - 1e-12]
    quantiles = evaluate(spark, normal_quantile(col("x")), probabilities)
    assert quantiles == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1e-13
    )
