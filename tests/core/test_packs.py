"""Tests for the pack cross joins used to compute silhouette scores for many clusterings."""

from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col
from panelworks.operators import packs
from tests.compare import collect_sorted_rows


def test_each_pair_of_packs_is_joined_exactly_once(spark):
    def emit_first_ids(left_pack, right_packs):
        for right_pack in right_packs:
            yield pa.record_batch(
                {"a": [left_pack["id"][0].as_py()], "b": [right_pack["id"][0].as_py()]}
            )

    packed = packs.pack_rows(spark.newSession().range(60), col("id") % 6, 8, "id")
    joined_df = packs.cross_join_packs(packed, packed, emit_first_ids, "a long, b long")
    assert collect_sorted_rows(joined_df) == list(product(range(6), repeat=2))
    joined_df = packs.self_join_packs(packed, emit_first_ids, "a long, b long")
    expected = list(combinations_with_replacement(range(6), 2))
    assert (
        collect_sorted_rows(
            joined_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        )
        == expected
    )
