"""Helpers for comparing results regardless of row order, within a floating-point tolerance."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelworks.plans import sql
from panelworks.sources.tables import SCHEMAS


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql.definition(name)).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_cols = [pc.round(x, 7) for x in table.columns if pa.types.is_floating(x.type)]
    keys = pa.table(
        exact_cols + float_cols, names=[str(i) for i in range(table.num_columns)]
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual), _sort_table(expected)
    ):
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=2e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), err_msg=name
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    projected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in projected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
