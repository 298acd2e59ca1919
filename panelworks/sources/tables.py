"""The input tables and their declared schemas."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# The twelve columns of a statistical extract, in their standard order.
EXTRACT_COLUMNS = {
    "dataflow": "string",
    "last_update": "string",
    "freq": "string",
    "indic_bt": "string",
    "cpa2_1": "string",
    "s_adj": "string",
    "unit": "string",
    "geo": "string",
    "time_period": "int",
    "obs_value": "double",
    "obs_flag": "string",
    "conf_status": "string",
}

# Extract columns required by the study. The others are descriptive metadata.
REQUIRED_COLUMNS = ("row_id", "indic_bt", "unit", "geo", "time_period", "obs_value")

_BACKTEST_KEYS = {
    "case_id": "bigint",
    "model_name": "string",
    "round_no": "int",
    "geo": "string",
    "time_period": "int",
}

SCHEMAS = {
    "observations": {"row_id": "bigint", **EXTRACT_COLUMNS},
    "extract_lines": {
        "line_id": "bigint",
        "file_id": "bigint",
        "line_no": "int",
        "line_text": "string",
    },
    "revisions": {
        "revision_id": "bigint",
        "published_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "change_kind": "string",
        "indic_bt": "string",
        "cpa2_1": "string",
        "unit": "string",
        "geo": "string",
        "time_period": "int",
        "obs_value": "double",
        "obs_flag": "string",
        "remark": "string",
    },
    "memberships": {"agg_code": "string", "member_geo": "string", "src_order": "int"},
    "country_codes": {"alpha2": "string", "alpha3": "string", "macro_zone": "string"},
    "cost_backtests": {
        **_BACKTEST_KEYS,
        "obs_value": "double",
        "actual": "double",
        "predicted": "double",
    },
    "direction_backtests": {
        **_BACKTEST_KEYS,
        "true_label": "string",
        "pred_label": "string",
    },
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Collection[str]):
        super().__init__(f"{source} lacks the needed column(s): {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame,
    schema: dict[str, str],
    source: str,
    required: Collection[str] | None = None,
) -> DataFrame:
    """Select the columns in ``schema`` from ``df`` and cast them to their declared types.

    Column names are matched case-insensitively, with spaces treated as underscores. A missing
    column raises an error if it is ``required`` (all are by default) and is null otherwise.
    """
    columns = {
        name.lstrip(BYTE_ORDER_MARK).lower().replace(" ", "_"): f"`{name}`"
        for name in reversed(df.columns)
    }
    missing = [
        name
        for name in (schema if required is None else required)
        if name not in columns
    ]
    if missing:
        raise MissingColumnsError(source, missing)
    return df.selectExpr(
        *[
            f"CAST({columns.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        ]
    )


@dataclass(frozen=True)
class InputTables:
    """Reads input tables from a folder where each is stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return conform_to_schema(
            self.spark.read.parquet(self.path(name)), SCHEMAS[name], self.path(name)
        )
