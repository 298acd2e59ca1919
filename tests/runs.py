"""Helpers for declaring the jobs a test needs, so they can all run concurrently up front."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pytest

from tests.compare import run_reference_sql

# In order: the supplied tables, edge-case tables, edge-case tables with limits low enough to
# exercise every large-data code path, and empty tables.
SUPPLIED, AWKWARD, CRAMPED, EMPTY = DATASETS = (
    "supplied",
    "awkward",
    "cramped",
    "empty",
)


class JobCase(NamedTuple):
    job: Callable
    dataset: str


@dataclass(frozen=True)
class Run:
    """The result table and output files of a job run."""

    case: JobCase
    data_dir: str
    out_dir: Path
    table: pa.Table

    @property
    def rows(self) -> pd.DataFrame:
        return self.table.to_pandas()

    def expected(self, query: str) -> pd.DataFrame:
        return run_reference_sql(query, self.data_dir).to_pandas()

    def report(self, name: str):
        return json.loads((self.out_dir / f"{name}.json").read_text())

    def written_table(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self.out_dir / name)

    def written_csv(self, name: str) -> pd.DataFrame:
        part_files = sorted((self.out_dir / name).glob("*.csv"))
        dfs = [pd.read_csv(path, converters={"geo": str}) for path in part_files]
        return pd.concat([df for df in dfs if len(df)] or dfs, ignore_index=True)


def runs(*jobs: Callable, on: tuple[str, ...] = (SUPPLIED,)):
    """Parametrize the ``run`` fixture over every combination of job and dataset."""
    cases = [JobCase(job, dataset) for job in jobs for dataset in on]
    test_ids = [f"{case.job.__name__}-{case.dataset}" for case in cases]
    return pytest.mark.parametrize("run", cases, ids=test_ids, indirect=True)
