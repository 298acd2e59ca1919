"""A Parquet table that is updated incrementally by numbered batches of changes."""

import json
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from panelworks import settings
from panelworks.operators.skew import skew_safe_join
from panelworks.sources import files

_METADATA_COLUMNS = ("_retires", "_batch_no", "_bucket", "commit")


class ChangedInputError(ValueError):
    """Raised when an input has changed since the tables in a folder were built from it."""


def digest_of(rows: DataFrame) -> str:
    """Return an order-independent digest of a DataFrame's rows, including duplicates."""
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    # Split each hash in three so the sums fit in 64 bits; summing wide decimals is much slower.
    parts = (
        f"hash & {2**21 - 1}",
        f"shiftright(hash, 21) & {2**21 - 1}",
        "shiftright(hash, 42)",
    )
    hashes_df = rows.select(row_hash.alias("hash"))
    n_rows, *sums = hashes_df.selectExpr(
        "count(*)", *[f"sum({x})" for x in parts]
    ).first()
    total = (
        sum(part_sum << 21 * i for i, part_sum in enumerate(sums)) if n_rows else None
    )
    return f"{n_rows} {total}"


def check_input_digest(rows: DataFrame, folder: str, name: str) -> None:
    """Store the digest of ``rows`` on first use, and raise if it differs on a later call."""
    spark = rows.sparkSession
    path = f"{folder}/_{name}.digest"
    digest = digest_of(rows)
    stored_digest = files.read_text(spark, path) if files.exists(spark, path) else ""
    if not stored_digest:
        files.write_text(spark, path, digest)
    elif stored_digest != digest:
        raise ChangedInputError(
            f"{folder} was built from other {name}; start in a new folder"
        )


class _Commit(NamedTuple):
    batch_no: int
    is_snapshot: bool
    path: str


class IncrementalTable:
    """A merge-on-read table whose appends, upserts and deletes scale with batch size only.

    Each batch is written to a new folder containing its new rows and tombstones for the keys it
    deletes or replaces. A batch is committed only once its marker file exists, so an interrupted
    write leaves the previous state readable. Writes are idempotent: a committed batch number is
    skipped. Every ``compact_every`` batches, the table is compacted into a snapshot to keep reads
    fast. Files are never deleted, so earlier versions stay readable. Concurrent writers are not
    supported.

    If ``bucket_by`` is set to one of the key columns, files are partitioned by a hash of that
    column, so lookups by its values read only the matching partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        compact_every: int = 32,
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.compact_every = compact_every
        self.bucket_by = bucket_by

    def next_batch_no(self) -> int:
        """Return the next batch number. Batches with lower numbers are skipped."""
        return max((commit.batch_no + 1 for commit in self._commits()), default=0)

    def append(self, batch_no: int, rows: DataFrame) -> None:
        self._apply(batch_no, rows.withColumn("_retires", lit(False)))

    def upsert(self, batch_no: int, rows: DataFrame) -> None:
        """Insert ``rows``, replacing any existing rows with the same keys."""
        self.replace(batch_no, rows, rows)

    def replace(self, batch_no: int, keys: DataFrame, rows: DataFrame) -> None:
        """Delete existing rows matching ``keys`` and insert ``rows``, whose keys may differ."""
        tombstones_df = keys.select(*self.key, lit(True).alias("_retires"))
        inserts_df = rows.withColumn("_retires", lit(False))
        self._apply(
            batch_no, inserts_df.unionByName(tombstones_df, allowMissingColumns=True)
        )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the current rows, or the rows as they were just before batch ``before``.

        Return None if no batch had been committed by then. If ``near`` is given, read only the
        buckets that its ``bucket_by`` values hash to.
        """
        commits = [c for c in self._commits() if before is None or c.batch_no < before]
        if not commits:
            return None
        active = self._since_snapshot(commits)
        changes_df = self._changes(active)
        if near is not None:
            buckets_df = near.select(
                self._bucket(self._layout(active[0])["n_buckets"])
            ).distinct()
            changes_df = changes_df.filter(
                col("_bucket").isin([b for (b,) in buckets_df.collect()])
            )
        df = changes_df.filter(~col("_retires"))
        if self.key and len(active) > 1:
            tombstones_df = (
                changes_df.filter(
                    col("_retires") & (col("_batch_no") > active[0].batch_no)
                )
                .groupBy(*self.key)
                .agg(F.max("_batch_no").alias("_retired_by"))
            )
            df = skew_safe_join(df, tombstones_df, self.key, "left").filter(
                col("_retired_by").isNull() | (col("_batch_no") >= col("_retired_by"))
            )
        return df.select(*changes_df.drop(*_METADATA_COLUMNS).columns)

    def added_by(self, batch_no: int) -> DataFrame:
        """Return the rows inserted or updated by one batch, for change feed consumers."""
        commits = [
            c for c in self._commits() if c.batch_no == batch_no and not c.is_snapshot
        ]
        return self._changes(commits).filter(~col("_retires")).drop(*_METADATA_COLUMNS)

    def _apply(self, batch_no: int, changes_df: DataFrame) -> None:
        if batch_no < self.next_batch_no():
            return
        self._commit(batch_no, "changes", changes_df)
        if self.key and len(self._since_snapshot(self._commits())) > self.compact_every:
            self._commit(
                batch_no, "snapshot", self.read().withColumn("_retires", lit(False))
            )

    def _commit(self, batch_no: int, commit_type: str, changes_df: DataFrame) -> None:
        if previous_commits := self._commits():
            n_buckets = self._layout(previous_commits[0])["n_buckets"]
        else:
            n_buckets = settings.STORE_BUCKETS.get(self.spark)
        path = (
            f"{self.folder}/commit={batch_no:010d}-{commit_type}-{uuid.uuid4().hex[:8]}"
        )
        commit_df = changes_df.withColumns(
            {
                "_batch_no": lit(batch_no).cast("long"),
                "_bucket": self._bucket(n_buckets),
            }
        )
        if self.bucket_by:
            commit_df.hint("rebalance", "_bucket").write.parquet(
                path, partitionBy="_bucket"
            )
        else:
            # Avoid partitionBy, which sorts the rows even when there is only one bucket.
            commit_df.drop("_bucket").write.parquet(f"{path}/_bucket=0")
        layout = {"n_buckets": n_buckets, "schema": commit_df.schema.jsonValue()}
        files.write_text(self.spark, f"{path}/_layout.json", json.dumps(layout))
        files.write_text(self.spark, f"{path}.done", "")

    def _bucket(self, n_buckets: int) -> Column:
        return (
            pmod(F.hash(xxhash64(self.bucket_by)), n_buckets)
            if self.bucket_by
            else lit(0)
        )

    def _layout(self, commit: _Commit) -> dict:
        return json.loads(files.read_text(self.spark, f"{commit.path}/_layout.json"))

    def _changes(self, commits: list[_Commit]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self._layout(commits[0])["schema"])
        )
        return reader.option("basePath", self.folder).parquet(
            *[c.path for c in commits]
        )

    def _commits(self) -> list[_Commit]:
        names = files.list_names(self.spark, self.folder)
        markers = [
            re.fullmatch(r"(commit=(\d+)-(changes|snapshot)-\w+)\.done", x)
            for x in names
        ]
        return sorted(
            _Commit(
                int(marker[2]), marker[3] == "snapshot", f"{self.folder}/{marker[1]}"
            )
            for marker in markers
            if marker
        )

    @staticmethod
    def _since_snapshot(commits: list[_Commit]) -> list[_Commit]:
        start = max((i for i, c in enumerate(commits) if c.is_snapshot), default=0)
        return commits[start:]
