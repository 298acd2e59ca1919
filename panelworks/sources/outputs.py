"""Output folders for a job's Parquet tables, CSV files and reports."""

import json
import logging
import re
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelworks.sources import files
from panelworks.workspace import new_checkpoint_path

logger = logging.getLogger(__name__)

# Use standard CSV quoting and disable whitespace trimming, as spaces are significant in area codes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a null sentinel that never occurs, an empty field is read as null and "" as an empty string.
_CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": True, "nullValue": "\x00"}


class Outputs:
    """Stores named outputs in one folder. Reusing a name overwrites only that output.

    If ``folder`` is omitted, a new folder in the session's shared directory is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_checkpoint_path(spark, "outputs")
        self.written: list[dict[str, str]] = []

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back."""
        df.write.parquet(self.claim(name), mode="overwrite")
        self.record(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV part files, each with a header, and read it back."""
        df.write.options(**CSV_OPTIONS).csv(self.claim(name), mode="overwrite")
        self.record(name)
        return self.read_csv(name, df.schema)

    def read_csv(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a CSV output. All columns are strings unless a schema is given."""
        return self.spark.read.options(**_CSV_READ_OPTIONS).csv(self.path(name), schema)

    def report(self, name: str, metrics: Any) -> None:
        """Write summary metrics to ``<name>.json`` and log them."""
        files.write_text(
            self.spark, self.claim(f"{name}.json"), json.dumps(metrics, indent=2)
        )
        logger.info("%s: %s", name, metrics)
        self.record(f"{name}.json")

    def record(self, name: str) -> None:
        """Record that an output was written, with the current timestamp."""
        self.written.append({"file": name, "written_at": datetime.now(UTC).isoformat()})
        logger.info("wrote %s", self.path(name))

    def write_log(self) -> None:
        """Write ``run_log.jsonl`` with one timestamped line per output written so far."""
        lines = "".join(json.dumps(entry) + "\n" for entry in self.written)
        files.write_text(self.spark, self.claim("run_log.jsonl"), lines)

    def claim(self, name: str) -> str:
        """Mark an output as about to be written and return its path."""
        return files.claim(self.spark, self.path(name))


class OutputVersions:
    """Versioned output folders. Only completed versions are visible to readers.

    An interrupted run leaves its version incomplete, and the next run reuses that version.
    """

    _MARKER = "_COMPLETE"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_checkpoint_path(spark, "versions")

    def completed(self) -> list[int]:
        """Return the completed version numbers in ascending order."""
        names = files.list_names(self.spark, self.folder)
        versions = sorted(
            int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)
        )
        return [
            v
            for v in versions
            if files.exists(self.spark, f"{self.path(v)}/{self._MARKER}")
        ]

    def path(self, version: int) -> str:
        return f"{self.folder}/v{version:06d}"

    def current(self) -> str | None:
        """Return the path of the latest completed version, or None if there is none."""
        versions = self.completed()
        return self.path(versions[-1]) if versions else None

    def begin(self) -> Outputs:
        return Outputs(self.spark, self.path(max(self.completed(), default=0) + 1))

    def complete(self, outputs: Outputs) -> None:
        files.write_text(self.spark, outputs.path(self._MARKER), "")
