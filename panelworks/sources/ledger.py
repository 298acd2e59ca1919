"""Step-level checkpoints that let a restarted job skip its completed steps."""

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelworks import __version__
from panelworks.sources import files
from panelworks.sources.incremental import digest_of
from panelworks.sources.outputs import Outputs

logger = logging.getLogger(__name__)


class StepCheckpoints:
    """Tracks completed steps for ``inputs`` and ``parameters`` in the ``steps`` output subfolder.

    A step is skipped only if it previously ran with the same input rows (in any order) and the
    same parameters, and all of its outputs still exist and have not been overwritten since.
    Otherwise it reruns and overwrites its outputs.
    """

    def __init__(
        self, outputs: Outputs, inputs: Sequence[DataFrame], *parameters: object
    ):
        self.outputs = outputs
        cache_key = repr([__version__, *map(digest_of, inputs), *parameters])
        self.digest = hashlib.sha256(cache_key.encode()).hexdigest()

    def step(self, name: str, step_fn: Callable[[Outputs], Any]) -> Any:
        """Run a step unless it is checkpointed, and return its result after a JSON round trip.

        ``step_fn`` must write its outputs through the ``Outputs`` passed to it.
        """
        entry = self._entry(name, step_fn)
        self.outputs.written.extend(entry["written"])
        return entry["result"]

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return an intermediate table, computing and writing it unless it is checkpointed."""

        def write_table(outputs: Outputs) -> dict:
            return outputs.table(f"steps/{name}", compute()).schema.jsonValue()

        schema = StructType.fromJson(self._entry(name, write_table)["result"])
        return self.outputs.spark.read.schema(schema).parquet(
            self.outputs.path(f"steps/{name}")
        )

    def _entry(self, name: str, step_fn: Callable[[Outputs], Any]) -> dict:
        spark = self.outputs.spark
        path = self.outputs.path(f"steps/{name}.json")
        if entry := self._finished(path):
            logger.info("%s is done already", name)
            return entry
        step_store = Outputs(spark, self.outputs.folder)
        entry = {
            "digest": self.digest,
            "result": step_fn(step_store),
            "written": step_store.written,
        }
        entry_json = json.dumps(entry | {"claims": self._claims(step_store.written)})
        files.write_text(spark, files.claim(spark, path), entry_json)
        return json.loads(entry_json)

    def _finished(self, path: str) -> dict | None:
        """Return the checkpoint entry at ``path``, or None if it is missing, truncated or stale."""
        try:
            entry = json.loads(files.read_verified_text(self.outputs.spark, path) or "")
        except json.JSONDecodeError:
            return None
        is_valid = entry["digest"] == self.digest and entry["claims"] == self._claims(
            entry["written"]
        )
        return entry if is_valid else None

    def _claims(self, written: list[dict]) -> list[str | None]:
        paths = [self.outputs.path(entry["file"]) for entry in written]
        return [files.read_output_marker(self.outputs.spark, path) for path in paths]
