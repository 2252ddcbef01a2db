"""Table state metadata that tracks which directories currently make up a table."""

import json
from typing import Any

from pyspark.sql import SparkSession

from tarnhouse.storage import files


class StateFile:
    """A JSON document that is updated atomically without relying on atomic renames.

    Revisions alternate between two files. A partially written file fails to parse, so readers fall back to
    the other one. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._paths = [f"{folder}/_state.{slot}.json" for slot in (0, 1)]

    def load(self) -> dict[str, Any]:
        """Return the latest complete revision, or `{"revision": 0}` before the first save."""
        revisions = [{"revision": 0}]
        for path in self._paths:
            try:
                revisions.append(json.loads(files.read_text(self._spark, path) or ""))
            except json.JSONDecodeError:
                continue
        return max(revisions, key=lambda state: state["revision"])

    def save(self, base_state: dict[str, Any], **updates: Any) -> None:
        """Save `base_state` with `updates` as the next revision. Raise if another writer has saved since the load."""
        if self.load()["revision"] != base_state["revision"]:
            raise RuntimeError(
                f"another writer changed {self._paths[0]} during this write"
            )
        state = {**base_state, **updates, "revision": base_state["revision"] + 1}
        files.write_text(
            self._spark, self._paths[state["revision"] % 2], json.dumps(state)
        )
