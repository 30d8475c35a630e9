"""A small JSON document with atomic updates on any Hadoop file system."""

import json
from contextlib import suppress

from pyspark.sql import SparkSession

from redletter.sources import files


class StateFile:
    """Alternates between two versioned files, so an interrupted write leaves prior state intact.

    Reads need no directory listing and take constant time regardless of the number of writes.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._paths = [files.join(folder, f"state-{slot}.json") for slot in range(2)]

    def read(self) -> dict | None:
        """Return the last fully written state, or None if there is none."""
        return self._latest()[1]

    def write(self, state: dict) -> None:
        """Atomically replace the stored state."""
        version = self._latest()[0] + 1
        files.write_text(
            self._spark, self._paths[version % 2], json.dumps([version, state])
        )

    def _latest(self) -> tuple[int, dict | None]:
        snapshots = [(-1, None)]
        for path in self._paths:
            with suppress(FileNotFoundError, json.JSONDecodeError):
                snapshots.append(tuple(json.loads(files.read_text(self._spark, path))))
        return max(snapshots, key=lambda snapshot: snapshot[0])
