"""Readiness flag indicating whether a replica holds a complete, consistent copy."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from platewatch.sources.storage import Folder

READY_FLAG = "_ready_since"
# Distinguishes a replica that is not ready from a regular export, which never has a ready flag.
_REPLICA_MARKER = "_replica"


class ReplicaNotReadyError(RuntimeError):
    """Raised when replication is in progress or has failed, so the replica's tables may be inconsistent."""


class ReadyFlag:
    """A marker file containing the time at which replication completed."""

    def __init__(self, spark: SparkSession, replica_path: str) -> None:
        self._folder = Folder(spark, replica_path)

    def is_set(self) -> bool:
        return self._folder.has_text(READY_FLAG)

    def set(self) -> None:
        self._folder.claim(READY_FLAG)
        self._folder.write_marker(READY_FLAG, datetime.now(timezone.utc).isoformat())

    def withdraw(self) -> None:
        """Clear the flag. A flag from an earlier run is truncated, since a run only deletes files it created."""
        self._folder.write_marker(_REPLICA_MARKER)
        if self._folder.has(READY_FLAG) and not self._folder.remove_own(READY_FLAG):
            self._folder.write_marker(READY_FLAG)

    def require(self) -> None:
        """Raise if the folder is a replica that is not ready."""
        if self._folder.has(_REPLICA_MARKER) and not self.is_set():
            raise ReplicaNotReadyError(
                f"{self._folder.uri()} is being replaced, or its last copy failed"
            )
