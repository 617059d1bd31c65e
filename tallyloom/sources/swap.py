"""Stage table writes and commit them by rename, so a failed write leaves the table unchanged.

Three directories sit alongside the tables: ``_incoming`` (in-progress or failed writes), ``_ready``
(completed writes being renamed into place) and ``_superseded`` (replaced data). Nothing is deleted.
A write is committed once it reaches ``_ready``: if the renames are interrupted, the next writer
completes them.
"""

from __future__ import annotations

from enum import StrEnum
from threading import RLock
from uuid import uuid4

from tallyloom.sources.files import StoragePath

_RENAME_LOCK = RLock()


class OverwriteScope(StrEnum):
    """The existing data that a write overwrites."""

    TABLE = "table"
    PARTITIONS = "partitions"
    NOTHING = "nothing"


class TableSwapper:
    """Commits staged writes under one root. Only one application may write to it at a time."""

    def __init__(self, root: StoragePath):
        self.root = root

    def incoming(self, table_name: str) -> StoragePath:
        """Return a unique staging path for a write."""
        return self.root / f"_incoming/{table_name}-{uuid4().hex}"

    def commit(
        self, staging_dir: StoragePath, table_name: str, scope: OverwriteScope
    ) -> None:
        """Commit a fully staged write and move it into place."""
        with _RENAME_LOCK:
            self.finish()
            staging_dir.move_to(self.root / f"_ready/{table_name}.{scope}")
            self.finish()

    def finish(self) -> None:
        """Move all pending writes from ``_ready`` into place."""
        with _RENAME_LOCK:
            for name in (self.root / "_ready").names():
                table_name, _, scope = name.rpartition(".")
                self._move(
                    self.root / f"_ready/{name}",
                    self.root / table_name,
                    OverwriteScope(scope),
                )

    def retire(self, path: StoragePath) -> None:
        """Move a file or directory to ``_superseded``, if it exists."""
        if path.exists():
            path.move_to(self.root / f"_superseded/{path.name}-{uuid4().hex}")

    def superseded(self) -> list[str]:
        """List superseded paths for a retention job to delete."""
        superseded_dir = self.root / "_superseded"
        return [f"{superseded_dir}/{name}" for name in sorted(superseded_dir.names())]

    def _move(
        self, source: StoragePath, target: StoragePath, scope: OverwriteScope
    ) -> None:
        if scope is OverwriteScope.TABLE:
            self.retire(target)
        if not target.exists():
            source.move_to(target)
            return
        child_scope = (
            OverwriteScope.TABLE
            if scope is OverwriteScope.PARTITIONS
            else OverwriteScope.NOTHING
        )
        for name in source.names():
            if not name.startswith("_"):
                self._move(source / name, target / name, child_scope)
        self.retire(source)
