"""Write-ahead journal of a table's unfinished writes.

A completed write removes its own entry. An interrupted write leaves its entry behind, identifying the table's
invalid segments: the ones it replaced if it committed, otherwise the ones it added. The writer's commit and another
run's cancellation claim the same file, so exactly one of them determines the outcome.
"""

import json
from collections.abc import Collection
from typing import NamedTuple

from farehouse.sources.filesystem import Location, OwnedFolder

# Partition column values as strings, followed by the ids of the write and task that added the rows.
Segment = tuple[str, ...]

_PLAN = "plan.json"
_OUTCOME = "outcome"
_SWEPT = "swept"
_COMMITTED, _CANCELLED = "committed", "cancelled"


class OpenWrite:
    """Journal entry for a write in progress in this process."""

    def __init__(self, journal: Location, write_id: str, replaced: Collection[Segment]):
        self._folder = OwnedFolder(journal, "write")
        (self._folder / _PLAN).write_text(
            json.dumps({"write_id": write_id, "replaced": sorted(replaced)})
        )

    def commit(self) -> bool:
        """Commit the new segments in place of the replaced ones. Return False if the write was cancelled."""
        return (self._folder / _OUTCOME).claim(_COMMITTED) == _COMMITTED

    def close(self) -> None:
        # Delete the plan first: a plan without an outcome would look like an uncommitted write.
        self._folder.remove_file(_PLAN)
        self._folder.remove()


class UnfinishedWrite(NamedTuple):
    """Journal entry as loaded by a later reader or writer."""

    folder: Location
    write_id: str
    replaced: frozenset[Segment]
    outcome: str | None

    def voids(self, segment: Segment) -> bool:
        return (
            segment in self.replaced
            if self.outcome == _COMMITTED
            else segment[-1].startswith(self.write_id)
        )

    def settled(self) -> "UnfinishedWrite":
        """Cancel the write unless it has committed, and return it with its final outcome."""
        return self._replace(
            outcome=self.outcome or (self.folder / _OUTCOME).claim(_CANCELLED)
        )

    def mark_swept(self) -> None:
        """Record that all segments invalidated by this write have been removed, so later recovery can skip it."""
        (self.folder / _SWEPT).write_text("")


def list_unfinished_writes(journal: Location) -> list[UnfinishedWrite]:
    entry_folders = (
        folder for folder in journal.children() if (folder / _PLAN).exists()
    )
    return [
        _read_journal_entry(folder)
        for folder in entry_folders
        if not (folder / _SWEPT).exists()
    ]


def abort_undecided_writes(journal: Location) -> list[UnfinishedWrite]:
    """Cancel writes that have no outcome yet, and return all unfinished writes."""
    resolved_writes = [write.settled() for write in list_unfinished_writes(journal)]
    # Skip writes that completed concurrently: they deleted their outcome file, so claiming it is meaningless.
    return [write for write in resolved_writes if (write.folder / _PLAN).exists()]


def _read_journal_entry(folder: Location) -> UnfinishedWrite:
    plan = json.loads((folder / _PLAN).read_text())
    replaced = frozenset(map(tuple, plan["replaced"]))
    return UnfinishedWrite(
        folder, plan["write_id"], replaced, (folder / _OUTCOME).claimed()
    )
