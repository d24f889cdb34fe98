"""Exclusive write lease on a warehouse, held by one run at a time.

A run writes a heartbeat file and acquires the lease only if it then finds no other live heartbeat. It refreshes the
file while it works, so the lease of a killed application expires automatically.
"""

import random
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Event, Thread

from farehouse.sources.filesystem import Location, OwnedFolder

# A lease expires after this many seconds without renewal.
LAPSE_SECONDS = 60.0
# Long enough for a crashed run's lease to expire.
DEFAULT_ACQUIRE_TIMEOUT = 1.5 * LAPSE_SECONDS
_RENEWAL_SECONDS = 10.0
_HEARTBEAT_FILE = "alive"

_held_leases: ContextVar[frozenset["Lease"]] = ContextVar(
    "held_leases", default=frozenset()
)


class LeaseUnavailable(RuntimeError):
    """Another run holds the lease. Nothing was changed, so it is safe to retry."""


class Lease:
    """File-based write lease. Acquisition raises `LeaseUnavailable` after a timeout of `patience` seconds."""

    def __init__(self, folder: Location, patience: float = DEFAULT_ACQUIRE_TIMEOUT):
        self._folder = folder
        self._patience = patience

    @contextmanager
    def held(self, patience: float | None = None) -> Iterator[None]:
        """Hold the lease within a `with` block. Reentrant, including in jobs started with `run_in_parallel`."""
        if self in _held_leases.get():
            yield
            return
        lease_folder = self._acquire(self._patience if patience is None else patience)
        released = Event()

        def renew() -> None:
            while not released.wait(_RENEWAL_SECONDS):
                (lease_folder / _HEARTBEAT_FILE).update_text("")

        renewal_thread = Thread(target=renew, daemon=True)
        token = _held_leases.set(_held_leases.get() | {self})
        renewal_thread.start()
        try:
            yield
        finally:
            _held_leases.reset(token)
            released.set()
            renewal_thread.join()
            lease_folder.remove()

    def _acquire(self, patience: float) -> OwnedFolder:
        deadline = time.monotonic() + patience
        while True:
            lease_folder = OwnedFolder(self._folder, "lease")
            (lease_folder / _HEARTBEAT_FILE).update_text("")
            # Both timestamps come from the file system, so clock skew between runs does not matter.
            expiry_cutoff = (
                lease_folder / _HEARTBEAT_FILE
            ).modified_at() - LAPSE_SECONDS
            other_folders = (
                folder
                for folder in self._folder.children()
                if str(folder) != str(lease_folder)
            )
            if all(
                (folder / _HEARTBEAT_FILE).modified_at() < expiry_cutoff
                for folder in other_folders
            ):
                return lease_folder
            lease_folder.remove()
            if time.monotonic() >= deadline:
                raise LeaseUnavailable(f"another run holds a lease in {self._folder}")
            time.sleep(random.uniform(0.2, 1.0))
