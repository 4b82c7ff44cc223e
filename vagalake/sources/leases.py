"""File-based leases that serialize conflicting access to a directory across processes.

A job creates an empty lease file in the directory before listing the other lease files, so at least one of any two
concurrent jobs sees the other. This requires consistent listings, but no atomic rename or lock service. A job renews
its lease while running and deletes the file on exit. A killed job's file remains and is ignored once its TTL expires.
Expiry compares file modification times, so clock skew between machines is harmless. Readers take no lease.

A stalled job is indistinguishable from a killed one. Other jobs can only have treated its lease as expired if a full
TTL elapsed between two renewals, which it detects from its own file's timestamps. It then cancels its Spark jobs and
fails.
"""

from __future__ import annotations

import logging
import math
import random
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from enum import StrEnum, auto
from threading import Event, Lock

from py4j.protocol import Py4JJavaError

from vagalake.sources.files import Folder

log = logging.getLogger(__name__)

LEASE_PREFIX = "_lease"
TERM_SECONDS = 120
RENEWALS_PER_TTL = 6
FIRST_PAUSE_SECONDS = 0.1
LONGEST_PAUSE_SECONDS = 5


class AccessMode(StrEnum):
    """The type of access a job requests to a dataset."""

    WRITE = auto()
    APPEND = auto()
    REWRITE = auto()
    PUBLISH = auto()


BLOCKING_MODES = {
    # Overwrites whole day partitions, or moves staged files into place.
    AccessMode.WRITE: {AccessMode.PUBLISH},
    # Concurrent Spark appends to a directory share a temporary subdirectory, which the first to finish deletes.
    AccessMode.APPEND: {AccessMode.PUBLISH, AccessMode.APPEND},
    # All rewrites of a dataset share one staging directory.
    AccessMode.REWRITE: {AccessMode.REWRITE},
    # Overwrites partitions that just passed the conflict check. Only the rewrite lease holder publishes.
    AccessMode.PUBLISH: {AccessMode.WRITE, AccessMode.APPEND},
}


class LeaseLostError(RuntimeError):
    """The lease was not renewed in time, so other jobs may have proceeded. Rerun the job as after any interruption."""


@contextmanager
def lease(folder: Folder, access: AccessMode) -> Iterator[Lease]:
    """Wait until no conflicting lease is active on the folder, then hold a lease for the duration of the block.

    A waiting publisher already blocks new writers, so continuous writes cannot starve it. If the lease is lost,
    the block's Spark jobs are cancelled and :class:`LeaseLostError` is raised.
    """
    job_lease = Lease(folder, access)
    try:
        job_lease.wait_for_turn()
        with job_lease.kept():
            yield job_lease
    finally:
        job_lease.withdraw()


class Lease:
    """Manages a single job's lease file."""

    def __init__(self, folder: Folder, access: AccessMode) -> None:
        self.folder, self.access = folder, access
        self.name = f"{LEASE_PREFIX}-{access}-{uuid.uuid4().hex}"
        self._system, self._path = (folder / self.name).resolved()
        # Time of the last renewal, on the file system's clock and the local clock respectively.
        self._written_at = self._renewed_at = -math.inf
        self._lost, self._renewing = False, Lock()

    def confirm(self) -> None:
        """Raise :class:`LeaseLostError` unless the lease has been held continuously. Call before destructive steps.

        Only accesses the file system if a renewal is overdue.
        """
        if self._silence() > TERM_SECONDS / RENEWALS_PER_TTL:
            self._renew()
        if self._lost:
            raise LeaseLostError(
                f"The lease to {self.access} {self.folder.path} ran out while it was in use."
            )

    def wait_for_turn(self) -> None:
        backoff = FIRST_PAUSE_SECONDS
        while blockers := self._rivals():
            if backoff == FIRST_PAUSE_SECONDS:
                log.info(
                    "Waiting to %s %s, which is held by %s",
                    self.access,
                    self.folder.path,
                    ", ".join(blockers),
                )
            if self.access is not AccessMode.PUBLISH:
                self.withdraw()
            time.sleep(random.uniform(backoff / 2, backoff))
            backoff = min(2 * backoff, LONGEST_PAUSE_SECONDS)

    @contextmanager
    def kept(self) -> Iterator[None]:
        """Renew the lease in the background during the block, and tag the block's Spark jobs with the lease name."""
        sc = self.folder.spark.sparkContext
        stop_event = Event()
        with ThreadPoolExecutor(1) as pool:
            sc.addJobTag(self.name)
            heartbeat = pool.submit(self._watch, stop_event)
            try:
                yield
            except Exception:
                # Check for a lost lease first, so a job cancellation error doesn't mask the root cause.
                self.confirm()
                raise
            finally:
                stop_event.set()
                sc.removeJobTag(self.name)
        heartbeat.result()
        self._renew()
        self.confirm()

    def withdraw(self) -> None:
        self._system.delete(self._path, False)

    def _watch(self, stop_event: Event) -> None:
        while not stop_event.wait(
            FIRST_PAUSE_SECONDS if self._lost else TERM_SECONDS / RENEWALS_PER_TTL
        ):
            if not self._lost:
                self._renew()
            if self._lost:
                self.folder.spark.sparkContext.cancelJobsWithTag(self.name)

    def _renew(self) -> None:
        """Renew the lease. A failure is tolerated unless the lease would expire before the next attempt."""
        with self._renewing:
            previous_mtime = self._written_at
            try:
                self._announce()
            except Py4JJavaError as error:
                log.warning(
                    "Could not renew %s in %s: %s",
                    self.name,
                    self.folder.path,
                    error.java_exception,
                )
                self._lost |= self._silence() >= TERM_SECONDS * (
                    1 - 1 / RENEWALS_PER_TTL
                )
            else:
                self._lost |= self._written_at - previous_mtime >= TERM_SECONDS

    def _announce(self) -> None:
        started_at = time.time()
        self._system.create(self._path, True).close()
        self._written_at = (
            self._system.getFileStatus(self._path).getModificationTime() / 1000
        )
        self._renewed_at = started_at

    def _silence(self) -> float:
        # Use the wall clock because the monotonic clock excludes time while the machine is suspended.
        return time.time() - self._renewed_at

    def _rivals(self) -> list[str]:
        """Write this job's lease file, then return the names of the active leases that conflict with it."""
        self._announce()
        cutoff = self._written_at - TERM_SECONDS
        active = (
            name
            for name, mtime in self.folder.write_times(f"{LEASE_PREFIX}-*").items()
            if mtime > cutoff
        )
        return [
            name
            for name in active
            if name != self.name and name.split("-")[1] in BLOCKING_MODES[self.access]
        ]
