"""Test helper that simulates a process pause long enough for running jobs' leases to expire."""

from __future__ import annotations

import os
import time
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

from vagalake.sources import leases


@contextmanager
def stall(monkeypatch, folder: Path) -> Iterator[None]:
    """Simulate jobs with leases on the folder missing renewals in the block, then resuming two lease terms later."""
    stall_seconds = 2 * leases.TERM_SECONDS
    original_announce = leases.Lease._announce
    stalled_leases = {file.name for file in folder.glob(f"{leases.LEASE_PREFIX}-*")}

    def announce_with_time_offset(lease: leases.Lease) -> None:
        original_announce(lease)
        if lease.name in stalled_leases:
            lease._written_at += stall_seconds

    for name in stalled_leases:
        os.utime(folder / name, (0, time.time() - stall_seconds))
    yield
    monkeypatch.setattr(leases.Lease, "_announce", announce_with_time_offset)
    monkeypatch.setattr(
        leases,
        "time",
        SimpleNamespace(time=lambda: time.time() + stall_seconds, sleep=time.sleep),
    )
