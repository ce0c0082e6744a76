"""Lease-based file locks (claims) that serialize concurrent runs with overlapping date ranges.

A run creates a unique claim file for its date range, then checks for overlapping claims. On a
conflict, it deletes its file and retries with backoff. At least one of any two competing runs sees
the other, so this needs no atomic operations, only a store with list-after-write consistency.

A run renews its lease by touching its claim file while it works. A file left by a killed run is
ignored once it is older than the lease, as measured by the store's clock.
"""

import logging
import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from dailylake.filesystem import Folder

LEASE_SECONDS = 300
PATIENCE_SECONDS = 6 * 3600

_active_claims: ContextVar[tuple] = ContextVar("claims", default=())

log = logging.getLogger(__name__)


@contextmanager
def claim(
    spark: SparkSession, path: str, first: str = "0", last: str = "z"
) -> Iterator[None]:
    """Hold an exclusive lock on the dates from ``first`` to ``last`` (all dates by default).

    ``path`` is the claim directory shared by all runs on a table. The lock is reentrant: a thread
    can reacquire a range it already holds.
    """
    if any(
        held_path == path and start <= first and last <= end
        for held_path, start, end in _active_claims.get()
    ):
        yield
        return
    folder = Folder(spark, path)
    started_at = time.monotonic()
    while True:
        name = f"{first}_{last}_{uuid.uuid4().hex}"
        with folder.own_file(name):
            if not (conflicting_claim := _live_rival(folder, name, first, last)):
                token = _active_claims.set((*_active_claims.get(), (path, first, last)))
                try:
                    with _keep_claim_alive(folder, name):
                        yield
                finally:
                    _active_claims.reset(token)
                return
        elapsed = time.monotonic() - started_at
        if elapsed > PATIENCE_SECONDS:
            raise TimeoutError(f"another run still holds {path}/{conflicting_claim}")
        log.info("waiting for %s/%s", path, conflicting_claim)
        time.sleep(random.uniform(0.05, min(0.2 + elapsed / 10, 30)))


def get_or_create_int_setting(
    spark: SparkSession, path: str, name: str, proposal: int
) -> int:
    """Return an immutable setting stored with a table, initializing it to ``proposal`` if unset."""
    folder = Folder(spark, path)
    if not folder.has(name):
        with claim(spark, f"{path}/_claims"):
            if not folder.has(name):
                folder.write_text(name, str(proposal))
    return int(folder.read_text(name))


def _live_rival(folder: Folder, own: str, first: str, last: str) -> str | None:
    mtimes = folder.stamps("*_*_*")
    expiry_cutoff_ms = mtimes.pop(own) - 1000 * LEASE_SECONDS
    for name, mtime in mtimes.items():
        start, end, _ = name.split("_")
        if mtime > expiry_cutoff_ms and start <= last and first <= end:
            return name
    return None


@contextmanager
def _keep_claim_alive(folder: Folder, name: str) -> Iterator[None]:
    stop_event, renewed_at = threading.Event(), time.monotonic()

    def is_lease_expired() -> bool:
        return time.monotonic() - renewed_at > LEASE_SECONDS

    def renew_lease() -> None:
        nonlocal renewed_at
        while not stop_event.wait(LEASE_SECONDS / 5) and not is_lease_expired():
            folder.touch([name])
            renewed_at = time.monotonic()

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
    if is_lease_expired():
        raise RuntimeError(
            "this run lost its claim, so another may have interfered; run it again"
        )
