"""File-based locks (claims) for concurrent writers, with retries on write conflicts."""

import logging
import random
import threading
from collections.abc import Callable, Collection, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from time import monotonic, sleep
from typing import TypeVar

from py4j.protocol import Py4JError

from tieout.sources.locations import Location

Result = TypeVar("Result")

WILDCARD_CLAIM = "*"
LEASE_SECONDS = 300.0
# Prefix that marks a claimed name as a shared read lock.
_READ_CLAIM_MARKER = "?"
_READ_RETRY_DELAYS = [0.05] * 10 + [0.5] * 10

_log = logging.getLogger(__name__)


class WriteConflict(RuntimeError):
    """Raised when a concurrent writer is modifying the same data. Nothing was written."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retry count and delay in seconds for conflicting writes."""

    retries: int = 15
    pause: float = 60.0

    def run(self, write_fn: Callable[[], Result]) -> Result:
        """Call ``write_fn``, retrying on conflict. Raise the last conflict if retries run out."""
        for _ in range(self.retries):
            try:
                return write_fn()
            except WriteConflict as conflict:
                _log.warning("%s; trying again in %s s", conflict, self.pause)
                # Add jitter so that conflicting writers don't retry at the same time.
                sleep(self.pause * random.uniform(0.9, 1.1))
        return write_fn()

    @contextmanager
    def holding(
        self, claim_factory: Callable[[], AbstractContextManager]
    ) -> Iterator[None]:
        """Run the block while holding a claim. Only acquiring the claim is retried."""
        with ExitStack() as stack:
            self.run(lambda: stack.enter_context(claim_factory()))
            yield


@dataclass
class _Lease:
    """A claim's expiry time. An expired lease cannot be renewed."""

    path: str
    expires: float


_leases: ContextVar[tuple[_Lease, ...]] = ContextVar("leases", default=())


@contextmanager
def claim(
    folder: Location,
    names: Collection[str],
    lease: float = LEASE_SECONDS,
    to_read: bool = False,
) -> Iterator[None]:
    """Lock the named resources for the duration of the block, or raise ``WriteConflict``.

    Each writer creates its claim file before checking for others, so at least one of two
    concurrent writers detects the conflict. This needs no atomic rename, so it works on object
    stores. A heartbeat renews the file while the block runs; a dead process's claim expires after
    ``lease`` seconds. With ``to_read``, the lock is shared: it blocks writers but not readers.
    """
    names = sorted(_READ_CLAIM_MARKER + name if to_read else name for name in names)
    claim_file = folder.new_child("claim")
    current_lease = _Lease(claim_file.path, monotonic() + lease)
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease / 10):
            try:
                started_at = monotonic()
                claim_file.write_json(names)
                if monotonic() < current_lease.expires:
                    current_lease.expires = started_at + lease
            except (OSError, Py4JError) as error:
                _log.warning(
                    "%s wasn't renewed, and will be tried again: %s",
                    claim_file.path,
                    error,
                )

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    claim_file.write_json(names)
    heartbeat_thread.start()
    token = _leases.set((*_leases.get(), current_lease))
    try:
        claim_mtimes = folder.entries()
        now = claim_mtimes.pop(claim_file.name)
        for name, renewed_at in claim_mtimes.items():
            if now - renewed_at < lease and _claim_overlaps(folder / name, names):
                raise WriteConflict(f"{(folder / name).path} is held by another writer")
        yield
    finally:
        _leases.reset(token)
        stop_event.set()
        heartbeat_thread.join()
        claim_file.remove()


def confirm_claims() -> None:
    """Raise ``WriteConflict`` if any enclosing claim has expired. Call before modifying data."""
    for lease in _leases.get():
        if monotonic() >= lease.expires:
            raise WriteConflict(
                f"{lease.path} has lapsed, so another writer may be at work"
            )


def _claim_overlaps(claim_file: Location, names: Collection[str]) -> bool:
    """Return whether the claim file conflicts with ``names``.

    A partially written file is retried. If it stays unreadable, it is treated as a conflict.
    """
    for delay in _READ_RETRY_DELAYS:
        claimed_names = claim_file.read_json()
        if claimed_names is not None:
            return overlap(claimed_names, names)
        if not claim_file.exists():
            return False
        sleep(delay)
    return True


def overlap(left: Collection[str], right: Collection[str]) -> bool:
    """Return whether either claim writes a resource that the other reads or writes."""

    def blocks(writer: Collection[str], other: Collection[str]) -> bool:
        written = {name for name in writer if not name.startswith(_READ_CLAIM_MARKER)}
        used = {name.removeprefix(_READ_CLAIM_MARKER) for name in other}
        return (
            bool(written and used)
            if WILDCARD_CLAIM in written | used
            else bool(written & used)
        )

    return blocks(left, right) or blocks(right, left)
