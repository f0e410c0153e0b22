"""A lease-based lock that prevents concurrent runs on a data lake."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from presslake.sources.files import Location, staged

_LOCK_PREFIX = "_active-run"


class RunInProgress(RuntimeError):
    pass


@contextmanager
def only_run(folder: Location, lease_seconds: float = 300) -> Iterator[None]:
    """Acquire an exclusive lock on ``folder``, raising ``RunInProgress`` if another run holds it.

    Each run creates its own lock file before checking for others, so if two runs start concurrently, at least
    one detects the other. A heartbeat thread renews the lease, which expires if the run is killed.
    """
    with staged(folder, _LOCK_PREFIX) as lock_file:
        lock_file.touch()
        expiry_cutoff = lock_file.modified_at() - lease_seconds
        for other_lock in folder.glob(f"{_LOCK_PREFIX}-*"):
            if (
                other_lock.name != lock_file.name
                and other_lock.modified_at() > expiry_cutoff
            ):
                raise RunInProgress(f"another run is active: {other_lock}")

        stop_event = threading.Event()

        def renew_lease() -> None:
            while not stop_event.wait(lease_seconds / 5):
                lock_file.touch()

        heartbeat = threading.Thread(target=renew_lease, daemon=True)
        heartbeat.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat.join()
