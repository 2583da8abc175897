"""Delete table versions written by this process once readers can no longer be using them."""

from __future__ import annotations

import threading
import time
from collections import defaultdict, deque
from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from storepulse.folders import StorageFolder


class VersionTracker:
    """Track the directories written by this process and when they were replaced.

    Without cleanup, a stream would leave a stale copy of every period it rewrites in each batch.
    Directories from other writers are not tracked, so they are never deleted.
    """

    def __init__(self, spark: SparkSession, retention: timedelta):
        self._spark = spark
        self._keep_for = retention.total_seconds()
        self._current: dict[str, dict[str | None, str]] = defaultdict(dict)
        self._replaced: deque[tuple[float, Callable[[], None]]] = deque()
        self._spared: set[str] = set()
        self._lock = threading.Lock()

    def spare(self, path: str) -> None:
        """Protect an attached table's `path`, its ancestors and its descendants from deletion."""
        with self._lock:
            self._spared.add(path)

    def switched(
        self,
        table_name: str,
        locations: Mapping[str | None, str | None],
        whole_table: bool = False,
        cleanup: Callable[[], None] | None = None,
    ) -> None:
        """Record the new location of each partition, or None for a dropped partition.

        An unpartitioned table uses the key None. Replaced versions past the retention period are
        deleted after their `cleanup` callback removes them from the catalog.
        """
        now = time.monotonic()
        with self._lock:
            current = self._current[table_name]
            stale_keys = [key for key in current if whole_table or key in locations]
            removals = [partial(self._remove, current.pop(key)) for key in stale_keys]
            self._replaced.extend(
                (now, callback) for callback in (cleanup, *removals) if callback
            )
            current.update({key: path for key, path in locations.items() if path})
            while self._replaced and now - self._replaced[0][0] >= self._keep_for:
                _, callback = self._replaced.popleft()
                callback()

    def _remove(self, path: str) -> None:
        if not any(
            _paths_overlap(path, protected_path) for protected_path in self._spared
        ):
            StorageFolder(self._spark, path).remove()


def _paths_overlap(left: str, right: str) -> bool:
    return f"{left}/".startswith(f"{right}/") or f"{right}/".startswith(f"{left}/")
