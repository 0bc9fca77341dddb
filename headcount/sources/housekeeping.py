"""Table maintenance for running jobs: major compactions and cleanup of superseded files."""

import threading
import time
from collections import deque
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta

from pyspark.sql import SparkSession

from headcount.sources import files


class Housekeeper:
    """Runs background maintenance and retention cleanup for the tables of one run.

    Without a ``grace`` period, nothing is deleted. With one, files and folders created by this run
    are deleted once they have been superseded for that long. In-flight readers may still be
    scanning superseded files, so the period must be longer than the slowest read.
    """

    def __init__(self, grace: timedelta | None = None):
        self.grace = grace
        self.lock = threading.RLock()
        self._made: set[str] = set()
        self._expiring: deque[tuple[float, str]] = deque()
        self._pool = ThreadPoolExecutor(thread_name_prefix="housekeeper")
        self._chores: dict[str, Future] = {}

    def note_made(self, path: str) -> None:
        """Record that this run created ``path``, using a name it generated itself."""
        if self.grace is not None:
            self._made.add(path)

    def note_superseded(self, path: str) -> None:
        """Start the grace period for ``path`` if this run created it."""
        with self.lock:
            if path in self._made:
                self._made.remove(path)
                self._expiring.append(
                    (time.monotonic() + self.grace.total_seconds(), path)
                )

    def reclaim(self, spark: SparkSession) -> None:
        """Delete all paths whose grace period has expired."""
        with self.lock:
            while self._expiring and self._expiring[0][0] <= time.monotonic():
                files.remove(spark, self._expiring.popleft()[1])

    def in_background(self, table: str, task: Callable[[], None]) -> None:
        """Submit a task unless the table has one in progress. Raises the previous task's error."""
        with self.lock:
            previous_future = self._chores.get(table)
            if previous_future is None or previous_future.done():
                self._chores[table] = self._pool.submit(task)
                if previous_future:
                    previous_future.result()

    def wait(self) -> None:
        """Wait for all background tasks, and raise any error."""
        for future in list(self._chores.values()):
            future.result()
