"""A dimension snapshot that is reloaded once it is older than a time-to-live."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame


class RefreshingDimension:
    """Serve a cached snapshot of a dimension, reloading it after ``ttl_seconds``.

    Lookups against it are at most one TTL stale; output rows are never revised when the
    dimension changes later. A TTL of 0 reloads on every call. The clock can be injected.
    """

    def __init__(self, load: Callable[[], DataFrame], ttl_seconds: float, clock: Callable[[], float] = time.monotonic):
        self.load = load
        self.ttl = ttl_seconds
        self.clock = clock
        self._snapshot: DataFrame | None = None
        self._loaded_at = 0.0

    def get(self) -> DataFrame:
        now = self.clock()
        if self._snapshot is None or now - self._loaded_at >= self.ttl:
            if self._snapshot is not None:
                self._snapshot.unpersist()
            self._snapshot = self.load().persist()
            self._loaded_at = now
        return self._snapshot
