"""Sending one computed result to several outputs without computing it again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame

Route = tuple[Column | None, Callable[[DataFrame], None]]


def fan_out(result: DataFrame, routes: dict[str, Route]) -> dict[str, int]:
    """Write ``result`` to every route (an optional row filter and a writer); returns row counts.

    The result is persisted once (memory, spilling to disk) so that every route sees the same
    rows, even when computing them involves a side effect or a non-deterministic step, and it
    is released afterwards. Use it inside ``foreachBatch`` to give one micro-batch several sinks.
    """
    kept = result.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {}
        for name, (condition, write) in routes.items():
            rows = kept if condition is None else kept.where(condition)
            write(rows)
            counts[name] = rows.count()
        return counts
    finally:
        kept.unpersist()


def console(rows: int = 20, truncate: bool = False) -> Callable[[DataFrame], None]:
    """A writer that prints a glimpse of the result: its first ``rows`` rows."""
    return lambda df: df.show(n=rows, truncate=truncate)
