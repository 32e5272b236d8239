"""Bulk upserts of JSON documents into an index keyed by document id."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from eddyline.sinks.tables import KeyedTable


@dataclass(frozen=True)
class BulkPolicy:
    """Bulk settings of a document index writer."""

    flush_max_actions: int = 1
    flush_max_bytes: int = 1 << 20
    flush_interval_ms: int = 1000
    max_retries: int = 3
    retry_delay_ms: int = 1000

    def connector_options(self) -> dict[str, str]:
        """The same settings as options of a search-engine Spark connector."""
        return {
            "es.batch.size.entries": str(self.flush_max_actions),
            "es.batch.size.bytes": str(self.flush_max_bytes),
            "es.batch.write.retry.count": str(self.max_retries),
            "es.batch.write.retry.wait": f"{self.retry_delay_ms}ms",
            "es.write.operation": "upsert",
            "es.mapping.id": "doc_id",
        }


def upsert_documents(index: KeyedTable, docs: DataFrame, batch_id: int, policy: BulkPolicy) -> bool:
    """Upsert one batch of documents, retrying a failed write ``max_retries`` times.

    The write is idempotent per batch id, so a retry after a partial failure cannot double
    a document.
    """
    attempt = 0
    while True:
        try:
            return index.upsert_batch(docs, batch_id)
        except Exception:
            attempt += 1
            if attempt > policy.max_retries:
                raise
            time.sleep(policy.retry_delay_ms / 1000.0)


def bulks(
    docs: Iterable[tuple[str, str]], policy: BulkPolicy, clock: Callable[[], float] = time.monotonic
) -> Iterator[list[tuple[str, str]]]:
    """Documents in bulks that end at the first limit they reach: actions, bytes or time since the first.

    Time is looked at as documents arrive. A document above the byte limit makes a bulk of its own.
    """
    held, size, since = [], 0, 0.0
    for doc_id, body in docs:
        added = len((body or "").encode())
        if held and size + added > policy.flush_max_bytes:
            yield held
            held, size = [], 0
        since = since if held else clock()
        held.append((doc_id, body))
        size += added
        if (
            len(held) >= policy.flush_max_actions
            or size >= policy.flush_max_bytes
            or (clock() - since) * 1000 >= policy.flush_interval_ms
        ):
            yield held
            held, size = [], 0
    if held:
        yield held


def send_documents(docs: DataFrame, send: Callable[[list[tuple[str, str]]], None], policy: BulkPolicy) -> None:
    """Upsert ``doc_id`` and ``body`` rows into an index through ``send``, which takes one bulk.

    Every task sends its own rows and retries a failed bulk ``max_retries`` times. A repeated task sends
    its bulks again, so ``send`` must replace documents by id; give one row for each id.
    """

    def send_all(rows: Iterable) -> None:
        for bulk in bulks(((r["doc_id"], r["body"]) for r in rows), policy):
            for attempt in range(policy.max_retries + 1):
                try:
                    send(bulk)
                    break
                except Exception:
                    if attempt == policy.max_retries:
                        raise
                    time.sleep(policy.retry_delay_ms / 1000)

    docs.select("doc_id", "body").foreachPartition(send_all)
