"""Deliver rows to an external system from the executors, in batches, with retries.

The system's client is made by a picklable factory on each task (one
connection per task, closed at the end), so nothing passes through the
Spark driver. Delivery is at least once: a retried task sends its rows
again, so targets should be keyed (upserts, stable ids) where repeats
matter.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from typing import Any, Protocol

from pyspark.sql import DataFrame


class BatchWriter(Protocol):
    def write(self, rows: list[dict[str, Any]]) -> None: ...

    def close(self) -> None: ...


def _chunks(rows: Iterable[dict[str, Any]], size: int) -> Iterator[list[dict[str, Any]]]:
    chunk: list[dict[str, Any]] = []
    for r in rows:
        chunk.append(r)
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _groups(rows: Iterable[dict[str, Any]], col: str) -> Iterator[list[dict[str, Any]]]:
    chunk: list[dict[str, Any]] = []
    current = object()
    for r in rows:
        if chunk and r[col] != current:
            yield chunk
            chunk = []
        current = r[col]
        chunk.append(r)
    if chunk:
        yield chunk


def write_with_retries(writer: BatchWriter, rows: list[dict[str, Any]], max_retries: int, backoff_s: float) -> None:
    for attempt in range(max_retries + 1):
        try:
            writer.write(rows)
            return
        except Exception:
            if attempt == max_retries:
                raise
            time.sleep(backoff_s * (2**attempt))


def deliver(
    df: DataFrame,
    writer_factory: Callable[[], BatchWriter],
    batch_size: int = 1000,
    max_retries: int = 5,
    batch_col: str | None = None,
    backoff_s: float = 0.2,
) -> None:
    """Send every row of ``df`` through writers made by ``writer_factory``.

    Rows go out in chunks of ``batch_size``, or, with ``batch_col``, one
    write per run of equal values in that column (the caller places and
    sorts rows so each batch is contiguous in one task). The last, partial
    chunk is flushed too. A failing write is retried up to ``max_retries``
    times with exponential backoff before the task fails.
    """

    def run(partition: Iterable[Any]) -> None:
        writer = writer_factory()
        try:
            rows = (r.asDict(recursive=True) for r in partition)
            chunks = _groups(rows, batch_col) if batch_col else _chunks(rows, batch_size)
            for chunk in chunks:
                write_with_retries(writer, chunk, max_retries, backoff_s)
        finally:
            writer.close()

    df.foreachPartition(run)
