"""Append rows to a relational table exactly once, whatever fails on the way."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from typing import Any

from pyspark import TaskContext
from pyspark.sql import DataFrame

from eventlens.session import checkpoint_root
from eventlens.sinks.delivery import _chunks

#: Table of the batches that have arrived. It must exist, with a unique text column ``batch``.
LEDGER = "delivered_batches"


def append_once(
    df: DataFrame,
    connect: Callable[[], Any],
    table: str,
    run: str,
    batch_rows: int = 1000,
    max_retries: int = 5,
    backoff_s: float = 0.2,
    mark: str = "?",
) -> None:
    """Append every row of ``df`` once, in batches of ``batch_rows``.

    ``connect`` makes a DB-API connection inside each task; ``mark`` is the
    database's parameter mark. A batch and its entry in the ledger are
    committed together. So a batch that fails is tried again up to
    ``max_retries`` times, and one that had arrived before its connection
    broke is recognised and left alone. The same holds for tasks that Spark
    repeats, as the rows are checkpointed first, which keeps their batches the
    same. Each call needs a ``run`` of its own.
    """
    checkpoint_root(df.sparkSession)
    columns = df.columns
    insert = f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({', '.join([mark] * len(columns))})"

    def attempt(batch: str, rows: list[tuple]) -> None:
        connection = connect()
        try:
            cursor = connection.cursor()
            cursor.execute(f"SELECT 1 FROM {LEDGER} WHERE batch = {mark}", (batch,))
            if cursor.fetchone() is None:
                cursor.execute(f"INSERT INTO {LEDGER} (batch) VALUES ({mark})", (batch,))
                cursor.executemany(insert, rows)
                connection.commit()
        finally:
            # Whatever was not committed is rolled back.
            connection.close()

    def deliver(partition: Iterable[Any]) -> None:
        number = TaskContext.get().partitionId()
        for place, rows in enumerate(_chunks(map(tuple, partition), batch_rows)):
            for failures in range(max_retries + 1):
                try:
                    attempt(f"{run}/{number}/{place}", rows)
                    break
                except Exception:
                    if failures == max_retries:
                        raise
                    time.sleep(backoff_s * 2**failures)

    df.checkpoint().foreachPartition(deliver)
