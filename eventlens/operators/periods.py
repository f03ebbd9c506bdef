"""Report periods that follow the data: each starts at the first row that no earlier report covers.

A report comes ``period`` after the first row that is not reported yet, and
covers all rows up to then. So each period depends on the one before it, which
would put all rows of a key on one task. Instead, a key's rows are cut into
time buckets:

1. In each bucket the chain of periods is followed from every row at which it
   could enter, which gives the report that it leaves with. Those rows lie in
   the bucket's first ``period``, or are the first one behind it.
2. A small table, one row per key and bucket, is read in order to find where
   the chain really enters each bucket, and how many rows came before.
3. Each bucket then writes its reports, independently of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import SizedBuckets

#: Stands for "no report is due": before a key's first row.
NONE = np.iinfo(np.int64).min


def _stretches(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[tuple[dict, np.ndarray]]:
    """First row and sorted times of each run of equal ``by`` columns, also across batches."""
    first, times = None, []
    for pdf in batches:
        changed, columns = np.zeros(len(pdf), bool), {name: pdf[name].to_numpy() for name in pdf}
        for name in by:
            values = columns[name]
            changed[1:] |= values[1:] != values[:-1]
        cuts = [0, *np.flatnonzero(changed).tolist(), len(pdf)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            row = {name: values[start] for name, values in columns.items()}
            if first is not None and any(row[name] != first[name] for name in by):
                yield first, np.concatenate(times)
                first, times = None, []
            first = row if first is None else first
            times.append(columns["t"][start:end])
    if first is not None:
        yield first, np.concatenate(times)


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Rows in frames of 10,000."""
    while kept := list(islice(rows, 10_000)):
        yield pd.DataFrame(kept, columns=columns)


def exits(times: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Times at which a chain can enter sorted ``times``, and the last report of the chain from each."""
    # A report that is due before the first row, or up to a period after it, decides where the chain enters.
    near = int(np.searchsorted(times, times[0] + period, side="right"))
    entries = np.unique(times[: near + 1])
    known: dict[int, int] = {}
    for entry in entries.tolist()[::-1]:
        at, passed = entry, []
        while at not in known:
            passed.append(at)
            following = int(np.searchsorted(times, at + period, side="right"))
            if following == len(times):
                known[at] = at + period
                break
            at = int(times[following])
        known.update(dict.fromkeys(passed, known[at]))
    return entries, np.array([known[entry] for entry in entries.tolist()])


def period_reports(df: DataFrame, key: str, ts: str, period_ms: int, buckets: SizedBuckets | None = None) -> DataFrame:
    """One row per report: ``key``, ``fire_ms`` and ``n``, the key's rows with ``ts`` up to then.

    ``key`` and ``ts`` must not be null.
    """
    bucket = (buckets or SizedBuckets(F.col(ts))).resolve(df)
    rows = df.select(F.col(key).alias("k"), F.col(ts).alias("t"), bucket.alias("b"))

    def summarised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stretches = _stretches(batches, ["k", "b"])
        rows = ((first["k"], first["b"], len(times), *exits(times, period_ms), times[-1]) for first, times in stretches)
        yield from _frames(rows, ["k", "b", "n", "entries", "last", "newest"])

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, due, before = None, NONE, 0
        for pdf in batches:
            incoming = []
            for row in pdf.itertuples(index=False):
                if row.k != key:
                    key, due, before = row.k, NONE, 0
                incoming.append((row.k, row.b, due, before))
                before += row.n
                if row.newest > due:
                    due = int(row.last[np.searchsorted(row.entries, due, side="right")])
            yield pd.DataFrame(incoming, columns=["k", "b", "due", "before"])

    def reports(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for first, times in _stretches(batches, ["k", "b"]):
            due, before = int(first["due"]), int(first["before"])
            while True:
                covered = int(np.searchsorted(times, due, side="right"))
                if due != NONE and (covered < len(times) or first["newest"]):
                    yield first["k"], due, before + covered
                if covered == len(times):
                    break
                due = int(times[covered]) + period_ms

    def reported(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(reports(batches), ["k", "fire_ms", "n"])

    kind = rows.schema["k"].dataType.simpleString()
    parts = rows.repartition("k", "b").sortWithinPartitions("k", "b", "t").mapInPandas(
        summarised, f"k {kind}, b bigint, n bigint, entries array<bigint>, last array<bigint>, newest bigint"
    )
    starts = parts.repartition("k").sortWithinPartitions("k", "b").mapInPandas(linked, f"k {kind}, b bigint, due bigint, before bigint")
    newest = starts.groupBy("k").agg(F.max("b").alias("last_b"))
    starts = starts.join(newest, "k").select("k", "b", "due", "before", (F.col("b") == F.col("last_b")).alias("newest"))
    ready = rows.join(starts, ["k", "b"]).repartition("k", "b").sortWithinPartitions("k", "b", "t")
    return ready.mapInPandas(reported, f"k {kind}, fire_ms bigint, n bigint").withColumnRenamed("k", key)
