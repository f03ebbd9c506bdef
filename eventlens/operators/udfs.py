"""Entry points for user code that built-in expressions cannot state.

All of them move rows between the JVM and Python as Arrow batches; none
works row by row through the driver.

* ``map_column`` / ``filter_by``: a vectorized user function or predicate
  over columns (pandas Series in, Series out).
* ``flat_map``: a user function turning each row into zero or more rows.
* ``map_partitions``: per-task set-up and tear-down around a batch function
  that also sees the task's partition index.
* ``aggregate``: a user accumulator (zero, add, merge, result) per key.
  Each task folds its rows into one accumulator per key before the shuffle,
  so a busy key moves as one accumulator per task, never as all its rows.
* ``per_group`` / ``per_cogroup``: user code over all rows of windows (or
  the two sides of co-grouped windows), handed over as frames of whole
  groups from key-sorted partitions.
* ``keyed_process``: user logic per key over rows in order, with keyed
  state and event-time timers, streamed through sorted partitions so memory
  stays at one batch.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def map_column(fn: Callable[..., pd.Series], return_type: DataType | str, *cols: str | Column) -> Column:
    """A column computed by a vectorized user function of the given columns."""
    udf = F.pandas_udf(fn, returnType=return_type)
    return udf(*cols)


def filter_by(df: DataFrame, predicate: Callable[..., pd.Series], *cols: str | Column) -> DataFrame:
    """Keep the rows where a vectorized user predicate is true (null counts as false)."""
    keep = map_column(predicate, "boolean", *cols)
    return df.where(F.coalesce(keep, F.lit(False)))


def flat_map(df: DataFrame, fn: Callable[[dict[str, Any]], Iterable[tuple]], schema: str) -> DataFrame:
    """Each input row becomes the rows that ``fn`` yields for it (possibly none)."""
    columns = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [r for row in pdf.to_dict("records") for r in fn(row)]
            yield pd.DataFrame(out, columns=columns)

    return df.mapInPandas(run, schema)


def map_partitions(
    df: DataFrame,
    setup: Callable[[int], Any],
    fn: Callable[[Any, int, pd.DataFrame], pd.DataFrame],
    teardown: Callable[[Any], None],
    schema: str,
) -> DataFrame:
    """Run ``fn(resource, partition_index, batch)`` with a resource made once per task.

    ``setup`` gets the partition index and returns the resource (a client, a
    compiled model); ``teardown`` always runs when the task ends.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        index = TaskContext.get().partitionId()
        resource = setup(index)
        try:
            for pdf in batches:
                yield fn(resource, index, pdf)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)


@dataclass(frozen=True)
class Accumulator:
    """A mergeable user aggregate: ``zero()``, ``add(acc, value)``, ``merge(a, b)``, ``result(acc)``."""

    zero: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]


# A task flushes its partial accumulators once it holds this many keys.
PARTIAL_KEYS_LIMIT = 100_000


def _runs_of_keys(frame: pd.DataFrame, keys: list[str]) -> list[tuple[int, int]]:
    """(start, end) row ranges of equal consecutive keys in a key-sorted frame."""
    if frame.empty:
        return []
    k = frame[keys]
    before = k.shift()
    change = (k.ne(before) & ~(k.isna() & before.isna())).any(axis=1).to_numpy()  # nulls are one key
    change[0] = True
    starts = change.nonzero()[0].tolist()
    return list(zip(starts, [*starts[1:], len(frame)]))


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Frames of complete groups from key-sorted batches: no group is split between two frames."""
    pending: pd.DataFrame | None = None
    for pdf in batches:
        if pdf.empty:
            continue
        frame = pdf if pending is None else pd.concat([pending, pdf], ignore_index=True)
        cut = _runs_of_keys(frame, keys)[-1][0]
        if cut > 0:
            yield frame.iloc[:cut].reset_index(drop=True)
            pending = frame.iloc[cut:].reset_index(drop=True)
        else:
            pending = frame
    if pending is not None and not pending.empty:
        yield pending.reset_index(drop=True)


def aggregate(df: DataFrame, keys: Sequence[str], value: str, acc: Accumulator, result_type: str,
              name: str = "result") -> DataFrame:
    """Aggregate ``value`` per key with a user accumulator, combining map-side first.

    Each task folds its rows into one accumulator per key (flushing after
    ``PARTIAL_KEYS_LIMIT`` keys), partial accumulators are hash-placed by key
    and sorted, and one pass merges each key's partials: a busy key moves as
    a handful of accumulators, and memory holds one key at a time.
    """
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    keys = list(keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict[tuple, Any] = {}
        for pdf in batches:
            for k, v in zip(pdf[keys].itertuples(index=False, name=None), pdf[value]):
                state[k] = acc.add(state[k] if k in state else acc.zero(), v)
            if len(state) >= PARTIAL_KEYS_LIMIT:
                yield pd.DataFrame([(*k, pickle.dumps(a)) for k, a in state.items()], columns=[*keys, "_acc"])
                state = {}
        yield pd.DataFrame([(*k, pickle.dumps(a)) for k, a in state.items()], columns=[*keys, "_acc"])

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        current, merged = None, None
        for pdf in batches:
            for k, blob in zip(pdf[keys].itertuples(index=False, name=None), pdf["_acc"]):
                if current is not None and k != current:
                    out.append((*current, acc.result(merged)))
                    current = None
                if current is None:
                    current, merged = k, acc.zero()
                merged = acc.merge(merged, pickle.loads(blob))
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=[*keys, name])
                out = []
        if current is not None:
            out.append((*current, acc.result(merged)))
        yield pd.DataFrame(out, columns=[*keys, name])

    partials = df.select(*keys, value).mapInPandas(partial, f"{key_schema}, _acc binary")
    ordered = partials.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInPandas(final, f"{key_schema}, {name} {result_type}")


def per_group(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` over whole groups (a key and window) of rows.

    Rows are hash-placed by key and sorted; each call of ``fn`` receives a
    frame of one or more complete groups, sorted by key, and treats each
    group on its own (``groupby`` inside ``fn``). Handing groups over in
    frames, not one call per group, keeps many small windows cheap; a group
    is never split, so memory holds at least one whole group.
    """
    keys = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_groups(batches, keys):
            yield fn(frame)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def per_cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str],
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str,
) -> DataFrame:
    """Run ``fn(left_rows, right_rows)`` over whole co-groups of both sides.

    Both sides are tagged and merged into one key-sorted pass. Each call
    gets the left and right rows of the same complete groups (either side may
    be empty for a key), each with its own columns.
    """
    keys = list(keys)
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    tagged_l = left.select(*keys, F.lit(0).alias("_side"), *[F.col(c).alias(f"_l_{c}") for c in lcols])
    tagged_r = right.select(*keys, F.lit(1).alias("_side"), *[F.col(c).alias(f"_r_{c}") for c in rcols])
    both = tagged_l.unionByName(tagged_r, allowMissingColumns=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_groups(batches, keys):
            lpart = frame[frame["_side"] == 0]
            rpart = frame[frame["_side"] == 1]
            lpdf = lpart[keys + [f"_l_{c}" for c in lcols]].set_axis(keys + lcols, axis=1).reset_index(drop=True)
            rpdf = rpart[keys + [f"_r_{c}" for c in rcols]].set_axis(keys + rcols, axis=1).reset_index(drop=True)
            yield fn(lpdf, rpdf)

    return both.repartition(*keys).sortWithinPartitions(*keys, "_side").mapInPandas(run, schema)


class KeyContext:
    """What ``keyed_process`` user code sees for one key: state and event-time timers."""

    def __init__(self, key: Any):
        self.key = key
        self.value: Any = None
        self.items: list[Any] = []
        self.map: dict[Any, Any] = {}
        self._timers: list[int] = []
        self._armed: set[int] = set()

    def register_timer(self, at_ms: int) -> None:
        if at_ms not in self._armed:
            self._armed.add(at_ms)
            heapq.heappush(self._timers, at_ms)

    def due(self, watermark_ms: int | None) -> Iterator[int]:
        while self._timers and (watermark_ms is None or self._timers[0] <= watermark_ms):
            at = heapq.heappop(self._timers)
            self._armed.discard(at)
            yield at


def keyed_process(
    df: DataFrame,
    key: str,
    event_time: str,
    order: Sequence[str],
    on_row: Callable[[KeyContext, dict[str, Any]], Iterable[tuple]],
    on_timer: Callable[[KeyContext, int], Iterable[tuple]],
    schema: str,
    delay_ms: int = 0,
) -> DataFrame:
    """Per-key user logic with value, list and map state and event-time timers.

    Rows of a key arrive in ``order``; the key's watermark is its largest
    event time so far minus ``delay_ms`` minus 1, so a timer at ``T`` sees
    every row with event time up to ``T``. Before each row, timers at or
    below the watermark fire; at the end of the key's rows every remaining
    timer fires, as at the end of a bounded stream. Rows are hash-placed by
    key and sorted within partitions, and one pass streams through them, so
    a key's rows never have to fit in memory at once.
    """
    columns = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx: KeyContext | None = None
        high: int | None = None
        for pdf in batches:
            out: list[tuple] = []
            for row in pdf.to_dict("records"):
                if ctx is None or row[key] != ctx.key:
                    if ctx is not None:
                        for at in ctx.due(None):
                            out.extend(on_timer(ctx, at))
                    ctx, high = KeyContext(row[key]), None
                t = row[event_time]
                if t is not None and not pd.isna(t):
                    high = int(t) if high is None else max(high, int(t))
                if high is not None:
                    for at in ctx.due(high - delay_ms - 1):
                        out.extend(on_timer(ctx, at))
                out.extend(on_row(ctx, row))
            yield pd.DataFrame(out, columns=columns)
        if ctx is not None:
            yield pd.DataFrame(
                [r for at in ctx.due(None) for r in on_timer(ctx, at)], columns=columns
            )

    ordered = df.repartition(key).sortWithinPartitions(key, *order)
    return ordered.mapInPandas(run, schema)
