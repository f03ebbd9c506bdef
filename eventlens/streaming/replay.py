"""Replay a table through a streaming job: arrival-ordered files, restarts, end of input.

Backfilling a streaming job from a table needs the table laid out the way
the stream would have delivered it. ``Replay`` writes the rows group by
group in arrival order into a source folder, and the query consumes each
group before the next arrives, so micro-batches follow arrival order.

A bounded replay also needs an end: event-time state (windows, joins,
timers) is only released when the watermark passes it. ``finish`` appends
one marker row, flagged ``_end_of_input``, whose event time is far in the
future; jobs apply their watermark before dropping marker rows, so the
marker advances the watermark and releases everything still held.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

END_MARKER = "_end_of_input"

# 9999-12-31T23:59:59.999Z: the marker's event time.
FAR_FUTURE_MS = 253_402_300_799_999


def with_marker_column(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(END_MARKER, BooleanType(), True)])


def is_marker() -> Column:
    return F.coalesce(F.col(END_MARKER), F.lit(False))


def not_marker() -> Column:
    return ~is_marker()


def watermarked(stream: DataFrame, keep: Column, event_col: str, delay: str) -> DataFrame:
    """Apply the watermark on ``event_col`` and keep the data rows that pass ``keep``.

    Spark moves filters that do not mention the event-time column below the
    watermark, where a data filter would also drop the end-of-input marker
    before it could move the watermark. So the marker is let through the
    data filter, and removed above the watermark by a condition that names
    the event-time column, which the optimizer leaves in place.
    """
    s = stream.where(is_marker() | F.coalesce(keep, F.lit(False))).withWatermark(event_col, delay)
    far = F.timestamp_millis(F.lit(FAR_FUTURE_MS))
    return s.where(not_marker() | (F.col(event_col) < far))


@dataclass
class Replay:
    """A source folder that receives a table's rows in arrival-ordered groups.

    The table is cut at arrival times into groups of about ``rows_per_group``
    rows, two at least. Each is written by many tasks, and read as one
    micro-batch by a query that runs before the next is delivered.
    """

    spark: SparkSession
    rows: DataFrame
    arrival: str
    folder: str
    rows_per_group: int = 500_000_000

    @property
    def _is_timestamp(self) -> bool:
        return self.rows.schema[self.arrival].dataType.typeName() in ("timestamp", "timestamp_ntz")

    @property
    def _time(self) -> Column:
        return F.unix_micros(self.arrival) if self._is_timestamp else F.col(self.arrival)

    @cached_property
    def _cuts(self) -> tuple[int, int, int]:
        """First arrival, width of a group, and number of groups."""
        rows, first, last = self.rows.agg(F.count(F.lit(1)), F.min(self._time), F.max(self._time)).first()
        groups = max(2, math.ceil(rows / self.rows_per_group))
        return first or 0, math.ceil(((last or 0) - (first or 0) + 1) / groups), groups

    @property
    def groups(self) -> int:
        return self._cuts[2]

    @property
    def schema(self) -> StructType:
        return with_marker_column(self.rows.schema)

    def delay(self, event_time: str = "ts_ms") -> str:
        """The shortest watermark delay under which no row of a later group is late."""
        first, width, _ = self._cuts
        group = F.coalesce(F.floor((self._time - F.lit(first)) / F.lit(width)), F.lit(0))
        spans = self.rows.groupBy(group.alias("group")).agg(F.min(event_time), F.max(event_time)).orderBy("group")
        newest, behind = None, 0
        for _, low, high in spans.collect():  # one short row per group
            if low is not None:
                behind = max(behind, (low if newest is None else newest) - low)
                newest = high if newest is None else max(newest, high)
        return f"{behind + 1} milliseconds"

    def deliver(self, number: int) -> None:
        """Write one group to the source folder; rows without an arrival time come first."""
        first, width, groups = self._cuts
        time, rows = F.col(self.arrival), self.rows

        def edge(k: int) -> Column:
            return F.timestamp_micros(F.lit(first + k * width)) if self._is_timestamp else F.lit(first + k * width)

        if number > 0:
            rows = rows.where(time >= edge(number))
        if number < groups - 1:
            rows = rows.where(time.isNull() | (time < edge(number + 1)))
        rows.withColumn(END_MARKER, F.lit(False)).write.mode("append").parquet(self.folder)

    def finish(self, event_time_cols: dict[str, object]) -> None:
        """Append the end-of-input marker with the given far-future event-time values."""
        values = {f.name: None for f in self.rows.schema.fields}
        values.update(event_time_cols)
        values[END_MARKER] = True
        marker = self.spark.createDataFrame([tuple(values[f.name] for f in self.schema.fields)], self.schema)
        marker.coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self) -> DataFrame:
        """The source folder as a stream with the declared schema."""
        return self.spark.readStream.schema(self.schema).parquet(self.folder)


def run_to_end(query_factory, checkpoint: str) -> None:
    """Start a query on everything available now and wait until it has consumed it.

    Fails if rows came later than the watermark delay allows, as they would be missing from the result.
    """
    q = query_factory(checkpoint)
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise q.exception()
    late = sum(state.numRowsDroppedByWatermark for step in q.recentProgress for state in step.stateOperators)
    if late:
        raise RuntimeError(f"{late} rows came later than the watermark delay allows")


def run_restarted(replays: list[Replay], start, checkpoint: str, markers: list[dict] | None) -> None:
    """Deliver group after group; after each, resume the query from its checkpoint and stop it at the end.

    The watermark moves at the end of the micro-batch that reads the markers,
    and state is released by the one after it, so markers are sent twice.
    """
    for number in range(max(r.groups for r in replays)):
        for r in replays:
            if number < r.groups:
                r.deliver(number)
        run_to_end(start, checkpoint)
    for _ in range(2 if markers else 0):
        for r, marker in zip(replays, markers):
            r.finish(marker)
        run_to_end(start, checkpoint)
