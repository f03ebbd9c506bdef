"""Column expressions for event time held as epoch milliseconds.

Windows are epoch-aligned and half-open, ``[start, start + size)``. Working on
the long column directly keeps the arithmetic exact and inside generated code;
``event_ts`` converts to a timestamp only where Spark needs one (watermarks).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_ts(ms: str | Column) -> Column:
    """The UTC instant ``ms`` milliseconds after the epoch, as a timestamp."""
    return F.timestamp_millis(col_of(ms))


def tumbling_start(ms: str | Column, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` holding ``ms``."""
    c = col_of(ms)
    return c - F.pmod(c, F.lit(size_ms).cast("long"))


def sliding_starts(ms: str | Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window that holds ``ms``.

    Starts are multiples of ``slide_ms``; a window ``[s, s + size)`` holds
    ``ms`` when ``ms - size < s <= ms``. When the slide divides the size the
    array has a fixed length and is built from plain arithmetic; otherwise
    it is a sequence from the first start above ``ms - size``.
    """
    c = col_of(ms)
    slide = F.lit(slide_ms).cast("long")
    last = c - F.pmod(c, slide)
    if size_ms % slide_ms == 0:
        return F.array(*[last - F.lit(k * slide_ms) for k in range(size_ms // slide_ms)])
    low = c - F.lit(size_ms)
    first = low - F.pmod(low, slide) + slide
    return F.sequence(first, last, slide)


def micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(col_of(ts))


def time_bucket(value: str | Column, width: int) -> Column:
    """``floor(value / width)``: a coarse, order-preserving bucket of a long."""
    return F.floor(col_of(value) / F.lit(width)).cast("long")
