"""Event-time window aggregates on epoch-millisecond columns.

Every function returns ``window_start`` and ``window_end`` as epoch-ms longs.
Sliding windows replicate each row (or pre-aggregated pane) into the
``size / slide`` windows that hold it; partial aggregation then collapses the
copies before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import col_of, sliding_starts, tumbling_start
from eventlens.operators.scan import in_enough_tasks

WINDOW_START = "window_start"
WINDOW_END = "window_end"


def assign_tumbling(df: DataFrame, ts: str | Column, size_ms: int) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window of each row."""
    start = tumbling_start(ts, size_ms)
    return df.withColumn(WINDOW_START, start).withColumn(WINDOW_END, F.col(WINDOW_START) + F.lit(size_ms))


def assign_sliding(df: DataFrame, ts: str | Column, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per (input row, sliding window holding it)."""
    return df.withColumn(WINDOW_START, F.explode(sliding_starts(ts, size_ms, slide_ms))).withColumn(
        WINDOW_END, F.col(WINDOW_START) + F.lit(size_ms)
    )


def window_count(
    df: DataFrame,
    ts: str,
    keys: Sequence[str],
    size_ms: int,
    slide_ms: int | None = None,
    name: str = "count",
) -> DataFrame:
    """Rows per key and window (tumbling when ``slide_ms`` is None)."""
    slide = slide_ms or size_ms
    if slide == size_ms:
        framed = assign_tumbling(df.select(*keys, ts), ts, size_ms)
    else:
        framed = assign_sliding(df.select(*keys, ts), ts, size_ms, slide)
    return framed.groupBy(*keys, WINDOW_START, WINDOW_END).agg(F.count(F.lit(1)).alias(name))


def window_distinct(df: DataFrame, ts: str, key: str, size_ms: int, name: str = "uv") -> DataFrame:
    """Exact distinct ``key`` values per tumbling window."""
    framed = assign_tumbling(df.select(key, ts), ts, size_ms)
    return framed.groupBy(WINDOW_START, WINDOW_END).agg(F.count_distinct(key).alias(name))


def window_distinct_approx(
    df: DataFrame, ts: str, key: str, size_ms: int, rsd: float = 0.01, name: str = "uv"
) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``key`` values per tumbling window.

    State per window is a fixed-size sketch, so memory does not grow with the
    number of distinct values.
    """
    framed = assign_tumbling(df.select(key, ts), ts, size_ms)
    return framed.groupBy(WINDOW_START, WINDOW_END).agg(F.approx_count_distinct(key, rsd).alias(name))


def sliding_views_per_visitor(df: DataFrame, ts: str, user: str, size_ms: int, slide_ms: int) -> DataFrame:
    """pv, uv and ``pv div uv`` (as a double) per sliding window.

    Rows are first counted per (pane, user), with panes of ``gcd(size,
    slide)``, so the replication into overlapping windows works on
    pre-aggregated pairs instead of raw rows. Both steps take as many tasks as
    the rows need.
    """
    pane, rows = math.gcd(size_ms, slide_ms), df.count()
    panes = (
        in_enough_tasks(df.select(user, tumbling_start(ts, pane).alias("_pane")), rows, "_pane", user)
        .groupBy("_pane", user)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    spread = panes.select(user, "_n", F.explode(sliding_starts("_pane", size_ms, slide_ms)).alias(WINDOW_START))
    per_user = (
        in_enough_tasks(spread, rows * math.ceil(size_ms / slide_ms), WINDOW_START, user)
        .groupBy(WINDOW_START, user)
        .agg(F.sum("_n").alias("_n"))
    )
    out = per_user.groupBy(WINDOW_START).agg(F.sum("_n").cast("long").alias("pv"), F.count(F.lit(1)).alias("uv"))
    return out.select(
        WINDOW_START,
        (F.col(WINDOW_START) + F.lit(size_ms)).alias(WINDOW_END),
        "pv",
        "uv",
        F.expr("pv div uv").cast("double").alias("pv_per_uv"),
    )


def top_n_per_window(
    counts: DataFrame, n: int, count_col: str = "count", item_col: str = "url", rank_col: str = "rank"
) -> DataFrame:
    """Keep the ``n`` largest counts per window, ranked 1..n.

    Ties go to the smaller item in binary order. Spark plans the
    ``row_number() <= n`` filter as a window group limit, so each task keeps
    only its local top ``n`` per window before the shuffle.
    """
    w = Window.partitionBy(WINDOW_START).orderBy(F.col(count_col).desc(), F.col(item_col).asc())
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def ranked_list(top: DataFrame, item_col: str = "url", count_col: str = "count", rank_col: str = "rank") -> DataFrame:
    """Fold ranked rows into one row per window holding the list in rank order."""
    return top.groupBy(WINDOW_START, WINDOW_END).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(rank_col, item_col, count_col))),
            lambda e: F.struct(e[item_col].alias(item_col), e[count_col].alias(count_col)),
        ).alias("top")
    )


def early_firing_counts(df: DataFrame, ts: str, key: str, size_ms: int, tick_ms: int) -> DataFrame:
    """Cumulative count per key and tumbling window at every tick.

    Ticks are ``start + k * tick`` inside the window plus its last
    millisecond; a tick gives a row once some row of the window has
    ``ts <= tick``. Rows are first counted per first tick that sees them, so
    at most one row per key, window and tick is shuffled.
    """
    framed = assign_tumbling(df.select(key, ts), ts, size_ms)
    offset = F.col(ts) - F.col(WINDOW_START)
    first_tick = F.least(
        F.col(WINDOW_START) + F.ceil(offset / F.lit(tick_ms)).cast("long") * F.lit(tick_ms),
        F.col(WINDOW_END) - F.lit(1),
    )
    per_tick = framed.groupBy(key, WINDOW_START, WINDOW_END, first_tick.alias("_tick")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(key, WINDOW_START).orderBy("_tick")
    ranged = per_tick.withColumn("count", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_next", F.lead("_tick").over(w)
    )
    # Every tick from this one up to (not including) the next tick with new rows.
    last_grid = F.col(WINDOW_START) + F.lit(((size_ms - 1) // tick_ms) * tick_ms)
    upto = F.coalesce(F.col("_next") - F.lit(1), F.col(WINDOW_END) - F.lit(1))
    grid = F.sequence(F.col("_tick"), F.least(upto, last_grid), F.lit(tick_ms).cast("long"))
    ticks = F.when(F.col("_tick") <= F.least(upto, last_grid), grid).otherwise(F.array().cast("array<bigint>"))
    ticks = F.when(
        upto >= F.col(WINDOW_END) - F.lit(1),
        F.array_union(ticks, F.array((F.col(WINDOW_END) - F.lit(1)).cast("long"))),
    ).otherwise(ticks)
    return ranged.select(
        key, WINDOW_START, WINDOW_END, F.explode(ticks).alias("tick_ms"), F.col("count").cast("long").alias("count")
    )
