"""Watermarks, lateness classes and firings, computed on tables in arrival order.

A stream processor advances its watermark as rows arrive: after each row it
is the largest event time seen so far minus a delay. On a table the same
quantity is a global running maximum in arrival order, which ``running_scan``
computes without gathering the table on one task.

Lateness rules (windows ``[start, end)``, watermark ``wm`` seen by a row):

* ``on_time`` when there is no watermark yet or ``wm < end - 1``;
* ``too_late`` when ``wm >= end - 1 + lateness``;
* ``late_allowed`` otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import col_of, micros
from eventlens.operators.scan import Running, SizedBuckets, even_buckets, running_scan
from eventlens.session import checkpoint_root

ON_TIME = "on_time"
LATE_ALLOWED = "late_allowed"
TOO_LATE = "too_late"


def arrival_bucket(received_at: str | Column = "received_at") -> SizedBuckets:
    """Buckets of arrival time, sized from the data: the unit in which running values are carried."""
    return SizedBuckets(micros(received_at))


def watermark_before(
    df: DataFrame,
    ts: str,
    order: Sequence[str | Column],
    bucket: Column | SizedBuckets,
    delay_ms: int,
    marker: Column | None = None,
    name: str = "watermark_ms",
) -> DataFrame:
    """Add the watermark each row sees when it arrives.

    It is the maximum ``ts`` over rows strictly earlier in ``order`` (only
    rows where ``marker`` holds, if given) minus ``delay_ms`` minus 1, and
    null before the first such row.
    """
    value = F.col(ts) if marker is None else F.when(marker, F.col(ts))
    scanned = running_scan(df, order, [Running("__max_before", "max", value)], bucket, inclusive=False)
    return scanned.withColumn(name, F.col("__max_before") - F.lit(delay_ms + 1)).drop("__max_before")


def lateness_class(wm: str | Column, window_end: str | Column, lateness_ms: int) -> Column:
    w, end = col_of(wm), col_of(window_end)
    return (
        F.when(w.isNull() | (w < end - F.lit(1)), F.lit(ON_TIME))
        .when(w >= end - F.lit(1) + F.lit(lateness_ms), F.lit(TOO_LATE))
        .otherwise(F.lit(LATE_ALLOWED))
    )


def allowed_lateness_firings(
    rows: DataFrame,
    key: str,
    order: Sequence[str | Column],
    lateness_class_col: str = "lateness",
) -> DataFrame:
    """Window results fired on time and re-fired for each allowed late row.

    ``rows`` holds one row per input row with ``key``, ``window_start``,
    ``window_end`` and its lateness class. The on-time firing of a window
    counts its on-time rows (a window fires once the watermark reaches its
    end, so every row before that is on time, and every later one is not).
    Each allowed late row then fires the window's new total. Rows too late
    are left out; they are the rows classed ``too_late``.
    """
    on_time = (
        rows.where(F.col(lateness_class_col) == ON_TIME)
        .groupBy(key, "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    late = rows.where(F.col(lateness_class_col) == LATE_ALLOWED)
    w = Window.partitionBy(key, "window_start").orderBy(*[col_of(o) for o in order])
    late_updates = (
        late.withColumn("_nth", F.row_number().over(w))
        .join(on_time.withColumnRenamed("count", "_base"), [key, "window_start", "window_end"], "left")
        .select(
            key,
            "window_start",
            "window_end",
            (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_nth")).cast("long").alias("count"),
            F.lit("late_update").alias("firing"),
        )
    )
    return on_time.withColumn("firing", F.lit(ON_TIME)).unionByName(late_updates)


def reopening_firings(
    df: DataFrame,
    ts: str,
    key: str,
    order: Sequence[str | Column],
    bucket: Column | SizedBuckets,
    size_ms: int,
    still_open: DataFrame | None = None,
    reached: int | None = None,
) -> DataFrame:
    """Window counts kept in keyed state with no late check.

    After each row the watermark is the maximum ``ts`` so far minus 1. Each
    time a row raises it, every open window whose end is reached fires its
    count and closes; a later row of a closed window reopens it, and it
    fires at the next raise. Each firing is a row, with the raise in
    ``fired_at``. That is null for windows that are open after the last row.

    Rows that came before ``df`` are told by ``reached``, their maximum
    ``ts``, and ``still_open``, the windows that they left open.

    A row's firing is the first later raise of the running maximum ``M`` to
    at least ``max(window_end, M_row + 1)``. Raises happen at record values of
    ``M``, so the firing is the smallest record value at or above that
    threshold: a running minimum over record values taken in descending
    order, which ``running_scan`` computes in parallel. Rows then group by
    (key, window, firing).
    """
    start = F.col(ts) - F.pmod(F.col(ts), F.lit(size_ms))
    scanned = running_scan(df, order, [Running("_max_upto", "max", F.col(ts))], bucket, inclusive=True)
    upto = F.greatest("_max_upto", F.lit(reached).cast("long"))
    rows = scanned.select(key, start.alias("window_start"), upto.alias("_max_upto"), F.lit(1).cast("long").alias("count"))
    if still_open is not None:
        rows = rows.unionByName(still_open.select(key, "window_start", F.lit(reached).cast("long").alias("_max_upto"), "count"))
    rows = rows.withColumn("window_end", F.col("window_start") + F.lit(size_ms))
    # The second scan reads the first one's result several times.
    checkpoint_root(df.sparkSession)
    rows = rows.withColumn("_need", F.greatest("window_end", F.col("_max_upto") + F.lit(1))).checkpoint()
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.min("_max_upto").alias("lo"), F.max("_need").alias("hi")).first()
    records = rows.select(F.col("_max_upto").alias("_v")).distinct().withColumn("_record", F.lit(True))
    queries = rows.select(key, "window_start", "window_end", "count", F.col("_need").alias("_v"), F.lit(False).alias("_record"))
    both = queries.unionByName(records, allowMissingColumns=True)
    fired = running_scan(
        both,
        [F.col("_v").desc(), F.col("_record").desc()],
        [Running("fired_at", "min", F.when(F.col("_record"), F.col("_v")))],
        # Thresholds and records lie between the lowest maximum and the highest need; bucket their negation.
        even_buckets(
            -F.col("_v"), -(stats["hi"] or 0), -(stats["lo"] or 0), 2 * stats["n"], 2_000_000,
            4 * df.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    return (
        fired.where(~F.col("_record"))
        .groupBy(key, "window_start", "window_end", "fired_at")
        .agg(F.sum("count").alias("count"))
    )
