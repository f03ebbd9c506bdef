"""Joins of two event tables on a key, with or without a time condition."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import tumbling_start
from eventlens.operators.scan import Running, SizedBuckets, running_scan

MATCHED = "matched"
LEFT_ONLY = "left_only"
RIGHT_ONLY = "right_only"

#: A busy key is joined in blocks of about this many rows of either side.
BLOCK_ROWS = 1_000
#: Pairs that one task makes, about.
TASK_PAIRS = 4_000_000


def key_pairs(left: DataFrame, right: DataFrame, key: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every pair of a left and a right row with equal ``key``, dealt evenly over the tasks.

    A key's pairs grow with the square of its rows, so a busy key is too much for
    one task. Its rows are dealt by their hash into blocks on both sides, and each
    two blocks meet on their own. The number of tasks follows from the number of
    pairs, as the size of the input says little about it. Only busy keys are
    broadcast, two at most for every ``block_rows`` rows.

    ``left`` and ``right`` must not share column names other than ``key``.
    """
    l, r, l_block, r_block = "__l", "__r", "__l_block", "__r_block"
    ones = left.select(key, F.lit(1).alias(l), F.lit(0).alias(r)).unionAll(right.select(key, F.lit(0), F.lit(1)))
    counts = ones.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(l).alias(l), F.sum(r).alias(r))
    pairs = counts.agg(F.sum(F.col(l).cast("double") * F.col(r))).first()[0] or 0
    tasks = max(left.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / TASK_PAIRS))
    busy = F.broadcast(counts.where((F.greatest(l, r) > block_rows) & (F.least(l, r) > 0)))

    def blocks(rows: str) -> Column:
        return F.greatest(F.ceil(F.coalesce(F.col(rows), F.lit(1)) / F.lit(block_rows)), F.lit(1)).cast("int")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other."""
        return df.join(busy, key, "left").select(
            *df.columns, F.pmod(F.xxhash64(*df.columns), blocks(own)).cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), blocks(other) - 1)).alias(f"{other}_block"),
        ).repartition(tasks, key, l_block, r_block)

    return dealt(left, l, r).join(dealt(right, r, l), [key, l_block, r_block]).drop(l_block, r_block)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    lower_ms: int,
    upper_ms: int,
) -> DataFrame:
    """Inner join of rows with equal ``key`` and ``left_ts + lower <= right_ts <= left_ts + upper``.

    A join on the key alone would compare every pair of a key's rows, which
    is quadratic for a busy key. Right rows are placed in time buckets as wide
    as the interval, and each left row looks only in the (at most two)
    buckets its interval touches, so the equi-join key is ``(key, bucket)``
    and every matching pair is found exactly once.

    ``left`` and ``right`` must not share column names other than ``key``.
    """
    width = max(upper_ms - lower_ms, 1)
    b = "__ij_bucket"
    r = right.withColumn(b, F.floor(F.col(right_ts) / F.lit(width)).cast("long"))
    first = F.floor((F.col(left_ts) + F.lit(lower_ms)) / F.lit(width)).cast("long")
    last = F.floor((F.col(left_ts) + F.lit(upper_ms)) / F.lit(width)).cast("long")
    l = left.withColumn(b, F.explode(F.sequence(first, last)))
    cond = (
        (l[key] == r[key])
        & (l[b] == r[b])
        & (r[right_ts] >= l[left_ts] + F.lit(lower_ms))
        & (r[right_ts] <= l[left_ts] + F.lit(upper_ms))
    )
    joined = l.join(r, cond, "inner")
    return joined.select(l[key], *[l[c] for c in left.columns if c != key], *[r[c] for c in right.columns if c != key])


def asof_join(left: DataFrame, right: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Each left row with ``value`` of the key's last right row at or before it, however long before.

    Of rows with equal ``ts`` the one with the largest ``value`` is the last.
    Without such a row, ``value`` is null. Both sides form one sequence per
    key, and the last right row so far is a running value of it, so a busy key
    is cut into time buckets and never compared pair by pair.
    """
    found, asks = "__asof_row", "__asof_asks"
    offers = right.select(key, ts, F.struct(ts, value).alias(found), F.lit(0).alias(asks))
    rows = offers.unionByName(left.withColumn(asks, F.lit(1)), allowMissingColumns=True)
    scanned = running_scan(rows, [ts, asks], [Running("__asof_last", "max", found)], SizedBuckets(F.col(ts)), keys=[key])
    return scanned.where(F.col(asks) == 1).select(*left.columns, F.col("__asof_last")[value].alias(value))


def within_ranges(points: DataFrame, ranges: DataFrame, key: str, ts: str, start: str, end: str, longest_ms: int) -> DataFrame:
    """Points joined with the ranges ``[start, end]`` of their key that hold them, for ranges of any length.

    Time is cut into slots of several widths, each eight times the one before.
    A range lies in one or two slots of the narrowest width that is as long as
    the range, and a point in one slot of every width up to ``longest_ms``. So
    a busy key's rows meet only near each other in time.

    ``points`` and ``ranges`` must not share column names other than ``key``.
    """
    widths = [60_000]
    while widths[-1] < longest_ms:
        widths.append(widths[-1] * 8)

    def slot(time: str, width: Column) -> Column:
        return F.floor(F.col(time) / width).cast("long")

    width, all_widths = F.col("__width"), F.array(*[F.lit(w).cast("long") for w in widths])
    fitting = F.array_min(F.filter(all_widths, lambda w: w >= F.col(end) - F.col(start)))
    placed = ranges.withColumn("__width", fitting)
    placed = placed.withColumn("__slot", F.explode(F.sequence(slot(start, width), slot(end, width))))
    spread = points.withColumn("__width", F.explode(all_widths)).withColumn("__slot", slot(ts, width))
    return (
        spread.join(placed, [key, "__width", "__slot"]).where(F.col(ts).between(F.col(start), F.col(end)))
        .drop("__width", "__slot")
    )


def window_join(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, size_ms: int
) -> DataFrame:
    """All pairs of rows with equal ``key`` in the same tumbling window; adds ``window_start``."""
    l = left.withColumn("window_start", tumbling_start(left_ts, size_ms))
    r = right.withColumn("window_start", tumbling_start(right_ts, size_ms))
    return l.join(r, [key, "window_start"], "inner")


def window_cogroup(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, size_ms: int,
    left_name: str, right_name: str,
) -> DataFrame:
    """Per key and tumbling window, the sorted time lists of both sides; either may be empty.

    Each side is grouped on its own (partial aggregation before the shuffle),
    then the two grouped sides meet in a full outer join.
    """

    def side(df: DataFrame, ts: str, name: str) -> DataFrame:
        return (
            df.select(key, ts)
            .withColumn("window_start", tumbling_start(ts, size_ms))
            .groupBy(key, "window_start")
            .agg(F.sort_array(F.collect_list(ts)).alias(name))
        )

    joined = side(left, left_ts, left_name).join(side(right, right_ts, right_name), [key, "window_start"], "full")
    empty = F.array().cast("array<bigint>")
    return joined.select(
        key,
        "window_start",
        (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
        F.coalesce(F.col(left_name), empty).alias(left_name),
        F.coalesce(F.col(right_name), empty).alias(right_name),
    )


def reconcile(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, tolerance_ms: int,
    left_out: str = "left_ts", right_out: str = "right_ts",
) -> DataFrame:
    """Match the earliest row per key of each side within a tolerance.

    Both present and ``|left - right| <= tolerance``: one ``matched`` row.
    Both present but farther apart: a ``left_only`` and a ``right_only`` row.
    One side only: that side's row. Repeats and retries after the earliest
    row are ignored; taking the minimum is a partial aggregate, so each side
    shuffles at most one row per key and task.
    """
    l = left.groupBy(key).agg(F.min(left_ts).alias(left_out))
    r = right.groupBy(key).agg(F.min(right_ts).alias(right_out))
    both = l.join(r, key, "full")
    close = F.abs(F.col(left_out) - F.col(right_out)) <= F.lit(tolerance_ms)
    has_l, has_r = F.col(left_out).isNotNull(), F.col(right_out).isNotNull()
    outcomes = (
        F.when(has_l & has_r & close, F.array(F.lit(MATCHED)))
        .when(has_l & has_r, F.array(F.lit(LEFT_ONLY), F.lit(RIGHT_ONLY)))
        .when(has_l, F.array(F.lit(LEFT_ONLY)))
        .otherwise(F.array(F.lit(RIGHT_ONLY)))
    )
    rows = both.withColumn("status", F.explode(outcomes))
    return rows.select(
        key,
        "status",
        F.when(F.col("status") != RIGHT_ONLY, F.col(left_out)).alias(left_out),
        F.when(F.col("status") != LEFT_ONLY, F.col(right_out)).alias(right_out),
    )


def validity_ranges(rules: DataFrame, start_col: str, order_col: str) -> DataFrame:
    """Give each rule the end of its validity: the start of the next rule, or null.

    Rule sets are small, so one ordered pass over them is cheap.
    """
    w = Window.orderBy(start_col, order_col)
    return rules.withColumn("_valid_until", F.lead(start_col).over(w))


def match_rules_in_force(
    events: DataFrame, rules: DataFrame, event_ts: str, start_col: str, pair: tuple[str, str],
    rule_pair: tuple[str, str], rule_id: str,
) -> DataFrame:
    """Join each event to the rule in force at its time when its pair equals the rule's pair.

    The rule in force is the one with the latest start at or before the
    event. Equality on the action pair is the join key; validity is a
    residual range condition, so the join stays a hash join however many
    rules there are.
    """
    ranged = validity_ranges(rules, start_col, rule_id)
    cond = (
        (events[pair[0]] == ranged[rule_pair[0]])
        & (events[pair[1]] == ranged[rule_pair[1]])
        & (events[event_ts] >= ranged[start_col])
        & (ranged["_valid_until"].isNull() | (events[event_ts] < ranged["_valid_until"]))
    )
    return events.join(ranged, cond, "inner").drop("_valid_until")
