"""Sequence patterns over each key's ordered events.

``consecutive_hits`` finds runs of n adjacent rows that all meet a condition
(three failed logins in a row). Each row first learns how many non-hit rows
its key has seen so far, a running count from ``running_scan`` that splits
busy keys over time buckets. That count numbers the runs: a run is the rows
after one non-hit, so the window that measures run lengths and reads the
previous rows is partitioned by (key, run) and stays as small as one run.

``first_following`` pairs each start row with the first later row of a kind
(an order's creation with its first payment) inside each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import col_of
from eventlens.operators.scan import Running, SizedBuckets, running_scan


def consecutive_hits(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    hit: Column,
    bucket: Column | SizedBuckets,
    n: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Rows that end a run of at least ``n`` consecutive hits in their key.

    Runs overlap: four hits in a row give two matches. For every carried
    column ``c`` the result has ``c_1 .. c_n``, the values of the n matched
    rows in order (the last one is the current row).
    """
    staged = df.withColumn("_hit", F.coalesce(hit, F.lit(False)))
    scanned = running_scan(
        staged, order, [Running("_run_id", "count", F.when(~F.col("_hit"), F.lit(1)))], bucket, keys=[key]
    )
    w = Window.partitionBy(key, "_run_id").orderBy(*[col_of(o) for o in order])
    idx = F.row_number().over(w)
    run_len = F.when(F.col("_hit"), idx - F.when(F.col("_run_id") > 0, F.lit(1)).otherwise(F.lit(0))).otherwise(
        F.lit(0)
    )
    cols = {"_run_len": run_len}
    for c in carry:
        for k in range(1, n + 1):
            back = n - k
            cols[f"{c}_{k}"] = F.col(c) if back == 0 else F.lag(c, back).over(w)
    out = scanned.withColumns(cols)
    return out.where(F.col("_run_len") >= n).drop("_hit", "_run_id", "_run_len")


def first_following(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    is_target: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: ``value`` of the first later row in the key's order where ``is_target`` holds."""
    w = Window.partitionBy(key).orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    firsts = F.min(F.when(is_target, F.struct(*[F.col(o) for o in order], value.alias("_v")))).over(w)
    return df.withColumn(name, firsts["_v"])
