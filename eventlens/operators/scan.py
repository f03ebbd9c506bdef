"""Running aggregates over an ordered stream of rows, split so hot keys scale.

A running value ("sum of ts_ms so far for this user", "largest ts_ms seen
before this row over all users") is a prefix scan. ``Window.partitionBy(key)``
computes it, but it puts every row of a key on one task, and a window with no
partition puts the whole table on one task. With one user holding a large
share of the clicks, or a global arrival order, both stop scaling.

``running_scan`` splits each key's sequence into buckets of a coarse,
order-preserving column (arrival time cut into ranges sized from the data,
see ``SizedBuckets``):

1. a grouped aggregate gives each ``(key, bucket)`` its total; partial
   aggregation runs before its shuffle, so only one row per bucket moves;
2. a window over those totals (at most one row per key and bucket) gives the
   carry-in from all earlier buckets of the key;
3. the carry joins back on ``(key, bucket)``; this is the one shuffle of the
   full rows, and a window inside each ``(key, bucket)`` reuses its
   partitioning to finish the scan.

Every aggregate here is associative (sum, count, min, max, including min/max
of structs for "first row" and "row holding the max"), so carry and local
parts combine exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import col_of

_KEY = "__scan_key"
_BUCKET = "__scan_bucket"

#: Rows that one task sorts or groups, about.
TASK_ROWS = 1_000_000

_KINDS = ("sum", "count", "max", "min")


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` = ``kind`` of ``expr``."""

    name: str
    kind: str
    expr: str | Column | None = None

    def input(self) -> Column:
        if self.kind == "count":
            return F.lit(1).cast("long") if self.expr is None else F.when(col_of(self.expr).isNotNull(), F.lit(1)).cast("long")
        return col_of(self.expr)


@dataclass(frozen=True)
class SizedBuckets:
    """Order-preserving buckets of a numeric column, sized from the data.

    One aggregate pass reads the row count, the column's range and some of its
    quantiles. Each stretch between quantiles gets buckets in proportion to
    its rows and is cut into equal widths: about ``target_rows`` rows each, and
    never fewer than ``min_buckets`` in all (default: four per core). A few
    values far away, such as wrong clocks, widen only the outermost stretch.
    """

    value: Column
    target_rows: int = 2_000_000
    min_buckets: int | None = None

    def resolve(self, df: DataFrame) -> Column:
        return self.measure(df)[0]

    def measure(self, df: DataFrame) -> tuple[Column, int]:
        """The bucket of each row, and the number of rows."""
        stats = df.agg(
            F.count(F.lit(1)).alias("n"), F.min(self.value).alias("lo"), F.max(self.value).alias("hi"),
            F.percentile_approx(self.value, list(QUANTILES), 100_000).alias("inner"),
        ).first()
        if stats is None or stats["lo"] is None:
            return F.lit(0).cast("long"), 0
        floor_count = self.min_buckets or 4 * df.sparkSession.sparkContext.defaultParallelism
        buckets = max(floor_count, math.ceil(stats["n"] / self.target_rows))
        edges = [int(stats["lo"]), *map(int, stats["inner"]), int(stats["hi"]) + 1]
        return stretched_buckets(self.value, edges, [0.0, *QUANTILES, 1.0], buckets), stats["n"]


def even_buckets(value: Column, lo: int, hi: int, rows: int, target_rows: int, min_buckets: int) -> Column:
    """Cut ``[lo, hi]`` into equal-width buckets: about ``target_rows`` rows each, at least ``min_buckets``."""
    buckets = max(min_buckets, math.ceil(rows / target_rows))
    width = max(1, math.ceil((hi - lo + 1) / buckets))
    return F.floor((value - F.lit(lo)) / F.lit(width)).cast("long")


#: Shares of the rows at which stretches of buckets end.
QUANTILES = (0.0001, 0.001, 0.01, 0.1, 0.9, 0.99, 0.999, 0.9999)


def stretched_buckets(value: Column, edges: Sequence[int], shares: Sequence[float], buckets: int) -> Column:
    """Number the buckets along ``value``: each stretch of ``edges`` has its share of them, of equal widths."""
    number = F.lit(0).cast("long")
    for low, high, before, upto in zip(edges, edges[1:], shares, shares[1:]):
        if high > low:
            width = math.ceil((high - low) / math.ceil((upto - before) * buckets))
            inside = F.least(F.greatest(value - F.lit(low), F.lit(0)), F.lit(high - low))
            # The edge itself opens the next stretch's first bucket.
            number = number + F.ceil((inside + F.lit(1)) / F.lit(width)).cast("long")
    return number


def _agg(kind: str, c: Column) -> Column:
    if kind in ("sum", "count"):
        return F.sum(c)
    if kind == "max":
        return F.max(c)
    return F.min(c)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return F.coalesce(carry + local, local, carry)
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def in_enough_tasks(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``rows`` rows by ``keys`` to more tasks than the session's default, if they need more."""
    tasks = math.ceil(rows / TASK_ROWS)
    enough = tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df if enough else df.repartition(tasks, *keys)


def running_scan(
    df: DataFrame,
    order: Sequence[str | Column],
    aggregates: Sequence[Running],
    bucket: Column | SizedBuckets,
    keys: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Add one column per running aggregate, scanned per key in ``order``.

    ``bucket`` must never decrease along ``order`` (a floor of the first
    order column does); ``SizedBuckets`` derives one from the data. With ``inclusive`` the current row is part of its
    own value; otherwise only rows strictly before it are. Rows with equal
    order values (exact copies) are adjacent and each counts once.
    """
    for a in aggregates:
        if a.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate kind {a.kind!r}")
    rows = 0
    if isinstance(bucket, SizedBuckets):
        if not keys:
            # Whole buckets are dealt to tasks by hash. Only with several small ones for each do tasks get about equal shares.
            bucket = replace(bucket, target_rows=min(bucket.target_rows, math.ceil(TASK_ROWS / 8)))
        bucket, rows = bucket.measure(df)
    # A struct key is never null itself, so rows with a null key still form
    # one group and still find their carry in the equi-join.
    part_cols = [_KEY, _BUCKET] if keys else [_BUCKET]
    inputs = {f"__scan_in_{i}": a.input() for i, a in enumerate(aggregates)}
    staged = df.withColumn(_BUCKET, bucket).withColumns(inputs)
    if keys:
        staged = staged.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))

    # Per (key, bucket) totals: partial aggregation happens before the shuffle.
    totals = staged.groupBy(*part_cols).agg(
        *[_agg(a.kind, F.col(f"__scan_in_{i}")).alias(f"__scan_tot_{i}") for i, a in enumerate(aggregates)]
    )
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    if keys:
        earlier = earlier.partitionBy(_KEY)
    carry = totals.select(
        *[F.col(c).alias(c + "_r") for c in part_cols],
        *[
            _agg(a.kind, F.col(f"__scan_tot_{i}")).over(earlier).alias(f"__scan_carry_{i}")
            for i, a in enumerate(aggregates)
        ],
    )
    cond = None
    for c in part_cols:
        eq = F.col(c) == F.col(c + "_r")
        cond = eq if cond is None else cond & eq
    joined = in_enough_tasks(staged, rows, *part_cols).join(carry, cond, "left")
    upto = 0 if inclusive else -1
    local = (
        Window.partitionBy(*part_cols)
        .orderBy(*[col_of(o) for o in order])
        .rowsBetween(Window.unboundedPreceding, upto)
    )
    out = joined.withColumns(
        {
            a.name: _combine(
                a.kind,
                F.col(f"__scan_carry_{i}"),
                _agg(a.kind, F.col(f"__scan_in_{i}")).over(local),
            )
            for i, a in enumerate(aggregates)
        }
    )
    helpers = [*part_cols, *[c + "_r" for c in part_cols]]
    helpers += [f"__scan_in_{i}" for i in range(len(aggregates))]
    helpers += [f"__scan_carry_{i}" for i in range(len(aggregates))]
    return out.drop(*helpers)
