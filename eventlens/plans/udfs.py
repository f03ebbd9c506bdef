"""Jobs that run user-supplied code on clicks and orders through the UDF entry points.

The functions named ``user_*`` below stand for code a user hands in; the
jobs show each entry point on the real tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import tumbling_start
from eventlens.operators import udfs as U
from eventlens.sources import tables


def user_url_path(url: pd.Series) -> pd.Series:
    """User row function: the path part of a URL (before '?')."""
    return url.str.split("?", n=1).str[0]


def user_is_item_page(url: pd.Series) -> pd.Series:
    """User predicate: the URL shows one item."""
    return url.str.startswith("/item?")


def scalar_udf(spark: SparkSession, base: str) -> DataFrame:
    """Every click with a user-computed path and a user predicate, applied as vectorized functions."""
    c = tables.clicks(spark, base)
    return c.select(
        "click_id",
        "url",
        U.map_column(user_url_path, "string", "url").alias("path"),
        U.map_column(user_is_item_page, "boolean", "url").alias("is_item"),
    )


SCALAR_UDF_SQL = """
SELECT click_id, url, split_part(url, '?', 1) AS path, starts_with(url, '/item?') AS is_item FROM click_events
"""


def user_query_params(row: dict[str, Any]) -> Iterator[tuple]:
    """User table function: one row per query parameter of the click's URL, none without a query."""
    url = row["url"]
    if not isinstance(url, str) or "?" not in url:
        return
    for part in url.split("?", 1)[1].split("&"):
        name, _, value = part.partition("=")
        yield (row["click_id"], name, value)


def table_udf(spark: SparkSession, base: str) -> DataFrame:
    """Each click turned by a user function into zero or more (parameter, value) rows."""
    c = tables.clicks(spark, base).select("click_id", "url")
    return U.flat_map(c, user_query_params, "click_id bigint, param string, value string")


def _item_pattern(_index: int):
    return re.compile(r"^/item\?sku=(\d+)$")


def _classify(pattern, index: int, pdf: pd.DataFrame) -> pd.DataFrame:
    kinds = [
        "item" if isinstance(u, str) and pattern.match(u) else ("none" if u is None else "other") for u in pdf["url"]
    ]
    return pd.DataFrame({"click_id": pdf["click_id"], "task": index, "kind": kinds})


def _release(_pattern) -> None:
    return None


def partition_udf(spark: SparkSession, base: str) -> DataFrame:
    """Clicks classified by code that builds its resource once per task and sees the task index."""
    c = tables.clicks(spark, base).select("click_id", "url")
    return U.map_partitions(c, _item_pattern, _classify, _release, "click_id bigint, task int, kind string")


# User accumulator: (sum, count) of event times; the result is the floor of the mean.
MEAN_TS = U.Accumulator(
    zero=lambda: (0, 0),
    add=lambda acc, v: (acc[0] + int(v), acc[1] + 1),
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
    result=lambda acc: acc[0] // acc[1] if acc[1] else None,
)


def aggregate_udf(spark: SparkSession, base: str) -> DataFrame:
    """Mean event time per user and tumbling 10 s window from a user accumulator."""
    c = tables.clicks(spark, base).where(F.col("user").isNotNull() & F.col("ts_ms").isNotNull())
    c = c.withColumn("window_start", tumbling_start("ts_ms", 10_000))
    return U.aggregate(c, ["user", "window_start"], "ts_ms", MEAN_TS, "bigint", name="mean_ts_ms")


AGGREGATE_UDF_SQL = """
SELECT user, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start,
       CAST(floor(sum(CAST(ts_ms AS HUGEINT)) / count(*)) AS BIGINT) AS mean_ts_ms
FROM click_events WHERE user IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1, 2
"""


def user_cogroup(orders: pd.DataFrame, clicks: pd.DataFrame) -> pd.DataFrame:
    """User window function over both sides of (user, 5 s window) groups: rows on each side."""
    keys = ["user", "window_start"]
    o = orders.groupby(keys, as_index=False).size().rename(columns={"size": "orders"})
    c = clicks.groupby(keys, as_index=False).size().rename(columns={"size": "clicks"})
    both = o.merge(c, on=keys, how="outer").fillna({"orders": 0, "clicks": 0})
    return both.astype({"orders": "int64", "clicks": "int64"})[["user", "window_start", "orders", "clicks"]]


def window_udf(spark: SparkSession, base: str) -> DataFrame:
    """Per user and tumbling 5 s window, user code over the co-grouped order creations and clicks."""
    o = tables.orders(spark, base).where((F.col("event_type") == "create") & F.col("user_id").isNotNull())
    o = o.select(F.col("user_id").alias("user"), tumbling_start("ts_ms", 5_000).alias("window_start"))
    c = tables.clicks(spark, base).where(F.col("user").isNotNull() & F.col("ts_ms").isNotNull())
    c = c.select("user", tumbling_start("ts_ms", 5_000).alias("window_start"))
    return U.per_cogroup(
        o, c, ["user", "window_start"], user_cogroup, "user string, window_start bigint, orders bigint, clicks bigint"
    )


WINDOW_UDF_SQL = """
WITH o AS (SELECT user_id AS user, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS ws, count(*) AS n
           FROM order_events WHERE event_type = 'create' AND user_id IS NOT NULL GROUP BY 1, 2),
     c AS (SELECT user, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS ws, count(*) AS n
           FROM click_events WHERE user IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(o.user, c.user) AS user, coalesce(o.ws, c.ws) AS window_start,
       coalesce(o.n, 0) AS orders, coalesce(c.n, 0) AS clicks
FROM o FULL OUTER JOIN c ON o.user = c.user AND o.ws = c.ws
"""

WINDOW_MS = 10_000


def user_count_row(ctx: U.KeyContext, row: dict[str, Any]) -> Iterator[tuple]:
    """User keyed logic: count the row in map state under its window, with a timer at the window's end."""
    start = row["ts_ms"] - row["ts_ms"] % WINDOW_MS
    ctx.map[start] = ctx.map.get(start, 0) + 1
    ctx.register_timer(start + WINDOW_MS - 1)
    return iter(())


def user_fire_window(ctx: U.KeyContext, at_ms: int) -> Iterator[tuple]:
    """User timer: emit and clear the window that ends at the timer."""
    start = at_ms + 1 - WINDOW_MS
    count = ctx.map.pop(start, 0)
    if count:
        yield (ctx.key, start, start + WINDOW_MS, count)


def keyed_state_udf(spark: SparkSession, base: str) -> DataFrame:
    """Per URL, 10 s view counts kept in keyed map state and emitted by event-time timers."""
    c = tables.clicks(spark, base).where(F.col("url").isNotNull() & F.col("ts_ms").isNotNull())
    return U.keyed_process(
        c.select("url", "ts_ms", "click_id"), "url", "ts_ms", ["ts_ms", "click_id"], user_count_row,
        user_fire_window, "url string, window_start bigint, window_end bigint, count bigint",
    )


KEYED_STATE_UDF_SQL = """
SELECT url, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start,
       ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end, count(*) AS count
FROM click_events WHERE url IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1, 2, 3
"""
