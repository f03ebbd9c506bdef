"""Visits: what a user looked at between two longer pauses, and whether it led to an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.scan import SizedBuckets
from eventlens.session import checkpoint_root
from eventlens.sources import tables

GAP_MS = 1_800_000
SLOT_MS = 3_600_000


def visits(clicks: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Visits of each user: ``first`` and ``last`` click (ts_ms, click_id, url) and ``views``.

    Clicks are cut at pauses within time buckets first, so a busy user's rows
    are spread over many tasks. Only the pieces, few per user and hour, are
    then joined across bucket borders. Copies of a click count once.
    """
    click = F.struct("ts_ms", "click_id", "url")
    in_bucket = Window.partitionBy("user", "bucket").orderBy("ts_ms", "click_id")
    pause = F.col("ts_ms") - F.lag("ts_ms").over(in_bucket) > gap_ms
    pieces = (
        clicks.withColumn("bucket", SizedBuckets(F.col("ts_ms")).resolve(clicks))
        .withColumn("pause", F.coalesce(pause, F.lit(False)).cast("long"))
        .withColumn("copy", F.coalesce(F.lag("click_id").over(in_bucket) == F.col("click_id"), F.lit(False)))
        .withColumn("piece", F.sum("pause").over(in_bucket))
        .groupBy("user", "bucket", "piece")
        .agg(F.min(click).alias("first"), F.max(click).alias("last"), F.count_if(~F.col("copy")).alias("views"))
    )
    of_user = Window.partitionBy("user").orderBy("first")
    starts = F.col("first.ts_ms") - F.lag("last.ts_ms").over(of_user) > gap_ms
    return (
        pieces.withColumn("starts", F.coalesce(starts, F.lit(False)).cast("long"))
        .withColumn("visit", F.sum("starts").over(of_user))
        .groupBy("user", "visit")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("views").alias("views"))
        .drop("visit")
    )


def visit_conversion(spark: SparkSession, base: str, gap_ms: int = GAP_MS) -> DataFrame:
    """Each visit's entry and exit page, length, views, and the orders placed up to one gap after it.

    An order meets its visit on (user, hour), so neither side of a busy user
    gathers in one task.
    """
    checkpoint_root(spark)
    clicks = tables.clicks(spark, base).where(F.col("user").isNotNull() & F.col("ts_ms").isNotNull())
    found = visits(clicks.drop("received_at"), gap_ms).select(
        "user", F.col("first.ts_ms").alias("start_ms"), F.col("last.ts_ms").alias("end_ms"),
        F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url"), "views",
    ).checkpoint()
    slots = F.sequence(F.floor(F.col("start_ms") / SLOT_MS), F.floor((F.col("end_ms") + gap_ms) / SLOT_MS))
    creations = (
        tables.orders(spark, base).where((F.col("event_type") == "create") & F.col("user_id").isNotNull())
        .select(F.col("user_id").alias("user"), "order_id", "ts_ms", F.floor(F.col("ts_ms") / SLOT_MS).alias("slot"))
    )
    orders = (
        found.select("user", "start_ms", "end_ms", F.explode(slots).alias("slot"))
        .join(creations, ["user", "slot"])
        .where(F.col("ts_ms").between(F.col("start_ms"), F.col("end_ms") + gap_ms))
        .groupBy("user", "start_ms").agg(F.count_distinct("order_id").alias("orders"))
    )
    return found.join(orders, ["user", "start_ms"], "left").fillna(0, ["orders"]).select(*found.columns, "orders")


VISIT_CONVERSION_SQL = """
WITH c AS (SELECT DISTINCT click_id, user, url, ts_ms FROM click_events WHERE user IS NOT NULL AND ts_ms IS NOT NULL),
     p AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY user ORDER BY ts_ms, click_id) > 1800000, true) AS starts
           FROM c),
     n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user ORDER BY ts_ms, click_id ROWS UNBOUNDED PRECEDING) AS visit
           FROM p),
     v AS (SELECT user, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, first(url ORDER BY ts_ms, click_id) AS entry_url,
                  first(url ORDER BY ts_ms DESC, click_id DESC) AS exit_url, count(*) AS views
           FROM n GROUP BY user, visit)
SELECT v.*, (SELECT count(DISTINCT o.order_id) FROM order_events o
             WHERE o.event_type = 'create' AND o.user_id = v.user
               AND o.ts_ms BETWEEN v.start_ms AND v.end_ms + 1800000) AS orders
FROM v
"""
