"""Which pages lead to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.joins import asof_join
from eventlens.session import checkpoint_root
from eventlens.sources import tables


def first_creations(orders: DataFrame) -> DataFrame:
    """One row per order: who created it first and when (``user``, ``ts_ms``), and whether it was ever paid."""
    kind = F.col("event_type")
    creation = F.when((kind == "create") & F.col("user_id").isNotNull(), F.struct("ts_ms", "event_id", "user_id"))
    return (
        orders.groupBy("order_id").agg(F.min(creation).alias("first"), F.max((kind == "pay").cast("long")).alias("paid"))
        .where("first IS NOT NULL").select(F.col("first.user_id").alias("user"), "first.ts_ms", "paid")
    )


def order_page_credit(spark: SparkSession, base: str) -> DataFrame:
    """Views per page, and the orders, paid or not, whose customer viewed that page last before ordering."""
    checkpoint_root(spark)
    clicks = tables.clicks(spark, base).where("user IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL")
    # Copies of a click don't change which one was last; they only must not count as views.
    views = clicks.groupBy("url").agg(F.count_distinct("click_id").alias("views"))
    pages = clicks.select("user", "ts_ms", F.struct("click_id", "url").alias("click"))
    credited = (
        asof_join(first_creations(tables.orders(spark, base)).checkpoint(), pages, "user", "ts_ms", "click")
        .groupBy("click.url").agg(F.count("*").alias("orders"), F.sum("paid").alias("paid"))
    )
    return views.join(credited, "url", "left").fillna(0, ["orders", "paid"])


ORDER_PAGE_CREDIT_SQL = """
WITH c AS (SELECT DISTINCT click_id, user, url, ts_ms FROM click_events
           WHERE user IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL),
     o AS (SELECT order_id, user_id, ts_ms,
                  order_id IN (SELECT order_id FROM order_events WHERE event_type = 'pay') AS paid
           FROM order_events WHERE event_type = 'create' AND user_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts_ms, event_id) = 1),
     k AS (SELECT o.order_id, o.paid, c.url FROM o JOIN c ON c.user = o.user_id AND c.ts_ms <= o.ts_ms
           QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY c.ts_ms DESC, c.click_id DESC) = 1),
     n AS (SELECT url, count(*) AS orders, count_if(paid) AS paid FROM k GROUP BY url)
SELECT url, count(*) AS views, coalesce(any_value(n.orders), 0) AS orders, coalesce(any_value(n.paid), 0) AS paid
FROM c LEFT JOIN n USING (url) GROUP BY url
"""
