"""Closing the books: orders, payment notices and provider confirmations side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import job_folder
from eventlens.sources import tables

TIMES = ("created_ms", "paid_ms", "app_ms", "provider_ms")
SETTLEMENT = "order_id string, created_ms bigint, paid_ms bigint, app_ms bigint, provider_ms bigint, outcome string"


def settle(orders: DataFrame, app: DataFrame, provider: DataFrame) -> DataFrame:
    """Earliest time of each step per order, and whether all, some or none of the payment records exist.

    The three tables meet in one aggregation, which shuffles at most one row
    per order and task, however often an order was retried.
    """
    kind = F.col("event_type")
    steps = [
        orders.select(
            "order_id", F.when(kind == "create", F.col("ts_ms")).alias("created_ms"),
            F.when(kind == "pay", F.col("ts_ms")).alias("paid_ms"),
        ),
        app.select("order_id", F.col("ts_ms").alias("app_ms")),
        provider.select("order_id", F.when(F.col("status") == "success", F.col("ts_ms")).alias("provider_ms")),
    ]
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), steps)
    present = sum((F.col(name).isNotNull().cast("int") for name in TIMES[1:]), F.lit(0))
    outcome = F.when(present == 3, "settled").when(present == 0, "unpaid").otherwise("disputed")
    return events.groupBy("order_id").agg(*[F.min(name).alias(name) for name in TIMES]).withColumn("outcome", outcome)


def order_settlement(spark: SparkSession, base: str) -> DataFrame:
    """Settle every order; disputed ones are written to a table of their own, the rest to the closed books."""
    folder = job_folder(spark, "settlement")
    books = settle(
        tables.orders(spark, base), tables.app_payments(spark, base), tables.provider_payments(spark, base)
    ).persist()
    try:
        disputed = F.col("outcome") == "disputed"
        books.where(disputed).write.parquet(f"{folder}/disputed")
        books.where(~disputed).write.parquet(f"{folder}/closed")
    finally:
        books.unpersist()
    return spark.read.schema(SETTLEMENT).parquet(f"{folder}/closed", f"{folder}/disputed")


ORDER_SETTLEMENT_SQL = """
WITH e AS (
  SELECT order_id, CASE WHEN event_type = 'create' THEN ts_ms END AS c, CASE WHEN event_type = 'pay' THEN ts_ms END AS p,
         NULL::BIGINT AS a, NULL::BIGINT AS v FROM order_events
  UNION ALL SELECT order_id, NULL, NULL, ts_ms, NULL FROM app_payments
  UNION ALL SELECT order_id, NULL, NULL, NULL, CASE WHEN status = 'success' THEN ts_ms END FROM provider_payments
)
SELECT order_id, min(c) AS created_ms, min(p) AS paid_ms, min(a) AS app_ms, min(v) AS provider_ms,
       CASE WHEN count(p) > 0 AND count(a) > 0 AND count(v) > 0 THEN 'settled'
            WHEN count(p) + count(a) + count(v) = 0 THEN 'unpaid' ELSE 'disputed' END AS outcome
FROM e GROUP BY order_id
"""
