"""Sequence-pattern jobs: repeated login failures and order payment timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import micros
from eventlens.operators.patterns import consecutive_hits, first_following
from eventlens.operators.scan import SizedBuckets
from eventlens.session import job_folder
from eventlens.sources import tables

FAIL = "fail"
RUN = 3
EVENT_ORDER = ["ts_ms", "login_id"]
ARRIVAL_ORDER = ["received_at", "login_id"]


def _fail_runs(spark: SparkSession, base: str, arrival: bool) -> DataFrame:
    logins = tables.logins(spark, base).where(F.col("user_id").isNotNull())
    if arrival:
        order, bucket = ARRIVAL_ORDER, SizedBuckets(micros("received_at"))
    else:
        order, bucket = EVENT_ORDER, SizedBuckets(F.col("ts_ms"))
    return consecutive_hits(
        logins, "user_id", order, F.col("event_type") == F.lit(FAIL), bucket, RUN, carry=["ts_ms", "ip_address"]
    )


def login_fail_strict_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Three adjacent failed attempts of a user in event-time order; matches overlap."""
    runs = _fail_runs(spark, base, arrival=False)
    return runs.select(
        "user_id",
        F.col("ts_ms_1").alias("first_ts_ms"),
        F.col("ts_ms_2").alias("second_ts_ms"),
        F.col("ts_ms_3").alias("third_ts_ms"),
    )


_LAGGED = """
  SELECT user_id, login_id, ts_ms, ip_address, event_type,
         lag(event_type, 1) OVER w AS e1, lag(event_type, 2) OVER w AS e2,
         lag(ts_ms, 1) OVER w AS t1, lag(ts_ms, 2) OVER w AS t2,
         lag(ip_address, 1) OVER w AS i1, lag(ip_address, 2) OVER w AS i2
  FROM login_events WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY {order})
"""

LOGIN_FAIL_STRICT_SEQUENCE_SQL = f"""
SELECT user_id, t2 AS first_ts_ms, t1 AS second_ts_ms, ts_ms AS third_ts_ms
FROM ({_LAGGED.format(order="ts_ms, login_id")})
WHERE event_type = 'fail' AND e1 = 'fail' AND e2 = 'fail'
"""


def login_fail_repeats(spark: SparkSession, base: str) -> DataFrame:
    """The same matches as lists of the three attempts' times and IP addresses."""
    runs = _fail_runs(spark, base, arrival=False)
    return runs.select(
        "user_id",
        F.array("ts_ms_1", "ts_ms_2", "ts_ms_3").alias("ts_list"),
        F.array("ip_address_1", "ip_address_2", "ip_address_3").alias("ip_list"),
    )


LOGIN_FAIL_REPEATS_SQL = f"""
SELECT user_id, [t2, t1, ts_ms] AS ts_list, [i2, i1, ip_address] AS ip_list
FROM ({_LAGGED.format(order="ts_ms, login_id")})
WHERE event_type = 'fail' AND e1 = 'fail' AND e2 = 'fail'
"""


def login_fail_state_machine(spark: SparkSession, base: str) -> DataFrame:
    """Per-user machine Initial -> S1 -> S2 on failures, alerting on each further failure, in arrival order.

    Any other attempt resets to Initial, so the machine alerts exactly on a
    failure whose two previous attempts (in arrival order) also failed.
    """
    runs = _fail_runs(spark, base, arrival=True)
    return runs.select("user_id", "login_id", "ts_ms")


LOGIN_FAIL_STATE_MACHINE_SQL = f"""
SELECT user_id, login_id, ts_ms
FROM ({_LAGGED.format(order="received_at, login_id")})
WHERE event_type = 'fail' AND e1 = 'fail' AND e2 = 'fail'
"""

PAY_WITHIN_MS = 900_000
ORDER_SEQ = ["ts_ms", "event_id"]


def with_payment(events: DataFrame) -> DataFrame:
    """Each order creation, with the time of the order's first later payment as ``_pay_ts``.

    Events are grouped by order and ordered by (ts_ms, event_id); an order's
    events are few, so the window per order stays small.
    """
    nxt = first_following(
        events, "order_id", ORDER_SEQ, F.col("event_type") == F.lit("pay"), F.col("ts_ms"), "_pay_ts"
    )
    return nxt.where(F.col("event_type") == F.lit("create"))


def outcomes(creates: DataFrame) -> DataFrame:
    """Creations from ``with_payment`` as matched within 15 min or timed out."""
    matched = F.col("_pay_ts").isNotNull() & (F.col("_pay_ts") - F.col("ts_ms") < F.lit(PAY_WITHIN_MS))
    return creates.select(
        "order_id",
        "user_id",
        F.col("ts_ms").alias("create_ts_ms"),
        F.when(matched, F.lit("matched")).otherwise(F.lit("timed_out")).alias("status"),
        F.when(matched, F.col("_pay_ts")).alias("pay_ts_ms"),
        (F.col("ts_ms") + F.lit(PAY_WITHIN_MS)).alias("deadline_ms"),
    )


def followed_orders(spark: SparkSession, base: str) -> DataFrame:
    """Each order creation, matched to the order's first later payment within 15 min or timed out."""
    return outcomes(with_payment(tables.orders(spark, base)))


def order_timeout_detect(spark: SparkSession, base: str) -> DataFrame:
    """Follow every order in one pass; matched ones and timed-out ones are written to tables of their own."""
    folder = job_folder(spark, "order-timeouts")
    orders = followed_orders(spark, base)
    orders.write.partitionBy("status").parquet(folder)
    return spark.read.schema(orders.schema).parquet(folder).select(*orders.columns)


ORDER_TIMEOUT_DETECT_SQL = """
SELECT order_id, user_id, ts_ms AS create_ts_ms,
       CASE WHEN nxt.t - ts_ms < 900000 THEN 'matched' ELSE 'timed_out' END AS status,
       CASE WHEN nxt.t - ts_ms < 900000 THEN nxt.t END AS pay_ts_ms,
       ts_ms + 900000 AS deadline_ms
FROM (
  SELECT *, min(CASE WHEN event_type = 'pay' THEN {'t': ts_ms, 'i': event_id} END)
              OVER (PARTITION BY order_id ORDER BY ts_ms, event_id
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt
  FROM order_events
) WHERE event_type = 'create'
"""


def order_pay_matches(spark: SparkSession, base: str) -> DataFrame:
    """Order creations paired with their first later payment within 15 min."""
    d = followed_orders(spark, base)
    return d.where(F.col("status") == "matched").select("order_id", "user_id", "create_ts_ms", "pay_ts_ms")


ORDER_PAY_MATCHES_SQL = f"""
SELECT order_id, user_id, create_ts_ms, pay_ts_ms FROM ({ORDER_TIMEOUT_DETECT_SQL}) WHERE status = 'matched'
"""


def order_timeouts(spark: SparkSession, base: str) -> DataFrame:
    """Order creations with no payment within 15 min, with their deadline."""
    d = followed_orders(spark, base)
    return d.where(F.col("status") == "timed_out").select("order_id", "user_id", "create_ts_ms", "deadline_ms")


ORDER_TIMEOUTS_SQL = f"""
SELECT order_id, user_id, create_ts_ms, deadline_ms FROM ({ORDER_TIMEOUT_DETECT_SQL}) WHERE status = 'timed_out'
"""
