"""Joins between the shop's event streams, run over the full tables.

Order creations meet the same user's clicks (interval, window and co-group
joins), successful logins meet every order event of the user, app payment
notices are reconciled with provider confirmations, and user actions are
matched against the action-pair rule in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import joins as J
from eventlens.operators.scan import Running, SizedBuckets, running_scan
from eventlens.sources import tables


def _order_creations(spark: SparkSession, base: str) -> DataFrame:
    o = tables.orders(spark, base)
    return o.where((F.col("event_type") == "create") & F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("user"), "order_id", F.col("ts_ms").alias("order_ts_ms")
    )


def _user_clicks(spark: SparkSession, base: str) -> DataFrame:
    c = tables.clicks(spark, base)
    return c.where(F.col("user").isNotNull() & F.col("ts_ms").isNotNull()).select(
        "user", "click_id", "url", F.col("ts_ms").alias("click_ts_ms")
    )


def order_click_interval_join(spark: SparkSession, base: str) -> DataFrame:
    """Each order creation with the user's clicks from 5 s before to 10 s after it, inclusive."""
    joined = J.interval_join(
        _order_creations(spark, base), _user_clicks(spark, base), "user", "order_ts_ms", "click_ts_ms", -5_000, 10_000
    )
    return joined.select("user", "order_id", "order_ts_ms", "click_id", "url", "click_ts_ms")


ORDER_CLICK_INTERVAL_JOIN_SQL = """
SELECT o.user_id AS user, o.order_id, o.ts_ms AS order_ts_ms, c.click_id, c.url, c.ts_ms AS click_ts_ms
FROM order_events o JOIN click_events c
  ON c.user = o.user_id AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
WHERE o.event_type = 'create' AND o.user_id IS NOT NULL AND c.ts_ms IS NOT NULL
"""


def window_join(spark: SparkSession, base: str) -> DataFrame:
    """Order creations and clicks of the same user in the same tumbling 5 s window, all pairs."""
    joined = J.window_join(
        _order_creations(spark, base), _user_clicks(spark, base), "user", "order_ts_ms", "click_ts_ms", 5_000
    )
    return joined.select("user", "window_start", "order_id", "order_ts_ms", "click_id", "click_ts_ms")


WINDOW_JOIN_SQL = """
SELECT o.user_id AS user, o.ts_ms - ((o.ts_ms % 5000) + 5000) % 5000 AS window_start, o.order_id,
       o.ts_ms AS order_ts_ms, c.click_id, c.ts_ms AS click_ts_ms
FROM order_events o JOIN click_events c
  ON c.user = o.user_id
 AND c.ts_ms - ((c.ts_ms % 5000) + 5000) % 5000 = o.ts_ms - ((o.ts_ms % 5000) + 5000) % 5000
WHERE o.event_type = 'create' AND o.user_id IS NOT NULL AND c.ts_ms IS NOT NULL
"""


def window_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """Per user and tumbling 5 s window, the sorted order-creation and click times."""
    return J.window_cogroup(
        _order_creations(spark, base), _user_clicks(spark, base), "user", "order_ts_ms", "click_ts_ms", 5_000,
        "order_ts", "click_ts",
    )


WINDOW_COGROUP_SQL = """
WITH o AS (
  SELECT user_id AS user, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS ws, list_sort(list(ts_ms)) AS order_ts
  FROM order_events WHERE event_type = 'create' AND user_id IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT user, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS ws, list_sort(list(ts_ms)) AS click_ts
  FROM click_events WHERE user IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(o.user, c.user) AS user, coalesce(o.ws, c.ws) AS window_start,
       coalesce(o.ws, c.ws) + 5000 AS window_end,
       coalesce(o.order_ts, []::BIGINT[]) AS order_ts, coalesce(c.click_ts, []::BIGINT[]) AS click_ts
FROM o FULL OUTER JOIN c ON o.user = c.user AND o.ws = c.ws
"""


def history_join(spark: SparkSession, base: str) -> DataFrame:
    """Every successful login paired with every order event of the same user, over all history.

    The result is every pair per user by definition. A busy account's pairs
    are dealt over many tasks, so it does not serialize the join.
    """
    logins = tables.logins(spark, base).where(
        (F.col("event_type") == "success") & F.col("user_id").isNotNull()
    ).select("user_id", "login_id", F.col("ts_ms").alias("login_ts_ms"))
    orders = tables.orders(spark, base).where(F.col("user_id").isNotNull()).select(
        "user_id", "event_id", "order_id", F.col("event_type").alias("order_event_type"),
        F.col("ts_ms").alias("order_ts_ms"),
    )
    return J.key_pairs(logins, orders, "user_id").select(
        "user_id", "login_id", "login_ts_ms", "event_id", "order_id", "order_event_type", "order_ts_ms"
    )


HISTORY_JOIN_SQL = """
SELECT l.user_id, l.login_id, l.ts_ms AS login_ts_ms, o.event_id, o.order_id, o.event_type AS order_event_type,
       o.ts_ms AS order_ts_ms
FROM login_events l JOIN order_events o ON o.user_id = l.user_id
WHERE l.event_type = 'success'
"""

TOLERANCE_MS = 5_000


def payment_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """App notices against provider confirmations per order: matched within 5 s, or one side only."""
    return J.reconcile(
        tables.app_payments(spark, base), tables.provider_payments(spark, base), "order_id", "ts_ms", "ts_ms",
        TOLERANCE_MS, "app_ts_ms", "provider_ts_ms",
    )


PAYMENT_RECONCILE_SQL = """
WITH a AS (SELECT order_id, min(ts_ms) AS t FROM app_payments GROUP BY 1),
     p AS (SELECT order_id, min(ts_ms) AS t FROM provider_payments GROUP BY 1),
     b AS (SELECT coalesce(a.order_id, p.order_id) AS order_id, a.t AS app_t, p.t AS prov_t
           FROM a FULL OUTER JOIN p ON a.order_id = p.order_id)
SELECT order_id, 'matched' AS status, app_t AS app_ts_ms, prov_t AS provider_ts_ms FROM b
 WHERE app_t IS NOT NULL AND prov_t IS NOT NULL AND abs(app_t - prov_t) <= 5000
UNION ALL
SELECT order_id, 'left_only', app_t, NULL FROM b
 WHERE app_t IS NOT NULL AND (prov_t IS NULL OR abs(app_t - prov_t) > 5000)
UNION ALL
SELECT order_id, 'right_only', NULL, prov_t FROM b
 WHERE prov_t IS NOT NULL AND (app_t IS NULL OR abs(app_t - prov_t) > 5000)
"""


def previous_action(actions: DataFrame, buckets: SizedBuckets | None = None) -> DataFrame:
    """Add ``prev_action``: the user's action just before, in (ts_ms, action_id) order.

    It is the largest earlier ``(ts_ms, action_id, action)`` of the user, a
    running maximum, so a very active user is split over time buckets
    instead of sitting on one task.
    """
    scanned = running_scan(
        actions,
        ["ts_ms", "action_id"],
        [Running("_prev", "max", F.struct("ts_ms", "action_id", "action"))],
        buckets or SizedBuckets(F.col("ts_ms")),
        keys=["user_id"],
        inclusive=False,
    )
    return scanned.withColumn("prev_action", F.col("_prev.action")).drop("_prev")


def action_rule_match(spark: SparkSession, base: str) -> DataFrame:
    """Actions whose (previous, current) pair equals the pair of the rule in force at the action."""
    actions = previous_action(tables.user_actions(spark, base)).where(F.col("prev_action").isNotNull())
    matched = J.match_rules_in_force(
        actions, tables.action_rules(spark, base), "ts_ms", "effective_from_ms",
        ("prev_action", "action"), ("action1", "action2"), "rule_id",
    )
    return matched.select("user_id", "action_id", "ts_ms", "rule_id", "action1", "action2")


ACTION_RULE_MATCH_SQL = """
WITH a AS (SELECT *, lag(action) OVER (PARTITION BY user_id ORDER BY ts_ms, action_id) AS prev FROM user_actions),
     r AS (SELECT *, lead(effective_from_ms) OVER (ORDER BY effective_from_ms, rule_id) AS until FROM action_rules)
SELECT a.user_id, a.action_id, a.ts_ms, r.rule_id, r.action1, r.action2
FROM a JOIN r ON a.ts_ms >= r.effective_from_ms AND (r.until IS NULL OR a.ts_ms < r.until)
WHERE a.prev = r.action1 AND a.action = r.action2
"""
