"""Declared schemas of the shop's event tables and a loader for them.

Schemas are fixed here rather than inferred from the data, so a job sees the
same column types whether it reads a batch table or a stream of new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLICK_EVENTS = "click_id bigint, user string, url string, ts_ms bigint, received_at timestamp"
LOGIN_EVENTS = (
    "login_id bigint, user_id string, ip_address string, event_type string, "
    "ts_ms bigint, received_at timestamp"
)
ORDER_EVENTS = (
    "event_id bigint, user_id string, order_id string, event_type string, "
    "ts_ms bigint, received_at timestamp"
)
APP_PAYMENTS = "order_id string, source string, ts_ms bigint"
PROVIDER_PAYMENTS = "order_id string, source string, status string, ts_ms bigint"
USER_ACTIONS = "action_id bigint, user_id string, action string, ts_ms bigint"
ACTION_RULES = "rule_id bigint, action1 string, action2 string, effective_from_ms bigint"
RAW_LINES = "line_id bigint, channel string, received_at timestamp, line string"

SCHEMAS = {
    "click_events": CLICK_EVENTS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "app_payments": APP_PAYMENTS,
    "provider_payments": PROVIDER_PAYMENTS,
    "user_actions": USER_ACTIONS,
    "action_rules": ACTION_RULES,
    "raw_lines": RAW_LINES,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def clicks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "click_events")


def logins(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "login_events")


def orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_events")


def app_payments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_payments")


def provider_payments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "provider_payments")


def user_actions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_actions")


def action_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "action_rules")


def raw_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_lines")
