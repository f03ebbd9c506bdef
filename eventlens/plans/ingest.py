"""Ingest jobs: raw lines into typed tables, event-time declaration, and merges.

The line ingests write what they parse (typed rows to their tables, rejected
lines unchanged to a quarantine table) into a fresh folder under the
checkpoint root, and return one row per input line read back from those
tables, so the returned rows are exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import event_ts
from eventlens.session import job_folder
from eventlens.sources import tables
from eventlens.sources.lines import (
    CLICK_LAYOUTS,
    OK,
    PAYMENT_LAYOUTS,
    REJECTED,
    ensure_no_rejects,
    parse_click_lines,
    parse_payment_lines,
)


def click_lines(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.raw_lines(spark, base)
    return raw.where(F.col("channel").isin(list(CLICK_LAYOUTS)))


def parsed_click_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every click line with its parse: line_id, channel, user, url, ts_ms, status."""
    return parse_click_lines(click_lines(spark, base)).select(
        "line_id", "channel", "user", "url", "ts_ms", "status"
    )


def write_click_ingest(parsed: DataFrame, folder: str, strict: bool = False) -> dict[str, str]:
    """Write ok rows to ``folder/clicks`` and rejected lines to ``folder/quarantine``."""
    if strict:
        ensure_no_rejects(parsed, "status", "line_id")
    out = {"clicks": f"{folder}/clicks", "quarantine": f"{folder}/quarantine"}
    parsed.where(F.col("status") == OK).select("line_id", "channel", "user", "url", "ts_ms").write.parquet(
        out["clicks"]
    )
    parsed.where(F.col("status") == REJECTED).select("line_id", "channel", "received_at", "line").write.parquet(
        out["quarantine"]
    )
    return out


def click_lines_ingest(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Parse click lines of both layouts into a click table and a quarantine, and report every line."""
    parsed = parse_click_lines(click_lines(spark, base))
    paths = write_click_ingest(parsed, job_folder(spark, "click-ingest"), strict)
    ok = spark.read.parquet(paths["clicks"]).withColumn("status", F.lit(OK))
    bad = spark.read.parquet(paths["quarantine"]).select(
        "line_id",
        "channel",
        F.lit(None).cast("string").alias("user"),
        F.lit(None).cast("string").alias("url"),
        F.lit(None).cast("long").alias("ts_ms"),
        F.lit(REJECTED).alias("status"),
    )
    return ok.unionByName(bad)


# Java-style trim: characters U+0000..U+0020 at either end.
_TRIMMED = "regexp_replace(regexp_replace({x}, '^[\\x00-\\x20]+', ''), '[\\x00-\\x20]+$', '')"


def _trim_sql(x: str) -> str:
    return _TRIMMED.format(x=x)


CLICK_LINES_INGEST_SQL = f"""
SELECT line_id, channel,
       CASE WHEN ok THEN {_trim_sql('f[1]')} END AS user,
       CASE WHEN ok THEN {_trim_sql('f[2]')} END AS url,
       CASE WHEN ok THEN CAST({_trim_sql('f[3]')} AS BIGINT) END AS ts_ms,
       CASE WHEN ok THEN 'ok' ELSE 'rejected' END AS status
FROM (
  SELECT *, len(f) >= 3 AND regexp_full_match({_trim_sql('f[3]')}, '[+-]?[0-9]+')
            AND TRY_CAST({_trim_sql('f[3]')} AS BIGINT) IS NOT NULL AS ok
  FROM (
    SELECT line_id, channel,
           string_split(line, CASE channel WHEN 'clicks_csv' THEN ',' ELSE ' ' END) AS f
    FROM raw_lines WHERE channel IN ('clicks_csv', 'clicks_ssv')
  )
)
"""


def payment_lines(spark: SparkSession, base: str) -> DataFrame:
    return tables.raw_lines(spark, base).where(F.col("channel").isin(list(PAYMENT_LAYOUTS)))


def payment_lines_ingest(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Parse app and provider payment lines into their tables and a quarantine, and report every line."""
    parsed = parse_payment_lines(payment_lines(spark, base))
    if strict:
        ensure_no_rejects(parsed, "parse_status", "line_id")
    folder = job_folder(spark, "payment-ingest")
    ok = parsed.where(F.col("parse_status") == OK)
    ok.where(F.col("channel") == "app_pay").select("line_id", "order_id", "source", "ts_ms").write.parquet(
        f"{folder}/app_payments"
    )
    ok.where(F.col("channel") == "provider_pay").select(
        "line_id", "order_id", "source", F.col("pay_status").alias("status"), "ts_ms"
    ).write.parquet(f"{folder}/provider_payments")
    parsed.where(F.col("parse_status") == REJECTED).select("line_id", "channel", "received_at", "line").write.parquet(
        f"{folder}/quarantine"
    )
    app = spark.read.parquet(f"{folder}/app_payments").select(
        "line_id", F.lit("app_pay").alias("channel"), "order_id", "source",
        F.lit(None).cast("string").alias("pay_status"), "ts_ms", F.lit(OK).alias("parse_status"),
    )
    provider = spark.read.parquet(f"{folder}/provider_payments").select(
        "line_id", F.lit("provider_pay").alias("channel"), "order_id", "source",
        F.col("status").alias("pay_status"), "ts_ms", F.lit(OK).alias("parse_status"),
    )
    bad = spark.read.parquet(f"{folder}/quarantine").select(
        "line_id", "channel", *[F.lit(None).cast("string").alias(c) for c in ("order_id", "source", "pay_status")],
        F.lit(None).cast("long").alias("ts_ms"), F.lit(REJECTED).alias("parse_status"),
    )
    return app.unionByName(provider).unionByName(bad)


PAYMENT_LINES_INGEST_SQL = f"""
SELECT line_id, channel,
       CASE WHEN ok THEN {_trim_sql('f[1]')} END AS order_id,
       CASE WHEN ok THEN {_trim_sql('f[2]')} END AS source,
       CASE WHEN ok AND w = 4 THEN {_trim_sql('f[3]')} END AS pay_status,
       CASE WHEN ok THEN CAST({_trim_sql('f[w]')} AS BIGINT) END AS ts_ms,
       CASE WHEN ok THEN 'ok' ELSE 'rejected' END AS parse_status
FROM (
  SELECT *, len(f) >= w AND regexp_full_match({_trim_sql('f[w]')}, '[+-]?[0-9]+')
            AND TRY_CAST({_trim_sql('f[w]')} AS BIGINT) IS NOT NULL AS ok
  FROM (
    SELECT line_id, channel, string_split(line, ' ') AS f,
           CASE channel WHEN 'app_pay' THEN 3 ELSE 4 END AS w
    FROM raw_lines WHERE channel IN ('app_pay', 'provider_pay')
  )
)
"""

WATERMARK_DELAY_MS = 5_000


def event_time_watermark(spark: SparkSession, base: str, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Clicks with event time declared: ``event_ts`` from ts_ms, and a watermark delay for later steps."""
    c = tables.clicks(spark, base).where(F.col("ts_ms").isNotNull()).withColumn("event_ts", event_ts("ts_ms"))
    return c.withWatermark("event_ts", f"{delay_ms} milliseconds")


EVENT_TIME_WATERMARK_SQL = """
SELECT click_id, user, url, ts_ms, received_at, epoch_ms(ts_ms) AS event_ts FROM click_events WHERE ts_ms IS NOT NULL
"""


def union_all(spark: SparkSession, base: str) -> DataFrame:
    """The click table and the clicks parsed from raw lines, merged with duplicates kept."""
    table = tables.clicks(spark, base).select("user", "url", "ts_ms")
    parsed = parsed_click_lines(spark, base).where(F.col("status") == OK).select("user", "url", "ts_ms")
    return table.unionByName(parsed)


UNION_ALL_SQL = f"""
SELECT user, url, ts_ms FROM click_events
UNION ALL
SELECT user, url, ts_ms FROM ({CLICK_LINES_INGEST_SQL}) WHERE status = 'ok'
"""


def co_map(spark: SparkSession, base: str) -> DataFrame:
    """App and provider payments mapped to one shape and merged."""
    app = tables.app_payments(spark, base).select(
        "order_id", "source", F.lit(None).cast("string").alias("status"), "ts_ms"
    )
    provider = tables.provider_payments(spark, base).select("order_id", "source", "status", "ts_ms")
    return app.unionByName(provider)


CO_MAP_SQL = """
SELECT order_id, source, NULL::VARCHAR AS status, ts_ms FROM app_payments
UNION ALL
SELECT order_id, source, status, ts_ms FROM provider_payments
"""
