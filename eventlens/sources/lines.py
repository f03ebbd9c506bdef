"""Parsers for delimited text lines as they arrive on socket-style channels.

Clicks come as ``user,url,ms`` or ``user url ms``; app payments as
``order source ms`` and provider confirmations as ``order source status ms``.
Fields are split at every delimiter (empty fields stay in place), trimmed of
characters up to U+0020, and the time must be a signed decimal integer that
fits a long. A line that does not parse is flagged ``rejected`` rather than
failing the job; ``strict`` callers turn a rejection into an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import split_fields, strict_long, trim_field

OK = "ok"
REJECTED = "rejected"

CLICK_LAYOUTS = {"clicks_csv": ",", "clicks_ssv": " "}
PAYMENT_LAYOUTS = {"app_pay": 3, "provider_pay": 4}


class RejectedLineError(ValueError):
    """Raised in strict mode when a line does not parse."""


def parse_click_lines(lines: DataFrame, line_col: str = "line", channel_col: str = "channel") -> DataFrame:
    """Parse click lines of both layouts; adds user, url, ts_ms and status."""
    delim = None
    for channel, d in CLICK_LAYOUTS.items():
        cond = F.col(channel_col) == F.lit(channel)
        delim = F.when(cond, split_fields(line_col, d)) if delim is None else delim.when(cond, split_fields(line_col, d))
    fields = delim.otherwise(F.array().cast("array<string>"))
    staged = lines.withColumn("_f", fields).withColumn(
        "_ms", F.when(F.size("_f") >= 3, strict_long(trim_field(F.get(F.col("_f"), 2))))
    )
    ok = F.col("_ms").isNotNull()
    return staged.select(
        *[c for c in lines.columns],
        F.when(ok, trim_field(F.get(F.col("_f"), 0))).alias("user"),
        F.when(ok, trim_field(F.get(F.col("_f"), 1))).alias("url"),
        F.col("_ms").alias("ts_ms"),
        F.when(ok, F.lit(OK)).otherwise(F.lit(REJECTED)).alias("status"),
    )


def parse_payment_lines(lines: DataFrame, line_col: str = "line", channel_col: str = "channel") -> DataFrame:
    """Parse app and provider payment lines; adds order_id, source, pay_status, ts_ms, parse_status."""
    width = F.when(F.col(channel_col) == "app_pay", F.lit(3)).when(F.col(channel_col) == "provider_pay", F.lit(4))
    staged = lines.withColumn("_f", split_fields(line_col, " ")).withColumn("_w", width)
    ms = F.when(
        F.col("_w").isNotNull() & (F.size("_f") >= F.col("_w")),
        strict_long(trim_field(F.get(F.col("_f"), F.col("_w") - 1))),
    )
    staged = staged.withColumn("_ms", ms)
    ok = F.col("_ms").isNotNull()
    return staged.select(
        *[c for c in lines.columns],
        F.when(ok, trim_field(F.get(F.col("_f"), 0))).alias("order_id"),
        F.when(ok, trim_field(F.get(F.col("_f"), 1))).alias("source"),
        F.when(ok & (F.col("_w") == 4), trim_field(F.get(F.col("_f"), 2))).alias("pay_status"),
        F.col("_ms").alias("ts_ms"),
        F.when(ok, F.lit(OK)).otherwise(F.lit(REJECTED)).alias("parse_status"),
    )


def ensure_no_rejects(parsed: DataFrame, status_col: str, id_col: str) -> None:
    """Strict mode: fail on the first rejected line (smallest id)."""
    bad = parsed.where(F.col(status_col) == F.lit(REJECTED)).agg(F.min(id_col).alias("first")).first()
    if bad is not None and bad["first"] is not None:
        raise RejectedLineError(f"line {bad['first']} does not parse")
