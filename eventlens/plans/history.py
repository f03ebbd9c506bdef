"""A lasting click history by event day, loaded one arrival day at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import checkpoint_root, job_folder
from eventlens.sources import tables


MILLIS, MICROS = 86_400_000, 86_400_000_000


def _utc_day(time: Column, per_day: int) -> Column:
    """The UTC date of a number of time units since the epoch, whatever the session's time zone."""
    return F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(time / F.lit(per_day)).cast("int"))


def load_arrival_day(clicks: DataFrame, day: dt.date, folder: str) -> None:
    """Load the clicks that arrived on ``day`` (UTC) into ``folder/history`` and ``folder/quarantine``.

    Both tables keep each arrival day's rows in folders of their own, below
    the event day they belong to, and a load replaces exactly those folders.
    So a late click reaches its event day however old that is, loading a day
    again changes nothing, and days may be loaded in any order. Copies of a
    click arrive together and are kept once. Clicks without an event time go
    to the quarantine.
    """
    start = (day - dt.date(1970, 1, 1)).days * MICROS
    since, until = (F.timestamp_micros(F.lit(edge)) for edge in (start, start + MICROS))
    arrived = clicks.where((F.col("received_at") >= since) & (F.col("received_at") < until))
    checkpoint_root(clicks.sparkSession)
    rows = arrived.dropDuplicates(["click_id"]).withColumn("arrival_day", F.lit(day)).checkpoint()
    dated = rows.where(F.col("ts_ms").isNotNull()).withColumn("event_day", _utc_day(F.col("ts_ms"), MILLIS))
    for table, part, days in (
        # Each event day goes to few tasks, a large one to as many as its size needs.
        ("history", dated.hint("rebalance", "event_day"), ["event_day", "arrival_day"]),
        ("quarantine", rows.where(F.col("ts_ms").isNull()).hint("rebalance"), ["arrival_day"]),
    ):
        writer = part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*days).parquet(f"{folder}/{table}")


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every click with an event time that was loaded into ``folder``."""
    rows = spark.read.schema(f"{tables.CLICK_EVENTS}, event_day date, arrival_day date").parquet(f"{folder}/history")
    return rows.select("event_day", "click_id", "user", "url", "ts_ms", "received_at")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every click without an event time that was loaded into ``folder``."""
    rows = spark.read.schema(f"{tables.CLICK_EVENTS}, arrival_day date").parquet(f"{folder}/quarantine")
    return rows.drop("arrival_day")


def click_history_load(spark: SparkSession, base: str) -> DataFrame:
    """Load all arrival days of the click table, one after another, and return the history."""
    clicks, folder = tables.clicks(spark, base), job_folder(spark, "click-history")
    # One short row per calendar day.
    arrival = _utc_day(F.unix_micros("received_at"), MICROS).alias("day")
    for (day,) in clicks.select(arrival).distinct().orderBy("day").collect():
        load_arrival_day(clicks, day, folder)
    return read_history(spark, folder)


CLICK_HISTORY_LOAD_SQL = """
SELECT DISTINCT CAST(epoch_ms(ts_ms) AS DATE) AS event_day, click_id, user, url, ts_ms, received_at
FROM click_events WHERE ts_ms IS NOT NULL
"""
