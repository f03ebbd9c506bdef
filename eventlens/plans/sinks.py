"""Delivery jobs: clicks and raw lines shaped for files, topics, tables, key-value
hashes, document indexes, wide-column tables and batched writers.

Each job returns the exact payload rows it delivers; the ``deliver_*``
functions send them through Spark's connectors or a client factory.
``file_sink_hourly`` writes its files itself and returns what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.lateness import arrival_bucket
from eventlens.operators.scan import Running, running_scan
from eventlens.session import job_folder
from eventlens.sinks import payloads as P
from eventlens.sinks.delivery import BatchWriter, deliver
from eventlens.sinks.files import write_bucketed_text
from eventlens.sinks.relational import append_once
from eventlens.sinks.stores import append_jdbc, publish_kafka
from eventlens.sources.tables import clicks, raw_lines

ARRIVAL = ["received_at", "click_id"]


def hourly_lines(df: DataFrame) -> DataFrame:
    return df.select(
        P.utc_hour_bucket("received_at").alias("bucket"), P.event_line("user", "url", "ts_ms").alias("line")
    )


def file_sink_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Write every click as a text line into UTC-hour folders, and return the lines as stored."""
    folder = job_folder(spark, "hourly-clicks")
    write_bucketed_text(hourly_lines(clicks(spark, base)), "bucket", "line", folder)
    stored = spark.read.schema("value string, bucket string").option("lineSep", "\n").text(folder)
    return stored.select("bucket", F.col("value").alias("line"))


FILE_SINK_HOURLY_SQL = """
SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket,
       'Event(user=' || coalesce(user, 'null') || ', url=' || coalesce(url, 'null')
       || ', timestamp=' || coalesce(CAST(ts_ms AS VARCHAR), 'null') || ')' AS line
FROM click_events
"""

TOPIC = "clicks"


def kafka_sink(spark: SparkSession, base: str) -> DataFrame:
    """One keyless message per raw comma-separated click line, for the topic 'clicks'."""
    lines = raw_lines(spark, base).where(F.col("channel") == "clicks_csv")
    return P.topic_messages(lines, "line", TOPIC)


KAFKA_SINK_SQL = "SELECT 'clicks' AS topic, NULL::BLOB AS key, line AS value FROM raw_lines WHERE channel = 'clicks_csv'"


def deliver_kafka(spark: SparkSession, base: str, bootstrap_servers: str) -> None:
    publish_kafka(kafka_sink(spark, base), bootstrap_servers)


def jdbc_sink(spark: SparkSession, base: str) -> DataFrame:
    """(user, url) of every click, the records appended to the relational table 'clicks'."""
    return clicks(spark, base).select("user", "url")


JDBC_SINK_SQL = "SELECT user, url FROM click_events"


def deliver_jdbc(spark: SparkSession, base: str, url: str, properties: dict[str, str] | None = None) -> None:
    append_jdbc(jdbc_sink(spark, base), url, "clicks", properties)


def deliver_relational(spark: SparkSession, base: str, connect: Callable[[], Any], run: str) -> None:
    """Append the records to 'clicks' in batches of 1000, each tried up to five times more, and each once."""
    append_once(jdbc_sink(spark, base), connect, "clicks", run)


def kv_upsert_last_url(spark: SparkSession, base: str) -> DataFrame:
    """The final state of upserting each click's URL under its user in the hash 'clicks'."""
    c = clicks(spark, base).where(F.col("user").isNotNull() & F.col("url").isNotNull())
    return P.last_value_per_key(c, "user", "url", ARRIVAL)


KV_UPSERT_LAST_URL_SQL = """
SELECT user, url FROM (
  SELECT user, url, row_number() OVER (PARTITION BY user ORDER BY received_at DESC, click_id DESC) AS rn
  FROM click_events WHERE user IS NOT NULL AND url IS NOT NULL
) WHERE rn = 1
"""


def deliver_kv(spark: SparkSession, base: str, client_factory: Callable[[], BatchWriter]) -> None:
    """Upsert the final (user, url) pairs; re-running sends the same state again."""
    deliver(kv_upsert_last_url(spark, base), client_factory, batch_size=1000)


def document_sink(spark: SparkSession, base: str) -> DataFrame:
    """One document {user: url} per click for the index 'clicks', with ids stable across retries."""
    c = clicks(spark, base).where(F.col("user").isNotNull())
    return P.single_member_documents(c, "user", "url", "clicks", F.col("click_id"))


def deliver_documents(spark: SparkSession, base: str, client_factory: Callable[[], BatchWriter]) -> None:
    deliver(document_sink(spark, base), client_factory, batch_size=1000)


def wide_column_sink(spark: SparkSession, base: str) -> DataFrame:
    """Cells (rowkey, info, url, '1') of the wide-column table 'test', one per distinct URL."""
    c = clicks(spark, base).where(F.col("url").isNotNull())
    return P.wide_column_cells(c, "url", "rowkey", "info", "1")


WIDE_COLUMN_SINK_SQL = """
SELECT DISTINCT 'rowkey' AS row_key, 'info' AS family, url AS qualifier, '1' AS value
FROM click_events WHERE url IS NOT NULL
"""


def deliver_cells(spark: SparkSession, base: str, client_factory: Callable[[], BatchWriter]) -> None:
    """Put every cell with one connection per writing task."""
    deliver(wide_column_sink(spark, base), client_factory, batch_size=1000)


BATCH_ROWS = 10


def batched_sink(spark: SparkSession, base: str) -> DataFrame:
    """Each click with its batch number: arrival position (from 0) div 10."""
    numbered = running_scan(
        clicks(spark, base), ARRIVAL, [Running("_pos", "count")], arrival_bucket(), inclusive=False
    )
    return numbered.select("click_id", F.expr(f"_pos div {BATCH_ROWS}").alias("batch_no"))


BATCHED_SINK_SQL = """
SELECT click_id, (row_number() OVER (ORDER BY received_at, click_id) - 1) // 10 AS batch_no FROM click_events
"""


def deliver_batched(spark: SparkSession, base: str, writer_factory: Callable[[], BatchWriter]) -> None:
    """Deliver each batch of ten as one write, the last partial batch included.

    Range placement on the batch number never splits a batch across tasks,
    and keeps consecutive batches together.
    """
    batches = batched_sink(spark, base)
    placed = batches.repartitionByRange("batch_no").sortWithinPartitions("batch_no")
    deliver(placed, writer_factory, batch_col="batch_no")
