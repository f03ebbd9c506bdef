"""Writers for relational tables and message topics through Spark's own connectors."""

from __future__ import annotations

from pyspark.sql import DataFrame

JDBC_BATCH_ROWS = 1000


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_rows: int = JDBC_BATCH_ROWS) -> None:
    """Append rows to a relational table in batches of ``batch_rows`` inserts.

    Each task writes its rows in one transaction where the database supports
    it, so a failed task rolls back and Spark's task retry sends it again.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_rows))
    df.write.jdbc(url, table, mode="append", properties=props)


def publish_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publish (topic, key, value) rows; needs the Kafka connector on the classpath."""
    (
        messages.selectExpr("topic", "key", "CAST(value AS BINARY) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
