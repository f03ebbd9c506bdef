"""Text files in time-bucket folders, written in batch or from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.scan import Running, SizedBuckets, running_scan
from eventlens.session import checkpoint_root

#: A part file holds no more bytes than this, unless a single line is longer.
BYTES_PER_FILE = 1 << 30


def write_bucketed_text(
    df: DataFrame, bucket_col: str, line_col: str, folder: str, bytes_per_file: int = BYTES_PER_FILE
) -> None:
    """Write ``line_col`` as UTF-8 lines under ``folder/<bucket_col>=<bucket>/``.

    The lines of a bucket are laid out by their hash, and cut into parts by
    their running size. Each part is written by a task of its own as one file,
    so a busy bucket is split over as many tasks as it has files. The job
    commit makes finished files visible all at once; a failed or restarted job
    leaves no half-written file in the output. Null lines are not written.
    """
    size = (F.octet_length(line_col) + F.lit(1)).cast("long")
    lines = df.select(bucket_col, line_col, size.alias("_size"), F.crc32(line_col).alias("_place")).where(F.col(line_col).isNotNull())
    totals = lines.groupBy(bucket_col).agg(F.sum("_size").alias("total"), F.max("_size").alias("longest"))
    # A line that crosses the border belongs to the later part, which leaves room for it.
    room = F.greatest(F.lit(1), F.lit(bytes_per_file) - F.col("longest"))
    parts = F.when(F.col("total") <= bytes_per_file, 1).otherwise(F.floor((F.col("total") - 1) / room) + 1)
    checkpoint_root(df.sparkSession)
    buckets = totals.select(F.col(bucket_col).alias("_bucket"), room.alias("_room"), parts.cast("long").alias("_parts"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One short row per bucket.
    buckets = buckets.withColumn("_first", F.coalesce(F.sum("_parts").over(earlier), F.lit(0))).checkpoint()
    files, most = buckets.agg(F.sum("_parts"), F.max("_parts")).first()
    if files is None:
        return
    if most > 1:
        lines = running_scan(lines, ["_place", line_col], [Running("_upto", "sum", "_size")], SizedBuckets(F.col("_place")), [bucket_col])
    else:
        lines = lines.withColumn("_upto", F.lit(1))
    placed = lines.join(buckets, F.col(bucket_col).eqNullSafe(F.col("_bucket")))
    part = F.when(F.col("_parts") == 1, 0).otherwise(F.floor((F.col("_upto") - 1) / F.col("_room")))
    (
        placed.select(bucket_col, line_col, (F.col("_first") + part).cast("int").alias("_file"))
        .repartitionById(files, "_file")
        .select(bucket_col, line_col)
        .write.mode("append")
        .option("lineSep", "\n")
        .partitionBy(bucket_col)
        .text(folder)
    )


def stream_bucketed_text(
    stream: DataFrame, bucket_col: str, line_col: str, folder: str, checkpoint: str, roll_interval: str = "15 minutes"
) -> StreamingQuery:
    """The same layout from a stream: one new part file per bucket and trigger.

    Readers that go through the sink's commit log never see files of a
    micro-batch that did not commit, so a restart exposes no partial file.
    """
    return (
        stream.select(bucket_col, line_col)
        .writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .option("lineSep", "\n")
        .partitionBy(bucket_col)
        .trigger(processingTime=roll_interval)
        .start(folder)
    )
