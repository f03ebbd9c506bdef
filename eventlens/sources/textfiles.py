"""Plain text files: one value per line, UTF-8, newline-terminated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines_by_group(
    df: DataFrame, group_col: str, line_col: str, order: list[str | Column], folder: str
) -> None:
    """Write one text file per group value, lines in ``order``.

    Files land in ``folder/<group_col>=<value>/``. All lines of a group go to
    one task so that its file keeps the requested order.
    """
    (
        df.select(group_col, line_col, *[o for o in order if isinstance(o, str) and o not in (group_col, line_col)])
        .repartition(group_col)
        .sortWithinPartitions(group_col, *order)
        .select(group_col, F.col(line_col).alias("value"))
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .partitionBy(group_col)
        .text(folder)
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every text file under ``folder`` as lines, without the line ending.

    Only ``\\n`` ends a line, so carriage returns and other characters inside
    a line are kept. Folder names ``key=value`` become string columns.
    """
    return (
        spark.read.option("lineSep", "\n")
        .option("basePath", folder)
        .text(folder)
    )


def stream_lines(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """The same files read as a stream, a few files per micro-batch."""
    return spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", files_per_trigger).text(folder)
