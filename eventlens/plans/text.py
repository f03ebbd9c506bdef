"""Free-text jobs over the ``notes`` channel of the raw lines: scan, tokens, word counts.

Tokens come from splitting at every single space: leading and inner empty
tokens are kept, trailing ones dropped, and case is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import space_tokens
from eventlens.operators.lateness import arrival_bucket
from eventlens.operators.scan import Running, running_scan
from eventlens.session import job_folder
from eventlens.sources.tables import raw_lines
from eventlens.sources.textfiles import read_lines, write_lines_by_group

NOTES = "notes"


def _notes(spark: SparkSession, base: str) -> DataFrame:
    return raw_lines(spark, base).where(F.col("channel") == F.lit(NOTES))


def tokenize_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per token of each notes line, with its 0-based position."""
    return _notes(spark, base).select("line_id", F.posexplode(space_tokens("line")).alias("pos", "token"))


_TOKENS_SQL = """
  SELECT line_id, received_at, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos,
         unnest(toks) AS token
  FROM (
    SELECT line_id, received_at,
           CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM raw_lines WHERE channel = 'notes'
  )
"""

TOKENIZE_LINES_SQL = f"SELECT line_id, pos, token FROM ({_TOKENS_SQL})"


def word_count_batch(spark: SparkSession, base: str) -> DataFrame:
    """Final occurrences of each token over all notes lines."""
    tokens = _notes(spark, base).select(F.explode(space_tokens("line")).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_BATCH_SQL = f"SELECT token AS word, count(*) AS count FROM ({_TOKENS_SQL}) GROUP BY 1"


def word_count_running(spark: SparkSession, base: str) -> DataFrame:
    """For each token occurrence in arrival order, the count of its word so far.

    Frequent words would put most tokens on one task with a per-word window;
    the bucketed running scan splits them by arrival time.
    """
    tokens = _notes(spark, base).select(
        "line_id", "received_at", F.posexplode(space_tokens("line")).alias("pos", "word")
    )
    scanned = running_scan(
        tokens, ["received_at", "line_id", "pos"], [Running("count", "count")], arrival_bucket(), keys=["word"]
    )
    return scanned.select("word", "count")


WORD_COUNT_RUNNING_SQL = f"""
SELECT token AS word, count(*) OVER (PARTITION BY token ORDER BY received_at, line_id, pos
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM ({_TOKENS_SQL})
"""


def text_scan(spark: SparkSession, base: str) -> DataFrame:
    """Write each channel's lines to its own text file, then read the folder back as lines.

    The round trip keeps every line exactly: empty lines, surrounding spaces,
    tabs and non-ASCII text. The channel comes from the file's folder.
    """
    folder = job_folder(spark, "text-scan")
    write_lines_by_group(raw_lines(spark, base), "channel", "line", ["received_at", "line_id"], folder)
    return read_lines(spark, folder).select("channel", "value")


TEXT_SCAN_SQL = "SELECT channel, line AS value FROM raw_lines"
