"""Row-level jobs over clicks: projection, filtering, fan-out, splitting, routing, placement.

The monitoring account ``probe_bot`` and the shared ``guest`` account get
outputs of their own; user handles are compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import routing as R
from eventlens.session import job_folder
from eventlens.sources.tables import clicks

BOT = "probe_bot"
GUEST = "guest"
TESTER = "qa_tester"
CLICK_COLS = ["click_id", "user", "url", "ts_ms", "received_at"]


def project_user_one(spark: SparkSession, base: str) -> DataFrame:
    """Each click as the pair (user, 1)."""
    return clicks(spark, base).select("user", F.lit(1).alias("one"))


PROJECT_USER_ONE_SQL = "SELECT user, 1 AS one FROM click_events"


def url_filter(spark: SparkSession, base: str) -> DataFrame:
    """Clicks whose URL contains 'home' (case-sensitive)."""
    return clicks(spark, base).where(F.col("url").contains("home"))


URL_FILTER_SQL = "SELECT * FROM click_events WHERE contains(url, 'home')"


def conditional_fanout(spark: SparkSession, base: str) -> DataFrame:
    """The tester's clicks once, the monitoring account's twice, nobody else's."""
    user = F.col("user")
    copies = F.when(user == F.lit(TESTER), F.lit(1)).when(user == F.lit(BOT), F.lit(2)).otherwise(F.lit(0))
    return R.fan_out(clicks(spark, base), copies, ["click_id", "user"])


CONDITIONAL_FANOUT_SQL = """
SELECT click_id, user FROM click_events WHERE user = 'qa_tester'
UNION ALL
SELECT click_id, user FROM click_events, (VALUES (1), (2)) t(k) WHERE user = 'probe_bot'
"""


def _write_and_read_by(df: DataFrame, spark: SparkSession, col: str, job: str) -> DataFrame:
    """Write ``df`` with one output folder per value of ``col``, in one pass, and read it back."""
    folder = job_folder(spark, job)
    df.write.partitionBy(col).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def split_by_filter(spark: SparkSession, base: str) -> DataFrame:
    """Three independent filters (monitoring account, guest, everyone else), one output each."""
    user = F.col("user")
    is_bot, is_guest = user.eqNullSafe(F.lit(BOT)), user.eqNullSafe(F.lit(GUEST))
    tagged = R.split_by_filters(
        clicks(spark, base), {BOT: is_bot, GUEST: is_guest, "rest": ~is_bot & ~is_guest}
    )
    stored = _write_and_read_by(tagged, spark, "branch", "split-by-filter")
    return stored.select(*CLICK_COLS, "branch")


SPLIT_BY_FILTER_SQL = """
SELECT *, CASE WHEN user = 'probe_bot' THEN 'probe_bot' WHEN user = 'guest' THEN 'guest' ELSE 'rest' END AS branch
FROM click_events
"""


def route_side_outputs(spark: SparkSession, base: str) -> DataFrame:
    """One pass: monitoring and guest clicks to narrow side outputs, the rest to the main output."""
    user = F.col("user")
    routed = R.route_first_match(clicks(spark, base), [("bot", user == F.lit(BOT)), ("guest", user == F.lit(GUEST))], "main")
    side = F.col("route") != F.lit("main")
    shaped = routed.select(
        F.when(~side, F.col("click_id")).alias("click_id"),
        "user",
        "url",
        "ts_ms",
        F.when(~side, F.col("received_at")).alias("received_at"),
        "route",
    )
    stored = _write_and_read_by(shaped, spark, "route", "route-side-outputs")
    return stored.select("route", "click_id", "user", "url", "ts_ms", "received_at")


ROUTE_SIDE_OUTPUTS_SQL = """
SELECT CASE WHEN user = 'probe_bot' THEN 'bot' WHEN user = 'guest' THEN 'guest' ELSE 'main' END AS route,
       CASE WHEN user IN ('probe_bot', 'guest') THEN NULL ELSE click_id END AS click_id,
       user, url, ts_ms,
       CASE WHEN user IN ('probe_bot', 'guest') THEN NULL ELSE received_at END AS received_at
FROM click_events
"""

PARTITIONS = 8


def repartition_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Clicks hash-placed by user over 8 partitions, with the partition that holds each row."""
    return R.with_partition(R.by_key(clicks(spark, base), PARTITIONS, "user", alike=["url"]))


def rebalance(spark: SparkSession, base: str) -> DataFrame:
    """Clicks spread round-robin over 8 partitions regardless of user."""
    return R.with_partition(R.evenly(clicks(spark, base), PARTITIONS))


def custom_partition(spark: SparkSession, base: str) -> DataFrame:
    """Clicks placed in partition click_id mod 3 by a user rule."""
    rows = clicks(spark, base).select("click_id", "user", "url", "ts_ms")
    return R.with_partition(R.by_rule(rows, 3, F.pmod(F.col("click_id"), F.lit(3))))


CUSTOM_PARTITION_SQL = """
SELECT click_id, user, url, ts_ms, CAST(((click_id % 3) + 3) % 3 AS INTEGER) AS partition FROM click_events
"""
