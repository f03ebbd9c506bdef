"""Running per-user aggregates over clicks in arrival order (received_at, click_id).

Each job emits one row per input row with the value "so far", the way a
keyed stream aggregate does, ``periodic_pv`` one per report. All of them cut
the clicks of a busy user into time buckets, so they don't land on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import micros
from eventlens.operators.lateness import arrival_bucket
from eventlens.operators.periods import period_reports
from eventlens.operators.scan import Running, running_scan
from eventlens.session import checkpoint_root
from eventlens.sources.tables import clicks

ARRIVAL = ["received_at", "click_id"]


def _user_clicks(spark: SparkSession, base: str, timed: bool = True) -> DataFrame:
    c = clicks(spark, base).where(F.col("user").isNotNull())
    return c.where(F.col("ts_ms").isNotNull()) if timed else c


def _first_row() -> F.Column:
    """Orders rows by arrival; the minimum is the user's first row."""
    return F.struct("received_at", "click_id", "url")


def running_sum(spark: SparkSession, base: str) -> DataFrame:
    """Running sum of ts_ms per user (exact, 38 digits), url from the user's first row."""
    scanned = running_scan(
        _user_clicks(spark, base),
        ARRIVAL,
        [Running("ts_sum", "sum", F.col("ts_ms").cast("decimal(38,0)")), Running("_first", "min", _first_row())],
        arrival_bucket(),
        keys=["user"],
    )
    return scanned.select("click_id", "user", F.col("_first.url").alias("url"), "ts_sum")


_USER_ARRIVAL = "PARTITION BY user ORDER BY received_at, click_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

RUNNING_SUM_SQL = f"""
SELECT click_id, user, first_value(url) OVER w AS url, sum(CAST(ts_ms AS DECIMAL(38,0))) OVER w AS ts_sum
FROM click_events WHERE user IS NOT NULL AND ts_ms IS NOT NULL
WINDOW w AS ({_USER_ARRIVAL})
"""


def running_min_max(spark: SparkSession, base: str) -> DataFrame:
    """Running max and min of ts_ms per user; url from the user's first row."""
    scanned = running_scan(
        _user_clicks(spark, base),
        ARRIVAL,
        [
            Running("max_ts_ms", "max", "ts_ms"),
            Running("min_ts_ms", "min", "ts_ms"),
            Running("_first", "min", _first_row()),
        ],
        arrival_bucket(),
        keys=["user"],
    )
    return scanned.select("click_id", "user", F.col("_first.url").alias("url"), "max_ts_ms", "min_ts_ms")


RUNNING_MIN_MAX_SQL = f"""
SELECT click_id, user, first_value(url) OVER w AS url, max(ts_ms) OVER w AS max_ts_ms, min(ts_ms) OVER w AS min_ts_ms
FROM click_events WHERE user IS NOT NULL AND ts_ms IS NOT NULL
WINDOW w AS ({_USER_ARRIVAL})
"""


def running_min_max_by(spark: SparkSession, base: str) -> DataFrame:
    """The user's rows holding the running latest and earliest ts_ms; the earlier arrival wins ties."""
    # Larger ts first, then the earlier arrival: bitwise NOT reverses the order of a long without overflow.
    latest = F.struct(
        F.col("ts_ms"),
        F.bitwise_not(micros("received_at")).alias("r"),
        F.bitwise_not(F.col("click_id")).alias("c"),
        F.col("click_id").alias("id"),
        F.col("url"),
    )
    earliest = F.struct("ts_ms", micros("received_at").alias("r"), "click_id", "url")
    scanned = running_scan(
        _user_clicks(spark, base),
        ARRIVAL,
        [Running("_max", "max", latest), Running("_min", "min", earliest)],
        arrival_bucket(),
        keys=["user"],
    )
    return scanned.select(
        "click_id",
        "user",
        F.col("_max.id").alias("max_click_id"),
        F.col("_max.url").alias("max_url"),
        F.col("_max.ts_ms").alias("max_ts_ms"),
        F.col("_min.click_id").alias("min_click_id"),
        F.col("_min.url").alias("min_url"),
        F.col("_min.ts_ms").alias("min_ts_ms"),
    )


RUNNING_MIN_MAX_BY_SQL = f"""
SELECT click_id, user, mx.id AS max_click_id, mx.url AS max_url, mx.t AS max_ts_ms,
       mn.id AS min_click_id, mn.url AS min_url, mn.t AS min_ts_ms
FROM (
  SELECT click_id, user,
    max({{'t': ts_ms, 'r': -epoch_us(received_at), 'c': -click_id, 'id': click_id, 'url': url}}) OVER w AS mx,
    min({{'t': ts_ms, 'r': epoch_us(received_at), 'id': click_id, 'url': url}}) OVER w AS mn
  FROM click_events WHERE user IS NOT NULL AND ts_ms IS NOT NULL
  WINDOW w AS ({_USER_ARRIVAL})
)
"""


def running_count(spark: SparkSession, base: str) -> DataFrame:
    """Running page-view count per user, after every view."""
    scanned = running_scan(
        _user_clicks(spark, base, timed=False), ARRIVAL, [Running("pv", "count")], arrival_bucket(), keys=["user"]
    )
    return scanned.select("click_id", "user", "pv")


RUNNING_COUNT_SQL = f"""
SELECT click_id, user, count(*) OVER ({_USER_ARRIVAL}) AS pv FROM click_events WHERE user IS NOT NULL
"""


LEADER = "pv bigint, reached_at bigint, click_id bigint, user string"


def leader_board(clicks: DataFrame, counts: DataFrame | None = None, leader: Row | None = None) -> DataFrame:
    """Each click with ``lead``: the user with the most views after it, and how and when they got there.

    A user's count only grows, so the leader after a row is the largest
    ``(count, arrival)`` over all rows so far: a per-user running count, then
    a global running maximum. Copies are ordered by their count. Clicks that
    came before are told by ``counts``, the views of each user (``user``,
    ``earlier``), and by the ``leader`` after the last of them.
    """
    counted = running_scan(clicks, ARRIVAL, [Running("pv", "count")], arrival_bucket(), keys=["user"])
    if counts is not None:
        counted = counted.join(counts, "user", "left").withColumn("pv", F.col("pv") + F.coalesce("earlier", F.lit(0)))
    # The second scan reads the first one's result several times.
    checkpoint_root(clicks.sparkSession)
    counted = counted.select("click_id", "received_at", "user", "pv").checkpoint()
    candidate = F.struct("pv", micros("received_at").alias("reached_at"), "click_id", "user")
    scanned = running_scan(counted, [*ARRIVAL, "pv"], [Running("lead", "max", candidate)], arrival_bucket())
    if leader is not None:
        before = F.struct(*[F.lit(value).alias(name) for name, value in leader.asDict().items()])
        scanned = scanned.withColumn("lead", F.greatest("lead", before))
    return scanned.select("click_id", "lead")


def running_leader(spark: SparkSession, base: str) -> DataFrame:
    """After each view, the user with the most views so far; the latest to reach the count wins ties."""
    board = leader_board(_user_clicks(spark, base, timed=False))
    return board.select("click_id", F.col("lead.user").alias("leader_user"), F.col("lead.pv").alias("leader_pv"))


RUNNING_LEADER_SQL = f"""
SELECT click_id, lead.u AS leader_user, lead.pv AS leader_pv FROM (
  SELECT click_id,
         max({{'pv': pv, 'r': epoch_us(received_at), 'c': click_id, 'u': user}})
           OVER (ORDER BY received_at, click_id, pv ROWS UNBOUNDED PRECEDING) AS lead
  FROM (SELECT *, count(*) OVER ({_USER_ARRIVAL}) AS pv FROM click_events WHERE user IS NOT NULL)
)
"""

NTH = 5


def every_nth_average_ts(spark: SparkSession, base: str) -> DataFrame:
    """On every fifth view of a user, the floor of the mean of all their ts_ms so far."""
    scanned = running_scan(
        _user_clicks(spark, base),
        ARRIVAL,
        [Running("n_seen", "count"), Running("_sum", "sum", F.col("ts_ms").cast("decimal(38,0)"))],
        arrival_bucket(),
        keys=["user"],
    )
    hits = scanned.where(F.pmod(F.col("n_seen"), F.lit(NTH)) == 0)
    avg = F.expr("(_sum - pmod(_sum, CAST(n_seen AS DECIMAL(38,0)))) div CAST(n_seen AS DECIMAL(38,0))")
    return hits.select("user", F.col("n_seen").cast("long").alias("n_seen"), avg.cast("long").alias("avg_ts_ms"))


EVERY_NTH_AVERAGE_TS_SQL = f"""
SELECT user, n_seen, CAST(floor(s / n_seen) AS BIGINT) AS avg_ts_ms FROM (
  SELECT user, count(*) OVER w AS n_seen, sum(CAST(ts_ms AS HUGEINT)) OVER w AS s
  FROM click_events WHERE user IS NOT NULL AND ts_ms IS NOT NULL
  WINDOW w AS ({_USER_ARRIVAL})
) WHERE n_seen % 5 = 0
"""

PERIOD_MS = 10_000


def periodic_pv(spark: SparkSession, base: str) -> DataFrame:
    """Per user, a report 10 s after the first unreported view with the views so far."""
    reports = period_reports(_user_clicks(spark, base), "user", "ts_ms", PERIOD_MS)
    return reports.withColumnRenamed("n", "pv")


def global_arrival_number(df: DataFrame) -> DataFrame:
    """Add ``seq``: 0-based position of each click in the global arrival order."""
    return running_scan(df, ARRIVAL, [Running("seq", "count")], arrival_bucket(), inclusive=False)
