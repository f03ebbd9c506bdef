"""Login attacks: failed attempts that belong together, and the accounts that they opened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.joins import within_ranges
from eventlens.operators.links import connected
from eventlens.operators.scan import SizedBuckets
from eventlens.session import checkpoint_root
from eventlens.sources import tables

GAP_MS = 600_000
#: Fewer failures than this are everyday typing errors.
SMALLEST = 3


def with_streaks(fails: DataFrame, key: str, gap_ms: int) -> DataFrame:
    """Add ``<key>_streak``: the first attempt of the run of the key's attempts without a longer pause.

    Runs end at the border of a time bucket, so a busy key is spread over many tasks.
    """
    in_bucket = Window.partitionBy(key, "bucket").orderBy("ts_ms", "login_id")
    goes_on = F.coalesce(F.col("ts_ms") - F.lag("ts_ms").over(in_bucket) <= gap_ms, F.lit(False))
    return fails.withColumn("starts", F.when(~goes_on, F.col("login_id"))).withColumn(
        f"{key}_streak", F.last("starts", ignorenulls=True).over(in_bucket)
    ).drop("starts")


def across_buckets(fails: DataFrame, key: str, gap_ms: int) -> DataFrame:
    """Links between streaks that only a bucket's border parts, from one row per key and bucket."""
    row = F.struct("ts_ms", "login_id", F.col(f"{key}_streak").alias("streak"))
    borders = fails.groupBy(key, "bucket").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    before = F.lag("last").over(Window.partitionBy(key).orderBy("bucket"))
    return (
        borders.withColumn("before", before).where(F.col("first.ts_ms") - F.col("before.ts_ms") <= gap_ms)
        .select(F.col("before.streak").alias("a"), F.col("first.streak").alias("b"))
    )


def campaigns(logins: DataFrame, gap_ms: int = GAP_MS, smallest: int = SMALLEST) -> DataFrame:
    """Attack campaigns: failed logins joined by account or address with pauses of at most ``gap_ms``.

    An attempt ties a streak of its account to a streak of its address, so the
    search for connected groups runs over streaks, not over single attempts.
    An account was broken into if a login from one of the campaign's addresses
    succeeded between its start and ``gap_ms`` after its end.
    """
    used = logins.where(F.col("user_id").isNotNull() & F.col("ip_address").isNotNull())
    fails = (
        used.where(F.col("event_type") == "fail").select("login_id", "user_id", "ip_address", "ts_ms")
        .dropDuplicates(["login_id"]).checkpoint()
    )
    fails = fails.withColumn("bucket", SizedBuckets(F.col("ts_ms")).resolve(fails))
    fails = with_streaks(with_streaks(fails, "user_id", gap_ms), "ip_address", gap_ms).checkpoint()
    links = (
        fails.select("user_id_streak", "ip_address_streak").distinct()
        .union(across_buckets(fails, "user_id", gap_ms)).union(across_buckets(fails, "ip_address", gap_ms))
    )
    groups = connected(links).toDF("user_id_streak", "group")
    attempts = fails.join(groups, "user_id_streak", "left").select(
        F.coalesce("group", "user_id_streak").alias("group"), "login_id", "user_id", "ip_address", "ts_ms"
    ).checkpoint()
    found = attempts.groupBy("group").agg(
        F.min("login_id").alias("campaign_id"), F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"),
        F.count_distinct("login_id").alias("attempts"), F.count_distinct("user_id").alias("accounts"),
        F.count_distinct("ip_address").alias("addresses"),
    ).where(F.col("attempts") >= smallest).checkpoint()

    longest = found.agg(F.max(F.col("end_ms") - F.col("start_ms"))).first()[0] or 0
    accounts = attempts.select("group", "user_id").distinct().join(
        found.select("group", "start_ms", (F.col("end_ms") + gap_ms).alias("until_ms")), "group"
    )
    successes = used.where(F.col("event_type") == "success").select("user_id", "ip_address", "ts_ms").distinct()
    breached = (
        within_ranges(successes, accounts, "user_id", "ts_ms", "start_ms", "until_ms", longest + gap_ms)
        .select("group", "user_id", "ip_address").distinct()
        .join(attempts.select("group", "ip_address").distinct(), ["group", "ip_address"], "left_semi")
        .groupBy("group").agg(F.count_distinct("user_id").alias("breached"))
    )
    return found.join(breached, "group", "left").fillna(0, ["breached"]).drop("group")


def login_attack_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Every campaign of three or more failed logins, with the number of accounts that were broken into."""
    checkpoint_root(spark)
    return campaigns(tables.logins(spark, base))


LOGIN_ATTACK_CAMPAIGNS_SQL = """
WITH RECURSIVE
  f AS (SELECT DISTINCT login_id, user_id, ip_address, ts_ms FROM login_events
        WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip_address IS NOT NULL),
  n AS (SELECT login_id AS a, lag(login_id) OVER w AS b, ts_ms - lag(ts_ms) OVER w AS pause FROM f
        WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, login_id)
        UNION ALL
        SELECT login_id, lag(login_id) OVER w, ts_ms - lag(ts_ms) OVER w FROM f
        WINDOW w AS (PARTITION BY ip_address ORDER BY ts_ms, login_id)),
  l AS (SELECT a, b FROM n WHERE pause <= 600000 UNION SELECT b, a FROM n WHERE pause <= 600000),
  r AS (SELECT login_id AS id, login_id AS reached FROM f UNION SELECT r.id, l.b FROM r JOIN l ON l.a = r.reached),
  m AS (SELECT id AS login_id, min(reached) AS campaign_id FROM r GROUP BY id),
  c AS (SELECT campaign_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS attempts,
               count(DISTINCT user_id) AS accounts, count(DISTINCT ip_address) AS addresses
        FROM f JOIN m USING (login_id) GROUP BY campaign_id HAVING count(*) >= 3)
SELECT c.*, (SELECT count(DISTINCT s.user_id) FROM login_events s
             WHERE s.event_type = 'success' AND s.ts_ms BETWEEN c.start_ms AND c.end_ms + 600000
               AND s.ip_address IN (SELECT f.ip_address FROM f JOIN m USING (login_id) WHERE m.campaign_id = c.campaign_id)
               AND s.user_id IN (SELECT f.user_id FROM f JOIN m USING (login_id) WHERE m.campaign_id = c.campaign_id)) AS breached
FROM c
"""
