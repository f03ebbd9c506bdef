"""Streaming jobs whose state lies in tables, carried from one micro-batch to the next.

Each micro-batch is worked on by the same operators as a whole table, on top
of what earlier ones left: open windows, counts per user, logins, rows that
must wait. The outputs and the carried tables are written under the id of the
micro-batch, so a repeated one replaces its own and nothing is lost or counted
twice.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import micros
from eventlens.operators import lateness as L
from eventlens.operators.scan import Running, SizedBuckets, running_scan
from eventlens.plans import lateness as _lateness
from eventlens.plans import running as _running
from eventlens.plans.running import ARRIVAL, LEADER, leader_board
from eventlens.plans.streams import FAR_FUTURE_TS, click_marker
from eventlens.session import checkpoint_root, job_folder
from eventlens.sources import tables
from eventlens.streaming.carried import CarriedTable
from eventlens.streaming.replay import END_MARKER, FAR_FUTURE_MS, Replay, is_marker, not_marker, run_restarted, run_to_end

#: Rows that a replay delivers at once.
GROUP = 500_000_000


def _run_batches(job: str, write, replays: list[Replay], marker: dict | None, stream=None) -> None:
    """Run ``write`` on every micro-batch of the replayed stream, with a stop and a restart after each group."""

    def start(ck):
        source = stream() if stream else replays[0].stream()
        return source.writeStream.foreachBatch(write).option("checkpointLocation", ck).trigger(availableNow=True).start()

    run_restarted(replays, start, f"{job}/checkpoint", None)
    if marker:
        for r in replays:
            r.finish(marker)
        run_to_end(start, f"{job}/checkpoint")


def stream_reopening_window_count(spark: SparkSession, base: str, rows_per_group: int = GROUP) -> DataFrame:
    """Views per URL per 10 s without any late check: late rows reopen windows, and firings follow as they come."""
    job = job_folder(spark, "stream-reopening")
    replay = Replay(spark, tables.clicks(spark, base), "received_at", f"{job}/source", rows_per_group)
    windows = CarriedTable(f"{job}/open", "url string, window_start bigint, count bigint")
    clock, out = CarriedTable(f"{job}/clock", "reached bigint"), f"{job}/out"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        reached = clock.before(session, batch_id).agg(F.max("reached")).first()[0]
        ended = not batch.where(is_marker()).isEmpty()
        clicks = batch.where(not_marker() & F.col("url").isNotNull() & F.col("ts_ms").isNotNull())
        fired = L.reopening_firings(
            clicks, "ts_ms", "url", ARRIVAL, L.arrival_bucket(), 10_000, windows.before(session, batch_id), reached
        ).checkpoint()
        done = F.col("fired_at").isNotNull() | F.lit(ended)
        fired.where(done).drop("fired_at").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        windows.leave(fired.where(~done).select("url", "window_start", "count"), batch_id)
        clock.leave(clicks.agg(F.greatest(F.max("ts_ms"), F.lit(reached).cast("long")).alias("reached")), batch_id)

    _run_batches(job, write, [replay], click_marker())
    return spark.read.parquet(out).select("url", "window_start", "window_end", "count")


def stream_running_leader(spark: SparkSession, base: str, rows_per_group: int = GROUP) -> DataFrame:
    """After each page view, the user with the most views so far; counts and leader survive restarts."""
    job = job_folder(spark, "stream-leader")
    replay = Replay(spark, tables.clicks(spark, base), "received_at", f"{job}/source", rows_per_group)
    counts = CarriedTable(f"{job}/counts", "user string, earlier bigint")
    leaders, out = CarriedTable(f"{job}/leader", LEADER), f"{job}/out"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        clicks = batch.where(F.col("user").isNotNull())
        earlier, leader = counts.before(session, batch_id), leaders.before(session, batch_id).first()
        board = leader_board(clicks, earlier, leader).checkpoint()
        board.select("click_id", F.col("lead.user").alias("leader_user"), F.col("lead.pv").alias("leader_pv")).write.mode(
            "overwrite"
        ).parquet(f"{out}/batch_id={batch_id}")
        views = clicks.groupBy("user").agg(F.count(F.lit(1)).alias("earlier")).unionByName(earlier)
        counts.leave(views.groupBy("user").agg(F.sum("earlier").alias("earlier")), batch_id)
        latest = board.agg(F.max("lead").alias("lead")).where("lead IS NOT NULL").select("lead.*")
        leaders.leave(latest if leader is None else latest.unionByName(leaders.before(session, batch_id)).orderBy(
            F.desc("pv"), F.desc("reached_at"), F.desc("click_id")
        ).limit(1), batch_id)

    _run_batches(job, write, [replay], None)
    return spark.read.parquet(out).drop("batch_id")


#: Logins and order creations as one kind of row; ``kind`` 0 is a login, which comes first at equal times.
EVENT = "user_id string, received_at timestamp, kind int, id bigint, event_type string, ip_address string, order_id string"
LOGIN = "struct<received_at:timestamp,id:bigint,ip_address:string,fails:bigint>"


def _screened(events: DataFrame, known: DataFrame) -> DataFrame:
    """Events in order, with the user's run of failures up to each and the last successful login before it.

    ``known`` holds, for each user of earlier events, the ``run`` of failures
    that they ended with and their last successful ``login``.
    """
    order, login = ["received_at", "kind", "id"], F.col("kind") == 0
    bucket = SizedBuckets(micros("received_at")).resolve(events)
    failed = login & (F.col("event_type") == "fail")
    rows = running_scan(events, order, [Running("_fails", "count", F.when(failed, 1))], bucket, ["user_id"])
    # The count at the last row before that was no failure is where the run began.
    rows = running_scan(rows, order, [Running("_base", "max", F.when(login & ~failed, F.col("_fails")))], bucket, ["user_id"], inclusive=False)
    rows = rows.join(known, "user_id", "left")
    rows = rows.withColumn("run_before", F.col("_fails") - F.coalesce("_base", -F.coalesce("run", F.lit(0))))
    success = F.struct("received_at", "id", "ip_address", F.col("run_before").alias("fails"))
    here = F.when(login & (F.col("event_type") == "success"), success)
    rows = running_scan(rows, order, [Running("_login", "max", here)], bucket, ["user_id"])
    still = F.when(failed, F.col("run_before")).when(login, F.lit(0)).otherwise(F.col("run_before"))
    return rows.select(*events.columns, still.alias("run"), F.coalesce("_login", "login").alias("login"))


def stream_order_login_screen(spark: SparkSession, base: str, rows_per_group: int = GROUP) -> DataFrame:
    """New orders with the login before them, suspicious if that followed three failures in a row.

    The two streams are merged by arrival time. A row waits until both have
    gone past its time, so neither may run ahead; by then all its copies are
    there, and one is kept.
    """
    job = job_folder(spark, "stream-login-screen")
    logins = Replay(spark, tables.logins(spark, base), "received_at", f"{job}/logins", rows_per_group)
    orders = Replay(spark, tables.orders(spark, base), "received_at", f"{job}/orders", rows_per_group)
    waiting = CarriedTable(f"{job}/waiting", EVENT)
    clocks = CarriedTable(f"{job}/clocks", "kind int, upto timestamp")
    users, out = CarriedTable(f"{job}/users", f"user_id string, run bigint, login {LOGIN}"), f"{job}/out"

    def stream() -> DataFrame:
        none = F.lit(None).cast("string")
        a = logins.stream().select("user_id", "received_at", F.lit(0).alias("kind"), F.col("login_id").alias("id"), "event_type", "ip_address", none.alias("order_id"), END_MARKER)
        b = orders.stream().select("user_id", "received_at", F.lit(1).alias("kind"), F.col("event_id").alias("id"), "event_type", none.alias("ip_address"), "order_id", END_MARKER)
        return a.unionByName(b)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        upto = batch.groupBy("kind").agg(F.max("received_at").alias("upto")).unionByName(clocks.before(session, batch_id))
        upto = upto.groupBy("kind").agg(F.max("upto").alias("upto")).checkpoint()
        # Two rows at most, one per stream.
        sides, safe = upto.agg(F.count("upto"), F.min("upto")).first()
        wanted = F.col("user_id").isNotNull() & ((F.col("kind") == 0) | (F.col("event_type") == "create"))
        rows = batch.where(not_marker() & wanted).drop(END_MARKER).unionByName(waiting.before(session, batch_id)).checkpoint()
        ready = F.col("received_at") < F.lit(safe) if sides == 2 else F.lit(False)
        known = users.before(session, batch_id)
        screened = _screened(rows.where(ready).dropDuplicates(["kind", "id"]), known).checkpoint()
        screened.where("kind = 1").select(
            F.col("id").alias("event_id"), "order_id", "user_id", F.col("login.id").alias("login_id"),
            F.col("login.ip_address").alias("ip_address"), F.col("login.fails").alias("fails"),
            F.coalesce(F.col("login.fails") >= 3, F.lit(False)).alias("suspicious"),
        ).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        last = F.max_by(F.struct("run", "login"), F.struct("received_at", "kind", "id")).alias("last")
        seen = screened.groupBy("user_id").agg(last).select("user_id", "last.*")
        users.leave(seen.unionByName(known.join(seen.select("user_id"), "user_id", "left_anti")), batch_id)
        waiting.leave(rows.where(~ready), batch_id)
        clocks.leave(upto, batch_id)

    _run_batches(job, write, [logins, orders], {"received_at": FAR_FUTURE_TS, "ts_ms": FAR_FUTURE_MS}, stream)
    return spark.read.parquet(out).drop("batch_id")


def stream_processing_time_followup(spark: SparkSession, base: str, delay_ms: int = 10_000) -> DataFrame:
    """A follow-up ``delay_ms`` of real time after each click reaches the job, stopped and restarted in between.

    A clock stream beside the clicks wakes the job every second, so follow-ups
    are given when they are due, whether or not new clicks come. Those that
    wait are carried in a table, which a restart finds again.
    """
    job = job_folder(spark, "stream-followups")
    replay = Replay(spark, tables.clicks(spark, base), "received_at", f"{job}/source")
    pending = CarriedTable(f"{job}/pending", "click_id bigint, arrived_ms bigint, due_ms bigint")
    out, taken, left = f"{job}/out", {}, {}
    checkpoint_root(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        now = time.time_ns() // 1_000_000
        new = batch.where("click").select("click_id", F.lit(now).alias("arrived_ms"), F.lit(now + delay_ms).alias("due_ms"))
        rows = pending.before(batch.sparkSession, batch_id).unionByName(new)
        due = F.col("due_ms") <= now
        rows.where(due).withColumn("fired_ms", F.lit(now)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        pending.leave(rows.where(~due), batch_id)
        taken[batch_id] = new.count()
        left[0] = pending.before(batch.sparkSession, batch_id + 1).count()

    def run_until(done) -> None:
        clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.lit(None).cast("long").alias("click_id"), F.lit(False).alias("click"))
        clicks = replay.stream().select("click_id", F.lit(True).alias("click"))
        query = clicks.unionByName(clock).writeStream.foreachBatch(write).option("checkpointLocation", f"{job}/checkpoint").trigger(
            processingTime="1 second"
        ).start()
        try:
            while not done():
                query.awaitTermination(0.2)
                if not query.isActive:
                    raise query.exception() or RuntimeError("the stream ended before its last follow-up")
        finally:
            query.stop()

    delivered = 0
    for number in range(replay.groups):
        replay.deliver(number)
        delivered = spark.read.schema(replay.schema).parquet(replay.folder).count()
        # Stop as soon as the clicks are taken in; their follow-ups are still to come.
        run_until(lambda: sum(taken.values()) >= delivered)
    run_until(lambda: left[0] == 0)
    return spark.read.parquet(out).drop("batch_id")


# What each streaming job must leave in its sink: the batch result of the same job.
STREAM_REOPENING_WINDOW_COUNT_SQL = _lateness.REOPENING_WINDOW_COUNT_SQL
STREAM_RUNNING_LEADER_SQL = _running.RUNNING_LEADER_SQL
STREAM_ORDER_LOGIN_SCREEN_SQL = """
WITH logins AS (SELECT DISTINCT login_id, user_id, ip_address, event_type, received_at FROM login_events WHERE user_id IS NOT NULL),
counted AS (
  SELECT *, count(*) FILTER (event_type = 'fail') OVER (PARTITION BY user_id ORDER BY received_at, login_id) AS failed FROM logins
), runs AS (
  SELECT *, failed - coalesce(max(CASE WHEN event_type <> 'fail' THEN failed END) OVER (
    PARTITION BY user_id ORDER BY received_at, login_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS fails FROM counted
), orders AS (
  SELECT DISTINCT event_id, order_id, user_id, received_at FROM order_events WHERE event_type = 'create' AND user_id IS NOT NULL
), latest AS (
  SELECT event_id, max({'at': epoch_us(r.received_at), 'id': login_id, 'ip': ip_address, 'fails': fails}) AS l
  FROM orders o JOIN runs r ON r.user_id = o.user_id AND r.event_type = 'success' AND r.received_at <= o.received_at GROUP BY event_id
)
SELECT event_id, order_id, user_id, l.id AS login_id, l.ip AS ip_address, l.fails AS fails, coalesce(l.fails >= 3, false) AS suspicious
FROM orders LEFT JOIN latest USING (event_id)
"""
