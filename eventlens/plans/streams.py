"""Streaming jobs, replayed from the tables with a stop and a restart midway.

Each job reads its input through a ``Replay``, which delivers the table in
arrival-ordered groups. After each group, and after the end-of-input markers,
the job resumes from its checkpoint with ``availableNow`` and stops. Watermark
delays are measured, so they cover the whole disorder of the input. The
returned DataFrame reads what the job's sink committed, so it shows exactly
what survived the restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import space_tokens
from eventlens.functions.timecols import event_ts, micros, tumbling_start
from eventlens.operators.joins import validity_ranges
from eventlens.operators.lateness import lateness_class
from eventlens.operators.scan import Running, SizedBuckets, running_scan
from eventlens.plans import ingest as _ingest
from eventlens.plans import joins as _joins
from eventlens.plans import lateness as _lateness
from eventlens.plans import patterns as _patterns
from eventlens.plans import text as _text
from eventlens.plans import windows as _windows
from eventlens.session import job_folder
from eventlens.sources import tables
from eventlens.sources.lines import CLICK_LAYOUTS, OK, REJECTED, parse_click_lines
from eventlens.streaming import stateful
from eventlens.streaming.carried import CarriedTable
from eventlens.streaming.replay import END_MARKER, FAR_FUTURE_MS, Replay, not_marker, run_restarted, watermarked

FAR_FUTURE_TS = dt.datetime(9999, 12, 31, 23, 59, 59)

#: Clicks that the early firing counts take in at once, about.
EARLY_FIRING_ROWS = 20_000_000


def _batch_writer(folder: str):
    """foreachBatch body that writes each micro-batch to its own folder, replacing a replayed batch."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return write


def click_marker() -> dict:
    return {"ts_ms": FAR_FUTURE_MS, "received_at": FAR_FUTURE_TS}


def event_stream_scan(spark: SparkSession, base: str) -> DataFrame:
    """The click table as a typed stream over growing files, stopped and resumed midway."""
    job = job_folder(spark, "event-stream-scan")
    replay = Replay(spark, tables.clicks(spark, base), "received_at", f"{job}/source")
    out = f"{job}/out"

    def start(ck):
        s = replay.stream().where(not_marker()).drop(END_MARKER)
        return s.writeStream.format("parquet").option("checkpointLocation", ck).trigger(availableNow=True).start(out)

    run_restarted([replay], start, f"{job}/checkpoint", None)
    return spark.read.schema(tables.CLICK_EVENTS).parquet(out)


def stream_click_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Raw click lines parsed continuously into a click table and a quarantine, idempotent per micro-batch."""
    job = job_folder(spark, "stream-click-ingest")
    lines = tables.raw_lines(spark, base).where(F.col("channel").isin(list(CLICK_LAYOUTS)))
    replay = Replay(spark, lines, "received_at", f"{job}/source")
    ok_dir, bad_dir = f"{job}/clicks", f"{job}/quarantine"

    def write(df: DataFrame, batch_id: int) -> None:
        parsed = parse_click_lines(df).persist()
        try:
            parsed.where(F.col("status") == OK).select("line_id", "channel", "user", "url", "ts_ms").write.mode(
                "overwrite"
            ).parquet(f"{ok_dir}/batch_id={batch_id}")
            parsed.where(F.col("status") == REJECTED).select("line_id", "channel", "received_at", "line").write.mode(
                "overwrite"
            ).parquet(f"{bad_dir}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    def start(ck):
        s = replay.stream().where(not_marker()).drop(END_MARKER)
        return s.writeStream.foreachBatch(write).option("checkpointLocation", ck).trigger(availableNow=True).start()

    run_restarted([replay], start, f"{job}/checkpoint", None)
    ok = spark.read.parquet(ok_dir).select("line_id", "channel", "user", "url", "ts_ms", F.lit(OK).alias("status"))
    bad = spark.read.parquet(bad_dir).select(
        "line_id", "channel", F.lit(None).cast("string").alias("user"), F.lit(None).cast("string").alias("url"),
        F.lit(None).cast("long").alias("ts_ms"), F.lit(REJECTED).alias("status"),
    )
    return ok.unionByName(bad)


def stream_union_all(spark: SparkSession, base: str) -> DataFrame:
    """The click table and clicks parsed from raw lines merged into one stream, duplicates kept.

    Both inputs declare event time; the merged stream's watermark is the
    minimum of the two, so its event-time progress follows the slower input.
    """
    job = job_folder(spark, "stream-union")
    table = Replay(spark, tables.clicks(spark, base), "received_at", f"{job}/table")
    raw = tables.raw_lines(spark, base).where(F.col("channel").isin(list(CLICK_LAYOUTS)))
    lines = Replay(spark, raw, "received_at", f"{job}/lines")
    out, delay = f"{job}/out", table.delay()

    def start(ck):
        a = table.stream().where(not_marker()).select("user", "url", "ts_ms")
        b = (
            parse_click_lines(lines.stream().where(not_marker()))
            .where(F.col("status") == OK)
            .select("user", "url", "ts_ms")
        )
        a = a.withColumn("event_ts", event_ts("ts_ms")).withWatermark("event_ts", delay)
        b = b.withColumn("event_ts", event_ts("ts_ms")).withWatermark("event_ts", delay)
        merged = a.unionByName(b).drop("event_ts")
        return merged.writeStream.format("parquet").option("checkpointLocation", ck).trigger(
            availableNow=True
        ).start(out)

    run_restarted([table, lines], start, f"{job}/checkpoint", None)
    return spark.read.schema("user string, url string, ts_ms bigint").parquet(out)


def _url_clicks(replay: Replay, delay: str) -> DataFrame:
    """URL clicks with event time and the disorder watermark; marker rows move the watermark, then go."""
    s = replay.stream().withColumn("event_ts", event_ts("ts_ms"))
    return watermarked(s, F.col("url").isNotNull() & F.col("ts_ms").isNotNull(), "event_ts", delay)


def _sliding_counts(s: DataFrame) -> DataFrame:
    return s.groupBy(F.window("event_ts", "10 seconds", "5 seconds"), "url").agg(F.count(F.lit(1)).alias("count"))


def stream_url_view_count(spark: SparkSession, base: str) -> DataFrame:
    """Page views per URL in sliding 10 s / 5 s windows, appended once each window closes."""
    job = job_folder(spark, "stream-url-views")
    replay = Replay(spark, tables.clicks(spark, base), "received_at", f"{job}/source")
    out, delay = f"{job}/out", replay.delay()

    def start(ck):
        counts = _sliding_counts(_url_clicks(replay, delay)).select(
            "url", "count",
            F.unix_millis(F.col("window.start")).alias("window_start"),
            F.unix_millis(F.col("window.end")).alias("window_end"),
        )
        return counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", ck).trigger(
            availableNow=True
        ).start(out)

    run_restarted([replay], start, f"{job}/checkpoint", [click_marker()])
    return spark.read.parquet(out)


def stream_top_urls_restart(spark: SparkSession, base: str) -> DataFrame:
    """Top two URLs per sliding 10 s / 5 s window of a stream.

    A window's counts are all released by the micro-batch that closes it, so
    that batch ranks them and no state beyond the counts is kept.
    """
    job = job_folder(spark, "stream-top-urls")
    replay = Replay(spark, tables.clicks(spark, base), "received_at", f"{job}/source")
    out, delay = f"{job}/out", replay.delay()

    def rank(counts: DataFrame, batch_id: int) -> None:
        best = Window.partitionBy("window").orderBy(F.desc("count"), "url")
        top = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= 2).select(
            F.unix_millis(F.col("window.start")).alias("window_start"),
            F.unix_millis(F.col("window.end")).alias("window_end"), "rank", "url", "count",
        )
        top.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    def start(ck):
        counts = _sliding_counts(_url_clicks(replay, delay))
        return counts.writeStream.foreachBatch(rank).option("checkpointLocation", ck).trigger(availableNow=True).start()

    run_restarted([replay], start, f"{job}/checkpoint", [click_marker()])
    return spark.read.parquet(out).drop("batch_id")


def stream_late_url_count(spark: SparkSession, base: str) -> DataFrame:
    """URL counts per 10 s window under a 2 s delay and 1 min of allowed lateness; too-late rows aside.

    Each micro-batch classifies its rows against the largest event time of
    all earlier rows: the batch's own running maximum (in arrival order) on
    top of the maxima stored by earlier batches under their batch ids. A
    replayed batch reads the same earlier maxima and rewrites the same
    outputs, so classification does not depend on batch boundaries.
    """
    job = job_folder(spark, "stream-late-urls")
    replay = Replay(spark, tables.clicks(spark, base), "received_at", f"{job}/source")
    maxima, counts, late = f"{job}/state/maxima", f"{job}/counts", f"{job}/late"

    def write(df: DataFrame, batch_id: int) -> None:
        rows = df.where(F.col("url").isNotNull() & F.col("ts_ms").isNotNull()).persist()
        try:
            try:
                prior = spark.read.parquet(maxima).where(F.col("batch_id") < batch_id).agg(F.max("max_ts")).first()[0]
            except AnalysisException:
                prior = None
            scanned = running_scan(
                rows, ["received_at", "click_id"], [Running("_m", "max", "ts_ms")],
                F.floor(micros("received_at") / F.lit(60_000_000)).cast("long"), inclusive=False,
            )
            seen = F.greatest(F.col("_m"), F.lit(prior).cast("long")) if prior is not None else F.col("_m")
            classified = (
                scanned.withColumn("watermark_ms", seen - F.lit(2_001))
                .withColumn("window_start", F.col("ts_ms") - F.pmod("ts_ms", F.lit(10_000)))
                .withColumn("window_end", F.col("window_start") + F.lit(10_000))
                .withColumn("lateness", lateness_class("watermark_ms", "window_end", 60_000))
                .persist()
            )
            classified.where(F.col("lateness") == "too_late").select(
                "click_id", "user", "url", "ts_ms", "window_start"
            ).write.mode("overwrite").parquet(f"{late}/batch_id={batch_id}")
            classified.where(F.col("lateness") != "too_late").groupBy("url", "window_start", "window_end").agg(
                F.count(F.lit(1)).alias("count")
            ).write.mode("overwrite").parquet(f"{counts}/batch_id={batch_id}")
            rows.agg(F.max("ts_ms").alias("max_ts")).write.mode("overwrite").parquet(f"{maxima}/batch_id={batch_id}")
            classified.unpersist()
        finally:
            rows.unpersist()

    def start(ck):
        s = replay.stream().where(not_marker()).drop(END_MARKER)
        return s.writeStream.foreachBatch(write).option("checkpointLocation", ck).trigger(availableNow=True).start()

    run_restarted([replay], start, f"{job}/checkpoint", None)
    return (
        spark.read.parquet(counts)
        .groupBy("url", "window_start", "window_end")
        .agg(F.sum("count").cast("long").alias("count"))
    )


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The too-late table written by ``stream_late_url_count`` under ``folder``."""
    return spark.read.parquet(f"{folder}/late").drop("batch_id")


def stream_payment_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """App and provider payment streams reconciled per order, each order reported once.

    After each micro-batch every later payment is newer than the watermark. So
    the earliest payment of a side is final once it is behind it, and has no
    partner if the tolerance has passed too. What was reported is remembered, so
    a retry is never taken for a new order.
    """
    job = job_folder(spark, "stream-reconcile")
    app = Replay(spark, tables.app_payments(spark, base), "ts_ms", f"{job}/app")
    prov = Replay(spark, tables.provider_payments(spark, base), "ts_ms", f"{job}/provider")
    out, tolerance = f"{job}/out", 5_000
    delays = {"app": int(app.delay().split()[0]), "provider": int(prov.delay().split()[0])}
    orders = CarriedTable(f"{job}/orders", "order_id string, app bigint, prov bigint, app_done boolean, prov_done boolean")
    clocks = CarriedTable(f"{job}/clocks", "side string, upto bigint")

    def settle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        is_app = F.col("side") == "app"
        upto = F.col("ts_ms") - F.when(is_app, delays["app"]).otherwise(delays["provider"])
        times = batch.select("side", upto.alias("upto")).unionByName(clocks.before(session, batch_id))
        times = times.groupBy("side").agg(F.max("upto").alias("upto")).checkpoint()
        # Two rows at most, one per stream.
        sides, passed = times.agg(F.count("upto"), F.min("upto")).first()
        new = batch.where(not_marker()).select(
            "order_id", F.when(is_app, F.col("ts_ms")).alias("app"), F.when(~is_app, F.col("ts_ms")).alias("prov"),
            F.lit(False).alias("app_done"), F.lit(False).alias("prov_done"),
        )
        # A reported side keeps its time, as all later payments are newer.
        state = new.unionByName(orders.before(session, batch_id)).groupBy("order_id").agg(
            F.min("app").alias("app"), F.min("prov").alias("prov"),
            F.max("app_done").alias("app_done"), F.max("prov_done").alias("prov_done"),
        )
        passed = F.lit(passed if sides == 2 else None).cast("long")

        def final(time: str) -> Column:
            return F.coalesce(F.col(time) <= passed, F.lit(False))

        close = F.coalesce(F.abs(F.col("app") - F.col("prov")) <= tolerance, F.lit(False))
        matched = final("app") & final("prov") & close & ~F.col("app_done") & ~F.col("prov_done")

        def alone(time: str, other: str) -> Column:
            """Final, and no payment of the other side can match any more."""
            return final(time) & ~F.col(f"{time}_done") & ~close & (final(other) | (F.col(time) + tolerance <= passed))

        state = state.withColumns({"matched": matched, "left": alone("app", "prov"), "right": alone("prov", "app")}).checkpoint()
        none = F.lit(None).cast("long")
        found = F.array(
            F.when(F.col("matched"), F.struct(F.lit("matched").alias("status"), F.col("app").alias("app_ts_ms"), F.col("prov").alias("provider_ts_ms"))),
            F.when(F.col("left"), F.struct(F.lit("left_only").alias("status"), F.col("app").alias("app_ts_ms"), none.alias("provider_ts_ms"))),
            F.when(F.col("right"), F.struct(F.lit("right_only").alias("status"), none.alias("app_ts_ms"), F.col("prov").alias("provider_ts_ms"))),
        )
        rows = state.select("order_id", F.explode(F.filter(found, lambda row: row.isNotNull())).alias("r")).select("order_id", "r.*")
        rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        orders.leave(state.select(
            "order_id", "app", "prov", (F.col("app_done") | F.col("matched") | F.col("left")).alias("app_done"),
            (F.col("prov_done") | F.col("matched") | F.col("right")).alias("prov_done"),
        ), batch_id)
        clocks.leave(times, batch_id)

    def start(ck):
        a = app.stream().select("order_id", F.lit("app").alias("side"), "ts_ms", END_MARKER)
        p = prov.stream().select("order_id", F.lit("provider").alias("side"), "ts_ms", END_MARKER)
        return a.unionByName(p).writeStream.foreachBatch(settle).option("checkpointLocation", ck).trigger(availableNow=True).start()

    marker = {"ts_ms": FAR_FUTURE_MS}
    run_restarted([app, prov], start, f"{job}/checkpoint", [marker, marker])
    return spark.read.parquet(out).drop("batch_id")


def stream_order_timeouts(spark: SparkSession, base: str) -> DataFrame:
    """Order creations matched to payments as they arrive, or timed out when 15 min of event time pass.

    After each micro-batch every later event is newer than the watermark. So a
    creation is settled once its payment or its deadline is behind it. The
    others, and payments that they or later creations may need, are carried on.
    """
    job = job_folder(spark, "stream-order-timeouts")
    replay = Replay(spark, tables.orders(spark, base), "received_at", f"{job}/source")
    out, delay = f"{job}/out", int(replay.delay().split()[0])
    event = "order_id string, user_id string, event_type string, ts_ms bigint, event_id bigint"
    waiting, clock = CarriedTable(f"{job}/waiting", event), CarriedTable(f"{job}/clock", "newest bigint")

    def settle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        times = batch.select(F.col("ts_ms").alias("newest")).unionByName(clock.before(session, batch_id))
        newest = times.agg(F.max("newest").alias("newest")).checkpoint()
        passed = F.lit((newest.first()[0] or 0) - delay)
        wanted = batch.where(not_marker() & F.col("event_type").isin("create", "pay"))
        events = wanted.select("order_id", "user_id", "event_type", "ts_ms", "event_id").unionByName(
            waiting.before(session, batch_id)
        ).checkpoint()
        creates = _patterns.with_payment(events).checkpoint()
        deadline = F.col("ts_ms") + _patterns.PAY_WITHIN_MS
        settled = F.least("_pay_ts", deadline) <= passed
        _patterns.outcomes(creates.where(settled)).write.mode("overwrite").partitionBy("status").parquet(
            f"{out}/batch_id={batch_id}"
        )
        pays = events.where((F.col("event_type") == "pay") & (deadline > passed))
        waiting.leave(creates.where(~settled).drop("_pay_ts").unionByName(pays), batch_id)
        clock.leave(newest, batch_id)

    def start(ck):
        return replay.stream().writeStream.foreachBatch(settle).option("checkpointLocation", ck).trigger(availableNow=True).start()

    run_restarted([replay], start, f"{job}/checkpoint", [{"ts_ms": FAR_FUTURE_MS, "received_at": FAR_FUTURE_TS}])
    columns = "order_id string, user_id string, create_ts_ms bigint, status string, pay_ts_ms bigint, deadline_ms bigint"
    return spark.read.schema(columns).parquet(out).select(
        "order_id", "user_id", "create_ts_ms", "status", "pay_ts_ms", "deadline_ms"
    )


def stream_login_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Per-user login state machine over the stream, alerting on third and later consecutive failures.

    A user's state is the length of the run of failures that they ended with.
    Within a micro-batch, runs are told by running counts, so a busy user's
    logins are spread over many tasks.
    """
    job = job_folder(spark, "stream-login-alerts")
    replay = Replay(spark, tables.logins(spark, base), "received_at", f"{job}/source")
    runs, out = CarriedTable(f"{job}/runs", "user_id string, before bigint"), f"{job}/out"

    def alert(batch: DataFrame, batch_id: int) -> None:
        known = runs.before(batch.sparkSession, batch_id)
        logins = batch.where(not_marker() & F.col("user_id").isNotNull())
        logins = logins.select("user_id", "login_id", "event_type", "ts_ms", "received_at").checkpoint()
        order, failed = ["received_at", "login_id"], F.col("event_type") == "fail"
        bucket = SizedBuckets(micros("received_at")).resolve(logins)
        rows = running_scan(logins, order, [Running("fails", "count", F.when(failed, 1))], bucket, ["user_id"])
        # The count at the last login that was no failure is where the run began.
        rows = running_scan(rows, order, [Running("base", "max", F.when(~failed, F.col("fails")))], bucket, ["user_id"])
        run = F.col("fails") - F.coalesce("base", -F.coalesce("before", F.lit(0)))
        rows = rows.join(known, "user_id", "left").withColumn("run", run).checkpoint()
        rows.where(failed & (F.col("run") >= 3)).select("user_id", "login_id", "ts_ms").write.mode("overwrite").parquet(
            f"{out}/batch_id={batch_id}"
        )
        last = rows.groupBy("user_id").agg(F.max(F.struct(*order, "run"))["run"].alias("before"))
        runs.leave(last.unionByName(known.join(last, "user_id", "left_anti")), batch_id)

    def start(ck):
        return replay.stream().writeStream.foreachBatch(alert).option("checkpointLocation", ck).trigger(availableNow=True).start()

    run_restarted([replay], start, f"{job}/checkpoint", None)
    return spark.read.parquet(out).drop("batch_id")


def stream_interval_join(spark: SparkSession, base: str) -> DataFrame:
    """Streaming interval join of order creations to the user's clicks from 5 s before to 10 s after.

    Both sides carry a watermark, so join state older than the bounds is
    dropped; clicks are keyed by (user, 15 s bucket) and each order probes
    the buckets its interval touches, so a busy user's state is not scanned
    whole for every probe.
    """
    job = job_folder(spark, "stream-interval-join")
    orders = Replay(spark, tables.orders(spark, base), "received_at", f"{job}/orders")
    clicks = Replay(spark, tables.clicks(spark, base), "received_at", f"{job}/clicks")
    out, delays = f"{job}/out", (orders.delay(), clicks.delay())

    def start(ck):
        creates = (F.col("event_type") == "create") & F.col("user_id").isNotNull()
        o = (
            watermarked(orders.stream().withColumn("order_ts", event_ts("ts_ms")), creates, "order_ts", delays[0])
            .select(F.col("user_id").alias("o_user"), "order_id", F.col("ts_ms").alias("order_ts_ms"), "order_ts")
            .withColumn("o_bucket", F.explode(F.sequence(
                F.floor((F.col("order_ts_ms") - 5_000) / 15_000).cast("long"),
                F.floor((F.col("order_ts_ms") + 10_000) / 15_000).cast("long"))))
        )
        timed = F.col("user").isNotNull() & F.col("ts_ms").isNotNull()
        c = (
            watermarked(clicks.stream().withColumn("click_ts", event_ts("ts_ms")), timed, "click_ts", delays[1])
            .select(F.col("user").alias("c_user"), "click_id", "url", F.col("ts_ms").alias("click_ts_ms"), "click_ts")
            .withColumn("c_bucket", F.floor(F.col("click_ts_ms") / 15_000).cast("long"))
        )
        cond = (
            (F.col("o_user") == F.col("c_user")) & (F.col("o_bucket") == F.col("c_bucket"))
            & (F.col("click_ts") >= F.col("order_ts") - F.expr("INTERVAL 5 SECONDS"))
            & (F.col("click_ts") <= F.col("order_ts") + F.expr("INTERVAL 10 SECONDS"))
        )
        joined = o.join(c, cond, "inner").select(
            F.col("o_user").alias("user"), "order_id", "order_ts_ms", "click_id", "url", "click_ts_ms"
        )
        return joined.writeStream.format("parquet").outputMode("append").option("checkpointLocation", ck).trigger(
            availableNow=True
        ).start(out)

    marker = {"ts_ms": FAR_FUTURE_MS, "received_at": FAR_FUTURE_TS}
    run_restarted([orders, clicks], start, f"{job}/checkpoint", [marker, marker])
    return spark.read.parquet(out)


def stream_running_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Running word counts over the notes stream, upserted into a table after each trigger.

    Each trigger writes the words whose counts changed under its batch id;
    the table's current state is each word's row from the latest batch.
    """
    job = job_folder(spark, "stream-word-count")
    notes = tables.raw_lines(spark, base).where(F.col("channel") == "notes")
    replay = Replay(spark, notes, "received_at", f"{job}/source")
    updates = f"{job}/updates"

    def start(ck):
        words = replay.stream().where(not_marker()).select(F.explode(space_tokens("line")).alias("word"))
        counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        return counts.writeStream.outputMode("update").foreachBatch(_batch_writer(updates)).option(
            "checkpointLocation", ck
        ).trigger(availableNow=True).start()

    run_restarted([replay], start, f"{job}/checkpoint", None)
    return current_upserted(spark.read.parquet(updates), "word")


def current_upserted(versions: DataFrame, key: str) -> DataFrame:
    """The latest version of each key from batch-versioned upserts."""
    latest = versions.groupBy(key).agg(F.max_by(F.struct(*[c for c in versions.columns if c not in (key, "batch_id")]), "batch_id").alias("_v"))
    return latest.select(key, "_v.*")


def stream_action_rule_match(spark: SparkSession, base: str) -> DataFrame:
    """User actions matched against the rule in force, with the previous action per user kept in state.

    Every micro-batch reads the rules again, so a rule added during the run
    applies from the next micro-batch on, without a restart. A repeated
    micro-batch replaces its own output.
    """
    job = job_folder(spark, "stream-rule-match")
    replay = Replay(spark, tables.user_actions(spark, base), "ts_ms", f"{job}/source")
    out = f"{job}/out"

    def match(actions: DataFrame, batch_id: int) -> None:
        rules = validity_ranges(tables.action_rules(actions.sparkSession, base), "effective_from_ms", "rule_id")
        cond = (
            (actions["prev_action"] == rules["action1"]) & (actions["action"] == rules["action2"])
            & (actions["ts_ms"] >= rules["effective_from_ms"])
            & (rules["_valid_until"].isNull() | (actions["ts_ms"] < rules["_valid_until"]))
        )
        matched = actions.join(rules, cond).select("user_id", "action_id", "ts_ms", "rule_id", "action1", "action2")
        matched.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    def start(ck):
        s = replay.stream().where(not_marker()).select("user_id", "action_id", "ts_ms", "action")
        with_prev = s.groupBy("user_id").applyInPandasWithState(
            stateful.previous_actions,
            "user_id string, action_id bigint, ts_ms bigint, action string, prev_action string",
            "action string",
            "append",
            "NoTimeout",
        ).where(F.col("prev_action").isNotNull())
        return with_prev.writeStream.foreachBatch(match).option("checkpointLocation", ck).trigger(availableNow=True).start()

    run_restarted([replay], start, f"{job}/checkpoint", None)
    return spark.read.parquet(out).drop("batch_id")


def stream_early_firing_url_count(spark: SparkSession, base: str) -> DataFrame:
    """Running views per URL in a 10 s window, reported as event time passes each second and the window's end.

    One group for each URL and window counts the clicks up to every tick. The
    watermark closes it with its window, and its ticks are reported then, each
    once. The input comes in parts of a fixed size, so a micro-batch and what
    it keeps open don't grow with the whole input.
    """
    job = job_folder(spark, "stream-early-firing")
    replay = Replay(spark, tables.clicks(spark, base), "received_at", f"{job}/source", EARLY_FIRING_ROWS)
    out, delay = f"{job}/out", replay.delay()
    offsets = [*range(0, 10_000, 1_000), 9_999]

    def start(ck):
        s = watermarked(replay.stream().withColumn("event_ts", event_ts("ts_ms")), F.col("url").isNotNull() & F.col("ts_ms").isNotNull(), "event_ts", delay)
        into = F.col("ts_ms") - tumbling_start("ts_ms", 10_000)
        seen = [F.count_if(into <= offset).alias(f"upto_{offset}") for offset in offsets]
        counts = s.groupBy(F.window("event_ts", "10 seconds"), "url").agg(*seen)
        window_start = F.unix_millis(F.col("window.start"))
        ticks = F.array(*[F.struct((window_start + offset).alias("tick_ms"), F.col(f"upto_{offset}").alias("count")) for offset in offsets])
        reports = counts.select(
            "url", window_start.alias("window_start"), F.unix_millis(F.col("window.end")).alias("window_end"), F.inline(ticks)
        ).where(F.col("count") > 0)
        return reports.writeStream.format("parquet").outputMode("append").option("checkpointLocation", ck).trigger(
            availableNow=True
        ).start(out)

    run_restarted([replay], start, f"{job}/checkpoint", [click_marker()])
    return spark.read.parquet(out)


def stream_window_uv(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct users per 10 s window, appended as windows close.

    One aggregation keeps each user of an open window once; a second one
    counts what the first releases when the window closes. No state holds the
    users of a window as one value.
    """
    job = job_folder(spark, "stream-window-uv")
    replay = Replay(spark, tables.clicks(spark, base), "received_at", f"{job}/source")
    out, delay = f"{job}/out", replay.delay()

    def start(ck):
        timed = F.col("user").isNotNull() & F.col("ts_ms").isNotNull()
        s = watermarked(replay.stream().withColumn("event_ts", event_ts("ts_ms")), timed, "event_ts", delay)
        users = s.groupBy(F.window("event_ts", "10 seconds"), "user").agg(F.count(F.lit(1)).alias("views"))
        counts = users.groupBy(F.window(F.window_time("window"), "10 seconds")).agg(F.count(F.lit(1)).alias("uv")).select(
            F.unix_millis(F.col("window.start")).alias("window_start"), F.unix_millis(F.col("window.end")).alias("window_end"), "uv"
        )
        return counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", ck).trigger(
            availableNow=True
        ).start(out)

    run_restarted([replay], start, f"{job}/checkpoint", [click_marker()])
    return spark.read.parquet(out)


def stream_history_join(spark: SparkSession, base: str, retention: str = "365 days") -> DataFrame:
    """Successful logins joined with all order events of the same user, whichever comes first.

    A row waits for partners until the other stream is ``retention`` further
    on; then it leaves the state. Pairs that arrive further apart are not made.
    """
    job = job_folder(spark, "stream-history-join")
    logins = Replay(spark, tables.logins(spark, base), "received_at", f"{job}/logins")
    orders = Replay(spark, tables.orders(spark, base), "received_at", f"{job}/orders")
    out = f"{job}/out"

    def start(ck):
        good = (F.col("event_type") == "success") & F.col("user_id").isNotNull()
        left = watermarked(logins.stream().withColumn("login_at", F.col("received_at")), good, "login_at", "0 seconds").select(
            "user_id", "login_id", F.col("ts_ms").alias("login_ts_ms"), "login_at"
        )
        right = watermarked(orders.stream().withColumn("order_at", F.col("received_at")), F.col("user_id").isNotNull(), "order_at", "0 seconds").select(
            F.col("user_id").alias("order_user"), "event_id", "order_id", F.col("event_type").alias("order_event_type"),
            F.col("ts_ms").alias("order_ts_ms"), "order_at",
        )
        kept = F.expr(f"INTERVAL {retention}")
        near = (F.col("login_at") >= F.col("order_at") - kept) & (F.col("login_at") <= F.col("order_at") + kept)
        pairs = left.join(right, (F.col("user_id") == F.col("order_user")) & near).drop("order_user", "login_at", "order_at")
        return pairs.writeStream.format("parquet").outputMode("append").option("checkpointLocation", ck).trigger(
            availableNow=True
        ).start(out)

    run_restarted([logins, orders], start, f"{job}/checkpoint", None)
    return spark.read.parquet(out)


# What each streaming job must leave in its sink: the batch result of the same job.
EVENT_STREAM_SCAN_SQL = "SELECT click_id, user, url, ts_ms, received_at FROM click_events"
STREAM_CLICK_INGEST_SQL = _ingest.CLICK_LINES_INGEST_SQL
STREAM_URL_VIEW_COUNT_SQL = _windows.URL_VIEW_COUNT_SLIDING_SQL
STREAM_TOP_URLS_RESTART_SQL = _windows.TOP_URLS_PER_WINDOW_SQL
STREAM_LATE_URL_COUNT_SQL = f"""
SELECT url, window_start, window_end, max(count) AS count
FROM ({_lateness.LATE_URL_COUNT_ALLOWED_LATENESS_SQL}) GROUP BY url, window_start, window_end
"""
STREAM_PAYMENT_RECONCILE_SQL = _joins.PAYMENT_RECONCILE_SQL
STREAM_ORDER_TIMEOUTS_SQL = _patterns.ORDER_TIMEOUT_DETECT_SQL
STREAM_LOGIN_ALERTS_SQL = _patterns.LOGIN_FAIL_STATE_MACHINE_SQL
STREAM_INTERVAL_JOIN_SQL = _joins.ORDER_CLICK_INTERVAL_JOIN_SQL
STREAM_RUNNING_WORD_COUNT_SQL = _text.WORD_COUNT_BATCH_SQL
STREAM_ACTION_RULE_MATCH_SQL = _joins.ACTION_RULE_MATCH_SQL
STREAM_UNION_ALL_SQL = _ingest.UNION_ALL_SQL
STREAM_EARLY_FIRING_URL_COUNT_SQL = _windows.EARLY_FIRING_URL_COUNT_SQL
STREAM_WINDOW_UV_SQL = _windows.WINDOW_UV_SQL
STREAM_HISTORY_JOIN_SQL = _joins.HISTORY_JOIN_SQL
