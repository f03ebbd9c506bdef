"""Streaming jobs replayed with a stop and restart must leave exactly the batch result."""

import pytest

from eventlens.plans import live, streams
from eventlens.streaming.carried import CarriedTable
from tests.oracle import assert_same_multiset, duck, rows_of_spark, rows_of_sql

CASES = [
    (streams.event_stream_scan, streams.EVENT_STREAM_SCAN_SQL),
    (streams.stream_click_ingest, streams.STREAM_CLICK_INGEST_SQL),
    (streams.stream_url_view_count, streams.STREAM_URL_VIEW_COUNT_SQL),
    (streams.stream_top_urls_restart, streams.STREAM_TOP_URLS_RESTART_SQL),
    (streams.stream_late_url_count, streams.STREAM_LATE_URL_COUNT_SQL),
    (streams.stream_payment_reconcile, streams.STREAM_PAYMENT_RECONCILE_SQL),
    (streams.stream_order_timeouts, streams.STREAM_ORDER_TIMEOUTS_SQL),
    (streams.stream_login_alerts, streams.STREAM_LOGIN_ALERTS_SQL),
    (streams.stream_interval_join, streams.STREAM_INTERVAL_JOIN_SQL),
    (streams.stream_running_word_count, streams.STREAM_RUNNING_WORD_COUNT_SQL),
    (streams.stream_action_rule_match, streams.STREAM_ACTION_RULE_MATCH_SQL),
    (streams.stream_union_all, streams.STREAM_UNION_ALL_SQL),
    (streams.stream_early_firing_url_count, streams.STREAM_EARLY_FIRING_URL_COUNT_SQL),
    (streams.stream_window_uv, streams.STREAM_WINDOW_UV_SQL),
    (streams.stream_history_join, streams.STREAM_HISTORY_JOIN_SQL),
    (live.stream_reopening_window_count, live.STREAM_REOPENING_WINDOW_COUNT_SQL),
    (live.stream_running_leader, live.STREAM_RUNNING_LEADER_SQL),
    (live.stream_order_login_screen, live.STREAM_ORDER_LOGIN_SCREEN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, odd, job, sql):
    got = rows_of_spark(job(spark, odd))
    want = rows_of_sql(duck(odd), sql)
    assert want
    assert_same_multiset(got, want, job.__name__)


def test_late_side_and_retry_are_reported_once():
    import pandas as pd

    from eventlens.streaming.stateful import reconcile_orders

    class State:
        """Stands in for one order's state."""

        exists, hasTimedOut, get, timeout = False, False, None, None

        def update(self, value):
            self.exists, self.get = True, value

        def setTimeoutTimestamp(self, at):
            self.timeout = at

        def getCurrentWatermarkMs(self):
            return 0

    state, run, hour = State(), reconcile_orders(5_000), 3_600_000

    def step(*rows):
        state.hasTimedOut = not rows
        batches = iter([pd.DataFrame(rows, columns=["side", "ts_ms"])])
        return [s for out in run(("o",), batches, state) for s in out["status"]]

    assert step(("app", 8 * hour)) == [] and step() == ["left_only"]
    state.timeout = None
    assert step(("app", 58 * hour)) == [] and state.timeout is None
    assert step(("provider", 26 * hour)) == [] and step() == ["right_only"]


@pytest.mark.parametrize("job,sql", [
    (live.stream_reopening_window_count, live.STREAM_REOPENING_WINDOW_COUNT_SQL),
    (live.stream_running_leader, live.STREAM_RUNNING_LEADER_SQL),
    (live.stream_order_login_screen, live.STREAM_ORDER_LOGIN_SCREEN_SQL),
], ids=["reopening", "leader", "screen"])
def test_cutting_the_input_otherwise_changes_nothing(spark, odd, job, sql):
    rows = spark.read.parquet(f"{odd}/order_events.parquet" if "screen" in job.__name__ else f"{odd}/click_events.parquet").count()
    assert_same_multiset(rows_of_spark(job(spark, odd, rows_per_group=rows // 5)), rows_of_sql(duck(odd), sql), job.__name__)


def test_early_firing_takes_its_input_in_parts(spark, odd, monkeypatch):
    delivered, deliver = [], streams.Replay.deliver
    monkeypatch.setattr(streams.Replay, "deliver", lambda replay, number: delivered.append(number) or deliver(replay, number))
    monkeypatch.setattr(streams, "EARLY_FIRING_ROWS", spark.read.parquet(f"{odd}/click_events.parquet").count() // 5)
    got = rows_of_spark(streams.stream_early_firing_url_count(spark, odd))
    assert_same_multiset(got, rows_of_sql(duck(odd), streams.STREAM_EARLY_FIRING_URL_COUNT_SQL))
    assert len(delivered) >= 5


def test_a_repeated_batch_finds_the_same_carried_state(spark, tmp_path):
    table = CarriedTable(str(tmp_path), "n bigint")
    for batch in range(4):
        for _ in range(2):  # the second time as after a failure
            before = table.before(spark, batch)
            table.leave(before.unionByName(spark.createDataFrame([(batch,)], "n bigint")), batch)
    assert sorted(r.n for r in table.before(spark, 4).collect()) == [0, 1, 2, 3]
    assert sorted(p.name for p in tmp_path.iterdir()) == ["2", "3"]


def test_followups_wait_for_real_time_and_survive_a_restart(spark, odd):
    got = live.stream_processing_time_followup(spark, odd, delay_ms=3_000).collect()
    want = [r.click_id for r in spark.read.parquet(f"{odd}/click_events.parquet").select("click_id").collect()]
    assert sorted(r.click_id for r in got) == sorted(want)
    assert all(r.due_ms == r.arrived_ms + 3_000 <= r.fired_ms for r in got)
    assert len({(r.due_ms, r.fired_ms) for r in got}) == len({r.due_ms for r in got}) > 1


def test_waiting_rows_leave_the_join_after_their_retention(spark, odd):
    whole = streams.stream_history_join(spark, odd).count()
    assert 0 < streams.stream_history_join(spark, odd, retention="1 hour").count() < whole


@pytest.mark.parametrize("job", [streams.stream_order_timeouts, streams.stream_payment_reconcile, streams.stream_login_alerts], ids=lambda job: job.__name__)
def test_keys_are_not_handed_to_python_one_by_one(spark, odd, monkeypatch, job):
    def per_key(*_args, **_kwargs):
        raise AssertionError("one Python call for each key")

    monkeypatch.setattr(type(spark.range(1).groupBy("id")), "applyInPandasWithState", per_key)
    assert job(spark, odd).count()
