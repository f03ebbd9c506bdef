import pytest
from pyspark.sql import functions as F

from eventlens.operators import joins as J
from eventlens.operators.patterns import consecutive_hits
from eventlens.operators.scan import SizedBuckets
from eventlens.plans import joins, patterns
from tests.oracle import assert_same_multiset, duck, rows_of_spark, rows_of_sql

CASES = [
    (joins.order_click_interval_join, joins.ORDER_CLICK_INTERVAL_JOIN_SQL),
    (joins.window_join, joins.WINDOW_JOIN_SQL),
    (joins.window_cogroup, joins.WINDOW_COGROUP_SQL),
    (joins.history_join, joins.HISTORY_JOIN_SQL),
    (joins.payment_reconcile, joins.PAYMENT_RECONCILE_SQL),
    (joins.action_rule_match, joins.ACTION_RULE_MATCH_SQL),
    (patterns.login_fail_strict_sequence, patterns.LOGIN_FAIL_STRICT_SEQUENCE_SQL),
    (patterns.login_fail_repeats, patterns.LOGIN_FAIL_REPEATS_SQL),
    (patterns.login_fail_state_machine, patterns.LOGIN_FAIL_STATE_MACHINE_SQL),
    (patterns.order_timeout_detect, patterns.ORDER_TIMEOUT_DETECT_SQL),
    (patterns.order_pay_matches, patterns.ORDER_PAY_MATCHES_SQL),
    (patterns.order_timeouts, patterns.ORDER_TIMEOUTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, base))
    want = rows_of_sql(duck(base), sql)
    assert want
    assert_same_multiset(got, want, job.__name__)


def test_pairs_of_a_busy_key_are_dealt_over_tasks(spark):
    rows = [("busy", i) for i in range(300)] + [("rare", 1), ("rare", 1), (None, 2), ("alone", 3)]
    left = spark.createDataFrame(rows, "user string, a long")
    right = spark.createDataFrame([r for r in rows if r[0] != "alone"], "user string, b long")
    got = J.key_pairs(left, right, "user", block_rows=20).withColumn("task", F.spark_partition_id()).collect()
    want = [(u, a, b) for u, a in rows for v, b in rows if u is not None and u == v != "alone"]
    assert sorted((r.user, r.a, r.b) for r in got) == sorted(want)
    tasks = [r.task for r in got if r.user == "busy"]
    assert max(tasks.count(t) for t in set(tasks)) < len(tasks) / 2


def test_interval_join_fixture(spark):
    orders = spark.createDataFrame(
        [("Mary", "o1", 5000), ("Alice", "o2", 5000), ("Bob", "o3", 20000), ("Alice", "o4", 20000), ("Cary", "o5", 51000)],
        "user string, order_id string, order_ts long",
    )
    clicks = spark.createDataFrame(
        [("Bob", 2000), ("Alice", 3000), ("Alice", 3500), ("Bob", 2500), ("Alice", 36000), ("Bob", 30000),
         ("Bob", 23000), ("Bob", 33000)],
        "user string, click_ts long",
    )
    got = sorted(
        (r["user"], r["order_ts"], r["click_ts"])
        for r in J.interval_join(orders, clicks, "user", "order_ts", "click_ts", -5000, 10000).collect()
    )
    assert got == [("Alice", 5000, 3000), ("Alice", 5000, 3500), ("Bob", 20000, 23000), ("Bob", 20000, 30000)]


def test_window_join_and_cogroup_fixture(spark):
    left = spark.createDataFrame([(k, t) for k in "ab" for t in (1000, 2000)], "key string, lt long")
    right = spark.createDataFrame([(k, t) for k in "ab" for t in (3000, 4000)], "key string, rt long")
    assert J.window_join(left, right, "key", "lt", "rt", 5000).count() == 8
    co = sorted(tuple(r) for r in J.window_cogroup(left, right, "key", "lt", "rt", 5000, "l", "r").collect())
    assert co == [("a", 0, 5000, [1000, 2000], [3000, 4000]), ("b", 0, 5000, [1000, 2000], [3000, 4000])]


def test_reconcile_fixture(spark):
    app = spark.createDataFrame([("order-0", 6500), ("order-1", 1000), ("order-2", 2000)], "order_id string, ts long")
    prov = spark.createDataFrame([("order-0", 7000), ("order-1", 6600), ("order-3", 4000)], "order_id string, ts long")
    got = sorted(tuple(r) for r in J.reconcile(app, prov, "order_id", "ts", "ts", 5000, "a", "p").collect())
    assert got == [
        ("order-0", "matched", 6500, 7000),
        ("order-1", "left_only", 1000, None), ("order-1", "right_only", None, 6600),
        ("order-2", "left_only", 2000, None), ("order-3", "right_only", None, 4000),
    ]


def test_fail_runs_fixture(spark):
    rows = [("user_1", t, "fail") for t in (2000, 3000, 5000, 7500)] + [
        ("user_2", 4000, "fail"), ("user_2", 6000, "success"), ("user_2", 7000, "fail"), ("user_2", 8000, "fail")]
    df = spark.createDataFrame(rows, "user_id string, ts long, event_type string")
    got = consecutive_hits(df, "user_id", ["ts"], F.col("event_type") == "fail", F.floor(F.col("ts") / 3000), 3, ["ts"])
    assert sorted((r["user_id"], r["ts_1"], r["ts_2"], r["ts_3"]) for r in got.collect()) == [
        ("user_1", 2000, 3000, 5000), ("user_1", 3000, 5000, 7500)]


def test_order_timeout_fixture(spark, tmp_path):
    rows = [
        (1, "user_1", "order_1", "create", 1000), (2, "user_1", "order_1", "modify", 10000),
        (3, "user_1", "order_1", "pay", 60000), (4, "user_2", "order_2", "create", 2000),
        (5, "user_2", "order_3", "create", 600000), (6, "user_2", "order_3", "pay", 1200000),
        (7, "u", "order_4", "create", 0), (8, "u", "order_4", "pay", 900000),
    ]
    df = spark.createDataFrame(rows, "event_id long, user_id string, order_id string, event_type string, ts_ms long")
    df = df.withColumn("received_at", F.current_timestamp())
    path = str(tmp_path / "order_events.parquet")
    df.write.parquet(path)
    got = sorted((r["order_id"], r["status"], r["deadline_ms"]) for r in patterns.order_timeout_detect(spark, str(tmp_path)).collect())
    assert got == [("order_1", "matched", 901000), ("order_2", "timed_out", 902000),
                   ("order_3", "matched", 1500000), ("order_4", "timed_out", 900000)]


def test_rules_fixture(spark):
    actions = spark.createDataFrame(
        [("Alice", 1, "login", 10), ("Alice", 2, "pay", 20), ("Bob", 3, "login", 30), ("Bob", 4, "buy", 40),
         ("Alice", 5, "login", 50), ("Alice", 6, "pay", 60), ("Bob", 7, "login", 70), ("Bob", 8, "buy", 80)],
        "user_id string, action_id long, action string, ts_ms long",
    )
    rules = spark.createDataFrame([(1, "login", "pay", 0), (2, "login", "buy", 45)],
                                  "rule_id long, action1 string, action2 string, effective_from_ms long")
    prev = joins.previous_action(actions, SizedBuckets(F.col("ts_ms"), min_buckets=4))
    got = J.match_rules_in_force(prev.where("prev_action is not null"), rules, "ts_ms", "effective_from_ms",
                                 ("prev_action", "action"), ("action1", "action2"), "rule_id")
    assert sorted((r["user_id"], r["action_id"], r["rule_id"]) for r in got.collect()) == [
        ("Alice", 2, 1), ("Bob", 8, 2)]
