from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventlens.operators import scan
from eventlens.operators.periods import period_reports
from eventlens.operators.scan import SizedBuckets
from eventlens.plans import running as plans
from tests.oracle import assert_same_multiset, duck, rows_of_spark, rows_of_sql

CASES = [
    (plans.running_sum, plans.RUNNING_SUM_SQL),
    (plans.running_min_max, plans.RUNNING_MIN_MAX_SQL),
    (plans.running_min_max_by, plans.RUNNING_MIN_MAX_BY_SQL),
    (plans.running_count, plans.RUNNING_COUNT_SQL),
    (plans.running_leader, plans.RUNNING_LEADER_SQL),
    (plans.every_nth_average_ts, plans.EVERY_NTH_AVERAGE_TS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, base))
    want = rows_of_sql(duck(base), sql)
    assert want
    assert_same_multiset(got, want, job.__name__)


def periodic_brute_force(rows, period):
    by_user = defaultdict(list)
    for user, ts in rows:
        by_user[user].append(ts)
    out = []
    for user, times in by_user.items():
        times.sort()
        i = 0
        while i < len(times):
            report = times[i] + period
            while i < len(times) and times[i] <= report:
                i += 1
            out.append((user, report, i))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_periodic_pv_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    rows = duck(base).execute(
        "SELECT user, ts_ms FROM click_events WHERE user IS NOT NULL AND ts_ms IS NOT NULL"
    ).fetchall()
    want = periodic_brute_force(rows, plans.PERIOD_MS)
    assert_same_multiset(rows_of_spark(plans.periodic_pv(spark, base)), want, "periodic_pv")


def test_periodic_pv_example(spark):
    df = spark.createDataFrame([("u", t) for t in (1000, 5000, 11000, 12000, 40000)], "user string, ts_ms long")
    got = period_reports(df, "user", "ts_ms", 10_000)
    assert sorted(tuple(r) for r in got.collect()) == [("u", 11000, 3), ("u", 22000, 4), ("u", 50000, 5)]
    assert period_reports(df.limit(0), "user", "ts_ms", 10_000).collect() == []


@pytest.mark.parametrize("buckets", [1, 7, 300])
def test_periods_chain_across_buckets_and_batches(spark, buckets):
    # Buckets longer and shorter than a period, gaps, negative times, and tiny Arrow batches.
    rows = [(f"u{i % 7}", (i * 7919) % 100_000 - 20_000) for i in range(3000)]
    rows += [("busy", t) for t in range(0, 60_000, 37)] + [("rare", 5), ("rare", 5), ("rare", 79_000)]
    df = spark.createDataFrame(rows, "user string, ts_ms long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    try:
        found = period_reports(df, "user", "ts_ms", 1000, SizedBuckets(F.col("ts_ms"), min_buckets=buckets)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_same_multiset([tuple(r) for r in found], periodic_brute_force(rows, 1000), "periods")


def test_one_wrong_clock_leaves_buckets_small(spark):
    century = 100 * 365 * 86_400_000
    rows = spark.range(40_000).select((F.col("id") * 6_480).alias("t")).union(spark.sql(f"SELECT {century}L"))
    number = SizedBuckets(F.col("t"), min_buckets=16).resolve(rows)
    sizes = rows.groupBy(number.alias("b")).count().collect()
    assert max(r["count"] for r in sizes) <= 2 * 40_000 / 16
    ordered = [r.b for r in rows.select("t", number.alias("b")).orderBy("t").collect()]
    assert ordered == sorted(ordered)


def test_more_rows_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(scan, "TASK_ROWS", 50)
    rows = spark.range(2_000).selectExpr("id", "id % 7 AS user")
    counted = scan.running_scan(rows, ["id"], [scan.Running("n", "count")], scan.SizedBuckets(rows["id"]), keys=["user"])
    assert counted.rdd.getNumPartitions() == 40
    assert all(r.n == r.id // 7 + 1 for r in counted.collect())


def test_more_rows_take_more_tasks_over_all_users(spark, monkeypatch):
    monkeypatch.setattr(scan, "TASK_ROWS", 50)
    rows = spark.range(2_000).select("id")
    largest = scan.running_scan(rows, ["id"], [scan.Running("n", "max", "id")], scan.SizedBuckets(rows["id"]))
    assert largest.rdd.getNumPartitions() == 40
    assert all(r.n == r.id for r in largest.collect())


def test_tasks_get_about_equal_shares_over_all_users(spark, monkeypatch):
    monkeypatch.setattr(scan, "TASK_ROWS", 200)
    rows = spark.range(8_000).select("id")
    largest = scan.running_scan(rows, ["id"], [scan.Running("n", "max", "id")], scan.SizedBuckets(rows["id"]))
    shares = largest.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in shares) < 500
