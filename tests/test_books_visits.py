import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from eventlens.operators.joins import asof_join, within_ranges
from eventlens.operators.links import connected
from eventlens.plans import attacks, history, visits
from eventlens.sources import tables
from tests.oracle import assert_same_multiset, duck, rows_of_spark, rows_of_sql


def test_history_withstands_repeated_and_unordered_loads(spark, tmp_path):
    def at(day, hour=12):
        return dt.datetime(2026, 6, day, hour)

    def ms(day):
        return int(at(day).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

    rows = [
        (1, "a", "/x", ms(1), at(1)), (1, "a", "/x", ms(1), at(1)),  # a copy
        (2, "b", None, ms(1), at(3)),  # two days late
        (3, "b", "/y", None, at(2)), (4, None, "/z", ms(2), at(2)),
    ]
    clicks = spark.createDataFrame(rows, tables.CLICK_EVENTS)
    for day in (3, 1, 2, 1, 3):
        history.load_arrival_day(clicks, dt.date(2026, 6, day), str(tmp_path))
    found = history.read_history(spark, str(tmp_path)).orderBy("click_id").collect()
    assert [(r.click_id, r.event_day.day) for r in found] == [(1, 1), (2, 1), (4, 2)]
    assert [r.click_id for r in history.read_quarantine(spark, str(tmp_path)).collect()] == [3]


def test_visits_join_across_buckets(spark):
    minute = 60_000
    times = [0, 20, 50, 80, 111, 111, 300]  # a pause of exactly 30 minutes doesn't end a visit
    clicks = spark.createDataFrame([("u", i, f"/{t}", t * minute) for i, t in enumerate(times)],
                                   "user string, click_id long, url string, ts_ms long")
    found = visits.visits(clicks.union(clicks.limit(2))).orderBy("first").collect()
    assert [(r.first.ts_ms // minute, r.last.url, r.views) for r in found] == [(0, "/80", 4), (111, "/111", 2), (300, "/300", 1)]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
def test_history_is_the_same_in_every_time_zone(spark, sf001, zone):
    want = rows_of_sql(duck(sf001), history.CLICK_HISTORY_LOAD_SQL)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = rows_of_spark(history.click_history_load(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_multiset(got, want, zone)


def test_connected_joins_chains_stars_and_repeated_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(i, 7) for i in range(8, 40)]
    rows = chain + star + [(5, 5), (7, 8), (8, 7), (-3, 2**62), (1, None)]
    found = {r.id: r.group for r in connected(spark.createDataFrame(rows, "x long, y long")).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)} | {-3: -3, 2**62: -3}
    assert found == want
    assert connected(spark.createDataFrame([], "x long, y long")).count() == 0


def test_long_chains_are_planned_in_time(spark):
    links = spark.range(20_000).select("id", (F.col("id") + 1).alias("next"))
    began = time.monotonic()
    assert connected(links).agg(F.count("id"), F.max("group")).first() == (20_001, 0)
    assert time.monotonic() - began < 120


def test_asof_join_takes_the_last_row(spark):
    offers = [("u", t, f"{t}{c}") for t in (10, 20, 20, 90) for c in "ab"] + [("v", 50, "v")]
    asks = [("u", t, n) for n, t in enumerate((5, 10, 19, 20, 21, 90, 95, 95))] + [("w", 50, 99)]
    left = spark.createDataFrame(asks, "user string, ts long, n long")
    got = asof_join(left, spark.createDataFrame(offers, "user string, ts long, tag string"), "user", "ts", "tag")
    assert got.columns == ["user", "ts", "n", "tag"]
    want = {n: max(((t, tag) for u, t, tag in offers if u == user and t <= ts), default=(0, None))[1] for user, ts, n in asks}
    assert {r.n: r.tag for r in got.collect()} == want


def test_ranges_of_any_length_find_their_points(spark):
    ends = [(k, s, s + length) for k in "uv" for s in (-5, 0, 59_999, 700_000) for length in (0, 1, 60_000, 60_001, 9_000_000)]
    times = [(k, t) for k in "uw" for t in (-6, -5, 0, 59_999, 60_000, 119_999, 120_001, 700_000, 760_001, 9_699_999, 9_700_001)]
    ranges, points = spark.createDataFrame(ends, "k string, a long, b long"), spark.createDataFrame(times, "k string, t long")
    got = within_ranges(points, ranges, "k", "t", "a", "b", 9_000_000).collect()
    want = [(k, t, a, b) for k, t in times for other, a, b in ends if k == other and a <= t <= b]
    assert sorted((r.k, r.t, r.a, r.b) for r in got) == sorted(want)


def test_campaigns_chain_over_accounts_and_addresses(spark):
    minute = 60_000
    rows = [  # made up for the test: who, from where, outcome, minute
        ("a", "x", "fail", 0), ("b", "x", "fail", 10), ("b", "y", "fail", 20), ("c", "y", "fail", 30),  # ten minutes apart
        ("c", "x", "success", 40), ("a", "y", "success", 41), ("b", "x", "success", -1),  # in time, too late, too early
        ("a", "q", "success", 20),  # an address outside the campaign
        ("a", "x", "fail", 50), ("a", "x", "fail", 51),  # only two
        ("d", None, "fail", 5), (None, "x", "fail", 5),
    ]
    logins = spark.createDataFrame(
        [(n, who, ip, kind, t * minute, dt.datetime(2026, 6, 1)) for n, (who, ip, kind, t) in enumerate(rows)], tables.LOGIN_EVENTS
    )
    found = [tuple(r) for r in attacks.campaigns(logins.union(logins)).collect()]
    assert found == [(0, 0, 30 * minute, 4, 3, 2, 1)]
    assert attacks.campaigns(logins.limit(0)).count() == 0
