import pytest
from pyspark.sql import functions as F

from eventlens.operators import scan
from eventlens.operators import windows as W
from eventlens.plans import windows as plans
from tests.oracle import assert_same_multiset, duck, rows_of_spark, rows_of_sql

CASES = [
    (plans.url_view_count_sliding, plans.URL_VIEW_COUNT_SLIDING_SQL),
    (plans.top_urls_per_window, plans.TOP_URLS_PER_WINDOW_SQL),
    (plans.user_pv_tumbling, plans.USER_PV_TUMBLING_SQL),
    (plans.user_window_count, plans.USER_WINDOW_COUNT_SQL),
    (plans.window_uv, plans.WINDOW_UV_SQL),
    (plans.sliding_pv_per_uv, plans.SLIDING_PV_PER_UV_SQL),
    (plans.early_firing_url_count, plans.EARLY_FIRING_URL_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, base))
    want = rows_of_sql(duck(base), sql)
    assert want, "oracle returned no rows"
    assert_same_multiset(got, want, job.__name__)


def test_top_list_flattens_to_ranked_rows(spark, sf001):
    ranked = plans.top_urls_per_window(spark, sf001)
    folded = plans.top_urls_all_window(spark, sf001)
    flat = folded.select("window_start", "window_end", F.posexplode("top").alias("pos", "e")).select(
        "window_start", "window_end", (F.col("pos") + 1).alias("rank"), "e.url", "e.count"
    )
    assert_same_multiset(rows_of_spark(flat), rows_of_spark(ranked), "top list")


def test_uv_estimate_within_bounds(spark, sf001):
    est = {r["window_start"]: r["uv"] for r in plans.window_uv_approx(spark, sf001).collect()}
    exact = dict(
        duck(sf001)
        .execute(
            "SELECT ts_ms - ts_ms % 3600000, count(DISTINCT user) FROM click_events "
            "WHERE user IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= (1 if v < 20 else 0.05 * v), (k, est[k], v)


def test_boundaries(spark):
    df = spark.createDataFrame([("a", 1000), ("b", 9999), ("c", 10000)], "user string, ts_ms long")
    uv = sorted(tuple(r) for r in W.window_distinct(df, "ts_ms", "user", 10000).collect())
    assert uv == [(0, 10000, 2), (10000, 20000, 1)]
    one = spark.createDataFrame([("u", 1000)], "url string, ts_ms long")
    starts = sorted(r["window_start"] for r in W.window_count(one, "ts_ms", ["url"], 10000, 5000).collect())
    assert starts == [-5000, 0]
    ab = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "user string, ts_ms long")
    pvuv = W.sliding_views_per_visitor(ab, "ts_ms", "user", 10000, 2000).where("window_start = 0").collect()
    assert pvuv[0]["pv_per_uv"] == 1.0
    ticks = spark.createDataFrame([("u", 1500), ("u", 2000), ("u", 9500)], "url string, ts_ms long")
    got = sorted((r["tick_ms"], r["count"]) for r in W.early_firing_counts(ticks, "ts_ms", "url", 10000, 1000).collect())
    assert got == [(t, 2) for t in range(2000, 10000, 1000)] + [(9999, 3)]


def test_top_n_ties_and_short_windows(spark):
    rows = [("a", 1000), ("a", 2000), ("b", 3000), ("c", 6000), ("c", 7000), ("c", 8000)]
    df = spark.createDataFrame(rows, "url string, ts_ms long")
    top = W.top_n_per_window(W.window_count(df, "ts_ms", ["url"], 10000, 5000), 2)
    got = sorted((r["window_end"], r["rank"], r["url"], r["count"]) for r in top.collect())
    assert got == [
        (5000, 1, "a", 2), (5000, 2, "b", 1),
        (10000, 1, "c", 3), (10000, 2, "a", 2),
        (15000, 1, "c", 3),
    ]


def test_sliding_when_slide_does_not_divide_size(spark):
    times = list(range(-7000, 20000, 777))
    df = spark.createDataFrame([("u", t) for t in times], "url string, ts_ms long")
    got = sorted((r["window_start"], r["count"]) for r in W.window_count(df, "ts_ms", ["url"], 10000, 3000).collect())
    want = {}
    for t in times:
        for s in range(-30000, 30000, 3000):
            if s <= t < s + 10000:
                want[s] = want.get(s, 0) + 1
    assert got == sorted(want.items())


def test_views_per_visitor_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(scan, "TASK_ROWS", 50)
    sizes, frame = [], type(spark.range(1))
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, n, *keys: sizes.append(n) or repartition(df, n, *keys))
    rows = spark.range(2_000).selectExpr("id * 1000 AS ts_ms", "id % 3 AS user")
    found = W.sliding_views_per_visitor(rows, "ts_ms", "user", 10_000, 2_000).collect()
    assert sizes == [40, 200]
    assert sum(r.pv for r in found) == 10_000
