"""Windowed page-view jobs over the click table.

Clicks carry their event time as ``ts_ms``. All windows are epoch-aligned
and half-open, and every row counts, exact copies included, whatever its
arrival time (the lateness jobs are the ones that look at arrival).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import windows as W
from eventlens.sources.tables import clicks

TEN_SECONDS = 10_000
FIVE_SECONDS = 5_000


def _clicks_with(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    c = clicks(spark, base)
    cond = None
    for name in cols:
        cond = F.col(name).isNotNull() if cond is None else cond & F.col(name).isNotNull()
    return c.where(cond)


def url_view_count_sliding(spark: SparkSession, base: str) -> DataFrame:
    """Page views per URL in 10 s windows sliding by 5 s."""
    c = _clicks_with(spark, base, "url", "ts_ms")
    counts = W.window_count(c, "ts_ms", ["url"], TEN_SECONDS, FIVE_SECONDS)
    return counts.select("url", "count", "window_start", "window_end")


URL_VIEW_COUNT_SLIDING_SQL = """
SELECT url, count(*) AS count, window_start, window_start + 10000 AS window_end
FROM (
  SELECT url, (ts_ms - ((ts_ms % 5000) + 5000) % 5000) - k * 5000 AS window_start
  FROM click_events, (VALUES (0), (1)) AS t(k)
  WHERE url IS NOT NULL AND ts_ms IS NOT NULL
) GROUP BY url, window_start
"""


def top_urls_per_window(spark: SparkSession, base: str) -> DataFrame:
    """The two most viewed URLs per sliding 10 s / 5 s window, one row per rank."""
    c = _clicks_with(spark, base, "url", "ts_ms")
    counts = W.window_count(c, "ts_ms", ["url"], TEN_SECONDS, FIVE_SECONDS)
    top = W.top_n_per_window(counts, 2)
    return top.select("window_start", "window_end", "rank", "url", "count")


TOP_URLS_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, url, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, url ASC) AS rank
  FROM ({URL_VIEW_COUNT_SLIDING_SQL})
) WHERE rank <= 2
"""


def top_urls_all_window(spark: SparkSession, base: str) -> DataFrame:
    """The same ranking folded into one row per window with a ranked list."""
    return W.ranked_list(top_urls_per_window(spark, base))


def user_pv_tumbling(spark: SparkSession, base: str) -> DataFrame:
    """Page views per user in tumbling 5 s windows."""
    c = _clicks_with(spark, base, "user", "ts_ms")
    counts = W.window_count(c, "ts_ms", ["user"], FIVE_SECONDS, name="pv")
    return counts.select("user", "window_start", "window_end", "pv")


USER_PV_TUMBLING_SQL = """
SELECT user, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start,
       ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end, count(*) AS pv
FROM click_events WHERE user IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY ALL
"""


def user_window_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows per user in tumbling 10 s windows, with the window bounds."""
    c = _clicks_with(spark, base, "user", "ts_ms")
    counts = W.window_count(c, "ts_ms", ["user"], TEN_SECONDS)
    return counts.select("user", "window_start", "window_end", "count")


USER_WINDOW_COUNT_SQL = """
SELECT user, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start,
       ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end, count(*) AS count
FROM click_events WHERE user IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY ALL
"""


def window_uv(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct users per tumbling 10 s window."""
    c = _clicks_with(spark, base, "user", "ts_ms")
    return W.window_distinct(c, "ts_ms", "user", TEN_SECONDS)


WINDOW_UV_SQL = """
SELECT ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start,
       ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end,
       count(DISTINCT user) AS uv
FROM click_events WHERE user IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY ALL
"""


def window_uv_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users per one-hour window, with a fixed-size sketch per window."""
    c = _clicks_with(spark, base, "user", "ts_ms")
    return W.window_distinct_approx(c, "ts_ms", "user", 3_600_000)


def sliding_pv_per_uv(spark: SparkSession, base: str) -> DataFrame:
    """Views per visitor (integer quotient, as a double) in 10 s windows sliding by 2 s."""
    c = _clicks_with(spark, base, "user", "ts_ms")
    return W.sliding_views_per_visitor(c, "ts_ms", "user", TEN_SECONDS, 2_000)


SLIDING_PV_PER_UV_SQL = """
SELECT window_start, window_start + 10000 AS window_end, count(*) AS pv, count(DISTINCT user) AS uv,
       CAST(count(*) // count(DISTINCT user) AS DOUBLE) AS pv_per_uv
FROM (
  SELECT user, (ts_ms - ((ts_ms % 2000) + 2000) % 2000) - k * 2000 AS window_start
  FROM click_events, (VALUES (0), (1), (2), (3), (4)) AS t(k)
  WHERE user IS NOT NULL AND ts_ms IS NOT NULL
) GROUP BY window_start
"""


def early_firing_url_count(spark: SparkSession, base: str) -> DataFrame:
    """Running views per URL in a 10 s window, reported every second and at the window's last millisecond."""
    c = _clicks_with(spark, base, "url", "ts_ms")
    return W.early_firing_counts(c, "ts_ms", "url", TEN_SECONDS, 1_000)


EARLY_FIRING_URL_COUNT_SQL = """
WITH c AS (
  SELECT url, ts_ms, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start
  FROM click_events WHERE url IS NOT NULL AND ts_ms IS NOT NULL
), ticks AS (
  SELECT DISTINCT url, window_start, window_start + k * 1000 AS tick_ms
  FROM (SELECT DISTINCT url, window_start FROM c), range(0, 10) AS r(k)
  UNION ALL
  SELECT DISTINCT url, window_start, window_start + 9999 FROM c
)
SELECT t.url, t.window_start, t.window_start + 10000 AS window_end, t.tick_ms, count(*) AS count
FROM ticks t JOIN c ON c.url = t.url AND c.window_start = t.window_start AND c.ts_ms <= t.tick_ms
GROUP BY ALL
"""
