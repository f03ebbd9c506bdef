import pytest

from eventlens.operators import lateness as L


def reopening_brute_force(rows, size):
    """Direct simulation: rows are (url, ts) in arrival order."""
    open_windows, out, wm = {}, [], None
    for url, ts in rows:
        start = ts - ts % size
        open_windows[(url, start)] = open_windows.get((url, start), 0) + 1
        new_wm = ts - 1 if wm is None else max(wm, ts - 1)
        if wm is None or new_wm > wm:
            wm = new_wm
            for (u, s), n in list(open_windows.items()):
                if s + size - 1 <= wm:
                    out.append((u, s, s + size, n))
                    del open_windows[(u, s)]
    out.extend((u, s, s + size, n) for (u, s), n in open_windows.items())
    return out


def test_allowed_lateness_example(spark):
    times = [1000, 2000, 12000, 9000, 72000, 8000]
    df = spark.createDataFrame(
        [(i, "u", t, i) for i, t in enumerate(times)], "click_id long, url string, ts_ms long, seq long"
    )
    from pyspark.sql import functions as F

    w = L.watermark_before(df, "ts_ms", ["seq"], F.lit(0), 2000)
    w = w.withColumn("window_start", F.col("ts_ms") - F.col("ts_ms") % 10000).withColumn(
        "window_end", F.col("window_start") + 10000
    )
    w = w.withColumn("lateness", L.lateness_class("watermark_ms", "window_end", 60000))
    classes = {r["ts_ms"]: r["lateness"] for r in w.collect()}
    assert classes[8000] == "too_late" and classes[9000] == "late_allowed"
    fired = sorted(tuple(r) for r in L.allowed_lateness_firings(w, "url", ["seq"]).collect())
    assert fired == [
        ("u", 0, 10000, 2, "on_time"), ("u", 0, 10000, 3, "late_update"),
        ("u", 10000, 20000, 1, "on_time"), ("u", 70000, 80000, 1, "on_time"),
    ]


def test_timer_fixture(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(0, 1000), (1, 11000), (2, 11001)], "seq long, ts_ms long")
    w = L.watermark_before(df, "ts_ms", ["seq"], F.lit(0), 0)
    assert sorted((r["seq"], r["watermark_ms"]) for r in w.collect()) == [(0, None), (1, 999), (2, 10999)]
