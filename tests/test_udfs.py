import pytest
from pyspark.sql import functions as F

from eventlens.operators import udfs as U
from eventlens.plans import udfs
from tests.oracle import assert_same_multiset, duck, rows_of_spark, rows_of_sql

CASES = [
    (udfs.scalar_udf, udfs.SCALAR_UDF_SQL),
    (udfs.aggregate_udf, udfs.AGGREGATE_UDF_SQL),
    (udfs.window_udf, udfs.WINDOW_UDF_SQL),
    (udfs.keyed_state_udf, udfs.KEYED_STATE_UDF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, base))
    want = rows_of_sql(duck(base), sql)
    assert want
    assert_same_multiset(got, want, job.__name__)


def test_table_udf_brute_force(spark, odd):
    rows = duck(odd).execute("SELECT click_id, url FROM click_events").fetchall()
    want = [r for cid, url in rows for r in udfs.user_query_params({"click_id": cid, "url": url})]
    assert want
    assert_same_multiset(rows_of_spark(udfs.table_udf(spark, odd)), want, "table_udf")


def test_partition_udf_sees_task_index(spark, sf001):
    out = udfs.partition_udf(spark, sf001)
    n = out.rdd.getNumPartitions()
    tasks = {r["task"] for r in out.select("task").distinct().collect()}
    assert tasks <= set(range(n))
    assert out.count() == duck(sf001).execute("SELECT count(*) FROM click_events").fetchone()[0]
    assert out.where("kind = 'item'").count() == duck(sf001).execute(
        "SELECT count(*) FROM click_events WHERE regexp_full_match(url, '/item\\?sku=[0-9]+')"
    ).fetchone()[0]


def test_filter_by_predicate(spark):
    df = spark.createDataFrame([("/home",), ("/item?sku=1",), (None,)], "url string")
    kept = [r["url"] for r in U.filter_by(df, udfs.user_is_item_page, "url").collect()]
    assert kept == ["/item?sku=1"]


def test_accumulator_merges_across_tasks(spark):
    # One hot key spread over many partitions; the result must equal a single fold.
    df = spark.createDataFrame([("hot", i) for i in range(1000)] + [("cold", 5)], "k string, v long").repartition(7)
    got = {r["k"]: r["result"] for r in U.aggregate(df, ["k"], "v", udfs.MEAN_TS, "bigint").collect()}
    assert got == {"hot": sum(range(1000)) // 1000, "cold": 5}


def test_keyed_timers_fire_on_event_time(spark):
    df = spark.createDataFrame([("u", 1000, 1), ("u", 11000, 2), ("u", 11001, 3)], "url string, ts_ms long, click_id long")
    def on_row(ctx, row):
        ctx.register_timer(row["ts_ms"] + 10000)
        return iter(())

    def on_timer(ctx, at):
        yield (ctx.key, at)

    got = sorted(tuple(r) for r in U.keyed_process(df, "url", "ts_ms", ["ts_ms"], on_row, on_timer, "url string, at bigint").collect())
    assert got == [("u", 11000), ("u", 21000), ("u", 21001)]


def test_groups_spanning_arrow_batches(spark):
    # Small Arrow batches force groups to cross batch boundaries.
    rows = [(f"k{i % 5}", i % 3, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, w int, v long")
    right = spark.createDataFrame([(f"k{i}", 0, 1) for i in range(7)], "k string, w int, n long")

    def sizes(a, b):
        la = a.groupby(["k", "w"], as_index=False).size().rename(columns={"size": "left"})
        rb = b.groupby(["k", "w"], as_index=False).size().rename(columns={"size": "right"})
        out = la.merge(rb, on=["k", "w"], how="outer").fillna(0)
        return out.astype({"w": "int32", "left": "int64", "right": "int64"})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        sums = U.per_group(df, ["k", "w"], lambda g: g.groupby(["k", "w"], as_index=False)["v"].sum(),
                           "k string, w int, v long")
        got = sorted(tuple(r) for r in sums.collect())
        co_rows = sorted(tuple(r) for r in U.per_cogroup(df, right, ["k", "w"], sizes,
                                                         "k string, w int, left long, right long").collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {}
    for k, w, v in rows:
        want[(k, w)] = want.get((k, w), 0) + v
    assert got == sorted((k, w, v) for (k, w), v in want.items())
    counts = {}
    for k, w, _ in rows:
        counts[(k, w)] = counts.get((k, w), 0) + 1
    want_co = {(k, w): [n, 0] for (k, w), n in counts.items()}
    for i in range(7):
        want_co.setdefault((f"k{i}", 0), [0, 0])[1] += 1
    assert co_rows == sorted((k, w, a, b) for (k, w), (a, b) in want_co.items())


def test_null_keys_form_one_group():
    import pandas as pd

    from eventlens.operators.udfs import _whole_groups

    batches = [pd.DataFrame({"k": [None, None, None]}), pd.DataFrame({"k": [None, "a", "a"]})]
    assert [len(g) for g in _whole_groups(iter(batches), ["k"])] == [4, 2]
