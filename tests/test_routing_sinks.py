import glob
import json
import os
import random
import sqlite3
import uuid

import pytest
from pyspark.sql import functions as F

from eventlens.plans import routing, sinks
from eventlens.sinks.delivery import deliver
from eventlens.sinks.files import write_bucketed_text
from eventlens.sinks.relational import append_once
from eventlens.sinks.stores import append_jdbc
from tests.oracle import assert_same_multiset, duck, rows_of_spark, rows_of_sql

CASES = [
    (routing.project_user_one, routing.PROJECT_USER_ONE_SQL),
    (routing.url_filter, routing.URL_FILTER_SQL),
    (routing.conditional_fanout, routing.CONDITIONAL_FANOUT_SQL),
    (routing.split_by_filter, routing.SPLIT_BY_FILTER_SQL),
    (routing.route_side_outputs, routing.ROUTE_SIDE_OUTPUTS_SQL),
    (routing.custom_partition, routing.CUSTOM_PARTITION_SQL),
    (sinks.file_sink_hourly, sinks.FILE_SINK_HOURLY_SQL),
    (sinks.kafka_sink, sinks.KAFKA_SINK_SQL),
    (sinks.jdbc_sink, sinks.JDBC_SINK_SQL),
    (sinks.kv_upsert_last_url, sinks.KV_UPSERT_LAST_URL_SQL),
    (sinks.wide_column_sink, sinks.WIDE_COLUMN_SINK_SQL),
    (sinks.batched_sink, sinks.BATCHED_SINK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, base))
    want = rows_of_sql(duck(base), sql)
    assert want
    assert_same_multiset(got, want, job.__name__)


def _input_rows(base):
    return sorted(duck(base).execute("SELECT * FROM click_events").fetchall(), key=repr)


def test_repartition_by_key_keeps_users_together(spark, sf001):
    out = routing.repartition_by_key(spark, sf001)
    per_user = out.groupBy("user").agg(F.countDistinct("partition").alias("n"), F.min("partition").alias("p"))
    assert per_user.where("n > 1").count() == 0
    assert out.where("partition < 0 or partition >= 8").count() == 0
    assert out.count() == len(_input_rows(sf001))


def test_rebalance_is_even(spark, sf001):
    out = routing.rebalance(spark, sf001)
    sizes = [r["c"] for r in out.groupBy("partition").agg(F.count("*").alias("c")).collect()]
    total = sum(sizes)
    assert total == len(_input_rows(sf001)) and len(sizes) == 8
    assert max(sizes) <= 1.1 * total / 8 + 1
    bot_parts = out.where("user = 'probe_bot'").select("partition").distinct().count()
    assert bot_parts == 8


def test_rows_placed_by_key_travel_beside_their_like(spark):
    from eventlens.operators.routing import by_key

    rows = [(i, None if i % 5 == 4 else f"u{i % 5}", f"/p{i % 3}") for i in range(300)]
    df = spark.createDataFrame(rows, "click_id long, user string, url string").coalesce(1)
    parts = by_key(df, 2, "user", alike=["url"]).rdd.glom().collect()
    assert sorted(tuple(r) for part in parts for r in part) == sorted(rows)
    runs = sum(1 for part in parts for a, b in zip([None, *part], part) if a is None or a[1:] != b[1:])
    assert len(parts) == 2 and runs == 15


def test_custom_partition_fixture(spark, tmp_path):
    from eventlens.operators.routing import by_rule, with_partition

    df = spark.createDataFrame([(i,) for i in range(1, 9)], "click_id long")
    got = with_partition(by_rule(df, 3, F.pmod("click_id", F.lit(3)))).collect()
    parts = {}
    for r in got:
        parts.setdefault(r["partition"], set()).add(r["click_id"])
    assert parts == {0: {3, 6}, 1: {1, 4, 7}, 2: {2, 5, 8}}


def test_rows_placed_by_rule_travel_packed(spark):
    from eventlens.operators import routing as R

    df = spark.range(-20_000, 20_000, numPartitions=2).select(
        F.when(F.col("id") % 7 != 0, F.col("id")).alias("click_id"), F.concat(F.lit("/item?sku="), F.col("id") % 500).alias("url"),
        F.timestamp_millis(F.col("id") * 977).alias("at"), F.array(F.col("id").cast("int"), F.lit(None)).alias("more"),
    )
    got = R.with_partition(R.by_rule(df, 3, F.pmod("click_id", F.lit(3))))
    assert got.drop("partition").schema == df.schema
    assert got.drop("partition").exceptAll(df).isEmpty() and got.count() == df.count()
    assert got.where("partition != pmod(click_id, 3)").isEmpty()
    rows = df.select("click_id", "url", F.lit(0)).toArrow()
    packed = list(R._pack(iter(rows.to_batches())))
    assert sum(b.nbytes for b in packed) < rows.nbytes / 5


class FileWriter:
    """Test writer: every write appends one JSON line to a per-task file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.handle = open(self.path, "a", encoding="utf-8")

    def write(self, rows):
        self.handle.write(json.dumps(rows, default=str) + "\n")

    def close(self):
        self.handle.close()


def _batches(folder):
    out = []
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(path, encoding="utf-8") as f:
            out.extend(json.loads(line) for line in f)
    return out


def test_batched_delivery_groups_of_ten(spark, sf001, tmp_path):
    folder = str(tmp_path)
    sinks.deliver_batched(spark, sf001, lambda: FileWriter(folder))
    batches = _batches(folder)
    n = len(_input_rows(sf001))
    assert sum(len(b) for b in batches) == n
    assert all(len({r["batch_no"] for r in b}) == 1 for b in batches)
    sizes = sorted(len(b) for b in batches)
    assert sizes.count(10) == n // 10 and (n % 10 == 0 or sizes[0] == n % 10)


class FlakyWriter(FileWriter):
    """Fails the first write of every task to exercise retries."""

    def __init__(self, folder):
        super().__init__(folder)
        self.failed = False

    def write(self, rows):
        if not self.failed:
            self.failed = True
            raise ConnectionError("made-up failure for the test")
        super().write(rows)


def test_delivery_retries_and_flushes_tail(spark, tmp_path):
    df = spark.range(0, 2345).repartition(3)
    folder = str(tmp_path)
    deliver(df, lambda: FlakyWriter(folder), batch_size=1000, backoff_s=0.0)
    ids = sorted(r["id"] for b in _batches(folder) for r in b)
    assert ids == list(range(2345))


def test_jdbc_round_trip_derby(spark, sf001):
    url = f"jdbc:derby:memory:clicks_{uuid.uuid4().hex[:8]};create=true"
    records = sinks.jdbc_sink(spark, sf001)
    append_jdbc(records, url, "clicks", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    append_jdbc(records, url, "clicks", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    back = spark.read.jdbc(url, "clicks", properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    want = rows_of_spark(records)
    assert_same_multiset(rows_of_spark(back), want + want, "jdbc")


def test_document_ids_and_payloads(spark, odd):
    docs = sinks.document_sink(spark, odd)
    rows = docs.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    assert {r["index"] for r in rows} == {"clicks"}
    again = {r["doc_id"]: r["doc"] for r in sinks.document_sink(spark, odd).collect()}
    assert again == {r["doc_id"]: r["doc"] for r in rows}
    want = duck(odd).execute("SELECT user, url FROM click_events WHERE user IS NOT NULL").fetchall()
    got = [next(iter(json.loads(r["doc"]).items())) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_hourly_files_hold_their_lines(spark, sf001):
    out = sinks.file_sink_hourly(spark, sf001)
    paths = out.select(F.input_file_name().alias("p"), "bucket").distinct().collect()
    assert paths and all(f"bucket={r['bucket']}" in r["p"] for r in paths)


@pytest.mark.parametrize("limit", [1 << 30, 20_000])
def test_part_files_keep_to_their_size(spark, tmp_path, limit):
    rows = spark.range(30_000).selectExpr("CASE WHEN id % 3 = 0 THEN 'busy' ELSE concat('b', id % 40) END AS bucket", "repeat('é', int(id % 90)) AS line")
    write_bucketed_text(rows, "bucket", "line", f"{tmp_path}/out", limit)
    files = list((tmp_path / "out").glob("bucket=*/*.txt"))
    assert all(f.stat().st_size <= limit for f in files)
    assert len(files) == 41 if limit > 10**6 else len({f.parent for f in files}) == 41 < len(files)
    back = spark.read.text(f"{tmp_path}/out").selectExpr("bucket", "value")
    assert_same_multiset(rows_of_spark(back), rows_of_spark(rows), "lines")


class Unsteady:
    """A database connection that breaks now and then, before or right after it has committed; made up for the test."""

    def __init__(self, path):
        self.connection = sqlite3.connect(path, timeout=60, isolation_level="IMMEDIATE")
        self.cursor, self.close = self.connection.cursor, self.connection.close

    def commit(self):
        luck = random.random()
        if luck < 0.3:
            raise ConnectionError("broken before the commit")
        self.connection.commit()
        if luck < 0.6:
            raise ConnectionError("broken after the commit")


def test_relational_rows_arrive_once_despite_failures(spark, odd, tmp_path):
    path = f"{tmp_path}/shop.db"
    with sqlite3.connect(path) as database:
        database.executescript("CREATE TABLE clicks (user TEXT, url TEXT); CREATE TABLE delivered_batches (batch TEXT PRIMARY KEY);")
    records = sinks.jdbc_sink(spark, odd)
    for run in ("monday", "tuesday"):
        append_once(records, lambda: Unsteady(path), "clicks", run, batch_rows=100, max_retries=40, backoff_s=0)
    want = rows_of_spark(records)
    assert_same_multiset(sqlite3.connect(path).execute("SELECT user, url FROM clicks").fetchall(), want + want, "clicks")
