import pytest
from pyspark.sql import functions as F

from eventlens.functions.text import space_tokens, strict_long, trim_field
from eventlens.plans import ingest, text
from eventlens.sources.lines import RejectedLineError, parse_click_lines, parse_payment_lines
from tests.oracle import assert_same_multiset, duck, rows_of_spark, rows_of_sql

CASES = [
    (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    (text.word_count_batch, text.WORD_COUNT_BATCH_SQL),
    (text.word_count_running, text.WORD_COUNT_RUNNING_SQL),
    (text.text_scan, text.TEXT_SCAN_SQL),
    (ingest.click_lines_ingest, ingest.CLICK_LINES_INGEST_SQL),
    (ingest.payment_lines_ingest, ingest.PAYMENT_LINES_INGEST_SQL),
    (ingest.event_time_watermark, ingest.EVENT_TIME_WATERMARK_SQL),
    (ingest.union_all, ingest.UNION_ALL_SQL),
    (ingest.co_map, ingest.CO_MAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, base))
    want = rows_of_sql(duck(base), sql)
    assert want
    assert_same_multiset(got, want, job.__name__)


def test_token_boundaries(spark):
    df = spark.createDataFrame([("",), ("  ",), (" a  b ",), ("a\tb",), ("Word word",)], "line string")
    got = [r[0] for r in df.select(space_tokens("line")).collect()]
    assert got == [[""], [], ["", "a", "", "b"], ["a\tb"], ["Word", "word"]]


def test_field_parsing(spark):
    df = spark.createDataFrame(
        [(" 12 ",), ("+7",), ("-3",), ("1.5",), ("NaN",), ("",), ("-",), ("99999999999999999999",), ("\t5\x01",)],
        "f string",
    )
    got = [r[0] for r in df.select(strict_long(trim_field("f"))).collect()]
    assert got == [12, 7, -3, None, None, None, None, None, 5]


def test_click_and_payment_layouts(spark):
    lines = spark.createDataFrame(
        [
            (1, "clicks_csv", " Mary , ./home ,1000"),
            (2, "clicks_ssv", "Bob ./cart 2000 extra"),
            (3, "clicks_csv", "Bob,,3000"),
            (4, "clicks_csv", "Bob,./x"),
            (5, "clicks_ssv", "Bob  ./x 5"),
        ],
        "line_id long, channel string, line string",
    )
    got = sorted(tuple(r) for r in parse_click_lines(lines).select("line_id", "user", "url", "ts_ms", "status").collect())
    assert got == [
        (1, "Mary", "./home", 1000, "ok"),
        (2, "Bob", "./cart", 2000, "ok"),
        (3, "Bob", "", 3000, "ok"),
        (4, None, None, None, "rejected"),
        (5, None, None, None, "rejected"),
    ]
    pays = spark.createDataFrame(
        [(1, "app_pay", "order-1 app 1000"), (2, "provider_pay", "order-1 third-party success 1500"),
         (3, "provider_pay", "order-2 third-party 1500"), (4, "app_pay", "order-3  app 7")],
        "line_id long, channel string, line string",
    )
    got = sorted(tuple(r) for r in parse_payment_lines(pays).select(
        "line_id", "order_id", "source", "pay_status", "ts_ms", "parse_status").collect())
    assert got == [
        (1, "order-1", "app", None, 1000, "ok"),
        (2, "order-1", "third-party", "success", 1500, "ok"),
        (3, None, None, None, None, "rejected"),
        (4, None, None, None, None, "rejected"),
    ]


def test_strict_ingest_fails_on_bad_line(spark, odd):
    with pytest.raises(RejectedLineError):
        ingest.click_lines_ingest(spark, odd, strict=True)


def test_running_word_count_law(spark, sf001):
    running = text.word_count_running(spark, sf001)
    last = running.groupBy("word").agg(F.max("count").alias("count"), F.count("*").alias("n"))
    assert last.where("count != n").count() == 0
    assert_same_multiset(
        rows_of_spark(last.select("word", "count")), rows_of_spark(text.word_count_batch(spark, sf001)), "law"
    )
