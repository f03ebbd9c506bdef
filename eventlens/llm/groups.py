"""Connected groups of linked ids, and comparing large groups block by block."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id reaches; columns ``id`` and ``component``.

    ``links`` has two columns of 64-bit ids. Each step hangs the neighbours of
    every id on the smallest of them, first the larger neighbours, then the
    smaller ones, until only stars are left. That takes a number of steps that
    grows with the logarithm of a group's size. Every step is checkpointed.
    """
    left, right = links.columns
    near, edge = F.min("near").over(W.partitionBy("id")), F.struct("id", "near")
    edges = links.select(F.greatest(left, right).alias("id"), F.least(left, right).alias("near")).filter("id != near")
    state = None
    while True:
        # Every neighbour of an id that is larger than it moves to the smallest of them and the id itself.
        ways = edges.select(F.explode(F.array(edge, F.struct(F.col("near").alias("id"), F.col("id").alias("near")))).alias("e"))
        moved = ways.select("e.*").withColumn("least", F.least("id", near)).filter("near > id")
        # Then every smaller neighbour, and the id, move to the smallest one.
        edges = moved.select(F.col("near").alias("id"), F.col("least").alias("near")).withColumn("least", near)
        edges = edges.select(F.explode(F.array("id", "near")).alias("id"), F.col("least").alias("near"))
        edges = edges.filter("id != near").distinct().checkpoint()
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("id", "near").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.toDF("id", "component")


@contextmanager
def setting(spark: SparkSession, option: str, value: str) -> Iterator[None]:
    """Give a session option another value for a while."""
    before = spark.conf.get(option, None)
    spark.conf.set(option, value)
    try:
        yield
    finally:
        spark.conf.unset(option) if before is None else spark.conf.set(option, before)


def settled(rows: DataFrame) -> DataFrame:
    """Checkpoint rows and free the shuffle files that it took to make them."""
    with setting(rows.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        return rows.select("*").checkpoint()


def in_blocks(rows: DataFrame, group: list[str], key: str, weight: Column, limit: int) -> DataFrame:
    """Deal each group to pairs of blocks that together hold every pair of its rows.

    A group whose weights sum to no more than ``limit`` is one block. A larger
    one is cut into blocks of about that weight, and each row goes to every
    pair (``first``, ``second``) with its own block ``own``. So no task needs
    more than two blocks at once. Groups of a single row are left out.
    """
    sizes = (
        rows.groupBy(*group)
        .agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"), F.count("*").alias("rows"))
        .filter("rows > 1").drop("rows")
    )
    own = F.pmod(F.xxhash64(key), "blocks").cast("int")
    dealt = rows.join(sizes, group).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select(*rows.columns, "own", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
