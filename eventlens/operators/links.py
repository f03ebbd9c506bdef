"""Groups of rows that are connected by links, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import job_folder


def connected(links: DataFrame) -> DataFrame:
    """The group of every linked id: columns ``id`` and ``group``, the smallest id that it reaches.

    ``links`` has two columns of 64-bit ids in any order; repeated links, links
    to oneself and nulls change nothing. In each step every id joins the
    neighbour, or stays itself, that comes first in an order drawn anew by
    hashing, and the joined ids become one. By expectation at least a quarter
    of the ids goes in each step, whatever the shape of the groups, so long
    chains end as fast as stars. Neighbours are compared by an aggregation
    that combines before its shuffle, and every step is stored.

    Links are stored as files, whose size Spark knows. A checkpoint keeps the
    size estimated for its joins, the product of their inputs, and over many
    steps that number gets so long that planning never ends.
    """
    left, right = links.columns
    spark, folder = links.sparkSession, job_folder(links.sparkSession, "links")

    def stored(edges: DataFrame, step: int) -> DataFrame:
        edges.write.parquet(f"{folder}/{step}")
        return spark.read.schema(edges.schema).parquet(f"{folder}/{step}")

    pair = F.struct(F.col(left).alias("a"), F.col(right).alias("b"))
    back = F.struct(F.col(right).alias("a"), F.col(left).alias("b"))
    edges = stored(links.where(F.col(left) != F.col(right)).select(F.inline(F.array(pair, back))).distinct(), 0)
    steps: list[DataFrame] = []
    while not steps or not edges.isEmpty():
        def drawn(name: str, step: int = len(steps)):
            return F.struct(F.xxhash64(F.lit(step), name), F.col(name).alias("id"))

        first = edges.groupBy("a").agg(F.min(drawn("b")).alias("near"))
        first = first.select(F.col("a").alias("id"), F.least("near", drawn("a"))["id"].alias("top")).checkpoint()
        steps.append(first)
        edges = stored(
            edges.join(first.toDF("a", "top_a"), "a").join(first.toDF("b", "top_b"), "b")
            .where("top_a != top_b").select(F.col("top_a").alias("a"), F.col("top_b").alias("b")).distinct(), len(steps)
        )
    found = steps.pop()
    while steps:
        later = found.toDF("top", "last")
        found = steps.pop().join(later, "top", "left").select("id", F.coalesce("last", "top").alias("top")).checkpoint()
    return found.join(found.groupBy("top").agg(F.min("id").alias("group")), "top").select("id", "group")
