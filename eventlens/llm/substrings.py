"""Removal of long passages that an earlier document already holds.

A byte goes if it lies in a string of a given length that also starts in a
document with a smaller id. Such strings are found by sorting suffixes, one
bucket at a time, without sorting or moving all of them:

* A cover sample. Among the hashes of the short strings inside any string of
  the full length, the smallest is the string's bucket. It depends on the
  string alone, so equal strings share a bucket wherever they stand, and one
  bucket covers a stretch of neighbouring starts.
* Ranks. Sorting the buckets with the content of their whole stretch gives
  each stretch the first document that holds it. Long ties, such as copied
  pages, are settled by these ranks alone, without comparing text.
* Only where stretches of one bucket differ, at the edges of passages, are the
  single suffixes dealt out by their own content and sorted.

Buckets are taken a part at a time, so only one part of the samples and
suffixes is on disk at once. Equal strings share a bucket, so none is missed.

Spark spills and splits all sorts, so memory is bounded by its own settings.
Null and empty texts lose nothing, and neither do texts shorter than the
length. Rows of equal ids are compared with other ids only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlens.llm.groups import settled
from eventlens.llm.texts import slices, whole_text

#: Odd factors of the rolling hashes, and a random value for each byte.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
BYTES = np.random.default_rng(23).integers(1, 2**63, (2, 256), dtype=np.uint64)
#: Number of turns in which the buckets are taken.
PARTS = 2
#: Stands for a null id, before all others.
NO_ID = -(2**63)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


class StringHashes:
    """Hashes of any substrings of a byte string, from running sums."""

    def __init__(self, data: np.ndarray, way: int):
        factor = FACTORS[way]
        powers = np.full(len(data) + 1, factor, np.uint64)
        powers[0] = 1
        inverse = np.full(len(data) + 1, pow(factor, -1, 2**64), np.uint64)
        inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)
        sums = np.multiply.accumulate(powers)[:-1] * BYTES[way][data]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sums, dtype=np.uint64)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring starts in one bucket: text, bucket, content, first start and number of starts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sample = length * 2 // 5
    hashes = StringHashes(data, 0)
    places = np.arange(len(data) - sample + 1)
    bucket = _smallest(hashes.of(places, places + sample), length - sample + 1)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))[: len(bucket)]
    inside = np.arange(len(bucket)) + length <= starts[1:][text]
    edge = np.ones(len(bucket), bool)
    edge[1:] = (bucket[1:] != bucket[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(edge)
    after = np.append(first[1:], len(bucket))
    first, after = first[inside[first]], after[inside[first]]
    # All 64 bits: equal contents count as equal text, and a bucket can hold many different ones.
    content = hashes.of(first, after + length - 1)
    at = starts[text[first]]
    return text[first], bucket[first].view(np.int64), content.view(np.int64), first - at, after - first


def cut(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """The text without the given byte ranges, and how many separate runs went."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    gone = np.cumsum(change)[:-1] > 0
    runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])) if len(text) else 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), runs


def without_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Each document's remaining bytes.

    Columns: the key (an integer), ``kept`` (binary; a cut may fall inside a
    character), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of
    separate removed runs, and ``rest``, a struct of the ``carried`` columns.
    """
    # Never null, so that both joins below read the texts from one shuffle.
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"), whole_text(text).alias("text"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for start, run in slices(batch.column(1), 1_000_000):
                edges = batch.column(2).slice(start, len(run))
                bounds = edges.flatten()
                first, after = (bounds.field(name).to_numpy(zero_copy_only=False) for name in ("start", "after"))
                count = after - first
                row = np.repeat(np.repeat(np.arange(len(run)), edges.value_lengths().to_numpy()), count)
                starts = np.arange(len(row)) + np.repeat(first - np.cumsum(count) + count, count)
                raw = np.frombuffer(b"".join(run), np.uint8)
                at = np.cumsum([0, *map(len, run)])[row] + starts
                one, two = (StringHashes(raw, way).of(at, at + length).view(np.int64) for way in (0, 1))
                two >>= 32  # 96 bits tell any number of strings apart, and half a value less has to travel
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[start + row]), pa.array(one), pa.array(two), pa.array(starts)], ["id", "one", "two", "start"]
                )

    def repeated(part: int) -> DataFrame:
        """Repeated byte ranges that start in one part of the buckets."""

        def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_numpy(zero_copy_only=False)
                for start, run in slices(batch.column(1), 1_000_000):
                    columns = stretches([t.encode() for t in run], length)
                    own = columns[1] % PARTS == part
                    found, *columns = (column[own] for column in columns)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[start + found]), *map(pa.array, columns)], ["id", "bucket", "content", "start", "count"]
                    )

        cover = texts.mapInArrow(sampled, "id long, bucket long, content long, start long, count long")
        bucket, content = W.partitionBy("bucket"), W.partitionBy("bucket", "content")
        ranked = cover.select(
            "id", "start", (F.col("start") + F.col("count")).alias("after"),
            F.min("id").over(content).alias("first"),
            (F.min("id").over(bucket) < F.max("id").over(bucket)).alias("shared"),
            (F.min("content").over(bucket) < F.max("content").over(bucket)).alias("differ"),
        ).filter("shared and (first < id or differ)").select("id", "start", "after", (F.col("first") < F.col("id")).alias("settled"))
        ranked = settled(ranked)
        whole_stretches = ranked.filter("settled").select("id", "start", (F.col("after") + length - 1).alias("end"))
        open_edges = ranked.filter("not settled").groupBy("id").agg(F.collect_list(F.struct("start", "after")).alias("edges"))
        single = texts.join(open_edges, "id").select("id", F.col("text").cast("binary").alias("text"), "edges").mapInArrow(
            suffixes, "id long, one long, two long, start long"
        )
        found = single.select("id", "start", F.min("id").over(W.partitionBy("one", "two")).alias("first")).filter("first < id")
        # Frees the strings' shuffle before the next part, and before the texts travel once more.
        return whole_stretches.union(settled(found).select("id", "start", F.col("start") + length))

    spans = reduce(DataFrame.union, map(repeated, range(PARTS)))
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.arrow_udf("struct<kept:binary,n_spans:long>")
    def remaining(data: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for raw, own in zip(data.to_pylist(), spans):
            if own.is_valid:
                raw, runs = cut(raw, own.values.field("start").to_numpy(), own.values.field("end").to_numpy())
            else:
                runs = 0
            rows.append({"kept": raw, "n_spans": runs})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_spans", pa.int64())]))

    size = F.octet_length("text").cast("long")
    rest = F.struct(*carried) if carried else F.lit(None)
    whole = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"), whole_text(text).alias("text"), rest.alias("rest"))
    return (
        whole.join(spans, "id", "left")
        .select("id", "rest", size.alias("n_bytes"), remaining.asNondeterministic()(F.col("text").cast("binary"), "spans").alias("r"))
        .select(
            F.nullif("id", F.lit(NO_ID)).cast(docs.schema[key].dataType).alias(key), "r.kept", "n_bytes",
            (F.col("n_bytes") - F.octet_length("r.kept")).alias("n_removed"), "r.n_spans", "rest",
        )
    )
