"""Helpers shared by the text operators: reading, batching and word caches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")


def whole_text(column: str | Column = "text") -> Column:
    """A text column in which null counts as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


_kept: dict[tuple, object] = {}


def worker_state(make: Callable, *args):
    """What ``make(*args)`` returns, kept by this worker until it is asked for something else.

    Spark uses a worker again for later operators. So the words or the model of
    one operator make room for those of the next.
    """
    if (key := (make, *args)) not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[key] = make(*args)
    return _kept[key]


class WordCache(dict):
    """Results of a function of a word, kept up to a number of words.

    Text repeats most of its words, so a lookup replaces most calls. When the
    cache is full, its words become the older half, and those met again move
    back. Frequent words stay that way, and a worker's memory is bounded by
    twice the limit.
    """

    def __init__(self, compute: Callable[[str], object], limit: int = 150_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, word: str) -> object:
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = value
        return value


def slices(texts: pa.Array, size: int = 4_000_000) -> Iterator[tuple[int, list[str]]]:
    """Cut a batch of texts into runs of about ``size`` bytes, with each run's start."""
    lengths = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1])
    runs = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield start, texts.slice(start, end - start).to_pylist()


def lists(parts: list[bytes], dtype: type = np.int32) -> pa.ListArray:
    """A list column from each row's packed values."""
    values = np.frombuffer(b"".join(parts), dtype)
    ends = np.cumsum([len(p) // values.itemsize for p in parts], dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled documents, spread over the ids by a hash.

    The chosen ids are broadcast; ``rows`` bounds their size.
    """
    chosen = (
        labels.filter(F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", whole_text().alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
