"""Document fingerprints by one-permutation MinHash.

The hashes of a text's word shingles are dealt to bins once, and each bin
keeps its smallest. An empty bin takes the value of the first filled bin in an
order of its own, the same for all texts, so that equal shares of shingles
still give equal values. Only the low bits of each value are stored; likeness
is corrected for their chance matches.

A text with fewer words than a shingle is one shingle; null and empty texts
share one fingerprint. Equal texts have equal fingerprints.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.texts import WordCache, slices, whole_text, worker_state

#: Bins, stored bits of each, and words of a shingle.
BINS, BITS, SHINGLE = 512, 4, 5
EMPTY = np.uint64(2**64 - 1)
#: Mixes the hashes of a shingle's words so that their order counts.
ORDER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words within a text, and the number of its text.

    ``words`` holds the word hashes of all texts, ``starts`` where each text
    begins, and its end; every text must have at least ``size`` words.
    """
    hashes = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        hashes = (hashes + words[k : k + len(hashes)]) * ORDER
        hashes ^= hashes >> np.uint64(29)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(hashes)]
    inside = np.arange(len(hashes)) + size <= starts[1:][text]
    return hashes[inside], text[inside]


class Fingerprinter:
    """Computes packed fingerprints of batches of texts."""

    def __init__(self):
        self.words = WordCache(xxhash.xxh3_64_intdigest)
        # Row k holds, for each bin, the k-th bin to borrow from.
        self.donors = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=0)

    def minima(self, texts: list[str]) -> np.ndarray:
        """Smallest hash of each text's bins, with empty bins filled."""
        split = [text.split() for text in texts]
        split = [words + [""] * (SHINGLE - len(words)) for words in split]
        starts = np.concatenate([[0], np.cumsum([len(words) for words in split])])
        hashes = np.fromiter((self.words[w] for words in split for w in words), np.uint64, int(starts[-1]))
        hashes, text = shingle_hashes(hashes, starts, SHINGLE)
        minima = np.full(len(texts) * BINS, EMPTY)
        np.minimum.at(minima, text * BINS + (hashes >> np.uint64(55)).astype(np.int64), hashes)
        minima = minima.reshape(-1, BINS)
        filled = minima != EMPTY
        alone = filled.sum(axis=1) == 1
        minima[alone] = minima[alone].min(axis=1, keepdims=True)
        row, column = np.nonzero(~filled & ~alone[:, None])
        for donor in self.donors:
            if not len(row):
                break
            found = filled[row, donor[column]]
            minima[row[found], column[found]] = minima[row[found], donor[column[found]]]
            row, column = row[~found], column[~found]
        return minima

    def packed(self, texts: list[str]) -> list[bytes]:
        """Two bins to a byte."""
        low = (self.minima(texts) & np.uint64(2**BITS - 1)).astype(np.uint8)
        data = (low[:, ::2] << BITS | low[:, 1::2]).tobytes()
        size = BINS * BITS // 8
        return [data[i : i + size] for i in range(0, len(data), size)]


def _fingerprinter() -> Fingerprinter:
    return worker_state(Fingerprinter)


@F.arrow_udf(returnType=T.BinaryType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    parts = [p for _, run in slices(texts, 1_000_000) for p in _fingerprinter().packed(run)]
    return pa.array(parts, pa.binary())


def fingerprint(text: Column | str) -> Column:
    """Packed fingerprint of each text."""
    return _fingerprints.asNondeterministic()(whole_text(text))


@F.arrow_udf(returnType=T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated share of common shingles (Jaccard, 0 to 1) of two fingerprints."""
    size = BINS * BITS // 8
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, size) for x in (left, right))
    differ = a ^ b
    equal = ((differ >> BITS == 0).sum(axis=1) + (differ & (2**BITS - 1) == 0).sum(axis=1)) / BINS
    chance = 2.0**-BITS
    return pa.array(np.clip((equal - chance) / (1 - chance), 0, 1))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row that follows by an integer key; the first follows the last.

    Rows are dealt to ranges of the key of about equal size, several for each
    task. The first row of each range also goes to the range before it, so
    each range is finished on its own. Rows without a key come first; rows of equal keys follow each
    other by their columns.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    edges = np.unique(docs.select(F.percentile_approx(order, shares, 10 * ranges)).first()[0] or [])

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, keys.to_numpy(), side="right").astype(np.int32))

    # One row for each range; their number is four times that of the shuffle partitions.
    firsts = docs.select(order.alias("k")).groupBy(range_of("k").alias("r")).agg(F.min("k")).orderBy("r").collect()
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    @F.arrow_udf("array<int>")
    def ranges_of(keys: pa.Array) -> pa.Array:
        own = np.searchsorted(edges, keys.to_numpy(), side="right").tolist()
        also = map(before.get, keys.to_pylist())
        return pa.array([[r] if b is None else [r, b] for r, b in zip(own, also)], pa.list_(pa.int32()))

    # The window deals the rows by range itself. Dealing them in order would first take a sample,
    # for which all columns are computed once more.
    dealt = docs.select(key, *columns, order.alias("_order")).select(
        "*", F.posexplode(ranges_of("_order")).alias("_ahead", "_range")
    )
    window = W.partitionBy("_range").orderBy("_ahead", "_order", *columns)
    following = [F.lead(c).over(window).alias(f"next_{c}") for c in columns]
    return dealt.select(key, *columns, "_ahead", *following).filter("_ahead = 0").drop("_ahead")
