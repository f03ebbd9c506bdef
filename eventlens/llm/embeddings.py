"""Near-duplicate vectors by sorted projection passes.

In each pass the signs of random projections give every vector a code, and
vectors are ordered by it. Those that agree in the leading signs stand next to
each other and are compared by exact cosine. Near vectors differ in few signs,
so enough passes bring all but one in a thousand links at the threshold, and
more of the closer ones, together. Pairs that several passes find count once.

Exact copies are compared as one vector. Only vectors of equal labels and
lengths are compared. Null labels, null or zero vectors and those with null or
non-finite components link with nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.groups import in_blocks

#: Vectors that share a window on average, and that are compared at once at most.
TYPICAL, BLOCK = 128, 4096
#: Share of the links at the threshold that all passes may miss.
MISSED = 1e-3


def passes(vectors: int, threshold: float) -> tuple[int, int]:
    """Leading signs of a window, and number of passes, for so many vectors."""
    agree = 1 - math.acos(threshold) / math.pi
    signs = max(1, math.ceil(math.log2(max(vectors, 2) / TYPICAL)))
    return signs, math.ceil(math.log(MISSED) / math.log(1 - agree**signs))


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 0)


def distinct_vectors(table: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """Comparable vectors, each once: ``label``, ``vector``, the smallest ``id`` and the number of ``copies``."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col(label).isNotNull() & value.isNotNull() & finite & F.exists(value, lambda x: x != 0)
    return (
        table.filter(usable).select(F.col(label).alias("label"), value.alias("vector"), F.col(key).alias("id"))
        .groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )


def near_pairs(vectors: DataFrame, threshold: float = 0.98, seed: int = 17) -> DataFrame:
    """Pairs (``a`` < ``b``) of ids of one label whose cosine is at least ``threshold``.

    ``vectors`` has the columns of :func:`distinct_vectors`.
    """
    signs, number = passes(vectors.count(), threshold)

    @F.arrow_udf("array<long>")
    def codes(rows: pa.Array) -> pa.Array:
        lengths = rows.value_lengths().to_numpy()
        found = np.zeros((len(rows), number), np.int64)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            planes = np.random.default_rng(seed).standard_normal((int(length), number * signs))
            positive = (_matrix(rows.take(pa.array(own))) @ planes > 0).reshape(len(own), number, signs)
            found[own] = positive @ (1 << np.arange(signs, dtype=np.int64)[::-1])
        return pa.array(list(found), pa.list_(pa.int64()))

    placed = vectors.select("label", "vector", "id", F.size("vector").alias("length"), F.posexplode(codes("vector")).alias("pass", "code"))
    window = ["label", "length", "pass", "code"]
    dealt = in_blocks(placed, window, "id", F.lit(1), BLOCK)

    def compare(rows: pa.Table) -> pa.Table:
        ids, own = rows["id"].to_numpy(), rows["own"].to_numpy()
        x = _matrix(rows["vector"].combine_chunks())
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        across = rows["first"][0] != rows["second"][0]
        a, b = [], []
        for start in range(0, len(x), 1024):
            i, j = np.nonzero(x[start : start + 1024] @ x.T >= threshold)
            i += start
            wanted = (ids[i] < ids[j]) & ((own[i] != own[j]) | (not across))
            a.append(ids[i[wanted]])
            b.append(ids[j[wanted]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return dealt.groupBy(*window, "first", "second").applyInArrow(compare, "a long, b long").distinct()
