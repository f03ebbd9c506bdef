"""Groups spelling variants: each rare word with the frequent word it was probably meant to be.

Two words are near if they differ by one inserted, deleted or replaced
character. A word's counts of letters out of fixed groups form a path in a
trie, its length coming first. An edit raises at most one count by one and
lowers at most one by one, so a search that goes down the trie may spend one
surplus and one deficit. The words that it reaches are compared letter by
letter.

The first levels of the trie divide the words among tasks. Each word visits
the branches that its budget allows, and a branch with many words is cut into
blocks, so a task holds one block and streams the words that ask.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.texts import whole_text

#: Characters fall into this many groups, by code point.
GROUPS = 12
#: Ranges of the trie with no more words than this are compared at once.
LEAF = 64
#: Pairs compared at once.
PAIRS = 500_000
#: Words that go down a trie together.
TOGETHER = 100_000
#: Letters of the words that one task holds at once.
BLOCK = 1_000_000


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, one row per word."""
    return np.array(words, f"U{len(words[0])}").view(np.uint32).reshape(len(words), -1)


def group_counts(codes: np.ndarray) -> np.ndarray:
    """How many letters of each group every word has."""
    places = codes % GROUPS + np.arange(len(codes), dtype=np.int64)[:, None] * GROUPS
    return np.bincount(places.ravel(), minlength=len(codes) * GROUPS).reshape(len(codes), GROUPS)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in equal rows differ by exactly one edit; lengths differ by one at most."""
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    short = a.shape[1]
    if short == b.shape[1]:
        return (a != b).sum(1) == 1
    from_start = np.logical_and.accumulate(a == b[:, :short], axis=1).sum(1)
    from_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return from_start + from_end >= short


def half_keys(codes: np.ndarray, letters_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first and of the last letters of every word."""
    factors = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, letters_each + 1, dtype=np.uint64)
    ends = codes[:, :letters_each], codes[:, codes.shape[1] - letters_each :]
    return tuple((part * factors).sum(1, dtype=np.uint64) for part in ends)


class CountTrie:
    """Words of one length, arranged by their group counts.

    The rows are sorted by the counts, so a node of the trie is a range of
    rows that agree in the counts so far.
    """

    def __init__(self, codes: np.ndarray):
        counts = group_counts(codes)
        self.order = np.lexsort(counts.T[::-1])
        self.codes, self.counts = codes[self.order], counts[self.order]

    def near(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an asked row and a row of the trie that are one edit apart."""
        longer, half = self.codes.shape[1] - asked.shape[1], min(self.codes.shape[1], asked.shape[1]) // 2
        counts, budget = group_counts(asked), np.ones(len(asked), np.int64)
        # One edit leaves the first or the last half of the letters as it was.
        firsts, lasts = zip(half_keys(asked, half), half_keys(self.codes, half))
        found = []
        for start, end, rows in self._descend(0, 0, len(self.codes), counts, np.arange(len(asked)), budget * (longer >= 0), budget * (longer <= 0)):
            step = max(1, PAIRS // (end - start))
            for at in range(0, len(rows), step):
                some = rows[at : at + step]
                alike = (firsts[0][some, None] == firsts[1][start:end]) | (lasts[0][some, None] == lasts[1][start:end])
                one, other = np.nonzero(alike)
                one, other = some[one], other + start
                near = one_edit_apart(asked[one], self.codes[other])
                found.append((one[near], other[near]))
        rows, members = (np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 2
        return rows, self.order[members]

    def _descend(self, level, start, end, counts, rows, surplus, deficit) -> Iterator[tuple[int, int, np.ndarray]]:
        """Go down from one node, depth first, with all asked rows whose budget reaches it; gives the leaves."""
        if level == GROUPS or end - start <= LEAF:
            yield start, end, rows
            return
        column = self.counts[start:end, level]
        cuts = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), end - start]
        wanted = counts[rows, level]
        for low, high in zip(cuts, cuts[1:]):
            more = column[low] - wanted
            left, owed = surplus - np.maximum(more, 0), deficit - np.maximum(-more, 0)
            kept = np.flatnonzero((left >= 0) & (owed >= 0))
            if len(kept):
                yield from self._descend(level + 1, start + low, start + high, counts, rows[kept], left[kept], owed[kept])


def runs_of_letters(text: str | Column = "text", least: int = 1) -> Column:
    """The maximal runs of at least so many Latin letters in a text, with A to Z in lower case; a null text has none."""
    run = re.compile(f"[a-z\u00C0-\u00FF]{{{least},}}")

    @F.arrow_udf("array<string>")
    def runs(texts: pa.Array) -> pa.Array:
        # On bytes, lower() changes nothing but A to Z.
        texts = (text.as_py().lower().decode() for text in texts.cast(pa.binary()))
        return pa.array([run.findall(text) for text in texts], pa.list_(pa.string()))

    return runs(whole_text(text))


def frequencies(words: DataFrame, letters_least: int = 7, uses_least: int = 2) -> DataFrame:
    """Distinct words of a column ``word`` that are long and frequent enough, with their number of uses ``n``."""
    long_enough = words.filter(F.length("word") >= letters_least)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= uses_least)


def _shifts(depth: int) -> list[tuple[int, ...]]:
    """How the length and the first counts of two near words can differ."""
    shifts = []
    for longer, *counts in product((-1, 0, 1), repeat=depth + 1):
        if counts.count(1) <= (longer >= 0) and counts.count(-1) <= (longer <= 0):
            shifts.append((longer, *counts))
    return shifts


def _answers(members: pa.Table, trie: CountTrie, asked: pa.Table) -> Iterator[pa.RecordBatch]:
    """For each asked word with near words among the members: how many, and the most frequent one."""
    uses, others = members["n"].to_numpy(), members["word"]
    by_length = sorted(asked["word"].to_pylist(), key=len)
    for _, words in groupby(by_length, len):
        words = list(words)
        rows, found = trie.near(letters(words))
        # Members are in the order of their words, so the smallest of equally frequent ones comes first.
        order = np.lexsort((found, -uses[found], rows))
        rows, first, near = np.unique(rows[order], return_index=True, return_counts=True)
        best = found[order][first]
        columns = [pa.array(words).take(pa.array(rows)), pa.array(near), pa.array(uses[best]), others.take(pa.array(best)).combine_chunks()]
        yield pa.record_batch(columns, ["word", "n_near", "other_n", "other"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Cut batches where the block changes, or where its own words end."""
    for batch in batches:
        blocks, member = batch["block"].to_numpy(), batch["member"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(blocks) != 0) | np.diff(member)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(blocks)]):
            if end > start:
                yield blocks[start], member[start], batch.slice(start, end - start)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer the words that visit each block. Rows come block by block, the block's own words first."""
    for _, stretches in groupby(_stretches(batches), lambda stretch: stretch[0]):
        own, asked, trie = [], [], None
        for _, member, rows in stretches:
            if not member and trie is None:
                if not own:
                    break
                trie = _opened(own)
            own += [rows] * bool(member)
            asked.append(rows)
            if trie and sum(map(len, asked)) >= TOGETHER:
                yield from _answers(*trie, pa.Table.from_batches(asked))
                asked = []
        if own and asked:
            yield from _answers(*(trie or _opened(own)), pa.Table.from_batches(asked))


def _opened(own: list[pa.RecordBatch]) -> tuple[pa.Table, CountTrie]:
    members = pa.Table.from_batches(own)
    return members, CountTrie(letters(members["word"].to_pylist()))


def near_words(counted: DataFrame) -> DataFrame:
    """Words one edit apart from others: ``n_near``, their number, and the most frequent as ``best`` (``n``, ``word``).

    ``counted`` has distinct, non-empty words and their uses ``n``. Of equally frequent
    near words the smallest in code-point order counts.
    """
    counted = counted.select("word", "n")
    # Each level cuts the largest branches to about a quarter.
    depth = 1 + max(0, math.ceil(math.log(max(counted.count(), 1) / 1_000_000, 4)))
    shifts = _shifts(depth)

    @F.arrow_udf("array<int>")
    def path(words: pa.Array) -> pa.Array:
        groups = [[ord(c) % GROUPS for c in word] for word in words.to_pylist()]
        return pa.array([[len(g), *(g.count(level) for level in range(depth))] for g in groups], pa.list_(pa.int32()))

    rows = counted.select("word", "n", path("word").alias("path")).checkpoint()
    sizes = rows.groupBy("path").agg(F.ceil(F.count(F.lit(1)) * F.col("path")[0] / BLOCK).cast("int").alias("blocks"))
    moves = F.array(*[F.array(*map(F.lit, shift)) for shift in shifts])
    visits = rows.select("word", "n", "path", F.explode(moves).alias("move")).select(
        "word", "n", F.zip_with("path", "move", lambda a, b: a + b).alias("path"),
        F.forall("move", lambda step: step == 0).alias("home"),
    )
    dealt = visits.join(sizes, "path").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")) == F.col("part")
    asked = dealt.select(F.xxhash64("path", "part").alias("block"), (F.col("home") & own).alias("member"), "word", "n")
    # A visit costs far more to answer than to send, so the number of tasks follows the visits.
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() * len(shifts) // 50_000)
    found = asked.repartition(tasks, "block").sortWithinPartitions("block", F.desc("member"), "word").mapInArrow(
        _search, "word string, n_near long, other_n long, other string"
    )
    best = F.min(F.struct(-F.col("other_n"), F.col("other"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.struct((-F.col("best.col1")).alias("n"), F.col("best.other").alias("word")).alias("best")
    )


def variants(counted: DataFrame, times: int = 10) -> DataFrame:
    """Every word with its ``form``: the most frequent near word, if it is at least ``times`` as frequent.

    Columns: ``word``, ``form``, ``root`` (reached from the word through
    forms; itself without a form), ``n``, ``n_near`` and ``form_n``, the
    form's own uses. ``counted`` has distinct, non-empty words and their uses
    ``n``. Forms grow at least ``times``-fold, so chains of them are short.
    """
    counted = counted.select("word", "n").checkpoint()
    found = counted.join(near_words(counted), "word", "left")
    accepted = F.col("best.n") >= times * F.col("n")
    rows = found.select(
        "word", F.when(accepted, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(accepted, F.col("best.n")).alias("form_n"),
    ).checkpoint()
    roots = rows.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Each step doubles how far a word has followed its forms.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots = roots.checkpoint()
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return rows.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
