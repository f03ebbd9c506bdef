"""Similarity join of documents on the Jaccard index of their word n-grams.

Exact, in two steps. First, candidates: the hashed n-grams are cut into more
ranges than two similar sets can differ in, so similar sets agree on all of
some range, and a digest of each range brings them together. They agree on several
ranges, in fact, so each set may leave out as many of its digests, less one: the
most frequent ones, which come from common phrases. Connected candidates are
parted once more by their rarest n-grams. Then each group that is left is joined by a prefix tree: the sets, in one global order, share their beginnings in the
tree, a set walks down it counting common n-grams once per shared beginning,
and a branch is left as soon as what remains cannot reach the threshold.

Words are runs without ASCII white space, with A-Z in lower case. A text with
fewer words than an n-gram is one n-gram; null, empty and blank texts have none
and link with nothing. Texts with equal sets are joined as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlens.llm.fingerprints import shingle_hashes
from eventlens.llm.groups import components, in_blocks, setting, settled
from eventlens.llm.texts import WordCache, slices, whole_text, worker_state

#: N-grams that a task holds in one block.
BLOCK = 4_000_000
MIX = np.uint64(0xD6E8FEB86659FD93)


def _hashed_words() -> WordCache:
    return WordCache(xxhash.xxh3_64_intdigest)


def ngram_sets(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of all texts, ascending within each, and where each text starts, with the end."""
    split = [text.encode().lower().split() for text in texts]
    split = [words + [b""] * (size - len(words)) if words else words for words in split]
    starts = np.concatenate([[0], np.cumsum([len(words) for words in split], dtype=np.int64)])
    if starts[-1] == 0:
        return np.zeros(0, np.uint64), starts
    hashes = np.fromiter(map(worker_state(_hashed_words).__getitem__, (w for words in split for w in words)), np.uint64, int(starts[-1]))
    hashes, text = shingle_hashes(hashes, starts, size)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(texts)))])


class Ranges:
    """How many ranges sets are cut into, by size class.

    Sets whose sizes allow the threshold lie in the same class or in
    neighbouring ones, so each is cut for its own class and for the next.
    """

    def __init__(self, percent: int, largest: int):
        first = [1, 1]
        while first[-1] <= largest or len(first) < 4:
            first.append(first[-1] * 100 // percent + 1)
        self.first = np.array(first[1:])
        most = self.first[1:] - 1
        # n-grams that only one of two sets of at most this size has, if they reach the threshold
        self.differ = (100 - percent) * 2 * most // (100 + percent)
        # Ranges on which similar sets must agree: twice as many as the smallest set may leave empty, where possible.
        share, part = percent / 100, (100 - percent) * 2 / (100 + percent)
        for extra in (16, 8, 4, 2, 1):
            ranges = part * (1 + 1 / extra)
            if ranges * np.exp(-share * share / ranges) * 2 <= part / extra:
                break
        self.number = self.differ + np.where(self.differ == 0, 1, 4 + self.differ // extra)

    def digests(self, hashes: np.ndarray, starts: np.ndarray) -> list[list[tuple[int, np.ndarray]]]:
        """For each set and size class, the digests of its ranges and how many of them it may leave out.

        Empty ranges count only for a set that has so many of them that all
        its agreement with another could lie there. The lowest bit of a digest
        tells a set's two classes apart.
        """
        sizes = np.diff(starts)
        text = np.repeat(np.arange(len(sizes)), sizes)
        found: list[list[tuple[int, np.ndarray]]] = [[] for _ in sizes]
        own = np.searchsorted(self.first, sizes, side="right") - 1
        for level in (own, own + 1):
            number = self.number[np.maximum(level, 0)].astype(np.uint64)
            part = ((hashes >> np.uint64(32)) * number[text] >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (text[1:] != text[:-1])])) if len(part) else []
            if not len(cuts):
                break
            mixed = (hashes ^ hashes >> np.uint64(31)) * MIX
            sums = np.add.reduceat(mixed ^ mixed >> np.uint64(29), cuts)
            label = (level[text[cuts]] << 32 | part[cuts]).astype(np.uint64)
            digests = ((sums + label * MIX) * MIX).astype(np.int64)
            ends = np.searchsorted(text[cuts], np.arange(len(sizes) + 1))
            for i in np.flatnonzero(sizes):
                rows = slice(ends[i], ends[i + 1])
                own_digests = digests[rows]
                spare = int(number[i]) - len(own_digests)
                agree = int(number[i]) - int(self.differ[level[i]])
                if spare >= agree:
                    empty = np.setdiff1d(np.arange(int(number[i])), part[cuts[rows]]).astype(np.uint64)
                    empty = ((np.uint64(level[i]) << np.uint64(32) | empty) * MIX * MIX).astype(np.int64)
                    own_digests = np.concatenate([own_digests, empty])
                found[i].append((max(0, agree - spare - 1), own_digests & ~1 | int(level[i]) & 1))
        return found


def _offsets(lists: list) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum([len(part) for part in lists], dtype=np.int64)]).astype(np.int32))


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each of several runs, one run after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class PrefixTree:
    """Sets in one global order, with shared beginnings stored once.

    Nodes are numbered level by level, so that a level is searched at once and
    the children of a node are neighbours.
    """

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.order, sets = np.array(order), [sets[i] for i in order]
        sizes = np.array([len(s) for s in sets])
        self.elements, begin = np.concatenate(sets), np.cumsum(sizes) - sizes
        shared = np.zeros(len(sets), np.int64)  # with the next set in order
        for i, (a, b) in enumerate(zip(sets, sets[1:])):
            short = min(len(a), len(b))
            differs = a[:short] != b[:short]
            shared[i] = differs.argmax() if differs.any() else short
        nodes, ranges = [], [(0, len(sets), 0)]
        for low, high, above in ranges:  # grows while it is read
            depth = int(shared[low : high - 1].min()) if high - low > 1 else int(sizes[low])
            whole = low + int(np.count_nonzero(sizes[low:high] == depth))
            cuts = [whole, *(np.flatnonzero(shared[whole : high - 1] == depth) + whole + 1).tolist(), high] if whole < high else []
            smallest, largest = int(sizes[low:high].min()), int(sizes[low:high].max())
            nodes.append((begin[low] + above, depth - above, depth, smallest, largest, low, whole - low, len(ranges), max(len(cuts) - 1, 0)))
            ranges.extend((a, b, depth) for a, b in zip(cuts, cuts[1:]))
        (self.start, self.length, self.depth, self.smallest, self.largest,
         self.ends, self.ending, self.child, self.children) = np.array(nodes, np.int64).T

    def similar(self, probe: np.ndarray, universe: int, percent: int) -> np.ndarray:
        """Numbers of the sets whose Jaccard index with ``probe`` reaches ``percent``."""
        below = np.zeros(universe + 1, np.int64)
        below[probe + 1] = 1
        member = below[1:].astype(bool)
        below = np.cumsum(below)  # elements of the probe before each place in the order
        node, common, found = np.zeros(1, np.int64), np.zeros(1, np.int64), []
        while len(node):
            length, depth = self.length[node], self.depth[node]
            hits = np.concatenate([[0], np.cumsum(member[self.elements[_spread(self.start[node], length)]])])
            ends = np.cumsum(length)
            common = common + hits[ends] - hits[ends - length]
            last = self.elements[self.start[node] + np.maximum(length, 1) - 1]
            left = len(probe) - np.where(length > 0, below[last + 1], 0)
            most = common + np.minimum(left, self.largest[node] - depth)
            near = 100 * most >= percent * (len(probe) + np.maximum(self.smallest[node], most) - most)
            node, common, depth = node[near], common[near], depth[near]
            whole = node[100 * common >= percent * (len(probe) + depth - common)]
            found.append(self.order[_spread(self.ends[whole], self.ending[whole])])
            common = np.repeat(common, self.children[node])
            node = _spread(self.child[node], self.children[node])
        return np.concatenate(found)


def separate(sets: list[np.ndarray], percent: int) -> Iterator[np.ndarray]:
    """Split sets into groups that no link can cross; gives the set numbers of each group of two or more.

    With the rarest elements first, similar sets share one of the few elements
    that either may lack. Texts around one common passage have only that
    passage in common, so they part here. A part is split again by what is
    rare within it, until it holds together.
    """
    waiting = [np.arange(len(sets))]
    while waiting:
        group = waiting.pop()
        sizes = np.array([len(sets[i]) for i in group])
        text = np.repeat(np.arange(len(group)), sizes)
        _, element, counts = np.unique(np.concatenate([sets[i] for i in group]), return_inverse=True, return_counts=True)
        order = np.lexsort((element, counts[element], text))
        place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rare = place <= (sizes * (100 - percent) // 100)[text]
        element, text = element[order][rare], text[rare]
        label, before = np.arange(len(group)), None
        while before is None or (label != before).any():
            before, least = label, np.full(len(counts), len(group))
            np.minimum.at(least, element, label[text])
            label = label.copy()
            np.minimum.at(label, text, least[element])
            label = label[label]
        order = np.argsort(label, kind="stable")
        found = np.split(group[order], np.flatnonzero(np.diff(label[order])) + 1)
        if len(found) == 1 and len(group) > 1:
            yield group
        waiting += [part for part in found if 1 < len(part) < len(group)]


def joined(ids: np.ndarray, sets: list[np.ndarray], own: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets, without those between sets already connected."""
    across = len(np.unique(own)) > 1
    return [
        link for part in separate(sets, percent)
        for link in _joined(ids[part], [sets[i] for i in part], own[part], percent, across)
    ]


def _joined(ids: np.ndarray, sets: list[np.ndarray], own: np.ndarray, percent: int, across: bool) -> list[tuple[int, int]]:
    names, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Common n-grams first, so that sets share long beginnings.
    rank = np.empty(len(names), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(names))
    ends = np.cumsum([len(s) for s in sets])
    ranked = [np.sort(part) for part in np.split(rank[places], ends[:-1])]
    tree, root, links = PrefixTree(ranked), list(range(len(sets))), []
    members = [1] * len(sets)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    # Once a good part of the sets is connected, only the others look for links: a link has two
    # ends, so those into that part are found from outside, and those inside it no longer matter.
    settled_part = None
    for i, probe in enumerate(ranked):
        if settled_part is not None and top(i) == top(settled_part):
            continue
        for j in tree.similar(probe, len(names), percent).tolist():
            a, b = top(i), top(j)
            if a != b and (own[i] != own[j] or not across):
                root[a] = b
                members[b] += members[a]
                links.append((int(ids[i]), int(ids[j])))
        if settled_part is None and members[top(i)] > len(sets) // 8:
            settled_part = i
    return links


def similar_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80, largest: int = 1 << 31
) -> DataFrame:
    """Each document's number of n-grams and the smallest id that it reaches over links.

    Two documents link when the Jaccard index of their sets of ``size``-word
    n-grams is at least ``percent`` of 100. Columns: the key, ``n_shingles``
    and ``component_id``. The key must be an integer.
    """
    # A text's n-grams take more room than the text, so few texts go to a worker at once.
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"):
        return _similar_groups(docs, key, text, size, percent, largest)


def _similar_groups(docs: DataFrame, key: str, text: str, size: int, percent: int, largest: int) -> DataFrame:
    ranges = Ranges(percent, largest)
    texts = docs.select(F.col(key).cast("long").alias("id"), whole_text(text).alias("text"))

    @F.arrow_udf("array<struct<spare:int,digests:array<long>>>")
    def sets(rows: pa.Array) -> pa.Array:
        found = [classes for _, run in slices(rows, 1_000_000) for classes in ranges.digests(*ngram_sets(run, size))]
        spare = [left_out for classes in found for left_out, _ in classes]
        digests = [own for classes in found for _, own in classes]
        lists = pa.ListArray.from_arrays(_offsets(digests), pa.array(np.concatenate([np.zeros(0, np.int64), *digests])))
        return pa.ListArray.from_arrays(
            _offsets(found), pa.StructArray.from_arrays([pa.array(spare, pa.int32()), lists], ["spare", "digests"])
        )

    @F.arrow_udf("struct<n:long,content:binary>")
    def contents(rows: pa.Array) -> pa.Array:
        number, content = [], []
        for _, run in slices(rows, 1_000_000):
            hashes, starts = ngram_sets(run, size)
            number += np.diff(starts).tolist()
            content += [xxhash.xxh3_128_digest(hashes[a:b].tobytes()) for a, b in zip(starts, starts[1:])]
        return pa.StructArray.from_arrays([pa.array(number, pa.int64()), pa.array(content, pa.binary())], ["n", "content"])

    # One row per text; copies of a set are represented by the smallest id from here on.
    members = texts.select("id", contents.asNondeterministic()("text").alias("s")).select("id", "s.n", "s.content").checkpoint()
    firsts = members.filter("n > 0").groupBy("content").agg(F.min("id").alias("first"), F.first("n").alias("n"))
    firsts = firsts.checkpoint()

    dealt = (
        texts.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
        .select("id", F.inline(sets.asNondeterministic()("text")))
        .select("id", "spare", F.explode("digests").alias("digest"))
    )
    shared = dealt.withColumn("sets", F.count("*").over(W.partitionBy("digest"))).filter("sets > 1")
    # One order for all sets: the rarest digest that two similar sets share is then left out by neither.
    place = F.row_number().over(W.partitionBy("id", F.col("digest").bitwiseAND(1)).orderBy(F.desc("sets"), "digest"))
    telling = shared.withColumn("place", place).filter("place > spare").select("id", "digest")
    least = F.min("id").over(W.partitionBy("digest")).alias("near")
    candidates = telling.select("id", least).filter("id != near").distinct()
    clusters = components(settled(candidates))
    clusters = clusters.union(clusters.select("component", "component").distinct())

    sized = clusters.join(firsts.select(F.col("first").alias("id"), "n"), "id")
    blocks = in_blocks(sized, ["component"], "id", F.col("n"), BLOCK)

    @F.arrow_udf("array<long>")
    def hashed(rows: pa.Array) -> pa.Array:
        found = []
        for _, run in slices(rows, 1_000_000):
            hashes, starts = ngram_sets(run, size)
            found += [hashes[a:b].view(np.int64) for a, b in zip(starts, starts[1:])]
        return pa.array(found, pa.list_(pa.int64()))

    def join(rows: pa.Table) -> pa.Table:
        grams = [np.asarray(g.values) for g in rows["grams"]]
        links = joined(rows["id"].to_numpy(), grams, rows["own"].to_numpy(), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    links = (
        texts.join(blocks, "id").select("id", "component", "first", "second", "own", hashed("text").alias("grams"))
        .groupBy("component", "first", "second").applyInArrow(join, "a long, b long")
    )
    linked = components(links).select(F.col("id").alias("first"), "component")
    return (
        members.join(firsts.select("content", "first"), "content", "left")
        .join(linked, "first", "left")
        .select(
            F.col("id").cast(docs.schema[key].dataType).alias(key), F.col("n").alias("n_shingles"),
            F.when(F.col("n") == 0, F.col("id")).otherwise(F.coalesce("component", "first")).alias("component_id"),
        )
    )
