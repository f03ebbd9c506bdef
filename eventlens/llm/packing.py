"""Packing tokenized documents into training sequences of a fixed window.

Each document becomes its token ids and a closing id. Documents longer than
a window are first cut into full windows; what remains is placed by best-fit
decreasing: longest piece first, each into the open window with the least
room that still holds it, found in a segment tree over remaining capacities.

Every task packs the documents it reads, a bounded number of tokens at a time,
so nothing is shuffled and memory does not grow with the input. Windows left
with much room are opened again for the next documents. At a task's end they
are cut into sequences whose lengths are powers of two, which need no padding.

Null and empty texts hold the closing id alone; repeated rows are packed as
often as they occur; an empty table gives no rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from eventlens.llm.texts import WordCache, slices, whole_text, worker_state


#: Marks that form tokens of their own after a word; an apostrophe may start a contraction.
PUNCTUATION = string.punctuation.replace("'", "")


class WordTokenizer:
    """Ids of texts under a tokenizer that drops white space and case.

    Such a tokenizer treats each word alone, so each word is encoded once.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.words = WordCache(self._encode, 500_000)

    def _encode(self, word: str) -> bytes:
        # Latin letters have no parts that could join across these cuts.
        if max(word, default="") <= "\xff":
            if (lower := word.lower()) != word:
                return self.words[lower]
            stem = word.rstrip(PUNCTUATION)
            if stem != word and stem[-1:].isalpha():
                return self.words[stem] + self.words[word[len(stem) :]]
            if word.isascii() and word.isalpha():
                return np.array([t.id for t in self.model.tokenize(word)], np.uint32).tobytes()
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, np.uint32).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


class OpenWindows:
    """Windows with room left, found by the least room that suffices."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: dict[int, list[int]] = {}

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self.by_room.setdefault(room, []).append(window)
            self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the tightest window with room for ``need``, and its room."""
        node, count = self.leaves + need, self.count
        if not count[node]:
            # Climb to the first subtree on the right that holds a window, then go down its left edge.
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit(lengths: list[int], window: int) -> list[list[int]]:
    """Group pieces, none longer than ``window``, into windows; returns piece numbers by window."""
    windows: list[list[int]] = []
    rooms = OpenWindows(window)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = rooms.take(lengths[piece])
        if found is None:
            found = len(windows), window
            windows.append([])
        windows[found[0]].append(piece)
        rooms.put(found[0], found[1] - lengths[piece])
    return windows


class Packer:
    """Packs pieces (document, start, document's tokens, ids) and numbers the sequences."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.pending: list[tuple] = []

    def add(self, document, ids: np.ndarray) -> None:
        for start in range(0, len(ids), self.window):
            self.pending.append((document, start, len(ids), ids[start : start + self.window]))

    def _place(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for document, start, total, ids in pieces:
            yield document, start, len(ids), total, self.sequence, offset, ids.tobytes()
            offset += len(ids)
        self.sequence += 1

    def pack(self, last: bool) -> Iterator[tuple]:
        """Rows of the windows that are full enough; the others wait, or are cut if this is the end."""
        pieces, self.pending = self.pending, []
        spare = []
        for numbers in best_fit([len(p[3]) for p in pieces], self.window):
            chosen = [pieces[i] for i in numbers]
            if self.window - sum(len(p[3]) for p in chosen) <= self.window // 128:
                yield from self._place(chosen)
            else:
                spare.append(chosen)
        if not last:
            self.pending = [piece for chosen in spare for piece in chosen]
            return
        for chosen in spare:
            while chosen:
                size = 1 << (sum(len(p[3]) for p in chosen).bit_length() - 1)
                head = []
                while size:
                    document, start, total, ids = chosen.pop(0)
                    head.append((document, start, total, ids[:size]))
                    if len(ids) > size:
                        chosen.insert(0, (document, start + size, total, ids[size:]))
                    size -= len(head[-1][3])
                yield from self._place(head)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    window: int = 2048,
    closing_id: int = 1,
    key: str = "doc_id",
    text: str = "text",
    tokens_at_once: int = 4_000_000,
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``tokenizer`` is the definition (JSON) of a tokenizer that ignores white
    space and case. One row per piece: the key, start and length within the
    document's ids, doc_tokens, sequence_id, offset within the sequence, and
    tokens (little-endian unsigned 32-bit ids). Sequence ids are unique over
    the table; their order has no meaning. Other columns are not carried.
    """
    id_type = docs.schema[key].dataType
    schema = T.StructType([
        T.StructField(key, id_type), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()), T.StructField("tokens", T.BinaryType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state(WordTokenizer, tokenizer)
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        end = np.array([closing_id], np.uint32).tobytes()
        key_type = None

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            if packed := list(packer.pack(last)):
                columns = list(zip(*packed))
                types = [key_type, *[pa.int64()] * 5, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        waiting = 0
        for batch in batches:
            key_type = batch.column(0).type
            for first, run in slices(batch.column(1)):
                for document, words in zip(batch.column(0).slice(first, len(run)).to_pylist(), run):
                    ids = np.frombuffer(encoder.encode(words) + end, "<u4")
                    packer.add(document, ids)
                    waiting += len(ids)
                    if waiting >= tokens_at_once:
                        yield from rows(False)
                        waiting = 0
        if key_type is not None:
            yield from rows(True)

    return docs.select(key, whole_text(text).alias("text")).mapInArrow(pack, schema)
