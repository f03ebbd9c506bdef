"""Byte-level BPE: texts to token ids and back.

A text is cut by the vocabulary's split pattern, and each piece is encoded on
its own. Within a piece an Aho-Corasick automaton lists the tokens that match
at each position; the encoder takes the longest and steps back to a shorter
one when two neighbours could not stand side by side after merging. Whether
they can is decided once per pair and remembered, so the work is linear in
the text and the result is that of applying all merges by rank.

Null text counts as empty and gives no ids. Any text decodes to its own UTF-8.
"""

from __future__ import annotations

import base64
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.llm.texts import WordCache, lists, slices, whole_text, worker_state

#: Cuts a text into the pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairCodec:
    """Encoder and decoder of one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        # One Latin-1 character stands for one byte.
        self.ranks = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self.split = regex.compile(pattern).findall
        self.space_run = regex.compile(r" \s").search
        self.longest_token = max(map(len, self.ranks), default=0)
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token, rank)
        self.fitting = WordCache(lambda pair: self._fits(*pair))
        self.pieces = WordCache(self._encode_piece)
        self.words = WordCache(self._encode_word)
        table = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            table[rank] = token.encode("latin-1")
        self.table = pa.array(table, pa.large_binary())

    def merged(self, piece: str) -> list[str]:
        """Tokens of a piece by the definition: join the lowest-ranked neighbours, again and again."""
        none = 1 << 62
        rank_of = self.ranks.get
        parts = list(piece)
        ranks = [rank_of(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < none:
            i = ranks.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] + parts[i + 1], none)
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] + parts[i], none)
        return parts

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging leaves the border between two tokens (or a first token) as it is."""
        return self.merged(left + right) == ([left, right] if left else [right])

    def tokens(self, piece: str) -> list[str]:
        """Tokens of one piece, from its longest matches with steps back."""
        if piece in self.ranks:
            return [piece]
        # The valid tokens of a prefix are unique, so a position that was
        # given up is never reached again and the work stays linear.
        ranks, fitting, longest, most = self.ranks, self.fitting, self.automaton.longest_prefix, self.longest_token
        found: list[str] = []
        before, at = "", 0
        end = longest(piece[:most])
        while at < len(piece):
            while end and not ((token := piece[at : at + end]) in ranks and fitting[before, token]):
                end -= 1
            if end:
                found.append(token)
                before, at = token, at + end
                end = longest(piece[at : at + most])
            else:
                at, end = at - len(before), len(before) - 1
                found.pop()
                before = found[-1] if found else ""
        return found

    def _encode_piece(self, piece: str) -> bytes:
        tokens = self.tokens(piece if piece.isascii() else piece.encode().decode("latin-1"))
        return array("i", map(self.ranks.__getitem__, tokens)).tobytes()

    def _encode_word(self, word: str) -> bytes:
        if word[1:].isalpha() and word[0] == " ":
            return self._encode_piece(word)
        return b"".join(map(self.pieces.__getitem__, self.split(word)))

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed 32-bit integers.

        A space followed by anything but white space always starts a piece,
        so a text without longer runs of space is looked up word by word.
        """
        if self.space_run(text):
            return b"".join(map(self.pieces.__getitem__, self.split(text)))
        first, *rest = text.split(" ")
        return b"".join(map(self.words.__getitem__, [first, *map(" ".__add__, rest)]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each row of ids."""
        offsets = ids.offsets.to_numpy()
        flat = self.table.take(ids.values.slice(int(offsets[0]), int(offsets[-1] - offsets[0])))
        ends = np.frombuffer(flat.buffers()[1], np.int64)[: len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
        borders = ends[offsets - offsets[0]]
        joined = flat.buffers()[2] or pa.py_buffer(b"")
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer((borders - borders[0]).astype(np.int32)), joined]
        )


def _codec(rank_file: bytes, pattern: str) -> BytePairCodec:
    return worker_state(BytePairCodec, rank_file, pattern)


def encode(text: Column | str, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each text, as an array column.

    ``rank_file`` is the file's content, so executors need no copy of it.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        codec = _codec(rank_file, pattern)
        return lists([codec.encode(text) for _, run in slices(texts) for text in run])

    # So declared, Spark runs it once per row however many columns use the ids.
    return ids.asNondeterministic()(whole_text(text))


def round_trip(text: Column | str, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Struct of each text's token ids and the bytes that they decode to.

    Both come from one Python worker, which keeps one copy of the vocabulary.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def coded(texts: pa.Array) -> pa.Array:
        codec = _codec(rank_file, pattern)
        ids = lists([codec.encode(text) for _, run in slices(texts) for text in run])
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    return coded.asNondeterministic()(whole_text(text))


def decode(ids: Column | str, rank_file: bytes) -> Column:
    """The UTF-8 bytes that each array of token ids stands for."""

    @F.arrow_udf("binary")
    def text(rows: pa.Array) -> pa.Array:
        return _codec(rank_file, SPLIT_PATTERN).decode(rows)

    return text(ids)
