"""Fill-in-the-middle examples: texts whose middle part is moved behind the rest, to be predicted from both sides.

A text is held as a piece table: descriptors of stretches of buffers that
never change, one buffer with the text and one with the sentinels. Cutting
splits descriptors, an arrangement permutes them, and the inverse permutation
restores the text. Hashes run over the stretches, so an arranged text need not
be put together for them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.llm.texts import whole_text

#: Marks of the prefix, the suffix and the middle; each is three bytes of the sentinel buffer.
SENTINELS = ("<P>", "<S>", "<M>")
MARKS = "".join(SENTINELS).encode()
#: Orders of six pieces: prefix, middle and suffix, then their sentinels in the order above.
FORMS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class PieceTable:
    """A text as descriptors (buffer, start, end) of stretches of immutable buffers."""

    def __init__(self, buffers: tuple[bytes, ...], pieces: list[tuple[int, int, int]]):
        self.buffers, self.pieces = buffers, pieces

    def cut(self, *places: int) -> PieceTable:
        """Split the first piece at ascending distances from its start."""
        (buffer, start, end), *others = self.pieces
        edges = [start, *(start + place for place in places), end]
        return PieceTable(self.buffers, [(buffer, a, b) for a, b in zip(edges, edges[1:])] + others)

    def arranged(self, order: tuple[int, ...]) -> PieceTable:
        return PieceTable(self.buffers, [self.pieces[k] for k in order])

    def restored(self, order: tuple[int, ...]) -> PieceTable:
        """Undo ``arranged`` with the same order."""
        return self.arranged(tuple(order.index(k) for k in range(len(order))))

    def stretches(self) -> Iterator[memoryview]:
        return (memoryview(self.buffers[buffer])[start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for stretch in self.stretches():
            digest.update(stretch)
        return digest.hexdigest()

    def content(self) -> bytes:
        return b"".join(self.stretches())


def unit_ends(text: bytes) -> np.ndarray:
    """Where the units of a UTF-8 text end: words with the white space before them, and white space at the end."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(space[1:] > space[:-1]) + 1
    return np.append(ends, len(text)) if text else ends


def arrange(text: bytes, key: str, seed: int, plain: int, suffix_first: int) -> tuple[int, str, PieceTable]:
    """Number of units, form and pieces of one text. The draws depend on nothing but the seed and the key."""
    draws = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    first, second, share, kind = (int.from_bytes(draws[k : k + 4]) for k in (0, 4, 8, 12))
    ends = unit_ends(text)
    whole = PieceTable((text, MARKS), [(0, 0, len(text))])
    if not text or share % 100 >= plain or any(mark.encode() in text for mark in SENTINELS):
        return len(ends), "plain", whole
    form = "spm" if kind % 100 < suffix_first else "psm"
    places = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    cuts = [int(ends[place - 1]) if place else 0 for place in places]
    parts = whole.cut(*cuts)
    parts.pieces += [(1, k, k + 3) for k in range(0, len(MARKS), 3)]
    return len(ends), form, parts.arranged(FORMS[form])


def pieces_of(output: bytes, form: str) -> PieceTable:
    """The piece table of an arranged text, cut at its sentinels and put back in order."""
    if form == "plain":
        return PieceTable((output,), [(0, 0, len(output))])
    order, cuts = FORMS[form], []
    for mark in order[::2]:
        at = output.index(SENTINELS[mark - 3].encode(), cuts[-1] if cuts else 0)
        cuts += [at, at + 3]
    parts = PieceTable((output,), [(0, 0, len(output))]).cut(*cuts[1:]).restored(order)
    return PieceTable(parts.buffers, parts.pieces[:3])


ARRANGED = "struct<n:long,form:string,prefix_chars:long,middle_chars:long,output:string,output_sha256:string>"


def fill_in_middle(text: str | Column, key: str | Column, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> Column:
    """Move the middle of about ``percent`` of the texts behind the rest.

    Gives a struct: ``n`` (units of the text), ``form``, the characters of
    prefix and middle, and the ``output`` with its SHA-256. The form is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix first, ``suffix_first``
    per cent of the moved ones) or ``plain``: the text itself, with null
    lengths. Empty texts, null ones (they count as empty) and texts that hold
    a sentinel stay plain. Equal keys draw equally; a null key counts as an
    empty one.
    """

    @F.arrow_udf(ARRANGED)
    def arranged(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = []
        for value, key in zip(texts.cast(pa.binary()), keys.to_pylist()):
            n, form, table = arrange(value.as_py(), key, seed, percent, suffix_first)
            chars = [None, None]
            if form != "plain":
                parts = table.restored(FORMS[form])
                chars = [len(str(stretch, "utf-8")) for stretch, _ in zip(parts.stretches(), chars)]
            rows.append((n, form, *chars, table.content(), table.sha256()))
        columns = list(zip(*rows)) or [()] * 6
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
        arrays[4] = arrays[4].cast(pa.string())
        return pa.StructArray.from_arrays(arrays, ["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    keyed = F.col(key) if isinstance(key, str) else key
    return arranged(whole_text(text), F.coalesce(keyed.cast("string"), F.lit("")))


def original(output: str | Column, form: str | Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""

    @F.arrow_udf("string")
    def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip(outputs.cast(pa.binary()), forms.to_pylist())
        return pa.array([pieces_of(value.as_py(), form).content() for value, form in pairs], pa.binary()).cast(pa.string())

    return restored(output, form)


def original_sha256(output: str | Column, form: str | Column) -> Column:
    """SHA-256 of the text that ``fill_in_middle`` was given, without putting it together."""

    @F.arrow_udf("string")
    def digests(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip(outputs.cast(pa.binary()), forms.to_pylist())
        return pa.array([pieces_of(value.as_py(), form).sha256() for value, form in pairs], pa.string())

    return digests(output, form)
