"""Chat examples: every assistant turn becomes a training example of its own.

The context of an example is all turns before its reply, and only the reply is
trained on. Turns are set into a template whose marks are escaped inside texts,
so any text, marks included, is read back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A turn is START, role, line end, text, END. A backslash before a mark or another backslash makes it plain text.
START, END = "### ", "</turn>\n"
TRAINED = "assistant"
#: Characters that an output batch holds before it is sent on.
BATCH = 8_000_000

_MARKS = re.compile(r"\\|### |</turn>")
_ESCAPED = re.compile(r"\\(\\|### |</turn>|\n)")
_TURN = re.compile(r"### ((?:[^\\\n]++|\\.)*+)\n((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)

EXAMPLES = "conv_id long, example long, context string, target string"


def escape(text: str) -> str:
    return _MARKS.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def head(role: str) -> str:
    """What stands before a turn's text; a line end inside a role is escaped as well."""
    return START + escape(role).replace("\n", "\\\n") + "\n"


def turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return ((unescape(turn[1]), unescape(turn[2])) for turn in _TURN.finditer(formatted))


def examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: ``context``, all before the reply, and ``target``, the reply with its end mark.

    Input columns are ``conv_id``, ``turn``, ``role`` and ``text``; null roles
    and texts count as empty ones. Turns go by ``turn``, nulls first, and
    equal ones by role and text; repeated rows are turns of their own. Turns
    behind the last reply come as one more example with a null target, as
    context only, so no turn is lost. The examples of a conversation are
    numbered from 0 and follow each other in one partition.

    An example repeats its context, so the output of a conversation grows
    with the square of its replies. A task holds one conversation's text.
    """
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return dealt.select("conv_id", "role", "text").mapInArrow(_expand, EXAMPLES)


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``BATCH`` characters."""
    schema = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("context", pa.string()), ("target", pa.string())])

    def batch(kept: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)

    kept, chars = [], 0
    for row in rows:
        kept.append(row)
        chars += len(row[2]) + 100
        if chars >= BATCH:
            yield batch(kept)
            kept, chars = [], 0
    if kept:
        yield batch(kept)


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Examples of conversations whose turns follow each other."""

    def rows() -> Iterator[tuple]:
        current, number, context, waiting = None, 0, "", []
        for batch in batches:
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != current:
                    if waiting:
                        yield current, number, context + "".join(waiting), None
                    current, number, context, waiting = conv_id, 0, "", []
                waiting.append(head(role))
                reply = escape(text) + END
                if role == TRAINED:
                    context += "".join(waiting)
                    yield conv_id, number, context, reply
                    number, context, waiting = number + 1, context + reply, []
                else:
                    waiting.append(reply)
        if waiting:
            yield current, number, context + "".join(waiting), None

    return _batches(rows())


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def digests(formatted: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    ``formatted`` comes from ``examples``. Counts and hashes all turns, with
    their roles, and the text that is trained on; ``formatted_chars`` is the
    length of all examples together.
    """
    return formatted.mapInArrow(_read_back, DIGESTS)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def result() -> tuple:
        # The last example holds all turns.
        whole, count = hashlib.sha256(), 0
        for role, text in turns(last):
            whole.update(f"{role}\n{text}\n".encode())
            count += 1
        return current, count, whole.hexdigest(), trained, loss.hexdigest(), length

    current, last, trained, loss, length = None, "", 0, hashlib.sha256(), 0
    for batch in batches:
        rows = []
        for conv_id, number, context, target in zip(*(column.to_pylist() for column in batch.columns)):
            if number == 0:
                if last:
                    rows.append(result())
                current, trained, loss, length = conv_id, 0, hashlib.sha256(), 0
            last = context + (target or "")
            length += len(last)
            if target is not None:
                text = unescape(target.removesuffix(END))
                trained += len(text)
                loss.update(text.encode())
        if rows:
            yield _digest_batch(rows)
    if last:
        yield _digest_batch([result()])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in DIGESTS.split(", ")]
    return pa.record_batch([pa.array(column) for column in zip(*rows)], names)
