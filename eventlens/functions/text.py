"""String expressions for free text and delimited lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.timecols import col_of

# Characters U+0000 to U+0020: what a field trim removes from both ends
# (spaces, tabs, line breaks and other control characters).
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# An optionally signed run of ASCII decimal digits.
SIGNED_INTEGER = r"^[+-]?[0-9]+$"


def space_tokens(line: str | Column) -> Column:
    """Split at every single space, as a Java-style ``split(" ")``.

    Leading and inner empty tokens are kept and trailing ones dropped: an
    empty line gives ``[""]``, a line of only spaces gives ``[]``, and
    ``" a  b "`` gives ``["", "a", "", "b"]``. Tabs and every other character
    stay inside tokens, and nothing is case-folded.
    """
    c = col_of(line)
    body = F.rtrim(c)
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(body == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )


def trim_field(field: str | Column) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.btrim(col_of(field), F.lit(CONTROL_AND_SPACE))


def strict_long(text: str | Column) -> Column:
    """The text as a long if it is a signed decimal integer that fits, else null."""
    c = col_of(text)
    return F.when(c.rlike(SIGNED_INTEGER), c.try_cast("long"))


def split_fields(line: str | Column, delimiter: str) -> Column:
    """Split at every occurrence of a one-character delimiter, keeping empties."""
    return F.split(col_of(line), "\\" + delimiter if delimiter in ".|*+?^$()[]{}\\" else delimiter, -1)
