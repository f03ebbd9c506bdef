"""Payload builders for external stores, as DataFrame steps that can be checked before delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import col_of, micros


def text_or_null(c: str | Column) -> Column:
    """The value as text, or the word ``null``."""
    return F.coalesce(col_of(c).cast("string"), F.lit("null"))


def event_line(user: str, url: str, ts: str) -> Column:
    """``Event(user=U, url=L, timestamp=T)``, the record format of the text sink."""
    return F.concat(
        F.lit("Event(user="), text_or_null(user),
        F.lit(", url="), text_or_null(url),
        F.lit(", timestamp="), text_or_null(ts),
        F.lit(")"),
    )


def utc_hour_bucket(ts: str | Column) -> Column:
    """``yyyy-MM-dd--HH`` of the UTC hour of a timestamp, whatever the session time zone."""
    us = micros(ts)
    seconds = (us - F.pmod(us, F.lit(1_000_000))) / F.lit(1_000_000)
    seconds = seconds.cast("long")
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))
    hour = F.floor(F.pmod(seconds, F.lit(86_400)) / F.lit(3_600)).cast("int")
    return F.concat(day.cast("string"), F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))


def topic_messages(df: DataFrame, value: str, topic: str) -> DataFrame:
    """One keyless message per row: topic, key (null bytes) and the value text."""
    return df.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), F.col(value).alias("value"))


def last_value_per_key(df: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """The value of each key's last row in ``order``: the final state of a keyed upsert.

    A max-by aggregate, so each task sends at most one partial row per key
    before the shuffle, however many updates a key has.
    """
    return df.groupBy(key).agg(F.max_by(F.col(value), F.struct(*order)).alias(value))


def single_member_documents(df: DataFrame, name: str, value: str, index: str, id_prefix: Column) -> DataFrame:
    """One JSON document per row, ``{<name>: <value>}``, with a stable id.

    The id is the given prefix plus a number among the rows that share it, by
    their content. It depends on the rows alone, so a retry or a replay on
    another cluster produces the same ids and the store overwrites.
    """
    doc = F.to_json(F.create_map(F.col(name), F.col(value)))
    number = F.row_number().over(Window.partitionBy(id_prefix).orderBy(name, value))
    doc_id = F.concat_ws("-", id_prefix.cast("string"), number.cast("string"))
    return df.select(doc_id.alias("doc_id"), F.lit(index).alias("index"), doc.alias("doc"))


def wide_column_cells(df: DataFrame, qualifier: str, row_key: str, family: str, value: str) -> DataFrame:
    """Cells of a wide-column table; puts of one cell overwrite each other, so cells are distinct."""
    return (
        df.select(F.col(qualifier).alias("qualifier"))
        .distinct()
        .select(
            F.lit(row_key).alias("row_key"), F.lit(family).alias("family"), "qualifier", F.lit(value).alias("value")
        )
    )
