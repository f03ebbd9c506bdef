"""Projections, filters, fan-out, routing and placement of rows across partitions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A task packs its rows each time that this many bytes of them have gathered.
PACK_BYTES = 16 << 20


def fan_out(df: DataFrame, copies: Column, cols: Sequence[str]) -> DataFrame:
    """Emit each row ``copies`` times (zero drops it): a one-to-many map on built-ins."""
    return df.select(F.explode(F.array_repeat(F.struct(*cols), F.coalesce(copies, F.lit(0)))).alias("_r")).select(
        "_r.*"
    )


def split_by_filters(df: DataFrame, filters: Mapping[str, Column], name: str = "branch") -> DataFrame:
    """Tag each row with every branch whose filter holds, in one pass.

    The filters are independent: a row can land in several branches or in
    none. Null filter results count as false.
    """
    tags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(branch)) for branch, cond in filters.items()])
    return df.withColumn(name, F.explode(F.filter(tags, lambda t: t.isNotNull())))


def route_first_match(
    df: DataFrame, rules: Sequence[tuple[str, Column]], default: str, name: str = "route"
) -> DataFrame:
    """Add the route of the first rule that holds, else ``default``."""
    chain = None
    for route, cond in rules:
        cond = F.coalesce(cond, F.lit(False))
        chain = F.when(cond, F.lit(route)) if chain is None else chain.when(cond, F.lit(route))
    return df.withColumn(name, chain.otherwise(F.lit(default)) if chain is not None else F.lit(default))


def with_partition(df: DataFrame, name: str = "partition") -> DataFrame:
    """Add the index of the partition that holds each row."""
    return df.withColumn(name, F.spark_partition_id())


def by_key(df: DataFrame, n: int, *keys: str, alike: Sequence[str] = ()) -> DataFrame:
    """Hash-place rows so equal keys (null included) share one of ``n`` partitions.

    Each task sorts its rows by the keys, then by the columns ``alike``, before it
    sends them. Equal values then lie together, so the shuffled data compresses better.
    """
    return df.sortWithinPartitions(*keys, *alike).repartition(n, *keys)


def evenly(df: DataFrame, n: int) -> DataFrame:
    """Round-robin rows over ``n`` partitions, ignoring keys, to even out skew."""
    return df.repartition(n)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, with their partition in the last column, as one compressed value for each partition."""

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        places, rows = rows.column(rows.num_columns - 1), rows.select(range(rows.num_columns - 1))
        whole = [f.name for f in rows.schema if pa.types.is_int32(f.type) or pa.types.is_int64(f.type)]
        targets, values = pc.unique(places), []
        for target in targets:
            out = pa.BufferOutputStream()
            pq.write_table(
                rows.filter(pc.equal(places, target) if target.is_valid else pc.is_null(places)), out, compression="zstd",
                use_dictionary=[name for name in rows.column_names if name not in whole],
                column_encoding=dict.fromkeys(whole, "DELTA_BINARY_PACKED"),
            )
            values.append(out.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([targets, pa.array(values, pa.binary())], ["place", "rows"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= PACK_BYTES:
            yield packed(held)
            held, size = [], 0
    if held:
        yield packed(held)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that ``_pack`` made into values."""
    for batch in batches:
        for value in batch.column(1):
            yield from pq.ParquetFile(pa.BufferReader(value.as_buffer())).iter_batches(10_000, use_threads=False)


def by_rule(df: DataFrame, n: int, partition_id: Column) -> DataFrame:
    """Place each row in the partition a user rule computes (taken modulo ``n``).

    However many rows there are, ``n`` tasks read them all. So rows travel packed:
    each task compresses those for one partition together, column by column.
    """
    place = F.pmod(partition_id.cast("int"), F.lit(n))
    packed = df.select("*", place.alias("_place")).mapInArrow(_pack, "place int, rows binary")
    return packed.repartitionById(n, F.col("place")).mapInArrow(_unpack, df.schema)
