"""Surrogate keys: dense sequences, unique ids and content hashes.

``dense_sequence`` numbers rows 1..N (or from any start) in a total order without
funnelling the table through one partition: rows are range-partitioned and sorted
on the order, each partition's row count is taken from a checkpointed copy, and a
per-partition offset (one small row per partition) is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits
_ROW_MASK = (1 << _ROW_BITS) - 1


def sort_key(columns: Sequence[str | Column], nulls_last: bool = True,
             descending: bool = False) -> list[Column]:
    """Sort expressions for the given columns with an explicit null position."""
    out = []
    for c in columns:
        col = F.col(c) if isinstance(c, str) else c
        if descending:
            out.append(col.desc_nulls_last() if nulls_last else col.desc_nulls_first())
        else:
            out.append(col.asc_nulls_last() if nulls_last else col.asc_nulls_first())
    return out


def dense_sequence(df: DataFrame, order: Sequence[Column], name: str = "id",
                   start: int | Column = 1, partitions: int | None = None, ranged: bool = False) -> DataFrame:
    """Add ``name`` numbering rows ``start, start+1, ...`` in ``order``.

    ``order`` holds sort expressions (use :func:`sort_key`); rows that tie on the
    whole order take consecutive numbers in an unspecified order. The ranged and
    sorted rows are checkpointed to the shared checkpoint folder, so the counts and
    the numbering see the same partitions even after a lost executor. Pass
    ``ranged=True`` when ``df`` is already range-partitioned on ``order``.
    """
    if not order:
        raise ValueError("dense_sequence needs a sort order")
    if not ranged:
        df = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = df.sortWithinPartitions(*order).withColumn("__mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a bounded table, so a single-partition window and a broadcast are safe.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), part == F.col("__part"), "inner")
    value = start_col.cast("long") + F.col("__offset") + F.col("__mid").bitwiseAND(F.lit(_ROW_MASK))
    return numbered.withColumn(name, value).drop("__mid", "__part", "__offset")


def unique_key(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique 64-bit id with gaps; store the result before using the ids twice."""
    return df.withColumn(name, F.monotonically_increasing_id())


def md5_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts' text joined directly; null when any part is null."""
    return F.md5(F.concat(*[p.cast("string") for p in parts]))
