"""Keyed reductions and merges: first or last row per key, insert-ignore, upserts.

Every reduction is a ``groupBy`` with an aggregate over a struct, so Spark combines
rows map-side before the shuffle and a hot key never lands whole in one task.
"Nulls last" is encoded with an ``isNull`` flag ahead of each order column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_fields(order: Sequence[str], nulls_last: bool) -> list[Column]:
    fields = []
    for i, c in enumerate(order):
        flag = F.col(c).isNull() if nulls_last else F.col(c).isNotNull()
        fields += [flag.alias(f"__o{i}n"), F.col(c).alias(f"__o{i}")]
    return fields


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str], last: bool = False, nulls_last: bool = True) -> DataFrame:
    """One row per key: the ``values`` of the row first (or last) in ``order``.

    Ties on the whole order are broken by the values themselves, smallest first
    (largest when ``last``), so the result never depends on partitioning.
    """
    packed = F.struct(*_order_fields(order, nulls_last),
                      *[F.col(v).alias(f"__v{i}") for i, v in enumerate(values)])
    agg = F.max(packed) if last else F.min(packed)
    reduced = df.groupBy(*keys).agg(agg.alias("__pick"))
    return reduced.select(*keys, *[F.col(f"__pick.__v{i}").alias(v) for i, v in enumerate(values)])


def pick_first_and_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], first_values: Sequence[str],
                        last_values: Sequence[str], last_prefix: str = "last_") -> DataFrame:
    """One row per key with the first row's ``first_values`` and the last row's ``last_values``
    (renamed with ``last_prefix``), from a single aggregation and one shuffle."""
    def packed(values, tag):
        return F.struct(*_order_fields(order, True), *[F.col(v).alias(f"__{tag}{i}") for i, v in enumerate(values)])
    reduced = df.groupBy(*keys).agg(F.min(packed(first_values, "f")).alias("__first"),
                                    F.max(packed(last_values, "l")).alias("__last"))
    return reduced.select(*keys, *[F.col(f"__first.__f{i}").alias(v) for i, v in enumerate(first_values)],
                          *[F.col(f"__last.__l{i}").alias(last_prefix + v) for i, v in enumerate(last_values)])


def insert_ignore(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Stored rows win; each key absent from ``stored`` gets the batch's first row."""
    values = [c for c in stored.columns if c not in keys]
    first = pick_per_key(batch, keys, order, values).select(*stored.columns)
    new = first.join(stored.select(*keys), list(keys), "left_anti")
    return stored.unionByName(new)


def upsert_columns(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
                   update: Sequence[str], first_order: Sequence[str],
                   last_order: Sequence[str]) -> DataFrame:
    """Insert new keys; for known keys replace only ``update`` columns with the batch's latest.

    ``first_order`` picks the row that fills a new key's other columns; ``last_order``
    picks the row whose ``update`` values win, stored rows included.
    """
    keep = [c for c in stored.columns if c not in keys and c not in update]
    first = pick_per_key(batch, keys, first_order, keep)
    new_rows = first.join(stored.select(*keys), list(keys), "left_anti")
    base = stored.select(*keys, *keep).unionByName(new_rows)
    cols = list(dict.fromkeys([*keys, *update, *last_order]))
    latest = pick_per_key(stored.select(*cols).unionByName(batch.select(*cols)), keys, last_order, update, last=True)
    return base.join(latest, list(keys), "left").select(*stored.columns)


def last_write_wins(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    values: Sequence[str]) -> DataFrame:
    """One row per key, the row largest by ``order`` (nulls smallest)."""
    return pick_per_key(df, keys, order, values, last=True, nulls_last=False)


LOAD_MODES = {"delete-load": "overwrite", "truncate": "overwrite", "append": "append"}


def load_mode(mode: str) -> str:
    """Map a dimension load mode to a writer mode; unknown modes raise before any write."""
    try:
        return LOAD_MODES[mode]
    except KeyError:
        raise ValueError(f"unknown load mode {mode!r}; use one of {sorted(LOAD_MODES)}") from None
