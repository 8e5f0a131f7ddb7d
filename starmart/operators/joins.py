"""Joins on keys of which a few hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SLOT = 250_000


def spread_frequent_keys(rows: DataFrame, records: DataFrame, keys: Sequence[str], record_keys: Sequence[str],
                         by: Sequence[str], rows_per_slot: int = ROWS_PER_SLOT) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join with a column ``slot``, to be compared along with the keys.

    A key gets one slot for every ``rows_per_slot`` of its ``rows``. The columns ``by`` deal the rows to the slots, and each
    slot has its own copy of the key's ``records``, so no task has to sort all rows of a frequent key. Rows whose
    keys are null are spread likewise. Only frequent keys are broadcast, at most one for every ``rows_per_slot`` rows.
    """
    counts = rows.groupBy(F.xxhash64(*keys).alias("__key")).agg(F.count(F.lit(1)).alias("__rows"))
    frequent = F.broadcast(counts.where(F.col("__rows") > rows_per_slot)
                           .select("__key", F.ceil(F.col("__rows") / rows_per_slot).alias("__slots")))
    slots = F.coalesce("__slots", F.lit(1).cast("long"))
    dealt = rows.withColumn("__key", F.xxhash64(*keys)).join(frequent, "__key", "left").withColumn("slot", F.pmod(F.xxhash64(*by), slots))
    copied = (records.withColumn("__key", F.xxhash64(*record_keys)).join(frequent, "__key", "left")
              .withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), slots - 1))))
    return dealt.drop("__key", "__slots"), copied.drop("__key", "__slots")
