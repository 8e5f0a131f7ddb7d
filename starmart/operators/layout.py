"""Physical layouts: query tables clustered for key lookups, bucketed tables for joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_query_table(df: DataFrame, path: str, partition_key: Sequence[str], clustering: Sequence[str],
                      partitions: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted on the full key.

    Each file then covers a narrow, sorted key range, so a lookup of one partition
    key reads the few files whose min/max statistics can hold it. A partition key with
    many rows spreads over several files.
    """
    key = [*partition_key, *clustering]
    ranged = df.repartitionByRange(partitions, *key) if partitions else df.repartitionByRange(*key)
    ranged.sortWithinPartitions(*key).write.mode("overwrite").parquet(path)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def save_bucketed(df: DataFrame, table: str, buckets: int, by: str, sort_by: Sequence[str]) -> None:
    """Save ``df`` as a catalogue table bucketed on ``by`` and sorted within buckets.

    Joins between tables bucketed alike on the join key read matching buckets
    side by side with no shuffle. Rows with a null key all share one bucket.
    """
    df.write.mode("overwrite").format("parquet").bucketBy(buckets, by).sortBy(*sort_by).saveAsTable(table)


def create_table(spark: SparkSession, table: str, schema: StructType, buckets: int = 0, by: str = "",
                 sort_by: Sequence[str] = ()) -> None:
    """Create ``table`` empty, in place of an earlier one; with ``buckets``, bucketed on ``by`` and sorted within them."""
    layout = f"CLUSTERED BY ({by}) SORTED BY ({', '.join(sort_by)}) INTO {buckets} BUCKETS" if buckets else ""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {layout}")


def append_by_position(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table``, first column to first column whatever their names."""
    df.write.insertInto(table)


def save_table(df: DataFrame, table: str) -> None:
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
