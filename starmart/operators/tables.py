"""Versioned Parquet tables for keyed merges and appends.

Parquet files cannot be updated in place and a table cannot be overwritten while it
is being read. Every change therefore writes new immutable segment folders and then
appends one row to the table's version log naming the segments of the new version;
readers take the newest logged version. A crash between the two steps leaves an
unlogged folder that readers never see, so a retried write is safe. An append adds
one segment and reuses the stored ones untouched.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sources.tables import is_missing


class VersionedTable:
    """A table at ``root`` made of immutable segment folders and a version log."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _log(self) -> str:
        return f"{self.root}/_versions"

    def segments(self) -> list[str] | None:
        """Segment folders of the newest version, or None before the first write."""
        try:
            log = self.spark.read.parquet(self._log)
        except AnalysisException as e:
            if not is_missing(e):
                raise
            return None  # the log does not exist until the first write
        row = log.orderBy(F.col("version").desc()).select("paths").first()
        return list(row[0]) if row else None

    def exists(self) -> bool:
        return self.segments() is not None

    def read(self) -> DataFrame:
        paths = self.segments()
        if paths is None or not paths:
            if self.schema is None:
                raise FileNotFoundError(f"table {self.root} has no version yet")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)

    def _write_segment(self, df: DataFrame, partition_by: tuple[str, ...]) -> str:
        path = f"{self.root}/seg-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def _log_version(self, paths: list[str]) -> None:
        entry = self.spark.createDataFrame([(time.time_ns(), paths)], "version long, paths array<string>")
        entry.coalesce(1).write.mode("append").parquet(self._log)

    def replace(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        """Make ``df`` the whole table."""
        self._log_version([self._write_segment(df, partition_by)])

    def append(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        """Add ``df``'s rows; stored segments are kept as they are."""
        self._log_version((self.segments() or []) + [self._write_segment(df, partition_by)])
