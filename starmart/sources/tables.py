"""Input tables stored as one Parquet dataset per name under a root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("listen_log", "song_catalog", "session_events", "arrivals",
                "city_temperatures", "port_codes", "label_lines")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``root`` (``{root}/{name}.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because the path does not exist yet; any other failure must be raised."""
    return error.getCondition() == "PATH_NOT_FOUND"


def align_columns(frames: Sequence[DataFrame], columns: Sequence[str]) -> tuple[DataFrame, list[dict]]:
    """Project each frame onto ``columns`` and union them by name.

    Returns the union and one report row per frame listing its surplus and missing
    columns. A frame missing a required column raises before anything is read.
    """
    report = []
    for i, df in enumerate(frames):
        have = set(df.columns)
        missing = [c for c in columns if c not in have]
        surplus = [c for c in df.columns if c not in set(columns)]
        report.append({"input": i, "missing": missing, "surplus": surplus})
        if missing:
            raise ValueError(f"input {i} lacks required columns {missing}")
    union = frames[0].select(*columns)
    for df in frames[1:]:
        union = union.unionByName(df.select(*columns))
    return union, report
