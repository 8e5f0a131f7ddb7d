"""One run at a time on an output folder, by a lock file that the file system creates atomically."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class RunInProgress(RuntimeError):
    """Another run holds the lock."""


@contextmanager
def run_lock(spark: SparkSession, path: str) -> Iterator[None]:
    """Hold the lock file ``path`` while the block runs; raise :class:`RunInProgress` if it exists.

    The lock has no time limit, so a long run never loses it. A run whose process died leaves the
    file behind; delete it once that run is known to have ended.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    try:
        created = files.createNewFile(target)
    except Exception as e:
        if not files.exists(target):
            raise
        raise RunInProgress(f"another run holds {path}") from e
    if not created:
        raise RunInProgress(f"another run holds {path}")
    try:
        yield
    finally:
        files.delete(target, False)
