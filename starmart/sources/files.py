"""JSON, CSV and Parquet file trees.

Readers always take an explicit schema: inference costs a full extra pass over the
input and guesses types differently per file. Text fields are read as text and typed
afterwards with ``try_cast``, so one bad value nulls a cell instead of failing a job.
"""

from __future__ import annotations

import contextlib
import itertools
import re
import uuid
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sources.locations import locate

_JSON_FILES = "{*.json,*.json.gz}"


def scan_json_tree(spark: SparkSession, root: str, schema: StructType | str,
                   with_file: str | None = "source_file", relative_to: str | None = None) -> DataFrame:
    """Every ``*.json`` or ``*.json.gz`` file under ``root`` at any depth, one record per JSON line.

    ``with_file`` adds the file path (relative to ``relative_to`` when given).
    """
    df = (spark.read.schema(schema)
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", _JSON_FILES)
          .option("mode", "PERMISSIVE")
          .json(root))
    return _with_file(df, with_file, relative_to)


def scan_json_glob(spark: SparkSession, pattern: str, schema: StructType | str | None = None,
                   sampling_ratio: float = 1.0) -> DataFrame:
    """JSON lines matching a path glob; without a schema Spark infers one (an extra pass)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("samplingRatio", str(sampling_ratio))
    return reader.json(pattern)


def scan_json_paths(spark: SparkSession, root: str, paths: Sequence[tuple[str, str, str]],
                    with_file: str | None = None) -> DataFrame:
    """JSON lines read as text and mapped through JSON paths: ``(name, '$.path', type)`` each."""
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", _JSON_FILES)
           .text(root))
    cols = [F.get_json_object("value", p).try_cast(t).alias(n) for n, p, t in paths]
    if with_file:
        cols.append(F.col("_metadata.file_path").alias(with_file))
    return raw.select(*cols)


# A null marker no text field holds, so an empty field reads as '' rather than null.
_NO_NULL_MARKER = "\u0000"


def scan_csv_tree(spark: SparkSession, root: str, schema: StructType | str, sep: str = ",",
                  with_file: str | None = "source_file", relative_to: str | None = None,
                  blank_is_null: bool = False, line_breaks: bool = True) -> DataFrame:
    """Every ``*.csv`` under ``root`` with a header row, fields as text, quotes honoured.

    Empty fields read as ``''`` unless ``blank_is_null``. Quoted fields may hold line breaks, so one task reads a
    whole file; pass ``line_breaks=False`` to split very large files whose fields have none.
    """
    df = (spark.read.schema(schema)
          .option("nullValue", "" if blank_is_null else _NO_NULL_MARKER)
          .option("header", "true").option("sep", sep)
          .option("quote", '"').option("escape", '"')
          .option("multiLine", str(line_breaks).lower())
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
          .option("emptyValue", "")
          .csv(root))
    return _with_file(df, with_file, relative_to)


def _with_file(df: DataFrame, name: str | None, relative_to: str | None) -> DataFrame:
    if not name:
        return df
    path = F.col("_metadata.file_path")
    if relative_to:
        prefix = relative_to.rstrip("/") + "/"
        path = F.regexp_replace(path, r"^.*?" + _regex_escape(prefix.split("://")[-1]), "")
    return df.withColumn(name, path)


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def write_csv_quoted(df: DataFrame, path: str, single_file: bool = False) -> None:
    """UTF-8 CSV with a header, every field quoted and spaces kept."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
     .option("header", "true").option("quoteAll", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("encoding", "UTF-8")
     .csv(path))


# Smallest shuffle partition adaptive execution may coalesce to before a partitioned write.
# Spark's default (1 MB) puts a small table's write into one task, which then creates every
# partition folder alone; large tables are unaffected, their partitions being far bigger.
WRITE_MIN_PARTITION_SIZE = "16k"


@contextlib.contextmanager
def _session_conf(spark: SparkSession, values: dict[str, str]):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Files a task keeps open at a time; if its rows belong to more folders, it sorts the rest by folder.
OPEN_FILES = 400


def write_json_folders(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "errorifexists") -> None:
    """Write gzipped JSON lines in folders, for partition columns with up to a few hundred values.

    Each task keeps a file open per folder, so rows are neither shuffled nor sorted first, and a folder gets a file
    from every task that has rows for it.
    """
    with _session_conf(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}):
        df.write.mode(mode).partitionBy(*partition_by).json(path, compression="gzip")


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "overwrite") -> None:
    """Write Parquet, optionally partitioned.

    Partitioned output is rebalanced on the partition columns first: each folder gets
    a few full files rather than one per task, and a partition value holding a large
    share of the rows is split over several tasks by adaptive execution.
    """
    if partition_by:
        with _session_conf(df.sparkSession, {
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": WRITE_MIN_PARTITION_SIZE}):
            df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_UNSAFE_IN_FOLDER = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def _folder(names: Sequence[str], values: Sequence[str | None]) -> str:
    """Folder of a partition, named as Spark names and reads it; null and empty values share one."""
    safe = [_UNSAFE_IN_FOLDER.sub(lambda m: f"%{ord(m[0]):02X}", v) if v else _NO_VALUE for v in values]
    return "/".join(f"{n}={v}" for n, v in zip(names, safe))


def write_parquet_folders(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the table at ``path`` with ``df``, for partition columns with very many values.

    The layout is that of :func:`write_parquet`. On a local disk Spark's writer starts a process for each file to set
    its permissions, which takes far longer than the file itself; here the tasks write the files with Arrow. A task's
    file names depend on its partition only and files appear whole, so a repeated task replaces its own files.
    """
    spark, names = df.sparkSession, list(partition_by)
    rest = [c for c in df.columns if c not in names]
    folders = [F.col(c).cast("string").alias(f"__folder_{i}") for i, c in enumerate(names)]
    # Empties the table. Its mark of success comes last.
    (spark.createDataFrame([], df.schema).write.mode("overwrite").partitionBy(*names)
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path))

    def write(batches):
        system, root = locate(path)
        part = f"part-{TaskContext.get().partitionId():05d}"
        folder = writer = hidden = None
        written = 0

        def finish():
            writer.close()
            system.move(hidden, f"{root}/{folder}/{part}.parquet")

        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys, rows, at = zip(*(c.to_pylist() for c in table.columns[:len(names)])), table.select(rest), 0
            for key, same in itertools.groupby(keys):
                count = sum(1 for _ in same)
                name = _folder(names, key)
                if name != folder:
                    if writer:
                        finish()
                    folder, written = name, written + 1
                    system.create_dir(f"{root}/{folder}", recursive=True)
                    hidden = f"{root}/{folder}/_{part}-{uuid.uuid4().hex}"
                    writer = pq.ParquetWriter(hidden, rows.schema, filesystem=system, store_decimal_as_integer=True)
                writer.write_table(rows.slice(at, count))
                at += count
        if writer:
            finish()
        yield pa.RecordBatch.from_pydict({"folders": pa.array([written], pa.int64())})

    with _session_conf(spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": WRITE_MIN_PARTITION_SIZE}):
        # Null and empty values share a folder, so they have to follow each other.
        order = [F.coalesce(F.col(f.name), F.lit("")) for f in df.select(*folders).schema]
        (df.hint("rebalance", *names).select(*folders, *rest).sortWithinPartitions(*order)
         .mapInArrow(write, "folders long").write.format("noop").mode("overwrite").save())
    system, root = locate(path)
    with system.open_output_stream(f"{root}/_SUCCESS"):
        pass


def read_parquet_footers(spark: SparkSession, path: str) -> DataFrame:
    """One row per Parquet file of a table in folders: ``file`` (below ``path``), its ``columns`` with types, and its ``rows``.

    Before Spark reads a table, the driver lists all its files and holds them with their partition values, and each file then takes
    milliseconds to open. With a folder per artist that takes far longer than the rows; here the tasks list the folders and open the files.
    """
    system, root = locate(path)
    tasks = 4 * spark.sparkContext.defaultParallelism

    def entries(folder, recursive=False):
        found = system.get_file_info(fs.FileSelector(f"{root}/{folder}", recursive=recursive))
        return [e.path[len(root):].strip("/") for e in found if not e.base_name.startswith(("_", "."))]

    def inner_folders(batches):
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_pydict({"entry": pa.array(entries(folder), pa.string())})

    def footers(batches):
        for batch in batches:
            rows = []
            for entry in batch.column(0).to_pylist():
                for file in [entry] if entry.endswith(".parquet") else [e for e in entries(entry, recursive=True) if e.endswith(".parquet")]:
                    with system.open_input_file(f"{root}/{file}") as f:
                        opened = pq.ParquetFile(f)
                        rows.append((file, ", ".join(f"{c.name} {c.type}" for c in opened.schema_arrow), opened.metadata.num_rows))
            names, columns, counts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({"file": pa.array(names, pa.string()), "columns": pa.array(columns, pa.string()),
                                              "rows": pa.array(counts, pa.int64())})

    return (spark.createDataFrame([(e,) for e in entries("")], "folder string").repartition(tasks).mapInArrow(inner_folders, "entry string")
            .repartition(tasks).mapInArrow(footers, "file string, columns string, rows long"))


def scan_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a written table back; pass the schema to keep partition columns' types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def replace_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back."""
    write_parquet(df, path)
    return scan_parquet(df.sparkSession, path, df.schema)
