"""Drop lines that many documents share, such as menus, footers and licence notes, and keep the first of each.

1. Texts are exploded into lines. A line's key is the line without ASCII white space at its ends, A to Z in lower case.
   Keys are stored as 128-bit hashes, with the line's position and whether its document has held the key before.
2. Documents are counted per key. Keys of enough documents are stored with the smallest doc_id that holds them.
3. Lines with such a key are dropped in all other documents. Only their positions are joined back to the texts.

Keys under ``min_chars`` characters never count, so blank lines and brackets stay. Null texts count as empty, which is one
empty line. Each row counts as a document; rows that share the smallest id all keep the line. Rows with a null id keep
a line only if no row with an id holds it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import work_path
from starmart.sources.tables import read_table

LINES = "doc_id long, text_key long, position int, h1 long, h2 long, again boolean"


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """One row for each line whose key is long enough."""

    def long_enough(key: bytes) -> bool:
        return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars)

    def explode(part: pa.RecordBatch) -> pa.RecordBatch:
        owners, positions, digests, again = [], [], [], []
        for owner, text in enumerate(part.column(2)):
            seen: set[bytes] = set()
            for position, line in enumerate(text.as_buffer().to_pybytes().lower().split(b"\n")):
                key = line.strip()
                if long_enough(key):
                    digest = hashlib.blake2b(key, digest_size=16).digest()
                    owners.append(owner)
                    positions.append(position)
                    digests.append(digest)
                    again.append(digest in seen)
                    seen.add(digest)
        owner, halves = pa.array(owners, pa.int64()), np.frombuffer(b"".join(digests), np.int64)
        return pa.RecordBatch.from_arrays([part.column(0).take(owner), part.column(1).take(owner), pa.array(positions, pa.int32()),
                                           pa.array(halves[::2]), pa.array(halves[1::2]), pa.array(again, pa.bool_())],
                                          names=["doc_id", "text_key", "position", "h1", "h2", "again"])

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                yield explode(batch.slice(at, 1000))

    return texts.select("doc_id", "text_key", "text").mapInArrow(run, LINES)


def drop_repeated_lines(documents: DataFrame, min_documents: int = 2, min_chars: int = 10) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, n_lines, n_dropped and the ``text`` of the lines that stay."""
    spark = documents.sparkSession
    folder = work_path(spark, "repeated_lines")
    texts = (documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("text_key", F.xxhash64("text")))
    _hash_lines(texts, min_chars).write.parquet(f"{folder}/lines")
    lines = spark.read.schema(LINES).parquet(f"{folder}/lines")

    counted = lines.groupBy("h1", "h2").agg(F.count_if(~F.col("again")).alias("n"), F.min("doc_id").alias("keeper"))
    # Stored rows let the join split the partition of a very common line.
    counted.where(F.col("n") >= min_documents).select("h1", "h2", "keeper").write.parquet(f"{folder}/shared")
    shared = spark.read.schema("h1 long, h2 long, keeper long").parquet(f"{folder}/shared")
    dropped = (lines.join(shared, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.collect_set("position").alias("dropped")))

    whole = texts.select("doc_id", "text_key", F.split("text", "\n").alias("lines"))
    joined = whole.join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    rest = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(kept, lambda i: F.col("lines")[i]))
    return joined.select("doc_id", F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                         F.array_join(rest, "\n").alias("text"))


def deduplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines every document shares with an earlier one, and a checksum of the rest."""
    found = drop_repeated_lines(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
