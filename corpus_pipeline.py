"""Turn crawled documents into packed training windows, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder of input tables. All but the last
return the documents' own columns. ``run`` stores every stage's result, so a later stage never depends on the
executors of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import remove_contamination
from starmart.llm.near_duplicates import group_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.repeated_strings import KEY, remove_repeated_strings, text_keys
from starmart.llm.tokens import model_path
from starmart.llm.toxicity import drop_toxic, train
from starmart.session import work_path
from starmart.sources.tables import read_table


def _recount(documents: DataFrame) -> DataFrame:
    """Bring the length column in line with a changed text."""
    return documents.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else documents


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a sentence-level scorer, trained on the labels, finds toxic."""
    return drop_toxic(docs, train(docs, read_table(spark, sf_dir, "labels")))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of rows that repeat id and text."""
    groups = group_near_duplicates(docs)
    surplus = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every 200-byte string that occurs twice out of all texts; documents with nothing left go."""
    changed = remove_repeated_strings(docs).where("n_removed > 0").select(*(F.col(c).alias(f"_{c}") for c in KEY), F.col("kept").alias("_kept"))
    key, size = text_keys()
    joined = docs.join(changed, (key == F.col("_text_key")) & (size == F.col("_n_bytes")), "left")
    # A cut can fall inside a character; its remains become replacement characters, which go too.
    rest = F.replace(F.make_valid_utf8(F.col("_kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    cleaned = joined.where("_kept is null or octet_length(_kept) > 0").withColumn("text", F.when(F.col("_kept").isNull(), F.col("text")).otherwise(rest))
    return _recount(cleaned.select(docs.columns))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of all texts; documents made mostly of them go."""
    return _recount(remove_contamination(docs, read_table(spark, sf_dir, "benchmark")))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack their tokens into windows of 4096."""
    return pack_documents(docs, model_path())


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_near_copy),
    ("repeated strings", cut_repeated_strings),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    folder = work_path(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
