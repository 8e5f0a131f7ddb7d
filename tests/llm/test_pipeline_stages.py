"""Pipeline stages on small invented documents."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_cut_repeated_strings_keeps_columns_and_other_text(spark):
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = [(1, f"first opening {passage}"), (2, f"{passage} second ending"), (3, "left alone"), (4, passage), (5, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").select("*", F.length("text").cast("long").alias("n_chars"), F.lit("x").alias("kept"))
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeated_strings(spark, documents, "").collect()}
    assert {i: r.text for i, r in found.items()} == {1: "first opening ", 2: " second ending", 3: "left alone", 5: None}
    assert found[1].n_chars == 14 and all(r.kept == "x" for r in found.values())
