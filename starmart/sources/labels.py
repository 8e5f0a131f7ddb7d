"""Code-label dictionaries: ``value NAME`` blocks of ``code = 'label'`` pairs.

A block starts at a ``value NAME`` line and ends at the first ``;`` after it, either
on its last pair's line or on a line of its own. Comments ``/* ... */`` are removed
before pairs are read, so a comment such as ``1 = Business`` never becomes a pair,
also when it spans lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# One side of a pair: quoted text with '' for a quote, or a bare token.
_SIDE = r"('(?:[^']|'')*'|[^\s=';]+)"
_PAIR = _SIDE + r"\s*=\s*" + _SIDE
_VALUE = r"^\s*value\s+(\S+)"


def _unquote(side):
    quoted = side.startswith("'") & side.endswith("'") & (F.length(side) >= 2)
    inner = F.regexp_replace(F.substring(side, F.lit(2), F.length(side) - 2), "''", "'")
    return F.trim(F.when(quoted, inner).otherwise(side))


def code_label_lookup(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Lines of a dictionary (numbered) to ``(format, code, label, name)`` rows.

    ``format`` drops a leading ``$``; ``name`` is the label up to its first comma.
    The input is a fixed code list, so joining its lines to one text and ordering them in one window is cheap.
    """
    numbered = F.array_sort(F.collect_list(F.struct(F.col(line_no).alias("n"), F.col(line).alias("line"))))
    text = lines.agg(F.array_join(F.transform(numbered, lambda x: x["line"]), "\n").alias("text"))
    body = F.regexp_replace("text", r"(?s)/\*.*?\*/", "")
    staged = text.select(F.posexplode(F.split(body, "\n")).alias("n", "body"))
    is_value = staged.body.rlike(_VALUE)
    ends = F.instr(F.regexp_replace("body", _PAIR, ""), ";") > 0
    w = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_before = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    marked = staged.select(
        "n", "body",
        F.max(F.when(is_value, F.col("n"))).over(w).alias("block_start"),
        F.max(F.when(ends, F.col("n"))).over(w_before).alias("last_end"),
        F.last(F.when(is_value, F.regexp_extract("body", _VALUE, 1)), ignorenulls=True).over(w).alias("fmt"),
    )
    inside = marked.where(F.col("block_start").isNotNull()
                          & (F.col("last_end").isNull() | (F.col("last_end") < F.col("block_start"))))
    text = F.when(F.col("n") == F.col("block_start"), F.regexp_replace("body", _VALUE, "")).otherwise(F.col("body"))
    pairs = inside.select("fmt", F.explode(F.regexp_extract_all(text, F.lit(_PAIR), 0)).alias("pair"))
    code = _unquote(F.regexp_extract("pair", _PAIR, 1))
    label = _unquote(F.regexp_extract("pair", _PAIR, 2))
    out = pairs.select(F.regexp_replace("fmt", r"^\$", "").alias("format"), code.alias("code"), label.alias("label"))
    return out.withColumn("name", F.trim(F.substring_index("label", ",", 1)))


def read_dictionary_lines(spark: SparkSession, path: str) -> DataFrame:
    """A dictionary text file as numbered lines ``(line_no, line)``, read as one whole text."""
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line"))
    return lines.select((F.col("pos") + 1).cast("long").alias("line_no"), "line")
