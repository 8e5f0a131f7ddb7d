"""Document fingerprints: Merkle trees over sections, paragraphs and short word runs, in SQL functions only.

A section ends at a blank line, a paragraph at a line break, and a leaf after ``LEAF_WORDS`` words. The pieces
cover the whole text, so two texts have equal roots exactly when they are equal. Where roots differ, the
branches that differ locate the edit, and the share of common leaves tells how much stayed.

Null texts count as empty. The empty text has one paragraph without leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF_WORDS = 6
#: Neighbours are found within ranges of ids; their list is broadcast, so there are this many at most.
MAX_RANGES, RANGE_ROWS, COARSE_RANGES = 50_000, 2000, 64


def leaf_tree(text: Column) -> Column:
    """Hashes of the leaves, by section and paragraph."""
    def paragraphs(section: Column) -> Column:
        return F.transform(F.split(section, "(?<=\n)"), leaves)

    def leaves(paragraph: Column) -> Column:
        runs = F.regexp_extract_all(paragraph, F.lit(rf"(?:\s*\S+){{1,{LEAF_WORDS}}}\s*|\s+"), F.lit(0))
        return F.transform(runs, lambda run: F.sha2(run, 256))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "(?<=\n\n)(?!\n)"), paragraphs)


def paragraph_hashes(tree: Column) -> Column:
    """One hash per paragraph, by section."""
    return F.transform(tree, lambda section: F.transform(section, lambda leaves: F.sha2(F.array_join(leaves, ""), 256)))


def root(paragraphs: Column) -> Column:
    """The fingerprint: the hash of the sections' hashes."""
    return F.sha2(F.array_join(F.transform(paragraphs, lambda hashes: F.sha2(F.array_join(hashes, ""), 256)), ""), 256)


def likeness(a: Column, b: Column) -> Column:
    """Common leaves of two trees over all their leaves: 1 for equal texts, 0 without a common leaf."""
    one, other = F.flatten(F.flatten(a)), F.flatten(F.flatten(b))
    common = F.size(F.array_intersect(one, other))
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.try_divide(common, F.size(F.array_union(one, other))), F.lit(0.0)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions, from 0, of the paragraphs of ``b`` that ``a`` does not have at the same place."""
    one, other = F.flatten(a), F.flatten(b)
    return F.filter(F.sequence(F.lit(0), F.size(other) - 1), lambda i: ~F.get(one, i).eqNullSafe(F.get(other, i)))


def with_next_text(documents: DataFrame, name: str = "next_text") -> DataFrame:
    """``documents`` (doc_id, text) with the text of the next document in ascending id order; the first follows the last.

    Rows are dealt to ranges of ids, each ordered by itself, and the first row of a range is also lent to the range
    before. Null ids come first and rows with equal ids are ordered by text.
    """
    keyed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                             F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_key"))
    ids = keyed.select("_key")
    stats = ids.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_key", [i / COARSE_RANGES for i in range(COARSE_RANGES + 1)]).alias("q")).first()
    bounds = sorted(set(stats.q or [0]))
    inner = max(1, min(MAX_RANGES, stats.n // RANGE_ROWS) // COARSE_RANGES)
    borders = F.array(*map(F.lit, bounds))
    at = F.greatest(F.size(F.filter(borders, lambda b: b <= F.col("_key"))), F.lit(1))
    low, high = F.get(borders, at - 1), F.coalesce(F.get(borders, at), F.get(borders, at - 1) + 1)
    share = (F.col("_key").cast("double") - low.cast("double")) / (high.cast("double") - low.cast("double"))
    range_of = (at * inner + F.least(F.greatest(F.floor(share * inner), F.lit(0)), F.lit(inner - 1))).cast("long")

    firsts = ids.withColumn("_range", range_of).groupBy("_range").agg(F.min("_key").alias("_key"))
    order = Window.orderBy("_range")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lent = firsts.select("_range", "_key", F.coalesce(F.lag("_range").over(order), F.last("_range").over(everything)).alias("_before"))
    dealt = (keyed.withColumn("_range", range_of).join(F.broadcast(lent), ["_range", "_key"], "left")
             .withColumn("_to", F.explode(F.when(F.col("_before").isNull(), F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))))
                                          .otherwise(F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")),
                                                             F.struct(F.col("_before").alias("range"), F.lit(True).alias("guest"))))))
             .select("doc_id", "text", "_key", "_to.range", "_to.guest"))
    following = Window.partitionBy("range").orderBy("guest", "_key", "text")
    return dealt.withColumn(name, F.lead("text").over(following)).where("not guest").select("doc_id", "text", name)


def compare_with_edits(pairs: DataFrame) -> DataFrame:
    """Fingerprints of ``pairs`` (doc_id, text, edited, next_text), and how alike the text is to the other two."""
    trees = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                         *(leaf_tree(F.col(c)).alias(f"_{c}") for c in ("text", "edited", "next_text")))
    marked = trees.withColumns({"_a": paragraph_hashes(F.col("_text")), "_b": paragraph_hashes(F.col("_edited"))})
    return marked.select("doc_id", "n_chars", "edited_sha256", root(F.col("_a")).alias("fingerprint"), root(F.col("_b")).alias("edited_fingerprint"),
                         likeness(F.col("_text"), F.col("_edited")).alias("near_edited"), likeness(F.col("_text"), F.col("_next_text")).alias("near_next"),
                         F.get(changed_paragraphs(F.col("_a"), F.col("_b")), F.lit(0)).alias("first_changed_paragraph"))
