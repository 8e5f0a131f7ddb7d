"""Audit how the wording of each source differs from the other sources of its language.

1. Blocks of documents are cut at ASCII white space into chunks, A to Z in lower case, which are counted by language and
   source. Terms, runs of letters and of characters beyond ASCII, never cross a chunk's ends.
2. The counts of each chunk meet in one place. Each distinct chunk is split into its terms once, and these take over
   its counts.
3. The counts of each term meet. Terms in at least ``min_documents`` documents of a language are its vocabulary.
4. Smoothed shares of the vocabulary compare each source with every other and with its language, in whole numbers.

Chunks such as ``word`` and ``Word,`` share a term, so documents can't be added up over chunks. Where no chunk reaches the
minimum by itself, its document numbers travel along and distinct ones are counted; there are fewer than the minimum.

Null texts, languages and sources count as empty strings. Each row is a document, repeated rows too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import work_path
from starmart.sources.tables import read_table

#: Bytes of a term stay; all others become blanks.
_BLANKED = np.array([b if 97 <= b <= 122 or 65 <= b <= 90 or b >= 128 else 32 for b in range(256)], np.uint8)
#: Shares are whole parts of 1,000,000,000, and every term counts as if it occurred SMOOTH times more.
SMOOTH = 5
#: A block of documents is packed when it holds this many chunks, counted once a document.
BLOCK_CHUNKS = 3_000_000
WORDS = "word binary, lang string, documents long, ids array<long>, sources array<int>, counts array<long>"
_SCHEMA = pa.schema([("word", pa.binary()), ("lang", pa.string()), ("documents", pa.int64()), ("ids", pa.list_(pa.int64())),
                     ("sources", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])


def _lists(row: np.ndarray, rows: int, values: pa.Array) -> pa.ListArray:
    """Values whose sorted ``row`` is equal, as one list for each of ``rows``."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), values)


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Places where one of the sorted ``keys`` differs from the place before."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(keys[0])), bool), np.logical_or.reduce([k[1:] != k[:-1] for k in keys])]))


def _pack(words: pa.Array, langs: pa.Array, documents: np.ndarray, ids: tuple[np.ndarray, np.ndarray],
          entries: tuple[np.ndarray, np.ndarray, np.ndarray], minimum: int) -> pa.RecordBatch:
    """One row for each word and language; ``ids`` and ``entries`` (source, count) come with their row."""
    rows = len(documents)
    open_ = documents[ids[0]] < minimum  # where the minimum is reached, no ids are needed
    row, value = ids[0][open_], ids[1][open_]
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = _changes(row, value)
    row, value = row[new], value[new]
    documents = np.maximum(documents, np.bincount(row, minlength=rows))
    few = documents[row] < minimum
    owner, source, count = entries
    key = owner << 32 | source
    order = np.argsort(key)
    first = _changes(key[order])
    counts = np.add.reduceat(count[order], first) if len(first) else count
    at = order[first]
    return pa.RecordBatch.from_arrays([words, langs, pa.array(documents), _lists(row[few], rows, pa.array(value[few])),
                                       _lists(owner[at], rows, pa.array(source[at])), _lists(owner[at], rows, pa.array(counts))], schema=_SCHEMA)


def _split(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """What ASCII white space separates, and the row that each piece comes from."""
    lists = pc.ascii_split_whitespace(texts)
    pieces = lists.flatten()
    full = pc.greater(pc.binary_length(pieces), 0)
    return np.repeat(np.arange(len(texts)), np.asarray(lists.value_lengths()))[np.asarray(full)], pieces.filter(full)


def _count_chunks(documents: DataFrame, minimum: int) -> DataFrame:
    """Chunk counts of each block of ``documents`` (id, lang, source, text)."""

    def count(part: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        row, chunks = _split(pc.ascii_lower(part.column(3)))
        chunk = chunks.dictionary_encode()
        keys, counts = np.unique(row * max(1, len(chunk.dictionary)) + np.asarray(chunk.indices), return_counts=True)
        return part.select([0, 1, 2]), chunk.dictionary, *np.divmod(keys, max(1, len(chunk.dictionary))), counts

    def pack(held: list[tuple]) -> pa.RecordBatch:
        parts, chunks, rows, codes, counts = zip(*held)
        heads = pa.Table.from_batches(parts).combine_chunks()
        lang = heads.column(1).combine_chunks().dictionary_encode()
        word = pa.concat_arrays(chunks).dictionary_encode()
        same, before, above = np.asarray(word.indices), np.cumsum([0, *map(len, chunks)]), np.cumsum([0, *map(len, parts)])
        code = np.concatenate([same[c + at] for c, at in zip(codes, before)])
        owner = np.concatenate([r + at for r, at in zip(rows, above)])
        keys, row, found = np.unique(code * len(lang.dictionary) + np.asarray(lang.indices)[owner], return_inverse=True, return_counts=True)
        chunk, language = np.divmod(keys, len(lang.dictionary))
        return _pack(word.dictionary.take(pa.array(chunk)).cast(pa.binary()), lang.dictionary.take(pa.array(language)), found,
                     (row, np.asarray(heads.column(0))[owner]), (row, np.asarray(heads.column(2))[owner], np.concatenate(counts)), minimum)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                held.append(count(batch.slice(at, 2000)))
                size += len(held[-1][-1])
                if size >= BLOCK_CHUNKS:
                    yield pack(held)
                    held, size = [], 0
        if size:
            yield pack(held)

    return documents.mapInArrow(run, WORDS)


def _merge(batch: pa.RecordBatch, minimum: int, add: bool) -> pa.RecordBatch:
    """Join neighbours of equal word and language. Their documents differ if ``add``, else they can overlap."""
    word, lang, documents, ids, sources, counts = batch.columns
    changed = pc.or_(pc.not_equal(word[1:], word[:-1]), pc.not_equal(lang[1:], lang[:-1]))
    first = np.flatnonzero(np.append(True, np.asarray(changed)))
    row = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(word))))
    total = (np.add if add else np.maximum).reduceat(np.asarray(documents), first)
    at = pa.array(first)
    return _pack(word.take(at), lang.take(at), total, (np.repeat(row, np.asarray(ids.value_lengths())), np.asarray(ids.flatten())),
                 (np.repeat(row, np.asarray(sources.value_lengths())), np.asarray(sources.flatten()), np.asarray(counts.flatten())), minimum)


def _gather(words: DataFrame, minimum: int, add: bool, then) -> DataFrame:
    """Bring equal words together, merge them and hand each batch of merged rows to ``then``."""

    def run(batches):
        last = None  # its word may go on in the next batch
        for batch in batches:
            for at in range(0, batch.num_rows, 50_000):
                part = batch.slice(at, 50_000)
                if last is not None:
                    part = pa.Table.from_batches([last, part.cast(_SCHEMA)]).combine_chunks().to_batches()[0]
                merged = _merge(part, minimum, add)
                last = merged.slice(merged.num_rows - 1)
                yield then(merged.slice(0, merged.num_rows - 1))
        if last is not None:
            yield then(last)

    return words.repartition("word").sortWithinPartitions("word", "lang").mapInArrow(run, WORDS)


def _split_chunks(chunks: pa.RecordBatch) -> pa.RecordBatch:
    """Replace each chunk by its terms, which take over its counts; a term that it holds twice comes twice."""
    word = chunks.column(0)
    first = np.append(True, np.asarray(pc.not_equal(word[1:], word[:-1])))[:len(word)]  # the next row can be the same chunk in another language
    distinct = word.filter(pa.array(first))
    letters = pa.Array.from_buffers(pa.string(), len(distinct), [None, distinct.buffers()[1], pa.py_buffer(_BLANKED[np.frombuffer(distinct.buffers()[2] or b"", np.uint8)])])
    owner, terms = _split(letters)
    runs = np.searchsorted(owner, np.arange(len(distinct) + 1))
    lists = pa.ListArray.from_arrays(pa.array(runs, pa.int32()), terms.cast(pa.binary())).take(pa.array(np.cumsum(first) - 1))
    taken = chunks.take(pa.array(np.repeat(np.arange(len(word)), np.asarray(lists.value_lengths()))))
    return pa.RecordBatch.from_arrays([lists.flatten(), *taken.columns[1:]], schema=_SCHEMA)


def count_terms(documents: DataFrame, min_documents: int = 30) -> DataFrame:
    """Terms in at least ``min_documents`` of a language's ``documents`` (lang, source, text), which number the sources of a
    language: lang, term, and its occurrences as parallel lists of ``sources`` and ``counts``."""
    rows = documents.select(F.monotonically_increasing_id().alias("id"), "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    terms = _gather(_count_chunks(rows, min_documents), min_documents, True, _split_chunks)
    kept = _gather(terms, min_documents, False, lambda found: found).where(F.col("documents") >= min_documents)
    return kept.select("lang", F.col("word").cast("string").alias("term"), "sources", "counts")


def _shares(counts: np.ndarray, totals: np.ndarray | int, terms: int) -> np.ndarray:
    """Smoothed shares in parts of 1,000,000,000, by long division so that nothing overflows for totals below 9e15."""
    whole = totals + SMOOTH * terms
    share, rest = np.divmod(counts + SMOOTH, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + more
    return share + 1


def _compare(terms: DataFrame, top: int) -> DataFrame:
    """Differences between the sources of each language in ``terms`` (lang, term, sources, counts, totals, terms).

    Rows with a place in ``other`` hold parts of the sum over all terms. The others hold terms that a source uses more than its
    language, all that can be among its ``top``.
    """
    schema = pa.schema([("lang", pa.string()), ("place", pa.int32()), ("other", pa.int32()), ("term", pa.string()), ("value", pa.int64())])

    def rows(lang: str, place: np.ndarray, other: np.ndarray | None, term: pa.Array | None, value: np.ndarray) -> pa.RecordBatch:
        n = len(value)
        return pa.RecordBatch.from_arrays([pa.repeat(lang, n), pa.array(place, pa.int32()), pa.nulls(n, pa.int32()) if other is None else pa.array(other, pa.int32()),
                                           pa.nulls(n, pa.string()) if term is None else term, pa.array(value)], schema=schema)

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                _, term, sources, found, totals, known = batch.filter(pc.equal(batch.column(0), lang)).columns
                total, number = np.array(totals[0].as_py()), known[0].as_py()
                counts = np.zeros((len(term), len(total)), np.int64)
                counts[np.repeat(np.arange(len(term)), np.asarray(sources.value_lengths())), np.asarray(sources.flatten())] = np.asarray(found.flatten())
                share = _shares(counts, total, number)
                sums[lang] = sums.get(lang, 0) + np.stack([np.abs(share - share[:, [i]]).sum(axis=0) for i in range(len(total))])
                more = np.where(counts > 0, share - _shares(counts.sum(axis=1), total.sum(), number)[:, None], 0)
                least = np.sort(more, axis=0)[-min(top, len(more))]
                at, place = np.nonzero((more > 0) & (more >= least))
                yield rows(lang, place, None, term.take(pa.array(at)), more[at, place])
        for lang, total in sums.items():
            place, other = np.divmod(np.arange(total.size), len(total))
            yield rows(lang, place, other, None, total.ravel())

    return terms.mapInArrow(run, "lang string, place int, other int, term string, value long")


def audit_sources(documents: DataFrame, min_documents: int = 30, top: int = 50) -> DataFrame:
    """Compare every (lang, source) of ``documents`` (lang, source, text) with the rest of its language.

    Rows with part ``pair`` rank the language's other sources by the sum of differences over the vocabulary; rows with part
    ``term`` rank the ``top`` terms that the source uses more than its language does. Every source is compared with
    every other of its language, so that is how many rows there are.
    """
    spark = documents.sparkSession
    folder = work_path(spark, "source_divergence")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    texts = documents.select("text", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")))
    places = stored("places", texts.select("lang", "source").distinct().groupBy("lang").agg(F.array_sort(F.collect_list("source")).alias("names"))
                    .select("lang", F.posexplode("names").alias("place", "source")))
    numbered = texts.join(places, ["lang", "source"]).select("lang", F.col("place").alias("source"), "text")
    terms = stored("terms", count_terms(numbered, min_documents))

    found = terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("e")).groupBy("lang", F.col("e.sources").alias("place")).agg(F.sum("e.counts").alias("total"))
    totals = (places.join(found, ["lang", "place"], "left").groupBy("lang")
              .agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("total", F.lit(0)).alias("total")))).total.alias("totals")))
    langs = stored("langs", totals.join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang"))
    compared = stored("compared", _compare(terms.join(langs, "lang").select("lang", "term", "sources", "counts", "totals", "terms"), top))

    others = places.select("lang", F.col("place").alias("other"), F.col("source").alias("item"))
    apart = compared.where("other is not null").groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    pairs = (places.join(others, "lang").where("place != other").join(apart, ["lang", "place", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    more = compared.where("other is null").join(places, ["lang", "place"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(more.withColumn("rank", rank).where(F.col("rank") <= top))


def compare_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every source's wording differs from the other sources of its language, and by which terms."""
    return audit_sources(read_table(spark, sf_dir, "documents"))
