"""Remove passages that repeat across a corpus, found as runs of consecutive sentences.

A run is the shortest that starts or ends at a sentence and has ``RUN`` sentences and ``MIN_WORDS`` words; shorter ones
are everyday phrases. All runs are hashed, and equal hashes meet in one global ordering. The first run by
document id and place stays; sentences covered by any later one are removed. Sentences end at ``.!?``, commas,
semicolons, their wide forms and line breaks. Those of more than ``LONGEST`` words are cut after the word with the
smallest hash of every ``LONGEST`` in a row. Equal passages are thus cut alike wherever in a sentence they start.
In scripts without spaces between words, such as Chinese, Japanese and Thai, every character counts as a word.

Null and empty texts have no sentences and come back as they are. Rows that repeat both id and text are
one document: they are treated alike and all stay. Documents shorter than a run stay whole.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.hashing import SliceHashes
from starmart.llm.shared_files import in_batches
from starmart.sources.tables import read_table

RUN, MIN_WORDS, LONGEST = 3, 15, 10
_ENDS = np.isin(np.arange(256), list(b".!?,;"))
_WIDE_ENDS = np.array([ord(c) for c in "。、！？，；．｡､"])
_WIDE_SPACE = 0x3000
#: First and last code points of scripts without spaces: Thai and Lao, Tibetan, Burmese, Khmer, kana, Han.
_UNSPACED = ((0x0E00, 0x0EFF), (0x0F00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3041, 0x30FF), (0x3400, 0x4DBF),
             (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9D), (0x20000, 0x3FFFF))
#: By code point below 0x10000: letters and digits of these scripts. Marks belong to the letter before them.
_ALONE = np.zeros(0x10000, bool)
for _low, _high in _UNSPACED[:-1]:
    _ALONE[_low:_high + 1] = [unicodedata.category(chr(c))[0] in "LN" for c in range(_low, _high + 1)]


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word of UTF-8 bytes, and whether a sentence ends with it."""
    blank, ends = data <= 32, _ENDS[data]
    alone = np.zeros(len(data) + 1, bool)
    at = np.flatnonzero((data >= 0xE0) & (data < 0xF0))
    if len(at):
        code = (data[at].astype(np.int64) & 15) << 12 | (data[at + 1].astype(np.int64) & 63) << 6 | data[at + 2] & 63
        alone[at] = _ALONE[code]
        ends[at[np.isin(code, _WIDE_ENDS)] + 2] = True
        space = at[code == _WIDE_SPACE]
        blank[space] = blank[space + 1] = blank[space + 2] = True
    at = np.flatnonzero(data >= 0xF0)
    if len(at):  # code points from 0x20000 to 0x3FFFF
        alone[at] = (data[at] == 0xF0) & (data[at + 1] >= 0xA0)
    blank = np.concatenate([[True], blank, [True]])
    starts = np.flatnonzero((blank[:-1] | alone) & ~blank[1:])
    stops = np.flatnonzero(~blank[:-1] & (blank[1:] | alone))
    return starts, stops, ends[stops - 1]


def sentences(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and number of words of each sentence of UTF-8 bytes. Ends exclude the white space that follows."""
    starts, stops, ends = _words(data)
    if not len(starts):
        return starts, starts, starts
    lines = np.cumsum(data == 10)
    opens = np.ones(len(starts), bool)
    opens[1:] = ends[:-1] | (lines[starts[1:]] != lines[stops[:-1] - 1])
    first = np.flatnonzero(opens)
    size = np.diff(np.append(first, len(starts)))
    if size.max() > LONGEST:
        left = np.repeat(first + size, size) - np.arange(len(starts))  # words from each to the end of its sentence
        windows = np.flatnonzero((left >= LONGEST) & np.repeat(size > LONGEST, size))
        hashes = np.lib.stride_tricks.sliding_window_view(SliceHashes(data).of(starts, stops), LONGEST)
        cuts = windows + hashes[windows].argmin(axis=1) + 1
        opens[cuts[cuts < len(starts)]] = True
        first = np.flatnonzero(opens)
    last = np.append(first[1:], len(starts)) - 1
    return starts[first], stops[last], last - first + 1


def _runs(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First sentence, number of sentences and hash of each run."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    starts, stops, words = sentences(data)
    n = len(starts)
    total = np.concatenate([[0], np.cumsum(words)])
    places = np.arange(n + 1)
    after = np.maximum(places + RUN, np.searchsorted(total, total + MIN_WORDS))
    before = np.minimum(places - RUN, np.searchsorted(total, total - MIN_WORDS, "right") - 1)
    pairs = np.concatenate([places[after <= n] * (n + 1) + after[after <= n], before[before >= 0] * (n + 1) + places[before >= 0]])
    first, end = np.divmod(np.unique(pairs), n + 1)
    return first, end - first, SliceHashes(data).of(starts[first], stops[end - 1]).view(np.int64) if len(first) else first


def repeated_runs(documents: DataFrame) -> DataFrame:
    """For each document with later runs: doc_id, text_key and the first sentence and length of these runs."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("first", pa.int32()), ("sentences", pa.int32()), ("run", pa.int64())])

    def hash_runs(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [_runs(t.as_py()) for t in part.column(2)]
                counts = [len(f[0]) for f in found]
                if sum(counts):
                    owner = pa.array(np.repeat(np.arange(len(counts)), counts))
                    yield pa.RecordBatch.from_arrays([part.column(0).take(owner), part.column(1).take(owner),
                                                      *(pa.array(np.concatenate(x).astype(np.int64)).cast(f.type) for x, f in zip(zip(*found), list(schema)[2:]))], schema=schema)

    runs = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        hash_runs, "doc_id long, text_key long, first int, sentences int, run long")
    place = F.struct("doc_id", "text_key", "first")
    same = Window.partitionBy("run").orderBy("doc_id", "text_key", "first")
    later = runs.withColumn("_later", F.first(place).over(same.rowsBetween(Window.unboundedPreceding, 0)) != place)
    return later.where("_later").groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "sentences")).alias("runs"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) without repeated passages: doc_id, n_sentences, n_removed and the text that is left."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_sentences", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])

    def cut(text: str | None, runs: list[dict] | None):
        data = (text or "").encode("utf-8", "replace")
        starts, _, _ = sentences(np.frombuffer(data, np.uint8))
        if not runs:
            return len(starts), 0, text
        gone = np.zeros(len(starts), bool)
        for run in runs:
            gone[run["first"]:run["first"] + run["sentences"]] = True
        edges = [0, *starts[1:].tolist(), len(data)]
        return len(starts), int(gone.sum()), b"".join(data[a:b] for a, b, g in zip(edges, edges[1:], gone) if not g).decode("utf-8", "replace")

    def rows(batches):
        for batch in batches:
            for doc_id, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                yield doc_id, *cut(text.as_py(), runs.as_py())

    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").alias("d")
    found = repeated_runs(documents).alias("r")
    same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("d.text_key") == F.col("r.text_key"))
    return keyed.join(found, same, "left").select("d.doc_id", "d.text", "r.runs").mapInArrow(
        lambda b: in_batches(rows(b), schema, 3), "doc_id long, n_sentences long, n_removed long, text string")


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier place in it, already holds."""
    return remove_repeats(read_table(spark, sf_dir, "documents"))
