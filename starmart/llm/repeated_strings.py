"""Remove every byte of text that lies in a long string which also occurs elsewhere, with sorted suffixes.

A string of ``length`` bytes is repeated if it starts at two places of the corpus. Sorting all suffixes would bring
equal strings together, but needs many times the corpus. Most suffixes can be settled before:

1. Equal texts are taken once. Each string of ``length`` bytes is assigned to the anchor in it, the slice of ``SEED``
   bytes with the smallest hash, so equal strings have equal anchors at the same place. Strings that follow each
   other and share an anchor form a span.
2. Spans meet by anchor. If no other span has it, none of its strings is repeated; if another span is equal, all are.
3. Only the suffixes that start in other spans are sorted. Their first two tokens are hashes of the string's halves.
   Sampled splitters deal them to ranges by the first token, each range is sorted by it, and ties by the next.
   Neighbours with equal tokens are repeated. Equal first tokens never fall on both sides of a range's boundary.

Null texts count as empty. Texts shorter than ``length`` are never changed. Copies lose everything, all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.hashing import SliceHashes, mix
from starmart.llm.shared_files import in_batches
from starmart.sources.tables import read_table

LENGTH = 200
#: Texts are hashed this many positions at a time.
_STRETCH = 1 << 22
# In the rows that are shuffled by the million, columns that differ from row to row stand together: they compress better.
KEY = ("text_key", "n_bytes")
_KEY_TYPES = [("text_key", pa.int64()), ("n_bytes", pa.int64())]


def _spans(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash and place of each span of one text: its number of starts, then in the low 32 bits the first one."""
    parts = []
    seed = length // 2
    for first in range(0, len(data) - length + 1, _STRETCH):
        hashes = SliceHashes(data[first:first + _STRETCH + length - 1])
        seeds = hashes.windows(seed)
        # The smallest hash of each window, and the leftmost place of it in the low bits.
        least = (seeds >> np.uint64(24) << np.uint64(24)) | np.arange(len(seeds), dtype=np.uint64)
        wide, done = length - seed + 1, 1
        while 2 * done <= wide:
            least = np.minimum(least[:-done], least[done:])
            done *= 2
        if done < wide:
            least = np.minimum(least[:done - wide], least[wide - done:])
        anchor = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        low = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        count = np.diff(np.append(low, len(anchor)))
        at = anchor[low]
        content = mix(hashes.of(low, low + count - 1 + length) + (at - low).astype(np.uint64))
        parts.append((seeds[at].view(np.int64), content.view(np.int64), count.astype(np.int64) << 32 | low + first))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of consecutive integers in sorted ``starts``: first and count."""
    first = np.flatnonzero(np.concatenate([[True], np.diff(starts) > 1])) if len(starts) else np.zeros(0, np.int64)
    return starts[first], np.diff(np.append(first, len(starts)))


def _find_spans(texts: DataFrame, length: int) -> DataFrame:
    schema = pa.schema([*_KEY_TYPES, ("anchor", pa.int64()), ("content", pa.int64()), ("place", pa.int64())])

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                part = part.filter(pa.array([n >= length for n in part.column(1).to_pylist()], pa.bool_()))
                if part.num_rows:
                    found = [_spans(np.frombuffer(t.as_buffer(), np.uint8), length) for t in part.column(2)]
                    owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                    columns = (np.concatenate(x) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays([part.column(0).take(owner), part.column(1).take(owner),
                                                      *(pa.array(c.astype(np.int64)).cast(f.type) for c, f in zip(columns, list(schema)[2:]))], schema=schema)

    return texts.mapInArrow(run, "text_key long, n_bytes long, anchor long, content long, place long")


def _open_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Repeated runs that are settled, and single suffixes to sort with their first two tokens.

    ``place`` holds the number of starts and, in the low 32 bits, the first one; that of settled runs has all bits inverted.
    """
    schema = pa.schema([*_KEY_TYPES, ("first", pa.int64()), ("second", pa.int64()), ("place", pa.int64())])
    half = length // 2

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                yield from suffixes(batch.slice(at, 500))

    def suffixes(part):
        keys = part.column(0).to_numpy()
        owners, starts, tokens, known = [], [], [], []
        for i, (text, spans) in enumerate(zip(part.column(2), part.column(4))):
            spans = spans.values
            low, count = spans.field(0).to_numpy().astype(np.int64), spans.field(1).to_numpy()
            repeated, sort = (spans.field(f).to_numpy(zero_copy_only=False) for f in (2, 3))
            places = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            known.append((i, places[np.repeat(repeated, count)]))
            places = places[np.repeat(sort, count)]
            if len(places):
                hashes = SliceHashes(np.frombuffer(text.as_buffer(), np.uint8))
                owners.append(np.full(len(places), i))
                starts.append(places)
                tokens.append(np.stack([hashes.of(places, places + half), hashes.of(places + half, places + length)]))
        extra: dict[int, np.ndarray] = {}
        if owners:
            owner, start, (first, second) = np.concatenate(owners), np.concatenate(starts), np.concatenate(tokens, axis=1).view(np.int64)
            order = np.lexsort((second, first))
            same = (np.diff(first[order]) == 0) & (np.diff(second[order]) == 0)
            met = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
            for i in np.unique(owner[met]):
                extra[int(i)] = start[met[owner[met] == i]]
            # One of those that have met here stands for them elsewhere. Rows of one text stay together and compress well.
            keep = np.sort(order[np.concatenate([[True], ~same])])
            take = pa.array(owner[keep])
            yield pa.RecordBatch.from_arrays([part.column(0).take(take), part.column(1).take(take), pa.array(first[keep]), pa.array(second[keep]),
                                              pa.array(1 << 32 | start[keep])], schema=schema)
        rows = []
        for i, places in known:
            for a, n in zip(*(x.tolist() for x in _runs(np.unique(np.concatenate([places, extra.get(i, places[:0])]))))):
                rows.append((int(keys[i]), part.column(1)[i].as_py(), int(keys[i]), 0, ~(n << 32 | a)))
        yield from in_batches(rows, schema)

    return texts.mapInArrow(run, "text_key long, n_bytes long, first long, second long, place long")


def _sort_suffixes(suffixes: DataFrame) -> DataFrame:
    """Runs of repeated starts: the settled ones, and suffixes that have an equal neighbour in sorted order."""
    schema = pa.schema([*_KEY_TYPES, ("place", pa.int64())])

    def compare(table: pa.Table) -> pa.RecordBatch:
        first, second, place = (table.column(c).to_numpy() for c in ("first", "second", "place"))
        settled = place < 0
        order = np.lexsort((second, first, settled))  # the first token is in order; this sorts its ties
        first, second, open_ = first[order], second[order], ~settled[order]
        same = (first[1:] == first[:-1]) & (second[1:] == second[:-1]) & open_[1:] & open_[:-1]
        repeated = np.concatenate([same, [False]]) | np.concatenate([[False], same]) | ~open_
        table = table.select(["text_key", "n_bytes"]).append_column("place", pa.array(np.where(settled, ~place, place)))
        return table.take(pa.array(order[repeated])).combine_chunks()

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            first = held.column("first").to_numpy()
            cut = int(np.searchsorted(first, first[-1])) if len(first) else 0  # the last token's ties may go on
            if cut:
                yield from compare(held.slice(0, cut)).to_batches()
                held = held.slice(cut)
        if held is not None and held.num_rows:
            yield from compare(held).to_batches()

    ordered = suffixes.repartitionByRange("first").sortWithinPartitions("first")
    return ordered.mapInArrow(run, "text_key long, n_bytes long, place long")


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each distinct text of ``documents`` (text): text_key and n_bytes, which ``text_keys`` gives for a row,
    n_removed bytes, n_spans (separate removed stretches) and the bytes that are ``kept``."""
    keyed = documents.select(*text_keys(), F.coalesce("text", F.lit("")).alias("text"))
    texts = keyed.groupBy(*KEY).agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))

    same, all_ = Window.partitionBy("anchor").orderBy("content"), Window.partitionBy("anchor")
    earlier = F.lag("content").over(same)
    spans = _find_spans(texts, length).select(
        "*", F.coalesce(earlier == F.col("content"), F.lit(False)).alias("_again"),
        F.coalesce(F.lead("content").over(same) == F.col("content"), F.lit(False)).alias("_follows"),
        (F.min("content").over(all_) != F.max("content").over(all_)).alias("_mixed"))
    start, count = F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("start"), F.shiftright("place", 32).cast("int").alias("count")
    met = spans.select(*KEY, F.struct(start, count, (F.col("_again") | F.col("_follows")).alias("repeated"), (F.col("_mixed") & ~F.col("_again")).alias("sort")).alias("span"))
    by_text = met.where("span.repeated or span.sort").groupBy(*KEY).agg(F.collect_list("span").alias("spans"))
    suffixes = _open_suffixes(texts.join(by_text, list(KEY)).select(*KEY, "text", "copies", "spans"), length)
    repeated = _sort_suffixes(suffixes).groupBy(*KEY).agg(F.collect_list("place").alias("runs"))

    schema = pa.schema([*_KEY_TYPES, ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(batches):
        for batch in batches:
            yield from in_batches(map(remove, *batch.columns), schema, 4)

    def remove(key, size, text, copies, runs):
        key, n, data = key.as_py(), size.as_py(), text.as_py().encode("utf-8", "replace")
        if n >= length and copies.as_py() > 1:
            return key, n, n, 1, b""
        if not runs.is_valid:
            return key, n, 0, 0, data
        place = runs.values.to_numpy()
        start = place & 0xFFFFFFFF
        end = start + (place >> 32) - 1 + length
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate(end[order])
        opens = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
        first, last = start[opens], end[np.append(opens[1:], len(start)) - 1]
        pieces = [data[a:b] for a, b in zip([0, *last.tolist()], [*first.tolist(), n])]
        return key, n, int((last - first).sum()), len(first), b"".join(pieces)

    return texts.join(repeated, list(KEY), "left").select(*KEY, "text", "copies", "runs").mapInArrow(
        cut, "text_key long, n_bytes long, n_removed long, n_spans long, kept binary")


def text_keys() -> list:
    """Columns that identify a row's text: a 64-bit hash and the length in bytes."""
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text).alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes")]


def strip_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a checksum of the rest."""
    documents = read_table(spark, sf_dir, "documents")
    found = remove_repeated_strings(documents).select(*KEY, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return documents.select("doc_id", *text_keys()).join(found, list(KEY)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
