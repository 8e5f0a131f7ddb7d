"""Pack token sequences into fixed windows by multiway number partitioning.

Each task gathers blocks of documents and splits a block's pieces over its windows with
Karmarkar-Karp differencing: partial partitions with opposing imbalances are merged until one is
left, whose windows are nearly equal. If a window would exceed the capacity, the block gets more
windows and is split again. Documents over the capacity are first cut into full windows and a
rest. No shuffle is needed, whatever the number of documents.

Null and empty texts hold only the end id. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared_files import in_batches
from starmart.llm.tokens import END_ID, encoder, model_path
from starmart.sources.tables import read_table

CAPACITY = 4096
#: Windows that a block of documents fills; a task holds the ids of two blocks at most (about 16 MB).
BLOCK_WINDOWS = 256
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def difference(lengths: list[int], windows: int) -> list[list[int]]:
    """Positions of ``lengths`` by window, with nearly equal sums (multiway Karmarkar-Karp).

    A partial partition lists its windows that hold anything, largest first. The two with the largest spread
    are merged, the fullest windows of one with the emptiest of the other.
    """
    heap = [(-n, i, [(n, [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    tie = len(lengths)
    while len(heap) > 1:
        (_, _, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - windows)
        merged = a[: len(a) - shared] + b[: len(b) - shared]
        merged += [(x + y, p + q) for (x, p), (y, q) in zip(a[len(a) - shared:], reversed(b[len(b) - shared:]))]
        merged.sort(key=itemgetter(0), reverse=True)
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heapq.heappush(heap, (-spread, tie, merged))
        tie += 1
    return [items for _, items in heap[0][2]] if heap else []


def fill_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """As few windows as the differencing needs to keep each within ``capacity``."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        found = difference(lengths, windows)
        if max((sum(lengths[i] for i in w) for w in found), default=0) <= capacity:
            return found
        windows += max(1, windows // 200)


def _pack(pieces: list[tuple], capacity: int, first: int) -> Iterator[tuple]:
    for sequence, items in enumerate(fill_windows([p[2] for p in pieces], capacity), first):
        offset = 0
        for i in items:
            doc_id, start, length, doc_tokens, ids = pieces[i]
            yield doc_id, start, length, doc_tokens, sequence, offset, ids
            offset += length


def pack_documents(documents: DataFrame, model: str, capacity: int = CAPACITY, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Pieces of ``documents`` (doc_id, text) and their places: rows of ``PIECES``, ids as little-endian 32-bit integers.

    ``sequence_id`` is unique, and ``offset`` runs from 0 without gaps within each sequence.
    """
    types = {"long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, types[t]) for n, t in (c.split() for c in PIECES.split(", "))])
    end = np.uint32(END_ID).tobytes()

    def rows(batches):
        sequence = TaskContext.get().partitionId() << 33
        held, tokens = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for doc_id, data in zip(part.column(0).to_pylist(), encoder(model).encode(part.column(1).to_pylist())):
                    data += end
                    total = len(data) // 4
                    for start in range(0, total, capacity):
                        ids = data[4 * start:4 * (start + capacity)]
                        held.append((doc_id, start, len(ids) // 4, total, ids))
                    tokens += total
                    while tokens >= 2 * block_windows * capacity:  # a last short block would waste a larger share
                        size = block = 0
                        while size < block_windows * capacity:
                            size += held[block][2]
                            block += 1
                        for row in _pack(held[:block], capacity, sequence):
                            yield row
                        sequence, held, tokens = row[4] + 1, held[block:], tokens - size
        if held:
            yield from _pack(held, capacity, sequence)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: in_batches(rows(batches), schema, 6), PIECES)


def pack_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document; one row per piece with its place and the checksum of its ids."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), model_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
