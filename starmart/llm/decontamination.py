"""Find and remove benchmark passages in training text with a generalised suffix automaton.

The automaton holds every run of words of every test item. Training text streams through it word by
word. The longest match that ends at each word tells whether the last words are a window of some item.
A window is ``WINDOW`` consecutive words of an item, or all words of a shorter item.

A large benchmark is searched in parts, with one automaton and one pass over the text for each. The hits of all
parts are merged by document before anything is counted or cut, so the result does not depend on the parts.

Null and empty texts have no words and are clean. Items without words match nothing. Rows of the
benchmark that share an item_id count as one item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.repeated_strings import KEY, text_keys
from starmart.llm.shared_files import in_batches
from starmart.llm.words import WORD, words_of
from starmart.session import work_path
from starmart.sources.tables import read_table

WINDOW = 10
#: Every task holds one automaton at a time, of this many words at most (about 350 MB).
PART_WORDS = 500_000
FINDINGS = "doc_id long, n_words long, n_hit long, items array<string>"
_HITS = "array<struct<hits: array<array<int>>, items: array<string>>>"


def _merge(hits: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges (start, end) in order, with those that touch joined."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


class ItemAutomaton:
    """Suffix automaton over the words of many items.

    State 0 is the empty match. ``_next``, ``_link`` and ``_length`` are its transitions, suffix links and longest
    match lengths. ``_items`` names, by state, the items with a full window there, and ``_short`` the short
    items that end any match of the state.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self._window = window
        self._next: list[dict[bytes, int]] = [{}]
        self._link, self._length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._items: dict[int, set[str]] = defaultdict(set)
        ends: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for name, words in items:
            state = 0
            for n, word in enumerate(words, 1):
                state = self._next[state][word]
                if n >= window:
                    state = self._cut(state)
                    self._items[state].add(name)
            if 0 < len(words) < window:
                ends[state][len(words)].add(name)
        self._short: list[list[tuple[int, set[str]]]] = [[] for _ in self._next]
        if ends:
            for state in np.argsort(self._length, kind="stable")[1:].tolist():
                self._short[state] = [*self._short[self._link[state]], *ends.get(state, {}).items()]

    def _add(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self._next.append(moves)
        self._length.append(length)
        self._link.append(link)
        return len(self._next) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state that ``parent`` reaches by ``word`` and whose longest match is one word longer."""
        target = self._next[parent][word]
        if self._length[target] == self._length[parent] + 1:
            return target
        copy = self._add(self._length[parent] + 1, dict(self._next[target]), self._link[target])
        self._link[target] = copy
        while parent >= 0 and self._next[parent].get(word) == target:
            self._next[parent][word] = copy
            parent = self._link[parent]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._next[last]:
            return self._split(last, word)
        state = self._add(self._length[last] + 1, {}, 0)
        while last >= 0 and word not in self._next[last]:
            self._next[last][word] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._split(last, word)
        return state

    def _cut(self, state: int) -> int:
        """The state of a match's last ``window`` words."""
        while self._length[self._link[state]] >= self._window:
            state = self._link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit word ranges (start, end), merged, and the items whose windows occur."""
        moves, link, length, short, window = self._next, self._link, self._length, self._short, self._window
        hits: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = 0
        for at, word in enumerate(words, 1):
            target = moves[state].get(word)
            if target is None:
                if state == 0:
                    continue
                while target is None and state:
                    state = link[state]
                    target = moves[state].get(word)
                matched = length[state]
                if target is None:
                    continue
            state = target
            matched += 1
            if matched >= window:
                hits.append((at - window, at))
                items |= self._items[self._cut(state)]
            for n, names in short[state]:
                if n <= matched:
                    hits.append((at - n, at))
                    items |= names
        return _merge(hits), items


def _parts(benchmark: DataFrame, window: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items with their words, in parts of ``PART_WORDS``. Pieces of a longer item overlap, so each window is whole in one."""
    part: list[tuple[str, list[bytes]]] = []
    size, step = 0, max(PART_WORDS - window + 1, 1)
    for row in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").toLocalIterator():
        words = words_of(row.text)
        for at in range(0, max(len(words) - window + 1, 1), step):
            piece = words[at:at + step + window - 1]
            if part and size + len(piece) > PART_WORDS:
                yield part
                part, size = [], 0
            part.append((row.item_id or "", piece))
            size += len(piece)
    yield part


def _find_hits(documents: DataFrame, automaton: Broadcast) -> DataFrame:
    """Hits and items of each text that has any."""
    schema = pa.schema([("text_key", pa.int64()), ("n_bytes", pa.int64()), ("hits", pa.list_(pa.list_(pa.int32()))), ("items", pa.list_(pa.string()))])

    def rows(batches):
        for batch in batches:
            for key, size, text in zip(*batch.columns):
                hits, items = automaton.value.matches(words_of(text.as_py()))
                if hits:
                    yield key.as_py(), size.as_py(), hits, sorted(items)

    return documents.select(*text_keys(), "text").mapInArrow(
        lambda b: in_batches(rows(b), schema), "text_key long, n_bytes long, hits array<array<int>>, items array<string>")


def _search(documents: DataFrame, benchmark: DataFrame, window: int) -> tuple[DataFrame, Broadcast]:
    """``documents`` with a last column of hits of all parts of the benchmark but one, and the automaton of that one."""
    spark = benchmark.sparkSession
    parts = _parts(benchmark, window)
    part, stored, folder = next(parts), [], ""
    for following in parts:
        folder = folder or work_path(spark, "decontamination")
        automaton = spark.sparkContext.broadcast(ItemAutomaton(part, window))
        stored.append(f"{folder}/{len(stored)}")
        _find_hits(documents, automaton).write.parquet(stored[-1])
        automaton.destroy()
        part = following
    last = spark.sparkContext.broadcast(ItemAutomaton(part, window))
    if not stored:
        return documents.select("*", F.lit(None).cast(_HITS).alias("_earlier")), last
    # Equal texts have equal hits, which the set takes once. Stored rows let a join split the partition of a common text.
    found = spark.read.parquet(*stored).groupBy(*KEY).agg(F.collect_set(F.struct("hits", "items")).alias("_earlier"))
    found.write.parquet(f"{folder}/all")
    key, size = text_keys()
    found = spark.read.parquet(f"{folder}/all").select(*(F.col(c).alias(f"_{c}") for c in KEY), "_earlier")
    return documents.join(found, (key == F.col("_text_key")) & (size == F.col("_n_bytes")), "left").select(*documents.columns, "_earlier"), last


def _matches(automaton: ItemAutomaton, words: list[bytes], earlier: list[dict] | None) -> tuple[list[tuple[int, int]], set[str]]:
    """Hits and items of all parts."""
    hits, items = automaton.matches(words)
    if earlier:
        hits = _merge([*hits, *((a, b) for part in earlier for a, b in part["hits"])])
        items = items.union(*(part["items"] for part in earlier))
    return hits, items


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): its words, those inside a window of an item, and these items' ids."""
    searched, automaton = _search(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), benchmark, window)
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))])

    def rows(batches):
        for batch in batches:
            for doc_id, text, earlier in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                words = words_of(text.as_py())
                hits, items = _matches(automaton.value, words, earlier.as_py())
                yield doc_id, len(words), sum(b - a for a, b in hits), sorted(items)

    return searched.mapInArrow(lambda b: in_batches(rows(b), schema), FINDINGS)


def remove_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_share: float = 0.5) -> DataFrame:
    """``documents`` without benchmark passages: hit words are cut out of ``text`` with what stands between them.

    Documents with more than ``max_share`` of their words hit are dropped whole. Other columns stay as they are.
    """
    searched, automaton = _search(documents, benchmark, window)
    at = documents.columns.index("text")

    def clean(text: str | None, earlier: list[dict] | None) -> str | None:
        words = words_of(text)
        hits, _ = _matches(automaton.value, words, earlier)
        if not hits:
            return text
        if sum(b - a for a, b in hits) > max_share * len(words):
            return None
        data = text.encode("utf-8", "replace")
        places = [m.span() for m in WORD.finditer(data)]
        kept, start = [], 0
        for a, b in hits:
            kept.append(data[start:places[a][0]])
            start = places[b - 1][1]
        return b"".join([*kept, data[start:]]).decode("utf-8", "replace")

    def run(batches):
        for batch in batches:
            old = batch.column(at).to_pylist()
            new = [clean(t, e.as_py()) for t, e in zip(old, batch.columns[-1])]
            keep = pa.array([t is None or n is not None for t, n in zip(old, new)])
            columns = [*batch.columns[:at], pa.array(new, batch.column(at).type), *batch.columns[at + 1:-1]]
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(list(batch.schema)[:-1])).filter(keep)

    return searched.mapInArrow(run, documents.schema)


def check_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many words they cover and of which items."""
    found = find_contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
