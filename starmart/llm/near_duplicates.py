"""Near-duplicate documents by circulant MinHash, with every link confirmed on full shingle sets.

1. Each text becomes its set of distinct word shingles. One fixed permutation scatters the shingles, and a second one,
   shifted circularly by k, gives the k-th of ``BANDS * ROWS`` signature coordinates.
2. Texts with equal sets are one class. Classes that share a band of the signature meet in a bucket, and each joins the group of
   the bucket's smallest member. Two texts at the threshold share a bucket with a chance of 0.99995.
3. Each group compares full sets, as bits over the shingles that two or more members hold. It returns links that
   join its members, not all its pairs: once most are joined, only the others are compared with all.
   Groups too large for a task are split, and every pair of parts is compared.
4. Links become components, each named by its smallest document id.

Documents without words link to nothing. A null id never names a component unless all its documents have null ids.
Repeated rows link like copies. Rows that share an id are one document with several texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.hashing import SliceHashes, mix
from starmart.llm.shared_files import in_batches
from starmart.session import work_path
from starmart.sources.tables import read_table

BANDS, ROWS = 25, 5
#: A part of a group holds about this many documents and bytes of shingle sets at most, and a task two parts.
PART_MEMBERS, PART_BYTES = 1000, 8 << 20
#: Bits of the filter that finds group members among all documents: 16 MB at most, sent to every task. More members
#: than it tells apart only mean that more texts reach the exact join behind it.
FILTER_BITS = 1 << 27
_SMALL, _CAPS = np.uint64(1), np.arange(256, dtype=np.uint8)
_CAPS[65:91] += 32


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words; of all its words if there are fewer.

    Words are what ASCII white space separates, with A to Z in lower case.
    """
    data = _CAPS[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    blank = np.concatenate([[True], (data == 32) | ((data >= 9) & (data <= 13)), [True]])
    starts, stops = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    words = SliceHashes(data).of(starts[: len(stops)], stops)
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    runs = np.full(n, size, np.uint64)
    for i in range(size):
        runs = mix(runs + words[i:i + n])
    return np.unique(runs)


def signatures(sets: list[np.ndarray], coordinates: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash of non-empty sets, one row each: two permutations give all coordinates.

    The hash that scatters shingles over 32-bit places is the first. The second, a mixing of 32-bit integers, is read
    from place + k, around the circle of 2**32 places, for coordinate k.
    """
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    places = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), coordinates), np.uint32)
    for k in range(coordinates):
        x = places + np.uint32(k)
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        out[:, k] = np.minimum.reduceat(x, starts)
    return out


def sketch_documents(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id, n_shingles, set_key (a digest of the set) and the keys of the signature's bands."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def sketch(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                sets = [shingles(t.as_py(), shingle) for t in part.column(1)]
                bands: list = [None] * len(sets)
                if full := [i for i, s in enumerate(sets) if len(s)]:
                    coordinates = signatures([sets[i] for i in full]).astype(np.uint64).reshape(len(full), BANDS, ROWS)
                    keys = np.arange(BANDS, dtype=np.uint64)[None, :]
                    for r in range(ROWS):
                        keys = mix(keys + coordinates[:, :, r] + _SMALL)
                    for i, k in zip(full, keys.view(np.int64)):
                        bands[i] = k
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                                                  pa.array(bands, pa.list_(pa.int64()))], schema=schema)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _links(names: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the members of one group wherever the sets of two are alike enough."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    keep = shared[column]
    owner, column = np.repeat(np.arange(n), sizes)[keep], (np.cumsum(shared) - 1)[column[keep]]
    bits = np.zeros((n, int(shared.sum()) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (owner, column >> 6), np.left_shift(np.uint64(1), (column & 63).astype(np.uint64)))
    blocks = np.array_split(bits, bits.nbytes // (1 << 20) + 1)  # so no comparison copies all bits at once
    root, found, compared = np.arange(n), [], np.zeros(n, bool)

    def compare(i: int) -> None:
        common = np.concatenate([np.bitwise_count(b & bits[i]).sum(axis=1, dtype=np.int64) for b in blocks])
        for j in np.flatnonzero((100 * common >= percent * (sizes[i] + sizes - common)) & (root != root[i])).tolist():
            if root[i] != root[j]:
                found.append((names[i], names[j]))
                root[root == root[j]] = root[i]
        compared[i] = True

    for i in range(min(n - 1, 8)):
        compare(i)
    while True:  # members of the largest component need no comparison with each other
        rest = np.flatnonzero((root != np.bincount(root).argmax()) & ~compared)
        if not len(rest):
            return found
        compare(int(rest[0]))


def _filter_place(node: Column) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(FILTER_BITS)) + 1


def possible_members(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of ``documents`` (node, text) whose node may be in ``members`` (node): all that are, and few others."""
    place = _filter_place(F.col("node"))
    bitmaps = (members.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap")))
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) != 0
    return (documents.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place) == F.col("bucket"))
            .where(is_set).select("node", "text"))


def find_links(classes: DataFrame, documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) between classes (node, n_shingles, bands) that join every two classes with alike sets."""
    spark = classes.sparkSession
    folder = work_path(spark, "near_duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    entries = classes.select("node", "n_shingles", F.explode("bands").alias("band"))
    buckets = stored(entries.groupBy("band").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1").select("band", "head"), "buckets")
    members = stored(entries.join(buckets, "band").select("node", "n_shingles", "head").distinct(), "members")
    parts = F.greatest(F.ceil(F.count(F.lit(1)) / PART_MEMBERS), F.ceil(F.sum("n_shingles") * 8 / PART_BYTES)).cast("int")
    # Stored rows on both sides let adaptive execution split the members of a large group over tasks.
    large = stored(members.groupBy("head").agg(parts.alias("parts")).where("parts > 1"), "large")
    groups = stored(members.join(large, "head", "left").groupBy("node")
                    .agg(F.collect_list(F.struct("head", F.coalesce("parts", F.lit(1)).alias("parts"))).alias("heads")), "groups")

    texts = possible_members(documents.select(F.col("doc_id").cast("long").alias("node"), "text"), groups)
    texts = texts.join(groups.hint("merge"), "node")
    heads = groups.schema["heads"].dataType.simpleString()

    def measure(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                sets = [shingles(t.as_py(), shingle).tobytes() for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary()), part.column(2)], names=["node", "shingles", "heads"])

    sized = texts.mapInArrow(measure, f"node long, shingles binary, heads {heads}").select("node", "shingles", F.inline("heads"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, part).alias("i"), F.greatest(p, part).alias("j")))
    dealt = sized.withColumn("pair", F.explode(others)).select("head", "pair.i", "pair.j", "node", "shingles")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches):
        key, names, held = None, [], []
        for batch in batches:
            for *group, node, data in zip(*(c.to_pylist() for c in batch.columns)):
                if group != key:
                    if len(names) > 1:
                        yield from _links(names, held, percent)
                    key, names, held = group, [], []
                names.append(node)
                held.append(np.frombuffer(data, np.uint64))
        if len(names) > 1:
            yield from _links(names, held, percent)

    gathered = dealt.repartition("head", "i", "j").sortWithinPartitions("head", "i", "j")
    return gathered.mapInArrow(lambda b: in_batches(compare(b), schema), "a long, b long")


def group_near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): n_shingles, and component_id, the smallest id among its near copies.

    Two documents are near copies if their sets share ``percent`` of all their shingles, or through others that do.
    """
    spark = documents.sparkSession
    folder = work_path(spark, "near_duplicates")
    sketch_documents(documents, shingle).write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema("doc_id long, n_shingles long, set_key binary, bands array<long>").parquet(f"{folder}/sketches")
    rows = sketches.select("doc_id", "n_shingles", "set_key")
    named = sketches.where("set_key is not null and doc_id is not null")
    first = named.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    first.write.parquet(f"{folder}/classes")
    first = spark.read.schema("set_key binary, node long").parquet(f"{folder}/classes")
    classes = (named.join(first, "set_key").where("doc_id = node")
               .select("node", "set_key", "n_shingles", "bands").dropDuplicates(["node", "set_key"]))
    classes.write.parquet(f"{folder}/compared")
    classes = spark.read.schema("node long, set_key binary, n_shingles long, bands array<long>").parquet(f"{folder}/compared")
    found = connected_components(find_links(classes, documents, shingle, percent))
    merged = first.join(found, first.node == found.node, "left").select("set_key", F.coalesce("component", first.node).alias("component_id"))
    return rows.join(merged, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on runs of four words; one document of each group is kept."""
    grouped = group_near_duplicates(read_table(spark, sf_dir, "documents"), shingle=4)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
