"""Token-id files for training: documents compressed one by one against a shared dictionary.

A file holds, in order: 8 bytes of magic, the SHA-256 of the dictionary, one zstandard frame per
document, and an index with each document's id, frame offset and token count. Any single
document is read with one seek. Frames hold ids as little-endian 16-bit integers, or 32-bit ones
when a document needs them (its stored width is in the index).

Null and empty texts hold only the end id. Documents with equal ids are ordered by their tokens.
Documents with a null id come first.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.shared_files import in_batches, locate, new_file
from starmart.llm.tokens import END_ID, encoder, model_path
from starmart.session import work_path
from starmart.sources.tables import read_table

MAGIC = b"TOKFILE1"
#: The dictionary is trained on the ids of at most this many documents, and this many characters of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARS, DICTIONARY_BYTES = 1000, 8000, 64 << 10
MANIFEST = "path string, first_id long, documents long, tokens long"
INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("width", "u1"), ("offset", "<u8"), ("n_tokens", "<u4")])
_TAIL = struct.Struct("<QQ8s")


def pack_ids(ids: np.ndarray) -> tuple[int, bytes]:
    """Width in bytes and serialized ids."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return width, ids.astype(f"<u{width}").tobytes()


def train_dictionary(documents: DataFrame, model: str) -> bytes:
    """A zstandard dictionary from serialized ids of a bounded sample, chosen by a hash of the id.

    The hash passes about twice the rows that are needed, so tasks send no more than the sample to the driver,
    whatever the number of documents. Too few samples for training give a dictionary of their plain content; no text, an empty one.
    """
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, documents.count()))) < 2 * SAMPLE_DOCUMENTS
    sample = documents.where(drawn & (F.col("text") != "")).select(F.substring("text", 1, SAMPLE_CHARS)).limit(SAMPLE_DOCUMENTS).collect()
    parts = [pack_ids(np.frombuffer(b, "<u4"))[1] for b in encoder(model).encode(r[0] for r in sample)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(parts)[-DICTIONARY_BYTES:]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


class TokenFileWriter:
    """Writes one token file, document by document."""

    def __init__(self, folder: str, dictionary: bytes):
        self.path, self._out = new_file(f"{folder}/tokens", ".tok")
        self._packer = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary))
        self._out.write(MAGIC + hashlib.sha256(dictionary).digest())
        self._index: list[tuple] = []
        self.size, self.tokens = len(MAGIC) + 32, 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        width, data = pack_ids(ids)
        self._index.append((doc_id or 0, doc_id is not None, width, self.size, len(ids)))
        self.size += self._out.write(self._packer.compress(data))
        self.tokens += len(ids)

    def close(self) -> tuple[str, int | None, int, int]:
        """Write the index; returns the file's row of the manifest."""
        index = np.array(self._index, INDEX)
        self._out.write(index.tobytes() + _TAIL.pack(self.size, len(index), MAGIC))
        self._out.close()
        return self.path, int(index[0]["doc_id"]) if index[0]["has_id"] else None, len(index), self.tokens


class TokenFile:
    """Reads a token file: all documents in order, or one of them by position or id."""

    def __init__(self, path: str, dictionary: bytes):
        system, local = locate(path)
        self._file = system.open_input_file(local)
        size = self._file.size()
        self._end, n, magic = _TAIL.unpack(self._file.read_at(_TAIL.size, size - _TAIL.size))
        if magic != MAGIC or self._file.read_at(40, 0)[8:] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is not a token file of this dictionary")
        self.index = np.frombuffer(self._file.read_at(n * INDEX.itemsize, self._end), INDEX)
        self._unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def _ids(self, frame: bytes, entry: np.void) -> np.ndarray:
        return np.frombuffer(self._unpacker.decompress(frame), f"<u{entry['width']}").astype("<u4")

    def document(self, position: int) -> np.ndarray:
        """Ids of one document, read with one seek."""
        start = int(self.index[position]["offset"])
        end = int(self.index[position + 1]["offset"]) if position + 1 < len(self.index) else self._end
        return self._ids(self._file.read_at(end - start, start), self.index[position])

    def find(self, doc_id: int) -> np.ndarray | None:
        """Ids of the first document with this id, or None."""
        nulls = int(np.count_nonzero(~self.index["has_id"]))
        at = nulls + int(np.searchsorted(self.index["doc_id"][nulls:], doc_id))
        return self.document(at) if at < len(self.index) and self.index[at]["doc_id"] == doc_id else None

    def __iter__(self) -> Iterator[tuple[int | None, np.ndarray]]:
        ends = np.append(self.index["offset"][1:], self._end)
        self._file.seek(int(self.index[0]["offset"]) if len(self.index) else 0)
        for entry, end in zip(self.index, ends):
            yield int(entry["doc_id"]) if entry["has_id"] else None, self._ids(self._file.read(int(end - entry["offset"])), entry)


def write_token_files(documents: DataFrame, folder: str, model: str, max_bytes: int = 1 << 30) -> tuple[DataFrame, bytes]:
    """Encode ``documents`` (doc_id, text) and write them in ascending id order.

    Returns the manifest of files with ``start``, the number of tokens in all earlier files, and the dictionary,
    which is also stored in the folder under its hash.
    """
    dictionary = train_dictionary(documents, model)
    path = f"{folder}/dictionary/{hashlib.sha256(dictionary).hexdigest()}"
    system, local = locate(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    with system.open_output_stream(local) as out:
        out.write(dictionary)
    schema = pa.schema([("path", pa.string()), ("first_id", pa.int64()), ("documents", pa.int64()), ("tokens", pa.int64())])

    def write(batches):
        done, file, held = [], None, []

        def flush():  # rows of one id, ordered by their tokens
            for doc_id, data in sorted(held, key=lambda x: x[1]) if len(held) > 1 else held:
                file.add(doc_id, np.append(np.frombuffer(data, "<u4"), np.uint32(END_ID)))
            held.clear()

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                for doc_id, data in zip(part.column(0).to_pylist(), encoder(model).encode(part.column(1).to_pylist())):
                    if held and held[0][0] != doc_id:
                        flush()
                        if file.size >= max_bytes:
                            done.append(file.close())
                            file = None
                    file = file or TokenFileWriter(folder, dictionary)
                    held.append((doc_id, data))
        if file is not None:
            flush()
            done.append(file.close())
        yield from in_batches(done, schema)

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    files = documents.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))), dictionary


def read_token_files(manifest: DataFrame, dictionary: bytes) -> DataFrame:
    """Every document of the files: doc_id, start (tokens of all documents before it), n_tokens and ids as
    little-endian 32-bit integers."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(path: str, start: int):
        for doc_id, ids in TokenFile(path, dictionary):
            yield doc_id, start, len(ids), ids.tobytes()
            start += len(ids)

    def read(batches):
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                yield from in_batches(documents(path, start), schema, 3)

    files = manifest.select("path", "start")
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids to files, read them back and return each document's place and checksum."""
    documents = read_table(spark, sf_dir, "documents")
    manifest, dictionary = write_token_files(documents, work_path(spark, "token_files"), model_path())
    return read_token_files(manifest, dictionary).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
