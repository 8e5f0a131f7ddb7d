"""WARC archives: written and read by Spark tasks, one gzip member per record.

``write_archives`` writes a table of captures as WARC 1.1 files on shared storage and
``read_archives`` reads such files back in sequence. A capture whose payload was stored before is
written as a ``revisit`` record: headers only, with the digest and length of the full payload.

Null payloads count as empty. A null ``record_id`` gets a random one. Rows that repeat are
written as often as they occur. A damaged archive raises, naming the file and record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared_files import in_batches, locate, new_file
from starmart.session import work_path
from starmart.sources.tables import read_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, records long"
RECORDS = "record_id string, target_uri string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
_CHUNK = 1 << 18
_MAX_HEADER = 1 << 20


def _digest_label(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _clean(value: str) -> str:
    """A header value cannot hold line breaks."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def encode_record(record_id: str | None, target_uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = [
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", f"<{_clean(record_id) if record_id else uuid.uuid4().urn}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", _clean(target_uri or "")),
        ("WARC-Payload-Digest", _digest_label(hashlib.sha1(payload).digest())),
        ("WARC-Block-Digest", _digest_label(hashlib.sha1(block).digest())),
        *([("WARC-Refers-To", f"<{_clean(refers_to)}>"), ("WARC-Profile", REVISIT_PROFILE)] if refers_to else []),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class _Members:
    """Reads the gzip members of a stream one after another, inflating a chunk at a time."""

    def __init__(self, stream):
        self._stream, self._packed, self._plain, self._inflate = stream, b"", b"", None

    def next(self) -> bool:
        """Go to the next member; false at the end of the stream."""
        self._packed = self._packed or self._stream.read(_CHUNK)
        self._inflate, self._plain = zlib.decompressobj(31), b""
        return bool(self._packed)

    def _more(self) -> bool:
        while not self._inflate.eof:
            if not self._packed and not (chunk := self._stream.read(_CHUNK)):
                raise ValueError("the archive ends inside a record")
            elif not self._packed:
                self._packed = chunk
            data = self._inflate.decompress(self._packed, _CHUNK)
            self._packed = self._inflate.unused_data if self._inflate.eof else self._inflate.unconsumed_tail
            if data:
                self._plain += data
                return True
        return False

    def head(self) -> bytes:
        """The bytes up to the next blank line, without it."""
        while (at := self._plain.find(b"\r\n\r\n")) < 0:
            if len(self._plain) > _MAX_HEADER or not self._more():
                raise ValueError("a header has no end")
        found, self._plain = self._plain[:at], self._plain[at + 4:]
        return found

    def take(self, n: int) -> Iterator[bytes]:
        """The next n bytes, in pieces."""
        while n:
            if not self._plain and not self._more():
                raise ValueError("a record is shorter than its Content-Length")
            piece, self._plain = self._plain[:n], self._plain[n:]
            n -= len(piece)
            yield piece

    def finish(self) -> None:
        """Every record ends with two line breaks and then its member ends."""
        while self._more():
            pass
        if self._plain != b"\r\n\r\n":
            raise ValueError("a record is longer than its Content-Length")


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _sha1_of(label: str | None) -> bytes | None:
    """The SHA-1 that a digest field states, in base 32 or hexadecimal; null for no field or another algorithm."""
    algorithm, _, value = (label or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return bytes.fromhex(value) if len(value) == 40 else base64.b32decode(value.upper())


def read_records(stream, keep_payload: bool = True) -> Iterator[tuple]:
    """Rows of ``RECORDS`` from one archive. SHA-1 digests of blocks and payloads are checked where a record states them.

    The payload of an HTTP message is its body; that of any other record, such as ``warcinfo``, is the whole block.
    """
    members = _Members(stream)
    while members.next():
        fields = _fields(members.head())
        revisit = fields.get("warc-type") == "revisit"
        block, payload, kept, size = hashlib.sha1(), hashlib.sha1(), [], 0
        http, opening = {}, fields.get("content-type", "").startswith("application/http")
        held = b""

        def add(piece: bytes) -> int:
            payload.update(piece)
            if keep_payload:
                kept.append(piece)
            return len(piece)

        for piece in members.take(int(fields["content-length"])):
            block.update(piece)
            if opening:
                held += piece
                head, blank, rest = held.partition(b"\r\n\r\n")
                if not blank and len(held) <= _MAX_HEADER:
                    continue
                http, piece, held, opening = (_fields(head), rest, b"", False) if blank else ({}, held, b"", False)
            size += add(piece)
        if held and not revisit:  # an HTTP message without a blank line has no head to take off
            size += add(held)
        members.finish()
        stated = _sha1_of(fields.get("warc-payload-digest"))
        if _sha1_of(fields.get("warc-block-digest")) not in (None, block.digest()) or not revisit and stated not in (None, payload.digest()):
            raise ValueError(f"record {fields.get('warc-record-id')} does not match its digest")
        length = http.get("content-length") if revisit else size
        digest = stated if revisit else payload.digest()
        refers_to = fields.get("warc-refers-to")
        yield (fields.get("warc-record-id", "").strip("<>"), fields.get("warc-target-uri"), fields.get("warc-type"), refers_to and refers_to.strip("<>"),
               None if length is None else int(length), digest and digest.hex(), b"".join(kept) if keep_payload and not revisit else None)


def write_archives(captures: DataFrame, folder: str, max_bytes: int = 1 << 30) -> DataFrame:
    """Write ``captures`` (record_id, target_uri, payload, refers_to) as ``.warc.gz`` files.

    Each task writes files of about ``max_bytes``. The returned table names the finished files. It is
    stored beside them, so files of lost or repeated tasks are never read.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = pa.schema([("path", pa.string()), ("records", pa.int64())])

    def write(batches):
        out, path, records, size = None, "", 0, 0
        for batch in batches:
            for record_id, uri, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path, out = new_file(f"{folder}/archives", ".warc.gz")
                size += out.write(encode_record(record_id, uri, payload or b"", refers_to, date))
                records += 1
                if size >= max_bytes:
                    out.close()
                    yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records])], schema=schema)
                    out, records, size = None, 0, 0
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records])], schema=schema)

    rows = captures.select("record_id", "target_uri", F.col("payload").cast("binary"), "refers_to")
    rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return captures.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Every record of the archives that ``manifest`` names in ``path``, one archive per task at a time."""
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in RECORDS.split(", "))])

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, local = locate(path)
                with system.open_input_stream(local) as stream:
                    try:
                        yield from in_batches(read_records(stream, keep_payload), schema, 6)
                    except (ValueError, KeyError, zlib.error) as e:
                        raise ValueError(f"{path}: {e}") from e

    files = manifest.select("path")
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORDS)


def mark_revisits(captures: DataFrame, key: str, payload: str, min_bytes: int = 1000) -> DataFrame:
    """Add ``revisit_of``: of rows with equal payloads of at least ``min_bytes``, the largest key, null for its own row.

    Rows that share the largest key are all stored in full. A null key never stands for others.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    # Payloads too short to count get keys of their own, so they spread over tasks.
    digest = F.when(F.octet_length(body) >= min_bytes, F.sha1(body)).otherwise(F.xxhash64(key, body).cast("string"))
    marked = captures.withColumns({"_digest": digest, "_bytes": F.octet_length(body)})
    repeated = (marked.where(F.col("_bytes") >= min_bytes).groupBy("_digest")
                .agg(F.max(key).alias("_last"), F.count(F.lit(1)).alias("_n"))
                .where("_n > 1 and _last is not null").select("_digest", "_last").checkpoint(eager=True))  # stored, so the join can split a hot payload
    own = F.col(key).eqNullSafe(F.col("_last"))
    return marked.join(repeated, "_digest", "left").select(*captures.columns, F.when(~own, F.col("_last")).alias("revisit_of"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page and return, from the archives read back, what each page's record holds."""
    urn = "urn:page:"
    pages = mark_revisits(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"), "page_id", "html")
    captures = pages.select(F.concat(F.lit(urn), F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"),
                            F.col("html").alias("payload"), F.concat(F.lit(urn), F.col("revisit_of")).alias("refers_to"))
    records = read_archives(write_archives(captures, work_path(spark, "warc")), keep_payload=False)

    def number(name: str):
        return F.when(F.col(name).startswith(urn), F.substring(F.col(name), len(urn) + 1, 20).cast("long"))

    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number("refers_to").alias("refers_to"))
