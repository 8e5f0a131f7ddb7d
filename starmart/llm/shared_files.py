"""Byte streams and row batches for tasks that read and write their own file formats."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa

from starmart.sources.locations import locate

#: Tasks hand rows to Spark in batches of about this many bytes.
BATCH_BYTES = 2 << 20


def new_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A file that no other attempt of a task writes to, so a repeated task never spoils a finished one."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, local = locate(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(local)


def in_batches(rows: Iterable[tuple], schema: pa.Schema, sized: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches; ``sized`` is the position of a column of bytes or text that fills them."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += 64 + (len(row[sized] or b"") if sized is not None else 0)
        if size >= BATCH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
