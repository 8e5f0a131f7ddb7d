"""Token counts that follow edits: a segment tree of counts per document, updated where text changed.

A document's leaves are runs of ``LEAF_WORDS`` words, cut at white space, which tokens never cross. The tree holds the
characters and tokens below every node. An edit re-encodes only the leaves it touches and one character of context on
either side, and then updates the sums above them.

Null and empty texts have 0 tokens. Edits apply in their order, each to the text the earlier ones left. Places
beyond the text count as its end, and a null edit list as none.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.shared_files import in_batches
from starmart.llm.tokens import ChunkEncoder, encoder

LEAF_WORDS = 32
_LEAF = re.compile(rf"[ \n]*(?:[^ \n]+[ \n]+){{0,{LEAF_WORDS - 1}}}[^ \n]*[ \n]*")
TREE = "doc_id long, text string, edits array<struct<start:int,removed:int,inserted:string>>, chars array<int>, tokens array<int>"
COUNTS = "doc_id long, n_tokens long, edited_tokens long, reencoded_chars long, edited_chars long, chars array<int>, tokens array<int>"


def build(text: str, model: ChunkEncoder) -> tuple[list[int], list[int]]:
    """Characters and tokens of every node. Node 1 is the root, and node i has the children 2i and 2i + 1."""
    leaves = [m[0] for m in _LEAF.finditer(text) if m[0]]
    width = 1 << max(0, len(leaves) - 1).bit_length()
    sums = []
    for values in ([len(x) for x in leaves], [len(x) // 4 for x in model.encode(leaves)]):
        tree = [0] * width + values + [0] * (width - len(values))
        for i in range(width - 1, 0, -1):
            tree[i] = tree[2 * i] + tree[2 * i + 1]
        sums.append(tree)
    return sums[0], sums[1]


def _find(chars: list[int], at: int) -> tuple[int, int]:
    """Leaf that holds the character ``at``, and the leaf's first character."""
    node, start, width = 1, 0, len(chars) // 2
    while node < width:
        node *= 2
        if at - start >= chars[node] and chars[node + 1]:
            start += chars[node]
            node += 1
    return node, start


def _set(tree: list[int], node: int, value: int) -> None:
    change = value - tree[node]
    while node and change:
        tree[node] += change
        node //= 2


def apply_edit(text: str, chars: list[int], tokens: list[int], start: int, removed: int, inserted: str, model: ChunkEncoder) -> tuple[str, int]:
    """Change the text and its tree in place; returns the new text and how many characters were encoded again."""
    start = min(max(start, 0), len(text))
    end = min(start + max(removed, 0), len(text))
    first, region = _find(chars, max(0, start - 1))
    last, last_start = _find(chars, min(end, max(0, len(text) - 1)))
    region_end = last_start + chars[last]
    piece = text[region:start] + inserted + text[end:region_end]
    for node in range(first + 1, last + 1):
        _set(chars, node, 0)
        _set(tokens, node, 0)
    _set(chars, first, len(piece))
    _set(tokens, first, len(model.encode([piece])[0]) // 4)
    return text[:region] + piece + text[region_end:], len(piece)


def count_tokens(documents: DataFrame, model: str) -> DataFrame:
    """Add each document's tree of counts to ``documents`` (doc_id, text, edits): rows of ``TREE``."""
    edit = pa.struct([("start", pa.int32()), ("removed", pa.int32()), ("inserted", pa.string())])
    numbers = pa.list_(pa.int32())
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("edits", pa.list_(edit)), ("chars", numbers), ("tokens", numbers)])

    def rows(batches):
        for batch in batches:
            for doc_id, text, edits in zip(*batch.columns):
                yield doc_id.as_py(), text.as_py(), edits.as_py(), *build(text.as_py() or "", encoder(model))

    return documents.select(F.col("doc_id").cast("long"), "text", "edits").mapInArrow(lambda b: in_batches(rows(b), schema, 1), TREE)


def recount(trees: DataFrame, model: str) -> DataFrame:
    """Apply the edits of ``trees`` and update the counts: rows of ``COUNTS`` with the trees of the edited texts."""
    numbers = pa.list_(pa.int32())
    schema = pa.schema([*((n, pa.int64()) for n in ("doc_id", "n_tokens", "edited_tokens", "reencoded_chars", "edited_chars")),
                        ("chars", numbers), ("tokens", numbers)])

    def rows(batches):
        for batch in batches:
            for doc_id, text, edits, chars, tokens in zip(*batch.columns):
                text, chars, tokens = text.as_py() or "", chars.as_py(), tokens.as_py()
                before, encoded = tokens[1], 0
                for e in edits.as_py() or []:
                    text, n = apply_edit(text, chars, tokens, e["start"] or 0, e["removed"] or 0, e["inserted"] or "", encoder(model))
                    encoded += n
                yield doc_id.as_py(), before, tokens[1], encoded, len(text), chars, tokens

    return trees.mapInArrow(lambda b: in_batches(rows(b), schema), COUNTS)
