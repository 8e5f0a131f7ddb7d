"""Words of UTF-8 text as bytes, lower-casing A to Z only."""

from __future__ import annotations

import re

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_TABLE = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, in order."""
    return (text or "").encode("utf-8", "replace").translate(_TABLE).split()
