"""Token ids of whole texts, with each distinct word encoded once per Python worker.

The vocabulary splits text at white space before it merges anything, so the ids of a text are
those of its space-separated chunks in order. Each worker keeps the ids of the chunks it has met
in a table of bounded size, and new chunks go through the ``tokenizers`` library in one call.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache
from string import punctuation
from unicodedata import normalize

import numpy as np

MODEL_FILE = "word_bpe_49k.json"
END_ID = 2
#: Chunks a worker remembers (about 200 bytes each); beyond it the table starts again.
MAX_REMEMBERED = 1_000_000
_WORD_END = "</w>"


def model_path(folder: str | None = None) -> str:
    """Path of the vocabulary file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _is_word(text: str) -> bool:
    """Whether the text is letters only and stays so in the vocabulary's form (İ, for one, gets a loose dot)."""
    return text.isalpha() and (text.isascii() or normalize("NFC", text).lower().isalpha())


class ChunkEncoder:
    """Encodes texts with one vocabulary file. ``encode`` gives ids as little-endian uint32 bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._model = Tokenizer.from_file(path)
        # Splits at spaces only, which gives words of letters the same ids in less time.
        self._words = Tokenizer(self._model.model)
        self._words.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self._words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        size = self._model.get_vocab_size(with_added_tokens=True)
        self._ends = np.array([(self._model.id_to_token(i) or "").endswith(_WORD_END) for i in range(size)])
        self._known: dict[str, bytes] = {"": b""}

    def _encode_each(self, chunks: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._model.encode_batch_fast(chunks, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Words of letters only: encoded as lines of many words and cut after each word's last token."""
        out: list[bytes] = []
        lines = [words[i:i + 250] for i in range(0, len(words), 250)]
        for line, e in zip(lines, self._words.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            cuts = (np.flatnonzero(self._ends[ids]) * 4 + 4).tolist()
            if len(cuts) == len(line):
                data, start = ids.tobytes(), 0
                for end in cuts:
                    out.append(data[start:end])
                    start = end
            else:  # a word without an end of its own
                out += self._encode_each(line)
        return out

    def _learn(self, chunks: set[str]) -> None:
        """A word followed by punctuation has the word's ids and then those of the punctuation alone."""
        known, stems, new, rest = self._known, {}, {}, []
        for c in chunks:
            stem = c.rstrip(punctuation)
            if not _is_word(stem):
                rest.append(c)
                continue
            if c.isascii():
                stem = stem.lower()
            if stem not in known:
                new[stem] = None
            if stem != c:
                stems[c] = stem
        known.update(zip(new, self._encode_words(list(new))))
        rest += {end for c, stem in stems.items() if (end := c[len(stem):]) not in known}
        known.update(zip(rest, self._encode_each(rest)))
        for c, stem in stems.items():
            known[c] = known[stem] + known[c[len(stem):]]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text, without special tokens; null and empty texts have none."""
        if len(self._known) > MAX_REMEMBERED:
            self._known = {"": b""}
        get, found, gaps, new = self._known.get, [], [], set()
        for text in texts:
            chunks = text.replace("\n", " ").split(" ") if text else [""]
            ids = list(map(get, chunks))
            places = [i for i, x in enumerate(ids) if x is None]
            if places:
                missing = [chunks[i] for i in places]
                new.update(missing)
                gaps.append((ids, places, missing))
            found.append(ids)
        if new:
            self._learn(new)
            for ids, places, missing in gaps:
                for i, chunk in zip(places, missing):
                    ids[i] = self._known[chunk]
        return [b"".join(ids) for ids in found]


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    return ChunkEncoder(path)
