"""Token ids of whole texts from a saved word-level tokenizer, with every frequent word encoded once per worker.

The tokenizer drops white space and never merges across it, so a text's ids are the ids of its space-separated
pieces in order. Pieces already seen come from a bounded dictionary as packed bytes; the letters of new words are
encoded together in one call and told apart by their end-of-word tokens.
"""

from __future__ import annotations

import os
import re
from itertools import chain, filterfalse

import numpy as np

CACHE_WORDS = 1_600_000
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_LOADED: dict = {}


def tokenizer_file(folder: str | None, name: str) -> str:
    """The path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Packed little-endian 32-bit ids of texts, by the ``tokenizers`` library."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(definition)
        vocabulary = self.model.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, pieces: set[str]) -> None:
        """Add the ids of new pieces. Letters with final marks are put together from lower-case letters and marks."""
        parts = {piece: (m[1].lower(), m[2]) for piece in pieces if (m := PLAIN.fullmatch(piece))}
        letters = list({core for core, _ in parts.values()}.difference(self.known))
        ids = np.array(self.model.encode(" ".join(letters), add_special_tokens=False).ids, dtype="<u4")
        ends = np.flatnonzero(self.closes[ids]) + 1
        odd = pieces.difference(parts).union(mark for _, mark in parts.values()).difference(self.known)
        if len(ends) == len(letters):
            data, ends = ids.tobytes(), [0, *(4 * ends).tolist()]
            self.known.update(zip(letters, (data[a:b] for a, b in zip(ends, ends[1:]))))
        else:
            odd = odd.union(letters)
        odd = list(odd)
        for piece, found in zip(odd, self.model.encode_batch_fast(odd, add_special_tokens=False)):
            self.known[piece] = np.array(found.ids, dtype="<u4").tobytes()
        for piece, (core, mark) in parts.items():
            self.known[piece] = self.known[core] + self.known[mark]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        out: list[bytes] = []
        for low in range(0, len(texts), 256):
            split = [(t or "").replace("\n", " ").split(" ") for t in texts[low:low + 256]]
            if len(self.known) > CACHE_WORDS:
                self.known = {"": b""}
            new = set(filterfalse(self.known.__contains__, chain.from_iterable(split)))
            if new:
                self._learn(new)
            out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        return out


def loaded(definition: str) -> WordTokenizer:
    """The worker's tokenizer for ``definition``, made once per Python worker."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordTokenizer(definition)
    return _LOADED[key]


def slices(texts, size: int = 4 << 20):
    """(row, texts) of an Arrow string column in runs of about ``size`` bytes, as Python strings."""
    import pyarrow.compute as pc

    lengths = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        base = lengths[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(lengths, base + size, "right")))
        yield row, texts.slice(row, stop - row).to_pylist()
        row = stop
