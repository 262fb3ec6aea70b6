"""Byte-level byte-pair encoding of whole texts, with frequent words encoded once."""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken

from wattline.llm.subwords import byte_symbols
from wattline.llm.texts import Memo

#: How the tokenizer cuts a text before it merges bytes: contractions, words, numbers and symbols with the blank before, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# White space of which a cut before every blank and line end would split one piece.
_LONG_GAP = re.compile(r"\s\s(?:\s|\Z)")


class ByteEncoder:
    """Encodes like the ``tokenizers`` file ``path``, special tokens written in a text included.

    A file of the same kind with a ``size`` is used as a smaller vocabulary: only
    the bytes and the first merges, ``size`` tokens together, without special tokens.
    """

    def __init__(self, path: str, size: int | None = None):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte = {s: b for b, s in enumerate(byte_symbols())}
        ranks = {bytes(byte[s] for s in t): i for t, i in spec["model"]["vocab"].items() if size is None or i < size}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]} if size is None else {}
        ranks = {t: i for t, i in ranks.items() if i not in special.values()}
        self.special = list(special)
        self.model = tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        # Pieces begin with a line end, or else had a blank before them.
        self.memo = Memo(lambda piece: self._ids(piece if piece[:1] == "\n" else " " + piece))

    def encode_piece(self, text: str) -> list[int]:
        """The ids of a short text without special tokens."""
        return self.model.encode_ordinary(text)

    def _ids(self, text: str) -> bytes:
        return np.array(self.model.encode(text, allowed_special="all") if "<" in text else self.model.encode_ordinary(text), np.uint32).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as unsigned little-endian 32-bit numbers."""
        if _LONG_GAP.search(text) or any(s in text for s in self.special):
            return self._ids(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return self._ids(first) + b"".join(map(self.memo.__getitem__, rest))


@functools.cache
def encoder(path: str, size: int | None = None) -> ByteEncoder:
    """The encoder of a file, loaded once by each Python process."""
    return ByteEncoder(path, size)
