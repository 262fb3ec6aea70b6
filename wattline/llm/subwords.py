"""Exact byte-pair encoding without merging: dynamic programming over the prefixes of a word.

The byte-pair encoding of a word ends, for each of its prefixes, in one certain
token. An automaton over the vocabulary finds the tokens that a prefix can end
in; the right one is compatible with the last token of what stands before it,
that is, byte-pair encoding the two together gives the two back. Following the
last tokens from the end of the word gives its ids.

The tokenizer file is one of the ``tokenizers`` library, with lower-casing, word
ends and byte-level symbols.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.tables import read_table
from wattline.llm.texts import Memo, map_texts

_END = "</w>"
# Control characters that Python takes for white space and Unicode doesn't.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_CHUNKS = regex.compile(r"[\S\x1c-\x1f]+")
# What the tokenizer keeps of a text: contractions, runs of letters, single digits, runs of other symbols.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


@functools.cache
def byte_symbols() -> str:
    """The printable character that stands for each byte in vocabulary files, by byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return "".join(chr(b) if b in printable else chr(next(others)) for b in range(256))


class PrefixEncoder:
    """Encodes and decodes as the tokenizer of ``path`` does."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.find_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.names = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        self.symbols, self.length = {}, {}
        self.matches = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            # A blank, which is no byte symbol, marks the end of a word in the automaton.
            key = token[: -len(_END)] + " " if token.endswith(_END) else token
            self.symbols[i] = [*key[:-2], key[-2] + _END] if key[-1] == " " else [*key]
            self.length[i] = len(key)
            self.matches.add_word(key, i)
        self.matches.make_automaton()
        self.ids = vocabulary
        self.fitting: dict[tuple[int, int], bool] = {}
        self.memo = Memo(self._encode_chunk)

    def _merged(self, symbols: list[str]) -> list[str]:
        symbols = list(symbols)
        while len(symbols) > 1:
            best = min(range(len(symbols) - 1), key=lambda i: self.rank.get((symbols[i], symbols[i + 1]), len(self.rank)))
            if (symbols[best], symbols[best + 1]) not in self.rank:
                break
            symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
        return symbols

    def _fits(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before``, or stand first if that is -1."""
        pair = (before, token)
        if pair not in self.fitting:
            if len(self.fitting) >= 1_000_000:
                self.fitting.clear()
            both = [before, token] if before >= 0 else [token]
            self.fitting[pair] = self._merged([s for t in both for s in self.symbols[t]]) == [self.names[t] for t in both]
        return self.fitting[pair]

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word written in byte symbols."""
        last = [-1] * (len(word) + 2)
        length, fitting = self.length, self.fitting
        for end, token in self.matches.iter(word + " "):
            if last[end + 1] < 0:
                before = last[end + 1 - length[token]]
                fits = fitting.get((before, token))
                if fits or fits is None and self._fits(before, token):
                    last[end + 1] = token
        ids, at = [], len(word) + 1
        while at > 0:
            ids.append(last[at])
            at -= length[last[at]]
        return ids[::-1]

    def _encode_chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in _PIECES.findall(chunk):
            ids += self.encode_word("".join([byte_symbols()[b] for b in piece.encode("utf-8", "replace")]))
        return np.array(ids, np.int32).tobytes()

    def _encode_plain(self, text: str) -> bytes:
        # Lower-casing is by character, so a sigma doesn't depend on its place.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        chunks = _CHUNKS.findall(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.memo.__getitem__, chunks))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, special tokens written in it included."""
        out, at = [], 0
        for found in self.find_special.finditer(text) if "<" in text else ():
            out += [self._encode_plain(text[at : found.start()]), np.int32(self.special[found[0]]).tobytes()]
            at = found.end()
        return np.frombuffer(b"".join([*out, self._encode_plain(text[at:])]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` with a blank between each two, as the tokenizer, which has no decoder, writes them."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@functools.cache
def encoder(path: str) -> PrefixEncoder:
    """The encoder of a file, loaded once by each Python process."""
    return PrefixEncoder(path)


def list_array(parts: list[np.ndarray]) -> pa.ListArray:
    """One Arrow list for each of the number arrays."""
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts) if parts else np.empty(0, np.int32)))


def encode_and_decode(docs: DataFrame, tokenizer: str, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``row`` (the columns ``carry``), ``ids`` and the text ``decoded`` from them, for each row of ``docs``.

    Null and empty texts have no ids and decode to an empty text; texts of any
    length are encoded whole; repeated rows are encoded each.
    """

    def run(texts: pa.Array) -> list[pa.Array]:
        model = encoder(tokenizer)
        ids = [model.encode(t.as_py()) for t in texts]
        return [list_array(ids), pa.array([model.decode(i) for i in ids], pa.string())]

    return map_texts(docs, text, carry, run, "ids array<int>, decoded string")


def document_subwords(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's subword ids, and the digest of the text decoded from them."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer)
    return found.select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
