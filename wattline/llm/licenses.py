"""Licences that texts name or quote, found by the rarest words of known wordings.

Each wording has key phrases that no use of it leaves out. An index holds, for the
rarest of their words, the wording and the place of the word in it. A text's words
that are in the index propose where a wording would begin; the places that all words
of the key phrases agree on remain, and the share of the whole wording found there
decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.ascii_words import ascii_words
from wattline.llm.tables import read_table
from wattline.llm.texts import map_texts


@dataclass(frozen=True)
class Wording:
    """A text that stands for a licence. Without key phrases, all of it must be there."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


#: How licences are named in passing.
NAMES = (
    Wording("mit", "mit license"),
    Wording("apache", "apache license"),
    Wording("gpl", "general public license"),
)
#: Names with a version, and the notices that projects put into their files.
NOTICES = (
    Wording("apache-2.0", "Apache License, Version 2.0"),
    Wording("gpl-2.0", "GNU General Public License, version 2"),
    Wording("gpl-3.0", "GNU General Public License, version 3"),
    Wording("gpl-2.0", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
            ("general public license", "version 2")),
    Wording("gpl-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
            ("general public license", "version 3")),
    Wording("lgpl", "GNU Lesser General Public License"),
    Wording("agpl", "GNU Affero General Public License"),
    Wording("mpl-2.0", "Mozilla Public License, v. 2.0"),
    Wording("cc-by", "CC BY 4.0"),
    Wording("cc-by-sa", "CC BY-SA 4.0"),
    Wording("cc-by-nc", "CC BY-NC 4.0"),
    Wording("cc-by-nc-sa", "CC BY-NC-SA 4.0"),
    Wording("cc0", "CC0 1.0"),
    Wording("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction",
            ("hereby granted free of charge", "without restriction")),
    Wording("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            ("with or without fee", "hereby granted")),
    Wording("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met", ("source and binary forms", "with or without modification")),
    Wording("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered", "public domain")),
)
#: Share of a wording's words that must stand in their places.
MIN_SHARE = 0.8


def _places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """The places of a phrase's words in a wording."""
    starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    if not phrase or not starts:
        raise ValueError(f"a key phrase is not in its wording: {phrase}")
    return [start + j for start in starts for j in range(len(phrase))]


class WordingIndex:
    """The wordings by the rarest word of their key phrases."""

    def __init__(self, wordings: Sequence[Wording], min_share: float = MIN_SHARE):
        self.wordings, self.min_share = list(wordings), min_share
        self.words = [ascii_words(w.text.encode()) for w in wordings]
        self.keys = [sorted({p for phrase in w.key_phrases or (w.text,) for p in _places(words, ascii_words(phrase.encode()))})
                     for w, words in zip(wordings, self.words)]
        self.postings: dict[bytes, list[tuple[int, int]]] = {}

    @property
    def key_words(self) -> set[bytes]:
        return {words[p] for words, keys in zip(self.words, self.keys) for p in keys}

    def arrange(self, holding: dict[bytes, int]) -> WordingIndex:
        """Index each wording by its rarest key word, given how many texts hold each word."""
        self.postings = {}
        for number, (words, keys) in enumerate(zip(self.words, self.keys)):
            keys.sort(key=lambda place: (holding.get(words[place], 0), words[place], place))
            self.postings.setdefault(words[keys[0]], []).append((number, keys[0]))
        return self

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """``(start, wording, share)`` of each wording in a text, in order."""
        found = []
        postings, size = self.postings, len(words)
        for at in [i for i, word in enumerate(words) if word in postings]:
            for number, place in postings[words[at]]:
                wording, start = self.words[number], at - place
                # The other key words, rarest first, must agree on the place.
                if all(0 <= start + p < size and words[start + p] == wording[p] for p in self.keys[number]):
                    same = sum(0 <= start + p < size and words[start + p] == word for p, word in enumerate(wording))
                    if same >= self.min_share * len(wording):
                        found.append((max(0, start), number, same / len(wording)))
        return sorted(found)


def _texts_holding(docs: DataFrame, text: str, words: set[bytes]) -> dict[bytes, int]:
    """In how many texts each of a few words occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(words.intersection(ascii_words(value.as_buffer().to_pybytes())))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    parts = docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary")).mapInArrow(count, "word binary, n long")
    return {bytes(r.word): r.n for r in parts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def find_licenses(docs: DataFrame, text: str = "text", carry: Sequence[str] | None = None, wordings: Sequence[Wording] = NAMES + NOTICES,
                  min_share: float = MIN_SHARE) -> DataFrame:
    """``row`` (the columns ``carry``, all by default), ``n_words`` and ``places`` of every text.

    ``places`` lists each wording where it begins, in order: ``start`` (words from 0),
    ``wording`` (its number), ``label`` and ``share``, the part of its words found in
    place. Overlapping places all count. Which words are rare is counted over all
    texts; it decides how places are looked up, not which are found. A null or empty
    text has no words and no places; repeated rows each get the same result. Words that
    a text changes lower the share; words that it adds inside a wording hide it.
    """
    index = WordingIndex(wordings, min_share)
    index.arrange(_texts_holding(docs, text, index.key_words))
    place = pa.struct({"start": pa.int64(), "wording": pa.int32(), "label": pa.string(), "share": pa.float64()})

    def scan(texts: pa.Array) -> list[pa.Array]:
        sizes, places = [], []
        for value in texts:
            words = ascii_words(value.as_buffer().to_pybytes())
            sizes.append(len(words))
            places.append([{"start": s, "wording": n, "label": index.wordings[n].label, "share": share} for s, n, share in index.find(words)])
        return [pa.array(sizes, pa.int64()), pa.array(places, pa.list_(place))]

    fields = "n_words long, places array<struct<start: long, wording: int, label: string, share: double>>"
    return map_texts(docs, text, docs.columns if carry is None else carry, scan, fields)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes, and where it names the common ones."""
    found = find_licenses(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    named = F.filter("places", lambda p: p["wording"] < len(NAMES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(named, lambda p: p["start"])
    return found.select("row.doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("places")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))
