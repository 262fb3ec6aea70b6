"""Language identification by rank-order profiles of character n-grams.

A profile is the list of the most frequent n-grams (one to three characters,
words bounded by a blank), most frequent first. A text gets the language whose
profile has its own n-grams least out of place (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.tables import crc_fold, read_table
from wattline.llm.texts import map_texts

UNKNOWN = "und"
PROFILE_SIZE = 300
# Scores that a length needs before they tell what is usual.
FEWEST = 20
# Bits of one character in an n-gram's number; code points need 21.
_BITS = 21
# No letter has this number. It isn't 0, so that a letter after a blank differs from the letter alone.
_BLANK = 1


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the text's n-grams, ascending, and how often each occurs. Case is ignored."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Every run of other characters becomes one blank, which also stands at both ends.
    starts_gap = ~letter
    starts_gap[1:] &= letter[:-1]
    kept = letter | starts_gap
    chars = np.where(letter, codes, _BLANK)[kept].astype(np.int64)
    ends = [[_BLANK] if c != _BLANK else [] for c in (chars[0], chars[-1])]
    chars = np.concatenate((ends[0], chars, ends[1])).astype(np.int64)
    pairs = (chars[:-1] << _BITS) | chars[1:]
    triples = (pairs[:-1] << _BITS) | chars[2:]
    grams = np.sort(np.concatenate((chars[chars != _BLANK], pairs, triples)))
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[first], np.diff(np.append(first, len(grams)))


def top_ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, equal counts by number."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:size]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts: dict[str, list] = {}
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            parts.setdefault(lang, []).append(ngram_counts(text.as_py()))
            if len(parts[lang]) >= 256:
                parts[lang] = [_summed(parts[lang])]
        for lang, counted in parts.items():
            grams, counts = _summed(counted)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts})


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([p[1] for p in parts]), len(grams)).astype(np.int64)


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Each language's ``size`` most frequent n-grams over all rows of ``docs``, in order.

    Rows without text or language teach nothing. At most ``size`` rows per
    language reach the driver.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = rows.mapInArrow(_count_by_language, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    profiles: dict[str, list[int]] = {}
    for r in ranked.where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return {k: np.array(v, np.int64) for k, v in profiles.items()}


class ProfileMatcher:
    """Finds the profile with the smallest out-of-place distance; equal distances go to the first name."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.names, self.size = sorted(profiles), size
        self.sorted = []
        for name in self.names:
            order = np.argsort(profiles[name])
            self.sorted.append((profiles[name][order], order))

    def scores(self, text: str | None) -> list[float]:
        """For each name, 1 minus the distance over the largest possible one; nothing for a text without letters."""
        grams = top_ranked(*ngram_counts(text or ""), self.size)
        if not len(grams):
            return []
        rank = np.arange(len(grams))
        distances = []
        for keys, ranks in self.sorted:
            at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
            distances.append(int(np.where(keys[at] == grams, np.abs(ranks[at] - rank), self.size).sum()))
        return [1.0 - d / (self.size * len(grams)) for d in distances]

    def match(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its score."""
        scores = self.scores(text)
        if not scores:
            return UNKNOWN, 0.0
        best = int(np.argmax(scores))
        return self.names[best], scores[best]


def identify_language(
    docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text", size: int = PROFILE_SIZE, carry: Sequence[str] | None = None
) -> DataFrame:
    """Each row of ``docs`` as a struct column ``row`` of its columns ``carry`` (all by default), with ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letters, and any text if there are no
    profiles, gets ``und`` with score 0. Repeated rows are judged each.
    """
    matcher = ProfileMatcher(profiles, size)

    def predict(texts: pa.Array) -> list[pa.Array]:
        found = [matcher.match(x.as_py()) for x in texts]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return map_texts(docs, text, carry or docs.columns, predict, "lang_pred string, score double")


def least_scores(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> dict[int, float]:
    """The least score, by binary digits of a text's length, of a text in one of the languages.

    It lies three times as far below the median of what labelled texts score in
    their own language as the lowest twentieth does, so a few wrong labels do no
    harm, and at least a third below that median. Each text counts whole and, so that short lengths are known too, cut to
    one of them. Lengths with under ``FEWEST`` scores have no limit.
    """
    matcher = ProfileMatcher(profiles, size)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                digits = len(x).bit_length()
                # Three quarters of the way through the texts of so many digits.
                short = x[: 3 << zlib.crc32(x.encode("utf-8", "replace")) % (digits - 3) + 1] if digits > 3 else ""
                for part in (x, short):
                    if scores := matcher.scores(part):
                        found.append((len(part).bit_length(), scores[matcher.names.index(name)]))
            digits, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_pydict({"digits": pa.array(digits, pa.int32()), "score": pa.array(scores, pa.float64())})

    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isin(matcher.names)).select(text, lang)
    spread = labelled.mapInArrow(score, "digits int, score double").groupBy("digits").agg(
        F.count("*").alias("n"), F.percentile_approx("score", [0.05, 0.5], 10_000).alias("q"))
    return {r["digits"]: min(3 * r["q"][0] - 2 * r["q"][1], r["q"][1] * 2 / 3) for r in spread.where(F.col("n") >= FEWEST).collect()}


def keep_identified(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs``, with all columns, whose text is in one of the table's languages.

    Texts without letters go, and those that score less than :func:`least_scores`
    at their length, or at the nearest length that has a limit. A table without
    any language keeps nothing.
    """
    profiles = learn_profiles(docs, text, lang)
    limits = least_scores(docs, profiles, text, lang)
    nearest = [limits[min(limits, key=lambda known: abs(known - digits))] if limits else 0.0 for digits in range(33)]
    digits = F.length(F.bin(F.length(F.col("row")[text])))
    judged = identify_language(docs, profiles, text)
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= F.element_at(F.array(*map(F.lit, nearest)), digits + 1))).select("row.*")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(crc_fold("doc_id", 3) == 1, F.lit(False))
    found = identify_language(docs, learn_profiles(docs.where(~held_out)), carry=["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
