"""The best documents for each of many queries, without scoring all documents.

Documents are indexed in blocks. In a block, each query word has a list of the
documents that hold it, with the word's impact on their scores, and a sparse table
that gives the largest impact between any two places of the list. The sum of those
over a query's words bounds every score in an interval of documents. The search opens
the intervals with the highest bounds first: it scores the document with the largest
impact there, and parts the interval at it. Intervals that cannot reach the best
documents so far are never opened, and no document that belongs in the result is missed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.ascii_words import ascii_words
from wattline.llm.tables import read_table, stored

TOP = 20
#: Impact of a word that fills the score's whole scale, and how long documents weaken it.
SCALE, SATURATION, LENGTH_SHARE = 1_000_000_000, 12, 25
# Documents of one block, and characters of queries that are searched for at once.
_BLOCK, _QUERY_CHARACTERS = 4096, 4_000_000
# Intervals opened at once: few at first, while the limit is still rising.
_FIRST_WAVE, _LARGEST_WAVE = 16, 512


@dataclass(frozen=True)
class Query:
    """Numbers and weights of a query's distinct words, in the order of the numbers."""

    words: np.ndarray
    weights: np.ndarray


class Block:
    """The word lists of some documents, in the order of their keys."""

    def __init__(self, keys: np.ndarray, dampers: np.ndarray, sizes: np.ndarray, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys, kind="stable")
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        self.keys, self.bits = keys[order], max(1, int(len(keys)).bit_length())
        impacts = (SCALE * counts) // (1000 * counts + SATURATION * np.repeat(dampers, sizes))
        posts = words * (len(keys) + 1) + np.repeat(place, sizes)
        order = np.argsort(posts)
        self.posts = posts[order]
        # An impact and its document in one number: of equal impacts, the largest number has the first document.
        last = (1 << self.bits) - 1
        self.tables = [(impacts[order] << self.bits) | (last - self.posts % (len(keys) + 1))]
        longest = int(np.bincount(words).max(initial=1))
        for level in range(longest.bit_length() - 1):
            below, step = self.tables[-1], 1 << level
            self.tables.append(np.concatenate((np.maximum(below[:-step], below[step:]), below[-step:])))
        self.tables = np.stack(self.tables)
        self.levels = np.array([0, *(n.bit_length() - 1 for n in range(1, longest + 1))])

    def bound(self, query: Query, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most that a document of each interval can score, and the one with the largest impact.

        For an interval of one document, that is its score.
        """
        base = query.words * (len(self.keys) + 1)
        start, end = (np.searchsorted(self.posts, base + at[:, None]) for at in (low, high))
        some = end > start
        level = self.levels[end - start]
        first = np.where(some, start, 0)
        best = np.where(some, np.maximum(self.tables[level, first], self.tables[level, np.where(some, end - (1 << level), 0)]), 0)
        scores = (best >> self.bits) * query.weights
        lead = best[np.arange(len(low)), scores.argmax(1)]
        return scores.sum(1), (1 << self.bits) - 1 - (lead & ((1 << self.bits) - 1))

    def search(self, query: Query, scores: np.ndarray, keys: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best of the given documents and those of this block, best first."""
        low, high = np.array([0]), np.array([len(self.keys)])
        bounds, split = self.bound(query, low, high)
        wave = _FIRST_WAVE
        while True:
            able = bounds > 0
            if len(scores) == top:
                # With an equal score, only a smaller key gets in.
                able &= (bounds > scores[-1]) | ((bounds == scores[-1]) & (self.keys[low] < keys[-1]))
            low, high, bounds, split = low[able], high[able], bounds[able], split[able]
            if not len(low):
                return scores, keys
            order = np.lexsort((low, -bounds))
            now, rest = order[:wave], order[wave:]
            wave = min(2 * wave, _LARGEST_WAVE)
            at = split[now]
            starts, ends = np.concatenate((at, low[now], at + 1)), np.concatenate((at + 1, at, high[now]))
            filled = starts < ends
            found, lead = self.bound(query, starts[filled], ends[filled])
            one = len(now)  # the documents themselves come first; none of them is empty
            scores, keys = np.concatenate((scores, found[:one])), np.concatenate((keys, self.keys[at]))
            best = np.lexsort((keys, -scores))[:top]
            best = best[scores[best] > 0]
            scores, keys = scores[best], keys[best]
            low, high = np.concatenate((low[rest], starts[filled][one:])), np.concatenate((high[rest], ends[filled][one:]))
            bounds, split = np.concatenate((bounds[rest], found[one:])), np.concatenate((split[rest], lead[one:]))


def index_words(docs: DataFrame, key: str, text: str, words: dict[bytes, int]) -> DataFrame:
    """``key``, ``n_words``, and number and count of those words of each text that are in ``words``."""
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.coalesce(F.col(text), F.lit("")).cast("binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for value in batch.column(1):
                held = ascii_words(value.as_buffer().to_pybytes())
                counts = Counter(map(words.get, held))
                counts.pop(None, None)
                sizes.append(len(held))
                found.append(counts)
            ids, n = (pa.array([list(part(c)) for c in found], pa.list_(pa.int32())) for part in (Counter.keys, Counter.values))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), ids, n], ["key", "n_words", "words", "counts"])

    return rows.mapInArrow(run, "key long, n_words long, words array<int>, counts array<int>")


def _search_batch(docs: DataFrame, asked: list[tuple[int, str]], key: str, text: str, top: int) -> DataFrame:
    """``query``, ``key`` and ``score`` of the best documents of every part of ``docs``, for a bounded number of queries."""
    held = {number: Counter(ascii_words((query or "").encode())) for number, query in asked}
    words = {word: i for i, word in enumerate(sorted(set().union(*held.values())))}
    index = stored(index_words(docs, key, text, words), "word_counts")
    sizes = index.agg(F.count_if(F.col("n_words") > 0).alias("texts"), F.sum("n_words").alias("words")).first()
    n_texts, n_words = sizes.texts, sizes.words or 1
    # One row per query word, so no more than the queries hold.
    holding = {r.word: r["count"] for r in index.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    weight = lambda i: math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holding.get(i, 0) + 1)))
    queries = {}
    for number, counts in held.items():
        weighed = sorted((words[word], n * weight(words[word])) for word, n in counts.items() if words[word] in holding)
        if weighed:
            queries[number] = Query(*np.array(weighed, np.int64).T)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = {number: (none, none) for number in queries}
        for whole in batches:
            for at in range(0, len(whole), _BLOCK):
                part = whole.slice(at, _BLOCK)
                keys, lengths = (part.column(c).to_numpy() for c in (0, 1))
                ids, counts = (part.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
                dampers = 100 - LENGTH_SHARE + (LENGTH_SHARE * lengths * n_texts) // n_words
                block = Block(keys, dampers, part.column(2).value_lengths().to_numpy(), ids, counts) if len(ids) else None
                for number, query in queries.items() if block else ():
                    best[number] = block.search(query, *best[number], top)
        for number, (scores, keys) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), number, np.int64)), pa.array(keys), pa.array(scores)], ["query", "key", "score"])

    return index.mapInArrow(run, "query long, key long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "item_id",
                   query: str = "text", top: int = TOP) -> DataFrame:
    """``query_key``, ``rank``, ``key`` and ``score`` of the ``top`` best documents for each query.

    Rarer words weigh more, and a word counts less in longer documents. Equal scores
    are ranked by key. Documents that share no word with a query, null and empty ones
    among them, aren't returned for it; documents without a key aren't searched.
    Repeated documents rank next to each other. A query row that is repeated as a
    whole is asked once. Other columns aren't read.
    """
    spark = docs.sparkSession
    asked = stored(queries.select(F.col(query_key).alias("item"), F.col(query).alias("text")).distinct(), "queries")
    size = asked.agg(F.sum(F.length("text")).alias("n")).first().n or 0
    batches = size // _QUERY_CHARACTERS + 1
    item = asked.schema["item"].dataType.simpleString()
    results = []
    for batch in range(batches):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(batches)) == batch).collect()
        found = _search_batch(docs, [(i, r.text) for i, r in enumerate(rows)], key, text, top)
        names = spark.createDataFrame([(i, r.item) for i, r in enumerate(rows)], f"query long, item {item}")
        best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
        results.append(found.withColumn("rank", best).where(F.col("rank") <= top).join(F.broadcast(names), "query"))
    total = results[0]
    for more in results[1:]:
        total = total.union(more)
    return total.select(F.col("item").alias(query_key), "rank", F.col("key").alias(key), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
