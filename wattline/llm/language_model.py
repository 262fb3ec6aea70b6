"""Scoring texts with a small causal self-attention language model trained on the corpus itself.

Texts are read as subword ids of a small byte-level vocabulary. Counts of ids
after the two before them, over the whole training corpus, give a first
probability of every next id. A self-attention layer then looks further back and
shifts probability between classes of ids that occur in similar places, so that
the language and the subject of a text count. That gives a word's first id; the rest
of the word follows from how often the corpus has it among the words with that
first id, or, for new words, from its spelling. All of it is a proper
distribution: the probabilities of all words that may come next sum to 1 at most.

The layer reads a text in overlapping windows of two blocks; each id is scored
once, in the window where it lies in the second block.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.byte_tokens import encoder
from wattline.llm.tables import crc_fold, read_table, stored
from wattline.llm.texts import Memo, map_texts

VOCABULARY = 1024
# The id that begins and ends every text, and the one before the beginning.
END, BEFORE = VOCABULARY, VOCABULARY + 1
IDS = VOCABULARY + 2
BLOCK = 16
# The first half of the classes holds ids that begin a word, the other half those within words.
CLASSES = 32
WIDTH = 16
# Each round trains on its share of the texts.
ROUNDS = 2
BATCH = 256
# Words that make up more than one in so many are sent to all tasks, so there are no more of them than this; the others' counts are joined.
FREQUENT = 1_000_000
# A task keeps about so many neighbouring ids, and different words, before it hands on their counts. It reads texts of about so many bytes at once.
IDS_AT_ONCE, WORDS_AT_ONCE = 12_000_000, 500_000
# Texts that are scored at once.
SLICE = 256
# So many of the most frequent pairs of ids have their own probabilities of the next id.
CONTEXTS = 8192
# How much more than a single id's counts those of a pair borrow from others; chosen on held-out texts.
PAIR_BORROWS = 3


@dataclass
class Reading:
    """Texts as words and ids, one text after the other."""

    words: list[bytes]  # the different ones
    codes: np.ndarray  # which of them each word is; their number where a text ends
    ids: np.ndarray  # of all texts, with END before, between and after them
    starts: np.ndarray  # where the ids of each word and end begin, from the second id

    def word_bounds(self) -> np.ndarray:
        """The first word of each text, and the number of all words with the ends."""
        return np.concatenate(([0], np.flatnonzero(self.codes == len(self.words)) + 1))

    def texts(self) -> list[np.ndarray]:
        """The ids of each text with ``END`` on both ends."""
        ends = np.concatenate(([0], self.starts[self.word_bounds()[1:] - 1] + 1))
        return [self.ids[a : b + 1] for a, b in zip(ends, ends[1:])]


def text_runs(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Neighbouring texts of about ``size`` bytes together, or a longer one."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield texts.slice(a, b - a)


class Words:
    """Subword ids and a 64-bit hash of each white-space separated word, ASCII letters lower-cased."""

    def __init__(self, tokenizer: str):
        model = encoder(tokenizer, VOCABULARY)
        self.begins = np.array([model.model.decode_single_token_bytes(i)[:1] == b" " for i in range(VOCABULARY)] + [True, False])
        self.ids = Memo(lambda word: array("H", model.encode_piece(" " + word.decode("utf-8", "replace"))).tobytes())

    def read_all(self, texts: pa.Array) -> Reading:
        """The words and ids of texts; each different word is encoded once."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        codes = np.insert(coded.indices.to_numpy(), np.cumsum(pc.list_value_length(split).to_numpy()), len(words))
        # White space at the ends of a text leaves empty words there.
        if b"" in words:
            codes = codes[codes != words.index(b"")]
        parts = [*map(self.ids.__getitem__, words), array("H", [END]).tobytes()]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 2
        n = lengths[codes]
        starts = np.cumsum(n) - n
        at = np.repeat(((np.cumsum(lengths) - lengths)[codes] - starts).astype(np.int32), n)
        at += np.arange(len(at), dtype=np.int32)
        return Reading(words, codes, np.concatenate(([END], np.frombuffer(b"".join(parts), np.uint16)[at]), dtype=np.int32), starts)

    def read(self, text: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The words of a text, its ids with ``END`` on both ends, and where each word's ids begin, the last ``END`` being a word."""
        found = self.read_all(pa.array([text], pa.string()))
        return [found.words[c] for c in found.codes[:-1]], found.ids, found.starts


@functools.cache
def words_of(tokenizer: str) -> Words:
    """The word reader of a tokenizer file, loaded once by each Python process."""
    return Words(tokenizer)


def _hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), np.int64)


def gather_counts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """One pass over the training texts: their ``ids`` with the ``round`` that trains on them, and partial
    counts of words (``word``, a hash) and of three neighbouring ids (``triple``), each with ``n``."""
    kinds = {"word": pa.int64(), "triple": pa.int64(), "n": pa.int64(), "round": pa.int32(), "ids": pa.binary()}

    def table(rows: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({k: columns.get(k, pa.nulls(rows, kind)) for k, kind in kinds.items()})

    def ids_table(found: Reading, rounds: pa.Array) -> pa.RecordBatch:
        # Each text has its last END, not the one before it.
        ends = found.starts[found.word_bounds()[1:] - 1] + 1
        buffers = [None, pa.py_buffer(np.append(0, 2 * ends).astype(np.int32)), pa.py_buffer(found.ids[1:].astype(np.uint16))]
        return table(len(ends), round=rounds, ids=pa.Array.from_buffers(pa.binary(), len(ends), buffers))

    def words_table(words: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, n = map(np.concatenate, zip(*words))
        words.clear()
        hashes, at = np.unique(hashes, return_inverse=True)
        return table(len(hashes), word=pa.array(hashes), n=pa.array(np.bincount(at, n, len(hashes)).astype(np.int64)))

    def triples_table(triples: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(triples)
        triples.clear()
        keys.sort()
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        return table(len(starts), triple=pa.array(keys[starts].astype(np.int64)), n=pa.array(np.diff(starts, append=len(keys))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, words, triples = words_of(tokenizer), [], []
        for batch in batches:
            done = 0
            for texts in text_runs(batch.column(0), IDS_AT_ONCE):
                found = reader.read_all(texts)
                yield ids_table(found, batch.column(1).slice(done, len(texts)))
                done += len(texts)
                n = np.bincount(found.codes, minlength=len(found.words))[: len(found.words)]
                words.append((_hashes(found.words)[n > 0], n[n > 0]))
                triples.append(_triples(found.ids))
                if sum(map(len, triples)) >= IDS_AT_ONCE:
                    yield triples_table(triples)
                if sum(len(n) for _, n in words) >= WORDS_AT_ONCE:
                    yield words_table(words)
        if triples:
            yield triples_table(triples)
        if words:
            yield words_table(words)

    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.select("text", F.pmod(F.xxhash64("text"), F.lit(ROUNDS)).cast("int"))
    return texts.mapInArrow(run, "word long, triple long, n long, round int, ids binary")


def training_windows(ids: np.ndarray) -> np.ndarray:
    """Windows of two blocks and the id after them, a block apart, so that each id of a text but the first is predicted once.

    ``BEFORE`` stands before the text and fills the last window up.
    """
    blocks = -(-(len(ids) - 1) // BLOCK)
    padded = np.full((blocks + 1) * BLOCK + 1, BEFORE, np.int32)
    padded[BLOCK : BLOCK + len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, 2 * BLOCK + 1)[::BLOCK]


def _triples(ids: np.ndarray) -> np.ndarray:
    """One number for each id but the first and the two before it in its text; 32 bits hold it."""
    last = ids[:-1]
    before = np.where(last == END, np.int32(BEFORE), np.roll(last, 1))
    return (before * IDS + last) * IDS + ids[1:]


def next_id_probabilities(pairs: np.ndarray) -> np.ndarray:
    """Probability of each next id (column) after each id, from counts of neighbours.

    Rare neighbours borrow from the ids' overall frequency, the more the more
    different ids follow (Witten-Bell smoothing).
    """
    overall = pairs.sum(0) + 0.5
    overall /= overall.sum()
    followers = np.maximum(1, (pairs > 0).sum(1, keepdims=True))
    return (pairs + followers * overall) / (pairs.sum(1, keepdims=True) + followers)


def id_classes(pairs: np.ndarray, begins: np.ndarray, seed: int = 0) -> np.ndarray:
    """A class of each id; ids of one class follow similar ids (k-means on the strongest directions).

    Ids that begin words (``begins``) and others are never in one class.
    """
    before = np.sqrt(pairs / np.maximum(1, pairs.sum(0)))
    u, s, _ = np.linalg.svd(before.T - before.mean(1), full_matrices=False)
    points = u[:, :WIDTH] * s[:WIDTH]
    rng, half = np.random.default_rng(seed), CLASSES // 2
    classes = np.empty(len(points), int)
    for first, chosen in ((0, begins), (half, ~begins)):
        some = points[chosen]
        centres = some[rng.choice(len(some), half, replace=False)]
        for _ in range(20):
            near = ((some[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.stack([some[near == c].mean(0) if (near == c).any() else centres[c] for c in range(half)])
        classes[chosen] = first + near
    return classes


# An id sees itself and what stands before it; added to the others' weights before their exponential, this leaves nothing of them.
_LATER = np.where(np.tri(BLOCK, 2 * BLOCK, BLOCK, dtype=bool), 0, -np.inf).astype(np.float32)
# The numbers in a flat table of each id's row.
_ROWS = np.arange(IDS * WIDTH).reshape(IDS, WIDTH)
_ONES = np.ones(2 * BLOCK, np.float32)
# Sums over the classes of ids that begin words, and over all.
_BEGIN_OR_ANY = np.stack((np.arange(CLASSES) < CLASSES // 2, np.ones(CLASSES)), 1).astype(np.float32)


@dataclass
class Attention:
    """The trained parts: what each id asks for, offers and tells, how far back counts, and how that moves the classes."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    place: np.ndarray
    output: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 0) -> Attention:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        return cls(draw(IDS, WIDTH, scale=0.3), draw(IDS, WIDTH, scale=0.3), draw(IDS, WIDTH, scale=0.3),
                   np.zeros((BLOCK, 2 * BLOCK), np.float32), draw(WIDTH, CLASSES, scale=0.1))

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in vars(self).values()])

    def filled(self, flat: np.ndarray) -> Attention:
        sizes = np.cumsum([x.size for x in vars(self).values()])[:-1]
        return Attention(*[p.reshape(x.shape).astype(np.float32, copy=False) for p, x in zip(np.split(flat, sizes), vars(self).values())])

    def attend(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """For windows of two blocks: what the ids of the second block gather, and the steps to it.

        ``BEFORE`` fills the whole first block of a window or none of it.
        """
        q, k, v = self.query.take(windows[:, BLOCK:], 0), self.key.take(windows, 0), self.value.take(windows, 0)
        q *= np.float32(WIDTH**-0.5)
        weights = q @ _turned(k)
        weights += self.place + _LATER
        np.exp(np.minimum(weights, np.float32(50), out=weights), out=weights)
        weights[windows[:, 0] == BEFORE, :, :BLOCK] = 0
        weights /= _row_sums(weights)
        return weights @ v, weights, q, k, v

    def gradient(self, windows: np.ndarray, targets: np.ndarray, prior: np.ndarray) -> Attention:
        """Gradient of the mean cross-entropy of the classes ``targets`` (-1: none); ``prior``: their log probabilities by the counts.

        The windows follow each other as :func:`training_windows` has them, text after text.
        """
        gathered, weights, q, k, v = self.attend(windows)
        wrong = _times(gathered, self.output)
        wrong += prior
        np.exp(np.clip(wrong, np.float32(-60), np.float32(60), out=wrong), out=wrong)
        counted = (targets >= 0).astype(np.float32)[..., None]
        counted /= counted.sum()
        wrong *= counted / _row_sums(wrong)
        wrong.reshape(-1, CLASSES)[np.arange(targets.size), targets.ravel()] -= counted.ravel()
        d_gathered = _times(wrong, self.output.T)
        d_scores = d_gathered @ _turned(v)
        d_scores -= _row_sums(d_gathered * gathered)
        d_scores *= weights
        places = _ROWS.take(np.concatenate((windows[:1, :BLOCK], windows[:, BLOCK:])), 0)
        per_id = lambda at, x: np.bincount(at.ravel(), x.ravel(), IDS * WIDTH).reshape(IDS, WIDTH).astype(np.float32)

        def per_key(x: np.ndarray) -> np.ndarray:
            # A block is also the first one of the next window, unless that begins a text; then its part is 0.
            blocks = np.concatenate((x[:1, :BLOCK], x[:, BLOCK:]))
            blocks[1:-1] += x[1:, :BLOCK]
            return per_id(places, blocks)

        return Attention(
            per_id(places[1:], d_scores @ k) * np.float32(WIDTH**-0.5), per_key(d_scores.transpose(0, 2, 1) @ q),
            per_key(weights.transpose(0, 2, 1) @ d_gathered), d_scores.sum(0), gathered.reshape(-1, WIDTH).T @ wrong.reshape(-1, CLASSES))


def _turned(x: np.ndarray) -> np.ndarray:
    """Each window's matrix transposed; products with a copy are several times faster than with a view."""
    return np.ascontiguousarray(x.transpose(0, 2, 1))


def _times(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """All windows' rows times ``matrix``, as one product."""
    return (x.reshape(-1, x.shape[2]) @ matrix).reshape(*x.shape[:2], -1)


def _row_sums(x: np.ndarray) -> np.ndarray:
    return _times(x, _ONES[: x.shape[2], None])


@dataclass
class Counts:
    """Smoothed probability of each next id from counts: by the two ids before it where these are frequent, else by one."""

    classes: np.ndarray  # of each id
    context: np.ndarray  # row, in the tables below, of each pair of ids
    prior: np.ndarray  # log probability of the classes in each context
    logs: np.ndarray  # log probability of the ids in each context
    seen: np.ndarray  # how often each id occurs

    def contexts(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self.context.take(before * IDS + last)


def smooth_counts(pairs: np.ndarray, frequent: np.ndarray, following: np.ndarray, begins: np.ndarray) -> Counts:
    """``pairs``: counts of the second id by the first; ``following``: counts of the next id after each ``frequent`` pair; ``begins``: ids that begin words."""
    single = next_id_probabilities(pairs)
    classes = id_classes(pairs, begins)
    followers = PAIR_BORROWS * np.maximum(1, (following > 0).sum(1, keepdims=True))
    double = (following + followers * single[frequent % IDS]) / (following.sum(1, keepdims=True) + followers)
    p = np.concatenate((single, double))
    context = np.tile(np.arange(IDS, dtype=np.int32), IDS)
    context[frequent] = IDS + np.arange(len(frequent), dtype=np.int32)
    prior = p @ np.eye(CLASSES)[classes]
    return Counts(classes, context, np.log(np.maximum(prior, 1e-30)).astype(np.float32), np.log(p).astype(np.float32), pairs.sum(0))


def train_on(model: Attention, parts: Iterator[np.ndarray], counts: Counts, rate: float) -> tuple[Attention, int]:
    """One pass over ``parts`` of :func:`training_windows` by Adam, in ever smaller steps, and how many windows there were."""
    at, mean, spread, seen = model.flat(), np.float32(0), np.float32(0), 0
    for step, part in enumerate(parts):
        prior = counts.prior.take(counts.contexts(part[:, BLOCK - 1 : -2], part[:, BLOCK:-1]), 0)
        following = part[:, BLOCK + 1 :]
        g = model.gradient(part[:, :-1], np.where(following == BEFORE, -1, counts.classes[following]), prior).flat()
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g * g
        step_rate = rate / (1 + step / 100) ** 0.5
        at = at - step_rate / (1 - 0.9 ** (step + 1)) * mean / (np.sqrt(spread / (1 - 0.99 ** (step + 1))) + 1e-8)
        model = model.filled(at)
        seen += len(part)
    return model, seen


def _window_batches(batches: Iterator[pa.RecordBatch], tokenizer: str | None = None) -> Iterator[np.ndarray]:
    """All training windows of the texts, ``BATCH`` at a time; without a tokenizer, of texts' ids as :func:`gather_counts` gives them."""

    def texts(column: pa.Array) -> Iterator[np.ndarray]:
        if tokenizer is None:
            return (np.concatenate(([END], np.frombuffer(t.as_buffer(), np.uint16))) for t in column)
        return (t for run in text_runs(column, IDS_AT_ONCE) for t in words_of(tokenizer).read_all(run).texts())

    waiting, n = [], 0
    for batch in batches:
        for t in texts(batch.column(0)):
            waiting.append(training_windows(t))
            n += len(waiting[-1])
            if n >= BATCH:
                windows = np.concatenate(waiting)
                whole = n - n % BATCH
                yield from windows[:whole].reshape(-1, BATCH, windows.shape[1])
                waiting, n = [windows[whole:]], n - whole
    if n:
        yield np.concatenate(waiting)


def train_attention(gathered: DataFrame, counts: Counts) -> Attention:
    """Every task trains on all ``ids`` of its texts; the mean of the tasks' models starts the next round, on other texts.

    The means are taken by Spark, so what reaches the driver is one model a round.
    """
    model = Attention.fresh()
    known = gathered.sparkSession.sparkContext.broadcast(counts)
    for k in range(ROUNDS):
        start = model

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trained, weight = train_on(start, _window_batches(batches), known.value, 0.01 / (k + 1))
            if weight:
                flat = trained.flat().astype(np.float64)
                yield pa.RecordBatch.from_pydict({"i": np.arange(len(flat), dtype=np.int32), "x": flat * weight, "w": np.full(len(flat), float(weight))})

        share = gathered.where(F.col("round") == k).select("ids")
        means = share.mapInArrow(run, "i int, x double, w double").groupBy("i").agg((F.sum("x") / F.sum("w")).alias("x")).toPandas()
        if len(means):
            model = model.filled(means.sort_values("i")["x"].to_numpy())
    return model


@dataclass
class LanguageModel:
    """Everything that scoring needs; none of it grows with the corpus."""

    attention: Attention
    counts: Counts

    @functools.cached_property
    def heed(self) -> np.ndarray:
        """How much each id heeds each other one, wherever they stand; looked up, this costs less than :meth:`Attention.attend`."""
        return np.exp(np.minimum(self.attention.query @ self.attention.key.T * np.float32(WIDTH**-0.5), np.float32(40)))

    def log_probability(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of every id but the first of texts, which begin and end with ``END``, and of any word's beginning there."""
        # Every text is cut into blocks; its last one is filled up with END, which isn't scored.
        blocks = np.array([-(-(len(t) - 1) // BLOCK) for t in texts], int)
        first = np.concatenate(([0], np.cumsum(blocks)))
        ids = np.full((first[-1], BLOCK), END, np.int32)
        following = np.full((first[-1], BLOCK), -1, np.int32)
        for t, a, b in zip(texts, first, first[1:]):
            ids[a:b].reshape(-1)[: len(t) - 1] = t[:-1]
            following[a:b].reshape(-1)[: len(t) - 1] = t[1:]
        before = np.concatenate((np.full((1, BLOCK), BEFORE, np.int32), ids[:-1]))
        before[first[:-1]] = BEFORE
        found, begin = np.empty((2, *ids.shape), np.float32)
        for at in range(0, len(ids), 128):
            windows = np.concatenate((before[at : at + 128], ids[at : at + 128]), 1)
            found[at : at + 128], begin[at : at + 128] = self._log_next(windows, following[at : at + 128])
        return found[following >= 0].astype(float), begin[following >= 0].astype(float)

    def log_words(self, texts: list[np.ndarray], starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each word's first id, given that a word begins there, and of the rest of the word by its spelling.

        ``starts`` are the places of all words' first ids in :meth:`log_probability`.
        ``ends`` tells which words are the ends of texts; these have no rest.
        """
        ids, begin = self.log_probability(texts)
        # A word is over where the next one begins.
        rest = np.add.reduceat(ids, starts) - ids[starts] + np.append(begin[starts[1:]], 0)
        return ids[starts] - begin[starts], np.where(ends, 0, rest)

    def _log_next(self, windows: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of the id ``following`` each id of the windows' second block, and of any id that begins a word."""
        contexts = self.counts.contexts(windows[:, BLOCK - 1 : -1], windows[:, BLOCK:])
        windows = windows.astype(np.intp)
        weights = self.heed.ravel().take(windows[:, BLOCK:, None] * IDS + windows[:, None], mode="clip")
        weights *= np.exp(np.minimum(self.attention.place, np.float32(40)) + _LATER)
        weights[windows[:, 0] == BEFORE, :, :BLOCK] = 0
        gathered = weights @ self.attention.value.take(windows, 0)
        gathered /= _row_sums(weights)
        shift = _times(gathered, self.attention.output)
        own = shift.ravel().take(np.arange(following.size).reshape(following.shape) * CLASSES + self.counts.classes.take(following))
        shift += self.counts.prior.take(contexts, 0)
        every = np.log(_times(np.exp(shift, out=shift), _BEGIN_OR_ANY))
        return own - every[..., 1] + self.counts.logs.ravel().take(contexts * IDS + following), every[..., 0] - every[..., 1]


def train_model(gathered: DataFrame, tokenizer: str) -> LanguageModel:
    """The model of the counts and the texts' ids that :func:`gather_counts` found."""
    triples = gathered.where("triple is not null").groupBy("triple").agg(F.sum("n").alias("n"))
    triples = stored(triples.withColumn("context", F.floor(F.col("triple") / IDS)), "triples")

    def counts_of(rows: DataFrame, key: Column) -> tuple[np.ndarray, np.ndarray]:
        found = rows.groupBy(key.alias("key")).agg(F.sum("n").alias("n")).toPandas()
        return found["key"].to_numpy(np.int64), found["n"].to_numpy(float)

    # At most one row for each two ids reaches the driver, and one for each id after a frequent pair.
    pairs = np.zeros(IDS * IDS)
    keys, n = counts_of(triples, F.col("triple") % IDS**2)
    pairs[keys] = n
    keys, n = counts_of(triples, F.col("context"))
    frequent = np.sort(keys[np.lexsort((keys, -n))[:CONTEXTS]])
    following = np.zeros((len(frequent), IDS))
    chosen = triples.sparkSession.createDataFrame(pa.table({"context": frequent}))
    keys, n = counts_of(triples.join(chosen, "context", "left_semi"), F.col("triple"))
    following[np.searchsorted(frequent, keys // IDS), keys % IDS] = n
    counts = smooth_counts(pairs.reshape(IDS, IDS), frequent, following, words_of(tokenizer).begins)
    return LanguageModel(train_attention(gathered, counts), counts)


def score_texts(docs: DataFrame, training: DataFrame, tokenizer: str, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``row`` (the columns ``carry``) with the log10 probability of its text, and that of independent words for comparison.

    The model learns from all texts of ``training``. ``n_tokens`` counts the words
    and one end, ``n_known`` those that ``training`` has, ``train_tokens`` all of
    ``training``. ``base_score`` takes words as independent, with half a count
    added to each. A null or empty text has only its end. Without training
    texts every id is equally likely. Repeated rows are scored each.
    """
    spark = docs.sparkSession
    gathered = stored(gather_counts(training, tokenizer, text), "language_counts")
    model = train_model(gathered, tokenizer)
    counts = stored(gathered.where("word is not null").groupBy("word").agg(F.sum("n").alias("c")), "word_counts")
    n_ends = training.count()
    n_words, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    total = n_words + n_ends
    divisor = total + 0.5 * (distinct + (n_ends > 0) + 1)
    often = counts.where(F.col("c") * FREQUENT > total).toPandas().sort_values("word")
    # The end of a text stands last, as a word of its own.
    often_counts = np.append(often["c"].to_numpy(float), n_ends)
    shared = spark.sparkContext.broadcast((model, often["word"].to_numpy(np.int64), often_counts))

    # The chance that the next word is one that the training texts have (Witten-Bell).
    known_share = total / (total + distinct + 1)

    def score(found: Reading) -> Iterator[list[pa.Array]]:
        lm, frequent, seen = shared.value
        logs, padded = np.log10((seen + 0.5) / divisor), np.append(frequent, 0)
        hashes = np.append(_hashes(found.words), 0)
        at = np.searchsorted(frequent, hashes)
        places = np.where((padded[at] == hashes) & (at < len(frequent)), at, -1)
        places[-1] = len(frequent)
        texts, bounds = found.texts(), found.word_bounds()
        for first in range(0, len(texts), SLICE):
            some = bounds[first : first + SLICE + 1]
            words = slice(some[0], some[-1])
            codes, starts = found.codes[words], found.starts[words]
            yield score_words(lm, logs, seen, texts[first : first + SLICE], hashes[codes], places[codes], starts - starts[0], found.ids[1:][starts], some - some[0])

    def score_words(lm: LanguageModel, logs: np.ndarray, seen: np.ndarray, ids: list[np.ndarray], hashes: np.ndarray, places: np.ndarray,
                    starts: np.ndarray, first_ids: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        n, begins = np.diff(bounds), bounds[:-1]
        is_rare = places < 0
        head, rest = lm.log_words(ids, starts, places == len(seen) - 1)
        # What one occurrence of a word adds to its share among the words with its first id.
        each = known_share / np.maximum(1, lm.counts.seen[first_ids])
        rest += np.log(1 - known_share)
        counted = np.log(np.maximum(np.where(is_rare, 0, seen[places]) * each, 1e-300))
        whole = (head + np.where(is_rare, 0, np.logaddexp(rest, counted))) / np.log(10)
        per_text = lambda values: pa.array(np.add.reduceat(values, begins))
        offsets = np.concatenate(([0], np.cumsum(np.add.reduceat(is_rare.astype(np.int64), begins)))).astype(np.int32)
        rare = pa.StructArray.from_arrays(
            [pa.array(x[is_rare]) for x in (hashes, rest / np.log(10), np.log10(each))], names=["word", "spelled", "each"])
        return [pa.array(n, pa.int64()), per_text((~is_rare & (seen[places] > 0)).astype(np.int64)), per_text(np.where(is_rare, 0, logs[places])),
                per_text(whole), pa.ListArray.from_arrays(pa.array(offsets), rare)]

    def run(texts: pa.Array) -> list[pa.Array]:
        parts = [part for run in text_runs(texts, IDS_AT_ONCE) for part in score(words_of(tokenizer).read_all(run))]
        return [pa.concat_arrays(columns) for columns in zip(*parts)] if parts else [pa.array([], kind) for kind in kinds]

    rare_kind = pa.list_(pa.struct([("word", pa.int64()), ("spelled", pa.float64()), ("each", pa.float64())]))
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), rare_kind]
    scored = map_texts(docs, text, carry, run, "n_tokens long, known long, base double, score double, rare array<struct<word: bigint, spelled: double, each: double>>")
    scored = stored(scored.withColumn("id", F.monotonically_increasing_id()), "scored")
    # Words that aren't frequent find their counts by a join.
    rare = scored.select("id", F.inline("rare")).join(counts, "word", "left")
    log = F.log10((F.coalesce("c", F.lit(0)) + 0.5) / F.lit(divisor))
    counted = F.coalesce(F.log10("c") + F.col("each"), F.lit(float("-inf")))
    more, less = F.greatest("spelled", counted), F.least("spelled", counted)
    rare = rare.groupBy("id").agg(F.count("c").alias("rare_known"), F.sum(log).alias("rare_base"), F.sum(more + F.log10(1 + F.pow(F.lit(10.0), less - more))).alias("rare_score"))
    return scored.drop("rare").join(rare, "id", "left").select(
        "row", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 probability of every document by a model of four fifths of them."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(crc_fold("doc_id", 5) == 1, F.lit(False))
    scores = score_texts(docs, docs.where(~held_out), tokenizer)
    return scores.select("row.doc_id", *scores.columns[1:]).select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
