"""Near-duplicate documents by weighted MinHash of word shingles.

A document is the multiset of its shingles (five words in a row). BagMinHash
(Ertl, 2018) gives it a signature whose registers agree with those of another
document with a probability equal to their weighted Jaccard similarity: every
shingle runs Poisson processes over its weight axis, each register keeps the
earliest point that falls into it. Bands of registers propose pairs, and the
multiset overlap decides.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.graph import components
from wattline.llm.tables import free_name, passing_tables, read_table, stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# 20 bands of 4 registers miss a pair of similarity 0.8 once in 38,000 cases.
BANDS, ROWS = 20, 4
# Members of a bucket that are compared at once hold so many shingles on either side; each member counts as _MEMBER more.
_BLOCK, _MEMBER = 1_000_000, 500
# Shingles of a block that are compared at once.
_COLUMNS = 4096

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@functools.cache
def _byte_codes() -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, and whether it is white space."""
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    return mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15)), space


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x5851F42D4C957F2D
    return tuple(np.cumprod(np.append(np.ones(1, _U), np.full(n, b, _U)), dtype=_U) for b in (base, pow(base, -1, 1 << 64)))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each white-space separated word of a text."""
    raw = np.frombuffer(text, np.uint8)
    codes, space = _byte_codes()
    gap = np.concatenate(([True], space[raw], [True]))
    starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
    up, down = _powers(1 << max(12, len(raw).bit_length()))
    total = np.concatenate((np.zeros(1, _U), np.cumsum(codes[raw] * up[: len(raw)])))
    return mix((total[ends] - total[starts]) * down[starts])


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text, ascending, and how often each occurs.

    A text of fewer words than a shingle has one shingle, all its words; one without words has none.
    """
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(words):
        return np.empty(0, _U), np.empty(0, np.int64)
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, _U)
    for i in range(size):
        out = out * _U(0x2545F4914F6CDD1D) + words[i : i + n]
    return np.unique(mix(out), return_counts=True)


def bag_minhash(keys: np.ndarray, counts: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The signature of a multiset: ``size`` 64-bit registers.

    The weight axis of a shingle is cut at 1, 2, 4, 8 and so on. Each strip has its
    own Poisson process of a rate equal to its width; of the strip that the weight
    ends in, only points below the weight count. The same shingle has the same
    points in every document, whatever its weight.
    """
    first, mark = np.full(size, np.inf), np.zeros(size, _U)
    strip, low, width = [], [], []
    k, lo = 0, 0
    while (inside := counts > lo).any():
        hi = max(1, 2 * lo)
        strip.append(mix(keys[inside] + _U(k * 0x9E3779B97F4A7C15 & (1 << 64) - 1)))
        width.append(np.full(len(strip[-1]), hi - lo, float))
        low.append(np.minimum(1.0, (counts[inside] - lo) / (hi - lo)))
        k, lo = k + 1, hi
    seed, width, share = np.concatenate(strip), np.concatenate(width), np.concatenate(low)
    time, step = np.zeros(len(seed)), 0
    while len(seed):
        # So many points a strip that one round is mostly enough to fill all registers.
        block = max(1, int(1.3 * size * (np.log(size) + 1) / width.sum())) if not step else max(1, size // len(seed))
        h = mix(seed[:, None] + np.arange(step + 1, step + block + 1, dtype=_U) * _U(0xD1B54A32D192ED03))
        step += block
        times = time[:, None] - np.cumsum(np.log(((h >> _U(11)).astype(float) + 0.5) / 2.0**53), 1) / width[:, None]
        other = mix(h)
        counted = (other >> _U(32)).astype(float) / 2.0**32 < share[:, None]
        at, when, who = ((other & _U(0xFFFFFFFF)) % _U(size)).astype(np.int64)[counted], times[counted], h[counted]
        np.minimum.at(first, at, when)
        best = when == first[at]
        mark[at[best]] = who[best]
        time = times[:, -1]
        going = time <= first.max()
        seed, width, share, time = seed[going], width[going], share[going], time[going]
    return mark


def elements(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A multiset of shingles as distinct numbers, ascending; each occurrence of a shingle has its own.

    So the overlap of two multisets is that of two sets. The numbers have 32 bits: of two
    texts of 10,000 words, one shingle in 400,000 is taken for one of the other by chance.
    """
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.unique(mix(np.repeat(keys, counts) + nth.astype(_U) * _U(0xA0761D6478BD642F)).astype(np.uint32))


def similarity(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets of sizes ``a`` and ``b``."""
    return shared / np.maximum(a + b - shared, 1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text, a hash of each band of its signature, and its elements; none if it has no words."""
    salt = mix(np.arange(1, BANDS + 1, dtype=_U))
    for batch in batches:
        bands, sizes, held = [], [], []
        for text in batch.column(1):
            bag = shingles(text.as_py())
            band = salt[:0]
            if len(bag[0]):
                rows = bag_minhash(*bag).reshape(BANDS, ROWS)
                band = salt.copy()
                for r in range(ROWS):
                    band = mix(band + rows[:, r])
            parts = elements(*bag)
            bands.append(band.view(np.int64))
            sizes.append(len(parts))
            held.append(parts.tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bands, pa.list_(pa.int64())), pa.array(sizes, pa.int64()), pa.array(held, pa.binary())],
                                         names=["id", "bands", "size", "elements"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = []
        for mine, theirs in zip(batch.column(2), batch.column(3)):
            a, b = (np.frombuffer(side.as_buffer(), np.uint32) for side in (mine, theirs))
            same.append(bool(similarity(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)) >= MIN_SIMILARITY))
        yield batch.select([0, 1]).filter(pa.array(same, pa.bool_()))


def _linked(key: tuple, block: pa.Table) -> pa.Table:
    """Each member of a block that is linked in it, with the smallest member it reaches there.

    Members marked 1 are compared with those marked 2, and those marked 3 with all.
    """
    nodes, marks, sizes = (block[c].to_numpy() for c in ("node", "mark", "size"))
    held = np.frombuffer(b"".join(block["elements"].to_pylist()), np.uint32)
    member = np.repeat(np.arange(len(nodes)), sizes)
    _, column, times = np.unique(held, return_inverse=True, return_counts=True)
    # Only shingles that several members have can be shared.
    place = np.cumsum(times > 1) - 1
    common = times[column] > 1
    member, column = member[common], place[column[common]]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    left, right = np.flatnonzero(marks & 1), np.flatnonzero(marks & 2)
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, (start, start + _COLUMNS)))
        holds = np.zeros((len(nodes), _COLUMNS), np.float32)
        holds[member[part], column[part] - start] = 1
        shared += holds[left] @ holds[right].T
    i, j = np.nonzero(similarity(shared.astype(float), sizes[left][:, None], sizes[right]) >= MIN_SIMILARITY)
    i, j = left[i], right[j]
    reached = nodes.copy()
    while True:
        before = reached.copy()
        np.minimum.at(reached, i, before[j])
        np.minimum.at(reached, j, before[i])
        if (reached == before).all():
            break
    moved = reached != nodes
    return pa.table({"a": nodes[moved], "b": reached[moved]})


def near_links(signed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links (a, b) that join all ``nodes`` reachable over similar pairs; ``signed`` has what :func:`_sign` makes of each.

    Every member of a band's bucket is compared with the bucket's smallest member. Where
    that leaves members apart, those that are not with the smallest one are compared with
    all others of the bucket, inside a task that holds their shingles. It returns one link
    a member, not the pairs. Larger buckets are compared in blocks. So a large group of
    alike texts costs a few comparisons a text, and no pair of a bucket is left out.
    """
    with passing_tables(signed.sparkSession) as store:
        # The same text may have been signed several times under one node.
        once = signed.select("node", "bands").join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])
        buckets = once.select("node", F.explode("bands").alias("band"))
        heads = buckets.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
        members = store(buckets.join(heads, "band").select("band", F.col("node").alias("a"), "b"), "buckets")
        held = signed.select("node", "size", "elements").join(members.select(F.col("a").alias("node")).distinct(), "node", "left_semi")
        held = store(held.dropDuplicates(["node"]), "shingles")
        of = lambda node, name: held.select(F.col("node").alias(node), F.col("elements").alias(name))
        pairs = members.where("a <> b").select("a", "b").distinct().join(of("a", "mine"), "a").join(of("b", "theirs"), "b")
        stars = store(pairs.select("a", "b", "mine", "theirs").mapInArrow(_verify, "a long, b long"), "star_links")

        groups = components(stars)
        group_of = lambda node, name: groups.select(F.col("node").alias(node), F.col("component").alias(name))
        grouped = members.join(group_of("a", "g"), "a", "left").join(group_of("b", "head"), "b", "left")
        apart = F.coalesce("g", "a") != F.coalesce("head", "b")
        grouped = store(grouped.select("band", F.col("a").alias("node"), apart.alias("apart")), "grouped_members")
        weighed = grouped.join(held.select("node", (F.col("size") + _MEMBER).alias("weight")), "node")
        blocks = lambda weight: (F.sum(weight) / _BLOCK + 1).cast("int")
        parts = weighed.groupBy("band").agg(blocks(F.when(F.col("apart"), F.col("weight"))).alias("lefts"), blocks(F.col("weight")).alias("rights")).where("lefts is not null")
        own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
        cell = lambda left, right, mark: F.struct(left.alias("left"), right.alias("right"), mark.alias("mark"))
        every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
        # A member that stands apart meets all blocks; in the one it lies in itself, it is on both sides.
        asking = F.transform(every("rights"), lambda r: cell(own("lefts"), r, F.when(r == own("rights"), 3).otherwise(1)))
        asked = F.transform(every("lefts"), lambda q: cell(q, own("rights"), F.lit(2)))
        cells = F.when(F.col("apart"), F.concat(asking, F.filter(asked, lambda c: c["left"] != own("lefts")))).otherwise(asked)
        sent = grouped.join(parts, "band").select("band", "node", F.explode(cells).alias("cell")).select("band", "cell.*", "node").join(held, "node")
        links = sent.groupBy("band", "left", "right").applyInArrow(_linked, "a long, b long")
        return stored(stars.union(links).distinct(), "near_links")


def _grouped(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The answer of :func:`duplicate_groups` with the key named ``key`` and the text's ``digest``."""
    wordy = F.col("text").rlike(r"[^\x20\x09-\x0D]") & F.col("key").isNotNull()
    digest = F.when(wordy, F.md5(F.col("text").cast("binary"))).otherwise(F.coalesce(F.col("key").cast("string"), F.lit("")))
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    texts = texts.select(F.struct("key", digest.alias("digest")).alias("id"), F.when(wordy, F.col("text")).otherwise(F.lit("")).alias("text"))
    with passing_tables(docs.sparkSession) as store:
        # The texts are read once; everything else works on what this leaves of them.
        signed = store(texts.mapInArrow(_sign, "id struct<key: long, digest: string>, bands array<long>, size long, elements binary"), "signatures")
        signed = signed.select("id.*", F.xxhash64("id.key", "id.digest").alias("node"), "bands", "size", "elements")
        hashed = stored(signed.select("key", "digest"), "digests")
        # One row per distinct text, under its smallest key.
        once = signed.where("size > 0").groupBy("digest").agg(F.min("key").alias("key"))
        once = stored(once.select(F.xxhash64("key", "digest").alias("node"), "key", "digest"), "distinct_texts")
        links = near_links(signed, once)
    found = components(links)
    names = once.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = names.groupBy("component").agg(F.min("key").alias("group_id"))
    named = names.join(smallest, "component").select("digest", F.col("key").alias("text_id"), "group_id")
    out = hashed.join(named, "digest", "left").select(
        "key", "digest", F.coalesce("text_id", "key").alias("text_id"), F.coalesce("group_id", "key").alias("group_id"))
    return out.withColumn("kept", F.coalesce(F.col("key") == F.col("group_id"), F.lit(True)))


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``text_id`` (smallest key with the same text),
    ``group_id`` (smallest key reachable over near-duplicates) and ``kept``.

    Documents without words, or without a key, are alone in their group. Rows that
    repeat a key and its text get the same answer each. Other columns are ignored.
    """
    return _grouped(docs, key, text).drop("digest").withColumnRenamed("key", key)


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that have a near-duplicate under a smaller key, all columns kept.

    Of rows that repeat the smallest key of a group, one stays. Rows that share a key
    but not the text are judged each.
    """
    name, digest = free_name(docs, "gone"), free_name(docs, "gone_digest")
    gone = _grouped(docs, key, text).where(~F.col("kept")).select(F.col("key").alias(name), F.col("digest").alias(digest)).distinct()
    same = (F.col(key) == F.col(name)) & (F.md5(F.col(text).cast("binary")) == F.col(digest))
    kept = docs.join(gone, same, "left_anti")
    # Only rows whose key repeats can be copies of each other; the others' texts aren't shuffled.
    again = docs.groupBy(F.col(key).alias(name)).agg(F.count("*").alias(digest)).where(F.col(digest) > 1).select(name)
    if again.isEmpty():
        return kept
    repeats = F.col(key).eqNullSafe(F.col(name))
    return kept.join(again, repeats, "left_anti").union(kept.join(again, repeats, "left_semi").dropDuplicates([key, text]))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it stays as the group's one document."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))
