"""Packing tokenized documents into training sequences of fixed capacity.

Only the number of pieces of each length decides what fits together, and there
are no more lengths than the capacity. So the packing problem is solved once on
that histogram, however many documents there are, and every piece then looks up
its place by its rank among the pieces of its length.

Sets that dominate every other way of packing their longest piece are fixed
first and leave the instance (the reduction of Martello and Toth). The rest is
packed best-fit, longest first.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.byte_tokens import encoder
from wattline.llm.tables import free_name, read_table, stored
from wattline.llm.texts import map_texts

CAPACITY = 2048
# Pieces of one length that are numbered together.
_GROUP_ROWS = 2000

#: So many sequences that hold pieces of these lengths, in this order.
Pattern = tuple[int, tuple[int, ...]]


def _longest_below(counts: np.ndarray, top: int) -> int:
    found = np.flatnonzero(counts[: top + 1])
    return int(found[-1]) if len(found) else 0


def fix_dominating_sets(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Takes sets out of ``counts`` (pieces by length) that some best packing contains.

    With a piece no other may fit; or at most one other, then the longest that
    does; or one other fills the sequence exactly. Whatever another packing puts
    beside the piece could change places with that partner.
    """
    fixed: list[Pattern] = []
    changed = True
    while changed:
        changed = False
        for longest in np.flatnonzero(counts)[::-1].tolist():
            while counts[longest]:
                counts[longest] -= 1
                partner = _longest_below(counts, capacity - longest)
                small = np.flatnonzero(counts)[:2].tolist()
                two = sum(small[:1] * 2 if small and counts[small[0]] > 1 else small) if counts.sum() > 1 else capacity + 1
                counts[longest] += 1
                if not partner:
                    times = int(counts[longest])
                    fixed.append((times, (longest,)))
                elif partner == capacity - longest or two > capacity - longest:
                    times = int(counts[longest] // 2 if partner == longest else min(counts[longest], counts[partner]))
                    counts[partner] -= times
                    fixed.append((times, (longest, partner)))
                else:
                    break
                counts[longest] -= times
                changed = True
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Packs ``counts`` pieces by length, longest first, each where the least room is left over.

    Sequences with the same contents are treated together.
    """
    open_by_room: dict[int, list[Pattern]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        rooms = [r for r in sorted(open_by_room) if r >= length and open_by_room[r]]
        for room in rooms:
            while left and open_by_room[room]:
                times, items = open_by_room[room].pop()
                each = room // length
                full = min(times, left // each)
                if full:
                    open_by_room[room - each * length].append((full, items + (length,) * each))
                left, times = left - full * each, times - full
                if times and left:
                    open_by_room[room - left * length].append((1, items + (length,) * left))
                    left, times = 0, times - 1
                if times:
                    open_by_room[room].append((times, items))
        each = capacity // length
        if left // each:
            open_by_room[capacity - each * length].append((left // each, (length,) * each))
        if left % each:
            open_by_room[capacity - left % each * length].append((1, (length,) * (left % each)))
    return [p for patterns in open_by_room.values() for p in patterns]


def plan_sequences(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """Where pieces go: those of a ``length`` from ``rank`` on lie at ``offset`` of ``sequence`` and the sequences after it."""
    counts = counts.astype(np.int64)
    patterns = fix_dominating_sets(counts, capacity)
    patterns += best_fit(counts, capacity)
    ranks: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for times, items in patterns:
        offset = 0
        for length in items:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"], dtype=np.int64).sort_values(["length", "rank"])


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, given their ``length`` (1 to ``capacity``).

    ``order`` names columns that put pieces of the same length in order; equal
    ones may get either place. A row per length reaches the driver, nothing else.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    plan = plan_sequences(counts, capacity)
    starts = plan["length"].to_numpy() << 44 | plan["rank"].to_numpy()
    shift, offsets = plan["sequence"].to_numpy() - plan["rank"].to_numpy(), plan["offset"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, length.to_numpy() << 44 | rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": rank.to_numpy() + shift[at], "offset": offsets[at]})

    # A frequent length is numbered in many groups; their sizes give each group's first rank.
    groups = F.element_at(F.array(*[F.lit(int(n) // _GROUP_ROWS + 1) for n in counts]), F.col("length").cast("int") + 1)
    group, first, nth, at = (free_name(pieces, name) for name in ("group", "first", "nth", "place"))
    keyed = pieces.withColumn(group, F.pmod(F.xxhash64(*order), groups))
    sizes = keyed.groupBy("length", group).count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy(group).rowsBetween(Window.unboundedPreceding, -1))
    firsts = sizes.select("length", group, F.coalesce(before, F.lit(0)).alias(first))
    ranked = keyed.withColumn(nth, F.row_number().over(Window.partitionBy("length", group).orderBy(*order)) - 1).join(firsts, ["length", group])
    placed = ranked.withColumn(at, place("length", F.col(first) + F.col(nth)))
    return placed.select(*pieces.columns, f"{at}.sequence_id", f"{at}.offset")


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The token ids of each document, ended by id 0, in pieces of at most ``capacity``: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    Only longer documents are cut; all their pieces but the first are full.
    ``ids`` holds unsigned little-endian 32-bit numbers. A null or empty text is
    the id 0 alone. Repeated rows give repeated pieces; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("ids", pa.binary())]))

    def run(texts: pa.Array) -> list[pa.Array]:
        model, out = encoder(tokenizer), []
        for t in texts:
            ids = model.encode(t.as_py()) + bytes(4)
            n = len(ids) // 4
            starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
            out.append([{"start": a, "ids": ids[4 * a : 4 * b]} for a, b in zip(starts, [*starts[1:], n])])
        return [pa.array(out, kind)]

    cut = map_texts(docs, text, [key], run, "pieces array<struct<start: bigint, ids: binary>>")
    return cut.select(F.col("row")[key].alias(key), F.posexplode("pieces").alias("piece", "at")).select(
        key, "piece", "at.start", (F.octet_length("at.ids") / 4).cast("long").alias("length"), "at.ids")


def _tokenizer(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of the documents with its ids and its place in a sequence, ready to be written out as training data."""
    pieces = stored(cut_documents(docs, _tokenizer(tokenizer_dir)), "pieces")
    return pack(pieces, ["doc_id", "piece"])


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    pieces = cut_documents(read_table(spark, data_dir, "documents"), _tokenizer(tokenizer_dir))
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack(pieces, ["doc_id", "piece"]).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
