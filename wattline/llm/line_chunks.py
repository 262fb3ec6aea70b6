"""Removing passages that documents share: several lines, or one long line.

Every two lines in a row are a chunk, and so is every long line alone. The
chunks overlap, so those of a shared passage cover all of it, whatever surrounds
it. Of all chunks with the same bytes, the first stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wattline.llm.tables import passing_tables, read_table, stored

# A line of more words than this is a passage by itself.
LONG_LINE = 50


def shared_units(text: str, hash_bits: int = 64) -> Iterator[tuple[int, int, int, str]]:
    """Hash, first line, end and text of each chunk: a long line, or two lines (split at line feeds) with nothing but blank ones between.

    Two long lines make no chunk together, since each is one already.
    """
    lines = text.split("\n")
    before, long_before = None, False
    for i, line in enumerate(lines):
        words = len(line.split(None, LONG_LINE))
        if not words:
            continue
        is_long = words > LONG_LINE
        for start in ([i] if is_long else []) + ([before] if before is not None and not (is_long and long_before) else []):
            body = "\n".join(lines[start : i + 1])
            yield (xxhash.xxh3_64_intdigest(body.encode("utf-8", "replace")) >> 64 - hash_bits) - (1 << hash_bits - 1), start, i + 1, body
        before, long_before = i, is_long


def repeated_lines(text: str, marks: list[dict], hash_bits: int = 64) -> set[int]:
    """Lines of the chunks that ``marks`` (``h``, ``start``, ``first``) calls later copies; one that overlaps the first copy isn't a second."""
    firsts = {(m["h"], m["start"]): m["first"] for m in marks}
    gone, first_ends = set(), {}
    for h, start, end, _ in shared_units(text, hash_bits) if not all(firsts.values()) else ():
        first = firsts.get((h, start))
        if first:
            first_ends[h] = end
        elif first is not None and start >= first_ends.get(h, 0):
            gone.update(range(start, end))
    return gone


def _bodies(batches: Iterator[pa.RecordBatch], hash_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = set()
        for text, marks in zip(batch.column(0), batch.column(1)):
            wanted = {(m["h"], m["start"]) for m in marks.as_py()}
            rows.update((h, body) for h, start, _, body in shared_units(text.as_py(), hash_bits) if (h, start) in wanted)
        yield pa.RecordBatch.from_pylist([{"h": h, "body": body} for h, body in rows], pa.schema({"h": pa.int64(), "body": pa.string()}))


def remove_shared_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text", hash_bits: int = 64) -> DataFrame:
    """Each row of ``docs`` as a struct column ``row``, its text without repeated chunks, with ``removed_lines`` and ``removed_chars``.

    The first of equal chunks, by key and then by place, stays, unless another shared
    chunk takes its lines along; each line's first copy always stays. Chunks are found by
    hash, and none is removed whose hash also belongs to other bytes. Null and
    empty texts and rows without a key stay as they are. Rows that repeat a key and
    its text count as one document and get the same text.
    """
    rest = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest"), F.col(key).alias("key"), F.col(text).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(h, k, s) for k, t in zip(batch.column(0).to_pylist(), batch.column(1)) for h, s, _, _ in shared_units(t.as_py(), hash_bits)]
            h, k, s = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(h, pa.int64()), pa.array(k, batch.schema[0].type), pa.array(s, pa.int32())], names=["h", "key", "start"])

    kind = StructType([StructField("h", LongType()), rows.schema["key"], *StructType.fromDDL("start int")])
    with passing_tables(docs.sparkSession) as store:
        chunks = store(rows.where("key is not null and text is not null").select("key", "text").mapInArrow(find, kind), "chunks")
        firsts = chunks.groupBy("h").agg(F.min(F.struct("key", "start")).alias("first"), F.max(F.struct("key", "start")).alias("last"))
        shared = chunks.join(firsts.where("first <> last"), "h").select("h", "key", "start", (F.struct("key", "start") == F.col("first")).alias("first"))

        def marked(found: DataFrame) -> DataFrame:
            marks = found.groupBy("key").agg(F.collect_list(F.struct("h", "start", "first")).alias("marks"))
            return stored(rows.join(marks, "key", "left"), "marked")

        out = marked(shared)
        bodies = out.where("marks is not null").select("text", "marks").mapInArrow(lambda b: _bodies(b, hash_bits), "h long, body string")
        # All chunks of a hash have the same bytes if the smallest and the largest are equal.
        differ = store(bodies.groupBy("h").agg(F.min("body").alias("a"), F.max("body").alias("b")).where("a <> b").select("h"), "differing")
        if not differ.isEmpty():
            out = marked(shared.join(differ, "h", "left_anti"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, chars = [], [], []
            for t, marks in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                gone = repeated_lines(t, marks, hash_bits) if marks else ()
                kept = "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone) if gone else t
                texts.append(kept)
                lines.append(len(gone))
                chars.append(len(t or "") - len(kept or ""))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(chars, pa.int64())],
                names=["rest", "text", "removed_lines", "removed_chars"])

    kind = StructType([rows.schema["rest"], StructField("text", StringType()), *StructType.fromDDL("removed_lines long, removed_chars long")])
    done = out.select("rest", "text", "marks").mapInArrow(remove, kind)
    row = F.struct(*[F.col("text").alias(text) if c == text else F.col("rest")[c].alias(c) for c in docs.columns])
    return done.select(row.alias("row"), "removed_lines", "removed_chars")


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has, and how much that took away."""
    found = remove_shared_chunks(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "row.text", "removed_lines", "removed_chars")
