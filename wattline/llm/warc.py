"""Web archives: one gzip member per WARC record, written and read by many tasks.

Pages with the same payload are stored once; the others become revisit records
that refer to it. The reader splits archives of any size: each task scans a byte
range for the gzip magic number, takes a place for a record only if a WARC header
can be decoded there, and reads the records that start inside its range to their
end, also when that lies beyond the range.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.tables import read_table, stored
from wattline.plans.storage import run_dir

_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 20
RANGE_BYTES = 32 << 20
# With more ranges than this, a task reads several.
_MOST_TASKS = 20_000
_PAGE_ID = "urn:page:"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """One record: the payload as an HTTP response, or a revisit of that of page ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if first is not None else http + payload
    header = {
        "WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<{_PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response",
    }
    if first is not None:
        header |= {"WARC-Refers-To": f"<{_PAGE_ID}{first}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    header["Content-Length"] = str(len(body))
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + body + b"\r\n\r\n"


def find_revisits(payloads: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Rows (``key``, ``digest``, ``first``) of the ``payloads`` (``key``, ``digest``, ``size``) that a smaller key also has, the smallest being ``first``.

    Payloads under ``min_bytes`` never count as equal. Only digests are compared across tasks.
    """
    digests = payloads.where(F.col("size") >= min_bytes).select("key", "digest")
    firsts = digests.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return digests.join(firsts, "digest").where(F.col("key") > F.col("first")).distinct()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", min_bytes: int = 0) -> DataFrame:
    """Writes a record for each page into archives in ``folder`` and returns them: ``path``, ``bytes``.

    A null payload is an empty one. Rows that repeat a key are a record each, whether
    their payloads are equal or not.
    Every task writes one archive under a new name, and the returned table has only
    those of tasks that ended well, so repeated tasks do no harm.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    revisits = find_revisits(rows.select("key", "digest", F.octet_length("payload").alias("size")), min_bytes)
    rows = rows.join(revisits, ["key", "digest"], "left").select("key", "url", "payload", "first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, path, size = None, f"part-{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            for page, link, body, first in zip(*(c for c in batch.columns)):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                data = _member(_record(page.as_py(), link.as_py(), body.as_py().encode("utf-8", "replace"), first.as_py()))
                out.write(data)
                size += len(data)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "bytes": [size]})

    return stored(rows.mapInArrow(run, "path string, bytes long"), "archives")


def _records(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The decoded records whose gzip member begins in bytes ``start`` to ``end`` of a file."""
    buffer, at = b"", start  # buffer holds the file's bytes from ``at`` on

    def more() -> bytes:
        source.seek(at + len(buffer))
        return source.read(_READ_BYTES)

    while at < end:
        if len(buffer) < 4096:
            buffer += more()
        place = buffer.find(_MAGIC)
        if place < 0:
            # Magic numbers may lie across two reads.
            skip = max(1, len(buffer) - len(_MAGIC) + 1)
            at, buffer = at + skip, buffer[skip:]
            if not buffer and not (buffer := more()):
                return
            continue
        at, buffer = at + place, buffer[place:]
        if at >= end:
            return
        unpacker, out, used = zlib.decompressobj(31), [], 0
        try:
            data = buffer
            while True:
                out.append(unpacker.decompress(data))
                used += len(data)
                if not b"WARC/".startswith((head := b"".join(out[:3])[:5])) and head != b"WARC/":
                    raise zlib.error("no WARC record")
                if unpacker.eof:
                    break
                source.seek(at + used)
                if not (data := source.read(_READ_BYTES)):
                    raise zlib.error("cut off")
            used -= len(unpacker.unused_data)
            if head != b"WARC/":
                raise zlib.error("no WARC record")
        except zlib.error:
            at, buffer = at + 1, buffer[1:]
            continue
        yield b"".join(out)
        at, buffer = at + used, unpacker.unused_data


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[: int(fields.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = [int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type"), "url": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_bytes": stated[0] if revisit and stated else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives (``path``, ``bytes``): ids, type, url, payload with its size and digest.

    Size and digest are taken from the payload itself; of a revisit, which has
    none, from what its headers say of the full payload. Bytes that are no record
    are passed over.
    """
    ranges = archives.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("bytes", F.lit(1)) - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    # The ranges are tiny rows that stand for much data, so their tasks are counted out here: Spark would join them to one.
    ranges = ranges.repartition(max(1, min(ranges.count(), _MOST_TASKS)))
    fields = {"record_id": pa.string(), "record_type": pa.string(), "url": pa.string(), "refers_to": pa.string(),
              "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    rows, held = [], 0
                    for record in _records(source, start, start + range_bytes):
                        rows.append(_parse(record))
                        held += len(record)
                        if held > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    return ranges.mapInArrow(run, "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to archives and reports what reading them back finds of each."""
    archives = write_archives(read_table(spark, data_dir, "pages"), run_dir(spark, "warc"))
    number = lambda name: F.when(F.col(name) != _PAGE_ID, F.substring(name, len(_PAGE_ID) + 1, 20)).cast("long")
    return read_archives(archives).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
