"""Web archives in WARC 1.1, compressed record by record with a shared Zstandard dictionary.

An archive is a ``.warc.zst`` file: a skippable frame that holds the dictionary, then one Zstandard frame for
each record. Any record can be read alone, and small pages still compress well, since what they share with
others lies in the dictionary. Between the frames lie empty skippable frames, which every Zstandard reader
passes over. They are what Spark's text writer puts behind a row, so archives are written with Spark's own
commit protocol to any file system that it knows.

A payload that several pages share is stored once: the page with the largest id holds it as a ``response``
record, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dupewise.llm.frames import arrow_batches, rename_parts
from dupewise.session import materialize

# An empty skippable frame (magic 0x184D2A50, length 0) as text; all of its bytes are ASCII.
_BETWEEN = "P*M\x18\x00\x00\x00\x00"
_DICTIONARY_MAGIC = 0x184D2A5D
_ID = "urn:dupewise:page:"

RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
                 "payload_bytes long, payload binary")


def _payload(html: str) -> Column:
    return F.coalesce(F.col(html).cast("binary"), F.lit(b""))


def train_dictionary(pages: DataFrame, html: str = "html", size: int = 64_000, sample_rows: int = 2_000,
                     sample_chars: int = 8_000) -> bytes:
    """A dictionary from at most ``sample_rows`` pages, of each its first ``sample_chars`` characters.

    The sample is taken by a hash of the page, so the same table gives the same dictionary. Too few or too
    plain pages for training give a dictionary of raw text.
    """
    cut = pages.select(F.substring(html, 1, sample_chars).alias("t"), F.xxhash64(html).alias("h")).where("t <> ''")
    share = min(1.0, 1.5 * sample_rows / max(1, pages.count()))
    picked = cut.where(F.pmod("h", F.lit(1_000_000)) < int(share * 1_000_000) + 1).limit(sample_rows).collect()
    samples = [r["t"].encode() for r in sorted(picked, key=lambda r: (r["h"], r["t"]))]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        raw = b"".join(samples)[-size:]
        return raw if len(raw) >= 8 else b"WARC/1.1\r\nWARC-Type: response\r\nContent-Type: text/html\r\n"


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{_ID}{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z", level: int = 3, least_revisit_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` to new archives in ``folder``, which must not exist yet.

    A null ``html`` is an empty payload. Payloads under ``least_revisit_bytes`` are never revisits. Rows
    without a page id keep their payload and are referred to by none; rows that repeat an id are all written.
    """
    dictionary = train_dictionary(pages, html)
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        _payload(html).alias("payload")).withColumn("digest", F.sha1("payload"))
    keys = rows.where((F.length("payload") >= least_revisit_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    # Written first, so that the join can split a digest that many pages share.
    shared = materialize(keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").drop("n"), "payloads")
    revisits = materialize(keys.join(shared, "digest").where("page_id <> refers_to").distinct(), "revisits")
    rows = rows.join(revisits, ["page_id", "digest"], "left")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary))
        plain = zstandard.ZstdCompressor(level=level, write_checksum=True)

        def frames():
            yield (struct.pack("<II", _DICTIONARY_MAGIC, len(dictionary)) + dictionary,)
            for batch in batches:
                columns = [batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")]
                for cells in zip(*columns):
                    number, address, payload, digest, refers_to = (c.as_py() for c in cells)
                    text = base64.b32encode(bytes.fromhex(digest)).decode()
                    record = _record(number, address, payload, text, refers_to, date)
                    frame = packer.compress(record)
                    yield (frame if _BETWEEN.encode() not in frame else plain.compress(record),)

        return arrow_batches(frames(), pa.schema([("value", pa.binary())]), lambda row: len(row[0]))

    (rows.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", _BETWEEN).text(folder))
    rename_parts(pages.sparkSession, folder, ".warc.zst")


def _frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that starts at ``at`` ends (RFC 8878, 3.1.1)."""
    flags = data[at + 4]
    single = flags >> 5 & 1
    at += 5 + (1 - single) + (0, 1, 2, 4)[flags & 3] + (single, 2, 4, 8)[flags >> 6]
    last = 0
    while not last:
        head = int.from_bytes(data[at:at + 3], "little")
        last, kind = head & 1, head >> 1 & 3
        at += 3 + (1 if kind == 1 else head >> 3)
    return at + (4 if flags & 4 else 0)


def records_of(archive: bytes) -> Iterator[bytes]:
    """The records of one archive, in order."""
    data, at, known = memoryview(archive), 0, None
    reader = zstandard.ZstdDecompressor()
    while at < len(data):
        magic = int.from_bytes(data[at:at + 4], "little")
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            size = int.from_bytes(data[at + 4:at + 8], "little")
            if magic == _DICTIONARY_MAGIC:
                known = zstandard.ZstdCompressionDict(bytes(data[at + 8:at + 8 + size]))
                reader = zstandard.ZstdDecompressor(dict_data=known)
            at += 8 + size
        else:
            end = _frame_end(data, at)
            yield reader.decompress(data[at:end], max_output_size=1 << 31 if known is None else 0)
            at = end


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
    number = lambda name: int(text) if (text := fields.get(name, "").removeprefix(f"<{_ID}").rstrip(">")) else None
    revisit = fields["WARC-Type"] == "revisit"
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"),
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), size, None if revisit else payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder, one row each; the payload of a revisit is null.

    A task holds whole archives, about ``spark.sql.files.maxPartitionBytes`` of them at a time.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (_parse(r) for b in batches for archive in b.column(0) for r in records_of(archive.as_py()))
        return arrow_batches(rows, schema, lambda row: len(row[6] or b"") + 200)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("content").mapInArrow(parsed, RECORD_SCHEMA)
