"""Token files: the ids of all documents in id order, with Elias-Fano coded document boundaries.

A file is a row of segments. Each has a header, the ids of its documents one after another (16 bits each if the
vocabulary allows), the boundaries and the document ids, both as Elias-Fano lists, and a closing mark. Such a
list takes about 2 + log2(range / length) bits a value and gives any value without reading the others, so a
data loader finds a document without a table of 64-bit offsets.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dupewise.llm.encoding import encoder
from dupewise.llm.frames import arrow_batches, text_slices, rename_parts
from dupewise.session import materialize

_CLOSE = "/SEGMENT"
_HEAD = struct.Struct("<8s6q")  # mark, task, segment, documents, of these without an id, first id, bytes an id takes


class EliasFano:
    """A rising list of whole numbers from 0 in near-minimal space, with access to any of them."""

    EVERY = 64  # a sample of the upper half for so many values

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self._low, self._high = n, low_bits, low, high
        ones = np.add.accumulate(np.bitwise_count(high), dtype=np.int64) if n else np.zeros(0, np.int64)
        self._byte = np.searchsorted(ones, np.arange(0, n, self.EVERY) + 1)
        self._before = np.where(self._byte > 0, ones[self._byte - 1], 0) if n else ones

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        v = np.asarray(values, np.uint64)
        n, top = len(v), int(v[-1]) if len(v) else 0
        bits = max(0, (top // n).bit_length() - 1) if n else 0
        low = np.packbits((v[:, None] >> np.arange(bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8), bitorder="little")
        high = np.zeros((top >> bits) + n + 1, np.uint8)
        high[(v >> np.uint64(bits)).astype(np.int64) + np.arange(n)] = 1
        return cls(n, bits, low, np.packbits(high, bitorder="little"))

    def select(self, i: int) -> int:
        """The value at position ``i``."""
        at, left = int(self._byte[i // self.EVERY]), i - int(self._before[i // self.EVERY])
        while (held := int(self._high[at]).bit_count()) <= left:
            left, at = left - held, at + 1
        place = int(np.flatnonzero(np.unpackbits(self._high[at:at + 1], bitorder="little"))[left])
        first = i * self.low_bits
        part = self._low[first // 8:(first + self.low_bits + 7) // 8].tobytes()
        low = int.from_bytes(part, "little") >> first % 8 & (1 << self.low_bits) - 1
        return (at * 8 + place - i << self.low_bits) | low

    def values(self) -> np.ndarray:
        """All values."""
        high = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[:self.n] - np.arange(self.n)
        if not self.low_bits:
            return high
        bits = np.unpackbits(self._low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        return (high << self.low_bits) | bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def to_bytes(self) -> bytes:
        return struct.pack("<4q", self.n, self.low_bits, len(self._low), len(self._high)) + self._low.tobytes() + self._high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, at: int) -> tuple[EliasFano, int]:
        """The list stored at ``at``, and where it ends."""
        n, bits, low, high = struct.unpack_from("<4q", data, at)
        at += 32
        part = lambda start, size: np.frombuffer(data, np.uint8, size, start)
        return cls(n, bits, part(at, low), part(at + low, high)), at + low + high


def _segment(task: int, number: int, ids: list, texts: list[bytes], width: int) -> bytes:
    named = np.array([i for i in ids if i is not None], np.int64)
    first = int(named[0]) if len(named) else 0
    ends = EliasFano.of(np.cumsum([len(t) // 4 for t in texts]))
    names = EliasFano.of((named - first).astype(np.uint64))
    tokens = np.frombuffer(b"".join(texts), "<u4").astype("<u2" if width == 2 else "<u4")
    return b"".join((_HEAD.pack(b"SEGMENT/", task, number, len(ids), len(ids) - len(named), first, width),
                     ends.to_bytes(), names.to_bytes(), tokens.tobytes()))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id",
                      text: str = "text", segment_tokens: int = 4_000_000) -> None:
    """Encode every text, close it with ``end_id`` and write the ids to new files in ``folder``.

    Documents follow one another by ``doc_id``, those without one first; equal ids follow by text. A null or
    empty text is the closing id alone. No rows give files without segments.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer)
        width = 2 if max(code.size, end_id + 1) <= 65_536 else 4
        close, task = struct.pack("<I", end_id), TaskContext.get().partitionId()

        def rising():
            ids, texts, size, number = [], [], 0, 0
            for batch in batches:
                names = batch.column(0).to_pylist()
                for at, bodies in text_slices(batch.column(1), 1_000_000):
                    new = [t + close for t in code.encode(bodies)]
                    ids += names[at:at + len(new)]
                    texts += new
                    size += sum(map(len, new))
                    if size >= 4 * segment_tokens:
                        yield (_segment(task, number, ids, texts, width),)
                        ids, texts, size, number = [], [], 0, number + 1
            if ids:
                yield (_segment(task, number, ids, texts, width),)

        return arrow_batches(rising(), pa.schema([("value", pa.binary())]), lambda row: len(row[0]))

    (rows.mapInArrow(segments, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", _CLOSE).text(folder))
    rename_parts(docs.sparkSession, folder, ".tokens")


def segments_of(data: bytes) -> Iterator[tuple[int, int, list, np.ndarray, np.ndarray]]:
    """(task, segment, document ids, boundaries from 0, token ids) of each segment of a file."""
    at = 0
    while at < len(data):
        _, task, number, n, unnamed, first, width = _HEAD.unpack_from(data, at)
        ends, at = EliasFano.from_bytes(data, at + _HEAD.size)
        names, at = EliasFano.from_bytes(data, at)
        bounds = np.concatenate([[0], ends.values()])
        tokens = np.frombuffer(data, f"<u{width}", int(bounds[-1]), at)
        yield task, number, [None] * unnamed + (names.values() + first).tolist(), bounds, tokens
        at += int(bounds[-1]) * width + len(_CLOSE)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids): where each document starts among all ids, and its ids, 32 bits each."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder).select("content"))
    sizes_schema = pa.schema([("task", pa.int64()), ("segment", pa.int64()), ("n", pa.int64())])
    docs_schema = pa.schema([("task", pa.int64()), ("segment", pa.int64()), ("doc_id", pa.int64()),
                             ("from", pa.int64()), ("ids", pa.binary())])

    def sizes(batches):
        rows = ((t, s, int(bounds[-1])) for b in batches for f in b.column(0)
                for t, s, _, bounds, _ in segments_of(f.as_py()))
        return arrow_batches(rows, sizes_schema, lambda row: 24)

    def documents(batches):
        def rows():
            for b in batches:
                for f in b.column(0):
                    for task, segment, names, bounds, tokens in segments_of(f.as_py()):
                        whole = memoryview(tokens.astype("<u4")).cast("B")
                        at = (4 * bounds).tolist()
                        for i, name in enumerate(names):
                            yield task, segment, name, at[i] // 4, bytes(whole[at[i]:at[i + 1]])
        return arrow_batches(rows(), docs_schema, lambda row: len(row[4]) + 40)

    # One row for each segment of some megabytes: few enough to add up in order.
    before = Window.orderBy("task", "segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(files.mapInArrow(sizes, "task long, segment long, n long")
                         .select("task", "segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "segments")
    read = files.mapInArrow(documents, "task long, segment long, doc_id long, from long, ids binary")
    return read.join(starts, ["task", "segment"]).select("doc_id", (F.col("from") + F.col("before")).alias("start"), "ids")
