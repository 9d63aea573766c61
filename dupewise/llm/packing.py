"""Packing documents into training sequences of a fixed window by non-negative least squares.

The plan is made from the histogram of piece lengths alone. Lengths are put into classes of a few tokens; all
combinations of up to three classes that fill the window are enumerated; non-negative least squares finds how
often to use each so that the histogram is used up; these counts are rounded down, and what remains is packed
greedily, longest first, again as combinations with a repeat count. The plan's size depends on the window, not
on the data. Each piece then finds its sequence from its class and its number within the class, so no task
ever sees more than its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dupewise.llm.encoding import encoder
from dupewise.llm.frames import arrow_batches, text_slices, number_within

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def cut_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, doc_id: str = "doc_id",
                  text: str = "text", short: bool = False) -> DataFrame:
    """Pieces of at most ``window`` ids of every text and its ``end_id``; ``ids`` holds 32 bits for each.

    A null or empty text is the closing id alone. Only texts longer than the window are cut. With ``short``, ids take 16
    bits each if the whole vocabulary fits in them.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens")] + [("ids", pa.binary())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, close = encoder(tokenizer), end_id.to_bytes(4, "little")
        width = 2 if short and max(code.size, end_id + 1) <= 1 << 16 else 4

        def rows():
            for batch in batches:
                names = batch.column(0).to_pylist()
                for at, texts in text_slices(batch.column(1), 1_000_000):
                    for name, ids in zip(names[at:], code.encode(texts)):
                        ids += close
                        n = len(ids) // 4
                        if width == 2:
                            ids = np.frombuffer(ids, "<u4").astype("<u2").tobytes()
                        for start in range(0, n, window):
                            yield name, start, min(window, n - start), n, ids[width * start:width * (start + window)]
        return arrow_batches(rows(), schema, lambda row: len(row[4]) + 40)

    return rows.mapInArrow(pieces, PIECES)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int) -> np.ndarray:
    """x >= 0 with a small ``|a @ x - b|``: columns enter one at a time where they help most."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, float(np.abs(b).max())):
            break
        used[best] = True
        while True:
            own = np.flatnonzero(used)
            tried = np.linalg.lstsq(a[:, own], b, rcond=None)[0]
            if (tried > 0).all():
                x[:] = 0
                x[own] = tried
                break
            low = tried <= 0
            old = x[own]
            step = np.min(old[low] / np.maximum(old[low] - tried[low], 1e-300))
            x[own] = np.maximum(old + step * (tried - old), 0)
            x[own[low & (x[own] <= 1e-12)]] = 0
            kept = used & (x > 0)
            if kept.sum() == used.sum():
                kept[own[np.argmin(tried)]] = False
            x[~kept] = 0
            used = kept
    return x


def combinations(classes: int) -> np.ndarray:
    """All rising pairs and triples of 1..classes with the sum ``classes``, and the full class alone."""
    half = np.arange(1, classes // 2 + 1)
    found = [np.array([[0, 0, classes]]), np.stack([0 * half, half, classes - half], 1)]
    first, second = np.meshgrid(np.arange(1, classes // 3 + 1), np.arange(1, classes), indexing="ij")
    third = classes - first - second
    keep = (second >= first) & (third >= second)
    return np.concatenate(found + [np.stack([first[keep], second[keep], third[keep]], 1)])


def plan_sequences(histogram: np.ndarray, window: int, step: int) -> list[tuple[int, dict[int, int]]]:
    """(repeats, {class: pieces in each sequence}) so that every counted piece has its place.

    ``histogram[c]`` counts the pieces of class c, which take up to ``c * step`` tokens.
    """
    classes = window // step
    left = histogram[1:classes + 1].astype(np.int64)
    ways = combinations(classes)
    matrix = np.zeros((classes + 1, len(ways)))
    np.add.at(matrix, (ways.T, np.arange(len(ways))), 1.0)
    # Rare lengths count as much as common ones, else they would all be left over.
    weight = 1.0 / np.sqrt(np.maximum(left, 1.0))
    often = nonnegative_least_squares(matrix[1:] * weight[:, None], left * weight, 2 * classes)
    plan = []
    for way in np.argsort(-often, kind="stable")[:int((often >= 1).sum())]:
        used = matrix[1:, way].astype(np.int64)
        held = np.flatnonzero(used)
        repeats = min(int(often[way]), int((left[held] // used[held]).min()))
        if repeats:
            left -= repeats * used
            plan.append((repeats, {int(c) + 1: int(used[c]) for c in held}))
    while left.any():
        room, taken = classes, {}
        while room and (open_classes := np.flatnonzero(left[:room])).size:
            c = int(open_classes[-1])
            n = min(room // (c + 1), int(left[c]))
            taken[c + 1] = n
            left[c] -= n
            room -= n * (c + 1)
        more = min((int(left[c - 1]) // n for c, n in taken.items()), default=0)
        for c, n in taken.items():
            left[c - 1] -= more * n
        plan.append((1 + more, taken))
    return plan


def bundle_short(counts: dict[int, int], step: int, width: int) -> tuple[np.ndarray, dict[int, tuple]]:
    """The histogram of classes when short pieces are planned in bundles, and how pieces find their place in it.

    ``counts`` has the number of pieces for each class, and, as a negative number, for each short length. For each of
    these keys the second result tells (pieces in a bundle, full bundles, class and first item of the full bundles, the
    same of the bundle that holds the rest).
    """
    histogram = np.zeros(max([width // step, *counts]) + 1, np.int64)
    ways = {}
    for key in sorted(counts, reverse=True):
        size = max(1, width // -key) if key < 0 else 1
        full, rest = divmod(counts[key], size)
        places = []
        for tokens, n in ((-key * size, full), (-key * rest, int(rest > 0))):
            c = key if key > 0 else -(-tokens // step)
            places += [c, int(histogram[c])]
            histogram[c] += n
        ways[key] = (size, full, *places)
    return histogram, ways


def pack_pieces(pieces: DataFrame, window: int = 2048, step: int = 8) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``window``.

    All other columns stay. In a sequence, pieces follow one another without gaps from offset 0. Every row gets
    its place; repeated rows are packed as often as they occur. ``step`` is the width of a length class. Pieces shorter
    than 8 steps are planned in bundles of one length, up to 16 steps long, so a bundle or longer piece wastes less than
    ``step`` tokens.
    """
    width = min(16 * step, window)
    kind = F.when(F.col("length") * 2 <= width, -F.col("length")).otherwise(F.ceil(F.col("length") / step)).cast("int")
    numbered = number_within(pieces.withColumn("_kind", kind), ["_kind"], "_number")
    # At most (window + width) / step rows come back.
    counts = {row["_kind"]: row["count"] for row in numbered.groupBy("_kind").count().collect()}
    histogram, ways = bundle_short(counts, step, width)
    histogram = np.pad(histogram, (0, window // step + 1 - len(histogram)))
    runs, sequence, taken = [], 0, np.zeros_like(histogram)
    for repeats, held in plan_sequences(histogram, window, step):
        for c, n in held.items():
            runs.append((c, int(taken[c]), n, sequence))
            taken[c] += repeats * n
        sequence += repeats
    runs.sort()
    table = np.array(runs or [(0, 0, 1, 0)], np.int64)
    firsts = np.searchsorted(table[:, 0], np.arange(len(histogram) + 1))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, number = (batch.column(n).to_numpy().astype(np.int64) for n in ("_kind", "_number"))
            into = np.empty(len(kinds), np.int64)
            for one in np.unique(kinds):
                size, full, c, first, rest_class, rest_item = ways[int(one)]
                own = np.flatnonzero(kinds == one)
                bundle = number[own] // size
                for chosen, c, item in ((bundle < full, c, first + bundle), (bundle >= full, rest_class, rest_item + 0 * bundle)):
                    a, b = firsts[c], firsts[c + 1]
                    at, item = own[chosen], item[chosen]
                    if len(at):
                        run = a + np.searchsorted(table[a:b, 1], item, side="right") - 1
                        into[at] = table[run, 3] + (item - table[run, 1]) // table[run, 2]
            yield batch.append_column("sequence_id", pa.array(into))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema) + ", sequence_id long"
    order = Window.partitionBy("sequence_id").orderBy(F.desc("_kind"), "_number").rowsBetween(Window.unboundedPreceding, -1)
    return (numbered.mapInArrow(placed, schema)
            .withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)).cast("long")).drop("_kind", "_number"))


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, pad_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Finished training sequences: ``sequence_id``, ``input_ids`` padded to the window, the number of ids that
    are not padding, and the ``doc_ids``, ``starts`` and ``lengths`` of the pieces in order."""
    packed = pack_pieces(cut_documents(docs, tokenizer, window, end_id, doc_id, text, short=True), window)
    held = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))).alias("p"))
    whole = held.select("sequence_id", F.col("p.doc_id").alias("doc_ids"), F.col("p.start").alias("starts"),
                        F.col("p.length").alias("lengths"), F.concat_ws("", F.transform("p.ids", lambda b: F.hex(b))).alias("ids"))

    def padded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for ids, lengths in zip(batch.column("ids"), batch.column("lengths")):
                row = np.full(window, pad_id, np.int32)
                ids = bytes.fromhex(ids.as_py())
                found = np.frombuffer(ids, f"<u{len(ids) // sum(lengths.as_py())}")
                row[:len(found)] = found
                out.append(row)
            flat = pa.array(np.concatenate(out) if out else np.zeros(0, np.int32))
            ids = pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * window, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in range(4)] + [ids],
                                             names=["sequence_id", "doc_ids", "starts", "lengths", "input_ids"])

    done = whole.mapInArrow(padded, "sequence_id long, doc_ids array<long>, starts array<long>, lengths array<long>, input_ids array<int>")
    return done.withColumn("n_tokens", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))
