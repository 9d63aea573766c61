"""Packing documents into as few training sequences as possible, in rounds of best fit.

Documents are put in order of length, and so are the gaps that sequences still have. In each round all documents of
one length, longest first, look for the next larger gap at the same time. Their ranks settle who gets which: a gap
takes as many as fit, the next ones go on to the next gap. Then the gaps are smaller, and the next length follows. Where
no gap is left that is large enough, new sequences begin.

Documents of one length differ only in rank, and gaps of one size only in their sequence's number. So the rounds run
over counts, at most one for each length and each gap size, however many documents there are. What they decide is
broadcast, and each task finds the places of its own documents in it by length and rank. Documents are numbered where
they lie: nothing is sorted over the network, and no length gathers in one task.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.llm.frames import number_within


def plan_rounds(counts: np.ndarray, window: int) -> np.ndarray:
    """Rows (length, first rank, documents in each sequence, first sequence, offset), by length and rank.

    ``counts[n]`` is the number of documents of length n. From its first rank on, a row's documents fill consecutive
    sequences from the offset, so many in each, until the next row of that length begins.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences with such a gap
    sizes: list[int] = []
    plan, sequences = [], 0

    def leave(size: int, first: int, n: int) -> None:
        if size and n:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, n))

    for length in np.flatnonzero(counts)[::-1].tolist():
        left, rank = int(counts[length]), 0
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (window // length))
                leave(window, sequences, new)
                sequences += new
            size = sizes[at]
            first, n = gaps[size].pop()
            if not gaps[size]:
                del gaps[size], sizes[at]
            each = min(size // length, left)
            taken = min(n, left // each)
            plan.append((length, rank, each, first, window - size))
            rank, left = rank + each * taken, left - each * taken
            leave(size - each * length, first, taken)
            leave(size, first + taken, n - taken)
    rows = np.array(plan, np.int64).reshape(-1, 5)
    return rows[np.lexsort((rows[:, 1], rows[:, 0]))]


def pack_best_fit(pieces: DataFrame, window: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``window``.

    All other columns stay; ones named like the two new ones are replaced. In a sequence, pieces follow one another
    without gaps from offset 0. Every row gets its place, repeated rows as often as they occur.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    numbered = number_within(pieces.select("length", F.struct(*kept).alias("piece")), ["length"], "rank")
    counts = np.zeros(window + 1, np.int64)
    for row in numbered.groupBy("length").count().collect():  # at most one row for each length
        counts[row["length"]] = row["count"]
    shared = pieces.sparkSession.sparkContext.broadcast(plan_rounds(counts, window))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        scale = int(plan[:, 1].max(initial=0)) + int(counts.max()) + 1
        keys = plan[:, 0] * scale + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "rank"))
            own = plan[np.searchsorted(keys, length * scale + rank, side="right") - 1]
            turn = rank - own[:, 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("piece"), pa.array(own[:, 3] + turn // own[:, 2]), pa.array(own[:, 4] + turn % own[:, 2] * length)],
                names=["piece", "sequence_id", "offset"])

    schema = numbered.select("piece").schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(placed, schema).select("piece.*", "sequence_id", "offset")
