"""Files that share a long run of bytes, wherever it lies in each of them.

Two files are linked when they share a run at least half as long as the larger one. To find such pairs without comparing
all files, each file lists the smallest hash of every window of overlapping grams. Gram and window grow with the file,
so together they just fit into the shortest run that counts: two linked files have a whole window in common and list its
smallest hash both. A file of any size lists a few dozen hashes.

Grams are most of a run long, so files that list the same hash are nearly always linked. The files at one hash are
compared with one of them first; only files that this leaves in different groups are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.operators.components import connected_components
from dupewise.session import materialize

LEAST_RUN = 64
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_WRAP = (1 << 64) - 1
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int) -> np.ndarray:
    """The first powers of an odd number modulo 2^64."""
    if base not in _POWERS:
        factors = np.full(BLOCK + 1, base, np.uint64)
        factors[0] = 1
        _POWERS[base] = np.multiply.accumulate(factors)
    return _POWERS[base]


def least_run(size: int) -> int:
    """The shortest run that links a file of this size to another of the same size or smaller."""
    return max(LEAST_RUN, (size + 1) // 2)


def gram_hashes(path: str, size: int, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """(position, hashes) of all grams of ``length`` bytes, block by block: two readers, one gram apart, roll the hash on."""
    up, down = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
    values = lambda fh, n: np.frombuffer(fh.read(n), np.uint8).astype(np.uint64) + np.uint64(1)
    ahead_by = np.uint64(pow(_BASE, length, 1 << 64))
    with open(path, "rb") as ahead, open(path, "rb") as behind:
        start = 0
        for a in range(0, length, BLOCK):
            part = values(ahead, min(BLOCK, length - a))
            start = (start + int((part * up[:len(part)]).sum()) * pow(_BASE, a, 1 << 64)) & _WRAP
        for a in range(0, size - length + 1, BLOCK):
            n = min(BLOCK, size - length + 1 - a)
            new, old = values(ahead, n), values(behind, n)
            new = np.append(new, np.zeros(n - len(new), np.uint64))  # nothing follows the last gram of the file
            sums = np.cumsum(np.append(np.array([start], np.uint64), (new * ahead_by - old) * up[:n]), dtype=np.uint64)
            start = int(sums[n]) * int(down[n]) & _WRAP
            mixed = sums[:n] * down[:n]
            mixed ^= mixed >> np.uint64(32)
            yield a, mixed * np.uint64(0xD6E8FEB86659FD93)


def _records(hashes: np.ndarray, cell: int) -> np.ndarray:
    """Positions smaller than all before them or all after them in their cell; the smallest of any window is among them."""
    cells = np.full(-(-len(hashes) // cell) * cell, _WRAP, np.uint64)
    cells[:len(hashes)] = hashes
    cells = cells.reshape(-1, cell)
    found = np.zeros(cells.shape, bool)
    for view, marks in ((cells, found), (cells[:, ::-1], found[:, ::-1])):
        marks[:, 0] = True
        marks[:, 1:] |= view[:, 1:] < np.minimum.accumulate(view, axis=1)[:, :-1]
    return np.flatnonzero(found.ravel()[:len(hashes)])


def window_minima(path: str, size: int, gram: int, window: int) -> set[int]:
    """The smallest hash of every ``window`` grams in a row."""
    places, values = [], []
    cell = min(window, BLOCK)
    for a, hashes in gram_hashes(path, size, gram):
        at = _records(hashes, cell)
        places += (at + a).tolist()
        values += hashes[at].tolist()
    found, open_ = set(), [(-1, -1)]
    # A hash is the smallest of some window if the smaller ones around it lie far enough apart.
    for place, value in [*zip(places, values), (size - gram + 1, -1)]:
        while open_[-1][1] > value:
            _, low = open_.pop()
            if place - open_[-1][0] > window:
                found.add(low)
        if open_[-1][1] < value:
            open_.append((place, value))
    return found


def run_classes(size: int) -> list[tuple[int, int, int]]:
    """(class, gram, window) for every length that a run shared with a file up to twice as large may need.

    Classes grow by about a half; gram and window together span the shortest run of the class.
    """
    found, low, number = [], LEAST_RUN, 0
    while low <= size:
        high = low + low // 2
        if high > least_run(size):
            window = low // 4
            found.append((number, low - window + 1, window))
        low, number = high, number + 1
    return found


def _list_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        names, classes, hashes = [], [], []
        for name, path, size in zip(pdf["name"], pdf["path"], pdf["size_bytes"]):
            for number, gram, window in run_classes(size):
                own = window_minima(path, size, gram, window)
                names += [name] * len(own)
                classes += [number] * len(own)
                hashes += own
        yield pd.DataFrame({"class": np.array(classes, np.int32), "hash": np.array(hashes, np.uint64).view(np.int64), "name": names})


def share_run(a: tuple[str, int], b: tuple[str, int], length: int, at_once: int = 8 << 20) -> bool:
    """Whether two files, given as (path, size), have ``length`` bytes in a row in common.

    Hashes of all grams of that length are compared a share at a time, so memory stays bounded; equal ones are checked.
    """
    shares = -(-(max(a[1], b[1]) - length + 1) // at_once)
    for share in range(shares):
        sides = []
        for path, size in (a, b):
            hashes, places = [], []
            for start, block in gram_hashes(path, size, length):
                own = np.flatnonzero((block >> np.uint64(20)) % np.uint64(shares) == share)
                hashes.append(block[own])
                places.append(own + start)
            first, where = np.unique(np.concatenate(hashes), return_index=True)
            sides.append((first, np.concatenate(places)[where]))
        _, i, j = np.intersect1d(sides[0][0], sides[1][0], assume_unique=True, return_indices=True)
        if any(_same_bytes(a[0], int(sides[0][1][x]), b[0], int(sides[1][1][y]), length) for x, y in zip(i, j)):
            return True
    return False


def _same_bytes(a: str, i: int, b: str, j: int, length: int) -> bool:
    with open(a, "rb") as x, open(b, "rb") as y:
        x.seek(i)
        y.seek(j)
        return all(x.read(min(BLOCK, length - k)) == y.read(min(BLOCK, length - k)) for k in range(0, length, BLOCK))


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        sizes = zip(pdf["left_size"], pdf["right_size"])
        linked = [share_run((p, m), (q, n), least_run(max(m, n))) for p, q, (m, n) in zip(pdf["left_path"], pdf["right_path"], sizes)]
        yield pdf.loc[linked, ["left", "right"]]


def _linked(pairs: DataFrame, files: DataFrame) -> DataFrame:
    """The pairs of names whose files share a run that is long enough."""
    side = lambda s: files.select(F.col("name").alias(s), F.col("path").alias(f"{s}_path"), F.col("size_bytes").alias(f"{s}_size"))
    sized = pairs.distinct().join(side("left"), "left").join(side("right"), "right")
    possible = sized.filter(2 * F.least("left_size", "right_size") >= F.greatest("left_size", "right_size"))
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(possible.repartition(n, "left", "right").mapInPandas(_verify, "left string, right string"), "links")


def linked_contents(files: DataFrame) -> DataFrame:
    """``name, component`` of all files linked to another; ``files`` has one row ``name, path, size_bytes`` per content."""
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    long = files.filter(F.col("size_bytes") >= LEAST_RUN).repartition(n, "path")
    listed = materialize(long.mapInPandas(_list_hashes, "class int, hash long, name string"), "hashes")
    at = ["class", "hash"]
    firsts = materialize(listed.groupBy(*at).agg(F.min("name").alias("left"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"), "firsts")
    shared = listed.join(firsts, at)
    links = _linked(shared.filter("name <> left").select("left", F.col("name").alias("right")), files)
    groups = materialize(connected_components(links, "left", "right"), "groups")
    # What is left are hashes whose files lie in several groups.
    placed = materialize(shared.join(groups.withColumnRenamed("vertex", "name"), "name", "left")
                         .select(*at, "name", F.coalesce("component", "name").alias("component")), "placed")
    split = materialize(placed.groupBy(*at).agg(F.min("component").alias("_a"), F.max("component").alias("_b"))
                        .filter("_a <> _b").select(*at), "split")
    rest = placed.join(split, at, "left_semi")
    other = rest.select(*at, F.col("name").alias("right"), F.col("component").alias("_other"))
    apart = rest.withColumnRenamed("name", "left").join(other, at).filter("left < right AND component <> _other").select("left", "right")
    return connected_components(links.union(_linked(apart, files)), "left", "right").withColumnRenamed("vertex", "name")
