"""Finding stretches of words that repeat themselves again and again, and keeping one copy of what repeats.

A run with period p is a pair of places p words apart that agree for a while, with different words before and
behind: a maximal pair. All such pairs come out of the suffixes in sorted order. Neighbours that agree longest are
joined first, which walks the tree of common prefixes from its leaves up. Each node lists its places by the word to
their left; where two nodes meet, places from different lists make maximal pairs, and of these only the ones that are
near enough to repeat often are looked up. Their ends are known already, so no run is extended or checked afterwards.

Words that can't be in a run are left out before: a run lies in a stretch in which every few words in a row occur
again within the same stretch.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts one after another, and where each text's words begin (with the end as last entry)."""
    texts = pc.fill_null(texts, "")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends -= ends[0]
    inside = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    begins = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    stops = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    offsets = np.concatenate([[0], np.cumsum(stops - begins)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words, np.searchsorted(begins, ends)


def periodic_stretches(words: np.ndarray, part: np.ndarray, gram: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in runs, and the stretch of each; runs never reach over a stretch's ends.

    Only words of one ``part`` count as repeated. In a run every ``gram`` words in a row occur twice.
    """
    at = np.arange(len(words))
    factor = np.random.default_rng(7).integers(1, 2**62, gram + 1).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    while len(at) >= least:
        n = len(at) - gram + 1
        mixed = part[:n].astype(np.uint64) * factor[gram]
        for k in range(gram):
            mixed += (words[at[k:k + n]].astype(np.uint64) + np.uint64(1)) * factor[k]
            mixed ^= mixed >> np.uint64(29)
        order = np.argsort(mixed)
        same = mixed[order[1:]] == mixed[order[:-1]]
        twice = np.zeros(n, bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        twice &= part[:n] == part[gram - 1:]
        apart = np.concatenate([[True], part[1:n] != part[:n - 1], [True]])
        begins = np.flatnonzero(twice & (apart[:-1] | ~np.concatenate([[False], twice[:-1]])))
        stops = np.flatnonzero(twice & (apart[1:] | ~np.concatenate([twice[1:], [False]])))
        sizes = stops - begins + gram
        begins, sizes = begins[sizes >= least], sizes[sizes >= least]
        before = len(at)
        part = np.repeat(np.arange(len(begins)), sizes)
        at = at[np.arange(len(part)) + np.repeat(begins - np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64), sizes)]
        if len(at) > 0.9 * before:
            return at, part
    return at[:0], part[:0]


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """The beginnings of all suffixes in sorted order, by doubling the length that is compared."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.concatenate([[True], symbols[order[1:]] != symbols[order[:-1]]])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    width = 1
    while True:
        tied = np.bincount(rank, minlength=n)[rank] > 1
        undecided = np.flatnonzero(tied)
        if not len(undecided):
            return np.argsort(rank)
        further = np.where(undecided + width < n, rank[np.minimum(undecided + width, n - 1)], -1)
        order = np.lexsort((further, rank[undecided]))
        own, next_ = rank[undecided[order]], further[order]
        place = np.arange(len(order))
        group = np.concatenate([[True], own[1:] != own[:-1]])
        finer = group | np.concatenate([[True], next_[1:] != next_[:-1]])
        rank[undecided[order]] = own + np.maximum.accumulate(np.where(finer, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        width *= 2


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix in sorted order, how many symbols it shares with the one before (none for the first).

    Where the symbols left of a suffix and of its neighbour agree, it shares one less than the suffix that begins
    there. Only the others are compared.
    """
    n = len(symbols)
    neighbour = np.full(n, -1, np.int64)
    neighbour[order[1:]] = order[:-1]
    left = np.concatenate([[-1], symbols])
    i = np.flatnonzero((neighbour < 0) | (left[:-1] != left[neighbour]) | (np.arange(n) == 0) | (neighbour == 0))
    j, shared = neighbour[i], np.zeros(len(i), np.int64)
    padded, open_, width = np.concatenate([symbols, [-2]]), np.flatnonzero(j >= 0), 4
    while len(open_):
        step = np.arange(width)
        a = np.minimum(i[open_, None] + shared[open_, None] + step, n)
        b = np.minimum(j[open_, None] + shared[open_, None] + step, n)
        equal = (padded[a] == padded[b]) & (a < n) & (b < n)
        whole = equal.all(1)
        shared[open_] += np.where(whole, width, np.argmin(equal, 1))
        open_, width = open_[whole], 2 * width
    first = np.zeros(n, np.int64)
    first[i] = np.arange(len(i))
    first = np.maximum.accumulate(first)
    return (shared[first] - (np.arange(n) - i[first]))[order]


def maximal_pairs(order: np.ndarray, shared: np.ndarray, left: np.ndarray, times: int, least: int) -> dict[tuple[int, int], int]:
    """{(start, length): period} of all stretches of ``least`` words or more that hold their period ``times`` times."""
    found: dict[tuple[int, int], int] = {}
    near = np.flatnonzero(shared >= times - 1)
    near = near[np.argsort(-shared[near], kind="stable")].tolist()
    order, shared, left = order.tolist(), shared.tolist(), left.tolist()
    # A node covers suffixes next to one another in the order; it is looked up by the first and the last of them.
    first, last = list(range(len(order))), list(range(len(order)))
    nodes: dict[int, dict[int, list[int]]] = {}
    sizes, owner = {}, {}
    for k in near:
        length = shared[k]
        reach = length // (times - 1)
        a, b = first[k - 1], last[k]  # the outer ends of the two nodes
        one, two = (a, k - 1), (k, b)
        for node in (one, two):
            if node[0] == node[1]:
                place = order[node[0]]
                nodes[node], sizes[node], owner[place] = {left[place]: [place]}, 1, node[0]
        small, large = (one, two) if sizes[one] < sizes[two] else (two, one)
        few, many, size = nodes.pop(small), nodes.pop(large), sizes.pop(small) + sizes.pop(large)
        name = owner[next(iter(many.values()))[0]]
        for word, places in few.items():
            for x in places:
                if len(many) <= 2 * reach:
                    near_by = [y for other, own in many.items() if other != word
                               for y in own[bisect_left(own, x - reach):bisect_left(own, x + reach + 1)]]
                else:
                    near_by = [y for y in range(x - reach, x + reach + 1) if owner.get(y) == name and left[y] != word]
                for y in near_by:
                    period = abs(x - y)
                    if length + period >= least:
                        run = (min(x, y), length + period)
                        found[run] = min(period, found.get(run, period))
        for word, places in few.items():
            for x in places:
                owner[x] = name
            own = many.get(word)
            if own is None:
                many[word] = places
            elif own[-1] < places[0]:
                own += places
            else:
                many[word] = sorted(own + places)
        nodes[a, b], sizes[a, b] = many, size
        last[a], first[b] = b, a
    return found


def find_runs(words: np.ndarray, text: np.ndarray, times: int = 4, least: int = 6) -> np.ndarray:
    """(start, length, period) of every run, by start and period; ``words`` are numbers, ``text`` tells their texts apart.

    A run has at least ``least`` words and ``times`` times its period, the smallest that it has.
    """
    # So many words in a row always occur twice in a run, wherever they begin in it.
    gram = min(max(least, times * p) - 2 * p + 1 for p in range(1, least + 1))
    at, part = periodic_stretches(words, text, gram, least)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    symbols = np.unique(part * (int(words.max()) + 1) + words[at], return_inverse=True)[1]
    order = sort_suffixes(symbols)
    opening = np.concatenate([[True], part[1:] != part[:-1]])
    left = np.where(opening, -1 - np.arange(len(at)), np.concatenate([[-1], symbols[:-1]]))
    found = maximal_pairs(order, common_prefixes(symbols, order), left, times, least)
    runs = np.array([(at[start], length, period) for (start, length), period in found.items()], np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_texts(texts: pa.Array, times: int = 4, least: int = 6) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words joined by one space without what repeats in a run."""
    words, begins = split_words(texts)
    numbers = words.dictionary_encode().indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), np.diff(begins))
    runs = find_runs(numbers, text, times, least)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    ends = np.concatenate([[0], np.cumsum(kept)])[begins].astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), words.filter(pa.array(kept))), b" ")
    of = np.searchsorted(runs[:, 0], begins).astype(np.int32)
    runs[:, 0] -= begins[np.searchsorted(begins, runs[:, 0], side="right") - 1]
    rows = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in range(3)], fields=list(_RUN))
    return pa.ListArray.from_arrays(pa.array(of), rows), joined.cast(pa.string())


def collapse_runs(docs: DataFrame, times: int = 4, least: int = 6, slice_bytes: int = 4_000_000, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed`` for every row.

    ``runs`` lists the stretches of at least ``least`` words that repeat their first ``period`` words at least
    ``times`` times, by start. ``collapsed`` is the text with one space between words in which each run is cut to
    its first period. Null and empty texts have no runs and an empty text. Rows that repeat an id are treated alone.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < len(ends):
                before = int(ends[start - 1]) if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + slice_bytes, side="right")))
                own = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([own.column(0), *collapse_texts(own.column(1), times, least)],
                                                 names=["doc_id", "runs", "collapsed"])
                start = stop

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(collapsed, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
