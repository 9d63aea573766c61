"""Groups of documents with similar word shingles, found exactly by multi-match prefixes.

If two sets are similar enough, each holds all but a known share of the other. So when shingles are ordered by hash,
the first few of both sets (their prefixes) have a shingle in common. A longer prefix must have more in common, which
tells near copies from documents that only quote the same passage:

1. Each document's prefix is written, and it is counted how many prefixes hold each shingle.
2. A document that has too few shared shingles in its prefix for any partner is done. The others drop as many of
   their most frequent shingles as their longer prefix requires in common, and list the rest. Frequent passages,
   which would make the most candidates, go first.
3. Documents that list a common shingle are candidates, and so are all that are connected in this way. In a large
   table, common phrases connect many texts that have little else in common. Such a large component is split: each set
   is cut into more parts than a partner can differ in, so partners have some whole parts in common.
4. Candidates are compared in whole sets, in tasks of bounded size.

Only one link for each document leaves a comparison, never all pairs, and copies of a set are compared once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.llm.encoding import forget
from dupewise.llm.frames import arrow_batches, text_slices
from dupewise.llm.quality import Texts
from dupewise.operators.components import connected_components
from dupewise.session import discard, materialize

_LOWER = {c: c + 32 for c in range(65, 91)}
# The largest sets of each size class. Sets of one class are cut into equally many parts.
_LARGEST = list(accumulate(range(60), lambda size, _: size * 3 // 2, initial=8))


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``words`` words, A-Z in lower case.

    A text with fewer words has all of them as its one run; a text without words has none.
    """
    found = Texts([t.lower() if t.isascii() else t.translate(_LOWER) for t in texts])
    hashes, first = found.windows(words)
    at = np.searchsorted(first, found.bounds)
    out = []
    for i in range(len(texts)):
        if at[i] < at[i + 1]:
            out.append(np.unique(hashes[at[i]:at[i + 1]]))
        else:
            own = found.hashes[found.bounds[i]:found.bounds[i + 1]]
            whole = np.full(min(1, len(own)), len(own), np.uint64)
            for h in own:
                whole = (whole ^ h) * np.uint64(0x9E3779B97F4A7C15)
                whole ^= whole >> np.uint64(29)
            out.append(whole)
    return out


def _least_common(n: int, percent: int) -> int:
    """The shingles that a set of ``n`` shares at least with any partner; also the least size of one."""
    return -(-percent * n // 100)


def prefix_length(n: int, percent: int, extra: int) -> int:
    """How many shingles a prefix holds: one for a single match, and ``extra`` percent of the set more."""
    return min(n, n - _least_common(n, percent) + n * extra // 100 + 1)


def matches_needed(n: int, percent: int, extra: int) -> int:
    """How many of them it has in common with the prefix of any partner.

    The smallest partner has the shortest prefix. Two are taken off since shingles may collide in 32 bits.
    """
    return max(1, _least_common(n, percent) * extra // 100 - 1)


def part_classes(n: int, percent: int) -> list[tuple[int, int, int]]:
    """(class, parts, parts in common) for each size class in which a set of ``n`` shingles can meet a partner.

    Partners meet in the class of the larger set. Each shingle that only one of them has changes one part at most, and
    the last number is how many parts then stay equal, empty ones included. No classes if only equal sets are partners.
    """
    differing = lambda size: (100 - percent) * size // percent
    if not differing(n):
        return []
    found = []
    for c in range(bisect_left(_LARGEST, n), bisect_left(_LARGEST, 100 * n // percent) + 1):
        parts = differing(_LARGEST[c]) * 7 // 6 + 2
        found.append((c, parts, parts - differing(n)))
    return found


def part_hashes(own: np.ndarray, percent: int) -> np.ndarray:
    """32-bit hashes of the parts of a sorted set, one class after another."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own, dtype=np.uint64)])
    top, out = own >> np.uint64(32), [np.zeros(0, np.uint64)]
    for _, parts, _ in part_classes(len(own), percent):
        sums = total[np.searchsorted(top, (np.arange(parts + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts))]
        out.append((sums[1:] - sums[:-1]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32))
    return np.concatenate(out).astype("<u4")


def _sketches(docs: DataFrame, words: int, percent: int, extra: int) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("chunk", pa.int64()), ("a", pa.int64()),
                        ("b", pa.int64()), ("prefix", pa.binary()), ("parts", pa.binary())])

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        chunk = TaskContext.get().partitionId() << 32

        def rows():
            nonlocal chunk
            for batch in batches:
                names = batch.column(0).to_pylist()
                chunk += 1
                for at, texts in text_slices(batch.column(1)):
                    for name, own in zip(names[at:], shingle_sets(texts, words)):
                        n = len(own)
                        top = (own[:prefix_length(n, percent, extra)] >> np.uint64(32)).astype("<u4")
                        # Two sums over the whole set tell equal sets.
                        one, two = int(own.sum(dtype=np.uint64)), int((own * (own >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64))
                        yield name, n, chunk, one - (1 << 63), two - (1 << 63), np.unique(top).tobytes(), part_hashes(own, percent).tobytes()
        return arrow_batches(rows(), schema, lambda row: len(row[5]) + len(row[6]) + 60)

    return docs.mapInArrow(sketched, "doc_id long, n_shingles long, chunk long, a long, b long, prefix binary, parts binary")


def _frequent(sketches: DataFrame, ranges: int) -> DataFrame:
    """(chunk, shingles, counts): for each chunk of documents, its prefix shingles that several documents have.

    Shingles travel packed, once for each chunk, so one that is everywhere is no more work than others.
    """
    sent = pa.schema([("range", pa.int32()), ("chunk", pa.int64()), ("shingles", pa.binary()), ("counts", pa.binary())])
    back = pa.schema([("chunk", pa.int64()), ("shingles", pa.binary()), ("counts", pa.binary())])
    edges = np.linspace(0, 2**32, ranges + 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                chunks = batch.column(0).to_numpy()
                for chunk in np.unique(chunks):
                    own = b"".join(batch.column(1).filter(pa.array(chunks == chunk)).to_pylist())
                    shingles, counts = np.unique(np.frombuffer(own, "<u4"), return_counts=True)
                    cut = np.searchsorted(shingles, edges)
                    counts = counts.astype("<u4")
                    for r in np.flatnonzero(np.diff(cut)):
                        part = slice(cut[r], cut[r + 1])
                        yield int(r), int(chunk), shingles[part].tobytes(), counts[part].tobytes()
        return arrow_batches(rows(), sent, lambda row: 2 * len(row[2]))

    def count(group: pa.Table) -> pa.Table:
        parts = [np.frombuffer(s, "<u4") for s in group.column("shingles").to_pylist()]
        counts = np.concatenate([np.frombuffer(s, "<u4") for s in group.column("counts").to_pylist()])
        _, at = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.minimum(np.bincount(at, counts), 2**32 - 1).astype("<u4")[at]
        rows, start = [], 0
        for chunk, own in zip(group.column("chunk").to_pylist(), parts):
            held = total[start:start + len(own)]
            start += len(own)
            if (held > 1).any():
                rows.append((chunk, own[held > 1].tobytes(), held[held > 1].tobytes()))
        return pa.Table.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(back)], schema=back)

    return (sketches.select("chunk", "prefix").mapInArrow(send, "range int, chunk long, shingles binary, counts binary")
            .groupBy("range").applyInArrow(count, "chunk long, shingles binary, counts binary"))


def _listed(sketches: DataFrame, frequent: DataFrame, lists: Callable) -> DataFrame:
    """(shingle, doc_id): the shingles under which documents meet that may have a partner.

    ``lists(prefix, n)`` gives (hashes, keys, matches needed) for each list of a document in which partners have so
    many entries in common. Documents meet under the keys.
    """
    schema = pa.schema([("shingle", pa.int64()), ("doc_id", pa.int64())])

    def choose(docs: pa.Table, known: pa.Table) -> pa.Table:
        joined = lambda c: np.frombuffer(b"".join(known.column(c).to_pylist()), "<u4")
        shingles, counts = joined("shingles"), joined("counts")
        order = np.lexsort([-counts.astype(np.int64), shingles])
        order = order[np.concatenate([[True], shingles[order][1:] != shingles[order][:-1]])[:len(order)]]
        shingles, counts = shingles[order], counts[order]
        out, names = [], []
        if len(shingles):
            for name, n, prefix in zip(*(docs.column(c).to_pylist() for c in ("doc_id", "n_shingles", "prefix"))):
                for own, keys, needed in lists(np.frombuffer(prefix, "<u4"), n):
                    at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
                    known_here = shingles[at] == own
                    at, keys = at[known_here], keys[known_here]
                    keep = len(at) - needed + 1
                    if keep > 0:
                        out.append(keys[np.lexsort([keys, counts[at]])[:keep]])
                        names.append(np.full(len(out[-1]), name))
        columns = [np.concatenate(c).astype(np.int64) if c else np.zeros(0, np.int64) for c in (out, names)]
        return pa.Table.from_arrays([pa.array(c) for c in columns], schema=schema)

    own = sketches.select("chunk", "doc_id", "n_shingles", "prefix")
    return own.groupBy("chunk").cogroup(frequent.groupBy("chunk")).applyInArrow(choose, "shingle long, doc_id long")


def _met(sets: DataFrame, firsts: DataFrame, ranges: int, lists: Callable) -> DataFrame:
    """(vertex, component): the documents that are connected by what they list. Of equal sets only the first takes part."""
    listed = _listed(sets, _frequent(sets, ranges), lists)
    listed = materialize(listed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "listed")
    hubs = materialize(listed.groupBy("shingle").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("top"))
                       .where("hub < top").drop("top"), "hubs")
    found = connected_components(listed.join(hubs, "shingle").where("doc_id <> hub").select("doc_id", "hub").distinct(), "hub", "doc_id")
    discard(listed, hubs)
    return found


def _split_large(near: DataFrame, sets: DataFrame, firsts: DataFrame, percent: int, most: int) -> DataFrame:
    """``near`` with each component of more than ``most`` shingles split into those that equal parts connect."""
    weight = near.groupBy("component").agg(F.sum("n_shingles").alias("w")).where(F.col("w") > most)
    large = materialize(weight, "large")
    total = large.agg(F.sum("w")).first()[0]
    if not total:
        return near

    def lists(prefix: np.ndarray, n: int):
        start = 0
        for c, parts, common in part_classes(n, percent):
            own = prefix[start:start + parts]
            start += parts
            yield own, (c << 56) + (np.arange(parts) << 32) + own, common

    inside = near.join(large, "component", "left_semi").select("doc_id")
    held = (sets.select("doc_id", "n_shingles", F.col("parts").alias("prefix")).join(inside, "doc_id", "left_semi")
            .withColumn("chunk", F.shiftright(F.monotonically_increasing_id(), 12)))
    held = materialize(held, "parts")
    split = _met(held, firsts, 1 + total // most, lists).withColumnRenamed("vertex", "doc_id")
    sized = split.join(near.select("doc_id", "n_shingles"), "doc_id").select("component", "doc_id", "n_shingles")
    found = materialize(near.join(large, "component", "left_anti").select("component", "doc_id", "n_shingles").union(sized), "near")
    discard(held)
    return found


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect, fewer than there are sets."""
    size = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    by_shingle = owner[np.argsort(shingle, kind="stable")]
    length = np.bincount(shingle)
    begin = np.cumsum(length) - length
    at = np.concatenate([[0], np.cumsum(size)])

    def partners(i: int) -> np.ndarray:
        own = shingle[at[i]:at[i + 1]]
        own = own[length[own] > 1]
        n = length[own]
        spots = np.arange(n.sum()) + np.repeat(begin[own] - np.cumsum(n) + n, n)
        common = np.bincount(by_shingle[spots], minlength=len(sets))
        return np.flatnonzero((100 * common >= percent * (size + size[i] - common)) & (common > 0))

    links, open_sets = [], np.ones(len(sets), bool)
    while open_sets.any():
        root = int(np.argmax(open_sets))
        open_sets[root] = False
        queue = [root]
        while queue and open_sets.any():
            left = np.flatnonzero(open_sets)
            if len(left) < len(queue):
                # The few that are left name their own partners, so all other sets are done.
                links += [(int(i), int(j)) for i in left for j in _few(partners(i), i, open_sets)]
                return links
            i = queue.pop()
            new = partners(i)
            new = new[open_sets[new]]
            open_sets[new] = False
            links += [(i, int(j)) for j in new]
            queue += new.tolist()
    return links


def _few(found: np.ndarray, own: int, open_sets: np.ndarray) -> np.ndarray:
    """One partner among the sets that are connected already, and all open ones."""
    found = found[found != own]
    return np.concatenate([found[~open_sets[found]][:1], found[open_sets[found] & (found > own)]])


def similar_groups(docs: DataFrame, words: int = 4, percent: int = 85, extra: int = 15, task_shingles: int = 1_000_000,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Two documents link when they share at least ``percent`` of all shingles that either has; ``component_id`` is
    the smallest id reachable by links. Texts without words, null ones too, link with nothing. Ids should be
    unique: rows that repeat an id count as one document. A row without an id has no component.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = materialize(_sketches(docs, words, percent, extra), "sketches")
    sets = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = materialize(sets.groupBy("a", "b", "n_shingles").agg(F.min("doc_id").alias("first")), "sets")
    size = (sketches.agg(F.sum("n_shingles")).first()[0] or 0) * (100 - percent + extra) // 100
    near = _met(sets, firsts, 1 + size // task_shingles, lambda prefix, n: [(prefix, prefix.astype(np.int64), matches_needed(n, percent, extra))])
    near = materialize(near.join(sets.select("doc_id", "n_shingles"), near["vertex"] == sets["doc_id"]).drop("vertex"), "near")
    near = _split_large(near, sets, firsts, percent, task_shingles)
    links = materialize(_compare(docs, near, words, percent, task_shingles), "links")
    groups = connected_components(links, "left", "right")
    named = materialize(firsts.join(groups, firsts["first"] == groups["vertex"], "left")
                        .select("a", "b", "n_shingles", F.coalesce("component", "first").alias("component_id")), "groups")
    # The prefixes and parts take much more room than what tells equal sets.
    brief = materialize(sketches.select("doc_id", "n_shingles", "a", "b"), "documents")
    discard(sketches, firsts)
    return (brief.join(named, ["a", "b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def _perhaps_in(docs: DataFrame, wanted: DataFrame, bits: int = 26) -> DataFrame:
    """``docs`` without most of those whose id isn't among the ``wanted``, so that their texts aren't shuffled.

    Hashes of the wanted ids are marked in bitmaps of ``2**bits`` bits in all, 8 MB, whatever the number of ids.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << bits))
    marks = (wanted.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_marks")))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_marks", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.expr("_byte >> _at & 1 = 1")
    return (docs.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(marks), "_bucket")
            .withColumns({"_byte": byte, "_at": (at % 8).cast("int")}).where(marked).select(*docs.columns))


def _compare(docs: DataFrame, near: DataFrame, words: int, percent: int, most: int) -> DataFrame:
    """Links between the documents of each component of ``near``.

    Small components share a task. One of more than ``most`` shingles is dealt into parts, and every two parts
    meet in a task.
    """
    weight = near.groupBy("component").agg(F.sum("n_shingles").alias("w"))
    total = weight.agg(F.sum("w")).first()[0] or 0
    parts = materialize(weight.select("component", F.ceil(F.col("w") / most).cast("int").alias("parts")), "parts")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(
        F.col("component").alias("c"), F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    shared = F.array(F.struct(F.pmod(F.xxhash64("component"), F.lit(1 + total // most)).alias("c"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    tasks = materialize(near.join(parts, "component").select("doc_id", F.when(F.col("parts") > 1, pairs).otherwise(shared).alias("tasks")), "tasks")
    schema = pa.schema([("doc_id", pa.int64()), ("tasks", pa.list_(pa.struct([("c", pa.int64()), ("i", pa.int32()), ("j", pa.int32())]))), ("set", pa.binary())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()

        def rows():
            for batch in batches:
                names, where = batch.column("doc_id").to_pylist(), batch.column("tasks").to_pylist()
                for at, texts in text_slices(batch.column("text")):
                    for row in zip(names[at:], where[at:], shingle_sets(texts, words)):
                        yield row[0], row[1], row[2].tobytes()
        return arrow_batches(rows(), schema, lambda row: len(row[2]) + 60)

    def linked(group: pa.Table) -> pa.Table:
        forget()
        names = group.column("doc_id").to_numpy()
        found = np.array(link_sets([np.frombuffer(s, np.uint64) for s in group.column("set").to_pylist()], percent), np.int64).reshape(-1, 2)
        return pa.table({"left": names[found[:, 0]], "right": names[found[:, 1]]})

    kind = "array<struct<c: long, i: int, j: int>>"
    # The table of tasks grows with the documents, so it is merged at any size and never broadcast.
    whole = _perhaps_in(docs.where("text IS NOT NULL"), tasks).join(tasks.hint("merge"), "doc_id").mapInArrow(hashed, f"doc_id long, tasks {kind}, set binary")
    dealt = whole.select("doc_id", "set", F.explode("tasks").alias("t")).select("doc_id", "set", "t.*")
    return dealt.groupBy("c", "i", "j").applyInArrow(linked, "left long, right long").where("left <> right")
