"""Near copies among vectors by sorted projection passes.

In every pass each vector gets a string of random bits: on which side of so many random planes it lies. Close
vectors agree in most bits, so in the order of these strings they stand near one another. Each vector is compared
with a window of neighbours and with all others that agree in the first bits, however many they are. Further passes
with other planes find what one pass misses.

A pair that agrees in the first bits is counted in the first pass where it does, so links are counted within the
tasks and no pair leaves them; only pairs that a window alone finds are listed and made distinct.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.operators.components import connected_components
from dupewise.session import materialize

_FOUND = pa.schema([("left", pa.int64()), ("right", pa.int64()), ("n", pa.int64())])


def bit_strings(vectors: np.ndarray, passes: int, bits: int, seed: int) -> np.ndarray:
    """For each vector and pass, the sides of ``bits`` random planes as a number, first plane highest."""
    size = vectors.shape[1]
    planes = np.random.default_rng([seed, size]).standard_normal((size, passes * bits))
    sides = (vectors @ planes > 0).reshape(len(vectors), passes, bits)
    return sides @ (1 << np.arange(bits - 1, -1, -1, dtype=np.int64))


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest member connected to each of ``n`` members by the pairs (i, j)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(unit: pa.Table, least: float, window: int) -> pa.Table:
    """Links within one unit of a pass, whose rows are put in the order of their bit strings.

    Rows (left, right, n): n links of ``left``, which is connected to ``right``; or, with n = 0, one listed pair.
    """
    unit = unit.sort_by([("key", "ascending"), ("vec_id", "ascending")])
    ids, copies, side, run = (unit.column(c).to_numpy() for c in ("vec_id", "copies", "side", "run"))
    joined = lambda c, kind: np.frombuffer(b"".join(unit.column(c).to_pylist()), kind).reshape(len(ids), -1)
    heads, vectors, turn = joined("heads", "<i4"), joined("vector", "<f8"), unit.column("pass")[0].as_py()
    stop, left, right = np.searchsorted(run, run, side="right"), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a in range(0, len(ids), 512):
        b = min(len(ids), a + 512)
        i, j = np.nonzero(vectors[a:b] @ vectors[a:max(int(stop[b - 1]), b + window)].T >= least)
        near = (i < j) & ((run[i + a] == run[j + a]) | (j - i <= window))
        left.append(i[near] + a)
        right.append(j[near] + a)
    i, j = np.concatenate(left), np.concatenate(right)
    if side[0] >= 0:  # two parts of a run: each was compared in itself elsewhere
        apart = side[i] != side[j]
        i, j = i[apart], j[apart]
    same = heads[i] == heads[j]
    counted, listed = (run[i] == run[j]) & ~same[:, :turn].any(1), ~same.any(1)
    pair = np.sort(np.stack([ids[i[listed]], ids[j[listed]]]), 0)
    i, j = i[counted], j[counted]
    n = (np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))).astype(np.int64)
    root, own = _roots(len(ids), i, j), np.flatnonzero(n)
    columns = zip((ids[own], ids[root[own]], n[own]), (*pair, np.zeros(pair.shape[1], np.int64)))
    return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in columns], schema=_FOUND)


def link_vectors(vectors: DataFrame, least: float = 0.93, passes: int = 20, head: int = 10, tail: int = 14,
                 window: int = 16, task_rows: int = 1024, seed: int = 5, vec_id: str = "vec_id",
                 embedding: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id`` for every row.

    Vectors of equal, known labels and equal length link at a cosine of ``least`` or more. With these defaults a
    pair at 0.93 is missed once in 700 times, one at 0.98 once in a million. More than ``task_rows`` vectors
    that agree in the first ``head`` bits are dealt into parts that meet two by two. Vectors that are null, zero or
    hold null or non-finite components link with nothing. Equal vectors are compared once; rows that repeat an id
    count as copies. A row without an id has no links and no component.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"),
                          F.col(embedding).cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(sound & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    # Written first, so that the join can split a vector that many rows share.
    firsts = materialize(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "vectors")

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes = np.diff(lists.offsets.to_numpy())
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                for part in np.array_split(own, max(1, len(own) // 500)):
                    v = lists.take(pa.array(part)).flatten().to_numpy(zero_copy_only=False).reshape(len(part), size)
                    v = v / np.abs(v).max(1, keepdims=True)  # else squares of huge components overflow
                    v = v / np.sqrt((v * v).sum(1, keepdims=True))
                    keys = bit_strings(v, passes, head + tail, seed)
                    heads = (keys >> tail).astype("<i4")
                    again = np.repeat(np.arange(len(part)), passes)
                    packed = lambda a: pa.array([r.tobytes() for r in a], pa.binary()).take(pa.array(again))
                    chosen = batch.select(["first", "label", "copies"]).take(pa.array(part[again]))
                    yield pa.RecordBatch.from_arrays(
                        [*chosen.columns, pa.array(np.full(len(again), size, np.int32)), pa.array(np.tile(np.arange(passes, dtype=np.int32), len(part))),
                         pa.array(keys.ravel()), packed(heads), packed(v.astype("<f8"))],
                        names=["vec_id", "label", "copies", "size", "pass", "key", "heads", "vector"])

    kind = firsts.schema["label"].dataType.simpleString()
    keyed = (firsts.mapInArrow(turned, f"vec_id long, label {kind}, copies long, size int, pass int, key long, heads binary, vector binary")
             .withColumn("run", F.shiftright("key", tail)))
    run = ["label", "size", "pass", "run"]
    large = materialize(keyed.groupBy(*run).count().where(F.col("count") > task_rows)
                        .select(*run, F.ceil(F.col("count") / task_rows).cast("int").alias("parts")), "runs")
    # A run is compared whole, in a unit with 63 others at most; a large one in units of its own, two parts in each.
    own, alone = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"), F.lit(-1)
    whole = F.struct((-1 - F.shiftright("run", 6)).alias("area"), alone.alias("i"), alone.alias("j"), alone.alias("side"))
    parts = F.transform(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1), lambda j: F.struct(
        F.col("run").alias("area"), F.least(own, j).alias("i"), F.greatest(own, j).alias("j"), F.when(own == j, alone).otherwise(own).alias("side")))
    dealt = keyed.join(large, run, "left").withColumn("t", F.explode(F.when(F.col("parts").isNull(), F.array(whole)).otherwise(parts)))
    units = dealt.select(*keyed.columns, "t.*").groupBy("label", "size", "pass", "area", "i", "j")
    found = materialize(units.applyInArrow(lambda unit: _compare(unit, least, window), "left long, right long, n long"), "found")

    listed = found.where("n = 0").select("left", "right").distinct()
    copies = firsts.select(F.col("first").alias("right"), "copies")
    ways = listed.union(listed.select("right", "left")).toDF("left", "right").join(copies, "right")
    counts = (found.where("n > 0").select("left", "n").union(ways.select("left", "copies"))
              .groupBy(F.col("left").alias("first")).agg(F.sum("n").alias("n")))
    groups = connected_components(found.where("left <> right").select("left", "right").distinct(), "left", "right")
    known = materialize(firsts.join(counts, "first", "left").join(groups.withColumnRenamed("vertex", "first"), "first", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")), "linked")
    return (rows.join(known, ["label", "embedding"], "left")
            .select("vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id")))
