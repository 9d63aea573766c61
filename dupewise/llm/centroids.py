"""Clustering vectors around centroids, with most vectors kept in their cluster by bounds instead of distances.

Each vector knows an upper bound of the distance to its own centroid and a lower bound of the distance to every other
one. When centroids move, the lower bound has to give way, though seldom by a centroid's whole drift. All vectors of a
cluster lie in a ball around its old centroid. Seen from the middle of another centroid's path, that ball covers a
cone, and a vector comes closer to that centroid by at most the drift times the cosine of the angle between the path and
the cone. That is geometry in the plane of three points, done once for each pair of centroids. Only vectors whose bounds
cross are compared with all centroids.

Vectors and centroids are whole numbers, so distances are exact and every run gives the same clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.session import materialize

# Larger components count as this one. Squared distances then stay below 2^53, where doubles are exact.
LARGEST = 2**22


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, the most by which any other centroid's move can bring it closer to a vector of the cluster.

    ``radius`` is the largest distance of a cluster's vectors from its old centroid.
    """
    path = new - old
    drift = np.sqrt((path * path).sum(1))
    to_ball = old[:, None, :] - (old + new)[None, :, :] / 2
    far = np.sqrt((to_ball * to_ball).sum(2))
    outside = (far > radius[:, None]) & (drift > 0)
    cosine = np.where(outside, (to_ball * path).sum(2) / np.maximum(far * drift, 1e-300), 1)
    cone = np.arcsin(np.where(outside, radius[:, None] / np.maximum(far, 1e-300), 0))
    angle = np.where(outside, np.maximum(np.arccos(np.clip(cosine, -1, 1)) - cone, 0), 0)
    closer = drift * np.maximum(np.cos(angle), 0) * (1 + 1e-9)
    np.fill_diagonal(closer, 0)
    return closer.max(1)


def _squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points * points).sum(1)[:, None] - 2 * (points @ centroids.T) + (centroids * centroids).sum(1)


def _scan(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (the first of equals), the distance to it and to the next one."""
    squares = _squares(points, centroids)
    nearest = squares.argmin(1)
    rows = np.arange(len(points))
    own = squares[rows, nearest]
    squares[rows, nearest] = np.inf
    return nearest, np.sqrt(own), np.sqrt(squares.min(1))


def _points(batch: pa.RecordBatch) -> np.ndarray:
    lists = batch.column("point")
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


_STATE = ["vec_id", "point", "cluster", "upper", "lower"]


def _assign(rows: DataFrame, centroids: np.ndarray, moved: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """One pass over all vectors; ``moved`` is each centroid's drift and loosening since their bounds were right."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(batch)
            if moved is None:
                cluster, upper, lower = _scan(points, centroids)
            else:
                cluster, upper, lower = (batch.column(c).to_numpy().copy() for c in _STATE[2:])
                upper += moved[0][cluster]
                lower -= moved[1][cluster]
                crossing = lambda own: upper[own] * (1 + 1e-9) + 1e-6 >= lower[own]
                open_ = np.flatnonzero(crossing(slice(None)))
                upper[open_] = np.sqrt(((points[open_] - centroids[cluster[open_]]) ** 2).sum(1))
                open_ = open_[crossing(open_)]
                cluster[open_], upper[open_], lower[open_] = _scan(points[open_], centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("point"), pa.array(cluster.astype(np.int32)),
                                              pa.array(upper), pa.array(lower)], names=_STATE)

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(assigned, f"vec_id {kind}, point array<int>, cluster int, upper double, lower double")


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
                    vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` for every vector of ``size`` finite components.

    Components are multiplied by ``scale`` and rounded down. The first centroids are the vectors whose ids have the
    smallest SHA-256 with the seed. In each round vectors go to the nearest centroid, the first of equally near ones, and
    each centroid then becomes its vectors' mean, rounded down; one without vectors stays. ``distance`` is squared;
    inertias are its sums over the cluster and over all vectors, null beyond 63 bits. Rows without an id are clustered but begin no cluster;
    repeated rows count as often as they occur. Other vectors and extra columns are left out.
    """
    sound = (F.size("e") == size) & F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("e", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    kept = (vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("e"))
            .where(F.coalesce(sound, F.lit(False))).select("vec_id", whole.alias("point")))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id IS NOT NULL").orderBy(key, "point").limit(clusters).collect()
    centroids = np.array([r["point"] for r in first], np.float64).reshape(-1, size)
    if not len(first):
        centroids = np.zeros((1, size))

    state, moved = materialize(_assign(kept, centroids, None), "clusters"), None
    for _ in range(rounds):
        # One row for each centroid comes back.
        sums = [F.sum(F.col("point")[i]).alias(f"s{i}") for i in range(size)]
        stats = state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.max("upper").alias("radius"), *sums).collect()
        new, radius = centroids.copy(), np.zeros(len(centroids))
        for row in stats:
            new[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
            radius[row["cluster"]] = row["radius"]
        moved = (np.sqrt(((new - centroids) ** 2).sum(1)) * (1 + 1e-9), loosening(centroids, new, radius))
        centroids = new
        state = materialize(_assign(state, centroids, moved), "clusters")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster")
            apart = _points(batch) - centroids[cluster.to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), cluster, pa.array((apart * apart).sum(1).astype(np.int64))],
                                             names=["vec_id", "cluster", "distance"])

    kind = state.schema["vec_id"].dataType.simpleString()
    found = materialize(state.mapInArrow(measured, f"vec_id {kind}, cluster int, distance long"), "distances")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("s")).collect()
    as_long = lambda n: int(n) if n < 2**63 else None
    known = [(r["cluster"], as_long(r["s"]), as_long(sum(x["s"] for x in sums)), [int(x) for x in centroids[r["cluster"]]])
             for r in sums]
    # As many rows as there are clusters.
    table = vectors.sparkSession.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return found.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
