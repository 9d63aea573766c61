"""Approximate statistics with stated error bounds.

* Heavy contents use Misra-Gries summaries (Misra and Gries 1982): each partition keeps at most ``k``
  counters, losing at most n_p / (k + 1) per counter; the summaries are merged by adding counters, so each
  estimate is at most N / (k + 1) below the truth. No per-hash table of the whole catalog is built.
* Distinct contents use ``approx_count_distinct`` (HyperLogLog++).
* Quantiles use ``percentile_approx`` with accuracy 10,000: rank error at most 1e-4.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.operators.candidates import duplicate_candidates, has_hash
from dupewise.session import ship_package


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, int] = {}
        for pdf in batches:
            for value, n in pdf["hash_value"].value_counts().items():
                counts[value] = counts.get(value, 0) + int(n)
            if len(counts) > 4 * k:
                counts = _reduce(counts, k)
        counts = _reduce(counts, k)
        yield pd.DataFrame({"hash_value": list(counts.keys()), "estimate": list(counts.values())},
                           columns=["hash_value", "estimate"]).astype({"estimate": "int64"})
    return summarize


def _reduce(counts: dict[str, int], k: int) -> dict[str, int]:
    """Keep at most k counters, lowering all by the (k+1)-th largest (the Misra-Gries step)."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {v: n - cut for v, n in counts.items() if n - cut > 0}


def heavy_hashes(entries: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Hashes held by at least ``share`` of hashed file rows, counts within ``error`` of the row count.

    A hash is reported when its estimate reaches three quarters of the share, so every hash at the share
    appears and none below half of it does.
    """
    ship_package(entries.sparkSession)
    rows = entries.filter((F.col("is_dir") == 0) & has_hash()).select("hash_value")
    k = int(2 / error)
    n_rows = rows.count()
    summaries = rows.mapInPandas(_misra_gries(k), "hash_value string, estimate long")
    merged = summaries.groupBy("hash_value").agg(F.sum("estimate").alias("approx_count"))
    return merged.filter(F.col("approx_count") >= 0.75 * share * n_rows).select(
        "hash_value", F.col("approx_count").cast("bigint").alias("approx_count"))


def distinct_contents_per_library(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    c = duplicate_candidates(entries)
    return c.groupBy("library_id").agg(
        F.approx_count_distinct(F.xxhash64("size_bytes", "hash_value"), rsd).cast("double").alias("approx_contents"))


def size_quantiles(entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    f = entries.filter((F.col("is_dir") == 0) & F.col("size_bytes").isNotNull()).withColumn("ext", F.lower("ext"))
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy)
    g = f.groupBy("ext").agg(F.count(F.lit(1)).alias("n_files"), q.alias("q"))
    return g.select("ext", "n_files", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))
