"""Which catalog rows take part in duplicate detection and the storage reports.

Re-importing a root repeats its paths under a new library id. Counting both copies would give one physical
file two ranks, and the plan could then flag the copy it keeps. So every job first reduces the catalog to
one row per ``full_path``: the row of the newest import (greatest ``library_id``, then greatest ``id``).

The reduction is one aggregation on ``full_path`` taking ``max(struct(library_id, id, ...))``: Spark combines
map-side, so a path is shuffled once and no join back is needed. A path occurs at most once per import,
so no group is larger than the number of libraries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _in_scope(df: DataFrame, library_ids: Iterable[int] | None) -> DataFrame:
    if library_ids is None:
        return df
    ids = [int(i) for i in library_ids]
    return df.filter(F.col("library_id").isin(ids))


def has_hash() -> Column:
    return F.col("hash_value").isNotNull() & (F.col("hash_value") != F.lit(""))


def file_rows(entries: DataFrame, library_ids: Iterable[int] | None = None) -> DataFrame:
    """Files, not directories."""
    return _in_scope(entries, library_ids).filter(F.col("is_dir") == 0)


def hashed_files(entries: DataFrame, library_ids: Iterable[int] | None = None) -> DataFrame:
    """Files with a non-empty recorded hash; the size may still be NULL."""
    return file_rows(entries, library_ids).filter(has_hash())


def newest_per_path(df: DataFrame) -> DataFrame:
    """One row per ``full_path``: the one with the greatest ``library_id``, then the greatest ``id``."""
    rest = [c for c in df.columns if c not in ("full_path", "library_id", "id")]
    best = F.max(F.struct("library_id", "id", *rest)).alias("_best")
    reduced = df.groupBy("full_path").agg(best)
    return reduced.select(*[F.col("full_path") if c == "full_path" else F.col(f"_best.{c}").alias(c)
                            for c in df.columns])


def current_files(entries: DataFrame, library_ids: Iterable[int] | None = None) -> DataFrame:
    """Files reduced to one row per path (newest import wins)."""
    return newest_per_path(file_rows(entries, library_ids))


def duplicate_candidates(entries: DataFrame, library_ids: Iterable[int] | None = None) -> DataFrame:
    """Hashed, sized files reduced to one row per path: the rows that can be duplicates."""
    rows = hashed_files(entries, library_ids).filter(F.col("size_bytes").isNotNull())
    return newest_per_path(rows)


def path_catalog(entries: DataFrame) -> DataFrame:
    """One row per distinct file path: the newest import's entry and library, and how often it repeats."""
    files = file_rows(entries)
    return (files.groupBy("full_path")
            .agg(F.max(F.struct("library_id", "id")).alias("_best"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("library_id").alias("n_libraries"))
            .select("full_path", F.col("_best.id").alias("entry_id"), F.col("_best.library_id").alias("library_id"),
                    "n_rows", "n_libraries"))
