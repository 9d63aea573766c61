"""Duplicate detection and ranking.

Identical files share ``(size_bytes, hash_value)``. Detection counts each pair with a partial aggregation and
keeps the rows of pairs seen twice with a semi-join: a hot pair costs one combined counter per map task,
and the counted keys are written before the join, since adaptive execution can split a hot partition (or
broadcast the keys when they are few) only if no aggregation stands between shuffle and join. Ranking and the plan then group by ``hash_value`` alone, so a content recorded with two sizes is
one ranking group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.functions.paths import folder_path
from dupewise.operators.candidates import duplicate_candidates
from dupewise.session import materialize
from dupewise.operators.ranking import RANK_ORDER, add_rank_columns, number_rows

PAIR = ["size_bytes", "hash_value"]


def duplicate_keys(candidates: DataFrame, min_copies: int = 2) -> DataFrame:
    """(size_bytes, hash_value) pairs held by at least ``min_copies`` rows, with ``n_files``."""
    return (candidates.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_files"))
            .filter(F.col("n_files") >= min_copies))


def keep_duplicated(candidates: DataFrame, keys: Sequence[str] = PAIR, min_copies: int = 2) -> DataFrame:
    """Rows whose key occurs on at least ``min_copies`` rows."""
    counted = candidates.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_copies)
    return candidates.join(materialize(counted.select(*keys), "keys"), list(keys), "left_semi")


def duplicate_entries(entries: DataFrame, library_ids: Iterable[int] | None = None,
                      min_size: int = 0) -> DataFrame:
    """Candidate rows (one per path, newest import) whose size and hash are shared with another candidate."""
    cands = duplicate_candidates(entries, library_ids)
    if min_size:
        cands = cands.filter(F.col("size_bytes") >= min_size)
    return keep_duplicated(cands)


def with_folder_path(entries: DataFrame, library: DataFrame, sep: str = "/") -> DataFrame:
    """Attach the absolute ``folder_path``; rows of unknown libraries drop out (inner join).

    ``library`` has one row per import; its size is checked by the planner, which broadcasts it.
    """
    roots = library.select(F.col("id").alias("_lib_id"), F.col("root_path").alias("_root"))
    joined = entries.join(roots, entries["library_id"] == roots["_lib_id"])
    return joined.withColumn("folder_path", folder_path("_root", "parent_path", sep)).drop("_lib_id", "_root")


def duplicates_with_folders(entries: DataFrame, library: DataFrame, library_ids: Iterable[int] | None = None,
                            sep: str = "/") -> DataFrame:
    return with_folder_path(duplicate_entries(entries, library_ids), library, sep)


def dup_check(entries: DataFrame, library: DataFrame, library_ids: Iterable[int] | None = None,
              sep: str = "/") -> DataFrame:
    """The four-column duplicate report. Sort it (hash_value, filename) only when exporting."""
    d = duplicates_with_folders(entries, library, library_ids, sep)
    return d.select(F.col("name").alias("filename"), "folder_path", "size_bytes", "hash_value")


RANKED_COLUMNS = ["entry_id", "library_id", "filename", "folder_path", "full_path", "size_bytes", "hash_value",
                  "pref_rank", "depth", "path_len", "rn"]


def rank_duplicates(entries: DataFrame, library: DataFrame, rules: DataFrame,
                    library_ids: Iterable[int] | None = None, sep: str = "/",
                    with_group_totals: bool = False) -> DataFrame:
    """Duplicates with pref_rank, depth, path_len and rn; rn = 1 is the copy to keep.

    ``with_group_totals`` adds ``group_size`` and ``total_bytes`` per hash, computed during the
    numbering itself, so a plan built from a fresh ranking needs no further aggregation.
    """
    d = duplicates_with_folders(entries, library, library_ids, sep)
    d = d.select(F.col("id").alias("entry_id"), "library_id", F.col("name").alias("filename"), "folder_path",
                 "full_path", "size_bytes", "hash_value")
    d = add_rank_columns(d, rules, sep)
    totals = {"group_size": "*", "total_bytes": "size_bytes"} if with_group_totals else None
    ranked = number_rows(d, ["hash_value"], [*RANK_ORDER, "entry_id"], group_totals=totals)
    extra = ["group_size", "total_bytes"] if with_group_totals else []
    return ranked.withColumn("rn", F.col("rn").cast("int")).select(*RANKED_COLUMNS, *extra)


def rank_report(report: DataFrame, rules: DataFrame, sep: str = "/") -> DataFrame:
    """Rank a four-column report that carries no entry identity; remaining ties fall back to all columns."""
    d = add_rank_columns(report, rules, sep)
    ranked = number_rows(d, ["hash_value"], [*RANK_ORDER, "size_bytes"])
    return ranked.select("filename", "folder_path", "size_bytes", "hash_value", "pref_rank", "depth",
                         "path_len", F.col("rn").cast("int").alias("rn"))


def relink_entries(report: DataFrame, entries: DataFrame, sep: str = "/") -> DataFrame:
    """Recover entry identity for report rows by matching folder + sep + filename, size and hash.

    Among several matching entries the newest import (greatest library_id, then id) is kept.
    """
    r = report.withColumn("_full", F.concat("folder_path", F.lit(sep), "filename"))
    e = entries.filter(F.col("is_dir") == 0).select(
        F.col("full_path").alias("_full"), F.col("size_bytes").alias("_size"), F.col("hash_value").alias("_hash"),
        "library_id", "id")
    best = (e.groupBy("_full", "_size", "_hash").agg(F.max(F.struct("library_id", "id")).alias("_best")))
    joined = r.join(best, (r["_full"] == best["_full"]) & (r["size_bytes"] == best["_size"])
                    & (r["hash_value"] == best["_hash"]))
    return joined.select(F.col("_best.id").alias("entry_id"), F.col("_best.library_id").alias("library_id"),
                         "filename", "folder_path", r["_full"].alias("full_path"), "size_bytes", "hash_value")


def top_duplicate_groups(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hashes with most report rows; ties by hash ascending. Planned as a top-k, not a full sort."""
    counts = report.groupBy("hash_value").agg(F.count(F.lit(1)).alias("dup_count"))
    return counts.orderBy(F.col("dup_count").desc(), F.col("hash_value").asc()).limit(k)


def duplicate_archives(entries: DataFrame) -> DataFrame:
    """Archive files stored in several places with the same size and hash."""
    arch = duplicate_candidates(entries).filter(F.col("is_archive") == 1)
    counted = arch.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_copies")).filter(F.col("n_copies") >= 2)
    return (arch.join(materialize(counted, "keys"), PAIR)
            .select("id", "library_id", "full_path", "size_bytes", "hash_value", "n_copies"))


def stale_hash_groups(entries: DataFrame) -> DataFrame:
    """Hashes recorded with several sizes: files changed or truncated after hashing."""
    c = duplicate_candidates(entries)
    g = c.groupBy("hash_value").agg(F.count_distinct("size_bytes").alias("n_sizes"),
                                    F.count(F.lit(1)).alias("n_files"),
                                    F.min("size_bytes").alias("min_size"), F.max("size_bytes").alias("max_size"))
    return g.filter(F.col("n_sizes") >= 2).select("hash_value", "n_sizes", "n_files", "min_size", "max_size")


def same_name_different_content(entries: DataFrame) -> DataFrame:
    """File names (lower-cased) seen with several distinct contents: re-encoded or edited copies."""
    c = duplicate_candidates(entries).withColumn("name_lower", F.lower("name"))
    g = c.groupBy("name_lower").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_distinct("size_bytes", "hash_value").alias("n_contents"),
        F.count_distinct("library_id", "parent_path").alias("n_folders"))
    return g.filter(F.col("n_contents") >= 2)
