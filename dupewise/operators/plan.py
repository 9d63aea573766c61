"""The guarded deletion plan and the reports over it.

A plan row is a ranked duplicate. Per content hash the plan knows the group size, its bytes and whether
exactly one copy has rank 1; only then are the other copies flagged. A fresh ranking always has one keeper,
but the plan accepts any ranked frame, so an edited ranking ends in ``ERROR_NO_KEEP`` or
``ERROR_MULTI_KEEP`` and flags nothing.

For a fresh ranking the group figures come out of the numbering itself (no further pass). For any other
ranked frame they are a partial aggregation on ``hash_value`` joined back on it; a hot hash is one row
on the small side, and adaptive execution splits the matching partition of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUTO_REASON = "auto: rn>1, single keep per hash"
OK, NO_KEEP, MULTI_KEEP = "OK", "ERROR_NO_KEEP", "ERROR_MULTI_KEEP"

PLAN_COLUMNS = ["id", "hash_value", "library_id", "entry_id", "full_path", "rn", "size_bytes", "is_keep",
                "delete_flag", "verify_flag", "reason", "safety_status", "group_size", "group_has_rn1",
                "group_multi_rn1", "group_bytes_total", "bytes_to_free", "created_at", "deleted_at", "error_msg"]


def group_stats(ranked: DataFrame) -> DataFrame:
    """Per hash: group_size, total_bytes, has_rn1 (some rn = 1), multi_rn1 (several)."""
    keepers = F.sum(F.when(F.col("rn") == 1, 1).otherwise(0))
    return (ranked.groupBy("hash_value")
            .agg(F.count(F.lit(1)).alias("group_size"), F.sum("size_bytes").alias("total_bytes"),
                 keepers.alias("_keepers"))
            .select("hash_value", "group_size", "total_bytes",
                    (F.col("_keepers") >= 1).cast("int").alias("has_rn1"),
                    (F.col("_keepers") > 1).cast("int").alias("multi_rn1")))


def fresh_ranking_stats(ranked: DataFrame) -> DataFrame:
    """Group figures of a ranking that carries ``group_size`` and ``total_bytes`` from its numbering.

    A fresh numbering gives every group exactly one row with rn = 1, so has_rn1 is 1 and multi_rn1 is 0
    without looking at the rows again.
    """
    return ranked.withColumns({"has_rn1": F.lit(1), "multi_rn1": F.lit(0)})


def build_delete_plan(ranked: DataFrame, created_at: str) -> DataFrame:
    """The plan: every ranked row, keepers included, with flags, status and group figures.

    ``created_at`` is the run clock as text (for example '2026-12-31 00:00:00'); it is a parameter so a
    plan can be rebuilt reproducibly. A rebuild starts with no approvals. Any ranked frame is accepted:
    group figures are aggregated from its rows, so an edited ranking ends in an error status. A fresh
    ranking that already carries ``group_size`` and ``total_bytes`` skips that aggregation.
    """
    if {"group_size", "total_bytes"} <= set(ranked.columns):
        p = fresh_ranking_stats(ranked)
    else:
        p = ranked.join(group_stats(ranked), "hash_value")
    safe = (F.col("has_rn1") == 1) & (F.col("multi_rn1") == 0)
    flagged = (F.col("rn") > 1) & safe
    status = (F.when(F.col("has_rn1") == 0, F.lit(NO_KEEP))
              .when(F.col("multi_rn1") == 1, F.lit(MULTI_KEEP)).otherwise(F.lit(OK)))
    null_text = F.lit(None).cast("string")
    return p.select(
        F.col("entry_id").alias("id"), "hash_value", "library_id", "entry_id", "full_path",
        F.col("rn").cast("int").alias("rn"), "size_bytes",
        (F.col("rn") == 1).cast("int").alias("is_keep"),
        flagged.cast("int").alias("delete_flag"),
        F.lit(0).alias("verify_flag"),
        F.lit(AUTO_REASON).alias("reason"),
        status.alias("safety_status"),
        "group_size",
        F.col("has_rn1").alias("group_has_rn1"),
        F.col("multi_rn1").alias("group_multi_rn1"),
        F.col("total_bytes").alias("group_bytes_total"),
        F.when(flagged, F.col("size_bytes")).otherwise(F.lit(0)).cast("bigint").alias("bytes_to_free"),
        F.lit(created_at).alias("created_at"),
        null_text.alias("deleted_at"), null_text.alias("error_msg"))


def flagged_ok(plan: DataFrame) -> DataFrame:
    return plan.filter((F.col("delete_flag") == 1) & (F.col("safety_status") == OK))


REVIEW_COLUMNS = ["id", "hash_value", "library_id", "full_path", "size_bytes", "group_size", "is_keep",
                  "delete_flag", "verify_flag", "safety_status", "rn"]


def review_plan(plan: DataFrame, ordered: bool = True) -> DataFrame:
    """Flagged, guarded rows for a person to review, ordered by group."""
    rows = flagged_ok(plan).select(*REVIEW_COLUMNS)
    if ordered:
        rows = rows.orderBy("hash_value", F.col("group_size").desc(), "full_path")
    return rows


def confirm_totals(plan: DataFrame) -> DataFrame:
    """Files approved for deletion and the bytes they free; bytes NULL when there are none."""
    approved = flagged_ok(plan).filter(F.col("verify_flag") == 1)
    return approved.agg(F.count(F.lit(1)).alias("files_marked_for_delete"),
                        F.sum("bytes_to_free").alias("bytes_to_free"))


def kept_and_flagged_paths(plan: DataFrame) -> DataFrame:
    """Paths that are both kept and flagged; must be empty for a plan to be safe."""
    kept = plan.filter(F.col("is_keep") == 1).select("full_path")
    flagged = plan.filter(F.col("delete_flag") == 1).select("full_path")
    return kept.join(flagged, "full_path", "left_semi").distinct()


def library_rows(plan: DataFrame, library: DataFrame, root_path: str) -> DataFrame:
    """Plan rows of every library imported from exactly ``root_path``."""
    ids = library.filter(F.col("root_path") == F.lit(root_path)).select(F.col("id").alias("library_id"))
    return plan.join(ids, "library_id", "left_semi")


def largest_reclaimable_groups(plan: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` groups whose flagged copies free the most bytes, with the kept copy's path."""
    keeper = F.min(F.when(F.col("is_keep") == 1, F.col("full_path")))
    g = (plan.groupBy("hash_value")
         .agg(F.count(F.lit(1)).alias("group_size"), F.sum("bytes_to_free").alias("freed"),
              keeper.alias("keeper_path"))
         .filter(F.col("freed") > 0))
    return g.orderBy(F.col("freed").desc(), F.col("hash_value").asc()).limit(k)
