"""Outcomes reported by an external deleter, applied to the plan and audited.

Each entry's outcome is its latest attempt (then latest report, then greatest status), chosen with one
``max(struct(...))`` aggregation per entry, so late and repeated reports change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.functions.values import timestamp_to_text
from dupewise.operators.approvals import latest_decisions
from dupewise.operators.plan import OK
from dupewise.session import materialize

GONE = ["deleted", "missing"]


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    best = F.max(F.struct("attempted_at", "reported_at", "status", "error_msg")).alias("o")
    return outcomes.groupBy("entry_id").agg(best).select(
        "entry_id", F.col("o.status").alias("last_status"), F.col("o.attempted_at").alias("attempted_at"),
        F.col("o.error_msg").alias("outcome_error"))


def audit_columns(latest: DataFrame) -> DataFrame:
    """deleted_at and error_msg as the plan records them."""
    status = F.col("last_status")
    deleted_at = F.when(status == "deleted", timestamp_to_text("attempted_at"))
    error = (F.when(status == "failed", F.col("outcome_error"))
             .when(status.isin("missing", "skipped"), status))
    return latest.select("entry_id", "last_status", deleted_at.alias("deleted_at"), error.alias("error_msg"))


def record_outcomes(plan: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The plan with its audit columns filled from each entry's latest outcome."""
    audit = audit_columns(latest_outcomes(outcomes))
    p = plan.drop("deleted_at", "error_msg").join(audit, "entry_id", "left")
    return p


def deletion_audit(plan: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per library: planned, deleted, failed, unplanned deletions and bytes actually freed."""
    p = plan.join(latest_outcomes(outcomes).select("entry_id", "last_status"), "entry_id", "left")
    deleted = F.col("last_status") == "deleted"
    return p.groupBy("library_id").agg(
        F.count_if(F.col("delete_flag") == 1).alias("planned"),
        F.count_if(deleted).alias("deleted"),
        F.count_if(F.col("last_status") == "failed").alias("failed"),
        F.count_if(deleted & (F.col("delete_flag") == 0)).alias("unplanned"),
        F.coalesce(F.sum(F.when(deleted, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes_freed"))


def unsafe_deletions(plan: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Groups whose kept copy is gone or that have no copy left."""
    p = plan.join(latest_outcomes(outcomes).select("entry_id", "last_status"), "entry_id", "left")
    gone = F.coalesce(F.col("last_status").isin(GONE), F.lit(False))
    g = p.groupBy("hash_value").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max((gone & (F.col("is_keep") == 1)).cast("int")).alias("_kg"),
        F.count_if(~gone).alias("copies_left"))
    g = g.select("hash_value", "group_size", (F.col("_kg") == 1).alias("keeper_gone"), "copies_left")
    return g.filter(F.col("keeper_gone") | (F.col("copies_left") == 0))


def release_deletions(plan: DataFrame, approvals: DataFrame, outcomes: DataFrame, changes: DataFrame) -> DataFrame:
    """Approved deletions with the kept copy of each and what holds it back; ``held`` is NULL for released ones.

    A reviewer's decision counts before the batch rules. ``changes`` is the comparison of later scans with the catalog
    (``library_id, full_path, status``). A file is released only when it and its kept copy are both still there unchanged.
    """
    gone = latest_outcomes(outcomes).filter(F.col("last_status").isin(GONE)).select("entry_id", F.lit(True).alias("_gone"))
    changed = changes.filter(F.col("status") != "unchanged").select("library_id", "full_path", F.lit(True).alias("_changed"))
    decided = latest_decisions(approvals).select("entry_id", "decision")
    rows = plan.join(gone, "entry_id", "left").join(changed, ["library_id", "full_path"], "left").join(decided, "entry_id", "left")
    rows = materialize(rows.select("entry_id", "full_path", "size_bytes", "hash_value", "is_keep", "delete_flag", "safety_status",
                                   "verify_flag", "decision", "_gone", "_changed"), "states")
    keepers = rows.filter("is_keep = 1").select("hash_value", F.col("full_path").alias("kept_path"), F.col("_gone").alias("_keeper_gone"),
                                                F.col("_changed").alias("_keeper_changed"))
    approved = (F.col("delete_flag") == 1) & (F.col("safety_status") == OK) & (
        (F.col("decision") == "approve") | (F.col("decision").isNull() & (F.col("verify_flag") == 1)))
    held = (F.when(F.col("_gone"), "already gone").when(F.col("_keeper_gone"), "keeper gone")
            .when(F.col("_changed"), "file changed").when(F.col("_keeper_changed"), "keeper changed"))
    return rows.filter(approved).join(keepers, "hash_value", "left").select("entry_id", "full_path", "size_bytes", "kept_path", held.alias("held"))
