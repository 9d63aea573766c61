"""Approval rules over the deletion plan.

Every rule touches only rows that are flagged, guarded (``OK``) and not yet verified; it sets
``verify_flag = 1`` and appends a label to ``reason``. The match is computed once and both columns are set
in one ``withColumns``, so the new flag cannot hide the match from ``reason``. Because verified rows are
never touched again, applying a rule twice changes nothing and, in a sequence, the first match wins.

Library lookups are joins on the small ``library`` table; the "keeper in a trusted library" rule is a join
on the set of trusted hashes rather than a window over each hash group, which would gather a hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupewise.functions.paths import starts_with_ascii_ci
from dupewise.operators.plan import OK
from dupewise.session import materialize

LABEL_GROUP_SIZE = "; auto-verified: group_size=2, AA library"
LABEL_FOLDER = "; auto-verified: AA\\temp"
LABEL_KEEPER = "; auto-verified: duplicate of cleaned"


def eligible() -> Column:
    return ((F.col("delete_flag") == 1) & (F.col("safety_status") == F.lit(OK)) & (F.col("verify_flag") == 0))


def approve_where(plan: DataFrame, match: Column, label: str) -> DataFrame:
    """Verify eligible rows where ``match`` holds and append ``label`` to their reason."""
    hit = eligible() & F.coalesce(match, F.lit(False))
    return plan.withColumns({
        "verify_flag": F.when(hit, F.lit(1)).otherwise(F.col("verify_flag")).cast("int"),
        "reason": F.when(hit, F.concat(F.col("reason"), F.lit(label))).otherwise(F.col("reason")),
    })


def _library_ids(library: DataFrame, root_path: str) -> DataFrame:
    return library.filter(F.col("root_path") == F.lit(root_path)).select(F.col("id").alias("library_id")).distinct()


def _mark(plan: DataFrame, keys: DataFrame, on: str, flag: str) -> DataFrame:
    return plan.join(keys.withColumn(flag, F.lit(True)), on, "left")


def verify_by_group_size(plan: DataFrame, library: DataFrame, root_path: str, group_size: int = 2,
                         label: str = LABEL_GROUP_SIZE) -> DataFrame:
    """Approve rows of the libraries imported from ``root_path`` whose group has exactly ``group_size`` rows."""
    cols = plan.columns
    p = _mark(plan, _library_ids(library, root_path), "library_id", "_in_lib")
    match = F.col("_in_lib") & (F.col("group_size") == group_size)
    return approve_where(p, match, label).select(*cols)


def verify_by_folder(plan: DataFrame, library: DataFrame, root_path: str, prefix: str,
                     label: str = LABEL_FOLDER) -> DataFrame:
    """Approve rows of those libraries whose path starts with ``prefix`` (ASCII case folded, '_' literal)."""
    cols = plan.columns
    p = _mark(plan, _library_ids(library, root_path), "library_id", "_in_lib")
    match = F.col("_in_lib") & starts_with_ascii_ci("full_path", prefix)
    return approve_where(p, match, label).select(*cols)


def trusted_hashes(plan: DataFrame, library: DataFrame, trusted_root: str) -> DataFrame:
    """Hashes whose kept copy lies in a library imported from ``trusted_root``."""
    keepers = plan.filter(F.col("is_keep") == 1).join(_library_ids(library, trusted_root), "library_id", "left_semi")
    return keepers.select("hash_value").distinct()


def verify_by_keeper(plan: DataFrame, library: DataFrame, trusted_root: str,
                     label: str = LABEL_KEEPER) -> DataFrame:
    """Approve rows, in any library, whose group keeps its copy in a trusted library."""
    cols = plan.columns
    # Written first, so that the join can split a content that very many files share.
    trusted = materialize(trusted_hashes(plan, library, trusted_root), "trusted")
    p = _mark(plan, trusted, "hash_value", "_trusted")
    return approve_where(p, F.col("_trusted"), label).select(*cols)


def apply_rules(plan: DataFrame, library: DataFrame, aa_root: str, aa_prefix: str, trusted_root: str,
                group_size: int = 2) -> DataFrame:
    """The three batch rules in order: group of two in one library, a folder, keeper in a trusted library."""
    p = verify_by_group_size(plan, library, aa_root, group_size)
    p = verify_by_folder(p, library, aa_root, aa_prefix)
    return verify_by_keeper(p, library, trusted_root)


def normalized_decision(col: str = "decision") -> Column:
    """Decision text trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


VALID_DECISIONS = ["approve", "reject"]


def latest_decisions(approvals: DataFrame, valid_only: bool = False) -> DataFrame:
    """Per entry the decision that counts: latest decided_at, then received_at, then approval_id.

    With ``valid_only`` rows that are neither approve nor reject are dropped before choosing; otherwise the
    latest row is chosen and an unknown decision means no decision. Copies of a row change nothing.
    """
    a = approvals.withColumn("_decision", normalized_decision())
    if valid_only:
        a = a.filter(F.col("_decision").isin(VALID_DECISIONS))
    best = F.max(F.struct("decided_at", "received_at", "approval_id", "_decision", "reviewer")).alias("_b")
    out = a.groupBy("entry_id").agg(best).select(
        "entry_id", F.col("_b._decision").alias("decision"), F.col("_b.reviewer").alias("reviewer"),
        F.col("_b.decided_at").alias("decided_at"), F.col("_b.received_at").alias("received_at"),
        F.col("_b.approval_id").alias("approval_id"))
    if not valid_only:
        valid = F.col("decision").isin(VALID_DECISIONS)
        out = out.withColumns({"decision": F.when(valid, F.col("decision")),
                               "reviewer": F.when(valid, F.col("reviewer"))})
    return out


def verify_manually(plan: DataFrame, approvals: DataFrame) -> DataFrame:
    """Apply reviewers' decisions: an approval verifies a guarded flagged row; a later rejection wins.

    Adds ``decided_by``. Decisions for entries not in the plan are ignored.
    """
    d = latest_decisions(approvals).select("entry_id", F.col("decision").alias("_decision"),
                                           F.col("reviewer").alias("decided_by"))
    p = plan.join(d, "entry_id", "left")
    hit = F.coalesce((F.col("_decision") == "approve") & eligible(), F.lit(False))
    p = p.withColumns({
        "verify_flag": F.when(hit, F.lit(1)).otherwise(F.col("verify_flag")).cast("int"),
        "reason": F.when(hit, F.concat(F.col("reason"), F.lit("; verified by "), F.col("decided_by")))
        .otherwise(F.col("reason")),
    })
    return p.select(*plan.columns, F.when(F.col("_decision").isNotNull(), F.col("decided_by")).alias("decided_by"))


def stale_approvals(approvals: DataFrame, entries: DataFrame, library: DataFrame) -> DataFrame:
    """Approvals of files that a later import of the same root shows ``changed`` or ``gone``.

    One row per approval with the earliest import that contradicts it; ``before_change`` tells whether the decision is
    older than that import, so that the reviewer can't have seen the change.
    """
    root = F.regexp_replace("root_path", "/$", "")
    imports = library.select(F.col("id").alias("library_id"), root.alias("_root"), "created_at")
    later = imports.select(F.col("library_id").alias("_own"), "_root", F.col("created_at").alias("_before"))
    later = later.join(imports, "_root").filter(F.col("created_at") > F.col("_before")).select("_own", "library_id", "created_at")
    files = entries.filter(F.col("is_dir") == 0)
    given = (approvals.filter(normalized_decision() == "approve").select("approval_id", "entry_id", "decided_at").dropDuplicates(["approval_id"])
             .join(files.select(F.col("id").alias("entry_id"), F.col("library_id").alias("_own"), "full_path",
                                F.struct("size_bytes", "hash_value").alias("_then")), "entry_id"))
    asked = materialize(given.join(later, "_own"), "asked")
    held = (files.join(asked.select("library_id", "full_path").distinct(), ["library_id", "full_path"])
            .groupBy("library_id", "full_path").agg(F.max(F.struct("id", "size_bytes", "hash_value")).alias("_now")))
    same = F.col("_now.size_bytes").eqNullSafe(F.col("_then.size_bytes")) & F.col("_now.hash_value").eqNullSafe(F.col("_then.hash_value"))
    problem = F.when(F.col("_now").isNull(), "gone").when(~same, "changed")
    found = asked.join(held, ["library_id", "full_path"], "left").withColumn("problem", problem).filter("problem IS NOT NULL")
    first = F.min(F.struct("created_at", "library_id", "problem")).alias("_first")
    imported = F.to_timestamp(F.concat("_first.created_at", F.lit("Z")), "yyyy-MM-dd'T'HH:mm:ssX")
    return found.groupBy("approval_id", "entry_id", "full_path", "decided_at").agg(first).select(
        "approval_id", "entry_id", "full_path", "_first.library_id", "_first.problem", (F.col("decided_at") < imported).alias("before_change"))
