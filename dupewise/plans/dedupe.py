"""Duplicate detection, ranking and the deletion plan, as jobs over a catalog folder.

Each job takes ``(spark, data_dir)``, reads the catalog relations it needs and returns a lazy DataFrame; the
``run_*`` functions also write their result as a new table version and check the plan's invariants.
Parameters that a team would change (scope, separator, clock, rule roots) are keyword arguments.

The ``*_SQL`` constants state the same results in plain SQL over tables named like the relations
(``entries``, ``library``, ``folder_rules``); the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupewise.operators import approvals as appr
from dupewise.operators import candidates as cand
from dupewise.operators import duplicates as dup
from dupewise.operators import plan as plan_ops
from dupewise.operators.ranking import with_folder_priority
from dupewise.operators.ranking import path_metrics as metrics_expr
from dupewise.plans.versions import write_version
from dupewise.sources.tables import Catalog

# Run clock written into every plan row, fixed so that rebuilt plans compare equal.
PLAN_CLOCK = "2026-12-31 00:00:00"
# Roots named by the batch approval rules.
AA_ROOT = "/mnt/drive_aa"
AA_TEMP_PREFIX = "/mnt/drive_aa/temp/"
TRUSTED_ROOT = "/srv/audio/cleaned"


def _ranked(spark: SparkSession, data_dir: str, library_ids: Iterable[int] | None = None,
            with_group_totals: bool = False) -> DataFrame:
    c = Catalog(spark, data_dir)
    rules = c.folder_rules
    return dup.rank_duplicates(c.entries, c.library, rules, library_ids, with_group_totals=with_group_totals)


def delete_plan(spark: SparkSession, data_dir: str, library_ids: Iterable[int] | None = None,
                clock: str = PLAN_CLOCK) -> DataFrame:
    """The guarded deletion plan over the catalog (all libraries unless ``library_ids`` is given).

    The ranking is fresh, so its numbering supplies the group figures and no second pass over the
    duplicate rows is needed.
    """
    return plan_ops.build_delete_plan(_ranked(spark, data_dir, library_ids, with_group_totals=True), clock)


def approved_plan(spark: SparkSession, data_dir: str, aa_root: str = AA_ROOT, aa_prefix: str = AA_TEMP_PREFIX,
                  trusted_root: str = TRUSTED_ROOT) -> DataFrame:
    c = Catalog(spark, data_dir)
    return appr.apply_rules(delete_plan(spark, data_dir), c.library, aa_root, aa_prefix, trusted_root)


# ---- jobs -----------------------------------------------------------------------------------------------

def hashed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that can take part in duplicate detection: not directories, with a non-empty hash."""
    e = Catalog(spark, data_dir).entries
    return cand.hashed_files(e).select("id", "library_id", "size_bytes", "hash_value")


def current_path_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file path with the newest import's ids and how many imports repeat it."""
    return cand.path_catalog(Catalog(spark, data_dir).entries)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(size, hash) pairs held by more than one file, with their counts."""
    return dup.duplicate_keys(cand.duplicate_candidates(Catalog(spark, data_dir).entries))


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose size and hash are shared with another file, across all libraries."""
    d = dup.duplicate_entries(Catalog(spark, data_dir).entries)
    return d.select("id", "library_id", "name", "parent_path", "size_bytes", "hash_value")


def folder_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute folder of each entry from its library root and relative parent."""
    c = Catalog(spark, data_dir)
    return dup.with_folder_path(c.entries, c.library).select("id", "library_id", "folder_path")


def folder_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference rank of each file's folder from the ordered folder rules (99 when none matches)."""
    c = Catalog(spark, data_dir)
    rules = c.folder_rules
    f = dup.with_folder_path(cand.file_rows(c.entries), c.library)
    return with_folder_priority(f, rules).select("id", "folder_path", "pref_rank")


def path_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth (separator count) and length in characters of each file's folder."""
    c = Catalog(spark, data_dir)
    f = dup.with_folder_path(cand.file_rows(c.entries), c.library)
    depth, path_len = metrics_expr("folder_path")
    return f.select("id", "folder_path", depth.alias("depth"), path_len.alias("path_len"))


def dup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate report: name, absolute folder, size and hash of every file with an identical copy."""
    c = Catalog(spark, data_dir)
    return dup.dup_check(c.entries, c.library)


def rank_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each duplicate group's copies ranked by folder rules, depth, length and names; rank 1 is kept."""
    return _ranked(spark, data_dir)


def rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-column duplicate report ranked without entry identity."""
    c = Catalog(spark, data_dir)
    rules = c.folder_rules
    return dup.rank_report(dup.dup_check(c.entries, c.library), rules)


def relink_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry identity recovered for the four-column report by rebuilt path, size and hash."""
    c = Catalog(spark, data_dir)
    return dup.relink_entries(dup.dup_check(c.entries, c.library), c.entries)


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per duplicate group: copies, bytes, and whether it has one keeper or several."""
    return plan_ops.group_stats(_ranked(spark, data_dir))


def dedupe_delete_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The guarded deletion plan that keeps exactly one copy of each content."""
    return delete_plan(spark, data_dir)


def dedupe_single_library(spark: SparkSession, data_dir: str, library_id: int = 1) -> DataFrame:
    """The plan with one library in scope; other libraries are ignored, also when counting pairs."""
    p = delete_plan(spark, data_dir, [library_id])
    return p.select("entry_id", "hash_value", "full_path", "rn", "size_bytes", "is_keep", "delete_flag",
                    "safety_status", "group_size", "bytes_to_free", "reason", "created_at")


def review_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged, guarded plan rows for review, ordered by group."""
    return plan_ops.review_plan(delete_plan(spark, data_dir))


def library_rows(spark: SparkSession, data_dir: str, root_path: str = AA_ROOT) -> DataFrame:
    """Plan rows of the libraries imported from one root."""
    c = Catalog(spark, data_dir)
    rows = plan_ops.library_rows(delete_plan(spark, data_dir), c.library, root_path)
    return rows.select("entry_id", "library_id", "full_path", "delete_flag")


def top_duplicate_groups(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten hashes with the most copies in the duplicate report."""
    c = Catalog(spark, data_dir)
    return dup.top_duplicate_groups(dup.dup_check(c.entries, c.library), k)


def verify_by_group_size(spark: SparkSession, data_dir: str, root_path: str = AA_ROOT,
                         group_size: int = 2) -> DataFrame:
    """Approve flagged copies of one library whose group has exactly two files."""
    c = Catalog(spark, data_dir)
    p = appr.verify_by_group_size(delete_plan(spark, data_dir), c.library, root_path, group_size)
    return p.select("entry_id", "verify_flag", "reason")


def verify_by_folder(spark: SparkSession, data_dir: str, root_path: str = AA_ROOT,
                     prefix: str = AA_TEMP_PREFIX) -> DataFrame:
    """Approve flagged copies of one library under a folder, prefix matched without ASCII case."""
    c = Catalog(spark, data_dir)
    p = appr.verify_by_folder(delete_plan(spark, data_dir), c.library, root_path, prefix)
    return p.select("entry_id", "verify_flag", "reason")


def verify_by_keeper(spark: SparkSession, data_dir: str, trusted_root: str = TRUSTED_ROOT) -> DataFrame:
    """Approve flagged copies whose group keeps its copy in the trusted library."""
    c = Catalog(spark, data_dir)
    p = appr.verify_by_keeper(delete_plan(spark, data_dir), c.library, trusted_root)
    return p.select("entry_id", "verify_flag", "reason")


def apply_approval_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan after the three ordered batch rules."""
    return approved_plan(spark, data_dir).select("entry_id", "hash_value", "library_id", "full_path",
                                                 "delete_flag", "verify_flag", "reason", "bytes_to_free")


def confirm_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files approved for deletion by the batch rules and the bytes they would free."""
    return plan_ops.confirm_totals(approved_plan(spark, data_dir))


def verify_manually(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan with reviewers' recorded decisions applied."""
    c = Catalog(spark, data_dir)
    p = appr.verify_manually(delete_plan(spark, data_dir), c.approvals)
    return p.select("entry_id", "delete_flag", "verify_flag", "reason", "decided_by")


def largest_reclaimable_groups(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty groups whose planned deletions free the most bytes, with the kept copy's path."""
    return plan_ops.largest_reclaimable_groups(delete_plan(spark, data_dir), k)


# ---- jobs that write ------------------------------------------------------------------------------------

class UnsafePlanError(RuntimeError):
    """A plan would flag a path that it also keeps."""


def check_plan(plan: DataFrame) -> None:
    """Fail when a kept path is also flagged, or a group flags rows without exactly one keeper."""
    bad = plan_ops.kept_and_flagged_paths(plan).limit(1).collect()
    if bad:
        raise UnsafePlanError(f"path both kept and flagged: {bad[0]['full_path']}")
    unsafe = plan.filter((F.col("delete_flag") == 1) & (F.col("safety_status") != plan_ops.OK)).limit(1).collect()
    if unsafe:
        raise UnsafePlanError("flagged row in a group without exactly one keeper")


def run_delete_plan(spark: SparkSession, data_dir: str, out_dir: str, **kwargs) -> str:
    """Build, check and write the plan as a new version under ``out_dir``; return the version folder.

    The plan only describes deletions; nothing here deletes or moves a file.
    """
    plan = delete_plan(spark, data_dir, **kwargs)
    path = write_version(plan, f"{out_dir.rstrip('/')}/delete_plan")
    check_plan(spark.read.parquet(path))
    return path


def run_dup_check(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the duplicate report, sorted by hash and name, as a new table version."""
    report = dup_check(spark, data_dir).orderBy("hash_value", "filename")
    return write_version(report, f"{out_dir.rstrip('/')}/dup_check")


def run_rank_duplicates(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    return write_version(rank_duplicates(spark, data_dir), f"{out_dir.rstrip('/')}/dup_ranked")


def run_approval_rules(spark: SparkSession, data_dir: str, out_dir: str, aa_root: str = AA_ROOT,
                       aa_prefix: str = AA_TEMP_PREFIX, trusted_root: str = TRUSTED_ROOT) -> tuple[str, dict]:
    """Write the plan, apply the batch rules to the written plan, write the approved plan; return it
    with the confirm totals.

    Reading the rules' input from the written plan means the ranking is computed once, and the plan the
    rules saw stays on disk next to the approved version.
    """
    out = out_dir.rstrip("/")
    plan_path = run_delete_plan(spark, data_dir, out)
    plan = spark.read.parquet(plan_path)
    library = Catalog(spark, data_dir).library
    approved = appr.apply_rules(plan, library, aa_root, aa_prefix, trusted_root)
    path = write_version(approved, f"{out}/delete_plan_approved")
    written = spark.read.parquet(path)
    check_plan(written)
    totals = plan_ops.confirm_totals(written).collect()[0].asDict()
    return path, totals


def run_dedupe_delete_plan(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """The command-line writer of the plan: build, check and write a new version."""
    return run_delete_plan(spark, data_dir, out_dir)


def run_apply_approval_rules(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """The command-line writer of the approved plan: its version folder and the confirm totals."""
    path, totals = run_approval_rules(spark, data_dir, out_dir)
    return {"path": path, "totals": totals}


# ---- reference SQL --------------------------------------------------------------------------------------

_CANDIDATES = """
files AS (
  SELECT * FROM entries
  WHERE is_dir = 0 AND hash_value IS NOT NULL AND hash_value <> '' AND size_bytes IS NOT NULL {scope}
),
cand AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY full_path ORDER BY library_id DESC, id DESC) AS k FROM files
  ) WHERE k = 1
),
dups AS (
  SELECT c.* FROM cand c
  JOIN (SELECT size_bytes, hash_value FROM cand GROUP BY size_bytes, hash_value HAVING count(*) >= 2) p
    ON c.size_bytes = p.size_bytes AND c.hash_value = p.hash_value
)"""

_FOLDER = ("regexp_replace(l.root_path, '/+$', '') || "
           "CASE WHEN e.parent_path = '.' THEN '' ELSE '/' || e.parent_path END")

_ASCII_LOWER = "translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

_RANKED = _CANDIDATES + """,
base AS (
  SELECT e.id AS entry_id, e.library_id, e.name AS filename, """ + _FOLDER + """ AS folder_path,
         e.full_path, e.size_bytes, e.hash_value
  FROM dups e JOIN library l ON l.id = e.library_id
),
scored AS (
  SELECT b.*,
         CAST(COALESCE((SELECT min(r.rule_rank) FROM folder_rules r
                        WHERE b.folder_path = r.exact_folder
                           OR starts_with(""" + _ASCII_LOWER.format(x="b.folder_path") + """,
                                          """ + _ASCII_LOWER.format(x="r.under_prefix") + """)), 99) AS INTEGER)
           AS pref_rank,
         CAST(length(b.folder_path) - length(replace(b.folder_path, '/', '')) AS INTEGER) AS depth,
         CAST(length(b.folder_path) AS INTEGER) AS path_len
  FROM base b
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hash_value
           ORDER BY pref_rank, depth, path_len, folder_path, filename, entry_id) AS INTEGER) AS rn
  FROM scored
)"""

# Each copy but the first of its group is flagged; numbering gives every group one first copy, so all are safe.
_PLAN = _RANKED + """,
plan AS (
  SELECT entry_id AS id, hash_value, library_id, entry_id, full_path, rn, size_bytes,
         CAST(rn = 1 AS INTEGER) AS is_keep, CAST(rn <> 1 AS INTEGER) AS delete_flag, 0 AS verify_flag,
         'auto: rn>1, single keep per hash' AS reason, 'OK' AS safety_status,
         count(*) OVER copies AS group_size, 1 AS group_has_rn1, 0 AS group_multi_rn1,
         sum(size_bytes) OVER copies AS group_bytes_total, if(rn = 1, 0, size_bytes) AS bytes_to_free,
         '2026-12-31 00:00:00' AS created_at, NULL::VARCHAR AS deleted_at, NULL::VARCHAR AS error_msg
  FROM ranked WINDOW copies AS (PARTITION BY hash_value)
)"""


def _with(body: str, scope: str = "") -> str:
    return "WITH " + body.format(scope=scope)


HASHED_FILES_SQL = """
SELECT id, library_id, size_bytes, hash_value FROM entries
WHERE is_dir = 0 AND hash_value IS NOT NULL AND hash_value <> ''
"""

CURRENT_PATH_CATALOG_SQL = """
WITH f AS (SELECT * FROM entries WHERE is_dir = 0),
b AS (SELECT full_path, id, library_id,
             row_number() OVER (PARTITION BY full_path ORDER BY library_id DESC, id DESC) AS k FROM f),
s AS (SELECT full_path, count(*) AS n_rows, count(DISTINCT library_id) AS n_libraries FROM f GROUP BY full_path)
SELECT b.full_path, b.id AS entry_id, b.library_id, s.n_rows, s.n_libraries
FROM b JOIN s ON s.full_path = b.full_path WHERE b.k = 1
"""

DUPLICATE_KEYS_SQL = _with(_CANDIDATES) + """
SELECT size_bytes, hash_value, count(*) AS n_files FROM cand GROUP BY size_bytes, hash_value HAVING count(*) >= 2
"""

DUPLICATE_ENTRIES_SQL = _with(_CANDIDATES) + """
SELECT id, library_id, name, parent_path, size_bytes, hash_value FROM dups
"""

FOLDER_PATHS_SQL = """
SELECT e.id, e.library_id, """ + _FOLDER + """ AS folder_path
FROM entries e JOIN library l ON l.id = e.library_id
"""

FOLDER_PRIORITY_SQL = """
WITH f AS (SELECT e.id, """ + _FOLDER + """ AS folder_path
           FROM entries e JOIN library l ON l.id = e.library_id WHERE e.is_dir = 0)
SELECT f.id, f.folder_path,
       CAST(COALESCE((SELECT min(r.rule_rank) FROM folder_rules r
                      WHERE f.folder_path = r.exact_folder
                         OR starts_with(""" + _ASCII_LOWER.format(x="f.folder_path") + """,
                                        """ + _ASCII_LOWER.format(x="r.under_prefix") + """)), 99) AS INTEGER)
         AS pref_rank
FROM f
"""

PATH_METRICS_SQL = """
WITH f AS (SELECT e.id, """ + _FOLDER + """ AS folder_path
           FROM entries e JOIN library l ON l.id = e.library_id WHERE e.is_dir = 0)
SELECT id, folder_path, CAST(length(folder_path) - length(replace(folder_path, '/', '')) AS INTEGER) AS depth,
       CAST(length(folder_path) AS INTEGER) AS path_len
FROM f
"""

DUP_CHECK_SQL = _with(_CANDIDATES) + """
SELECT e.name AS filename, """ + _FOLDER + """ AS folder_path, e.size_bytes, e.hash_value
FROM dups e JOIN library l ON l.id = e.library_id
"""

RANK_DUPLICATES_SQL = _with(_RANKED) + """
SELECT entry_id, library_id, filename, folder_path, full_path, size_bytes, hash_value, pref_rank, depth, path_len, rn
FROM ranked
"""

RANK_REPORT_SQL = _with(_RANKED) + """
SELECT filename, folder_path, size_bytes, hash_value, pref_rank, depth, path_len, rn FROM ranked
"""

RELINK_ENTRIES_SQL = _with(_CANDIDATES) + """,
report AS (
  SELECT e.name AS filename, """ + _FOLDER + """ AS folder_path, e.size_bytes, e.hash_value
  FROM dups e JOIN library l ON l.id = e.library_id
),
matched AS (
  SELECT x.id AS entry_id, x.library_id, r.filename, r.folder_path, x.full_path, r.size_bytes, r.hash_value,
         row_number() OVER (PARTITION BY r.folder_path, r.filename, r.size_bytes, r.hash_value
                            ORDER BY x.library_id DESC, x.id DESC) AS k
  FROM report r JOIN entries x
    ON x.full_path = r.folder_path || '/' || r.filename AND x.size_bytes = r.size_bytes
   AND x.hash_value = r.hash_value AND x.is_dir = 0
)
SELECT entry_id, library_id, filename, folder_path, full_path, size_bytes, hash_value FROM matched WHERE k = 1
"""

GROUP_STATS_SQL = _with(_PLAN) + """
SELECT DISTINCT hash_value, group_size, group_bytes_total AS total_bytes, group_has_rn1 AS has_rn1,
       group_multi_rn1 AS multi_rn1 FROM plan
"""

DEDUPE_DELETE_PLAN_SQL = _with(_PLAN) + "SELECT * FROM plan"

DEDUPE_SINGLE_LIBRARY_SQL = _with(_PLAN, "AND library_id = 1") + """
SELECT entry_id, hash_value, full_path, rn, size_bytes, is_keep, delete_flag, safety_status, group_size,
       bytes_to_free, reason, created_at FROM plan
"""

REVIEW_PLAN_SQL = _with(_PLAN) + """
SELECT id, hash_value, library_id, full_path, size_bytes, group_size, is_keep, delete_flag, verify_flag,
       safety_status, rn
FROM plan WHERE delete_flag = 1 AND safety_status = 'OK'
"""

LIBRARY_ROWS_SQL = _with(_PLAN) + """
SELECT entry_id, library_id, full_path, delete_flag FROM plan
WHERE library_id IN (SELECT id FROM library WHERE root_path = '/mnt/drive_aa')
"""

TOP_DUPLICATE_GROUPS_SQL = _with(_CANDIDATES) + """
SELECT hash_value, count(*) AS dup_count FROM dups e JOIN library l ON l.id = e.library_id
GROUP BY hash_value ORDER BY dup_count DESC, hash_value LIMIT 10
"""

_RULE1 = ("(p.delete_flag = 1 AND p.safety_status = 'OK' AND p.verify_flag = 0 AND p.group_size = 2 "
          "AND p.library_id IN (SELECT id FROM library WHERE root_path = '/mnt/drive_aa'))")
_RULE2 = ("(p.delete_flag = 1 AND p.safety_status = 'OK' AND p.verify_flag = 0 "
          "AND p.library_id IN (SELECT id FROM library WHERE root_path = '/mnt/drive_aa') "
          "AND starts_with(" + _ASCII_LOWER.format(x="p.full_path") + ", '/mnt/drive_aa/temp/'))")
_RULE3 = ("(p.delete_flag = 1 AND p.safety_status = 'OK' AND p.verify_flag = 0 "
          "AND p.hash_value IN (SELECT k.hash_value FROM plan k WHERE k.is_keep = 1 AND k.library_id IN "
          "(SELECT id FROM library WHERE root_path = '/srv/audio/cleaned')))")

VERIFY_BY_GROUP_SIZE_SQL = _with(_PLAN) + f"""
SELECT p.entry_id, CASE WHEN {_RULE1} THEN 1 ELSE p.verify_flag END AS verify_flag,
       CASE WHEN {_RULE1} THEN p.reason || '; auto-verified: group_size=2, AA library' ELSE p.reason END AS reason
FROM plan p
"""

VERIFY_BY_FOLDER_SQL = _with(_PLAN) + f"""
SELECT p.entry_id, CASE WHEN {_RULE2} THEN 1 ELSE p.verify_flag END AS verify_flag,
       CASE WHEN {_RULE2} THEN p.reason || '; auto-verified: AA\\temp' ELSE p.reason END AS reason
FROM plan p
"""

VERIFY_BY_KEEPER_SQL = _with(_PLAN) + f"""
SELECT p.entry_id, CASE WHEN {_RULE3} THEN 1 ELSE p.verify_flag END AS verify_flag,
       CASE WHEN {_RULE3} THEN p.reason || '; auto-verified: duplicate of cleaned' ELSE p.reason END AS reason
FROM plan p
"""

_APPROVED = _PLAN + f""",
approved AS (
  SELECT p.*,
         CASE WHEN {_RULE1} THEN 1 WHEN {_RULE2} THEN 2 WHEN {_RULE3} THEN 3 ELSE 0 END AS rule_hit
  FROM plan p
)"""

APPLY_APPROVAL_RULES_SQL = _with(_APPROVED) + """
SELECT entry_id, hash_value, library_id, full_path, delete_flag,
       CASE WHEN rule_hit > 0 THEN 1 ELSE verify_flag END AS verify_flag,
       reason || CASE rule_hit WHEN 1 THEN '; auto-verified: group_size=2, AA library'
                               WHEN 2 THEN '; auto-verified: AA\\temp'
                               WHEN 3 THEN '; auto-verified: duplicate of cleaned' ELSE '' END AS reason,
       bytes_to_free
FROM approved
"""

CONFIRM_TOTALS_SQL = _with(_APPROVED) + """
SELECT count(*) AS files_marked_for_delete, sum(bytes_to_free) AS bytes_to_free
FROM approved WHERE delete_flag = 1 AND safety_status = 'OK' AND (verify_flag = 1 OR rule_hit > 0)
"""

VERIFY_MANUALLY_SQL = _with(_PLAN) + """,
latest AS (
  SELECT entry_id, lower(trim(decision)) AS d, reviewer FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_id
                                 ORDER BY decided_at DESC, received_at DESC, approval_id DESC) AS k
    FROM approvals) WHERE k = 1
)
SELECT p.entry_id, p.delete_flag,
       CASE WHEN l.d = 'approve' AND p.delete_flag = 1 AND p.safety_status = 'OK' THEN 1 ELSE p.verify_flag END
         AS verify_flag,
       CASE WHEN l.d = 'approve' AND p.delete_flag = 1 AND p.safety_status = 'OK'
            THEN p.reason || '; verified by ' || l.reviewer ELSE p.reason END AS reason,
       CASE WHEN l.d IN ('approve', 'reject') THEN l.reviewer END AS decided_by
FROM plan p LEFT JOIN latest l ON l.entry_id = p.entry_id
"""

LARGEST_RECLAIMABLE_GROUPS_SQL = _with(_PLAN) + """
SELECT hash_value, count(*) AS group_size, sum(bytes_to_free) AS freed,
       min(CASE WHEN is_keep = 1 THEN full_path END) AS keeper_path
FROM plan GROUP BY hash_value HAVING sum(bytes_to_free) > 0
ORDER BY freed DESC, hash_value LIMIT 20
"""
