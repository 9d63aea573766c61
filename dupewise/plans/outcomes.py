"""Jobs over the external deleter's outcomes: audit columns, per-library audit, unsafe groups."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupewise.operators import outcomes as oc
from dupewise.plans.dedupe import _PLAN, APPLY_APPROVAL_RULES_SQL, _with, approved_plan, delete_plan
from dupewise.plans.scans import INCREMENTAL_INDEX_SQL, incremental_index
from dupewise.plans.versions import write_version
from dupewise.session import materialize
from dupewise.sources.tables import Catalog

log = logging.getLogger(__name__)


def record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rows with the latest reported outcome of each file."""
    p = oc.record_outcomes(delete_plan(spark, data_dir), Catalog(spark, data_dir).outcomes)
    return p.select("entry_id", "delete_flag", "verify_flag", "last_status", "deleted_at", "error_msg")


def run_record_outcomes(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the plan with filled audit columns as a new version."""
    p = oc.record_outcomes(delete_plan(spark, data_dir), Catalog(spark, data_dir).outcomes)
    return write_version(p, f"{out_dir.rstrip('/')}/delete_plan_audited")


def deletion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per library: planned, deleted, failed and unplanned deletions, and bytes freed."""
    return oc.deletion_audit(delete_plan(spark, data_dir), Catalog(spark, data_dir).outcomes)


def unsafe_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups whose kept copy was removed or that have no copy left."""
    return oc.unsafe_deletions(delete_plan(spark, data_dir), Catalog(spark, data_dir).outcomes)


class UnsafeDeletionAlert(RuntimeError):
    """The deleter removed a kept copy or every copy of some content."""


def run_unsafe_deletions(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the unsafe groups as a new version and return it; raise an alert when there are any."""
    path = write_version(unsafe_deletions(spark, data_dir), f"{out_dir.rstrip('/')}/unsafe_deletions")
    sample = spark.read.parquet(path).limit(5).collect()
    if sample:
        message = f"unsafe deletions in groups such as {[r['hash_value'] for r in sample]}, all listed in {path}"
        log.error(message)
        raise UnsafeDeletionAlert(message)
    return path


def release_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved deletions, and what holds back those whose file or kept copy is gone or changed."""
    c = Catalog(spark, data_dir)
    return oc.release_deletions(approved_plan(spark, data_dir), c.approvals, c.outcomes, incremental_index(spark, data_dir))


def run_release_deletions(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the deleter's work list and, apart from it, the held deletions with their reasons. Nothing is deleted here.

    The work list is published only when none of its paths is the kept copy of another file.
    """
    out = out_dir.rstrip("/")
    rows = materialize(release_deletions(spark, data_dir), "releases")
    released = rows.filter("held IS NULL").drop("held")
    kept = released.join(rows.select(F.col("kept_path").alias("full_path")).distinct(), "full_path", "left_semi").limit(5).collect()
    if kept:
        raise ValueError(f"released files that are kept copies: {[r['full_path'] for r in kept]}")
    return {"held": write_version(rows.filter("held IS NOT NULL"), f"{out}/held_deletions"),
            "released": write_version(released, f"{out}/released_deletions")}


_LATEST = """,
latest AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT entry_id, status, attempted_at, error_msg,
           row_number() OVER (PARTITION BY entry_id ORDER BY attempted_at DESC, reported_at DESC, status DESC) AS k
    FROM outcomes) WHERE k = 1
),
po AS (SELECT p.*, l.status AS last_status, l.attempted_at, l.error_msg AS outcome_error
       FROM plan p LEFT JOIN latest l ON l.entry_id = p.entry_id)"""

RECORD_OUTCOMES_SQL = _with(_PLAN + _LATEST) + """
SELECT entry_id, delete_flag, verify_flag, last_status,
       CASE WHEN last_status = 'deleted' THEN strftime(attempted_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') END
         AS deleted_at,
       CASE WHEN last_status = 'failed' THEN outcome_error WHEN last_status IN ('missing', 'skipped') THEN last_status
       END AS error_msg
FROM po
"""

DELETION_AUDIT_SQL = _with(_PLAN + _LATEST) + """
SELECT library_id, count(*) FILTER (WHERE delete_flag = 1) AS planned,
       count(*) FILTER (WHERE last_status = 'deleted') AS deleted,
       count(*) FILTER (WHERE last_status = 'failed') AS failed,
       count(*) FILTER (WHERE last_status = 'deleted' AND delete_flag = 0) AS unplanned,
       CAST(COALESCE(sum(size_bytes) FILTER (WHERE last_status = 'deleted'), 0) AS BIGINT) AS bytes_freed
FROM po GROUP BY library_id
"""

UNSAFE_DELETIONS_SQL = _with(_PLAN + _LATEST) + """
SELECT hash_value, count(*) AS group_size,
       bool_or(is_keep = 1 AND COALESCE(last_status IN ('deleted', 'missing'), FALSE)) AS keeper_gone,
       count(*) FILTER (WHERE NOT COALESCE(last_status IN ('deleted', 'missing'), FALSE)) AS copies_left
FROM po GROUP BY hash_value
HAVING bool_or(is_keep = 1 AND COALESCE(last_status IN ('deleted', 'missing'), FALSE))
    OR count(*) FILTER (WHERE NOT COALESCE(last_status IN ('deleted', 'missing'), FALSE)) = 0
"""

RELEASE_DELETIONS_SQL = _with(_PLAN + _LATEST) + f""",
ruled AS (SELECT entry_id, verify_flag FROM ({APPLY_APPROVAL_RULES_SQL})),
changes AS (SELECT library_id, full_path FROM ({INCREMENTAL_INDEX_SQL}) WHERE status <> 'unchanged'),
decided AS (SELECT entry_id, max_by(lower(trim(decision)), (decided_at, received_at, approval_id)) AS d FROM approvals GROUP BY entry_id),
states AS (
  SELECT p.*, r.verify_flag AS ruled, coalesce(p.last_status IN ('deleted', 'missing'), FALSE) AS gone, c.full_path IS NOT NULL AS changed,
         if(d.d IN ('approve', 'reject'), d.d, NULL) AS decision
  FROM po p JOIN ruled r USING (entry_id) LEFT JOIN decided d USING (entry_id)
  LEFT JOIN changes c ON c.library_id = p.library_id AND c.full_path = p.full_path)
SELECT s.entry_id, s.full_path, s.size_bytes, k.full_path AS kept_path,
       CASE WHEN s.gone THEN 'already gone' WHEN k.gone THEN 'keeper gone' WHEN s.changed THEN 'file changed'
            WHEN k.changed THEN 'keeper changed' END AS held
FROM states s JOIN states k ON k.hash_value = s.hash_value AND k.is_keep = 1
WHERE s.delete_flag = 1 AND s.safety_status = 'OK' AND coalesce(s.decision = 'approve', s.ruled = 1)
"""
