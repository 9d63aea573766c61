"""Jobs whose results a person looks through: similar names, approvals that later scans contradict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dupewise.operators import approvals, names
from dupewise.sources.tables import Catalog


def similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names that differ only by a typo or a copy mark, a sign of the same recording filed twice."""
    return names.similar_names(Catalog(spark, data_dir).entries)


def stale_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approvals of files that a later import of the same drive shows changed or gone."""
    c = Catalog(spark, data_dir)
    return approvals.stale_approvals(c.approvals, c.entries, c.library)


STALE_APPROVALS_SQL = """
WITH given AS (
  SELECT DISTINCT a.approval_id, a.entry_id, a.decided_at, e.full_path, e.library_id AS own, e.size_bytes, e.hash_value
  FROM approvals a JOIN entries e ON e.id = a.entry_id AND e.is_dir = 0 WHERE regexp_full_match(a.decision, '\\s*approve\\s*', 'i')),
later AS (
  SELECT a.id AS own, b.id, b.created_at FROM library a JOIN library b
  ON regexp_replace(a.root_path, '/$', '') = regexp_replace(b.root_path, '/$', '') AND b.created_at > a.created_at),
newest AS (
  SELECT library_id, full_path, max_by(struct_pack(s := size_bytes, h := hash_value), id) AS now FROM entries WHERE is_dir = 0 GROUP BY ALL)
SELECT g.approval_id, g.entry_id, g.full_path, l.id AS library_id, if(n.full_path IS NULL, 'gone', 'changed') AS problem,
       g.decided_at < CAST(l.created_at || '+00' AS TIMESTAMPTZ) AS before_change
FROM given g JOIN later l ON l.own = g.own LEFT JOIN newest n ON n.library_id = l.id AND n.full_path = g.full_path
WHERE n.full_path IS NULL OR n.now.s IS DISTINCT FROM g.size_bytes OR n.now.h IS DISTINCT FROM g.hash_value
QUALIFY row_number() OVER (PARTITION BY g.approval_id ORDER BY l.created_at, l.id) = 1
"""
