"""Jobs that keep a collection whole: copies to restore lost files from, common digests, playlists that follow the plan.

None of them copies, changes or deletes a file of the collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupewise.operators import playlists, rehash, restores
from dupewise.plans.dedupe import delete_plan
from dupewise.plans.scans import _SCAN_SIDE, _TYPED
from dupewise.plans.versions import write_version
from dupewise.session import materialize, ship_package
from dupewise.sources.tables import Catalog


def restore_lost_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that a later scan finds missing or changed, each with an intact copy to restore it from."""
    c = Catalog(spark, data_dir)
    return restores.restore_lost_files(c.entries, c.library, c.archives, c.scan_csv)


def run_restore_lost_files(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the list and return it with the number and bytes of the files that nothing can restore."""
    path = write_version(restore_lost_files(spark, data_dir), f"{out_dir.rstrip('/')}/lost_files")
    hopeless = spark.read.parquet(path).filter("source_path IS NULL")
    n, size = hopeless.agg(F.count(F.lit(1)), F.coalesce(F.sum("size_bytes"), F.lit(0))).first()
    return {"lost_files": path, "files_without_source": n, "bytes_without_source": size}


def unify_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that get an MD5 digest from their present bytes, with the copies this finds on all drives."""
    c = Catalog(spark, data_dir)
    return rehash.found_copies(rehash.rehash(c.entries, c.file_texts))


def run_unify_hashes(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the updated entries, the copies found, and per library how many files still lack a digest."""
    c, out = Catalog(spark, data_dir), out_dir.rstrip("/")
    rows = materialize(rehash.rehash(c.entries, c.file_texts), "rehashed")
    return {"copies": write_version(rehash.found_copies(rows), f"{out}/rehashed_copies"),
            "without_digest": write_version(rehash.without_digest(rows), f"{out}/files_without_digest"),
            "entries": write_version(rows.drop("rehashed"), f"{out}/entries")}


def repair_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every playlist line that names a file: whether the file stays, has to be read from its kept copy, or is missing."""
    ship_package(spark)
    c = Catalog(spark, data_dir)
    return playlists.repair_playlists(c.file_texts, delete_plan(spark, data_dir), c.entries)[0]


def run_repair_playlists(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write where the lines lead, a repaired copy of each playlist with moved lines, and the playlists nobody can decode."""
    ship_package(spark)
    c, out = Catalog(spark, data_dir), out_dir.rstrip("/")
    found, broken = playlists.repair_playlists(c.file_texts, delete_plan(spark, data_dir), c.entries)
    lines = write_version(found, f"{out}/playlist_lines")
    return {"playlist_lines": lines, "undecodable": write_version(broken, f"{out}/undecodable_playlists"),
            "repaired": write_version(playlists.repaired_copies(c.file_texts, spark.read.parquet(lines)), f"{out}/repaired_playlists")}


RESTORE_LOST_FILES_SQL = "WITH " + _TYPED + _SCAN_SIDE + """,
files AS (
  SELECT e.id, e.library_id, e.full_path, e.size_bytes, e.hash_value,
         CASE WHEN e.library_id NOT IN (SELECT library_id FROM srows) THEN NULL WHEN s.full_path IS NULL THEN 'missing'
              WHEN s.size_bytes IS DISTINCT FROM e.size_bytes OR s.hash_value <> e.hash_value THEN 'changed' END AS problem
  FROM entries e LEFT JOIN s ON s.library_id = e.library_id AND s.full_path = e.full_path
  WHERE e.is_dir = 0 AND e.hash_value <> '' AND e.size_bytes IS NOT NULL),
loose AS (
  SELECT l.id, min(i.full_path) AS path FROM files l JOIN files i
  ON i.size_bytes = l.size_bytes AND i.hash_value = l.hash_value AND i.full_path <> l.full_path AND i.problem IS NULL
  WHERE l.problem IS NOT NULL GROUP BY l.id),
packed AS (
  SELECT a.member_size, a.hash_value, min((a.archive_full_path, a.member_path)) AS m FROM archives a
  JOIN files i ON i.library_id = a.library_id AND i.full_path = a.archive_full_path AND i.problem IS NULL GROUP BY ALL)
SELECT f.id, f.full_path, f.size_bytes, f.problem, coalesce(l.path, p.m[1]) AS source_path, if(l.path IS NULL, p.m[2], NULL) AS source_member
FROM files f LEFT JOIN loose l ON l.id = f.id LEFT JOIN packed p ON p.member_size = f.size_bytes AND p.hash_value = f.hash_value
WHERE f.problem IS NOT NULL
"""

UNIFY_HASHES_SQL = """
WITH renewed AS (
  SELECT e.id, e.library_id, e.full_path, t.entry_id IS NOT NULL AS rehashed,
         if(rehashed, octet_length(t.content), e.size_bytes) AS size_bytes, if(rehashed, md5(t.content), e.hash_value) AS hash_value
  FROM entries e LEFT JOIN file_texts t ON t.entry_id = e.id AND (e.hash_algo IS DISTINCT FROM 'md5' OR coalesce(e.hash_value, '') = '')
  WHERE e.is_dir = 0),
files AS (
  FROM renewed WHERE hash_value <> '' AND size_bytes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY full_path ORDER BY library_id DESC, id DESC) = 1),
copies AS (SELECT size_bytes, hash_value, count(*) AS n_copies, count(DISTINCT library_id) AS n_libraries FROM files GROUP BY ALL)
SELECT id, full_path, size_bytes, hash_value, n_copies, n_libraries FROM files JOIN copies USING (size_bytes, hash_value) WHERE rehashed
"""
