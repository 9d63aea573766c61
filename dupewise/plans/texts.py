"""Jobs over stored file contents and folder contents: digests, stale hashes, near copies, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dupewise.operators import clusters as cl
from dupewise.operators import texts as tx
from dupewise.plans.dedupe import _CANDIDATES
from dupewise.sources.tables import Catalog


def hash_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """md5, sha1, sha256 and byte size of every stored content."""
    return tx.hash_contents(Catalog(spark, data_dir).file_texts)


def verify_recorded_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose recorded hash or size no longer matches the stored content."""
    c = Catalog(spark, data_dir)
    return tx.verify_recorded_hashes(c.file_texts, c.entries)


def similar_text_files(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of different text files whose word content is highly similar."""
    return tx.similar_text_files(Catalog(spark, data_dir).file_texts, threshold)


def text_duplicate_clusters(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Clusters of exact and near copies of text files."""
    return tx.text_duplicate_clusters(Catalog(spark, data_dir).file_texts, threshold)


def folder_clusters(spark: SparkSession, data_dir: str, min_shared: int = 3) -> DataFrame:
    """Folders sharing at least three contents, clustered transitively."""
    return cl.folder_clusters(Catalog(spark, data_dir).entries, min_shared)


HASH_FILE_CONTENTS_SQL = """
SELECT entry_id, full_path, CAST(octet_length(content) AS BIGINT) AS size_bytes, md5(content) AS md5,
       sha1(content) AS sha1, sha256(content) AS sha256
FROM file_texts
"""

VERIFY_RECORDED_HASHES_SQL = """
WITH j AS (
  SELECT t.entry_id, t.full_path, e.hash_value AS recorded_hash,
         CASE e.hash_algo WHEN 'md5' THEN md5(t.content) WHEN 'sha1' THEN sha1(t.content)
                          ELSE sha256(t.content) END AS actual_hash,
         e.size_bytes AS recorded_size, CAST(octet_length(t.content) AS BIGINT) AS actual_size
  FROM file_texts t JOIN entries e ON e.id = t.entry_id
  WHERE e.hash_algo IN ('md5', 'sha1', 'sha256') AND e.hash_value IS NOT NULL AND e.hash_value <> ''
)
SELECT *, CASE WHEN lower(recorded_hash) <> actual_hash AND recorded_size IS DISTINCT FROM actual_size THEN 'both'
               WHEN lower(recorded_hash) <> actual_hash THEN 'hash' ELSE 'size' END AS problem
FROM j WHERE lower(recorded_hash) <> actual_hash OR recorded_size IS DISTINCT FROM actual_size
"""

FOLDER_CLUSTERS_SQL = "WITH RECURSIVE " + _CANDIDATES.format(scope="") + """,
fc AS (SELECT DISTINCT CAST(library_id AS VARCHAR) || ':' || parent_path AS fk, library_id, parent_path,
                       size_bytes, hash_value FROM cand),
e AS (SELECT a.fk AS u, b.fk AS v FROM fc a JOIN fc b
        ON a.size_bytes = b.size_bytes AND a.hash_value = b.hash_value AND a.fk < b.fk
      GROUP BY 1, 2 HAVING count(*) >= 3),
ud AS (SELECT u, v FROM e UNION SELECT v, u FROM e),
reach(s, t) AS (SELECT u, v FROM ud UNION SELECT r.s, ud.v FROM reach r JOIN ud ON ud.u = r.t),
comp AS (SELECT s AS fk, min(t) AS cluster_key, count(DISTINCT t) AS cluster_size FROM reach GROUP BY s),
keys AS (SELECT DISTINCT fk, library_id, parent_path FROM fc)
SELECT k.library_id, k.parent_path, c.cluster_key, c.cluster_size FROM comp c JOIN keys k ON k.fk = c.fk
"""
