"""Jobs that look at whole folders: trees that exist several times, and copies to keep so that folders become free."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupewise.operators import keepers, trees
from dupewise.plans.versions import write_version
from dupewise.sources.tables import Catalog


def duplicate_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest identical folder trees at any depth, such as collections copied with all their subfolders."""
    return trees.duplicate_trees(Catalog(spark, data_dir).entries)


def keep_whole_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of each duplicate to keep so that whole folders become free, while every content stays once."""
    c = Catalog(spark, data_dir)
    return keepers.keep_whole_folders(c.entries, c.folder_rules)


def run_keep_whole_folders(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the choice as a new plan version, check that it keeps every content once, and tell what it frees."""
    path = write_version(keep_whole_folders(spark, data_dir), f"{out_dir.rstrip('/')}/folder_plan")
    plan = spark.read.parquet(path)
    wrong = plan.groupBy("size_bytes", "hash_value").agg(F.sum("is_keep").alias("kept")).filter("kept <> 1").first()
    if wrong or not plan.filter("is_keep = 1 AND whole_folder = 1").isEmpty():
        raise AssertionError(f"the plan in {path} doesn't keep every content exactly once in a folder that stays")
    freed = plan.filter("whole_folder = 1").agg(F.count_distinct(trees.above("full_path")), F.coalesce(F.sum("size_bytes"), F.lit(0))).first()
    return {"folder_plan": path, "folders_freed": freed[0], "bytes_freed": freed[1]}


# Trees are compared as sorted lists of their files.
DUPLICATE_TREES_SQL = """
WITH newest AS (
  SELECT full_path, max(CASE WHEN hash_value <> '' AND size_bytes IS NOT NULL
                             THEN struct_pack(l := library_id, i := id, size_bytes := size_bytes, hash_value := hash_value) END) AS f
  FROM entries WHERE is_dir = 0 GROUP BY full_path),
beneath AS (
  SELECT full_path, f, unnest(list_filter(range(1, length(full_path) + 1), lambda i: full_path[i] = '/')) AS cut FROM newest),
tree AS (
  SELECT left(full_path, cut - 1) AS folder, count(*) AS n_files, CAST(sum(f.size_bytes) AS BIGINT) AS total_bytes,
         list_sort(list([substr(full_path, cut), CAST(f.size_bytes AS VARCHAR), f.hash_value])) AS files
  FROM beneath GROUP BY ALL HAVING count(*) >= 2 AND count(*) = count(f)),
twins AS (
  SELECT a.folder, a.n_files, a.total_bytes, count(*) AS n_twins, min(b.folder) AS twin
  FROM tree a JOIN tree b ON a.files = b.files AND a.folder <> b.folder GROUP BY ALL)
SELECT * FROM twins WHERE regexp_replace(folder, '/[^/]*$', '') NOT IN (SELECT folder FROM twins) OR NOT contains(folder, '/')
"""
