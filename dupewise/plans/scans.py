"""Jobs over scanner CSV rows: summaries, path parts, imports, merges and incremental indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupewise.operators import scans as sc
from dupewise.operators.members import assert_catalog_keys
from dupewise.plans.versions import last_used_id, write_version
from dupewise.sources.tables import Catalog

# Run clock stamped on libraries registered by an import.
IMPORT_CLOCK = "2026-12-31T00:00:00"


def scan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan file: loose files, archives, unusable rows and bytes."""
    return sc.scan_summary(Catalog(spark, data_dir).scan_csv)


def path_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent folder, name and extension of every scanned path under its root."""
    return sc.path_parts(Catalog(spark, data_dir).scan_csv)


def import_scan_csv(spark: SparkSession, data_dir: str, clock: str = IMPORT_CLOCK) -> DataFrame:
    """Typed rows of each accepted scan file with the id of the library it becomes."""
    c = Catalog(spark, data_dir)
    rows, _, _ = sc.plan_scan_import(c.scan_csv, c.library, clock, last_used_id(spark, data_dir, "library"))
    return rows.select("csv_file", "library_id", "full_path", "parent_path", "name", "ext", "is_dir", "is_archive",
                       "size_bytes", "mtime", "hash_algo", "hash_value")


def run_import_scan_csv(spark: SparkSession, data_dir: str, out_dir: str, clock: str = IMPORT_CLOCK) -> dict:
    """Import every scan file as a new library: entries first, library rows last, rejected files listed.

    A file with any malformed number or time is rejected whole and gets no library row. Returns the
    version folders written and the rejected files with their first bad field.
    """
    c = Catalog(spark, data_dir)
    rows, new_libs, rejected = sc.plan_scan_import(c.scan_csv, c.library, clock, last_used_id(spark, data_dir, "library"))
    typed = rows.drop("csv_file", "root_path").withColumn("extra_meta", F.lit(None).cast("string"))
    fresh = sc.with_new_ids(typed, c.entries, ["library_id", "full_path", "mtime", "size_bytes", "hash_value"],
                            last_id=last_used_id(spark, data_dir, "entries"))
    entries = c.entries.unionByName(fresh.select(*c.entries.columns))
    out = out_dir.rstrip("/")
    entries_path = write_version(entries, f"{out}/entries")
    libraries = c.library.unionByName(new_libs)
    # The library rows are published last, and only when every added row points at a known library.
    added = spark.read.parquet(entries_path).join(c.entries.select("id"), "id", "left_anti")
    assert_catalog_keys(libraries, added, c.archives.limit(0))
    library_path = write_version(libraries, f"{out}/library")
    return {"entries": entries_path, "library": library_path,
            "rejected": [r.asDict() for r in rejected.orderBy("csv_file").collect()]}


def restartable_scan_import_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a restartable import keeps, computed in one batch (the streaming job's end state)."""
    good, _ = sc.split_scan_rows(Catalog(spark, data_dir).scan_csv)
    return good.select(*sc.TYPED_COLUMNS)


def merge_scan_into_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scanned library and path: kept, updated or inserted, with the scan's values."""
    c = Catalog(spark, data_dir)
    return sc.merge_scan(c.entries, c.library, c.scan_csv).drop("entry_id")


def run_merge_scan_into_catalog(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the merged catalog as a new version.

    Kept and updated rows keep their entry ids, inserted rows get new ids, vanished files of scanned
    libraries are removed, and libraries that were not scanned stay as they are.
    """
    c = Catalog(spark, data_dir)
    merged = sc.merge_scan(c.entries, c.library, c.scan_csv)
    scanned = merged.select("library_id").distinct()
    # The whole row that the merge took its values from: the greatest by the same order.
    rest = ["parent_path", "name", "ext", "is_dir", "is_archive", "hash_algo"]
    detail = (sc.scanned_rows(c.scan_csv, c.library).groupBy("library_id", "full_path")
              .agg(F.max(F.struct("mtime", "size_bytes", "hash_value", *rest)).alias("_row"))
              .select("library_id", "full_path", *[f"_row.{name}" for name in rest]))
    notes = c.entries.select(F.col("id").alias("entry_id"), "extra_meta")
    m = merged.join(detail, ["library_id", "full_path"]).join(notes, "entry_id", "left")
    inserted = sc.with_new_ids(m.filter(F.col("origin") == "inserted").drop("entry_id"), c.entries,
                               ["library_id", "full_path"], last_id=last_used_id(spark, data_dir, "entries"))
    kept = m.filter(F.col("origin") != "inserted").withColumn("id", F.col("entry_id")).drop("entry_id")
    new_rows = kept.unionByName(inserted)
    untouched = c.entries.join(scanned, "library_id", "left_anti")
    dirs = c.entries.filter(F.col("is_dir") == 1).join(scanned, "library_id", "left_semi")
    table = (untouched.unionByName(dirs).unionByName(new_rows.select(*c.entries.columns))
             .select(*c.entries.columns))
    return write_version(table, f"{out_dir.rstrip('/')}/entries")


def plan_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged copies checked against the later scan: unchanged, changed, missing or not rescanned."""
    from dupewise.plans.dedupe import delete_plan

    c = Catalog(spark, data_dir)
    return sc.plan_drift(delete_plan(spark, data_dir), c.entries, c.library, c.scan_csv)


def incremental_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file of the rescanned libraries labelled new, changed, unchanged or removed."""
    c = Catalog(spark, data_dir)
    return sc.incremental_index(c.entries, c.library, c.scan_csv)


# ---- reference SQL --------------------------------------------------------------------------------------

_INT_OK = "({c} IS NULL OR {c} = '' OR regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*'))"
_ISO_OK = ("({c} IS NULL OR {c} = '' OR (regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
           " AND try_strptime({c}, '%Y-%m-%dT%H:%M:%S') IS NOT NULL))")
_ROW_OK = " AND ".join([_INT_OK.format(c="is_dir"), _INT_OK.format(c="is_archive"), _INT_OK.format(c="size_bytes"),
                        _ISO_OK.format(c="mtime_iso")])


def _int(c: str, blank: str = "NULL") -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN {blank} ELSE CAST(trim({c}, ' \t\n\r') AS BIGINT) END"


_TYPED = f"""
typed AS (
  SELECT csv_file, root_path, full_path, parent_path, name, NULLIF(ext, '') AS ext,
         CAST({_int('is_dir', '0')} AS INTEGER) AS is_dir, CAST({_int('is_archive', '0')} AS INTEGER) AS is_archive,
         {_int('size_bytes')} AS size_bytes,
         CASE WHEN mtime_iso IS NULL OR mtime_iso = '' THEN NULL
              ELSE CAST(epoch(strptime(mtime_iso, '%Y-%m-%dT%H:%M:%S')) AS DOUBLE) END AS mtime,
         NULLIF(hash_algo, '') AS hash_algo, NULLIF(hash_value, '') AS hash_value
  FROM scan_csv WHERE {_ROW_OK}
)"""

SCAN_SUMMARY_SQL = f"""
SELECT csv_file,
       count(*) FILTER (WHERE {_ROW_OK} AND COALESCE(CAST(NULLIF(trim(is_archive), '') AS BIGINT), 0) = 0) AS n_files,
       count(*) FILTER (WHERE {_ROW_OK} AND COALESCE(CAST(NULLIF(trim(is_archive), '') AS BIGINT), 0) = 1) AS n_archives,
       count(*) FILTER (WHERE NOT ({_ROW_OK})) AS n_errors,
       CAST(COALESCE(sum(CASE WHEN {_ROW_OK} THEN COALESCE(CAST(NULLIF(trim(size_bytes), '') AS BIGINT), 0) END), 0)
            AS BIGINT) AS n_bytes
FROM scan_csv GROUP BY csv_file
"""

PATH_PARTS_SQL = """
WITH r AS (
  SELECT csv_file, full_path, substr(full_path, length(root_path) + 2) AS rel FROM scan_csv
  WHERE starts_with(full_path, root_path || '/')
), p AS (
  SELECT csv_file, full_path,
         CASE WHEN strpos(rel, '/') = 0 THEN '.' ELSE regexp_extract(rel, '^(.*)/[^/]*$', 1) END AS parent_path,
         regexp_extract(rel, '[^/]*$') AS name
  FROM r
)
SELECT csv_file, full_path, parent_path, name,
       CASE WHEN regexp_matches(name, '^.+\\.[^.]+$') THEN lower(regexp_extract(name, '\\.([^.]+)$', 1)) END AS ext
FROM p
"""

IMPORT_SCAN_CSV_SQL = f"""
WITH bad AS (SELECT DISTINCT csv_file FROM scan_csv WHERE NOT ({_ROW_OK})),
files AS (SELECT DISTINCT csv_file FROM scan_csv WHERE csv_file NOT IN (SELECT csv_file FROM bad)),
ids AS (SELECT csv_file, (SELECT max(id) FROM library) + row_number() OVER (ORDER BY csv_file) AS library_id
        FROM files),
{_TYPED}
SELECT t.csv_file, CAST(i.library_id AS BIGINT) AS library_id, full_path, parent_path, name, ext, is_dir, is_archive,
       size_bytes, mtime, hash_algo, hash_value
FROM typed t JOIN ids i ON i.csv_file = t.csv_file
"""

RESTARTABLE_SCAN_IMPORT_SQL = f"""
WITH {_TYPED}
SELECT * FROM typed
"""

_SCAN_SIDE = f""",
roots AS (SELECT id AS library_id, regexp_replace(root_path, '/+$', '') AS root FROM library),
srows AS (SELECT r.library_id, t.* FROM typed t JOIN roots r ON r.root = t.root_path),
s AS (SELECT * EXCLUDE (k) FROM (
        SELECT library_id, full_path, mtime, size_bytes, hash_value,
               row_number() OVER (PARTITION BY library_id, full_path
                                  ORDER BY mtime DESC NULLS LAST, size_bytes DESC NULLS LAST,
                                           hash_value DESC NULLS LAST) AS k
        FROM srows) WHERE k = 1),
c AS (SELECT * EXCLUDE (k) FROM (
        SELECT library_id, full_path, id, size_bytes, mtime, hash_value,
               row_number() OVER (PARTITION BY library_id, full_path ORDER BY id DESC) AS k
        FROM entries WHERE is_dir = 0 AND library_id IN (SELECT DISTINCT library_id FROM srows)) WHERE k = 1)"""

MERGE_SCAN_INTO_CATALOG_SQL = "WITH " + _TYPED + _SCAN_SIDE + """
SELECT s.library_id, s.full_path,
       CASE WHEN c.id IS NULL THEN 'inserted'
            WHEN s.size_bytes IS NOT DISTINCT FROM c.size_bytes AND s.hash_value IS NOT DISTINCT FROM c.hash_value
                 AND s.mtime IS NOT DISTINCT FROM CAST(floor(c.mtime) AS DOUBLE) THEN 'kept'
            ELSE 'updated' END AS origin,
       s.size_bytes, s.mtime, s.hash_value
FROM s LEFT JOIN c ON c.library_id = s.library_id AND c.full_path = s.full_path
"""

INCREMENTAL_INDEX_SQL = "WITH " + _TYPED + _SCAN_SIDE + """
SELECT COALESCE(s.library_id, c.library_id) AS library_id, COALESCE(s.full_path, c.full_path) AS full_path,
       CASE WHEN c.id IS NULL THEN 'new' WHEN s.full_path IS NULL THEN 'removed'
            WHEN s.size_bytes = c.size_bytes AND CAST(floor(c.mtime) AS DOUBLE) = s.mtime THEN 'unchanged'
            ELSE 'changed' END AS status,
       CASE WHEN c.id IS NULL THEN s.hash_value WHEN s.full_path IS NULL THEN NULL
            WHEN s.size_bytes = c.size_bytes AND CAST(floor(c.mtime) AS DOUBLE) = s.mtime THEN c.hash_value
            ELSE s.hash_value END AS hash_value,
       (c.id IS NULL OR (s.full_path IS NOT NULL
         AND NOT COALESCE(s.size_bytes = c.size_bytes AND CAST(floor(c.mtime) AS DOUBLE) = s.mtime, FALSE)))
         AS needs_hash
FROM s FULL OUTER JOIN c ON c.library_id = s.library_id AND c.full_path = s.full_path
"""


def _plan_drift_sql() -> str:
    from dupewise.plans.dedupe import _PLAN, _with

    return _with(_PLAN) + "," + _TYPED + _SCAN_SIDE.replace(
        "library_id IN (SELECT DISTINCT library_id FROM srows)", "TRUE") + """
SELECT p.entry_id, p.library_id, p.full_path,
       CASE WHEN p.library_id NOT IN (SELECT DISTINCT library_id FROM srows) THEN 'not rescanned'
            WHEN s.full_path IS NULL THEN 'missing'
            WHEN s.size_bytes = p.size_bytes
                 AND s.mtime IS NOT DISTINCT FROM CAST(floor(e.mtime) AS DOUBLE)
                 AND (s.hash_value IS NULL OR s.hash_value = p.hash_value) THEN 'unchanged'
            ELSE 'changed' END AS status,
       s.size_bytes AS scan_size_bytes, s.hash_value AS scan_hash_value
FROM plan p JOIN entries e ON e.id = p.entry_id
LEFT JOIN s ON s.library_id = p.library_id AND s.full_path = p.full_path
WHERE p.delete_flag = 1
"""


PLAN_DRIFT_SQL = _plan_drift_sql()

