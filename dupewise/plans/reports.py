"""Reports over the catalog: storage, quality, folders, archives and members.

Jobs take ``(spark, data_dir)`` and return lazy DataFrames; ``*_SQL`` constants state each result in plain
SQL over tables named like the relations, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupewise.operators import folders as fold
from dupewise.operators import members as mem
from dupewise.operators import reports as rep
from dupewise.operators import duplicates as dup
from dupewise.plans.dedupe import _CANDIDATES, _PLAN, _with, delete_plan
from dupewise.plans.versions import write_version
from dupewise.sources.csv_io import write_csv
from dupewise.sources.tables import Catalog

# Extensions kept by the extension filter, as a user would type them.
DEFAULT_EXTS = ".mp3,.wav"


def storage_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes per extension across the catalog."""
    return rep.storage_by_extension(Catalog(spark, data_dir).entries)


def storage_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes held directly in each folder."""
    return rep.storage_by_folder(Catalog(spark, data_dir).entries)


def storage_by_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per library: files, bytes, archives and distinct contents."""
    c = Catalog(spark, data_dir)
    return rep.storage_by_library(c.entries, c.library)


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per library the defects that limit duplicate detection."""
    return rep.catalog_quality_report(Catalog(spark, data_dir).entries)


def catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each library with its entry and member counts, as a load check."""
    c = Catalog(spark, data_dir)
    return rep.catalog_counts(c.library, c.entries, c.archives)


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """File sizes per extension in powers of two."""
    return rep.size_histogram(Catalog(spark, data_dir).entries)


def mtime_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes per library and year last modified."""
    return rep.mtime_year_profile(Catalog(spark, data_dir).entries)


def largest_files(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten largest files of each library."""
    return rep.largest_files(Catalog(spark, data_dir).entries, k)


def files_needing_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unhashed files whose size another file shares."""
    return rep.files_needing_hash(Catalog(spark, data_dir).entries)


def case_insensitive_path_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths of one library that differ only by letter case."""
    return rep.case_insensitive_path_collisions(Catalog(spark, data_dir).entries)


def reimported_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roots imported as several libraries and the paths they repeat."""
    c = Catalog(spark, data_dir)
    return rep.reimported_roots(c.library, c.entries)


def snapshot_diff(spark: SparkSession, data_dir: str, old_library: int = 2, new_library: int = 7) -> DataFrame:
    """Paths of two imports of one root labelled added, removed, modified or unchanged."""
    return rep.snapshot_diff(Catalog(spark, data_dir).entries, old_library, new_library)


def classify_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive flag by extension and whether it agrees with the stored one."""
    return rep.classify_archives(Catalog(spark, data_dir).entries)


def format_mtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modification times as UTC ISO text."""
    return rep.format_mtime(Catalog(spark, data_dir).entries)


def filter_extensions(spark: SparkSession, data_dir: str, exts: str = DEFAULT_EXTS) -> DataFrame:
    """Archives plus loose files of the chosen extensions."""
    return rep.filter_extensions(Catalog(spark, data_dir).entries, rep.parse_ext_list(exts))


def duplicate_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate ratio and reclaimable bytes per library and overall."""
    return rep.duplicate_savings(Catalog(spark, data_dir).entries, delete_plan(spark, data_dir))


def run_duplicate_savings(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Export the savings report as one CSV file."""
    return write_csv(duplicate_savings(spark, data_dir).orderBy(F.col("library_id").asc_nulls_last()), out_path)


def duplicate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical archive files stored in several places."""
    return dup.duplicate_archives(Catalog(spark, data_dir).entries)


def stale_hash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes recorded with several sizes."""
    return dup.stale_hash_groups(Catalog(spark, data_dir).entries)


def same_name_different_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names seen with several contents."""
    return dup.same_name_different_content(Catalog(spark, data_dir).entries)


def folder_tree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """File counts and bytes rolled up the folder tree."""
    return fold.folder_tree_sizes(Catalog(spark, data_dir).entries)


def duplicate_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folders whose direct files match another folder's exactly."""
    return fold.duplicate_folders(Catalog(spark, data_dir).entries)


def library_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents and bytes shared by each pair of libraries."""
    return fold.library_overlap(Catalog(spark, data_dir).entries)


def contained_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folders whose every file also lies in one other, fuller folder."""
    return fold.contained_folders(Catalog(spark, data_dir).entries)


def files_without_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose content would be lost with their drive."""
    c = Catalog(spark, data_dir)
    return fold.files_without_backup(c.entries, c.library)


def candidate_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loose files and members sharing size and extension."""
    c = Catalog(spark, data_dir)
    return mem.candidate_duplicates(c.entries, c.archives)


def member_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical members stored in several archives."""
    return mem.member_duplicates(Catalog(spark, data_dir).archives)


def members_matching_loose_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose content already exists as a loose file."""
    c = Catalog(spark, data_dir)
    return mem.members_matching_loose_files(c.archives, c.entries)


def fully_extracted_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives whose every member exists as a loose file."""
    c = Catalog(spark, data_dir)
    return mem.fully_extracted_archives(c.archives, c.entries)


def orphan_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives whose member rows outlive the archive's catalog entry."""
    c = Catalog(spark, data_dir)
    return mem.orphan_members(c.archives, c.entries)


def link_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member row's link to its archive's catalog entry."""
    c = Catalog(spark, data_dir)
    return mem.link_members(c.archives, c.entries).select("id", "archive_entry_id")


def run_link_members(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the linked member table as a new version."""
    c = Catalog(spark, data_dir)
    return write_version(mem.link_members(c.archives, c.entries), f"{out_dir.rstrip('/')}/archives")


def duplicate_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member paths recorded more than once in one archive of one library (a doubled listing)."""
    return mem.duplicate_archive_members(Catalog(spark, data_dir).archives)


def member_hash_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per library the share of archive members that carry a content hash."""
    return mem.member_hash_coverage(Catalog(spark, data_dir).archives)


def catalog_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken references between libraries, entries and archive members."""
    c = Catalog(spark, data_dir)
    return mem.catalog_key_check(c.library, c.entries, c.archives)


# ---- reference SQL --------------------------------------------------------------------------------------

_CURRENT = """
cur AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY full_path ORDER BY library_id DESC, id DESC) AS k
    FROM entries WHERE is_dir = 0) WHERE k = 1
)"""

STORAGE_BY_EXTENSION_SQL = "WITH " + _CURRENT + """
SELECT lower(ext) AS ext, count(*) AS n_files, CAST(COALESCE(sum(size_bytes), 0) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE size_bytes IS NULL) AS n_unknown_size
FROM cur GROUP BY lower(ext)
"""

STORAGE_BY_FOLDER_SQL = "WITH " + _CURRENT + """
SELECT library_id, parent_path, count(*) AS n_files, CAST(COALESCE(sum(size_bytes), 0) AS BIGINT) AS total_bytes
FROM cur GROUP BY library_id, parent_path
"""

STORAGE_BY_LIBRARY_SQL = "WITH " + _CURRENT + """
SELECT l.id, l.name,
       CAST(count(c.id) AS BIGINT) AS n_files, CAST(COALESCE(sum(c.size_bytes), 0) AS BIGINT) AS total_bytes,
       CAST(count(*) FILTER (WHERE c.is_archive = 1) AS BIGINT) AS n_archives,
       CAST(count(DISTINCT CASE WHEN c.hash_value <> '' THEN c.hash_value END) AS BIGINT) AS n_distinct_hashes
FROM library l LEFT JOIN cur c ON c.library_id = l.id GROUP BY l.id, l.name
"""

CATALOG_QUALITY_REPORT_SQL = """
WITH shared AS (SELECT full_path FROM entries GROUP BY full_path HAVING count(*) > 1)
SELECT library_id, count(*) AS n_rows,
       count(*) FILTER (WHERE is_dir = 1) AS n_dirs,
       count(*) FILTER (WHERE hash_value IS NULL) AS n_null_hash,
       count(*) FILTER (WHERE hash_value = '') AS n_empty_hash,
       count(*) FILTER (WHERE size_bytes IS NULL) AS n_null_size,
       count(*) FILTER (WHERE mtime IS NULL) AS n_null_mtime,
       count(*) FILTER (WHERE mtime = 0) AS n_zero_mtime,
       count(*) FILTER (WHERE full_path IN (SELECT full_path FROM shared)) AS n_shared_paths
FROM entries GROUP BY library_id
"""

CATALOG_COUNTS_SQL = """
SELECT l.id, l.name, l.root_path,
       (SELECT count(*) FROM entries e WHERE e.library_id = l.id) AS n_entries,
       (SELECT count(*) FROM archives a WHERE a.library_id = l.id) AS n_members
FROM library l
"""

SIZE_HISTOGRAM_SQL = "WITH " + _CURRENT + """
SELECT lower(ext) AS ext,
       CAST(CASE WHEN size_bytes > 0 THEN bit_length(bin(size_bytes)) / 8 - 1 ELSE -1 END AS INTEGER) AS bucket,
       count(*) AS n_files, sum(size_bytes) AS total_bytes
FROM cur WHERE size_bytes IS NOT NULL GROUP BY 1, 2
"""

MTIME_YEAR_PROFILE_SQL = "WITH " + _CURRENT + """
SELECT library_id, CAST(year(to_timestamp(floor(mtime))) AS INTEGER) AS year, count(*) AS n_files,
       CAST(COALESCE(sum(size_bytes), 0) AS BIGINT) AS total_bytes
FROM cur GROUP BY 1, 2
"""

LARGEST_FILES_SQL = "WITH " + _CURRENT + """
SELECT library_id, size_rank, id, full_path, size_bytes FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY library_id ORDER BY size_bytes DESC, id) AS INTEGER) AS size_rank
  FROM cur WHERE size_bytes IS NOT NULL) WHERE size_rank <= 10
"""

FILES_NEEDING_HASH_SQL = "WITH " + _CURRENT + """,
sized AS (SELECT * FROM cur WHERE size_bytes IS NOT NULL),
n AS (SELECT size_bytes, count(*) AS n_same_size FROM sized GROUP BY size_bytes HAVING count(*) >= 2)
SELECT s.id, s.library_id, s.full_path, s.size_bytes, n.n_same_size
FROM sized s JOIN n ON n.size_bytes = s.size_bytes
WHERE s.hash_value IS NULL OR s.hash_value = ''
"""

CASE_INSENSITIVE_PATH_COLLISIONS_SQL = """
SELECT library_id, lower(full_path) AS path_lower, count(DISTINCT full_path) AS n_variants, count(*) AS n_rows
FROM entries GROUP BY 1, 2 HAVING count(DISTINCT full_path) >= 2
"""

REIMPORTED_ROOTS_SQL = """
WITH r AS (SELECT id, regexp_replace(root_path, '/+$', '') AS root FROM library),
multi AS (SELECT root, list_sort(list(id)) AS library_ids FROM r GROUP BY root HAVING count(*) >= 2),
shared AS (
  SELECT r.root, e.full_path FROM entries e JOIN r ON r.id = e.library_id
  WHERE r.root IN (SELECT root FROM multi)
  GROUP BY r.root, e.full_path HAVING count(DISTINCT e.library_id) >= 2
)
SELECT m.root, m.library_ids, (SELECT count(*) FROM shared s WHERE s.root = m.root) AS n_shared_paths
FROM multi m
"""

SNAPSHOT_DIFF_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY full_path ORDER BY id DESC) AS k
                          FROM entries WHERE library_id = 2 AND is_dir = 0) WHERE k = 1),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY full_path ORDER BY id DESC) AS k
                     FROM entries WHERE library_id = 7 AND is_dir = 0) WHERE k = 1)
SELECT COALESCE(o.full_path, n.full_path) AS full_path,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
            WHEN o.size_bytes IS NOT DISTINCT FROM n.size_bytes AND o.hash_value IS NOT DISTINCT FROM n.hash_value
                 AND o.mtime IS NOT DISTINCT FROM n.mtime THEN 'unchanged' ELSE 'modified' END AS status,
       o.id AS old_id, n.id AS new_id
FROM o FULL OUTER JOIN n ON o.full_path = n.full_path
"""

CLASSIFY_ARCHIVES_SQL = """
SELECT id, ext, CASE WHEN ext IN ('zip', 'rar', '7z', 'tar', 'tgz') THEN 1 ELSE 0 END AS is_archive_by_ext,
       CASE WHEN (CASE WHEN ext IN ('zip', 'rar', '7z', 'tar', 'tgz') THEN 1 ELSE 0 END) = is_archive THEN 1 ELSE 0 END
         AS agrees
FROM entries
"""

FORMAT_MTIME_SQL = """
SELECT id, mtime, strftime(to_timestamp(floor(mtime)), '%Y-%m-%dT%H:%M:%S') AS mtime_iso FROM entries
"""

FILTER_EXTENSIONS_SQL = """
SELECT id, full_path, ext, is_archive FROM entries
WHERE is_dir = 0 AND (is_archive = 1 OR lower(ext) IN ('mp3', 'wav'))
"""

DUPLICATE_SAVINGS_SQL = _with(_PLAN) + """,
h AS (SELECT library_id, count(*) AS hashed_files FROM cand GROUP BY library_id),
f AS (SELECT library_id, count(*) AS flagged_files, sum(bytes_to_free) AS freed FROM plan
      WHERE delete_flag = 1 GROUP BY library_id),
per AS (SELECT h.library_id, h.hashed_files, COALESCE(f.flagged_files, 0) AS flagged_files,
               CAST(COALESCE(f.freed, 0) AS BIGINT) AS reclaimable_bytes
        FROM h LEFT JOIN f ON f.library_id = h.library_id),
allrows AS (SELECT * FROM per UNION ALL
            SELECT NULL, sum(hashed_files), sum(flagged_files), sum(reclaimable_bytes) FROM per)
SELECT library_id, CAST(hashed_files AS BIGINT) AS hashed_files, CAST(flagged_files AS BIGINT) AS flagged_files,
       CAST(flagged_files AS DOUBLE) / hashed_files AS duplicate_ratio, CAST(reclaimable_bytes AS BIGINT)
         AS reclaimable_bytes
FROM allrows
"""

DUPLICATE_ARCHIVES_SQL = _with(_CANDIDATES) + """,
a AS (SELECT * FROM cand WHERE is_archive = 1),
n AS (SELECT size_bytes, hash_value, count(*) AS n_copies FROM a GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT a.id, a.library_id, a.full_path, a.size_bytes, a.hash_value, n.n_copies
FROM a JOIN n ON n.size_bytes = a.size_bytes AND n.hash_value = a.hash_value
"""

STALE_HASH_GROUPS_SQL = _with(_CANDIDATES) + """
SELECT hash_value, count(DISTINCT size_bytes) AS n_sizes, count(*) AS n_files, min(size_bytes) AS min_size,
       max(size_bytes) AS max_size
FROM cand GROUP BY hash_value HAVING count(DISTINCT size_bytes) >= 2
"""

SAME_NAME_DIFFERENT_CONTENT_SQL = _with(_CANDIDATES) + """
SELECT lower(name) AS name_lower, count(*) AS n_files,
       count(DISTINCT (size_bytes, hash_value)) AS n_contents,
       count(DISTINCT (library_id, parent_path)) AS n_folders
FROM cand GROUP BY lower(name) HAVING count(DISTINCT (size_bytes, hash_value)) >= 2
"""

FOLDER_TREE_SIZES_SQL = "WITH " + _CURRENT + """,
anc AS (
  SELECT library_id, size_bytes, '.' AS folder, 0 AS depth FROM cur
  UNION ALL
  SELECT library_id, size_bytes, array_to_string(string_split(parent_path, '/')[1:i], '/') AS folder, i AS depth
  FROM cur, range(1, len(string_split(parent_path, '/')) + 1) AS t(i)
  WHERE parent_path <> '.'
)
SELECT library_id, folder, CAST(depth AS INTEGER) AS depth, count(*) AS n_files,
       CAST(COALESCE(sum(size_bytes), 0) AS BIGINT) AS total_bytes
FROM anc GROUP BY 1, 2, 3
"""

DUPLICATE_FOLDERS_SQL = _with(_CANDIDATES) + """,
excluded AS (
  SELECT DISTINCT e.library_id, e.parent_path FROM entries e
  WHERE e.is_dir = 0 AND e.id NOT IN (SELECT id FROM cand)
),
kept AS (SELECT c.* FROM cand c ANTI JOIN excluded x ON x.library_id = c.library_id
         AND x.parent_path = c.parent_path),
sig AS (
  SELECT library_id, parent_path, count(*) AS n_files,
         list_sort(list(DISTINCT CAST(size_bytes AS VARCHAR) || ':' || hash_value)) AS s
  FROM kept GROUP BY 1, 2
  HAVING count(DISTINCT (size_bytes, hash_value)) >= 2
),
g AS (SELECT s, count(*) AS nf FROM sig GROUP BY s HAVING count(*) >= 2)
SELECT sig.library_id, sig.parent_path, sig.n_files, g.nf - 1 AS n_twins FROM sig JOIN g ON g.s = sig.s
"""

CONTAINED_FOLDERS_SQL = _with(_CANDIDATES) + """,
sets AS (SELECT library_id, parent_path, list(DISTINCT CAST(size_bytes AS VARCHAR) || ':' || hash_value) AS s
         FROM cand GROUP BY ALL),
whole AS (SELECT * FROM sets WHERE len(s) >= 2 AND (library_id, parent_path) NOT IN (
            SELECT (library_id, parent_path) FROM entries WHERE is_dir = 0 AND id NOT IN (SELECT id FROM cand)))
SELECT a.library_id, a.parent_path, CAST(len(a.s) AS BIGINT) AS n_contents, count(*) AS n_containers,
       first(b.library_id ORDER BY len(b.s), b.library_id, b.parent_path) AS container_library_id,
       first(b.parent_path ORDER BY len(b.s), b.library_id, b.parent_path) AS container_path
FROM whole a JOIN sets b ON len(b.s) > len(a.s) AND list_has_all(b.s, a.s)
GROUP BY a.library_id, a.parent_path, a.s
"""

FILES_WITHOUT_BACKUP_SQL = """
WITH placed AS (
  SELECT e.id, regexp_replace(l.root_path, '/+$', '') AS drive, e.full_path, e.size_bytes, e.hash_value
  FROM entries e JOIN library l ON l.id = e.library_id
  WHERE e.is_dir = 0 AND e.hash_value <> '' AND e.size_bytes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY e.full_path ORDER BY e.library_id DESC, e.id DESC) = 1)
SELECT p.id, p.drive, p.full_path, p.size_bytes,
       (SELECT count(*) FROM placed o WHERE o.size_bytes = p.size_bytes AND o.hash_value = p.hash_value) AS copies_on_drive
FROM placed p WHERE NOT EXISTS (FROM placed o WHERE o.size_bytes = p.size_bytes AND o.hash_value = p.hash_value
                                AND o.drive <> p.drive)
"""

LIBRARY_OVERLAP_SQL = _with(_CANDIDATES) + """,
held AS (SELECT DISTINCT library_id, size_bytes, hash_value FROM cand)
SELECT a.library_id AS library_a, b.library_id AS library_b, count(*) AS shared_contents,
       sum(a.size_bytes) AS shared_bytes
FROM held a JOIN held b ON a.size_bytes = b.size_bytes AND a.hash_value = b.hash_value
 AND a.library_id < b.library_id
GROUP BY 1, 2
"""

_MEMBER_EXT = ("CASE WHEN regexp_matches(regexp_extract(member_path, '[^/]*$'), '^.+\\.[^.]+$') "
               "THEN lower(regexp_extract(regexp_extract(member_path, '[^/]*$'), '\\.([^.]+)$', 1)) END")

CANDIDATE_DUPLICATES_SQL = """
WITH items AS (
  SELECT 'entry' AS source, id AS row_id, size_bytes, lower(ext) AS ext FROM entries
  WHERE is_dir = 0 AND is_archive = 0
  UNION ALL
  SELECT 'member', id, member_size, """ + _MEMBER_EXT + """ FROM archives
),
i AS (SELECT * FROM items WHERE size_bytes IS NOT NULL AND ext IS NOT NULL),
n AS (SELECT size_bytes, ext, count(*) AS n_items FROM i GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT i.source, i.row_id, i.size_bytes, i.ext, n.n_items FROM i JOIN n USING (size_bytes, ext)
"""

MEMBER_DUPLICATES_SQL = """
WITH m AS (SELECT * FROM archives WHERE hash_value IS NOT NULL AND hash_value <> '' AND member_size IS NOT NULL),
n AS (SELECT member_size, hash_value, count(DISTINCT (library_id, archive_full_path)) AS n_archives
      FROM m GROUP BY 1, 2 HAVING count(DISTINCT (library_id, archive_full_path)) >= 2)
SELECT m.id, m.archive_full_path, m.member_path, n.n_archives FROM m JOIN n USING (member_size, hash_value)
"""

_LOOSE = _CANDIDATES + """,
loose AS (SELECT * FROM cand WHERE is_archive = 0),
m AS (SELECT * FROM archives WHERE hash_value IS NOT NULL AND hash_value <> '' AND member_size IS NOT NULL)"""

MEMBERS_MATCHING_LOOSE_FILES_SQL = _with(_LOOSE) + """
SELECT m.id AS member_id, m.archive_full_path, m.member_path, l.id AS entry_id, l.full_path, l.size_bytes
FROM m JOIN loose l ON l.size_bytes = m.member_size AND l.hash_value = m.hash_value
"""

FULLY_EXTRACTED_ARCHIVES_SQL = _with(_LOOSE) + """,
matched AS (SELECT DISTINCT m.id FROM m JOIN loose l ON l.size_bytes = m.member_size
            AND l.hash_value = m.hash_value)
SELECT a.library_id, a.archive_full_path, count(*) AS n_members, sum(a.member_size) AS member_bytes
FROM archives a GROUP BY 1, 2
HAVING count(*) = count(*) FILTER (WHERE a.id IN (SELECT id FROM matched))
"""

ORPHAN_MEMBERS_SQL = """
SELECT a.library_id, a.archive_full_path, count(*) AS n_members,
       CAST(COALESCE(sum(a.member_size), 0) AS BIGINT) AS member_bytes
FROM archives a
WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.library_id = a.library_id AND e.full_path = a.archive_full_path)
GROUP BY 1, 2
"""

LINK_MEMBERS_SQL = """
SELECT a.id, (SELECT max(e.id) FROM entries e WHERE e.library_id = a.library_id AND e.is_archive = 1
              AND e.full_path = a.archive_full_path) AS archive_entry_id
FROM archives a
"""

DUPLICATE_ARCHIVE_MEMBERS_SQL = """
SELECT library_id, archive_full_path, member_path, count(*) AS n_rows FROM archives
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

MEMBER_HASH_COVERAGE_SQL = """
SELECT library_id, count(DISTINCT archive_full_path) AS n_archives, count(*) AS n_members,
       count(*) FILTER (WHERE hash_value IS NOT NULL AND hash_value <> '' AND member_size IS NOT NULL) AS n_hashed,
       CAST(count(*) FILTER (WHERE hash_value IS NOT NULL AND hash_value <> '' AND member_size IS NOT NULL) AS DOUBLE)
         / count(*) AS hashed_share
FROM archives GROUP BY library_id
"""

CATALOG_KEY_CHECK_SQL = """
SELECT 'entries' AS table_name, id AS row_id, 'unknown library' AS problem FROM entries
WHERE library_id NOT IN (SELECT id FROM library)
UNION ALL
SELECT 'archives', id, 'unknown library' FROM archives WHERE library_id NOT IN (SELECT id FROM library)
UNION ALL
SELECT 'archives', a.id, 'unknown archive entry' FROM archives a
WHERE a.archive_entry_id IS NOT NULL AND a.archive_entry_id NOT IN (SELECT id FROM entries)
UNION ALL
SELECT 'archives', a.id, 'archive path mismatch' FROM archives a JOIN entries e ON e.id = a.archive_entry_id
WHERE e.full_path <> a.archive_full_path
UNION ALL
SELECT 'archives', a.id, 'archive not in catalog' FROM archives a
WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.library_id = a.library_id AND e.full_path = a.archive_full_path)
"""
