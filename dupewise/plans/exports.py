"""CSV exports and imports in the scanner's layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupewise.functions.paths import strip_trailing_sep
from dupewise.functions.values import epoch_to_text, int_text_ok, is_blank
from dupewise.operators.plan import REVIEW_COLUMNS, review_plan
from dupewise.operators.members import assert_catalog_keys
from dupewise.operators.scans import split_scan_rows, with_new_ids
from dupewise.plans.dedupe import _PLAN, _with, delete_plan
from dupewise.session import work_dir
from dupewise.sources.csv_io import ENTRIES_CSV_COLUMNS, MEMBERS_CSV_COLUMNS, read_csv_text, write_csv_file
from dupewise.plans.versions import write_version
from dupewise.sources.tables import Catalog

FLOAT_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def entries_csv_rows(entries: DataFrame, library: DataFrame, library_id: int) -> DataFrame:
    """One library's entries in the scanner's entries-CSV layout."""
    e = entries.filter(F.col("library_id") == library_id)
    roots = library.select(F.col("id").alias("library_id"), strip_trailing_sep("root_path").alias("root_path"))
    rows = e.join(roots, "library_id")
    return rows.select("root_path", "full_path", "parent_path", "name", "ext", "is_dir", "is_archive", "size_bytes",
                       epoch_to_text("mtime").alias("mtime_iso"), "hash_algo", "hash_value")


def export_entries(entries: DataFrame, library: DataFrame, library_id: int, target: str) -> str:
    """Write one library's entries as a scanner CSV file (BOM, header, CRLF) in place of an earlier export."""
    return write_csv_file(entries_csv_rows(entries, library, library_id), target)


def export_entries_csv(spark: SparkSession, data_dir: str, library_id: int = 3) -> DataFrame:
    """Export library 3 as scanner CSV and read the file back as text."""
    c = Catalog(spark, data_dir)
    path = export_entries(c.entries, c.library, library_id, work_dir(spark, "export-entries") + "/entries.csv")
    back = read_csv_text(spark, path)
    return back.select([F.coalesce(F.col(col), F.lit("")).alias(col) for col in ENTRIES_CSV_COLUMNS])


def export_review(plan: DataFrame, target: str) -> str:
    """Write the reviewable list (flagged, guarded rows) sorted by hash, group size desc, path, as one file."""
    return write_csv_file(review_plan(plan, ordered=True), target)


def export_review_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the review list as CSV and read it back with its types restored."""
    path = export_review(delete_plan(spark, data_dir), work_dir(spark, "export-review") + "/review.csv")
    back = read_csv_text(spark, path)
    types = {"id": "bigint", "library_id": "bigint", "size_bytes": "bigint", "group_size": "bigint",
             "is_keep": "int", "delete_flag": "int", "verify_flag": "int", "rn": "int"}
    return back.select([F.col(c).cast(types.get(c, "string")).alias(c) for c in REVIEW_COLUMNS])


class BadMemberFile(ValueError):
    """A member CSV holds a non-numeric size or time; the whole file is rejected."""


def member_rows(csv_rows: DataFrame, library_id: int) -> DataFrame:
    """Typed member rows of a member CSV read as text (blank -> NULL, '0' stays 0)."""
    def blank_null(c):
        return F.when(is_blank(F.col(c)), F.lit(None).cast("string")).otherwise(F.col(c))

    return csv_rows.select(
        F.lit(library_id).cast("bigint").alias("library_id"), "archive_full_path",
        F.lit(None).cast("bigint").alias("archive_entry_id"), "member_path",
        F.when(is_blank("member_size"), None).otherwise(F.trim("member_size")).cast("bigint").alias("member_size"),
        F.when(is_blank("member_mtime"), None).otherwise(F.trim("member_mtime")).cast("double")
        .alias("member_mtime"),
        blank_null("hash_algo").alias("hash_algo"), blank_null("hash_value").alias("hash_value"))


def bad_member_lines(csv_rows: DataFrame) -> DataFrame:
    size_ok = int_text_ok("member_size")
    mtime_ok = is_blank("member_mtime") | F.col("member_mtime").rlike(FLOAT_TEXT)
    return csv_rows.filter(~(size_ok & mtime_ok))


def import_members(spark: SparkSession, csv_path: str, library_id: int) -> DataFrame:
    """Read a scanner member CSV for one library; raise when any size or time is not a number."""
    rows = read_csv_text(spark, csv_path).select(*MEMBERS_CSV_COLUMNS)
    bad = bad_member_lines(rows).limit(1).collect()
    if bad:
        raise BadMemberFile(f"non-numeric member size or time in {csv_path}: {bad[0].asDict()}")
    return member_rows(rows, library_id)


def run_import_members(spark: SparkSession, data_dir: str, csv_path: str, library_id: int, out_dir: str) -> str:
    """Append a member CSV file's rows to the member table as a new version, with new unique ids.

    A bad number anywhere rejects the whole file before anything is written.
    """
    c = Catalog(spark, data_dir)
    rows = import_members(spark, csv_path, library_id).withColumn("extra_meta", F.lit(None).cast("string"))
    fresh = with_new_ids(rows, c.archives, ["archive_full_path", "member_path", "member_size"])
    table = c.archives.unionByName(fresh.select(*c.archives.columns))
    assert_catalog_keys(c.library, c.entries, fresh.select(*c.archives.columns))
    return write_version(table, f"{out_dir.rstrip('/')}/archives")


def members_csv_rows(archives: DataFrame, library_id: int, root_path: str) -> DataFrame:
    """A library's member rows in the scanner's member-CSV layout."""
    a = archives.filter(F.col("library_id") == library_id)
    return a.select(F.lit(root_path).alias("root_path"), "archive_full_path", "member_path", "member_size",
                    "member_mtime", "hash_algo", "hash_value")


EXPORT_ENTRIES_CSV_SQL = """
SELECT regexp_replace(l.root_path, '/+$', '') AS root_path, e.full_path, e.parent_path, e.name,
       COALESCE(e.ext, '') AS ext, CAST(e.is_dir AS VARCHAR) AS is_dir, CAST(e.is_archive AS VARCHAR) AS is_archive,
       COALESCE(CAST(e.size_bytes AS VARCHAR), '') AS size_bytes,
       COALESCE(strftime(to_timestamp(floor(e.mtime)), '%Y-%m-%dT%H:%M:%S'), '') AS mtime_iso,
       COALESCE(e.hash_algo, '') AS hash_algo, COALESCE(e.hash_value, '') AS hash_value
FROM entries e JOIN library l ON l.id = e.library_id WHERE e.library_id = 3
"""

EXPORT_REVIEW_CSV_SQL = _with(_PLAN) + """
SELECT id, hash_value, library_id, full_path, size_bytes, group_size, is_keep, delete_flag, verify_flag,
       safety_status, rn
FROM plan WHERE delete_flag = 1 AND safety_status = 'OK'
"""


def import_entries_csv(spark: SparkSession, csv_path: str, library_id: int) -> tuple[DataFrame, DataFrame]:
    """Read a scanner entries CSV for one library: (typed rows, rows rejected with their first bad field).

    Columns bind by header name, so reordered files load; ``mtime`` comes from ``mtime_iso`` (UTC).
    Callers keep the file out of the catalog when any row is rejected.
    """
    rows = read_csv_text(spark, csv_path).select(*ENTRIES_CSV_COLUMNS).withColumn("csv_file", F.lit(csv_path))
    good, bad = split_scan_rows(rows)
    typed = good.select(F.lit(library_id).cast("bigint").alias("library_id"), "full_path", "parent_path", "name",
                        "ext", "is_dir", "is_archive", "size_bytes", "mtime", "hash_algo", "hash_value")
    return typed, bad
