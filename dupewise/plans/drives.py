"""Jobs that bring a drive into the catalog and keep it up to date.

``data_dir`` is a catalog folder that is read, ``out_dir`` one that gets new table versions. When both are the same
folder, the next job goes on from what this one wrote. Every job writes the rows first and the library row last, so
a stopped import leaves no library behind. Nothing here changes a file on the drive.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dupewise.functions.paths import strip_trailing_sep
from dupewise.functions.values import epoch_to_text
from dupewise.operators.blocks import linked_contents
from dupewise.operators.duplicates import rank_duplicates
from dupewise.operators.members import assert_catalog_keys, link_members
from dupewise.operators.moves import match_moves
from dupewise.operators.plan import build_delete_plan
from dupewise.operators.scans import max_id, with_new_ids
from dupewise.plans.dedupe import PLAN_CLOCK, check_plan
from dupewise.plans.exports import import_entries_csv, import_members
from dupewise.plans.maintenance import with_new_library
from dupewise.plans.versions import last_used_id, latest_version, write_version
from dupewise.session import materialize
from dupewise.sources import archive_files, filesystem
from dupewise.sources.csv_io import FLAT_CSV_COLUMNS, read_csv_text, write_csv_file
from dupewise.sources.tables import Catalog, conform

# Archives whose members are read from the file itself.
OPENED = r"(?i)\.(zip|tar|tgz)\z"


class BadScanFile(ValueError):
    """A scanner CSV file holds a number or time that can't be read; the whole import is rejected."""


def _now() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")


def _under(path: str, old_root: str, new_root: str) -> Column:
    """The path below one root, moved below another."""
    return F.concat(F.lit(new_root.rstrip("/")), F.expr(f"substring({path}, {len(old_root.rstrip('/')) + 1})"))


def _entry_rows(files: DataFrame, root: str, root_path: str, library_id: int, algo: str) -> DataFrame:
    """Scanned files as catalog entries; ``id`` and ``extra_meta`` are taken over where present."""
    keep = [c for c in ("id", "extra_meta") if c in files.columns]
    rows = files.select(F.lit(library_id).cast("bigint").alias("library_id"),
                        _under("path", root, root_path).alias("full_path"), *filesystem.path_columns(), F.lit(0).alias("is_dir"),
                        "size_bytes", "mtime", F.lit(algo).alias("hash_algo"), "hash_value", *keep)
    return rows if "extra_meta" in keep else rows.withColumn("extra_meta", F.lit(None).cast("string"))


def _listed_members(entries: DataFrame, root: str, root_path: str) -> DataFrame:
    """What the archives among some entries hold, with ``archive_path`` as the catalog writes it; written once."""
    files = entries.filter(F.col("is_archive") == 1).select(_under("full_path", root_path, root).alias("path"))
    listed = materialize(archive_files.list_archive_members(files), "members")
    return listed.withColumn("archive_path", _under("archive_path", root, root_path))


def _member_rows(listed: DataFrame, entries: DataFrame, library_id: int) -> DataFrame:
    """Listed members, without folders, as rows of the member table linked to their archive's entry."""
    null_text = F.lit(None).cast("string")
    rows = listed.filter(F.col("error").isNull() & (F.col("is_dir") == 0)).select(
        F.lit(library_id).cast("bigint").alias("library_id"), F.col("archive_path").alias("archive_full_path"),
        F.lit(None).cast("bigint").alias("archive_entry_id"), "member_path", "member_size", "member_mtime",
        null_text.alias("hash_algo"), null_text.alias("hash_value"), null_text.alias("extra_meta"), "member_index")
    return link_members(rows, entries)


def _problems(frame: DataFrame, out_dir: str, name: str) -> str:
    return write_version(frame, f"{out_dir.rstrip('/')}/{name}")


def _archive_problems(read: DataFrame) -> DataFrame:
    return read.filter(F.col("error").isNotNull()).select("archive_path", "member_path", "error")


def index_drive(spark: SparkSession, root: str, data_dir: str, out_dir: str, root_path: str | None = None,
                name: str | None = None, note: str | None = None, clock: str | None = None,
                algo: str = "md5") -> dict:
    """Scan a folder tree, hash its files, list its archives and add all that as a new library.

    ``root_path`` is the root that the catalog records, if it isn't ``root`` itself. Returns the library's id and
    the folders written: entries, archives, library, and the reports of skipped or unreadable files
    (``scan_report``) and of archives that can't be listed (``archive_report``).
    """
    c, out = Catalog(spark, data_dir), out_dir.rstrip("/")
    root = os.path.abspath(root)
    root_path = (root_path or root).rstrip("/") or "/"
    libraries = materialize(with_new_library(c.library, name or os.path.basename(root_path), root_path, note, clock or _now(),
                                             last_used_id(spark, data_dir, "library")), "library")
    library_id = max_id(libraries)
    scan = filesystem.scan_tree(spark, [root], algo)
    done = {"library_id": library_id, "scan_report": _problems(filesystem.scan_problems(scan), out, "scan_report")}

    files = _entry_rows(filesystem.readable(scan), root, root_path, library_id, algo)
    fresh = with_new_ids(files, c.entries, ["full_path"], last_id=last_used_id(spark, data_dir, "entries"))
    done["entries"] = write_version(c.entries.unionByName(conform(fresh, "entries")), f"{out}/entries")
    added = spark.read.parquet(done["entries"]).filter(F.col("library_id") == library_id)

    listed = _listed_members(added, root, root_path)
    done["archive_report"] = _problems(_archive_problems(listed), out, "archive_report")
    members = with_new_ids(_member_rows(listed, added, library_id), c.archives, ["archive_full_path", "member_index"],
                           last_id=last_used_id(spark, data_dir, "archives"))
    members = conform(members, "archives")
    assert_catalog_keys(libraries, added, members)
    done["archives"] = write_version(c.archives.unionByName(members), f"{out}/archives")
    done["library"] = write_version(libraries, f"{out}/library")
    return done


def _moves(spark: SparkSession, data_dir: str, root_path: str, known: DataFrame, present: DataFrame, new: DataFrame) -> DataFrame:
    """Which new files are vanished ones under another path, with their old catalog row; written once.

    A path at which the last scan met a link or an unreadable file isn't new.
    """
    below = F.expr("substring(full_path, {})".format(len(root_path.rstrip("/")) + 2))
    gone = known.join(present, "full_path", "left_anti").select("full_path", below.alias("path"), "_old.size_bytes", "_old.hash_value", "_old")
    seen = latest_version(spark, f"{data_dir.rstrip('/')}/scan_report")
    new = new.withColumn("path", below)
    if seen:
        new = new.join(spark.read.parquet(seen).select(F.col("rel_path").alias("path")), "path", "left_anti")
    matched = match_moves(gone, new)
    return materialize(matched.join(gone.select(F.col("path").alias("old_path"), F.col("_old").alias("_was")), "old_path"), "moved")


def rescan_drive(spark: SparkSession, root: str, data_dir: str, out_dir: str, library_id: int,
                 algo: str = "md5", follow_moves: bool = False) -> dict:
    """Bring a library up to date with its drive, now found at ``root``; read only new and changed files.

    A file whose size and time are as recorded is unchanged and keeps its recorded hash and members. Unchanged and
    changed files keep their ids; files that are gone or unreadable leave the catalog. ``files`` names the written
    list of all files with their status. With ``follow_moves``, a new file whose content stood at a path that is gone
    has the status moved and keeps that path's id; ``moves`` names the written list of old and new paths.
    """
    c, out = Catalog(spark, data_dir), out_dir.rstrip("/")
    root = os.path.abspath(root)
    root_path = c.library.filter(F.col("id") == library_id).first()["root_path"]
    own = F.col("library_id").eqNullSafe(F.lit(library_id)) & (F.col("is_dir") == 0)
    known = (c.entries.filter(own).groupBy("full_path")
             .agg(F.max(F.struct("id", "size_bytes", "mtime", "hash_algo", "hash_value", "extra_meta")).alias("_old")))

    listing = filesystem.list_tree(spark, [root])
    found = (listing.filter(F.col("kind") == "file").drop("error", "link_target")
             .withColumn("full_path", _under("path", root, root_path)).join(known, "full_path", "left"))
    same = (F.col("size_bytes") == F.col("_old.size_bytes")) & (F.col("mtime") == F.col("_old.mtime"))
    status = F.when(F.col("_old").isNull(), "new").when(F.coalesce(same, F.lit(False)), "unchanged").otherwise("changed")
    found = materialize(found.withColumn("status", status), "found")
    read = materialize(filesystem.hash_files(found.filter("status <> 'unchanged'").select("path"), algo), "hashed")
    old = F.col("status") == "unchanged"
    files = (found.join(read.withColumnRenamed("hash_value", "_new"), "path", "left").filter(F.col("error").isNull())
             .withColumn("hash_value", F.when(old, F.col("_old.hash_value")).otherwise(F.col("_new"))))
    done = {}
    if follow_moves:
        moved = _moves(spark, data_dir, root_path, known, listing.select(_under("path", root, root_path).alias("full_path")),
                       files.filter("status = 'new'").select("full_path", "size_bytes", "hash_value"))
        done["moves"] = write_version(moved.drop("_was"), f"{out}/moves")
        origin = moved.select(F.concat(F.lit(root_path.rstrip("/") + "/"), "new_path").alias("full_path"), "_was")
        files = (files.join(origin, "full_path", "left")
                 .withColumns({"status": F.when(F.col("_was").isNotNull(), "moved").otherwise(F.col("status")),
                               "_old": F.coalesce("_old", "_was")}).drop("_was"))
    files = files.withColumns({"id": F.col("_old.id"), "extra_meta": F.col("_old.extra_meta")})
    done |= {"files": write_version(files.select(filesystem.rel_path().alias("rel_path"), "status", "size_bytes", "mtime",
                                                "hash_value"), f"{out}/rescan")}
    unread = found.join(read.filter(F.col("error").isNotNull()), "path").withColumn("link_target", F.lit(None).cast("string"))
    problems = listing.unionByName(unread.select(*listing.columns))
    done["scan_report"] = _problems(filesystem.scan_problems(problems), out, "scan_report")

    rows = materialize(_entry_rows(files, root, root_path, library_id, algo)
                       .join(files.select(_under("path", root, root_path).alias("full_path"), "status",
                                          F.col("_old.hash_algo").alias("_algo")), "full_path")
                       .withColumn("hash_algo", F.when(old, F.col("_algo")).otherwise(F.col("hash_algo"))), "rows")
    fresh = with_new_ids(rows.filter(F.col("id").isNull()).drop("id"), c.entries, ["full_path"],
                         last_id=last_used_id(spark, data_dir, "entries"))
    current = conform(rows.filter(F.col("id").isNotNull()), "entries").unionByName(conform(fresh, "entries"))
    done["entries"] = write_version(c.entries.filter(~own).unionByName(current), f"{out}/entries")

    entries = spark.read.parquet(done["entries"]).filter(own)
    kept = rows.filter(old).select(F.col("full_path").alias("archive_full_path"))
    listed = _listed_members(entries.join(rows.filter(~old).select("full_path"), "full_path", "left_semi"), root, root_path)
    done["archive_report"] = _problems(_archive_problems(listed), out, "archive_report")
    members = with_new_ids(_member_rows(listed, entries, library_id), c.archives, ["archive_full_path", "member_index"],
                           last_id=last_used_id(spark, data_dir, "archives"))
    mine = F.col("library_id") == library_id
    done["archives"] = write_version(
        c.archives.filter(~mine).unionByName(c.archives.filter(mine).join(kept, "archive_full_path", "left_semi")
                                             .select(*c.archives.columns))
        .unionByName(conform(members, "archives")), f"{out}/archives")
    return done


def _repeated(files: DataFrame, *keys: str) -> DataFrame:
    """Files whose keys another file has too."""
    counts = files.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    return files.join(materialize(counts, "repeated"), list(keys), "left_semi")


def staged_hashing(spark: SparkSession, root: str, out_dir: str, end_bytes: int = 64 * 1024, algo: str = "md5") -> dict:
    """Find all identical files of a folder tree while reading as little of them as possible.

    Files of a unique size aren't opened. Of the others the first and last ``end_bytes`` are read, and only files that
    still agree are read in full. Returns the folders of the written ``copies`` and ``scan_report``, and how many of the
    tree's ``bytes_total`` were read.
    """
    listing = filesystem.list_tree(spark, [os.path.abspath(root)])
    files = listing.filter(F.col("kind") == "file")
    ends = materialize(filesystem.hash_ends(_repeated(files, "size_bytes"), end_bytes, algo), "ends")
    alike = _repeated(ends.filter(F.col("error").isNull()), "size_bytes", "ends")
    long = F.col("size_bytes") > 2 * end_bytes
    whole = materialize(filesystem.hash_files(alike.filter(long).select("path", "size_bytes"), algo), "hashed")
    known = (whole.filter(F.col("error").isNull()).select("path", "size_bytes", "hash_value")
             .union(alike.filter(~long).select("path", "size_bytes", F.col("ends").alias("hash_value"))))
    named = materialize(known.join(files.select("root", "path"), "path").withColumn("rel_path", filesystem.rel_path()), "known")
    groups = named.groupBy("size_bytes", "hash_value").agg(F.count(F.lit(1)).alias("n_copies"), F.min("rel_path").alias("first_path"))
    copies = named.join(materialize(groups.filter("n_copies > 1"), "groups"), ["size_bytes", "hash_value"])
    unread = ends.select("path", "error").union(whole.select("path", "error")).filter(F.col("error").isNotNull())
    problems = listing.unionByName(files.drop("error").join(unread, "path").select(*listing.columns))
    read = ends.agg(F.sum(F.least("size_bytes", F.lit(2 * end_bytes)))).first()[0] or 0
    return {"copies": write_version(copies.select("rel_path", "size_bytes", "hash_value", "n_copies", "first_path"), f"{out_dir.rstrip('/')}/copies"),
            "scan_report": _problems(filesystem.scan_problems(problems), out_dir, "scan_report"),
            "bytes_read": read + (whole.agg(F.sum("size_bytes")).first()[0] or 0),
            "bytes_total": files.agg(F.sum("size_bytes")).first()[0] or 0}


def shared_blocks(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Group files that share at least half of their bytes in one run, such as one recording with edited tags.

    Archives are left out. The groups are for a person to review; nothing is flagged for deletion. Returns the folders of
    the written ``shared_blocks`` and ``scan_report``.
    """
    scan = filesystem.scan_tree(spark, [root])
    files = filesystem.readable(scan).filter(~F.col("path").rlike(OPENED)).select(
        filesystem.rel_path().alias("rel_path"), "path", "size_bytes", "hash_value")
    content = ["size_bytes", "hash_value"]
    firsts = materialize(files.groupBy(*content).agg(F.min(F.struct("rel_path", "path")).alias("_first"), F.count(F.lit(1)).alias("_n"))
                         .select(*content, F.col("_first.rel_path").alias("name"), "_first.path", "_n"), "contents")
    grouped = firsts.join(linked_contents(firsts.select("name", "path", "size_bytes")), "name")
    # A content's name is its smallest path, and a group is named for the smallest of these.
    groups = materialize(grouped.groupBy("component").agg(F.sum("_n").alias("n_files"), F.count(F.lit(1)).alias("n_contents")), "groups")
    named = materialize(grouped.join(groups, "component").select(*content, F.col("component").alias("group_path"), "n_files", "n_contents"), "grouped")
    found = files.join(named, content).select("rel_path", "size_bytes", "group_path", "n_files", "n_contents")
    return {"shared_blocks": write_version(found, f"{out_dir.rstrip('/')}/shared_blocks"),
            "scan_report": _problems(filesystem.scan_problems(scan), out_dir, "scan_report")}


def record_member_hashes(spark: SparkSession, root: str, data_dir: str, out_dir: str, library_id: int,
                         algo: str = "md5") -> dict:
    """Hash every member of a library's zip and tar archives and record hashes and times in the member table.

    Members that can't be read keep their row without a hash. They and the archives that can't be listed are in the
    written ``archive_report``.
    """
    c, out = Catalog(spark, data_dir), out_dir.rstrip("/")
    root = os.path.abspath(root)
    root_path = c.library.filter(F.col("id") == library_id).first()["root_path"]
    mine = F.col("library_id") == library_id
    entries = c.entries.filter(mine & (F.col("is_dir") == 0))
    files = entries.filter(F.col("name").rlike(OPENED)).select(_under("full_path", root_path, root).alias("path"))
    hashed = materialize(archive_files.hash_members(files, algo), "hashed")
    hashed = hashed.withColumn("archive_path", _under("archive_path", root, root_path))
    done = {"archive_report": _problems(_archive_problems(hashed), out, "archive_report")}
    rows = materialize(archive_files.fill_member_hashes(c.archives.filter(mine), hashed), "filled")
    missing = link_members(rows.filter(F.col("id").isNull()).drop("id").withColumn("library_id", F.lit(library_id).cast("bigint")),
                           entries.withColumn("is_archive", F.lit(1)))
    fresh = with_new_ids(missing, c.archives, ["archive_full_path", "member_index"],
                         last_id=last_used_id(spark, data_dir, "archives"))
    others = c.archives.join(rows.select("id"), "id", "left_anti").select(*c.archives.columns)
    done["archives"] = write_version(others.unionByName(conform(rows.filter(F.col("id").isNotNull()), "archives"))
                                     .unionByName(conform(fresh, "archives")), f"{out}/archives")
    return done


def flat_index(scan: DataFrame, root: str, root_path: str, members: DataFrame) -> DataFrame:
    """One row per archive member with its archive's columns repeated, and one per other readable file."""
    dotted = lambda ext: F.coalesce(F.concat(F.lit("."), ext), F.lit(""))
    files = filesystem.readable(scan).select(_under("path", root, root_path).alias("archive_path"), *filesystem.path_columns(),
                                             "size_bytes", "mtime", "hash_value")
    own = ["archive_path", dotted(F.col("ext")).alias("archive_ext"), F.col("size_bytes").alias("archive_size_bytes"),
           epoch_to_text("mtime").alias("archive_mtime_iso"), F.col("hash_value").alias("archive_hash")]
    inside = members.filter(F.col("error").isNull()).select(
        "archive_path", F.col("member_path").alias("entry_path_in_archive"), dotted(F.col("member_ext")).alias("entry_ext"),
        F.when(F.col("is_dir") == 1, 0).otherwise(F.col("member_size")).alias("entry_size_bytes"), "is_dir", "is_encrypted",
        "method")
    text = F.lit(None).cast("string")
    loose = files.filter(~F.col("name").rlike(OPENED)).select(
        *own, text.alias("entry_path_in_archive"), text.alias("entry_ext"), F.lit(None).cast("bigint").alias("entry_size_bytes"),
        F.lit(0).alias("is_dir"), F.lit(0).alias("is_encrypted"), text.alias("method"))
    return files.select(*own).join(inside, "archive_path").unionByName(loose).select(*FLAT_CSV_COLUMNS)


def write_flat_index(spark: SparkSession, root: str, target: str, out_dir: str, root_path: str | None = None,
                     algo: str = "md5") -> dict:
    """Index a folder tree into one flat CSV file at ``target``; reports of what can't be read go to ``out_dir``."""
    root = os.path.abspath(root)
    root_path = root_path or root
    scan = filesystem.scan_tree(spark, [root], algo)
    archives = filesystem.readable(scan).filter(F.col("path").rlike(OPENED)).select("path")
    members = materialize(archive_files.list_archive_members(archives), "members")
    members = members.withColumn("archive_path", _under("archive_path", root, root_path))
    rows = materialize(flat_index(scan, root, root_path, members), "flat-index")
    return {"index": write_csv_file(rows, target),
            "scan_report": _problems(filesystem.scan_problems(scan), out_dir, "scan_report"),
            "archive_report": _problems(_archive_problems(members), out_dir, "archive_report")}


def import_library_files(spark: SparkSession, entries_csv: str, members_csv: str, data_dir: str, out_dir: str,
                         name: str | None = None, clock: str | None = None) -> dict:
    """Import a scanned drive from the scanner's two CSV files, entries and archive members, as one new library.

    One number or time that can't be read, in either file, rejects both before anything is written.
    """
    c, out = Catalog(spark, data_dir), out_dir.rstrip("/")
    library_id = max(max_id(c.library), last_used_id(spark, data_dir, "library")) + 1
    typed, bad = import_entries_csv(spark, entries_csv, library_id)
    first = bad.select("full_path", "reason").first()
    if first:
        raise BadScanFile(f"{first['reason']} of {first['full_path']} in {entries_csv}")
    members = import_members(spark, members_csv, library_id).withColumn("extra_meta", F.lit(None).cast("string"))
    root_path = _first_root(spark, entries_csv) or _first_root(spark, members_csv) or ""
    libraries = with_new_library(c.library, name or os.path.basename(root_path), root_path, None, clock or _now(), library_id - 1)

    fresh = with_new_ids(typed.withColumn("extra_meta", F.lit(None).cast("string")), c.entries, ["full_path"],
                         last_id=last_used_id(spark, data_dir, "entries"))
    done = {"library_id": library_id,
            "entries": write_version(c.entries.unionByName(conform(fresh, "entries")), f"{out}/entries")}
    added = spark.read.parquet(done["entries"]).filter(F.col("library_id") == library_id)
    linked = with_new_ids(link_members(members, added), c.archives, ["archive_full_path", "member_path"],
                          last_id=last_used_id(spark, data_dir, "archives"))
    done["archives"] = write_version(c.archives.unionByName(conform(linked, "archives")), f"{out}/archives")
    done["library"] = write_version(libraries, f"{out}/library")
    return done


def _first_root(spark: SparkSession, csv_path: str) -> str | None:
    row = read_csv_text(spark, csv_path).select(strip_trailing_sep("root_path").alias("root")).first()
    return row["root"] if row else None


def plan_new_drive(spark: SparkSession, root: str, data_dir: str, out_dir: str, root_path: str | None = None,
                   clock: str = PLAN_CLOCK) -> dict:
    """Index a drive and plan deletions over the catalog with it; the plan is checked and written as a new version."""
    done = index_drive(spark, root, data_dir, out_dir, root_path)
    entries, library = (spark.read.parquet(done[t]) for t in ("entries", "library"))
    ranked = rank_duplicates(entries, library, Catalog(spark, data_dir).folder_rules, with_group_totals=True)
    done["delete_plan"] = write_version(build_delete_plan(ranked, clock), f"{out_dir.rstrip('/')}/delete_plan")
    check_plan(spark.read.parquet(done["delete_plan"]))
    return done


def library_plan(plan: DataFrame, library_id: int) -> DataFrame:
    """A library's rows of a written plan, each with the path of the copy that is kept."""
    keepers = plan.filter(F.col("rn") == 1).select("hash_value", F.col("full_path").alias("kept_path"))
    return plan.filter(F.col("library_id") == library_id).join(keepers, "hash_value").select(
        "full_path", "size_bytes", "hash_value", "group_size", "rn", "is_keep", "delete_flag", "bytes_to_free", "kept_path")
