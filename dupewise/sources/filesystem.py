"""Walk directory trees and hash files on the executors.

Spark's ``binaryFile`` source is not an inventory: it drops empty files and names starting with '.' or
'_', reads '[' as a glob and caps content size. So the walk is done level by level: a DataFrame of
directories is expanded with ``mapInPandas`` (``os.scandir``, symlinks not followed) into files, further
directories, skipped links and error rows; each level is written to the shared folder so the lineage
stays short. Files without any read permission are reported, also when the job runs as root. Files are then spread over tasks and hashed in 1 MiB chunks, so memory stays bounded
whatever the file size. Roots must be reachable from every executor (a shared mount).
"""

from __future__ import annotations

import hashlib
import os
import stat
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dupewise.functions.paths import is_archive_ext, name_ext
from dupewise.session import materialize, ship_package, small_batches

CHUNK = 1024 * 1024
# Rows handed back to Spark at a time, so a directory with millions of entries never sits in one list.
BATCH_ROWS = 1_000
LISTING_COLUMNS = ["root", "path", "kind", "size_bytes", "mtime", "link_target", "error"]
LISTING_SCHEMA = ("root string, path string, kind string, size_bytes long, mtime double, link_target string, "
                  "error string")
ANY_READ = stat.S_IRUSR | stat.S_IRGRP | stat.S_IROTH


def _text(name: str) -> str:
    """A file name as valid Unicode. A name in another encoding can't be opened by it, so it ends in the report."""
    return name.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


def _describe(ent: os.DirEntry) -> tuple:
    """kind, size_bytes, mtime, link_target and error of a directory entry."""
    if ent.is_symlink():
        return "symlink", None, None, _text(os.readlink(ent.path)), None
    if ent.is_dir(follow_symlinks=False):
        return "dir", None, None, None, None
    if not ent.is_file(follow_symlinks=False):
        return "other", None, None, None, None
    st = ent.stat(follow_symlinks=False)
    if not st.st_mode & ANY_READ or not os.access(ent.path, os.R_OK):
        return "error", None, None, None, "PermissionError: no read permission"
    return "file", int(st.st_size), float(st.st_mtime), None, None


def _list_dirs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for root, path in zip(pdf["root"], pdf["path"]):
            try:
                with os.scandir(path) as it:
                    for ent in it:
                        if len(out) >= BATCH_ROWS:
                            yield pd.DataFrame(out, columns=LISTING_COLUMNS)
                            out = []
                        try:
                            out.append((root, _text(ent.path), *_describe(ent)))
                        except OSError as exc:
                            out.append((root, _text(ent.path), "error", None, None, None, f"{type(exc).__name__}: {exc}"))
            except OSError as exc:
                out.append((root, path, "error", None, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=LISTING_COLUMNS)


def list_tree(spark: SparkSession, roots: Iterable[str]) -> DataFrame:
    """Every entry below the roots: kind file, dir, symlink, other or error, with size and mtime."""
    ship_package(spark)
    tops = [os.path.abspath(r) for r in roots]
    level = spark.createDataFrame([(top.rstrip("/"), top) for top in tops], "root string, path string")
    found = None
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while True:
        # Children start out in their parent's partition; dealing them out spreads each level over all tasks.
        listed = level.repartition(n, "path").mapInPandas(_list_dirs, LISTING_SCHEMA)
        with small_batches(spark):
            listed = materialize(listed, "listing")
        found = listed if found is None else found.unionByName(listed)
        level = listed.filter(F.col("kind") == "dir").select("root", "path")
        if level.limit(1).count() == 0:
            return found


def _hash_files(algo: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            digests, errors = [], []
            for path in pdf["path"]:
                try:
                    h = hashlib.new(algo)
                    with open(path, "rb") as fh:
                        for chunk in iter(lambda: fh.read(CHUNK), b""):
                            h.update(chunk)
                    digests.append(h.hexdigest())
                    errors.append(None)
                except OSError as exc:
                    digests.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(hash_value=digests, error=errors)
    return run


def hash_files(files: DataFrame, algo: str = "md5", num_partitions: int | None = None) -> DataFrame:
    """Add ``hash_value`` (lower-case hex) to file rows, reading each file in 1 MiB chunks on executors."""
    if not algo:
        return files.withColumn("hash_value", F.lit(None).cast("string"))
    n = num_partitions or int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = files.repartition(n, "path")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in files.schema.fields if f.name != "error")
    return spread.drop("error").mapInPandas(_hash_files(algo), schema + ", hash_value string, error string")


def _hash_ends(algo: str, end_bytes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            digests, errors = [], []
            for path, size in zip(pdf["path"], pdf["size_bytes"]):
                try:
                    with open(path, "rb") as fh:
                        h = hashlib.new(algo, fh.read(end_bytes if size > 2 * end_bytes else -1))
                        if size > 2 * end_bytes:
                            fh.seek(-end_bytes, os.SEEK_END)
                            h.update(fh.read(end_bytes))
                    digests.append(h.hexdigest())
                    errors.append(None)
                except OSError as exc:
                    digests.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(ends=digests, error=errors)
    return run


def hash_ends(files: DataFrame, end_bytes: int, algo: str = "md5") -> DataFrame:
    """Add ``ends``, the digest of each file's first and last bytes; a file of up to twice ``end_bytes`` is read whole."""
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "size_bytes").repartition(n, "path").mapInPandas(
        _hash_ends(algo, end_bytes), "path string, size_bytes long, ends string, error string")


def rel_path() -> Column:
    """A scanned path below its root."""
    return F.expr("substring(path, length(root) + 2)")


def path_columns() -> list[Column]:
    """Relative path, parent ('.' at the top), name, extension and archive flag of scanned files."""
    rel = rel_path()
    name = F.substring_index(rel, "/", -1)
    parent = F.when(F.instr(rel, "/") == 0, F.lit(".")).otherwise(
        rel.substr(F.lit(1), F.length(rel) - F.length(name) - 1))
    ext = name_ext(name)
    return [rel.alias("rel_path"), parent.alias("parent_path"), name.alias("name"), ext.alias("ext"),
            is_archive_ext(ext).alias("is_archive")]


def scan_tree(spark: SparkSession, roots: Iterable[str], algo: str = "md5") -> DataFrame:
    """Everything below the roots with each file's digest, listed and hashed once and written to the work folder."""
    listing = list_tree(spark, roots)
    files = hash_files(listing.filter(F.col("kind") == "file"), algo)
    rest = listing.filter(~F.col("kind").isin("file", "dir")).withColumn("hash_value", F.lit(None).cast("string"))
    with small_batches(spark):
        return materialize(files.unionByName(rest), "scan")


def scanned_files(scan: DataFrame) -> DataFrame:
    """One row per readable regular file of a scan, with path parts, size and content digest."""
    return readable(scan).select(*path_columns(), "size_bytes", "hash_value")


def readable(scan: DataFrame) -> DataFrame:
    """The regular files of a scan that could be read."""
    return scan.filter((F.col("kind") == "file") & F.col("error").isNull())


def scan_problems(scan: DataFrame) -> DataFrame:
    """Rows that a scan could not use: symbolic links (skipped), special files and unreadable entries."""
    kind = F.when(F.col("kind") == "file", "error").otherwise(F.col("kind"))
    problem = (F.when(kind == "symlink", "symlink skipped").when(kind == "other", "special file skipped")
               .otherwise("unreadable file"))
    return (scan.filter((F.col("kind") != "dir") & ((F.col("kind") != "file") | F.col("error").isNotNull()))
            .select("root", "path", rel_path().alias("rel_path"), kind.alias("kind"), problem.alias("problem"),
                    "link_target", "error"))


def scan_directory_tree(spark: SparkSession, roots: Iterable[str], algo: str = "md5") -> DataFrame:
    """One row per regular file below the roots, with path parts, size and content digest."""
    return scanned_files(scan_tree(spark, roots, algo))


def scan_report(spark: SparkSession, roots: Iterable[str], algo: str = "md5") -> DataFrame:
    """The problems met by a scan of the roots, one row each."""
    return scan_problems(scan_tree(spark, roots, algo))


def scan_counts(spark: SparkSession, roots: Iterable[str], algo: str = "md5") -> DataFrame:
    """Counts of a scan as (metric, value) rows: files, archives, skipped links and errors."""
    scan = scan_tree(spark, roots, algo)
    a = scanned_files(scan).select(F.when(F.col("is_archive") == 1, "archives").otherwise("files").alias("metric"))
    b = scan_problems(scan).select(F.when(F.col("kind") == "symlink", "skipped").otherwise("errors").alias("metric"))
    return a.unionByName(b).groupBy("metric").agg(F.count(F.lit(1)).alias("value"))
