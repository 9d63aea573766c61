"""Open archive files on the executors: list members without extracting, or hash each member.

Zip and tar (plain or compressed) are read with Python's ``zipfile`` and ``tarfile``; nested archives are
not opened. Each archive is one task-side loop over its members, streamed in 1 MiB chunks when hashing,
so memory stays bounded. An archive that cannot be read gives one error row instead of vanishing, and
other formats (7z, rar) are reported as unsupported so their listing text can be used instead.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import lzma
import tarfile
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dupewise.functions.paths import member_ext
from dupewise.session import ship_package

CHUNK = 1024 * 1024
# Rows handed back to Spark at a time, so an archive with millions of members never sits in one list.
BATCH_ROWS = 10_000

# Zip compression codes and the method names 7-Zip shows for them.
ZIP_METHODS = {0: "Store", 8: "Deflate", 9: "Deflate64", 12: "BZip2", 14: "LZMA", 93: "ZSTD", 95: "XZ", 98: "PPMD"}

MEMBER_SCHEMA = ("archive_path string, member_index int, member_path string, member_size long, packed_size long, "
                 "member_mtime double, is_dir int, is_encrypted int, method string, error string")
HASH_SCHEMA = ("archive_path string, member_index int, member_path string, member_size long, member_mtime double, hash_algo string, "
               "hash_value string, error string")


def _kind(path: str) -> str | None:
    low = path.lower()
    if low.endswith(".zip"):
        return "zip"
    if low.endswith((".tar", ".tgz", ".tar.gz", ".tar.bz2", ".tar.xz")):
        return "tar"
    return None


def _zip_mtime(info: zipfile.ZipInfo) -> float | None:
    try:
        return _dt.datetime(*info.date_time, tzinfo=_dt.timezone.utc).timestamp()
    except ValueError:
        return None


def _members(path: str):
    kind = _kind(path)
    if kind == "zip":
        with zipfile.ZipFile(path) as zf:
            for info in zf.infolist():
                yield (info.filename.rstrip("/") if info.is_dir() else info.filename, info.file_size,
                       info.compress_size, _zip_mtime(info), int(info.is_dir()), int(info.flag_bits & 0x1),
                       ZIP_METHODS.get(info.compress_type, str(info.compress_type)))
    elif kind == "tar":
        with tarfile.open(path, "r:*") as tf:
            for m in tf:
                yield (m.name, int(m.size), None, float(m.mtime), int(m.isdir()), 0, "")
    else:
        raise ValueError("unsupported archive format")


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["archive_path", "member_index", "member_path", "member_size", "packed_size", "member_mtime", "is_dir",
            "is_encrypted", "method", "error"]
    for pdf in batches:
        out = []
        for path in pdf["path"]:
            try:
                for i, m in enumerate(_members(path), start=1):
                    out.append((path, i, *m, None))
                    if len(out) >= BATCH_ROWS:
                        yield pd.DataFrame(out, columns=cols)
                        out = []
            except (OSError, zipfile.BadZipFile, tarfile.TarError, ValueError, EOFError, zlib.error) as exc:
                out.append((path, None, None, None, None, None, None, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=cols)


def list_archive_members(archives: DataFrame, path_col: str = "path") -> DataFrame:
    """One row per member of each archive file (directories included), or one error row per archive."""
    ship_package(archives.sparkSession)
    n = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = archives.select(F.col(path_col).alias("path")).distinct().repartition(n, "path")
    listed = files.mapInPandas(_list_members, MEMBER_SCHEMA)
    return listed.withColumn("member_ext", F.when(F.col("is_dir") == 0, member_ext(F.col("member_path"))))


def _hash_members(algo: str, max_member_bytes: int | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cols = ["archive_path", "member_index", "member_path", "member_size", "member_mtime", "hash_algo",
                "hash_value", "error"]
        for pdf in batches:
            out = []
            for path in pdf["path"]:
                try:
                    kind = _kind(path)
                    if kind == "zip":
                        with zipfile.ZipFile(path) as zf:
                            for i, info in enumerate(zf.infolist(), start=1):
                                if info.is_dir():
                                    continue
                                out.append(_digest_one(path, i, info.filename, info.file_size, _zip_mtime(info),
                                                       lambda: zf.open(info), algo, max_member_bytes))
                                if len(out) >= BATCH_ROWS:
                                    yield pd.DataFrame(out, columns=cols)
                                    out = []
                    elif kind == "tar":
                        with tarfile.open(path, "r:*") as tf:
                            for i, m in enumerate(tf, start=1):
                                if m.isdir():
                                    continue
                                if not m.isfile():
                                    out.append((path, i, m.name, int(m.size), float(m.mtime), algo, None, "not a regular file"))
                                    continue
                                out.append(_digest_one(path, i, m.name, int(m.size), float(m.mtime),
                                                       lambda: tf.extractfile(m), algo, max_member_bytes))
                                if len(out) >= BATCH_ROWS:
                                    yield pd.DataFrame(out, columns=cols)
                                    out = []
                    else:
                        raise ValueError("unsupported archive format")
                except (OSError, zipfile.BadZipFile, tarfile.TarError, ValueError, EOFError, zlib.error) as exc:
                    out.append((path, None, None, None, None, algo, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=cols)
    return run


def _digest_one(path, index, name, size, mtime, opener, algo, max_member_bytes):
    if max_member_bytes is not None and size > max_member_bytes:
        return (path, index, name, size, mtime, algo, None, f"member larger than {max_member_bytes} bytes")
    h = hashlib.new(algo)
    try:
        with opener() as fh:
            for chunk in iter(lambda: fh.read(CHUNK), b""):
                h.update(chunk)
    except (RuntimeError, OSError, EOFError, ValueError, zlib.error, lzma.LZMAError, zipfile.BadZipFile, tarfile.TarError) as exc:
        return (path, index, name, size, mtime, algo, None, f"{type(exc).__name__}: {exc}")
    return (path, index, name, size, mtime, algo, h.hexdigest(), None)


def hash_members(archives: DataFrame, algo: str = "md5", path_col: str = "path",
                 max_member_bytes: int | None = None) -> DataFrame:
    """Member hash and modification time of every file inside each archive, streamed in chunks.

    ``max_member_bytes`` optionally guards against decompression bombs: larger members get an error row.
    """
    ship_package(archives.sparkSession)
    n = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = archives.select(F.col(path_col).alias("path")).distinct().repartition(n, "path")
    return files.mapInPandas(_hash_members(algo, max_member_bytes), HASH_SCHEMA)


def fill_member_hashes(members: DataFrame, hashed: DataFrame) -> DataFrame:
    """Hashed members as rows of the member table, each with the ``id`` of its present row (NULL if it has none).

    ``hashed`` comes from ``hash_members`` with ``archive_path`` as the catalog writes it. A path stored several
    times in one archive is matched in the order of storage. Members that can't be hashed keep their row.
    """
    key = ["archive_full_path", "member_path"]
    copy = lambda order: F.row_number().over(Window.partitionBy(*key).orderBy(order))
    known = members.select("id", *key, "library_id", "archive_entry_id", "extra_meta", copy("id").alias("_copy"))
    found = (hashed.filter(F.col("member_path").isNotNull()).withColumnRenamed("archive_path", "archive_full_path")
             .withColumn("_copy", copy("member_index")))
    algo = F.when(F.col("hash_value").isNotNull(), F.col("hash_algo"))
    return found.join(known, [*key, "_copy"], "left").select(
        "id", "library_id", "archive_full_path", "archive_entry_id", "member_path", "member_size", "member_mtime",
        algo.alias("hash_algo"), "hash_value", "extra_meta", "member_index")
