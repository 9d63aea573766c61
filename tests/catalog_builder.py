"""Small hand-built catalogs written as Parquet folders, for golden and edge-case tests."""

from __future__ import annotations

import os

from dupewise.sources.tables import ddl

RULES = [(1, "/cleaned", "/cleaned/best/"), (2, "/main/best", "/main/best/")]
LIBRARIES = [(1, "main", "/main", None, "2026-01-01T00:00:00"), (2, "aa", "/AA", None, "2026-01-01T00:00:00"),
             (3, "cleaned", "/cleaned", None, "2026-01-01T00:00:00")]


def entry(id_, lib, parent, name, size, hash_value, is_dir=0, roots=None):
    roots = roots or {1: "/main", 2: "/AA", 3: "/cleaned"}
    root = roots[lib].rstrip("/")
    full = f"{root}/{name}" if parent == "." else f"{root}/{parent}/{name}"
    ext = name.rsplit(".", 1)[1].lower() if "." in name[1:] else None
    return (id_, lib, full, parent, name, ext, is_dir, 0, size, 1.7e9 + id_, "md5", hash_value, None)


def write_catalog(spark, folder, entries, library=LIBRARIES, rules=RULES, archives=()):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(list(library), ddl("library")).write.parquet(os.path.join(folder, "library.parquet"))
    spark.createDataFrame(list(rules), ddl("folder_rules")).write.parquet(os.path.join(folder, "folder_rules.parquet"))
    spark.createDataFrame(list(entries), ddl("entries")).write.parquet(os.path.join(folder, "entries.parquet"))
    spark.createDataFrame(list(archives), ddl("archives")).write.parquet(os.path.join(folder, "archives.parquet"))
    return folder


# The golden catalog: ids, libraries, folders, sizes and hashes chosen to exercise each ranking rule.
GOLDEN = [
    entry(1, 1, ".", "a.mp3", 100, "h1"), entry(2, 1, "x", "a.mp3", 100, "h1"),
    entry(3, 1, "best/deep", "a.mp3", 100, "h1"), entry(4, 1, "x", "B.wav", 50, "h2"),
    entry(5, 1, "x", "a.wav", 50, "h2"), entry(6, 1, ".", "u.flac", 70, "h3"),
    entry(7, 1, ".", "n1.bin", 5, None), entry(8, 1, ".", "n2.bin", 5, None),
    entry(9, 1, ".", "e1.bin", 5, ""), entry(10, 1, ".", "e2.bin", 5, ""),
    entry(11, 1, ".", "s1.bin", 1, "h4"), entry(12, 1, ".", "s2.bin", 2, "h4"),
    entry(13, 2, ".", "c.mp3", 30, "h5"), entry(14, 2, "x", "c.mp3", 30, "h5"),
    entry(15, 2, ".", "d.mp3", 20, "h6"), entry(16, 2, "TEMP", "d.mp3", 20, "h6"),
    entry(17, 2, "temp2", "d.mp3", 20, "h6"), entry(18, 3, ".", "f.mp3", 10, "h7"),
    entry(19, 1, ".", "f.mp3", 10, "h7"), entry(20, 1, ".", "dir", 100, "h1", is_dir=1),
]
