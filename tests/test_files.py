"""Directory scan and CSV round trips on files the tests create."""

from __future__ import annotations

import hashlib
import os

import pytest

from dupewise.plans.exports import BadMemberFile, import_members
from dupewise.sources.csv_io import read_csv_text, write_csv
from dupewise.sources.filesystem import scan_directory_tree, scan_report


def _tree(root):
    files = {
        "a.mp3": b"same bytes", "sub/A.MP3": b"same bytes", "empty1.wav": b"", "empty2.wav": b"",
        ".hidden": b"h", "_under.wav": b"u", "_dir/in.wav": b"i", "sp ace/音 1%.wav": b"x",
        "br[1]/q.wav": b"q", "noext": b"n", "dot.": b"d", "pack.tar.gz": b"gz",
        "big.bin": os.urandom(2 * 1024 * 1024 + 1),
    }
    for rel, content in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content)
    os.symlink(os.path.join(root, "a.mp3"), os.path.join(root, "link.mp3"))
    return files


def test_scan_lists_every_file(spark, scratch):
    files = _tree(scratch)
    rows = {r["rel_path"]: r for r in scan_directory_tree(spark, [scratch]).collect()}
    assert set(rows) == set(files)
    for rel, content in files.items():
        assert rows[rel]["size_bytes"] == len(content)
        assert rows[rel]["hash_value"] == hashlib.md5(content).hexdigest()
    assert rows["sub/A.MP3"]["ext"] == "mp3" and rows["sub/A.MP3"]["parent_path"] == "sub"
    assert rows["a.mp3"]["parent_path"] == "."
    assert rows["noext"]["ext"] is None and rows["dot."]["ext"] is None and rows[".hidden"]["ext"] is None
    assert rows["pack.tar.gz"]["ext"] == "gz" and rows["pack.tar.gz"]["is_archive"] == 0
    for algo in ("sha1", "sha256"):
        big = scan_directory_tree(spark, [scratch], algo).filter("rel_path = 'big.bin'").collect()[0]
        assert big["hash_value"] == hashlib.new(algo, files["big.bin"]).hexdigest()
    report = {(r["kind"], os.path.basename(r["path"])) for r in scan_report(spark, [scratch]).collect()}
    assert report == {("symlink", "link.mp3")}


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # Awkward values made up for the test: separators, quotes, line breaks, spaces, CJK, a large size.
    rows = [("D:\\AA\\", "a,b", 'say "hi"', "two\nlines", "  padded  ", "音乐", "", None, "3000000000")]
    cols = ["root_path", "full_path", "parent_path", "name", "ext", "is_dir", "is_archive", "size_bytes", "mtime_iso"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    path = write_csv(df, os.path.join(scratch, "export"))
    part = [f for f in os.listdir(path) if f.endswith(".csv")][0]
    with open(os.path.join(path, part), "rb") as fh:
        raw = fh.read()
    assert raw.startswith("\ufeff".encode()) and b"\r\n" in raw
    back = read_csv_text(spark, path).collect()[0]
    assert back["root_path"] == "D:\\AA\\" and back["full_path"] == "a,b" and back["parent_path"] == 'say "hi"'
    assert back["name"] == "two\nlines" and back["ext"] == "  padded  " and back["is_dir"] == "音乐"
    assert back["size_bytes"] is None and back["mtime_iso"] == "3000000000"


def test_member_csv_rejects_bad_numbers(spark, scratch):
    cols = "root_path string, archive_full_path string, member_path string, member_size string, " \
           "member_mtime string, hash_algo string, hash_value string"
    good = spark.createDataFrame([("/r", "/r/a.zip", "m.wav", "0", "1700000000.5", "", "")], cols)
    rows = import_members(spark, write_csv(good, os.path.join(scratch, "good")), 6).collect()
    assert rows[0]["member_size"] == 0 and rows[0]["member_mtime"] == 1700000000.5 and rows[0]["hash_value"] is None
    bad = spark.createDataFrame([("/r", "/r/a.zip", "m.wav", "abc", "1", "", "")], cols)
    with pytest.raises(BadMemberFile):
        import_members(spark, write_csv(bad, os.path.join(scratch, "bad")), 6)


def test_entries_csv_round_trip(spark, scratch):
    import os as _os

    from conftest import data_root
    from dupewise.plans.exports import export_entries, import_entries_csv
    from dupewise.sources.tables import Catalog
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    c = Catalog(spark, _os.path.join(root, "odd"))
    path = export_entries(c.entries, c.library, 3, _os.path.join(scratch, "export"))
    typed, bad = import_entries_csv(spark, path, 3)
    assert bad.count() == 0
    cols = ["library_id", "full_path", "parent_path", "name", "ext", "is_dir", "is_archive", "size_bytes",
            "hash_algo", "hash_value"]
    want = c.entries.filter("library_id = 3").select(*cols, "mtime")
    got = typed.select(*cols, "mtime")
    from pyspark.sql import functions as F
    want = want.withColumn("mtime", F.floor("mtime").cast("double"))
    assert sorted(map(tuple, want.collect()), key=repr) == sorted(map(tuple, got.collect()), key=repr)


def test_scan_counts_report_skipped_links(spark, scratch):
    from dupewise.sources.filesystem import scan_counts
    files = _tree(scratch)
    counts = {r["metric"]: r["value"] for r in scan_counts(spark, [scratch]).collect()}
    assert counts.get("skipped") == 1
    assert counts.get("files", 0) + counts.get("archives", 0) == len(files)
    assert "errors" not in counts


def test_one_csv_file_is_read_by_many_tasks(spark, tmp_path):
    lines = [(i, f'a "{i}", b', "x" * 50) for i in range(5000)]
    for name, rows, shared in (("plain", lines, True), ("broken", [*lines, (5000, "two\r\nlines", "x")], False)):
        path = write_csv(spark.createDataFrame(rows, "k int, v string, w string").coalesce(1), str(tmp_path / name))
        size = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
        try:
            back = read_csv_text(spark, path)
            assert (back.rdd.getNumPartitions() > 3) == shared
            assert sorted((int(r["k"]), r["v"], r["w"]) for r in back.collect()) == rows
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
