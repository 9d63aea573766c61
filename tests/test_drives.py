"""A drive from its folder tree through rescans to a deletion plan, on files the test writes."""

from __future__ import annotations

import hashlib
import json
import csv
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from dupewise.__main__ import main
from dupewise.plans import drives
from dupewise.sources.csv_io import read_csv_text, write_csv_file


def _write(root, rel, content, mtime=1_700_000_000, mode=0o644):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(content)
    os.chmod(path, mode)
    os.utime(path, (mtime, mtime))


def _archive(root, rel, members, damaged=None):
    path = os.path.join(root, rel)
    with zipfile.ZipFile(path, "w") as z:
        for name, content in members:
            z.writestr(zipfile.ZipInfo(name), content)
    if damaged:
        # Deliberately corrupted: one stored member no longer fits its checksum.
        with open(path, "rb") as fh:
            raw = fh.read()
        with open(path, "wb") as fh:
            fh.write(raw.replace(damaged, b"#" * len(damaged), 1))
    os.utime(path, (1_700_000_000, 1_700_000_000))


def _run(capsys, *command):
    capsys.readouterr()
    assert main(list(command)) == 0
    return json.loads(capsys.readouterr().out.splitlines()[-1])["result"]


@pytest.fixture
def drive(scratch):
    root = os.path.join(scratch, "drive")
    _write(root, "a/one.mp3", b"same")
    _write(root, "b/copy.MP3", b"same")
    _write(root, "b/other.txt", b"first text")
    _write(root, "locked.wav", b"secret", mode=0)
    os.symlink("a/one.mp3", os.path.join(root, "link"))
    _archive(root, "pack.zip", [("m/good.txt", b"good member"), ("m/bad.txt", b"bad member"), ("m/good.txt", b"again")], b"bad member")
    return root


def test_from_folder_tree_to_deletion_plan(spark, scratch, drive, capsys):
    catalog, out = os.path.join(scratch, "catalog"), os.path.join(scratch, "out")
    _run(capsys, "create", catalog)
    done = _run(capsys, "index", drive, catalog)
    problems = {(r["rel_path"], r["problem"]) for r in spark.read.parquet(done["scan_report"]).collect()}
    assert problems == {("locked.wav", "unreadable file"), ("link", "symlink skipped")}
    plan = spark.read.parquet(_run(capsys, "run", "dedupe_delete_plan", catalog, out))
    assert {(os.path.relpath(r["full_path"], drive), r["delete_flag"]) for r in plan.collect()} == {
        ("a/one.mp3", 0), ("b/copy.MP3", 1)}
    assert os.path.exists(os.path.join(drive, "b/copy.MP3"))


def test_flat_index_takes_the_place_of_an_earlier_one(spark, scratch, drive):
    target = os.path.join(scratch, "index.csv")
    drives.write_flat_index(spark, drive, target, scratch)
    _write(drive, "c/new.txt", b"new")
    drives.write_flat_index(spark, drive, target, scratch)
    assert os.path.isfile(target)
    rows = [(os.path.relpath(r["archive_path"], drive), r["entry_path_in_archive"]) for r in read_csv_text(spark, target).collect()]
    assert sorted(rows, key=str) == sorted([
        ("a/one.mp3", None), ("b/copy.MP3", None), ("b/other.txt", None), ("c/new.txt", None), ("pack.zip", "m/good.txt"),
        ("pack.zip", "m/bad.txt"), ("pack.zip", "m/good.txt")], key=str)


def test_one_csv_file_keeps_the_order_of_many_tasks(spark, scratch):
    rows = spark.range(5000).selectExpr("id", "concat('a \"quoted\", ', id) AS name").repartition(9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        target = write_csv_file(rows.orderBy(F.desc("id")), os.path.join(scratch, "rows.csv"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    with open(target, encoding="utf-8-sig", newline="") as f:
        found = list(csv.reader(f))
    assert found == [["id", "name"], *([str(i), f'a "quoted", {i}'] for i in range(4999, -1, -1))]
    with open(write_csv_file(rows.limit(0), target), "rb") as f:
        assert f.read() == b"\xef\xbb\xbfid,name\r\n"
