"""Merged scans keep whole rows, ids stay unused after a reset, and inputs may be damaged or split into part files."""

from __future__ import annotations

import os
import shutil
import zipfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from dupewise.operators.scans import first_bad_field
from dupewise.plans import scans
from dupewise.sources.archive_files import hash_members
from dupewise.streaming import jobs


def test_merge_keeps_notes_and_whole_rows(spark, scratch):
    path = data_dir("sf0.001")
    old = spark.read.parquet(f"{path}/entries.parquet")
    new = spark.read.parquet(scans.run_merge_scan_into_catalog(spark, path, scratch))
    both = new.join(old.select("id", F.col("extra_meta").alias("note")), "id")
    assert both.filter(~F.col("extra_meta").eqNullSafe(F.col("note"))).count() == 0
    assert new.filter("full_path IS NULL OR parent_path IS NULL OR name IS NULL OR is_dir IS NULL").count() == 0
    assert new.select("id").distinct().count() == new.count()


def test_a_damaged_member_gives_one_error_row(spark, scratch):
    # Archives made up for the test; the bytes of the middle member are then overwritten.
    path = os.path.join(scratch, "a.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for name in ("one", "two", "three"):
            z.writestr(name, os.urandom(50) + name.encode() * 500)
        at = z.getinfo("two").header_offset
    data = bytearray(open(path, "rb").read())
    data[at + 40:at + 70] = b"\xff" * 30
    open(path, "wb").write(data)
    rows = hash_members(spark.createDataFrame([(path,)], "path string")).collect()
    assert {r["member_path"]: r["error"] is None for r in rows} == {"one": True, "two": False, "three": True}


@pytest.mark.parametrize("name", ["stream_library_totals", "stream_latest_approvals"])
def test_streams_read_a_folder_of_part_files(spark, scratch, name):
    path = data_dir("sf0.001")
    for table in ("entries", "library", "approvals"):
        spark.read.parquet(f"{path}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    rows = lambda folder: sorted(map(str, getattr(jobs, name)(spark, folder).collect()))
    assert rows(scratch) == rows(path)


def test_an_oversized_flag_is_a_bad_field(spark):
    df = spark.createDataFrame([("99999999999", "0", "1", None), ("1", "", "99999999999", None)],
                               "is_dir string, is_archive string, size_bytes string, mtime_iso string")
    assert [r[0] for r in df.select(first_bad_field()).collect()] == ["is_dir", None]
