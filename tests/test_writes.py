"""Jobs that write: new versions every time, nothing overwritten, imports all-or-nothing per file."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from dupewise.plans import dedupe, scans
from dupewise.plans.versions import list_versions


def _data(folder="sf0.001"):
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, folder)


def test_plan_versions_accumulate(spark, scratch):
    data = _data()
    first = dedupe.run_delete_plan(spark, data, scratch)
    second = dedupe.run_delete_plan(spark, data, scratch)
    assert first != second and len(list_versions(spark, os.path.join(scratch, "delete_plan"))) == 2
    assert spark.read.parquet(first).count() == spark.read.parquet(second).count() > 0
    path, totals = dedupe.run_approval_rules(spark, data, scratch)
    approved = spark.read.parquet(path)
    assert totals["files_marked_for_delete"] == approved.filter("verify_flag = 1 AND delete_flag = 1").count()


def test_scan_import_rejects_whole_files(spark, scratch):
    data = _data("odd")
    result = scans.run_import_scan_csv(spark, data, scratch)
    rejected = {r["csv_file"] for r in result["rejected"]}
    scan = spark.read.parquet(os.path.join(data, "scan_csv.parquet"))
    files = {r[0] for r in scan.select("csv_file").distinct().collect()}
    library = spark.read.parquet(result["library"])
    old = spark.read.parquet(os.path.join(data, "library.parquet"))
    assert library.count() == old.count() + len(files - rejected)
    entries = spark.read.parquet(result["entries"])
    assert entries.select("id").distinct().count() == entries.count()
    new_ids = library.join(old, "id", "left_anti").select("id")
    expected = scan.join(spark.createDataFrame([(f,) for f in files - rejected], "csv_file string"), "csv_file").count()
    assert entries.join(new_ids.withColumnRenamed("id", "library_id"), "library_id").count() == expected


def test_merge_keeps_unscanned_libraries(spark, scratch):
    data = _data()
    path = scans.run_merge_scan_into_catalog(spark, data, scratch)
    merged = spark.read.parquet(path)
    old = spark.read.parquet(os.path.join(data, "entries.parquet"))
    scanned = {r[0] for r in scans.merge_scan_into_catalog(spark, data).select("library_id").distinct().collect()}
    untouched_old = old.filter(~F.col("library_id").isin(list(scanned)))
    untouched_new = merged.filter(~F.col("library_id").isin(list(scanned)))
    assert sorted(map(tuple, untouched_old.collect())) == sorted(map(tuple, untouched_new.collect()))
    assert merged.select("id").distinct().count() == merged.count()


def test_member_import_appends_with_new_ids(spark, scratch):
    from dupewise.plans.exports import members_csv_rows, run_import_members
    from dupewise.sources.csv_io import write_csv
    data = _data()
    archives = spark.read.parquet(os.path.join(data, "archives.parquet"))
    csv_path = write_csv(members_csv_rows(archives, 6, "/srv/audio/sfx"), os.path.join(scratch, "members"))
    path = run_import_members(spark, data, csv_path, 6, scratch)
    table = spark.read.parquet(path)
    n6 = archives.filter("library_id = 6").count()
    assert table.count() == archives.count() + n6
    assert table.select("id").distinct().count() == table.count()


def test_unknown_library_fails_the_check(spark):
    from dupewise.operators.members import CatalogKeyError, assert_catalog_keys
    from dupewise.sources.tables import ddl
    library = spark.createDataFrame([(1, "a", "/a", None, "t")], ddl("library"))
    entries = spark.createDataFrame([(1, 2, "/b/x", ".", "x", None, 0, 0, 1, 1.0, None, None, None)], ddl("entries"))
    archives = spark.createDataFrame([], ddl("archives"))
    with pytest.raises(CatalogKeyError):
        assert_catalog_keys(library, entries, archives)
