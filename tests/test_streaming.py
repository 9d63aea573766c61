"""Streaming jobs resume after a stop without losing or repeating rows."""

from __future__ import annotations

import os
from functools import partial

import pytest

from conftest import data_root
from oracle import assert_same_rows
from dupewise.streaming import jobs


def _split(spark, src_table, target, parts):
    df = spark.read.parquet(src_table).repartition(parts)
    df.write.parquet(target)
    files = sorted(f for f in os.listdir(target) if f.endswith(".parquet"))
    return files


@pytest.mark.parametrize("name,table", [("stream_library_totals", "entries"),
                                        ("stream_latest_approvals", "approvals"),
                                        ("stream_outcomes_to_plan", "outcomes"),
                                        ("stream_new_duplicates", "entries")])
def test_restart_neither_loses_nor_repeats(spark, tmp_path, name, table):
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    data = os.path.join(root, "sf0.001")
    staged = str(tmp_path / "staged")
    files = _split(spark, os.path.join(data, f"{table}.parquet"), staged, 4)
    source = str(tmp_path / "source")
    os.makedirs(source)
    out = str(tmp_path / "out")
    run = getattr(jobs, name)
    if name in ("stream_outcomes_to_plan", "stream_new_duplicates"):
        run = partial(run, most_files=3)  # so that changes are merged between batches
    # First run sees half of the files, one per micro-batch; the second run resumes from the checkpoint.
    for f in files[:2]:
        os.link(os.path.join(staged, f), os.path.join(source, f))
    run(spark, data, out_dir=out, source=source, max_files=1)
    for f in files[2:]:
        os.link(os.path.join(staged, f), os.path.join(source, f))
    run(spark, data, out_dir=out, source=source, max_files=1)
    final = run(spark, data, out_dir=out, source=source, max_files=1)
    assert_same_rows(final, data, getattr(jobs, name.upper() + "_SQL"))


def test_scan_import_quarantine_and_restart(spark, tmp_path):
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    from dupewise.plans.scans import RESTARTABLE_SCAN_IMPORT_SQL
    data = os.path.join(root, "odd")
    staged = str(tmp_path / "staged")
    files = _split(spark, os.path.join(data, "scan_csv.parquet"), staged, 3)
    source = str(tmp_path / "source")
    os.makedirs(source)
    out = str(tmp_path / "out")
    os.link(os.path.join(staged, files[0]), os.path.join(source, files[0]))
    jobs.restartable_scan_import(spark, data, out_dir=out, source=source)
    for f in files[1:]:
        os.link(os.path.join(staged, f), os.path.join(source, f))
    good = jobs.restartable_scan_import(spark, data, out_dir=out, source=source)
    assert_same_rows(good, data, RESTARTABLE_SCAN_IMPORT_SQL)
    quarantined = spark.read.parquet(f"{out}/quarantine")
    total = spark.read.parquet(os.path.join(data, "scan_csv.parquet")).count()
    assert good.count() + quarantined.count() == total
    assert quarantined.filter("reason IS NULL").count() == 0


def test_long_running_totals_follow_new_files(spark, tmp_path):
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    data = os.path.join(root, "sf0.001")
    staged = str(tmp_path / "staged")
    files = _split(spark, os.path.join(data, "entries.parquet"), staged, 3)
    source = str(tmp_path / "source")
    os.makedirs(source)
    out = str(tmp_path / "out")
    os.link(os.path.join(staged, files[0]), os.path.join(source, files[0]))
    queries = jobs.start_library_totals(spark, source, out)
    try:
        for q in queries:
            q.processAllAvailable()
        for f in files[1:]:
            os.link(os.path.join(staged, f), os.path.join(source, f))
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    assert_same_rows(jobs.current_values(spark, f"{out}/log", ["library_id"]), data, jobs.STREAM_LIBRARY_TOTALS_SQL)


def test_alerts_come_with_the_batch_and_once(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    from dupewise.sources.tables import ddl
    row = lambda i, path, h="h": (i, 1, path, ".", path, None, 0, 0, 5, None, "md5", h, None)
    alerts = lambda: [(r["batch"], r["id"], r["first_id"]) for r in spark.read.parquet(f"{out}/alerts").orderBy("batch", "id").collect()]
    batches = [[row(5, "/a"), row(6, "/b")], [row(7, "/a"), row(8, "/c", "g")], [row(2, "/b")], [row(9, "/d", "x")]]
    want = [[(0, 6, 5)], [(1, 7, 6)], [(2, 5, 2)], []]
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, ddl("entries")).coalesce(1).write.mode("append").parquet(source)
        for q in jobs.start_new_duplicates(spark, source, out, available_now=True):
            q.awaitTermination()
        assert alerts() == sum(want[:n + 1], [])
    # Files of one path aren't duplicates of one another; first copies are those known by now.
    assert {(r["id"], r["first_id"]) for r in jobs.new_duplicates_so_far(spark, out).collect()} == {(5, 2), (6, 5), (7, 2)}
