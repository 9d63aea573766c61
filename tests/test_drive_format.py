"""The drive format lists what the scan lists, and opens only what a query needs."""

from __future__ import annotations

import os

import pytest

from dupewise.sources import drive_format
from dupewise.sources.filesystem import list_tree, scan_directory_tree, scanned_files


@pytest.fixture
def tree(spark, tmp_path):
    drive_format.register(spark)
    for name, data in {"a.mp3": b"1", "x/b.MP3": b"22", "x/y/z/.c": b"", "x/y/[d]": b"22", "xy/音.wav": b"4444", "_w/e f": b"5"}.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(data)
    (tmp_path / "link").symlink_to("a.mp3")
    (tmp_path / "empty").mkdir()
    (tmp_path / "secret").write_bytes(b"?")
    os.chmod(tmp_path / "secret", 0)
    return str(tmp_path)


@pytest.mark.parametrize("tasks", [1, 3, 200])
def test_same_rows_as_the_scan(spark, tree, tasks):
    drive = spark.read.format("drive").option("tasks", tasks)
    assert sorted(map(str, drive.load(tree).drop("hash_value").collect())) == sorted(map(str, list_tree(spark, [tree]).collect()))
    hashed = scanned_files(drive.option("algo", "sha1").load(tree))
    assert sorted(map(str, hashed.collect())) == sorted(map(str, scan_directory_tree(spark, [tree], "sha1").collect()))


@pytest.mark.parametrize("condition", ["size_bytes >= 2", "kind = 'file' AND size_bytes < 3", "kind IN ('dir', 'symlink')", "size_bytes IS NULL",
                                       "path LIKE '{}/x/%'", "path = '{}/x/y/[d]'", "path LIKE '{}/x%' AND size_bytes = 2", "path = '/elsewhere'"])
def test_conditions_change_no_result(spark, tree, condition):
    condition = condition.format(tree)
    found = spark.read.format("drive").load(tree).drop("hash_value").filter(condition)
    assert sorted(map(str, found.collect())) == sorted(map(str, list_tree(spark, [tree]).filter(condition).collect()))


def test_folders_off_the_path_stay_closed(tree):
    reader = drive_format.DriveReader(tree, "", 3)
    reader.pushFilters([drive_format.ds.StringStartsWith(("path",), f"{tree}/x/")])
    opened = {f for p in reader.partitions() for f, _ in p.folders}
    assert f"{tree}/x" in opened and not opened & {f"{tree}/xy", f"{tree}/_w", f"{tree}/empty"}
    rows = [r for p in reader.partitions() for batch in reader.read(p) for r in batch.column("path").to_pylist()]
    assert sorted(rows) == sorted(f"{tree}/x/{n}" for n in ["b.MP3", "y", "y/z", "y/z/.c", "y/[d]"])
