"""Playlists against plain Python, and the writers of releases, restores, digests and playlists. All rows are made up."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest

from catalog_builder import GOLDEN, entry, write_catalog
from conftest import data_root
from dupewise.plans import outcomes, recovery
from dupewise.plans.dedupe import dedupe_delete_plan
from dupewise.sources.tables import ddl

WHEN = dt.datetime(2026, 12, 1)


def _table(spark, folder, name, rows):
    spark.createDataFrame(rows, ddl(name)).write.parquet(f"{folder}/{name}.parquet")


def _expected(texts, plan, paths):
    flagged = {r["full_path"]: r["hash_value"] for r in plan if r["delete_flag"]}
    keeper = {r["hash_value"]: r["full_path"] for r in plan if r["rn"] == 1}
    out = set()
    for entry_id, path, content in texts:
        if not path.lower().endswith(".m3u") or path in flagged:
            continue
        try:
            text = bytes(content).decode("utf-8").removeprefix("\ufeff")
        except UnicodeDecodeError:
            try:
                text = bytes(content).decode("gbk")
            except UnicodeDecodeError:
                continue
        for n, line in enumerate(text.split("\n"), 1):
            line = line[:-1] if line.endswith("\r") else line
            if line and line[0] != "#":
                track = line if line[0] == "/" else os.path.dirname(path).rstrip("/") + "/" + line
                if track in flagged:
                    out.add((entry_id, n, track, "moved", keeper[flagged[track]]))
                else:
                    out.add((entry_id, n, track, "kept", track) if track in paths else (entry_id, n, track, "missing", None))
    return out


def test_playlists_follow_the_plan(spark, tmp_path):
    data, out = str(tmp_path / "c"), str(tmp_path / "out")
    rows = [*GOLDEN, entry(30, 2, ".", "音.mp3", 9, "h9"), entry(31, 3, ".", "音ñ.mp3", 9, "h9"), entry(32, 2, ".", "twin.m3u", 4, "h10"),
            entry(33, 3, ".", "twin.m3u", 4, "h10")]
    write_catalog(spark, data, rows)
    texts = [(50, "/main/x/list.M3U", b"\xef\xbb\xbfa.mp3\r\n#EXTINF a.mp3\r\n\r\n/AA/TEMP/d.mp3\r\n../a.mp3\n a.mp3"),
             (51, "/AA/gbk.m3u", "音.mp3\nc.mp3".encode("gbk")), (52, "/AA/broken.m3u", b"\xff\xff\na.mp3"), (53, "/AA/empty.m3u", b""),
             (32, "/AA/twin.m3u", b"c.mp3"), (33, "/cleaned/twin.m3u", b"f.mp3"), (54, "/AA/notes.txt", b"c.mp3"), (55, "/top.m3u", b"main/x/a.mp3")]
    _table(spark, data, "file_texts", texts)
    done = recovery.run_repair_playlists(spark, data, out)
    found = {tuple(r) for r in spark.read.parquet(done["playlist_lines"]).collect()}
    want = _expected(texts, dedupe_delete_plan(spark, data).collect(), {r[2] for r in rows if not r[6]})
    assert found == want and {r[3] for r in found} == {"moved", "kept", "missing"}
    assert [r["full_path"] for r in spark.read.parquet(done["undecodable"]).collect()] == ["/AA/broken.m3u"]
    repaired = {r["entry_id"]: bytes(r["content"]) for r in spark.read.parquet(done["repaired"]).collect()}
    new = {(r[0], r[1]): r[4].encode() for r in found if r[3] == "moved"}
    assert set(repaired) == {k for k, _ in new}
    assert repaired[50] == b"\xef\xbb\xbf" + new[50, 1] + b"\r\n#EXTINF a.mp3\r\n\r\n" + new[50, 4] + b"\r\n../a.mp3\n a.mp3"
    assert repaired[51].startswith(b"\xef\xbb\xbf" + "/cleaned/音ñ.mp3".encode() + b"\n")


def test_given_playlists(spark):
    if not data_root():
        pytest.skip("TEST_DATA_DIR is not set")
    data = os.path.join(data_root(), "sf0.001")
    table = lambda name: spark.read.parquet(f"{data}/{name}.parquet")
    want = _expected([tuple(r) for r in table("file_texts").select("entry_id", "full_path", "content").collect()],
                     dedupe_delete_plan(spark, data).collect(), {r[0] for r in table("entries").filter("is_dir = 0").select("full_path").collect()})
    assert {tuple(r) for r in recovery.repair_playlists(spark, data).collect()} == want


def _scan(path, size, hash_value, root="/AA"):
    name = path.rsplit("/", 1)[1]
    return ("s.csv", root, path, ".", name, "mp3", "0", "0", size, "2026-11-01T00:00:00", "md5", hash_value)


def test_lost_files_and_their_sources(spark, tmp_path):
    data = str(tmp_path / "c")
    rows = [entry(1, 2, ".", "gone.mp3", 5, "a"), entry(2, 1, ".", "z.mp3", 5, "a"), entry(3, 1, ".", "y.mp3", 5, "a"),
            entry(4, 2, ".", "cut.mp3", 6, "b"), entry(5, 3, ".", "pack.zip", 7, "c"), entry(6, 2, ".", "only.mp3", 8, "d"),
            entry(7, 2, ".", "same.mp3", 9, "e")]
    write_catalog(spark, data, rows, archives=[(1, 3, "/cleaned/pack.zip", None, m, 6, 0.0, "md5", "b", None) for m in ("n", "m")])
    _table(spark, data, "scan_csv", [_scan("/AA/cut.mp3", "4", ""), _scan("/AA/same.mp3", "9", "")])
    done = recovery.run_restore_lost_files(spark, data, str(tmp_path / "out"))
    assert {(r["id"], r["problem"], r["source_path"], r["source_member"]) for r in spark.read.parquet(done["lost_files"]).collect()} == {
        (1, "missing", "/main/y.mp3", None), (4, "changed", "/cleaned/pack.zip", "m"), (6, "missing", None, None)}
    assert (done["files_without_source"], done["bytes_without_source"]) == (1, 8)


def test_rehashed_files_find_their_copies(spark, tmp_path):
    data, digest = str(tmp_path / "c"), hashlib.md5(b"tune").hexdigest()
    write_catalog(spark, data, [entry(1, 1, ".", "a.txt", 4, digest), entry(2, 2, ".", "b.txt", None, None), entry(3, 3, ".", "c.txt", 4, "")])
    _table(spark, data, "file_texts", [(1, "/main/a.txt", b"changed since"), (2, "/AA/b.txt", b"tune")])
    done = recovery.run_unify_hashes(spark, data, str(tmp_path / "out"))
    assert [tuple(r) for r in spark.read.parquet(done["copies"]).collect()] == [(2, "/AA/b.txt", 4, digest, 2, 2)]
    assert [tuple(r) for r in spark.read.parquet(done["without_digest"]).collect()] == [(3, 1)]
    assert {r["id"]: r["hash_value"] for r in spark.read.parquet(done["entries"]).collect()} == {1: digest, 2: digest, 3: ""}


def test_only_safe_deletions_are_released(spark, tmp_path):
    data = write_catalog(spark, str(tmp_path / "c"), GOLDEN)
    plan = {r["entry_id"]: r for r in dedupe_delete_plan(spark, data).collect()}
    flagged = sorted(i for i, r in plan.items() if r["delete_flag"])
    keeper = {r["hash_value"]: i for i, r in plan.items() if r["is_keep"]}
    lost = keeper[plan[flagged[0]]["hash_value"]]
    _table(spark, data, "approvals", [(i, i, "ann", " Approve", WHEN, WHEN, None) for i in flagged[:-1]])
    _table(spark, data, "outcomes", [(lost, "/x", WHEN, "missing", None, WHEN), (flagged[1], "/x", WHEN, "deleted", None, WHEN)])
    _table(spark, data, "scan_csv", [_scan("/cleaned/f.mp3", "11", "", "/cleaned")])
    done = outcomes.run_release_deletions(spark, data, str(tmp_path / "out"))
    held = {r["entry_id"]: r["held"] for r in spark.read.parquet(done["held"]).collect()}
    released = {r["entry_id"] for r in spark.read.parquet(done["released"]).collect()}
    want = {}
    for i in flagged[:-1]:
        k = keeper[plan[i]["hash_value"]]
        changed = lambda n: plan[n]["library_id"] == 3
        want[i] = ("already gone" if i == flagged[1] else "keeper gone" if k == lost else "file changed" if changed(i)
                   else "keeper changed" if changed(k) else None)
    assert held == {i: h for i, h in want.items() if h} and released == {i for i, h in want.items() if not h}
    assert released and set(held.values()) >= {"already gone", "keeper gone"}
