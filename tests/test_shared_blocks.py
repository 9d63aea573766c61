"""Files with long runs in common, against comparing all runs of all files."""

from __future__ import annotations

import random

import pytest

from dupewise.operators import blocks
from dupewise.plans import drives


def _share(a: bytes, b: bytes) -> bool:
    n = max(64, (max(len(a), len(b)) + 1) // 2)
    return a == b or bool({a[i:i + n] for i in range(len(a) - n + 1)} & {b[i:i + n] for i in range(len(b) - n + 1)})


def _groups(contents: dict[str, bytes]) -> set[tuple]:
    names = sorted(contents, key=str.encode)
    group = {n: n for n in names}
    for a in names:
        for b in names:
            if a < b and group[a] != group[b] and _share(contents[a], contents[b]):
                low, high = sorted((group[a], group[b]), key=str.encode)
                group = {n: low if g == high else g for n, g in group.items()}
    out = set()
    for n in names:
        members = [m for m in names if group[m] == group[n]]
        kinds = len({contents[m] for m in members})
        if kinds > 1:
            out.add((n, len(contents[n]), group[n], len(members), kinds))
    return out


def _made_up_files() -> dict[str, bytes]:
    rng = random.Random(3)
    sound = lambda n: rng.randbytes(n)
    files = {"e1": b"", "e2": b"", "short a": b"x" * 63, "short b": b"x" * 63 + b"y", "zeros 64": bytes(64), "zeros 90": bytes(90),
             "zeros 500": bytes(500), "half zeros 1": bytes(240) + sound(260), "half zeros 2": sound(260) + bytes(240)}
    for i in range(12):
        run = sound(rng.choice([64, 70, 200, 1000, 5000]))
        for k, share in enumerate([1.0, 0.52, 0.5, 0.499, 0.4]):
            extra = int(len(run) / share) - len(run)
            cut = rng.randint(0, extra)
            files[f"{i}/{k}.mp3"] = sound(cut) + run + sound(extra - cut)
        files[f"{i}/part.mp3"] = run[:len(run) * 2 // 3]
        files[f"{i}/copy.mp3"] = run
    for i in range(20):  # periodic contents have many equal runs
        files[f"p{i}"] = sound(rng.randint(0, 80)) + b"abcab" * rng.randint(5, 60) + sound(rng.randint(0, 80))
    return files


def test_groups_are_those_of_all_pairs(spark, tmp_path):
    root, contents = tmp_path / "drive", _made_up_files()
    for name, data in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(data)
    (root / "same.zip").write_bytes(contents["0/0.mp3"])
    done = drives.shared_blocks(spark, str(root), str(tmp_path / "out"))
    found = [tuple(r) for r in spark.read.parquet(done["shared_blocks"]).collect()]
    assert len(found) == len(set(found)) and set(found) == _groups(contents)


@pytest.mark.parametrize("block", [64, 1000])
def test_long_files_are_read_in_blocks(tmp_path, monkeypatch, block):
    data = random.Random(1).randbytes(3000) + bytes(700)
    (tmp_path / "f").write_bytes(data)
    path, whole = str(tmp_path / "f"), blocks.window_minima(str(tmp_path / "f"), 3700, 900, 300)
    (tmp_path / "g").write_bytes(b"tag" + data[100:2000])
    monkeypatch.setattr(blocks, "BLOCK", block)
    monkeypatch.setattr(blocks, "_POWERS", {})
    assert blocks.window_minima(path, 3700, 900, 300) == whole
    other = (str(tmp_path / "g"), 1903)
    assert blocks.share_run((path, 3700), other, 1900, at_once=100) and not blocks.share_run((path, 3700), other, 1901, at_once=100)
