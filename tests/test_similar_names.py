"""Similar file names against comparing all names with all."""

from __future__ import annotations

import os
import random
import re

import pytest

from catalog_builder import entry
from conftest import data_root
from dupewise.operators.names import similar_names
from dupewise.sources.tables import ddl


def _key(name: str) -> tuple[str, str, str]:
    m = re.fullmatch(r"(.+)\.([^.]+)", name, re.S)
    stem, ext = (m[1].lower(), m[2].lower()) if m else (name.lower(), "")
    if stem.startswith("copy of ") and len(stem) > 8:
        stem = stem[8:]
    elif m := re.fullmatch(r"(.+?)( - copy| \([0-9]+\))", stem, re.S):
        stem = m[1]
    return ext, re.sub("[^0-9]", "", stem), stem


def _one_typo(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return (a[i:] == b[i + 1:] if len(a) < len(b) else a[i + 1:] == b[i + 1:] or (a[i:i + 2] == b[i:i + 2][::-1] and a[i + 2:] == b[i + 2:])
            ) and abs(len(a) - len(b)) <= 1


def _all_pairs(names: dict[str, int]) -> set[tuple]:
    out, keys = set(), {n: _key(n) for n in names}
    for a in names:
        for b in names:
            if a.encode() < b.encode() and keys[a][:2] == keys[b][:2] and abs(len(keys[a][2]) - len(keys[b][2])) <= 1:
                x, y = keys[a][2], keys[b][2]
                if x == y or _one_typo(x, y):
                    out.add((a, b, int(x != y), names[a], names[b]))
    return out


def test_random_names(spark):
    rng = random.Random(5)
    names = {"".join(rng.choices(["a", "b", "1", "é", "音", "."], k=rng.randint(1, 5))): 1 for _ in range(250)}
    names |= dict.fromkeys(["Copy of x.mp3", "x - Copy.mp3", "x (12).MP3", "X.mp3", "xy.mp3", "copy of .mp3", " - copy", "x (1) (2).mp3", "a\n.b", ".x"], 2)
    rows = [entry(i, 1, str(i), n, 1, "h") for i, n in enumerate(n for n, k in names.items() for _ in range(k))]
    found = [tuple(r) for r in similar_names(spark.createDataFrame(rows, ddl("entries"))).collect()]
    assert len(found) == len(set(found)) and set(found) == _all_pairs(names)


def test_given_names(spark):
    if not data_root():
        pytest.skip("TEST_DATA_DIR is not set")
    entries = spark.read.parquet(os.path.join(data_root(), "sf0.001", "entries.parquet"))
    names = {r["name"]: r["count"] for r in entries.filter("is_dir = 0").groupBy("name").count().collect()}
    assert {tuple(r) for r in similar_names(entries).collect()} == _all_pairs(names)
