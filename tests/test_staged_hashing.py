"""Identical files are found in stages, without opening files that can't have a copy."""

from __future__ import annotations

import hashlib
from collections import Counter

from dupewise.plans import drives


def test_stages_find_what_full_hashing_finds(spark, tmp_path):
    root = tmp_path / "drive"
    root.mkdir()
    middle = lambda c: b"a" * 40 + c * 60 + b"z" * 40
    contents = {"one": middle(b"1"), "two": middle(b"1"), "other middle": middle(b"2"), "other end": middle(b"1")[:-1] + b"y", "alone": b"q" * 999,
                "e1": b"", "e2": b"", "s1": b"ab", "s2": b"ab", "s3": b"ac", "[x]": b"a" * 20, ".y": b"a" * 20}
    for name, data in contents.items():
        (root / name).write_bytes(data)
    (root / "link").symlink_to("one")
    done = drives.staged_hashing(spark, str(root), str(tmp_path / "out"), end_bytes=10)
    counts = Counter(contents.values())
    want = {(n, len(c), hashlib.md5(c).hexdigest(), counts[c], min(m for m in contents if contents[m] == c)) for n, c in contents.items() if counts[c] > 1}
    assert {tuple(r) for r in spark.read.parquet(done["copies"]).collect()} == want
    assert done["bytes_total"] == sum(map(len, contents.values()))
    assert done["bytes_read"] == 4 * 20 + 3 * 140 + 3 * 2 + 2 * 20
    assert [r["rel_path"] for r in spark.read.parquet(done["scan_report"]).collect()] == ["link"]
