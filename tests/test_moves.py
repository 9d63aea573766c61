"""Moved files against a plain statement of the matching rule, and entry ids that survive a move."""

from __future__ import annotations

import os
import random

from dupewise.operators.moves import match_moves

COLUMNS = "path string, size_bytes long, hash_value string"


def _plain_matches(gone, new):
    gone, new, out = sorted(gone), sorted(new), set()
    ending = lambda path, k: path.split("/")[len(path.split("/")) - k:]
    for k in range(9, -1, -1):
        for old in list(gone):
            for fresh in new:
                if old[1:] == fresh[1:] and min(map(len, (old[0].split("/"), fresh[0].split("/")))) >= k and ending(old[0], k) == ending(fresh[0], k):
                    out.add((old[0], fresh[0], *old[1:]))
                    gone.remove(old)
                    new.remove(fresh)
                    break
    return out


def test_matches_follow_the_rule(spark):
    rng = random.Random(3)
    path = lambda: "/".join(rng.choices("abc", k=rng.randint(1, 4)))
    side = lambda top: list({p: (top + p, 5, rng.choice("xxxyz")) for p in (path() for _ in range(60))}.values())
    gone, new = side("in/"), side("out/")
    found = match_moves(spark.createDataFrame([*gone, ("in/n", None, "x"), ("in/m", 5, None)], COLUMNS), spark.createDataFrame(new, COLUMNS))
    assert {tuple(r) for r in found.collect()} == _plain_matches(gone, new)
    assert match_moves(spark.createDataFrame(gone, COLUMNS), spark.createDataFrame([], COLUMNS)).count() == 0
