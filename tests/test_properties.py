"""Plan invariants on random small catalogs (hypothesis), including odd rows and re-imported roots."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from catalog_builder import write_catalog
from dupewise.operators import approvals as appr
from dupewise.operators import plan as plan_ops
from dupewise.plans import dedupe
from dupewise.sources.tables import Catalog

ROOTS = {1: "/main", 2: "/AA", 3: "/cleaned", 4: "/AA"}
LIBS = [(1, "main", "/main", None, "t"), (2, "aa", "/AA", None, "t"), (3, "cleaned", "/cleaned", None, "t"),
        (4, "aa", "/AA/", None, "t")]
FOLDERS = [".", "x", "temp", "TEMP/y", "best", "best/deep", "temp2", "a_b"]

row = st.tuples(st.sampled_from([1, 2, 3, 4]), st.sampled_from(FOLDERS), st.sampled_from(["a.mp3", "b.wav", "c"]),
                st.sampled_from([None, 0, 10, 20]), st.sampled_from([None, "", "h1", "h2", "h3"]),
                st.sampled_from([0, 0, 0, 1]))


def _entries(rows):
    out, seen = [], set()
    for i, (lib, folder, name, size, h, is_dir) in enumerate(rows, start=1):
        full = f"{ROOTS[lib]}/{name}" if folder == "." else f"{ROOTS[lib]}/{folder}/{name}"
        if (lib, full) in seen:
            continue
        seen.add((lib, full))
        out.append((i, lib, full, folder, name, None, is_dir, 0, size, 1.0e9 + i, "md5", h, None))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=2, max_size=30))
def test_plan_invariants(spark, rows):
    folder = write_catalog(spark, tempfile.mkdtemp(prefix="prop-") + "/cat", _entries(rows), library=LIBS)
    plan = dedupe.delete_plan(spark, folder)
    got = plan.collect()
    groups = {}
    for r in got:
        groups.setdefault(r["hash_value"], []).append(r)
    for members in groups.values():
        assert sum(r["is_keep"] for r in members) == 1
        assert {r["safety_status"] for r in members} == {"OK"}
        assert sum(r["bytes_to_free"] for r in members) + sum(r["size_bytes"] for r in members if r["is_keep"]) \
            == members[0]["group_bytes_total"]
        assert sorted(r["rn"] for r in members) == list(range(1, len(members) + 1))
    assert plan_ops.kept_and_flagged_paths(plan).count() == 0
    assert len({r["full_path"] for r in got}) == len(got)
    lib = Catalog(spark, folder).library
    once = appr.apply_rules(plan, lib, "/AA", "/AA/temp/", "/cleaned")
    twice = appr.apply_rules(once, lib, "/AA", "/AA/temp/", "/cleaned")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_partition_count_does_not_change_the_plan(spark):
    from catalog_builder import GOLDEN
    folder = write_catalog(spark, tempfile.mkdtemp(prefix="prop-") + "/cat", GOLDEN)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "3", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, dedupe.delete_plan(spark, folder).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
    assert os.path.isdir(folder)
