"""Golden cases for ranking, flags, approval rules and totals on a hand-built catalog."""

from __future__ import annotations

import pytest

from catalog_builder import GOLDEN, write_catalog
from dupewise.operators import approvals as appr
from dupewise.operators import plan as plan_ops
from dupewise.plans import dedupe
from dupewise.sources.tables import Catalog


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_catalog(spark, str(tmp_path_factory.mktemp("golden") / "cat"), GOLDEN)


def _rules(plan, spark, folder):
    lib = Catalog(spark, folder).library
    return appr.apply_rules(plan, lib, "/AA", "/AA/temp/", "/cleaned")


def test_ranks_and_flags(spark, golden):
    plan = dedupe.delete_plan(spark, golden)
    rows = {r["entry_id"]: r for r in plan.collect()}
    expected_rn = {1: 2, 2: 3, 3: 1, 4: 1, 5: 2, 13: 1, 14: 2, 15: 1, 16: 2, 17: 3, 18: 1, 19: 2}
    assert {k: v["rn"] for k, v in rows.items()} == expected_rn
    flagged = {k for k, v in rows.items() if v["delete_flag"] == 1}
    assert flagged == {1, 2, 5, 14, 16, 17, 19}
    assert sum(v["bytes_to_free"] for v in rows.values()) == 330
    assert all(v["safety_status"] == "OK" for v in rows.values())


def test_rules_and_totals(spark, golden):
    approved = _rules(dedupe.delete_plan(spark, golden), spark, golden)
    rows = {r["entry_id"]: r for r in approved.collect()}
    labels = {k: v["reason"].split("; auto-verified: ")[-1] for k, v in rows.items() if v["verify_flag"] == 1}
    assert labels == {14: "group_size=2, AA library", 16: "AA\\temp", 19: "duplicate of cleaned"}
    totals = plan_ops.confirm_totals(approved).collect()[0]
    assert (totals["files_marked_for_delete"], totals["bytes_to_free"]) == (3, 60)


def test_rules_are_idempotent(spark, golden):
    once = _rules(dedupe.delete_plan(spark, golden), spark, golden)
    twice = _rules(once, spark, golden)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_single_library_scope(spark, golden):
    plan = dedupe.delete_plan(spark, golden, [1])
    rows = plan.collect()
    assert sorted(r["entry_id"] for r in rows) == [1, 2, 3, 4, 5]
    assert sum(r["delete_flag"] for r in rows) == 3
    assert sum(r["bytes_to_free"] for r in rows) == 250
    totals = plan_ops.confirm_totals(_rules(plan, spark, golden)).collect()[0]
    assert (totals["files_marked_for_delete"], totals["bytes_to_free"]) == (0, None)


def test_no_kept_path_is_flagged_after_reimport(spark, tmp_path):
    # The same root imported twice (libraries 1 and 2 share '/main'): one row per path must remain.
    roots = {1: "/main", 2: "/main"}
    from catalog_builder import entry
    rows = [entry(1, 1, ".", "a.mp3", 10, "h"), entry(2, 1, "x", "a.mp3", 10, "h"),
            entry(3, 2, ".", "a.mp3", 10, "h", roots=roots), entry(4, 2, "x", "a.mp3", 10, "h", roots=roots)]
    libs = [(1, "main", "/main", None, "t"), (2, "main", "/main", None, "t")]
    folder = write_catalog(spark, str(tmp_path / "cat"), rows, library=libs)
    plan = dedupe.delete_plan(spark, folder)
    got = plan.collect()
    assert sorted(r["entry_id"] for r in got) == [3, 4]
    assert plan_ops.kept_and_flagged_paths(plan).count() == 0
    dedupe.check_plan(plan)
    lib = Catalog(spark, folder).library
    assert appr.verify_by_group_size(plan, lib, "/main", 2).count() == 2
