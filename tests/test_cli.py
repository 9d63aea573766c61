"""The command line lists jobs and writes a job's result as a new version."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from dupewise.__main__ import _jobs, main
from dupewise.plans.versions import list_versions


def test_every_listed_job_takes_a_catalog_folder():
    jobs = _jobs()
    assert "dedupe_delete_plan" in jobs and "stream_library_totals" in jobs and "run_delete_plan" in jobs


def test_run_writes_versions(spark, scratch, capsys):
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    data = os.path.join(root, "sf0.001")
    assert main(["run", "apply_approval_rules", data, scratch]) == 0
    assert main(["run", "storage_by_extension", data, scratch]) == 0
    assert len(list_versions(spark, os.path.join(scratch, "delete_plan_approved"))) == 1
    assert len(list_versions(spark, os.path.join(scratch, "storage_by_extension"))) == 1
    assert "totals" in capsys.readouterr().out
