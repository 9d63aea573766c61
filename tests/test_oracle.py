"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from oracle import assert_same_rows
from dupewise.plans import  folders, outcomes, reports
from dupewise.streaming import jobs as streaming


def _folders():
    root = data_root()
    names = ["sf0.001", "odd"]
    return [n for n in names if root and os.path.isdir(os.path.join(root, n))] or names


@pytest.mark.parametrize("name", ["stream_library_totals", "stream_latest_approvals", "stream_outcomes_to_plan",
                                  "stream_new_duplicates"])
def test_stream_end_state_matches_reference_sql(spark, name):
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, "sf0.001")
    assert_same_rows(getattr(streaming, name)(spark, path), path, getattr(streaming, name.upper() + "_SQL"))
