"""The alert on deletions that took a kept copy; the outcomes are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from catalog_builder import GOLDEN, write_catalog
from dupewise.plans import outcomes
from dupewise.plans.versions import read_latest
from dupewise.sources.tables import ddl


@pytest.mark.parametrize("deleted,unsafe", [([15, 16, 17], ["h6"]), ([99], [])])
def test_alert_names_the_groups(spark, tmp_path, deleted, unsafe):
    data, out, now = write_catalog(spark, str(tmp_path / "c"), GOLDEN), str(tmp_path / "out"), dt.datetime(2026, 12, 1)
    rows = [(i, "/x", now, "deleted", None, now) for i in deleted]
    spark.createDataFrame(rows, ddl("outcomes")).write.parquet(f"{data}/outcomes.parquet")
    if unsafe:
        with pytest.raises(outcomes.UnsafeDeletionAlert, match="h6"):
            outcomes.run_unsafe_deletions(spark, data, out)
    else:
        outcomes.run_unsafe_deletions(spark, data, out)
    assert [r["hash_value"] for r in read_latest(spark, f"{out}/unsafe_deletions").collect()] == unsafe
