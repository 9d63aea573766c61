"""The dedupe plan stays on the JVM and never gathers a whole group into one partition."""

from __future__ import annotations

import io
import contextlib

from catalog_builder import GOLDEN, write_catalog
from dupewise.plans import dedupe


def _plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_plan_has_no_python_and_no_single_partition(spark, tmp_path):
    folder = write_catalog(spark, str(tmp_path / "cat"), GOLDEN)
    text = _plan_text(dedupe.approved_plan(spark, folder))
    assert "EvalPython" not in text and "MapInPandas" not in text
    assert "SinglePartition" not in text
    assert "PushedFilters" in text
