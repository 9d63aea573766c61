"""Approximate statistics stay within their stated bounds."""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import data_root
from dupewise.plans import approx


def _path(folder="sf0.01"):
    root = data_root()
    if not root or not os.path.isdir(os.path.join(root, folder)):
        pytest.skip("test data not available")
    return os.path.join(root, folder)


def test_heavy_hashes_bounds(spark):
    path = _path()
    con = duckdb.connect()
    exact = dict(con.execute(f"""SELECT hash_value, count(*) FROM '{path}/entries.parquet'
        WHERE is_dir = 0 AND hash_value IS NOT NULL AND hash_value <> '' GROUP BY 1""").fetchall())
    n = sum(exact.values())
    got = {r[0]: r[1] for r in approx.approx_heavy_hashes(spark, path).collect()}
    assert {h for h, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[h] >= 0.005 * n for h in got)
    assert all(abs(got[h] - exact[h]) <= 0.001 * n for h in got)


def test_distinct_and_quantiles(spark):
    path = _path()
    con = duckdb.connect()
    exact = dict(con.execute(f"""WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY full_path
        ORDER BY library_id DESC, id DESC) k FROM '{path}/entries.parquet' WHERE is_dir = 0 AND hash_value <> ''
        AND size_bytes IS NOT NULL) WHERE k = 1)
        SELECT library_id, count(DISTINCT (size_bytes, hash_value)) FROM c GROUP BY 1""").fetchall())
    for r in approx.approx_distinct_hashes(spark, path).collect():
        assert abs(r["approx_contents"] - exact[r["library_id"]]) <= 0.05 * exact[r["library_id"]]
    sizes = {}
    for ext, size in con.execute(f"""SELECT lower(ext), size_bytes FROM '{path}/entries.parquet'
                                     WHERE is_dir = 0 AND size_bytes IS NOT NULL""").fetchall():
        sizes.setdefault(ext, []).append(size)
    for r in approx.approx_size_quantiles(spark, path).collect():
        s = sorted(sizes[r["ext"]])
        assert r["n_files"] == len(s)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            # One rank of slack: for small groups no rank lies within 0.01 of q.
            assert ranks and any(abs(i / len(s) - q) <= 0.01 + 1 / len(s) for i in ranks)
