"""Folder clusters against a brute-force pair count."""

from __future__ import annotations

import itertools
import os

import pyarrow.parquet as pq
import pytest

import text_model
from conftest import data_root
from dupewise.operators.clusters import folder_clusters
from dupewise.sources.tables import Catalog


def _model(path, min_shared=3):
    rows = pq.read_table(os.path.join(path, "entries.parquet")).to_pylist()
    best = {}
    for r in rows:
        if r["is_dir"] != 0 or not r["hash_value"] or r["size_bytes"] is None:
            continue
        key = (r["library_id"], r["id"])
        if r["full_path"] not in best or key > (best[r["full_path"]]["library_id"], best[r["full_path"]]["id"]):
            best[r["full_path"]] = r
    folders = {}
    for r in best.values():
        folders.setdefault(f"{r['library_id']}:{r['parent_path']}", set()).add((r["size_bytes"], r["hash_value"]))
    edges = [(a, b) for a, b in itertools.combinations(sorted(folders), 2)
             if len(folders[a] & folders[b]) >= min_shared]
    verts = sorted({v for e in edges for v in e})
    comp = text_model.components(verts, edges)
    return {k: v for k, v in comp.items() if v[1] >= 2}


def test_folder_clusters_match_brute_force(spark):
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, "sf0.001")
    want = _model(path)
    got = {f"{r['library_id']}:{r['parent_path']}": (r["cluster_key"], r["cluster_size"])
           for r in folder_clusters(Catalog(spark, path).entries, 3).collect()}
    assert got == want
