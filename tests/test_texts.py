"""Near-copy pairs, clusters and connected components against brute force."""

from __future__ import annotations

import os
import uuid

import pyarrow.parquet as pq
import pytest

import text_model
from conftest import data_root
from dupewise.operators import texts as contents
from dupewise.operators.components import connected_components
from dupewise.plans import texts


def _rows(folder):
    root = data_root()
    if not root or not os.path.isdir(os.path.join(root, folder)):
        pytest.skip("test data not available")
    path = os.path.join(root, folder)
    table = pq.read_table(os.path.join(path, "file_texts.parquet")).to_pylist()
    return path, [(r["entry_id"], r["content"]) for r in table]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_similar_pairs_cover_all_high_pairs(spark, folder):
    path, rows = _rows(folder)
    near, _, _ = text_model.similar_pairs(rows, 0.8)
    got = {(r[0], r[1]): r[2] for r in texts.similar_text_files(spark, path).collect()}
    must = {k for k, v in near.items() if v >= 0.9}
    assert must <= set(got)
    assert set(got) <= set(near)
    for k, v in got.items():
        assert abs(v - near[k]) < 1e-12


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_clusters_match_brute_force(spark, folder):
    path, rows = _rows(folder)
    near, files, _ = text_model.similar_pairs(rows, 0.9)
    edges = list(near)
    by_content = {}
    for e, c in files.items():
        by_content.setdefault(c, []).append(e)
    for group in by_content.values():
        edges += [(group[0], x) for x in group[1:]]
    comp = text_model.components(list(files), edges)
    want = {v: c for v, c in comp.items() if c[1] >= 2}
    got = {r[0]: (r[1], r[2]) for r in texts.text_duplicate_clusters(spark, path).collect()}
    assert got == want


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, j) for j in range(501, 540)]
    edges = spark.createDataFrame(chain + star + [(7, 7)], "src long, dst long")
    got = {r[0]: r[1] for r in connected_components(edges).collect()}
    verts = {v for e in chain + star for v in e}
    want = {v: c for v, (c, _) in text_model.components(sorted(verts), chain + star).items()}
    assert got == want


def test_arrays_stay_with_their_rows_when_results_leave_in_slices(spark, monkeypatch):
    monkeypatch.setattr(contents, "SLICE_VALUES", 5)
    rows = [(f"k{i}", list(range(i % 4))) for i in range(40)]
    doubled = contents.map_arrays(spark.createDataFrame(rows, "k string, a array<long>").coalesce(1), "a", lambda a: a * 2)
    assert sorted((r["k"], r["a"]) for r in doubled.collect()) == sorted((k, [2 * x for x in a]) for k, a in rows)


def test_workers_get_texts_in_small_batches(spark, monkeypatch, tmp_path):
    map_arrays = contents.map_arrays

    def noting(df, column, change):
        def note(batches):
            for batch in batches:
                (tmp_path / f"{change.__name__}-{uuid.uuid4()}").write_text(str(batch.nbytes))
                yield batch
        return map_arrays(df.mapInArrow(note, df.schema), column, change)

    monkeypatch.setattr(contents, "map_arrays", noting)
    # Each text has 5,000 words of its own, and each comes twice.
    rows = spark.range(0, 800, 1, 1).selectExpr(
        "id AS entry_id", "CAST(array_join(transform(sequence(1, 5000), i -> (id % 400) * 5000 + i), ' ') AS BINARY) AS content")
    found = contents.text_duplicate_clusters(rows).collect()
    assert sorted(tuple(r) for r in found) == [(i, i % 400, 2) for i in range(800)]
    for step in ("shingle_hashes", "band_keys"):
        assert max(int(f.read_text()) for f in tmp_path.glob(step + "-*")) < 3_000_000
