"""The choice of copies that frees whole folders, against going through the folders one by one."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from catalog_builder import LIBRARIES, RULES, entry, write_catalog
from conftest import data_root
from dupewise.plans import folders


def _one_by_one(entries, rules):
    newest = {}
    for e in entries:
        if not e["is_dir"]:
            old = newest.setdefault(e["full_path"], None)
            if e["hash_value"] and e["size_bytes"] is not None and (not old or (e["library_id"], e["id"]) > (old["library_id"], old["id"])):
                newest[e["full_path"]] = e
    lower = lambda t: t.translate({c: c + 32 for c in range(65, 91)})

    def order(folder):
        ranks = [r for r, exact, under in rules if folder == exact or lower(folder).startswith(lower(under))]
        return min(ranks, default=99), folder.count("/"), len(folder), folder.encode()

    held, whole, files = defaultdict(set), {}, defaultdict(list)
    for path, e in newest.items():
        folder = path.rsplit("/", 1)[0]
        whole[folder] = whole.get(folder, True) and e is not None
        if e:
            content = e["size_bytes"], e["hash_value"]
            held[content].add(folder)
            files[content].append((order(folder), path.encode(), e["id"], folder))
    inside = defaultdict(set)
    for content, places in held.items():
        for folder in places:
            inside[folder].add(content)
    gone = set()
    for folder in sorted(whole, key=order, reverse=True):
        if whole[folder] and all(held[c] - gone - {folder} for c in inside[folder]):
            gone.add(folder)
    out = set()
    for copies in files.values():
        if len(copies) > 1:
            kept = min(c for c in copies if c[3] not in gone)
            out |= {(c[2], int(c == kept), int(c[3] in gone)) for c in copies}
    return out


def _rows(spark, data, name):
    return spark.read.parquet(f"{data}/{name}.parquet").collect()


def _check(spark, data):
    rules = [(r["rule_rank"], r["exact_folder"], r["under_prefix"]) for r in _rows(spark, data, "folder_rules")]
    found = folders.keep_whole_folders(spark, data).collect()
    assert {(r["entry_id"], r["is_keep"], r["whole_folder"]) for r in found} == _one_by_one(_rows(spark, data, "entries"), rules)
    return found


def test_random_folders(spark, tmp_path):
    rng = random.Random(4)
    rows = [entry(i, rng.choice([1, 2, 3]), "/".join(rng.choices("abcd", k=rng.randint(1, 2))), f"f{i}", 5, rng.choice(["h%d" % rng.randrange(25), "h1"]))
            for i in range(120)]
    chain = [entry(200 + i, 1, f"chain{i // 2:02d}", f"c{i}", 7, f"c{(i + 1) // 2}") for i in range(12)]
    odd = [entry(300, 1, "a", "none", 5, None), entry(301, 2, "twice", "x", 9, "t"), entry(302, 2, "twice", "y", 9, "t")]
    data = write_catalog(spark, str(tmp_path / "c"), rows + chain + odd, LIBRARIES, RULES)
    assert sum(r["whole_folder"] for r in _check(spark, data)) > 10
    freed = folders.run_keep_whole_folders(spark, data, str(tmp_path / "out"))
    assert freed["folders_freed"] > 3 and freed["bytes_freed"] > 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_catalogs(spark, name):
    if not data_root() or not os.path.isdir(os.path.join(data_root(), name)):
        pytest.skip("no test data")
    _check(spark, os.path.join(data_root(), name))
