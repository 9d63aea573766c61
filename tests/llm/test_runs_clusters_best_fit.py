"""Word runs, centroid clusters and best-fit packing against plain versions, on small rows with odd ones.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dupewise.llm import best_fit, centroids, packing, queries, word_runs
from dupewise.llm.encoding import TextEncoder
from dupewise.session import ship_package


def _tokenizer(name: str) -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return queries.tokenizer_file(name)


# ---- word runs ------------------------------------------------------------------------------------------

def _plain_runs(words: list[str], times: int, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i - start + p >= max(least, times * p):
                found.setdefault((start, i - start + p), p)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _repeating_text(rng: random.Random) -> str:
    words, kinds = [], rng.choice([1, 2, 3, 5, 30])
    for _ in range(rng.choice([0, 1, 4, 10])):
        words += ([str(rng.randrange(kinds)) for _ in range(rng.randint(1, 8))] * rng.randint(1, 9))[:rng.randint(1, 60)]
    return rng.choice([" ", "\n", ""]) + rng.choice([" ", "\t\r\n", "\x0b"]).join(words)


@pytest.mark.parametrize("times,least", [(4, 6), (2, 2), (3, 8)])
def test_runs_match_all_periods(times, least):
    rng = random.Random(times)
    texts = [_repeating_text(rng) for _ in range(1500)] + [None, "", "a\xa0a a\x1ca é é é é é é"]
    for at in range(0, len(texts), 50):
        runs, kept = word_runs.collapse_texts(pa.array(texts[at:at + 50]), times, least)
        for text, found, collapsed in zip(texts[at:at + 50], runs.to_pylist(), kept.to_pylist()):
            words = [w.decode() for w in (text or "").encode().split()]
            want = _plain_runs(words, times, least)
            assert [(r["start"], r["length"], r["period"]) for r in found] == want, text
            dropped = {i for s, n, p in want for i in range(s + p, s + n)}
            assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_long_runs_take_little_time():
    text = " ".join(["a"] * 50_000 + ["b", "c"] * 40_000)
    runs, kept = word_runs.collapse_texts(pa.array([text]))
    assert [tuple(r.values()) for r in runs.to_pylist()[0]] == [(0, 50_000, 1), (50_000, 80_000, 2)] and kept.to_pylist() == ["a b c"]


def test_run_digests(spark):
    ship_package(spark)
    rows = [(1, "x a b a b a b a b y", 5), (1, "x a b a b a b a b y", 5), (None, None, None), (3, "z " * 7 + "q " * 7, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {r["doc_id"]: r.asDict() for r in queries.digested_runs(frame).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1] == {"doc_id": 1, "n_runs": 1, "start": 1, "length": 8, "period": 2, "exponent_milli": 4000,
                        "runs_sha256": digest("1,8,2\n"), "collapsed_sha256": digest("x a b y")}
    assert found[None] == {"doc_id": None, "n_runs": 0, "start": None, "length": None, "period": None, "exponent_milli": None,
                           "runs_sha256": digest(""), "collapsed_sha256": digest("")}
    assert (found[3]["n_runs"], found[3]["start"], found[3]["runs_sha256"]) == (2, 0, digest("0,7,1\n7,7,1\n"))
    assert queries.digested_runs(frame.limit(0)).count() == 0


# ---- centroid clusters ----------------------------------------------------------------------------------

def test_loosening_is_never_too_small():
    rng = np.random.default_rng(0)
    less = 0
    for _ in range(200):
        old = rng.normal(size=(5, 3)) * 10
        new, radius = old + rng.normal(size=(5, 3)) * rng.choice([0.1, 1, 10]), rng.uniform(0, 8, 5)
        bound = centroids.loosening(old, new, radius)
        for i in range(5):
            v = rng.normal(size=(300, 3))
            v = old[i] + v / np.linalg.norm(v, axis=1, keepdims=True) * radius[i] * rng.uniform(0, 1, (300, 1)) ** 0.2
            closer = np.linalg.norm(v[:, None] - old, axis=2) - np.linalg.norm(v[:, None] - new, axis=2)
            closer[:, i] = 0
            assert closer.max() <= bound[i] + 1e-9
            less += bound[i] < 0.9 * np.delete(np.linalg.norm(new - old, axis=1), i).max()
    assert less > 300  # the full drift would be a bound too


def test_clusters_match_plain_rounds(spark):
    ship_package(spark)
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(6, 4))
    rows = [(i, (middles[i % 6] + 0.3 * rng.normal(size=4)).tolist(), 1) for i in range(400)]
    rows += [(400 + i, rows[0][1], 1) for i in range(150)] + [(7, rows[7][1], 1)]
    odd = [(900, None, 0), (901, [1.0, None, 0.0, 0.0], 0), (902, [float("nan")] * 4, 0), (903, [1.0] * 3, 0), (904, [], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int").repartition(5)
    found = centroids.cluster_vectors(frame, clusters=8, rounds=5, size=4, scale=64).collect()

    points = np.array([[math.floor(64 * x) for x in v] for _, v, _ in rows])
    first = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest(), points[i].tolist()))[:8]
    middle = points[first].copy()
    for turn in range(6):
        squares = ((points[:, None] - middle) ** 2).sum(2)
        own = squares.argmin(1)
        for j in range(8 if turn < 5 else 0):
            if (own == j).any():
                middle[j] = points[own == j].sum(0) // (own == j).sum()
    distance = squares[np.arange(len(rows)), own]
    want = sorted((rows[i][0], own[i], distance[i], distance[own == own[i]].sum(), distance.sum(), middle[own[i]].tolist())
                  for i in range(len(rows)))
    assert sorted(map(tuple, found)) == want
    assert centroids.cluster_vectors(frame.limit(0), size=4).count() == 0
    huge = spark.createDataFrame([(1, [1e300, -1e300, 0.0, 0.0]), (2, [0.0] * 4), (None, [1.0] * 4)], "vec_id long, embedding array<double>")
    assert {r["vec_id"]: r["distance"] for r in centroids.cluster_vectors(huge, size=4).collect()} == {1: 0, 2: 4 * 32**2, None: 4 * 32**2}


# ---- best-fit packing -----------------------------------------------------------------------------------

def _plain_best_fit(lengths: list[int], window: int) -> int:
    gaps, opened = [], 0
    for n in sorted(lengths, reverse=True):
        at = bisect_left(gaps, n)
        opened += at == len(gaps)
        gap = gaps.pop(at) if at < len(gaps) else window
        if gap > n:
            insort(gaps, gap - n)
    return opened


@pytest.mark.parametrize("window", [10, 64, 4096])
def test_best_fit_rounds_equal_one_by_one(spark, window):
    ship_package(spark)
    rng = np.random.default_rng(window)
    lengths = np.clip(rng.lognormal(np.log(window) / 2, 1.5, 3000).astype(int), 1, window).tolist() + [window, 1]
    frame = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, _part string").repartition(7)
    held = defaultdict(list)
    for r in best_fit.pack_best_fit(frame, window).collect():
        assert lengths[r["doc_id"]] == r["length"] and r["_part"] == "x"
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in held.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= window
    assert sum(map(len, held.values())) == len(lengths) and len(held) == _plain_best_fit(lengths, window)
    assert best_fit.pack_best_fit(frame.limit(0), window).count() == 0


def test_best_fit_query_digests_plain_ids(spark, tmp_path):
    path = _tokenizer("word_bpe_49k.json")
    texts = ["Ab's 12 éÉ!!", None, "", "the " * 9000, "中文 <|endoftext|> x"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(path)
    want = {}
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), 4096):
            part = ids[start:start + 4096]
            want[i, start // 4096] = (start, len(part), zlib.crc32(part.tobytes()))
    found = queries.best_fit_documents(spark, str(tmp_path)).collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in found} == want


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_whole_encoding(name):
    encoder, rng = TextEncoder(_tokenizer(name)), random.Random(2)
    parts = ["a", "B", "'S", "'", "'ll", "re", "9", "42", "²", "½", "é", "É", "ß", "İ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", ".", "!!",
             "<|endoftext|>", "<|", "Σ", "中", "̈", "Ɓ", "ŉ", "\0", "_", "d"]
    texts = ["".join(rng.choices(parts[:k], k=rng.randint(0, 12))) for k in (23, len(parts)) for _ in range(5000)]
    whole = encoder._tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]


# ---- packing by least squares ---------------------------------------------------------------------------

def test_short_documents_fill_their_sequences(spark):
    ship_package(spark)
    frame = spark.createDataFrame([(i, 1 if i < 3000 else i % 70 + 1) for i in range(3500)], "doc_id long, length long").repartition(3)
    for rows, most in ((frame.where("doc_id < 3000"), 2), (frame, 12)):
        held = defaultdict(list)
        for r in packing.pack_pieces(rows).collect():
            held[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(held) <= most
        for places in held.values():
            ends = np.cumsum([n for _, n in sorted(places)])
            assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_packed_ids_equal_plain_encoding(spark):
    ship_package(spark)
    path, rng = _tokenizer("byte_bpe_50k.json"), random.Random(4)
    texts = [" ".join(rng.choices(["one", "two", "x9", "$$", "été"], k=k)) for k in (0, 1, 5, 300, 3000, 9000)] + [None]
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(path)
    want = [[*plain.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    found = [[None] * len(w) for w in want]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in packing.pack_documents(frame, path).collect():
        at = 0
        for name, start, n in zip(r["doc_ids"], r["starts"], r["lengths"]):
            found[name][start:start + n] = r["input_ids"][at:at + n]
            at += n
        assert r["input_ids"][at:] == [0] * (2048 - at)
    assert found == want
