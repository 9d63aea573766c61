"""Text-file contents: digests, recorded-hash checks, near-copy pairs and clusters.

Near copies are found with MinHash banding (Broder 1997): words are split and hashed inside Spark,
numpy mixes each run of 5 word hashes into a shingle hash and turns each shingle set into 180 min-hashes
grouped as 30 bands of 6, contents sharing a band become candidates, and each candidate pair is then
checked with the exact Jaccard of the two shingle sets (array functions again).
With 30 bands of 6 a pair of Jaccard 0.9 is missed with probability below 1e-9.

Exact copies are collapsed to one content first, so a file copied a thousand times is one row in the
banding step and never a thousand-way candidate group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupewise.functions.values import digest_by_name
from dupewise.operators.components import connected_components
from dupewise.session import materialize, ship_package, small_batches

SHINGLE_WORDS = 5
BANDS, ROWS = 30, 6
SLICE_VALUES = 250_000
WORD = r"[\p{L}\p{N}]+"


def hash_contents(texts: DataFrame) -> DataFrame:
    """Byte size and md5, sha1, sha256 of each stored content, bytes as stored."""
    c = F.col("content")
    return texts.select("entry_id", "full_path", F.length(c).cast("bigint").alias("size_bytes"),
                        F.md5(c).alias("md5"), F.sha1(c).alias("sha1"), F.sha2(c, 256).alias("sha256"))


def verify_recorded_hashes(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Files whose recorded hash (ignoring case) or size differs from the content now stored."""
    e = entries.filter(F.col("hash_algo").isin("md5", "sha1", "sha256") & F.col("hash_value").isNotNull()
                       & (F.col("hash_value") != "")).select(
        F.col("id").alias("entry_id"), "hash_algo", F.col("hash_value").alias("recorded_hash"),
        F.col("size_bytes").alias("recorded_size"))
    j = texts.join(e, "entry_id").select(
        "entry_id", "full_path", "recorded_hash", digest_by_name(F.col("content"), F.col("hash_algo"))
        .alias("actual_hash"), "recorded_size", F.length("content").cast("bigint").alias("actual_size"))
    hash_bad = F.lower("recorded_hash") != F.col("actual_hash")
    size_bad = ~F.coalesce(F.col("recorded_size") == F.col("actual_size"), F.lit(False))
    problem = F.when(hash_bad & size_bad, "both").when(hash_bad, "hash").when(size_bad, "size")
    return j.withColumn("problem", problem).filter(F.col("problem").isNotNull())


def one_content_per_entry(texts: DataFrame) -> DataFrame:
    """Per entry the row with the smallest content in byte order."""
    return texts.groupBy("entry_id").agg(F.min("content").alias("content"))


def words(content: Column) -> Column:
    """Lower-cased words (runs of letters or digits) of UTF-8 content, invalid bytes replaced, BOM dropped."""
    text = F.make_valid_utf8(content.cast("string"))
    text = F.regexp_replace(text, "^﻿", "")
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


_POSITION = np.random.default_rng(5).integers(1, 2 ** 63, size=SHINGLE_WORDS + 1, dtype=np.uint64) | np.uint64(1)


def word_hashes(words_col: Column) -> Column:
    """64-bit hash of every word, in order."""
    return F.transform(words_col, lambda w: F.xxhash64(w))


def shingle_hashes(word_hash_array: np.ndarray) -> np.ndarray:
    """Distinct hashes of the word k-shingles (one shingle of all words when fewer than k; none for none).

    Each shingle's hash mixes its k word hashes by position; numpy does it for the whole array at once.
    """
    k = SHINGLE_WORDS
    w = word_hash_array.view(np.uint64)
    n = len(w)
    if n == 0:
        return np.empty(0, dtype=np.int64)
    width = min(n, k)
    runs = n - width + 1
    h = np.full(runs, np.uint64(width), dtype=np.uint64) * _POSITION[k]
    for j in range(width):
        h += w[j:j + runs] * _POSITION[j]
    h ^= h >> np.uint64(29)
    return np.unique(h).view(np.int64)


def map_arrays(df: DataFrame, column: str, change: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Replace each array of numbers in the last column, ``column``.

    Results leave the worker after every ``SLICE_VALUES`` numbers, so its memory doesn't grow with the rows of a batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays, start, out, held = batch.column(batch.num_columns - 1), 0, [], 0
            for i in range(len(arrays)):
                out.append(change(arrays[i].values.to_numpy()))
                held += len(out[-1])
                if held >= SLICE_VALUES or i + 1 == len(arrays):
                    ends = np.cumsum([0, *map(len, out)]).astype(np.int32)
                    new = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(out)))
                    rows = batch.slice(start, len(out))
                    yield pa.RecordBatch.from_arrays([*rows.columns[:-1], new], names=batch.schema.names)
                    start, out, held = i + 1, [], 0

    assert df.columns[-1] == column
    return df.mapInArrow(run, df.schema)


def distinct_contents(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(entry_id -> content key, one row per distinct content with its shingle hashes)."""
    files = one_content_per_entry(texts).withColumn("ckey", F.sha2("content", 256))
    entry_keys = files.select("entry_id", "ckey")
    contents = (files.groupBy("ckey").agg(F.min("entry_id").alias("first_entry"), F.first("content").alias("content"))
                .select("ckey", "first_entry", word_hashes(words(F.col("content"))).alias("sh")).filter(F.size("sh") > 0))
    # The shingle sets feed banding and both sides of the exact check: write them once.
    spark = texts.sparkSession
    ship_package(spark)
    contents = map_arrays(contents, "sh", shingle_hashes)
    with small_batches(spark):
        return entry_keys, materialize(contents, "shingles")


def _hash_family():
    rng = np.random.default_rng(1997)
    a = rng.integers(1, 2 ** 63, size=BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
    b = rng.integers(0, 2 ** 63, size=BANDS * ROWS, dtype=np.uint64)
    mix = rng.integers(1, 2 ** 63, size=ROWS, dtype=np.uint64) | np.uint64(1)
    return a, b, mix


_A, _B, _MIX = _hash_family()


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """MinHash band keys of a shingle-hash array (numpy over the whole array, no per-shingle Python)."""
    x = shingles.view(np.uint64)
    mins = np.empty(BANDS * ROWS, dtype=np.uint64)
    for start in range(0, len(x), 4096):
        chunk = x[start:start + 4096]
        h = _A[:, None] * chunk[None, :] + _B[:, None]
        h ^= h >> np.uint64(31)
        part = h.min(axis=1)
        mins = part if start == 0 else np.minimum(mins, part)
    return (mins.reshape(BANDS, ROWS) * _MIX).sum(axis=1, dtype=np.uint64).view(np.int64)


def candidate_pairs(contents: DataFrame) -> DataFrame:
    """Distinct (ckey_a < ckey_b) pairs sharing at least one MinHash band."""
    spark = contents.sparkSession
    ship_package(spark)
    # Both sides of the join read the band keys: write them once.
    with small_batches(spark):
        keys = materialize(map_arrays(contents.select("ckey", "sh"), "sh", band_keys), "bands")
    bands = keys.select("ckey", F.posexplode("sh").alias("band", "bucket"))
    a = bands.select("band", "bucket", F.col("ckey").alias("ckey_a"))
    b = bands.select("band", "bucket", F.col("ckey").alias("ckey_b"))
    return (a.join(b, ["band", "bucket"]).filter(F.col("ckey_a") < F.col("ckey_b"))
            .select("ckey_a", "ckey_b").distinct())


def similar_contents(contents: DataFrame, threshold: float) -> DataFrame:
    """Candidate content pairs whose exact shingle Jaccard is at least ``threshold``."""
    pairs = candidate_pairs(contents)
    sa = contents.select(F.col("ckey").alias("ckey_a"), F.col("sh").alias("sa"))
    sb = contents.select(F.col("ckey").alias("ckey_b"), F.col("sh").alias("sb"))
    j = pairs.join(sa, "ckey_a").join(sb, "ckey_b")
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - inter
    j = j.withColumn("jaccard", inter.cast("double") / union.cast("double"))
    return j.filter(F.col("jaccard") >= threshold).select("ckey_a", "ckey_b", "jaccard")


def similar_text_files(texts: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs of files with different bytes whose word-shingle Jaccard is at least ``threshold``."""
    entry_keys, contents = distinct_contents(texts)
    sim = similar_contents(contents, threshold)
    ea = entry_keys.select(F.col("ckey").alias("ckey_a"), F.col("entry_id").alias("ea"))
    eb = entry_keys.select(F.col("ckey").alias("ckey_b"), F.col("entry_id").alias("eb"))
    j = sim.join(ea, "ckey_a").join(eb, "ckey_b")
    return j.select(F.least("ea", "eb").alias("entry_id_a"), F.greatest("ea", "eb").alias("entry_id_b"), "jaccard")


def text_duplicate_clusters(texts: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Clusters of exact or near copies, linked transitively; cluster_id is the smallest entry id."""
    entry_keys, contents = distinct_contents(texts)
    first = entry_keys.groupBy("ckey").agg(F.min("entry_id").alias("first_entry"))
    exact_edges = entry_keys.join(first, "ckey").select(F.col("entry_id").alias("src"),
                                                        F.col("first_entry").alias("dst"))
    sim = similar_contents(contents, threshold)
    fa = first.select(F.col("ckey").alias("ckey_a"), F.col("first_entry").alias("src"))
    fb = first.select(F.col("ckey").alias("ckey_b"), F.col("first_entry").alias("dst"))
    near_edges = sim.join(fa, "ckey_a").join(fb, "ckey_b").select("src", "dst")
    comp = connected_components(exact_edges.unionByName(near_edges))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component").filter(F.col("cluster_size") >= 2)
            .select(F.col("vertex").alias("entry_id"), F.col("component").alias("cluster_id"), "cluster_size"))
