"""Whole folder trees: identical ones at any depth.

A folder's tree is every file beneath it. Trees are compared by digests that are built upwards: first each folder's own
files are combined, then each folder's digest with its place below every folder above it. So files are shuffled once, and
only folders travel up the tree. Digests are XORs of hashes, which Spark combines within the tasks; a folder of any size
is spread over all of them. Two independent digests of 64 bits, the number of files and their bytes tell trees apart.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupewise.operators.candidates import file_rows, has_hash
from dupewise.session import materialize

TREE = ["_d1", "_d2", "n_files", "total_bytes"]


def above(path: str | Column, sep: str = "/") -> Column:
    """The path before its last separator; null where it has none."""
    path = F.col(path) if isinstance(path, str) else path
    cut = F.length(path) - F.length(F.substring_index(path, sep, -1)) - len(sep)
    return F.when(cut >= 0, path.substr(F.lit(1), cut))


def current_contents(entries: DataFrame) -> DataFrame:
    """One row per file path: ``full_path``, ``folder``, and ``file`` with the entry that counts as its candidate.

    ``file`` is null where no import of the path has both a hash and a size.
    """
    known = has_hash() & F.col("size_bytes").isNotNull()
    newest = F.max(F.when(known, F.struct("library_id", F.col("id").alias("entry_id"), "size_bytes", "hash_value")))
    return file_rows(entries).groupBy("full_path").agg(newest.alias("file")).withColumn("folder", above("full_path"))


def _digests(*columns: str | Column) -> list[Column]:
    return [F.bit_xor(F.xxhash64(F.lit(salt), *columns)).alias(name) for salt, name in (("tree", "_d1"), ("folders", "_d2"))]


def folder_trees(entries: DataFrame, sep: str = "/") -> DataFrame:
    """``folder``, digests, ``n_files`` and ``total_bytes`` of every tree in which each file has a known content."""
    files = current_contents(entries).filter(F.col("folder").isNotNull())
    own = files.groupBy("folder").agg(
        *_digests(F.substring_index("full_path", sep, -1), "file.size_bytes", "file.hash_value"), F.count(F.lit(1)).alias("n_files"),
        F.sum("file.size_bytes").alias("total_bytes"), F.count_if(F.col("file").isNull()).alias("_unknown"))
    parts = F.split("folder", re.escape(sep))
    ups = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), sep))
    spread = own.withColumn("tree", F.explode(ups))
    below = F.expr("substring(folder, length(tree) + 1)")
    return (spread.groupBy(F.col("tree").alias("folder"))
            .agg(*_digests(below, "_d1", "_d2", "n_files"), F.sum("n_files").alias("n_files"),
                 F.sum("total_bytes").alias("total_bytes"), F.sum("_unknown").alias("_unknown"))
            .filter(F.col("_unknown") == 0).drop("_unknown"))


def duplicate_trees(entries: DataFrame, min_files: int = 2, sep: str = "/") -> DataFrame:
    """The largest trees that occur several times: folders with an identical tree elsewhere whose parent has none.

    ``n_twins`` counts all other folders with such a tree, ``twin`` is the first of them in byte order.
    """
    trees = materialize(folder_trees(entries, sep).filter(F.col("n_files") >= min_files), "trees")
    groups = trees.groupBy(*TREE).agg(F.count(F.lit(1)).alias("_n"), F.min("folder").alias("_first")).filter(F.col("_n") > 1)
    twins = materialize(trees.join(materialize(groups, "tree-groups"), TREE), "twins")
    second = twins.filter(F.col("folder") != F.col("_first")).groupBy(*TREE).agg(F.min("folder").alias("_second"))
    top = twins.join(twins.select(F.col("folder").alias("_up")), above("folder", sep) == F.col("_up"), "left_anti")
    return top.join(materialize(second, "tree-groups"), TREE).select(
        "folder", "n_files", "total_bytes", (F.col("_n") - 1).alias("n_twins"),
        F.when(F.col("folder") == F.col("_first"), F.col("_second")).otherwise(F.col("_first")).alias("twin"))
