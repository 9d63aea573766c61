"""Folder-level views: roll-ups up the tree, folders with identical contents, library overlap.

A folder is ``(library_id, parent_path)``. Content sets are compared through order-independent
signatures (count plus two independent 64-bit XORs of distinct pair hashes) built by partial aggregation, so a
folder with millions of files is never gathered into one list.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupewise.functions.paths import strip_trailing_sep
from dupewise.operators.candidates import current_files, duplicate_candidates, file_rows
from dupewise.session import materialize

FOLDER = ["library_id", "parent_path"]
PAIR = ["size_bytes", "hash_value"]


def folder_tree_sizes(entries: DataFrame, sep: str = "/") -> DataFrame:
    """Files and bytes of each folder including everything beneath it."""
    f = current_files(entries).select("library_id", "parent_path", "size_bytes")
    parts = F.split(F.col("parent_path"), re.escape(sep))
    ancestors = F.when(F.col("parent_path") == ".", F.array(F.struct(F.lit(".").alias("folder"),
                                                                     F.lit(0).alias("depth"))))
    ancestors = ancestors.otherwise(F.concat(
        F.array(F.struct(F.lit(".").alias("folder"), F.lit(0).alias("depth"))),
        F.transform(F.sequence(F.lit(1), F.size(parts)),
                    lambda i: F.struct(F.array_join(F.slice(parts, 1, i), sep).alias("folder"),
                                       i.alias("depth")))))
    x = f.select("library_id", "size_bytes", F.explode(ancestors).alias("a"))
    return (x.groupBy("library_id", F.col("a.folder").alias("folder"), F.col("a.depth").cast("int").alias("depth"))
            .agg(F.count(F.lit(1)).alias("n_files"), F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("total_bytes")))


def _pair_hashes(df: DataFrame) -> DataFrame:
    return df.withColumns({"_h1": F.xxhash64("size_bytes", "hash_value"),
                           "_h2": F.xxhash64("hash_value", "size_bytes", F.lit("folder-signature"))})


def whole_folders(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Folders in which every file is a candidate, with ``n_files``: nothing in them has an unknown content."""
    files = file_rows(entries).groupBy(*FOLDER).agg(F.count(F.lit(1)).alias("_all"))
    known = candidates.groupBy(*FOLDER).agg(F.count(F.lit(1)).alias("n_files"))
    return known.join(files, FOLDER).filter(F.col("_all") == F.col("n_files")).select(*FOLDER, "n_files")


def _signatures(contents: DataFrame) -> DataFrame:
    """Per folder the number of its distinct contents and two signatures of their set."""
    return _pair_hashes(contents).groupBy(*FOLDER).agg(
        F.count(F.lit(1)).alias("_npairs"), F.bit_xor("_h1").alias("_s1"), F.bit_xor("_h2").alias("_s2"))


def duplicate_folders(entries: DataFrame, min_pairs: int = 2) -> DataFrame:
    """Folders whose direct files have exactly the contents of another folder (at least ``min_pairs``)."""
    cands = materialize(duplicate_candidates(entries).select(*FOLDER, *PAIR), "candidates")
    sigs = (_signatures(cands.distinct()).filter(F.col("_npairs") >= min_pairs)
            .join(whole_folders(entries, cands), FOLDER))
    twins = (sigs.groupBy("_npairs", "_s1", "_s2").agg(F.count(F.lit(1)).alias("_nf"))
             .filter(F.col("_nf") >= 2))
    out = sigs.join(twins, ["_npairs", "_s1", "_s2"])
    return out.select(*FOLDER, "n_files", (F.col("_nf") - 1).alias("n_twins"))


def contained_folders(entries: DataFrame, min_contents: int = 2) -> DataFrame:
    """Folders whose contents all lie in one other folder that holds more, with the smallest such folder.

    Folders with equal contents are compared once, as one set. A set is only compared with the larger sets that hold
    its rarest content, so cover art that lies in nearly every folder makes no pairs of its own.
    """
    cands = materialize(duplicate_candidates(entries).select(*FOLDER, *PAIR), "candidates")
    contents = materialize(cands.distinct(), "contents")
    which = ["_npairs", "_s1", "_s2"]
    folders = materialize(_signatures(contents), "folders")
    sets = materialize(folders.groupBy(*which).agg(F.count(F.lit(1)).alias("_folders"), F.min(F.struct(*FOLDER)).alias("_first"))
                       .withColumn("_set", F.monotonically_increasing_id()), "sets")
    held = materialize(contents.join(sets.select("_set", "_npairs", "_first.*"), FOLDER).select("_set", "_npairs", *PAIR), "held")
    holders = materialize(held.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_holders")), "holders")
    asked = folders.join(whole_folders(entries, cands), FOLDER).join(sets.select(*which, "_set"), which)
    asked = materialize(asked.filter(F.col("_npairs") >= min_contents).select(*FOLDER, "_set", "_npairs"), "asked")

    inner = held.join(asked.select("_set").distinct(), "_set").join(holders, PAIR)
    rarest = (inner.groupBy("_set", "_npairs").agg(F.min(F.struct("_holders", *PAIR)).alias("_r"))
              .select(F.col("_set").alias("_in"), F.col("_npairs").alias("_n"), "_r.*").filter(F.col("_holders") > 1))
    pairs = materialize(rarest.join(held, PAIR).filter(F.col("_npairs") > F.col("_n")).select("_in", "_n", "_set"), "pairs")
    parts = pairs.join(held.select(F.col("_set").alias("_in"), *PAIR), "_in")
    around = (parts.join(held.select("_set", *PAIR), ["_set", *PAIR]).groupBy("_in", "_n", "_set").count()
              .filter(F.col("count") == F.col("_n")))
    best = around.select("_in", "_set").join(sets, "_set").groupBy("_in").agg(
        F.sum("_folders").alias("n_containers"), F.min(F.struct("_npairs", "_first")).alias("_b"))
    return asked.join(best, asked["_set"] == best["_in"]).select(
        *FOLDER, F.col("_npairs").alias("n_contents"), "n_containers", F.col("_b._first.library_id").alias("container_library_id"),
        F.col("_b._first.parent_path").alias("container_path"))


def files_without_backup(entries: DataFrame, library: DataFrame) -> DataFrame:
    """Files whose content lies on no other drive. Libraries imported from one root are one drive."""
    roots = library.select(F.col("id").alias("library_id"), strip_trailing_sep("root_path").alias("drive"))
    files = duplicate_candidates(entries.join(roots, "library_id")).select("id", "drive", "full_path", *PAIR)
    alone = (files.groupBy(*PAIR).agg(F.min("drive").alias("_a"), F.max("drive").alias("_b"),
                                      F.count(F.lit(1)).alias("copies_on_drive")).filter(F.col("_a") == F.col("_b")))
    return files.join(materialize(alone.drop("_a", "_b"), "alone"), PAIR).select(
        "id", "drive", "full_path", "size_bytes", "copies_on_drive")


def library_overlap(entries: DataFrame) -> DataFrame:
    """For each pair of libraries: distinct contents held by both and their bytes (each content once).

    A content's library list is bounded by the number of imports, so pairs are formed per content from
    that short list, never from the files themselves.
    """
    held = duplicate_candidates(entries).select("library_id", *PAIR).distinct()
    libs = held.groupBy(*PAIR).agg(F.sort_array(F.collect_set("library_id")).alias("libs")).filter(F.size("libs") >= 2)
    a = libs.select(*PAIR, F.posexplode("libs").alias("ia", "library_a"), "libs")
    b = a.select(*PAIR, "library_a", F.explode(F.slice("libs", F.col("ia") + 2, F.size("libs"))).alias("library_b"))
    return b.groupBy("library_a", "library_b").agg(F.count(F.lit(1)).alias("shared_contents"),
                                                   F.sum("size_bytes").alias("shared_bytes"))
