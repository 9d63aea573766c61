"""Folders that share substantial content, clustered transitively.

Two folders are linked when they share at least ``min_shared`` distinct contents. A popular content (cover art
held by a tenth of all folders) would pair all of its folders, so each folder leaves its most common contents out
when pairs are formed; the exact overlap of the pairs found is counted afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dupewise.operators.candidates import duplicate_candidates
from dupewise.operators.components import connected_components
from dupewise.session import materialize

FOLDER = ["library_id", "parent_path"]


def folder_contents(entries: DataFrame) -> DataFrame:
    """Distinct (folder_key, content) rows; folder_key is 'library_id:parent_path'."""
    c = duplicate_candidates(entries)
    key = F.concat(F.col("library_id").cast("string"), F.lit(":"), F.col("parent_path"))
    return c.select(key.alias("folder_key"), *FOLDER,
                    F.xxhash64("size_bytes", "hash_value").alias("content"),
                    "size_bytes", "hash_value").dropDuplicates(["folder_key", "size_bytes", "hash_value"])


def folder_links(contents: DataFrame, min_shared: int = 3) -> DataFrame:
    """Edges (src, dst) between folder keys that share at least ``min_shared`` contents.

    Each folder leaves out its ``min_shared - 1`` most common contents when pairs are formed. Of the contents
    that two linked folders share, the rarest is never among those, so no link is lost, while contents that
    lie in very many folders make no pairs.
    """
    pair = ["size_bytes", "hash_value"]
    holders = contents.groupBy(*pair).agg(F.count(F.lit(1)).alias("_holders")).filter(F.col("_holders") > 1)
    shared = materialize(contents.join(materialize(holders, "holders"), pair), "shared")
    common = Window.partitionBy("folder_key").orderBy(F.desc("_holders"), "content", *pair)
    listed = shared.withColumn("_k", F.row_number().over(common)).filter(F.col("_k") >= min_shared)
    a = listed.select(*pair, F.col("folder_key").alias("src"))
    b = listed.select(*pair, F.col("folder_key").alias("dst"))
    pairs = a.join(b, pair).filter(F.col("src") < F.col("dst")).select("src", "dst").distinct()
    held = shared.groupBy("folder_key").agg(F.collect_set("content").alias("_held"))
    of = lambda end: held.select(F.col("folder_key").alias(end), F.col("_held").alias(f"_{end}"))
    return (pairs.join(of("src"), "src").join(of("dst"), "dst")
            .filter(F.size(F.array_intersect("_src", "_dst")) >= min_shared).select("src", "dst"))


def folder_clusters(entries: DataFrame, min_shared: int = 3) -> DataFrame:
    """Folders in components of at least two folders, with the component's smallest folder key."""
    contents = folder_contents(entries)
    edges = folder_links(contents, min_shared)
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    keys = contents.select("folder_key", *FOLDER).dropDuplicates(["folder_key"])
    out = comp.join(sizes, "component").join(keys, comp["vertex"] == keys["folder_key"])
    return out.select(*FOLDER, F.col("component").alias("cluster_key"), "cluster_size")
